"""Test helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.plans.sql import statement
from shelfcast.schemas import INPUT_TABLES

# Disable broadcast joins to simulate tables that are too large to broadcast.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.shelfcast.broadcastLimitBytes": "-1",
}
# Neither day nor hour boundaries in this time zone align with UTC.
NON_UTC_CONF = {"spark.sql.session.timeZone": "Pacific/Chatham"}


def arrow_table(rows, schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark, rows, schema: StructType | str) -> DataFrame:
    """Build a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(pattern)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_library_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named library SQL statement in DuckDB."""
    return run_duckdb(data_dir, statement(name))


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timestamps in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, with a tolerance of 1e-9 for floats.

    Column names and types are also compared if ``expected`` is a DataFrame or Arrow table.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    if isinstance(expected, pa.Table):
        assert _column_types(actual) == _column_types(expected)
        expected = to_tuples(expected)
    actual, expected = sorted(to_tuples(actual), key=_sort_key), sorted(
        expected, key=_sort_key
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


@contextmanager
def plans_run(spark):
    """Yield a list that is filled on exit with the physical plans executed in the block."""

    def get_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return spark._jsparkSession.sharedState().statusStore().executionsList()

    prior_executions, plans = get_executions(), []
    last_prior_id = (
        -1 if prior_executions.isEmpty() else prior_executions.last().executionId()
    )
    yield plans
    newest_first = get_executions().reverseIterator()
    while (
        newest_first.hasNext()
        and (execution := newest_first.next()).executionId() > last_prior_id
    ):
        plans.append(execution.physicalPlanDescription())


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(monkeypatch, owner, name: str):
    """Patch ``owner.name`` to raise ``SimulatedCrash`` when called."""

    def raise_crash(*_args, **_kwargs):
        raise SimulatedCrash

    with monkeypatch.context() as patch:
        patch.setattr(owner, name, raise_crash)
        yield


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
