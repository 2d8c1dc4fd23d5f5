"""Full refresh and incremental inserts for the seven serving tables.

A refresh publishes a release in the target folder. New predictions and feedback are appended to the
current release, so readers see a single table and the next refresh replaces it entirely.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast import schemas
from shelfcast.operators.catalogs import Catalogs
from shelfcast.operators.constraints import (
    SERVING_CONSTRAINTS,
    distinct_rows,
    validate_predictions,
    validate_rows,
    to_serving_catalogs,
)
from shelfcast.runtime import files
from shelfcast.runtime.session import run_concurrently
from shelfcast.sources.parquet import (
    conform_to_schema,
    empty_table,
    read_conformed,
    write_and_count,
)
from shelfcast.sources.releases import ReleaseStore
from shelfcast.sources.upserts import InsertOnlyTable

log = logging.getLogger(__name__)

_SOURCE_SCHEMAS = {
    "categories": schemas.CATEGORY_CATALOG,
    "shops": schemas.SHOP_CATALOG,
    "items": schemas.ITEM_CATALOG,
    "predictions": schemas.PREDICTIONS,
    "feedback": schemas.FEEDBACK,
    "model_evaluation": schemas.EVALUATIONS,
    "system_events": schemas.SYSTEM_EVENTS,
}
_LOADED, _REJECTED = "loaded", "rejected"
_ADDED = "added"
_REJECTED_PREDICTIONS_SCHEMA = schemas.table_schema(
    *schemas.PREDICTIONS, reason=schemas.TEXT
)


class ConstraintViolation(ValueError):
    """A strict load found duplicate or invalid rows. The previous tables remain published."""


@dataclass(frozen=True)
class TableLoadStats:
    """Input, duplicate and rejected row counts for one table load."""

    offered_rows: int
    repeated_rows: int
    rejected_rows: int


@dataclass(frozen=True)
class InsertStats:
    """Counts of incoming forecasts that were inserted (new and valid) or rejected."""

    forecasts_loaded: int
    forecasts_refused: int


def read_sources(
    spark: SparkSession, folder: str, path_overrides: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Read the seven Parquet sources from ``folder/<table>`` or their ``path_overrides`` entry."""
    paths = {name: files.join(folder, name) for name in _SOURCE_SCHEMAS} | dict(
        path_overrides or {}
    )
    read_tasks = [
        partial(read_conformed, spark, paths[n], s) for n, s in _SOURCE_SCHEMAS.items()
    ]
    tables = dict(zip(_SOURCE_SCHEMAS, run_concurrently(spark, *read_tasks)))
    return _to_serving_tables(tables)


def empty_sources(spark: SparkSession) -> dict[str, DataFrame]:
    """Return an empty DataFrame for each serving table."""
    return _to_serving_tables(
        {n: empty_table(spark, s) for n, s in _SOURCE_SCHEMAS.items()}
    )


def _to_serving_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    catalogs = Catalogs(tables["items"], tables["categories"], tables["shops"])
    return tables | to_serving_catalogs(catalogs)


class ServingTables:
    """Manages the seven serving tables and their quarantined rows in one target folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._releases = ReleaseStore(spark, folder)

    def refresh(
        self, source_dfs: Mapping[str, DataFrame], strict: bool = False
    ) -> DataFrame:
        """Replace all tables in a single release and return their row counts.

        Identical rows are deduplicated. A row is rejected if it shares its primary key with a
        different row, violates a column constraint, or references a parent that was not loaded.
        With ``strict``, any duplicate or rejected row raises ``ConstraintViolation`` instead and
        nothing is replaced.
        """
        draft_path = self._releases.draft()
        loaded_dfs, stats = _load_in_dependency_order(
            self._spark, source_dfs, draft_path
        )
        invalid_tables = sorted(
            name for name, s in stats.items() if s.repeated_rows or s.rejected_rows
        )
        if strict and invalid_tables:
            raise ConstraintViolation(
                f"bad or repeated rows in {', '.join(invalid_tables)}; see {draft_path}"
            )
        self._releases.publish(draft_path)
        summary_dfs = [
            _build_load_summary(name, stats[name], loaded_dfs[name])
            for name in SERVING_CONSTRAINTS
        ]
        return reduce(DataFrame.unionByName, summary_dfs)

    def insert_predictions(
        self, change_id: str, df: DataFrame, catalogs: Catalogs | None = None
    ) -> InsertStats:
        """Insert valid predictions with new IDs and quarantine invalid ones.

        Predictions are validated against the loaded parent tables with the same constraints as a
        refresh. Before the first refresh, ``catalogs`` supplies the parent tables. Retrying a
        ``change_id`` is idempotent.
        """
        df = conform_to_schema(df, schemas.PREDICTIONS)
        if self._releases.latest():
            constraints = SERVING_CONSTRAINTS["predictions"]
            parent_dfs = {
                parent: self.table(parent) for parent in constraints.references.values()
            }
            validated_df = validate_rows(
                df.withColumn("contested", F.lit(False)), constraints, parent_dfs
            )
        elif catalogs:
            validated_df = validate_predictions(df, catalogs)
        else:
            raise FileNotFoundError(
                f"nothing has been published in {self._releases.folder}"
            )

        is_rejected = F.col("reason").isNotNull()
        existing_df = self._refreshed("predictions", _LOADED)
        validated_df.persist()
        try:
            inserted_df = self._inserted().insert_missing(
                change_id, validated_df.filter(~is_rejected), existing_df
            )
            quarantine_path = self._added("refused_predictions", f"change={change_id}")
            rejected_count = write_and_count(
                validated_df.filter(is_rejected), quarantine_path, mode="overwrite"
            )
        finally:
            validated_df.unpersist()
        return InsertStats(inserted_df.count(), rejected_count)

    def append_feedback(self, feedback_df: DataFrame) -> None:
        """Append feedback rows, which must already satisfy the table's constraints."""
        conform_to_schema(feedback_df, schemas.FEEDBACK).write.mode("append").parquet(
            self._added("feedback")
        )

    def exist(self) -> bool:
        """Return whether the folder contains a published release or appended data."""
        return bool(self._releases.latest()) or files.exists(self._spark, self._added())

    def table(self, name: str) -> DataFrame:
        """Return a snapshot of a serving table. Later changes don't affect the result."""
        if not self.exist():
            raise FileNotFoundError(
                f"nothing has been published in {self._releases.folder}"
            )
        df = self._refreshed(name, _LOADED).drop("reason")
        if name == "predictions":
            return df.unionByName(self._inserted().read())
        if name == "feedback":
            return df.unionByName(self._read_added("feedback", schemas.FEEDBACK))
        return df

    def quarantine(self, name: str) -> DataFrame:
        """Return the current table's rejected rows, each with the first constraint it violated."""
        rejected_df = self._refreshed(name, _REJECTED)
        if name == "predictions":
            return rejected_df.unionByName(
                self._read_added("refused_predictions", _REJECTED_PREDICTIONS_SCHEMA)
            )
        return rejected_df

    def rejections(self) -> DataFrame:
        """Count distinct rejected rows by table and reason."""
        rejected_dfs = [
            self.quarantine(name).select(F.lit(name).alias("table_name"), "reason")
            for name in SERVING_CONSTRAINTS
        ]
        by_reason = reduce(DataFrame.unionByName, rejected_dfs).groupBy(
            "table_name", "reason"
        )
        return by_reason.agg(F.count("*").alias("row_count"))

    def _refreshed(self, name: str, outcome: str) -> DataFrame:
        if not self._releases.latest():
            return empty_sources(self._spark)[name].withColumn(
                "reason", F.lit(None).cast("string")
            )
        path = self._releases.table(name)
        schema = files.read_text(self._spark, files.join(path, "_SCHEMA"))
        return _filter_by_outcome(
            self._spark.read.schema(schema).parquet(path), outcome
        )

    def _added(self, *parts: str) -> str:
        return files.join(
            self._releases.latest() or self._releases.folder, _ADDED, *parts
        )

    def _read_added(self, name: str, schema: StructType) -> DataFrame:
        if not files.exists(self._spark, self._added(name)):
            return empty_table(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .parquet(self._added(name))
            .select(*schema.names)
        )

    def _inserted(self) -> InsertOnlyTable:
        path = self._added("predictions")
        return InsertOnlyTable(
            self._spark, path, schemas.PREDICTIONS, "id", partition_by="date"
        )


def _load_in_dependency_order(
    spark: SparkSession, source_dfs: Mapping[str, DataFrame], folder: str
) -> tuple[dict[str, DataFrame], dict[str, TableLoadStats]]:
    """Write tables in foreign key dependency order, loading independent tables concurrently."""
    dedup_tasks = [
        partial(distinct_rows, source_dfs[name], constraints.primary_key)
        for name, constraints in SERVING_CONSTRAINTS.items()
    ]
    distinct_dfs = dict(zip(SERVING_CONSTRAINTS, run_concurrently(spark, *dedup_tasks)))
    loaded_dfs, stats = {}, {}

    def load_table(name: str) -> None:
        validated_df = validate_rows(
            distinct_dfs[name], SERVING_CONSTRAINTS[name], loaded_dfs
        )
        loaded_dfs[name], stats[name] = _write_validated_rows(
            validated_df, files.join(folder, name)
        )
        log.info("%s: %s", name, stats[name])

    sorter = TopologicalSorter(
        {
            n: constraints.references.values()
            for n, constraints in SERVING_CONSTRAINTS.items()
        }
    )
    sorter.prepare()
    while ready := sorter.get_ready():
        run_concurrently(spark, *(partial(load_table, name) for name in ready))
        sorter.done(*ready)
    return loaded_dfs, stats


def _write_validated_rows(
    validated_df: DataFrame, path: str
) -> tuple[DataFrame, TableLoadStats]:
    """Write loaded and rejected rows to separate partitions and collect row counts in one pass."""
    spark = validated_df.sparkSession
    observation = Observation()
    input_count = F.coalesce(F.sum("copies"), F.lit(0))
    outcome = F.when(F.col("reason").isNull(), _LOADED).otherwise(_REJECTED)
    observed_df = validated_df.observe(
        observation,
        input_count.alias("offered_rows"),
        (input_count - F.count("*")).alias("repeated_rows"),
        F.count("reason").alias("rejected_rows"),
    )
    output_df = observed_df.drop("copies").withColumn("outcome", outcome)
    output_df.write.partitionBy("outcome").parquet(path)
    # Save the schema, since an empty table has no data files to infer it from.
    files.write_text(spark, files.join(path, "_SCHEMA"), output_df.schema.toDDL())
    written_df = spark.read.schema(output_df.schema).parquet(path)
    return _filter_by_outcome(written_df, _LOADED), TableLoadStats(**observation.get)


def _filter_by_outcome(df: DataFrame, outcome: str) -> DataFrame:
    return df.filter(F.col("outcome") == outcome).drop("outcome")


def _build_load_summary(
    name: str, stats: TableLoadStats, loaded_df: DataFrame
) -> DataFrame:
    return loaded_df.agg(
        F.lit(name).alias("table_name"),
        *(
            F.lit(count).cast("bigint").alias(metric)
            for metric, count in vars(stats).items()
        ),
        F.count("*").alias("loaded_rows"),
    )
