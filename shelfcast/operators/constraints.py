"""Primary key, foreign key, not-null and length constraint checks for the seven serving tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.labels import first_matching_label
from shelfcast.operators.catalogs import Catalogs
from shelfcast.operators.joins import as_lookup, flag_known_ids
from shelfcast.runtime.scratch import materialize


@dataclass(frozen=True)
class TableConstraints:
    """Constraints on one table. ``references`` maps each foreign key column to its parent table."""

    primary_key: str
    required: tuple[str, ...]
    max_lengths: Mapping[str, int]
    references: Mapping[str, str] = field(default_factory=dict)

    def column_breaches(self) -> dict[tuple[str, str], Column]:
        """Return the violation condition for each (column, rule) pair."""
        null_violations = {
            (name, "not_null"): F.col(name).isNull() for name in self.required
        }
        length_violations = {
            (name, "max_length"): F.length(F.col(name).cast("string")) > max_length
            for name, max_length in self.max_lengths.items()
        }
        return null_violations | length_violations


# The serving schema, parent tables first. Lengths are in code points, with ids as decimal strings.
SERVING_CONSTRAINTS = {
    "categories": TableConstraints(
        primary_key="category_id",
        required=(
            "category_id",
            "general_category",
            "main_category",
            "sub_category",
            "device",
        ),
        max_lengths={
            "category_id": 10,
            "general_category": 100,
            "main_category": 100,
            "sub_category": 100,
            "device": 100,
        },
    ),
    "shops": TableConstraints(
        primary_key="shop_id",
        required=("shop_id", "shop_name", "region", "macro_region", "segment"),
        max_lengths={
            "shop_id": 10,
            "shop_name": 100,
            "region": 100,
            "macro_region": 100,
            "segment": 100,
        },
    ),
    "items": TableConstraints(
        primary_key="item_id",
        required=("item_id", "category_id", "item_name", "item_age"),
        max_lengths={
            "item_id": 10,
            "category_id": 10,
            "item_name": 100,
            "item_age": 100,
        },
        references={"category_id": "categories"},
    ),
    "predictions": TableConstraints(
        primary_key="id",
        required=("id", "item_id", "shop_id", "region"),
        max_lengths={"item_id": 10, "shop_id": 10, "category_id": 10, "region": 100},
        references={
            "item_id": "items",
            "shop_id": "shops",
            "category_id": "categories",
        },
    ),
    "feedback": TableConstraints(
        primary_key="event_id",
        required=("event_id", "issue_type", "severity", "region"),
        max_lengths={
            "event_id": 10,
            "issue_type": 200,
            "severity": 100,
            "description": 500,
            "region": 100,
            "item_id": 10,
            "category_id": 10,
        },
        references={"item_id": "items", "category_id": "categories"},
    ),
    "model_evaluation": TableConstraints(
        primary_key="id",
        required=("id", "category_id", "model_id", "mape", "mse", "mae"),
        max_lengths={"category_id": 10, "model_id": 200},
        references={"category_id": "categories"},
    ),
    "system_events": TableConstraints(
        primary_key="sys_event_id",
        required=("sys_event_id", "datetime", "model_id", "duration_ms"),
        max_lengths={
            "sys_event_id": 10,
            "model_id": 100,
            "event_type": 50,
            "service": 100,
        },
    ),
}


def to_serving_catalogs(catalogs: Catalogs) -> dict[str, DataFrame]:
    """Map the catalogs to the table and column names of the serving schema."""
    column_mapping = {"item_category_id": "category_id"}
    return {
        "categories": catalogs.categories.drop("item_category_name").withColumnsRenamed(
            column_mapping
        ),
        "shops": catalogs.shops,
        "items": catalogs.items.withColumnsRenamed(column_mapping),
    }


def repeated_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate primary keys. ``distinct_rows`` greater than 1 indicates conflicting rows."""

    def find_duplicate_keys(name: str, df: DataFrame) -> DataFrame:
        key = F.col(SERVING_CONSTRAINTS[name].primary_key)
        return (
            _count_duplicates(df.filter(key.isNotNull()))
            .groupBy(key.cast("string").alias("key_value"))
            .agg(
                F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")
            )
            .filter(F.col("row_count") > 1)
            .select(F.lit(name).alias("table_name"), "*")
        )

    return _union(find_duplicate_keys(name, df) for name, df in tables.items())


def find_foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find foreign key values missing from their parent table, with the number of orphaned rows.

    Each table is scanned once for all its foreign keys. Values are aggregated before the join, so
    a hot key contributes only one row to it.
    """
    foreign_keys = {name: SERVING_CONSTRAINTS[name].references for name in tables}
    parents = sorted(
        {
            parent
            for references in foreign_keys.values()
            for parent in references.values()
        }
    )

    def select_foreign_keys(name: str) -> DataFrame:
        key_structs = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(parent).alias("parent"),
                F.col(column).cast("bigint").alias("id"),
            )
            for column, parent in foreign_keys[name].items()
        ]
        return tables[name].select(
            F.lit(name).alias("table_name"), F.inline(F.array(*key_structs))
        )

    def select_primary_keys(parent: str) -> DataFrame:
        key = F.col(SERVING_CONSTRAINTS[parent].primary_key).cast("bigint")
        return tables[parent].select(F.lit(parent).alias("parent"), key.alias("id"))

    return (
        _union(select_foreign_keys(name) for name in tables if foreign_keys[name])
        .filter(F.col("id").isNotNull())
        .groupBy("table_name", "column_name", "parent", "id")
        .agg(F.count("*").alias("row_count"))
        .join(_union(map(select_primary_keys, parents)), ["parent", "id"], "left_anti")
        .select(
            "table_name", "column_name", F.col("id").alias("missing_id"), "row_count"
        )
    )


def broken_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that violate each not-null or length constraint, in one scan per table."""

    def count_violations(name: str, df: DataFrame) -> DataFrame:
        count_structs = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.count_if(is_violated).alias("row_count"),
            )
            for (column, rule), is_violated in SERVING_CONSTRAINTS[name]
            .column_breaches()
            .items()
        ]
        violation_counts = df.agg(F.array(*count_structs).alias("counts"))
        return violation_counts.select(
            F.lit(name).alias("table_name"), F.inline("counts")
        )

    return _union(count_violations(name, df) for name, df in tables.items()).filter(
        F.col("row_count") > 0
    )


def distinct_rows(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows, adding a ``copies`` count and a ``contested`` flag for key conflicts.

    A key conflicts when different rows share it. Conflicts are aggregated and joined back, since a
    window would shuffle all rows of a hot key into one task.
    """
    deduplicated = materialize(_count_duplicates(rows), "distinct-rows")
    conflicting_keys = (
        deduplicated.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    return flag_known_ids(
        deduplicated, key, as_lookup(conflicting_keys, "contested-keys"), "contested"
    )


def validate_rows(
    df: DataFrame, constraints: TableConstraints, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``reason`` to the output of ``distinct_rows``: the first violated constraint, or null."""
    violations = {f"primary_key:{constraints.primary_key}": F.col("contested")}
    for (column, rule), is_violated in constraints.column_breaches().items():
        violations[f"{rule}:{column}"] = is_violated
    flagged = df
    for column, parent in constraints.references.items():
        parent_keys = parents[parent].select(SERVING_CONSTRAINTS[parent].primary_key)
        flagged = flag_known_ids(flagged, column, parent_keys, f"_has_{column}")
        violations[f"foreign_key:{column}"] = F.col(column).isNotNull() & ~F.col(
            f"_has_{column}"
        )
    return flagged.select(
        *df.columns, first_matching_label(violations).alias("reason")
    ).drop("contested")


def validate_predictions(predictions: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Add a rejection ``reason`` to incoming predictions, which is null for valid rows.

    A prediction requires a region and a known shop and item; its category, if any, must be known.
    """
    df = flag_known_ids(
        predictions, "shop_id", catalogs.shops.select("shop_id"), "_shop"
    )
    df = flag_known_ids(df, "item_id", catalogs.items.select("item_id"), "_item")
    df = flag_known_ids(
        df, "category_id", catalogs.categories.select("item_category_id"), "_kind"
    )
    violations = {
        "missing_region": F.col("region").isNull(),
        "unknown_shop": ~F.col("_shop"),
        "unknown_item": ~F.col("_item"),
        "unknown_category": F.col("category_id").isNotNull() & ~F.col("_kind"),
    }
    return df.select(
        *predictions.columns, first_matching_label(violations).alias("reason")
    )


def _count_duplicates(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
