"""Validation and aggregation of daily sales."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfcast.columns import MONTH_KEY, SHOP_ITEM_KEY
from shelfcast.functions.dates import timestamp_literal, month_start, parse_date
from shelfcast.functions.labels import first_matching_label
from shelfcast.functions.numbers import is_finite, to_ticks
from shelfcast.operators.joins import as_lookup, broadcast_if_small, fits_broadcast

INVALID_REASONS = ("bad_date", "missing_id", "bad_number")


def with_parsed_date(raw: DataFrame, output_column: str = "date") -> DataFrame:
    """Parse the raw ``date`` into ``output_column``, which is null if parsing fails."""
    # The explode stops the optimizer from inlining the parse expression into every filter on the
    # column. Parsing accounts for half the cost of scanning the sales.
    return raw.withColumn(output_column, F.explode_outer(F.array(parse_date("date"))))


def invalid_reason(date_column: str = "date") -> Column:
    """Return the first of ``INVALID_REASONS`` that applies, or null. Expects a parsed date column."""
    return first_matching_label(
        dict(
            zip(
                INVALID_REASONS,
                (F.col(date_column).isNull(), ~_has_ids(), ~_has_finite_measures()),
            )
        )
    )


def valid_sales(raw: DataFrame) -> DataFrame:
    """Return the valid rows with ``date`` parsed. Duplicates and unknown ids are kept."""
    return with_parsed_date(raw.filter(_has_ids() & _has_finite_measures())).filter(
        F.col("date").isNotNull()
    )


def invalid_sales(raw: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with their raw values and a ``reason`` column."""
    validated = with_parsed_date(raw, "day").withColumn("reason", invalid_reason("day"))
    return validated.filter(F.col("reason").isNotNull()).drop("day")


def split_by_upload(
    sales: DataFrame, cutoff: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """Split sales into those uploaded before ``cutoff`` and those uploaded at or after it."""
    is_before_cutoff = F.col("uploaded_at") < timestamp_literal(cutoff)
    return sales.filter(is_before_cutoff), sales.filter(~is_before_cutoff)


def apply_aliases(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace ``item_id`` with its direct alias target. Alias chains are not followed."""
    joined = rows.join(aliases.select("item_id", "target_id"), "item_id", "left")
    return joined.withColumn("item_id", F.coalesce("target_id", "item_id")).select(
        *rows.columns
    )


def amounts_by_month(
    sales: DataFrame, measures: Mapping[str, Column], aliases: DataFrame | None = None
) -> DataFrame:
    """Select ``measures`` keyed by month, shop and item, with aliases applied. Keys may repeat.

    A small alias table is broadcast. A large one would require shuffling every sale by item, so
    sales are pre-aggregated by their original ids. This limits skew: even the best-selling item
    has only one row per shop and month.
    """
    rows = sales.select(
        month_start("date").alias("year_month_date"),
        *SHOP_ITEM_KEY,
        *(measure.alias(name) for name, measure in measures.items()),
    )
    if aliases is None:
        return rows
    if fits_broadcast(aliases):
        return apply_aliases(rows, F.broadcast(aliases))
    return apply_aliases(add_up_months(rows), aliases)


def add_up_months(rows: DataFrame) -> DataFrame:
    """Group by month, shop and item, and sum all other columns."""
    measure_columns = [name for name in rows.columns if name not in MONTH_KEY]
    return rows.groupBy(*MONTH_KEY).agg(
        *(F.sum(name).alias(name) for name in measure_columns)
    )


def merge_aliased_months(totals: DataFrame, aliases: DataFrame) -> DataFrame:
    """Apply aliases to materialized totals with one row per month, shop and item.

    Only keys of aliases and their targets can collide, so only those rows are re-aggregated.
    """
    ids = aliases.select(F.explode(F.array("item_id", "target_id")).alias("item_id"))
    affected_ids = as_lookup(ids.distinct(), "alias-ids")
    remapped = apply_aliases(
        totals.join(affected_ids, "item_id", "semi"), broadcast_if_small(aliases)
    )
    return add_up_months(remapped).unionByName(
        totals.join(affected_ids, "item_id", "anti")
    )


def sum_by_month(
    sales: DataFrame, measures: Mapping[str, Column], aliases: DataFrame | None = None
) -> DataFrame:
    """Sum ``measures`` by month, shop and item, with aliases applied."""
    return add_up_months(amounts_by_month(sales, measures, aliases))


def sales_activity(
    sales: DataFrame, id_columns: Sequence[str] = tuple(SHOP_ITEM_KEY)
) -> DataFrame:
    """Compute row count, units and first and last sale date per shop and per item in one scan.

    Each row is grouped by one of ``id_columns`` and has null in the other. Aliases are not applied.
    """
    return sales.groupingSets([[name] for name in id_columns], *id_columns).agg(
        F.count("*").alias("sale_rows"),
        F.sum(to_ticks("item_cnt_day")).alias("unit_ticks"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )


def combine_activity(parts: DataFrame) -> DataFrame:
    """Merge the partial ``sales_activity`` aggregates of multiple uploads."""
    return _aggregate_activity(parts.groupBy(*SHOP_ITEM_KEY))


def activity_from_monthly_totals(totals: DataFrame) -> DataFrame:
    """Compute ``sales_activity`` from sales already aggregated by month, shop and item."""
    return _aggregate_activity(
        totals.groupingSets([[name] for name in SHOP_ITEM_KEY], *SHOP_ITEM_KEY)
    )


def _aggregate_activity(parts: GroupedData) -> DataFrame:
    return parts.agg(
        F.sum("sale_rows").alias("sale_rows"),
        F.sum("unit_ticks").alias("unit_ticks"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def _has_ids() -> Column:
    return F.col("shop_id").isNotNull() & F.col("item_id").isNotNull()


def _has_finite_measures() -> Column:
    return is_finite("item_price") & is_finite("item_cnt_day")
