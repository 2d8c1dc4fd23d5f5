"""Monthly demand per shop and item, and the model features derived from it."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import ATTRIBUTES, GROUP_AVERAGES, MONTH_KEY, SHOP_ITEM_KEY
from shelfcast.functions.dates import month_start
from shelfcast.functions.numbers import from_ticks, to_ticks, round_to_two_decimals
from shelfcast.functions.series import LAG_OFFSETS, lag_columns
from shelfcast.operators.catalogs import Catalogs
from shelfcast.operators.joins import as_lookup, join_null_safe
from shelfcast.operators.sales import sum_by_month
from shelfcast.runtime.tasks import task_count
from shelfcast.schemas import MONTHLY_FEATURES, MONTHLY_SALES


def monthly_totals(sales: DataFrame, aliases: DataFrame | None = None) -> DataFrame:
    """Sum sales by month, shop and item. Totals are unrounded and additive across uploads."""
    return sum_by_month(sales, _sales_measures(), aliases)


def monthly_activity(sales: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Compute ``monthly_totals`` without aliases, adding each key's first and last sale date.

    Sales are repartitioned before aggregation because one file split can hold millions of keys.
    If ``num_partitions`` is omitted, it is derived by counting the sales.
    """
    keys = [month_start("date").alias("year_month_date"), *SHOP_ITEM_KEY]
    repartitioned = sales.select(
        *keys, "date", "item_price", "item_cnt_day"
    ).repartition(num_partitions or task_count(sales), *MONTH_KEY)
    return repartitioned.groupBy(*MONTH_KEY).agg(
        *(F.sum(measure).alias(name) for name, measure in _sales_measures().items()),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
    )


def monthly_demand(totals: DataFrame) -> DataFrame:
    """Compute the unweighted mean price and net units from totals, rounded to two decimals."""
    return totals.select(
        *MONTH_KEY,
        "sale_rows",
        round_to_two_decimals("price_ticks", F.col("sale_rows")).alias("avg_price"),
        round_to_two_decimals("unit_ticks").alias("monthly_items"),
    )


def monthly_sales(totals: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Return monthly demand enriched with the month number and shop and item attributes."""
    return _add_catalog_attributes(monthly_demand(totals), catalogs).select(
        *MONTHLY_SALES.names
    )


def add_lag_features(monthly: DataFrame) -> DataFrame:
    """Add lags, rolling means and standard deviations, and the trend of ``monthly_items``.

    Offsets count rows, not calendar months. Windows are partitioned by shop and item, and stay
    small because each pair has one row per month.
    """
    window = Window.partitionBy(*SHOP_ITEM_KEY).orderBy("year_month_date")
    lags = {f"_back_{n}": F.lag("monthly_items", n).over(window) for n in LAG_OFFSETS}
    features = lag_columns(lambda n: f"_back_{n}")
    return monthly.withColumns(lags).withColumns(features).drop(*lags)


def group_averages(monthly: DataFrame) -> DataFrame:
    """Build a lookup from ``ATTRIBUTES`` to their ``GROUP_AVERAGES`` (mean units over all months).

    To avoid shuffling all rows into a few very large groups, the input is pre-aggregated to one
    row per attribute combination. All three means are computed from those subtotals.
    """
    subtotals = monthly.groupBy(*ATTRIBUTES).agg(
        F.sum(to_ticks("monthly_items")).alias("ticks"), F.count("*").alias("rows")
    )
    means = []
    for name, attributes in GROUP_AVERAGES.items():
        window = Window.partitionBy(*attributes)
        means.append(
            from_ticks(F.sum("ticks").over(window) / F.sum("rows").over(window)).alias(
                name
            )
        )
    return as_lookup(subtotals.select(*ATTRIBUTES, *means), "group-averages")


def add_group_averages(df: DataFrame, averages: DataFrame) -> DataFrame:
    """Join ``group_averages`` on the attribute columns, treating null as its own group."""
    return join_null_safe(df, averages, ATTRIBUTES)


def drop_net_returns(monthly: DataFrame) -> DataFrame:
    """Drop the months in which returns exceed units sold."""
    return monthly.filter(F.col("monthly_items") >= 0)


def monthly_features(
    totals: DataFrame, catalogs: Catalogs, averages: DataFrame | None = None
) -> DataFrame:
    """Build the training table. ``totals`` is read twice, so it should be materialized.

    Months with net returns are dropped, but still contribute to later lags and the group means.
    Pass ``averages`` to reuse precomputed ``group_averages`` of the same totals.
    """
    return _add_context_features(
        _build_monthly_lag_features(totals), totals, catalogs, averages
    )


def last_history(
    totals: DataFrame, catalogs: Catalogs, averages: DataFrame | None = None
) -> DataFrame:
    """Return the latest ``monthly_features`` row per shop and item, filtering before the joins."""
    latest = get_latest_rows(_build_monthly_lag_features(totals), in_order=True)
    return _add_context_features(latest, totals, catalogs, averages)


def get_latest_rows(monthly: DataFrame, in_order: bool = False) -> DataFrame:
    """Return the latest month's row for each shop and item.

    ``in_order`` avoids a sort when the input comes directly from ``add_lag_features``. Otherwise
    rows are ranked, which lets Spark drop most of them before the shuffle. The result is the same.
    """
    if in_order:
        oldest_first = Window.partitionBy(*SHOP_ITEM_KEY).orderBy("year_month_date")
        flagged = monthly.withColumn(
            "_is_last", F.lead(F.lit(False), 1, True).over(oldest_first)
        )
        return flagged.filter("_is_last").drop("_is_last")
    newest_first = Window.partitionBy(*SHOP_ITEM_KEY).orderBy(F.desc("year_month_date"))
    ranked = monthly.withColumn("_rank", F.row_number().over(newest_first))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def split_by_month(monthly: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    """Split rows into those on or before ``cutoff`` and those after it."""
    month = F.col("year_month_date")
    return monthly.filter(month <= cutoff), monthly.filter(month > cutoff)


def _sales_measures() -> dict[str, Column]:
    return {
        "sale_rows": F.lit(1),
        "price_ticks": to_ticks("item_price"),
        "unit_ticks": to_ticks("item_cnt_day"),
    }


def _build_monthly_lag_features(totals: DataFrame) -> DataFrame:
    # An item has one row per shop and month, so partitions are balanced. This shuffle of narrow rows
    # is reused by the windows and by the item catalog join when the catalog is too large to broadcast.
    by_item = monthly_demand(totals).repartition(task_count(totals), "item_id")
    return drop_net_returns(add_lag_features(by_item))


def _add_context_features(
    lag_features: DataFrame,
    totals: DataFrame,
    catalogs: Catalogs,
    averages: DataFrame | None,
) -> DataFrame:
    if averages is None:
        averages = group_averages(monthly_sales(totals, catalogs))
    enriched = _add_catalog_attributes(lag_features, catalogs)
    return add_group_averages(enriched, averages).select(*MONTHLY_FEATURES.names)


def _add_catalog_attributes(demand: DataFrame, catalogs: Catalogs) -> DataFrame:
    return catalogs.describe(demand).withColumn("month", F.month("year_month_date"))
