"""Raw data quality audits: invalid rows, unmatched catalog ids and cross-layer reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import SHOP_ITEM_KEY
from shelfcast.functions.dates import month_index, to_utc_date
from shelfcast.functions.labels import first_matching_label
from shelfcast.functions.numbers import (
    from_ticks,
    stable_sum,
    to_ticks,
    round_to_two_decimals,
)
from shelfcast.functions.text import normalize_item_name
from shelfcast.operators.catalogs import deduplicate_items
from shelfcast.operators.identity import resolve_alias_chains
from shelfcast.operators.joins import join_null_safe, flag_known_ids
from shelfcast.operators.sales import (
    INVALID_REASONS,
    apply_aliases,
    invalid_reason,
    sales_activity,
    sum_by_month,
    with_parsed_date,
)
from shelfcast.runtime.scratch import materialize
from shelfcast.runtime.tasks import task_count
from shelfcast.schemas import SALES_FILE

# A file arrives in the month after its sales, so rows from any earlier month are late-arriving.
_LATE_THRESHOLD_MONTHS = 2


def upload_quality(raw_sales: DataFrame) -> DataFrame:
    """Count the invalid, valid, late-arriving and duplicate rows in each upload."""
    # Duplicates are rare, so map-side aggregation would only hold a whole file in memory.
    # With a floating-point partition key, Spark would reshuffle for the count and for the window.
    repartitioned = raw_sales.repartition(task_count(raw_sales), "date", *SHOP_ITEM_KEY)
    deduplicated = repartitioned.groupBy(*SALES_FILE.names, "uploaded_at").agg(
        F.count("*").alias("copies")
    )
    # Rows are now deduplicated within each upload, so window partitions stay small.
    first_upload = F.min("uploaded_at").over(Window.partitionBy(*SALES_FILE.names))
    parsed = with_parsed_date(
        deduplicated.withColumn("first_upload", first_upload), "day"
    )
    is_valid = invalid_reason("day").isNull()
    delay_months = month_index(to_utc_date("uploaded_at")) - month_index("day")
    first_seen_count = F.count_if(
        is_valid & (F.col("uploaded_at") == F.col("first_upload"))
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return parsed.groupBy("uploaded_at").agg(
        F.sum("copies").alias("row_count"),
        *(
            count_where(invalid_reason("day") == name).alias(name)
            for name in INVALID_REASONS
        ),
        count_where(is_valid).alias("valid_rows"),
        count_where(is_valid & (delay_months >= _LATE_THRESHOLD_MONTHS)).alias(
            "late_rows"
        ),
        (count_where(is_valid) - first_seen_count).alias("repeated_rows"),
    )


def unmatched_sales(
    sales: DataFrame,
    aliases: DataFrame,
    items: DataFrame,
    categories: DataFrame,
    shops: DataFrame,
) -> DataFrame:
    """Find shops and items whose sales can't be enriched from the raw catalogs, with the reason."""
    activity = materialize(sales_activity(sales), "activity")
    volume_cols = ["sale_rows", from_ticks("unit_ticks").alias("units")]

    by_shop = (
        activity.filter(F.col("shop_id").isNotNull())
        .join(shops, "shop_id", "left_anti")
        .select(
            F.lit("unknown_shop").alias("reason"),
            F.col("shop_id").alias("entity_id"),
            *volume_cols,
        )
    )

    item_sales = (
        apply_aliases(activity.filter(F.col("item_id").isNotNull()), aliases)
        .groupBy("item_id")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.sum("unit_ticks").alias("unit_ticks"),
        )
        .join(items.withColumn("listed", F.lit(True)), "item_id", "left")
    )
    item_sales = flag_known_ids(
        item_sales, "item_id", deduplicate_items(items).select("item_id"), "kept"
    )
    item_sales = flag_known_ids(
        item_sales, "item_category_id", categories.select("item_category_id"), "classed"
    )
    reason = first_matching_label(
        {
            "unknown_item": F.col("listed").isNull(),
            "dropped_duplicate": ~F.col("kept"),
            "unknown_category": ~F.col("classed"),
        }
    )
    by_item = item_sales.select(
        reason.alias("reason"), F.col("item_id").alias("entity_id"), *volume_cols
    )
    return by_shop.unionByName(by_item.filter(F.col("reason").isNotNull()))


def near_duplicate_items(items: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find items with the same category and normalized name, and suggest an id to merge into."""
    match_keys = ["name", "item_category_id"]
    normalized = items.select(
        "item_id", "item_category_id", normalize_item_name("item_name").alias("name")
    )
    normalized = normalized.filter(F.col("name") != "")
    groups = normalized.groupBy(*match_keys).agg(
        F.min(F.col("item_id").cast("string")).cast("bigint").alias("suggested_id"),
        F.count("*").alias("group_size"),
    )
    duplicates = join_null_safe(
        normalized, groups.filter(F.col("group_size") > 1), match_keys, "inner"
    )
    return flag_known_ids(
        duplicates, "item_id", aliases.select("item_id"), "has_alias"
    ).drop(*match_keys)


def find_invalid_aliases(
    aliases: DataFrame, items: DataFrame, sales: DataFrame
) -> DataFrame:
    """Find aliases that don't resolve to a canonical catalog item in a single hop.

    ``final_id`` is the end of the alias chain, and ``sale_rows`` counts the affected sales rows.
    """
    resolved = resolve_alias_chains(aliases).withColumnRenamed("target_id", "final_id")
    sale_counts = sales.groupBy("item_id").agg(F.count("*").alias("sale_rows"))
    df = (
        aliases.join(resolved, "item_id")
        .join(sale_counts, "item_id", "left")
        .fillna(0, ["sale_rows"])
    )
    # The end of a chain has no alias unless it is part of a cycle.
    df = flag_known_ids(df, "final_id", aliases.select("item_id"), "endless")
    df = flag_known_ids(df, "target_id", items.select("item_id"), "listed")
    df = flag_known_ids(
        df, "target_id", deduplicate_items(items).select("item_id"), "kept"
    )
    violations = {
        "loop": F.col("endless"),
        "chain": F.col("final_id") != F.col("target_id"),
        "unknown_target": ~F.col("listed"),
        "dropped_target": ~F.col("kept"),
    }
    invalid_aliases = df.withColumn("fault", first_matching_label(violations)).filter(
        F.col("fault").isNotNull()
    )
    return invalid_aliases.select(
        "item_id", "target_id", "fault", "final_id", "sale_rows"
    )


def reconcile_layers(raw_sales: DataFrame, aliases: DataFrame) -> DataFrame:
    """Reconcile monthly row counts and units from raw sales to the training table in one scan.

    Invalid rows are aggregated with a null shop and item, so they count only towards the raw
    rows. Rows with an unparseable date have a null month.
    """
    is_valid_sale = invalid_reason().isNull()
    masked = with_parsed_date(raw_sales).withColumns(
        {
            name: F.when(is_valid_sale, F.col(name))
            for name in [*SHOP_ITEM_KEY, "item_cnt_day"]
        }
    )
    measures = {"rows": F.lit(1), "unit_ticks": to_ticks("item_cnt_day")}
    monthly_sales = sum_by_month(masked, measures, aliases).withColumn(
        "units", round_to_two_decimals("unit_ticks")
    )
    is_valid_group = F.col("shop_id").isNotNull()
    units = F.col("units")
    totals = monthly_sales.groupBy("year_month_date").agg(
        F.sum("rows").alias("raw_rows"),
        F.sum(F.when(is_valid_group, F.col("rows"))).alias("valid_rows"),
        F.count_if(is_valid_group).alias("monthly_rows"),
        F.count_if(units < 0).alias("negative_rows"),
        from_ticks(F.sum("unit_ticks")).alias("valid_units"),
        stable_sum(F.when(units < 0, units)).alias("negative_units"),
        stable_sum(F.when(units >= 0, units)).alias("training_units"),
    )
    return totals.fillna(0)
