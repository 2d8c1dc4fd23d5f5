"""Incremental refresh of derived tables from sales uploads.

Each store persists the aggregates it needs, so applying an upload never rescans earlier sales and
writes only changed rows. Uploads have IDs and may arrive in any order. Applying one is idempotent:
a completed upload is skipped, and an interrupted one is completed on retry. The first upload is
the full history to date.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.columns import LAG_FEATURES, MONTH_KEY, SHOP_ITEM_KEY
from shelfcast.functions.labels import first_matching_label
from shelfcast.functions.numbers import round_to_two_decimals
from shelfcast.operators import monthly
from shelfcast.operators.catalogs import add_item_age, deduplicate_items, segment_shops
from shelfcast.operators.sales import add_up_months, combine_activity, sales_activity
from shelfcast.runtime import files
from shelfcast.runtime.scratch import materialize
from shelfcast.schemas import BIGINT, DATE, DOUBLE, MONTHLY_TOTALS, TEXT, table_schema
from shelfcast.sources.upserts import UpsertTable

KEPT = "kept"

_SHOP_ITEM_SCHEMA = table_schema(shop_id=BIGINT, item_id=BIGINT)
_LAG_FEATURE_SCHEMA = table_schema(
    year_month_date=DATE,
    shop_id=BIGINT,
    item_id=BIGINT,
    **dict.fromkeys(["unit_ticks", "monthly_items", *LAG_FEATURES], DOUBLE),
)
_STATE_COLUMNS = ["year_month_date", "avg_price", "monthly_items"]
_STATE_SCHEMA = table_schema(
    *_SHOP_ITEM_SCHEMA, year_month_date=DATE, avg_price=DOUBLE, monthly_items=DOUBLE
)
_ACTIVITY_SCHEMA = table_schema(
    *_SHOP_ITEM_SCHEMA,
    sale_rows=BIGINT,
    unit_ticks=DOUBLE,
    first_day=DATE,
    last_day=DATE,
)
_ENTITY_KEY = ["entity", "entity_id"]
_LABEL_SCHEMA = table_schema(entity=TEXT, entity_id=TEXT, label=TEXT)


class LagFeatureStore:
    """Stores lag features by month, shop and item."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(spark, folder, _LAG_FEATURE_SCHEMA, MONTH_KEY)

    def apply(self, upload_id: str, sales_df: DataFrame, aliases_df: DataFrame) -> None:
        """Merge valid sales, recomputing only their shop-item pairs from the first affected month."""
        if self._table.has_applied(upload_id):
            return
        totals_df = monthly.monthly_totals(sales_df, aliases_df).select(
            *MONTH_KEY,
            "unit_ticks",
            F.lit(True).alias("arrived"),
            F.lit(False).alias("stored"),
        )
        if not self._table.is_new():
            totals_df = self._with_stored_months(
                materialize(totals_df, "upload-totals")
            )
        cumulative_window = Window.partitionBy(*SHOP_ITEM_KEY).orderBy(
            "year_month_date"
        )
        changes_df = (
            monthly.add_lag_features(
                totals_df.withColumn(
                    "monthly_items", round_to_two_decimals("unit_ticks")
                )
            )
            .withColumn("affected", F.max("arrived").over(cumulative_window))
            .filter("affected")
            .withColumn(
                "action", F.when(F.col("stored"), "revised").otherwise("inserted")
            )
        )
        self._table.upsert(
            upload_id, changes_df.select(*_LAG_FEATURE_SCHEMA.names, "action")
        )

    def read(self) -> DataFrame:
        """Read the stored lag features."""
        return self._table.read().drop("unit_ticks")

    def report(self, upload_id: str) -> DataFrame:
        """Return the table with the upload's ``action`` per row: inserted, revised or kept."""
        actions_df = self._table.written_by(upload_id, action=TEXT).select(
            *MONTH_KEY, "action"
        )
        return self.read().join(actions_df, MONTH_KEY, "left").fillna(KEPT, ["action"])

    def _with_stored_months(self, incoming_df: DataFrame) -> DataFrame:
        stored_df = self._table.read_among(incoming_df.select(*SHOP_ITEM_KEY))
        flags = F.lit(False).alias("arrived"), F.lit(True).alias("stored")
        # Each pair has at most two rows per month, so the aggregation and window share one shuffle.
        return (
            incoming_df.unionByName(stored_df.select(*MONTH_KEY, "unit_ticks", *flags))
            .repartition(*SHOP_ITEM_KEY)
            .groupBy(*MONTH_KEY)
            .agg(
                F.sum("unit_ticks").alias("unit_ticks"),
                F.max("arrived").alias("arrived"),
                F.max("stored").alias("stored"),
            )
        )


class LastHistoryStore:
    """Stores the price and units of each shop-item pair's latest month without net returns.

    Later returns can make that month's total negative, reverting the pair's state to any earlier
    month, so all monthly totals are stored alongside the states.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._totals = UpsertTable(
            spark, files.join(folder, "totals"), MONTHLY_TOTALS, MONTH_KEY
        )
        self._states = UpsertTable(
            spark, files.join(folder, "states"), _STATE_SCHEMA, SHOP_ITEM_KEY
        )

    def apply(self, upload_id: str, sales_df: DataFrame, aliases_df: DataFrame) -> None:
        """Merge valid sales, then insert, update or delete the state of each affected pair."""
        if self._states.has_applied(upload_id):
            return
        self._totals.merge(
            upload_id, monthly.monthly_totals(sales_df, aliases_df), add_up_months
        )
        totals_df = self._totals.read()
        old_df = self.read()
        if not self._states.is_new():
            keys_df = self._totals.written_by(upload_id).select(*SHOP_ITEM_KEY)
            totals_df = self._totals.read_among(keys_df)
            old_df = self._states.read_among(keys_df)
        new_df = monthly.get_latest_rows(
            monthly.drop_net_returns(monthly.monthly_demand(totals_df))
        )
        joined_df = new_df.join(
            old_df.select(*SHOP_ITEM_KEY, F.struct(*_STATE_COLUMNS).alias("before")),
            SHOP_ITEM_KEY,
            "full",
        )
        action_conditions = {
            "inserted": F.col("before").isNull(),
            "deleted": F.col("year_month_date").isNull(),
            "updated": F.col("before") != F.struct(*_STATE_COLUMNS),
        }
        actions_df = joined_df.select(
            *_STATE_SCHEMA.names,
            first_matching_label(action_conditions, KEPT).alias("action"),
        )
        action = F.col("action")
        self._states.upsert(
            upload_id,
            actions_df.filter(action != KEPT),
            delete_where=action == "deleted",
        )

    def read(self) -> DataFrame:
        """Read the stored state of each shop-item pair."""
        return self._states.read()

    def report(self, upload_id: str) -> DataFrame:
        """Return each pair with a state before or after the latest upload, with its ``action``."""
        actions_df = self._states.written_by(upload_id, action=TEXT).select(
            *SHOP_ITEM_KEY, "action"
        )
        return (
            self.read().join(actions_df, SHOP_ITEM_KEY, "full").fillna(KEPT, ["action"])
        )


class LabelStore:
    """Stores item age and shop segment labels.

    An upload shifts the latest sale date and the segment boundaries, so any label can change. All
    labels are recomputed, but from one pre-aggregated row per shop-item pair.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._activity = UpsertTable(
            spark, files.join(folder, "activity"), _ACTIVITY_SCHEMA, SHOP_ITEM_KEY
        )
        self._labels = UpsertTable(
            spark, files.join(folder, "labels"), _LABEL_SCHEMA, _ENTITY_KEY
        )

    def apply(
        self,
        upload_id: str,
        sales_df: DataFrame,
        items_df: DataFrame,
        shops_df: DataFrame,
    ) -> None:
        """Merge valid sales, then sync the labels with the sales and the raw item and shop tables."""
        if self._labels.has_applied(upload_id):
            return
        self._activity.merge(upload_id, sales_activity(sales_df), combine_activity)
        activity_df = self._activity.read()
        ages_df = _select_labels(
            add_item_age(deduplicate_items(items_df), activity_df), "item", "item_age"
        )
        segments_df = _select_labels(
            segment_shops(shops_df, activity_df), "shop", "segment"
        )
        new_df = ages_df.union(segments_df).withColumn("listed", F.lit(True))
        old_df = (
            self.read()
            .withColumnRenamed("label", "old_label")
            .withColumn("known", F.lit(True))
        )
        is_delisted = F.col("listed").isNull()
        changes_df = new_df.join(old_df, _ENTITY_KEY, "full").filter(
            F.col("known").isNull() | is_delisted | _is_label_changed()
        )
        self._labels.upsert(upload_id, changes_df, delete_where=is_delisted)

    def read(self) -> DataFrame:
        """Read the stored labels."""
        return self._labels.read()

    def report(self, upload_id: str) -> DataFrame:
        """Return the old and new values of the labels changed by an upload."""
        changes_df = self._labels.written_by(upload_id, old_label=TEXT).filter(
            _is_label_changed()
        )
        return changes_df.select(
            *_ENTITY_KEY, "old_label", F.col("label").alias("new_label")
        )


def _select_labels(catalog_df: DataFrame, entity: str, label_col: str) -> DataFrame:
    entity_id = F.col(f"{entity}_id").cast("string")
    return catalog_df.select(F.lit(entity), entity_id, label_col).toDF(
        *_LABEL_SCHEMA.names
    )


def _is_label_changed() -> Column:
    return ~F.col("label").eqNullSafe(F.col("old_label"))
