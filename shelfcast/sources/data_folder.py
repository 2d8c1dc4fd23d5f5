"""Access to a folder of input tables and the tables commonly derived from them."""

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import next_month_start
from shelfcast.operators import monthly
from shelfcast.operators.catalogs import Catalogs, deduplicate_items
from shelfcast.operators.forecasts import current_forecasts
from shelfcast.operators.sales import (
    activity_from_monthly_totals,
    merge_aliased_months,
    valid_sales,
)
from shelfcast.runtime.scratch import materialize
from shelfcast.runtime.session import run_concurrently
from shelfcast.runtime.tasks import task_count
from shelfcast.schemas import INPUT_TABLES
from shelfcast.sources.parquet import read_table, stream_files, table_path

# Maps each directly loaded serving table to its source input table.
SERVING_SOURCES = {
    "predictions": "past_predictions",
    "feedback": "feedback",
    "model_evaluation": "past_evaluations",
    "system_events": "system_events",
}


class DataFolder:
    """A folder with a ``<name>.parquet`` file or subfolder for each of ``schemas.INPUT_TABLES``.

    Tables are read lazily and derived tables are memoized. IDs keep their numeric types.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.folder, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a file stream."""
        return stream_files(
            self.spark, table_path(self.folder, name), INPUT_TABLES[name]
        )

    @cached_property
    def sales(self) -> DataFrame:
        """Valid sales with their original item IDs, before alias resolution."""
        return valid_sales(self.table("sales_raw"))

    @cached_property
    def sales_tasks(self) -> int:
        """The number of tasks needed to process the sales, based on file row counts."""
        return task_count(self.table("sales_raw"))

    @cached_property
    def aliases(self) -> DataFrame:
        """The manually maintained mapping of duplicate items."""
        return self.table("item_aliases")

    @cached_property
    def catalog_keys(self) -> Catalogs:
        """Catalogs without derived attributes, for key and referential integrity checks."""
        deduplicated_items = deduplicate_items(self.table("items_raw"))
        return Catalogs(
            deduplicated_items,
            self.table("item_categories_raw"),
            self.table("shops_raw"),
        )

    @cached_property
    def listed_catalogs(self) -> Catalogs:
        """Catalogs without item ages and shop segments, which require a scan of the sales."""
        table_names = ("items_raw", "item_categories_raw", "shops_raw", "label_rules")
        return Catalogs.from_listings(*map(self.table, table_names))

    @cached_property
    def catalogs(self) -> Catalogs:
        """Catalogs with all derived attributes."""
        return self.listed_catalogs.with_sales_labels(self.sales)

    @cached_property
    def augmented_sales(self) -> DataFrame:
        """Valid sales with item aliases resolved, enriched with all catalog attributes."""
        return self.catalogs.augment(self.sales.drop("uploaded_at"), self.aliases)

    @cached_property
    def monthly_totals(self) -> DataFrame:
        """Unrounded sums by month, shop and item, after alias resolution."""
        return monthly.monthly_totals(self.sales, self.aliases)

    @cached_property
    def monthly_demand(self) -> DataFrame:
        """Mean price and net units by month, shop and item, after alias resolution."""
        return monthly.monthly_demand(self.monthly_totals)

    @cached_property
    def stored_totals(self) -> DataFrame:
        """``monthly_totals`` materialized as a scratch table, for plans that reuse it."""
        return materialize(self.monthly_totals, "monthly-totals")

    @cached_property
    def monthly_sales(self) -> DataFrame:
        """Monthly demand enriched with catalog attributes."""
        return monthly.monthly_sales(*self.totals_and_catalogs)

    @cached_property
    def group_averages(self) -> DataFrame:
        """The lookup table of mean monthly units by attribute group."""
        return monthly.group_averages(self.monthly_sales)

    @cached_property
    def monthly_features(self) -> DataFrame:
        """The training table without outlier removal."""
        return monthly.monthly_features(*self.totals_and_catalogs, self.group_averages)

    @cached_property
    def last_history(self) -> DataFrame:
        """The latest row of the training table for each shop-item pair."""
        return monthly.last_history(*self.totals_and_catalogs, self.group_averages)

    @cached_property
    def stored_features(self) -> DataFrame:
        """``monthly_features`` materialized as a scratch table, for plans that reuse it."""
        return materialize(self.monthly_features, "monthly-features")

    @cached_property
    def current_forecasts(self) -> DataFrame:
        """The latest stored prediction for each month, shop and item."""
        return current_forecasts(self.table("past_predictions"))

    @cached_property
    def forecast_date(self) -> dt.date:
        """The first day of the month following the latest month in the training table."""
        demand_df = monthly.drop_net_returns(
            monthly.monthly_demand(self.totals_and_catalogs[0])
        )
        return demand_df.agg(next_month_start(F.max("year_month_date"))).first()[0]

    @cached_property
    def latest_upload(self) -> dt.datetime:
        """The upload timestamp of the most recent sales file."""
        micros = (
            self.table("sales_raw").agg(F.unix_micros(F.max("uploaded_at"))).first()[0]
        )
        epoch = dt.datetime.fromtimestamp(0, dt.timezone.utc)
        return epoch + dt.timedelta(microseconds=micros or 0)

    @cached_property
    def totals_and_catalogs(self) -> tuple[DataFrame, Catalogs]:
        """Materialized monthly totals and complete catalogs, built from one scan of the sales."""
        activity_df = monthly.monthly_activity(self.sales, self.sales_tasks)
        materialized_df = materialize(activity_df, "monthly-activity")
        totals_df = merge_aliased_months(
            materialized_df.drop("first_day", "last_day"), self.aliases
        )
        totals_df, self.catalogs = run_concurrently(
            self.spark,
            lambda: materialize(totals_df, "monthly-totals"),
            lambda: self.listed_catalogs.with_activity(
                activity_from_monthly_totals(materialized_df)
            ).prepare(),
        )
        return totals_df, self.catalogs
