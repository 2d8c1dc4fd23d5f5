"""Build the item, category and shop catalogs and enrich DataFrames with their attributes."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_start
from shelfcast.functions.labels import SEGMENT_QUANTILES, item_age, shop_segment
from shelfcast.functions.text import extract_category_part, extract_town
from shelfcast.operators.joins import AttributeLookup
from shelfcast.operators.sales import sales_activity
from shelfcast.runtime.scratch import materialize
from shelfcast.runtime.session import run_concurrently

OTHER_REGION = "Other"
OTHER_DEVICE = "other"


def add_shop_regions(shops: DataFrame, rules: DataFrame) -> DataFrame:
    """Derive ``region`` from the shop name and map it to a ``macro_region``."""
    town = extract_town("shop_name")
    with_region = _apply_label_rules(shops, rules, "region", of=town, otherwise=town)
    return _apply_label_rules(
        with_region,
        rules,
        "macro_region",
        of=F.col("region"),
        otherwise=F.lit(OTHER_REGION),
    )


def segment_shops(shops: DataFrame, activity: DataFrame) -> DataFrame:
    """Add ``segment``, the shop's quantile bucket by units sold.

    Quantiles cover all shops with sales, including those missing from the catalog. Tied thresholds
    resolve to the lowest of their labels. A shop without sales has a null segment.
    """
    volumes = activity.filter(F.col("shop_id").isNotNull())
    thresholds = volumes.agg(
        F.percentile("unit_ticks", list(SEGMENT_QUANTILES.values()))
    ).scalar()
    segments = volumes.select(
        "shop_id", shop_segment(F.col("unit_ticks"), thresholds).alias("segment")
    )
    return shops.join(segments, "shop_id", "left")


def classify_categories(categories: DataFrame, rules: DataFrame) -> DataFrame:
    """Parse each category name into main category, general category, subcategory and device."""
    first_part, second_part = (
        extract_category_part("item_category_name", index) for index in (0, 1)
    )
    main_category = F.col("main_category")
    default_label = F.lit(OTHER_DEVICE)
    df = _apply_label_rules(
        categories, rules, "main_category", of=first_part, otherwise=first_part
    )
    df = _apply_label_rules(
        df, rules, "general_category", of=main_category, otherwise=main_category
    )
    df = df.withColumn("sub_category", F.coalesce(second_part, default_label))
    return _apply_label_rules(
        df, rules, "device", of=second_part, otherwise=default_label
    )


def deduplicate_items(items: DataFrame) -> DataFrame:
    """Deduplicate by name and category, keeping the lexicographically smallest id ('10' < '9')."""
    canonical_id = F.min(F.col("item_id").cast("string")).cast(
        items.schema["item_id"].dataType
    )
    deduplicated = items.groupBy("item_name", "item_category_id").agg(
        canonical_id.alias("item_id")
    )
    return deduplicated.select("item_id", "item_name", "item_category_id")


def add_item_age(items: DataFrame, activity: DataFrame) -> DataFrame:
    """Add ``item_age``, measured from the item's first sale to the latest sale of any item."""
    latest_sale_date = activity.agg(F.max("last_day")).scalar()
    first_sale_dates = activity.filter(F.col("item_id").isNotNull()).select(
        "item_id", "first_day"
    )
    return (
        items.join(first_sale_dates, "item_id", "left")
        .withColumn("item_age", item_age(F.datediff(latest_sale_date, "first_day")))
        .drop("first_day")
    )


@dataclass(frozen=True)
class Catalogs:
    """The item, category and shop dimension tables, each with one row per id."""

    items: DataFrame
    categories: DataFrame
    shops: DataFrame

    @classmethod
    def from_listings(
        cls, items: DataFrame, categories: DataFrame, shops: DataFrame, rules: DataFrame
    ) -> "Catalogs":
        """Build the catalogs from the raw listings, without reading any sales."""
        return cls(
            items=deduplicate_items(items),
            categories=classify_categories(categories, rules),
            shops=add_shop_regions(shops, rules),
        )

    def with_sales_labels(self, sales: DataFrame) -> "Catalogs":
        """Add item ages and shop segments in a single scan of the valid sales."""
        return self.with_activity(sales_activity(sales))

    def with_activity(self, activity: DataFrame) -> "Catalogs":
        """Add item ages and shop segments from the output of ``sales_activity``."""
        activity = materialize(activity, "activity")
        return Catalogs(
            add_item_age(self.items, activity),
            self.categories,
            segment_shops(self.shops, activity),
        )

    def prepare(self) -> "Catalogs":
        """Eagerly build the lookups that ``describe`` would otherwise build on first use."""
        _ = self._lookups
        return self

    def describe(self, df: DataFrame) -> DataFrame:
        """Enrich each row with its item, category and shop attributes, or nulls if unmatched."""
        item_lookup, shop_lookup = self._lookups
        return shop_lookup.attach(item_lookup.attach(df))

    def augment(self, sales: DataFrame, aliases: DataFrame) -> DataFrame:
        """Remap each sale's item id to its alias target, then add its month and all attributes.

        Aliases, items and categories are pre-joined into one lookup keyed by the original item id,
        so the sales are shuffled at most once regardless of the size of those tables. Also supports
        streaming DataFrames.
        """
        items = self._item_attributes()
        id_mapping = items.select("item_id").join(aliases, "item_id", "full")
        id_mapping = id_mapping.select(
            "item_id", F.coalesce("target_id", "item_id").alias("target_id")
        )
        resolved_items = id_mapping.join(
            items.withColumnRenamed("item_id", "target_id"), "target_id", "left"
        )
        # Keep target_id only for aliased items, so that all other items can share attribute rows.
        resolved_items = resolved_items.withColumn(
            "target_id", F.nullif("target_id", "item_id")
        )
        items, shops = self._with_shop_lookup(resolved_items)

        with_month = sales.withColumn("year_month_date", month_start("date"))
        enriched = shops.attach(items.attach(with_month))
        remapped = enriched.withColumn(
            "item_id", F.coalesce("target_id", "item_id")
        ).drop("target_id")
        return remapped.select(*dict.fromkeys([*with_month.columns, *remapped.columns]))

    @cached_property
    def _lookups(self) -> list[AttributeLookup]:
        return self._with_shop_lookup(self._item_attributes())

    def _item_attributes(self) -> DataFrame:
        categories = self.categories.drop("item_category_name", "sub_category")
        return self.items.drop("item_name").join(categories, "item_category_id", "left")

    def _with_shop_lookup(self, items: DataFrame) -> list[AttributeLookup]:
        return run_concurrently(
            items.sparkSession,
            lambda: AttributeLookup.of(items, "item_id", "item-attributes"),
            lambda: AttributeLookup.of(
                self.shops.drop("shop_name"), "shop_id", "shop-attributes"
            ),
        )


def _apply_label_rules(
    df: DataFrame, rules: DataFrame, rule_set: str, of: Column, otherwise: Column
) -> DataFrame:
    """Map ``of`` through a rule set into a column named after it, defaulting to ``otherwise``."""
    mapping = rules.filter(F.col("rule_set") == rule_set).select(
        "from_label", "to_label"
    )
    return (
        df.join(mapping, of == F.col("from_label"), "left")
        .withColumn(rule_set, F.coalesce("to_label", otherwise))
        .drop("from_label", "to_label")
    )
