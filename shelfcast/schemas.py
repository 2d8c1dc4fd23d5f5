"""Schemas of the library's input and output tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shelfcast.columns import GROUP_AVERAGES, LAG_FEATURES

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def table_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from optional base fields followed by the given nullable columns."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


SALES_FILE = table_schema(
    date=TEXT,
    date_block_num=INT,
    shop_id=BIGINT,
    item_id=BIGINT,
    item_price=DOUBLE,
    item_cnt_day=DOUBLE,
)
RAW_SALES = table_schema(*SALES_FILE, uploaded_at=TIMESTAMP)
RAW_ITEMS = table_schema(item_id=BIGINT, item_name=TEXT, item_category_id=BIGINT)
RAW_CATEGORIES = table_schema(item_category_id=BIGINT, item_category_name=TEXT)
RAW_SHOPS = table_schema(shop_id=BIGINT, shop_name=TEXT)
ITEM_ALIASES = table_schema(item_id=BIGINT, target_id=BIGINT)
LABEL_RULES = table_schema(rule_set=TEXT, from_label=TEXT, to_label=TEXT)
FORECAST_KEYS = table_schema(id=BIGINT, shop_id=BIGINT, item_id=BIGINT)

PREDICTIONS = table_schema(
    id=TEXT,
    item_id=BIGINT,
    shop_id=BIGINT,
    category_id=BIGINT,
    region=TEXT,
    date=DATE,
    created_at=TIMESTAMP,
    value=DOUBLE,
    value_upper=DOUBLE,
    value_lower=DOUBLE,
)
EVALUATIONS = table_schema(
    id=BIGINT,
    category_id=BIGINT,
    model_id=TEXT,
    mape=DOUBLE,
    mse=DOUBLE,
    mae=DOUBLE,
    bias=DOUBLE,
    samples=INT,
    training_start_date=TIMESTAMP,
    training_end_date=TIMESTAMP,
    test_start_date=TIMESTAMP,
    test_end_date=TIMESTAMP,
    last_retrain_date=TIMESTAMP,
)
FEEDBACK = table_schema(
    event_id=TEXT,
    issue_type=TEXT,
    severity=TEXT,
    description=TEXT,
    region=TEXT,
    item_id=BIGINT,
    created_at=TIMESTAMP,
    category_id=BIGINT,
)
SYSTEM_EVENTS = table_schema(
    sys_event_id=TEXT,
    datetime=TIMESTAMP,
    model_id=TEXT,
    event_type=TEXT,
    status=TEXT,
    duration_ms=INT,
    message=TEXT,
    service=TEXT,
)

TYPED_SALES = table_schema(
    date=DATE,
    date_block_num=TEXT,
    shop_id=TEXT,
    item_id=TEXT,
    item_price=DOUBLE,
    item_cnt_day=DOUBLE,
)
AUGMENTED_SALES = table_schema(
    *TYPED_SALES,
    year_month_date=DATE,
    item_category_id=TEXT,
    item_age=TEXT,
    main_category=TEXT,
    general_category=TEXT,
    device=TEXT,
    region=TEXT,
    macro_region=TEXT,
    segment=TEXT,
)
ITEM_CATALOG = table_schema(
    item_id=TEXT, item_name=TEXT, item_category_id=TEXT, item_age=TEXT
)
CATEGORY_CATALOG = table_schema(
    item_category_id=TEXT,
    item_category_name=TEXT,
    main_category=TEXT,
    general_category=TEXT,
    sub_category=TEXT,
    device=TEXT,
)
SHOP_CATALOG = table_schema(
    shop_id=TEXT, shop_name=TEXT, region=TEXT, macro_region=TEXT, segment=TEXT
)
MONTHLY_TOTALS = table_schema(
    year_month_date=DATE,
    shop_id=BIGINT,
    item_id=BIGINT,
    sale_rows=BIGINT,
    price_ticks=DOUBLE,
    unit_ticks=DOUBLE,
)
MONTHLY_SALES = table_schema(
    year_month_date=DATE,
    month=INT,
    shop_id=TEXT,
    segment=TEXT,
    macro_region=TEXT,
    item_id=TEXT,
    general_category=TEXT,
    device=TEXT,
    item_age=TEXT,
    avg_price=DOUBLE,
    monthly_items=DOUBLE,
)
MONTHLY_FEATURES = table_schema(
    *MONTHLY_SALES, **dict.fromkeys([*LAG_FEATURES, *GROUP_AVERAGES], DOUBLE)
)
PUBLISHED_FORECASTS = table_schema(*table_schema(key_id=BIGINT), *PREDICTIONS)
ANSWERED_REQUESTS = table_schema(
    key_id=BIGINT,
    item_id=TEXT,
    shop_id=TEXT,
    category_id=TEXT,
    region=TEXT,
    date=DATE,
    value=DOUBLE,
    value_upper=DOUBLE,
    value_lower=DOUBLE,
)

# Schemas of the Parquet tables in a data folder, keyed by table name.
INPUT_TABLES = {
    "sales_raw": RAW_SALES,
    "items_raw": RAW_ITEMS,
    "item_categories_raw": RAW_CATEGORIES,
    "shops_raw": RAW_SHOPS,
    "item_aliases": ITEM_ALIASES,
    "label_rules": LABEL_RULES,
    "test_keys": FORECAST_KEYS,
    "past_predictions": PREDICTIONS,
    "past_evaluations": EVALUATIONS,
    "feedback": FEEDBACK,
    "system_events": SYSTEM_EVENTS,
}
