"""Streaming ingestion, enrichment and monthly aggregation of sales files.

Late-arriving sales must always be counted, so these queries use no watermark. They also keep no
streaming state, which would grow with the full sales history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.columns import MONTH_KEY
from shelfcast.functions.dates import month_start
from shelfcast.functions.ids import cast_ids_to_string
from shelfcast.operators.catalogs import Catalogs
from shelfcast.operators.monthly import monthly_demand, monthly_totals
from shelfcast.operators.sales import (
    add_up_months,
    invalid_reason,
    valid_sales,
    with_parsed_date,
)
from shelfcast.schemas import (
    AUGMENTED_SALES,
    DATE,
    MONTHLY_TOTALS,
    RAW_SALES,
    SALES_FILE,
    TEXT,
    TIMESTAMP,
    TYPED_SALES,
    table_schema,
)
from shelfcast.sources.csv import stream_csv_leniently
from shelfcast.sources.parquet import conform_to_schema
from shelfcast.sources.upserts import UpsertTable
from shelfcast.streaming.sinks import StreamTarget

_INGESTED_SCHEMA = table_schema(
    *TYPED_SALES, year_month_date=DATE, uploaded_at=TIMESTAMP
)
_ROUTED_SCHEMA = table_schema(
    *_INGESTED_SCHEMA, raw=RAW_SALES, reason=TEXT, status=TEXT
)
_VALID, _QUARANTINED = "valid", "quarantined"
# Item ages and shop segments change with every upload, so they are not stored at ingestion time.
_AUGMENTED_SCHEMA = table_schema(
    *(f for f in AUGMENTED_SALES if f.name not in ("item_age", "segment"))
)


def stream_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw sales from CSV files, as input for the jobs in this module.

    A line with too few or too many fields is stored verbatim in ``date``, so it fails validation
    and can be inspected in the quarantine.
    """
    df = stream_csv_leniently(spark, folder, SALES_FILE)
    return df.withColumn("date", F.coalesce("malformed_line", "date")).select(
        *RAW_SALES.names
    )


def start_ingest(raw_df: DataFrame, target: StreamTarget) -> list[StreamingQuery]:
    """Append valid sales to the sales table and quarantine invalid ones with a rejection reason.

    One query reads each file once and writes both ``status=valid`` and ``status=quarantined``.
    """
    parsed_df = with_parsed_date(raw_df.withColumn("raw", F.struct(*RAW_SALES.names)))
    is_invalid = F.col("reason").isNotNull()
    routed_df = parsed_df.withColumn("reason", invalid_reason()).withColumns(
        {
            "raw": F.when(is_invalid, F.col("raw")),
            "status": F.when(is_invalid, _QUARANTINED).otherwise(_VALID),
            "year_month_date": F.when(~is_invalid, month_start("date")),
        }
    )
    return [
        target.append(
            conform_to_schema(routed_df, _ROUTED_SCHEMA),
            "sales",
            "status",
            "year_month_date",
        )
    ]


def read_ingested(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the valid sales written by ``start_ingest``."""
    routed_df = target.read_appended(spark, "sales", _ROUTED_SCHEMA)
    return routed_df.filter(F.col("status") == _VALID).select(*_INGESTED_SCHEMA.names)


def read_quarantined(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the rows quarantined by ``start_ingest``, with their rejection reasons."""
    routed_df = target.read_appended(spark, "sales", _ROUTED_SCHEMA)
    return routed_df.filter(F.col("status") == _QUARANTINED).select("raw.*", "reason")


def start_augmenting(
    raw_df: DataFrame, aliases: DataFrame, catalogs: Catalogs, target: StreamTarget
) -> list[StreamingQuery]:
    """Append valid sales enriched with category and region from the catalogs as of query start."""
    augmented_df = catalogs.augment(valid_sales(raw_df), aliases)
    return [
        target.append(
            conform_to_schema(augmented_df, _AUGMENTED_SCHEMA),
            "augmented",
            "year_month_date",
        )
    ]


def read_augmented(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the table written by ``start_augmenting``."""
    return target.read_appended(spark, "augmented", _AUGMENTED_SCHEMA)


def start_totals(
    raw_df: DataFrame, aliases: DataFrame, target: StreamTarget
) -> list[StreamingQuery]:
    """Merge each micro-batch's unrounded sums into the stored totals of the affected months."""
    table = _totals(raw_df.sparkSession, target)

    def process_batch(batch_df: DataFrame, change: str) -> None:
        table.merge(
            change, monthly_totals(valid_sales(batch_df), aliases), add_up_months
        )

    return [
        target.for_each_batch(
            raw_df.drop("date_block_num", "uploaded_at"), "totals", process_batch
        )
    ]


def read_totals(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read row count, mean price and net units by month, shop and item from ``start_totals``."""
    return cast_ids_to_string(monthly_demand(_totals(spark, target).read()))


def _totals(spark: SparkSession, target: StreamTarget) -> UpsertTable:
    return UpsertTable(
        spark, target.path("totals"), MONTHLY_TOTALS, MONTH_KEY, "year_month_date"
    )
