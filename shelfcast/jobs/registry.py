"""Model registry that tracks versions and the active model, with an alert for each rejection."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from shelfcast.runtime import files
from shelfcast.schemas import DOUBLE, INT, TEXT, TIMESTAMP, table_schema
from shelfcast.sources.parquet import empty_table, replace_table
from shelfcast.sources.releases import ReleaseStore

log = logging.getLogger(__name__)

CANDIDATE_SCHEMA = table_schema(model_id=TEXT, retrained_at=TIMESTAMP, mape=DOUBLE)
_VERSION_SCHEMA = table_schema(
    model_id=TEXT,
    version=INT,
    retrained_at=TIMESTAMP,
    mape=DOUBLE,
    status=TEXT,
    current_model_id=TEXT,
)
