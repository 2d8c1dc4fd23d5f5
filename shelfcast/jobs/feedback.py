"""Validate and store feedback submitted on forecasts."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.jobs.serving import ServingTables
from shelfcast.operators.constraints import SERVING_CONSTRAINTS
from shelfcast.operators.feedback import STORED, validate_submissions
from shelfcast.runtime.scratch import materialize, materialize_with_metric

log = logging.getLogger(__name__)


def submit(
    submissions_df: DataFrame,
    items_df: DataFrame,
    categories_df: DataFrame,
    table_path: str,
) -> DataFrame:
    """Append valid submissions to a Parquet table and return the outcome of every submission.

    Each stored row gets a new ``report_id`` and ``stored_at``. These are materialized before the
    append, so the table and the returned DataFrame contain the same values.
    """
    is_accepted = F.col("outcome") == STORED
    audit_columns = {
        "report_id": F.when(is_accepted, F.expr("uuid()")),
        "stored_at": F.when(is_accepted, F.current_timestamp()),
    }
    validated_df = validate_submissions(
        submissions_df, items_df, categories_df
    ).withColumns(audit_columns)
    outcomes_df, stored_count = materialize_with_metric(
        validated_df, "feedback-outcomes", F.count_if(is_accepted)
    )
    outcomes_df.filter(is_accepted).drop("outcome").write.mode("append").parquet(
        table_path
    )
    log.info("stored %d reports in %s", stored_count, table_path)
    return outcomes_df


def submit_to_serving(submissions_df: DataFrame, tables: ServingTables) -> DataFrame:
    """Append valid submissions to the serving feedback table and return all submission outcomes.

    Referenced items and categories must exist in the serving tables. Each stored row gets a new
    ``event_id``, and ``created_at`` is set to the current timestamp.
    """
    categories_df = tables.table("categories").withColumnRenamed(
        "category_id", "item_category_id"
    )
    validated_df = validate_submissions(
        submissions_df, tables.table("items"), categories_df
    )
    outcomes_df = materialize(validated_df, "feedback-outcomes")
    accepted_df = outcomes_df.filter(F.col("outcome") == STORED)
    timestamped_df = accepted_df.withColumn("created_at", F.current_timestamp())
    tables.append_feedback(
        _assign_unique_ids(timestamped_df, tables.table("feedback").select("event_id"))
    )
    return outcomes_df


def _assign_unique_ids(reports_df: DataFrame, existing_ids_df: DataFrame) -> DataFrame:
    """Assign random event ids, retrying on collision as they are too short to assume uniqueness."""
    random_string = F.translate(F.base64(F.unhex(F.md5(F.expr("uuid()")))), "+/", "-_")
    new_id = F.left(
        random_string, F.lit(SERVING_CONSTRAINTS["feedback"].max_lengths["event_id"])
    )
    while True:
        candidate_df = materialize(reports_df.withColumn("event_id", new_id), "reports")
        id_counts_df = (
            existing_ids_df.union(candidate_df.select("event_id"))
            .groupBy("event_id")
            .count()
        )
        if (
            id_counts_df.filter(F.col("count") > 1)
            .join(candidate_df, "event_id", "left_semi")
            .isEmpty()
        ):
            return candidate_df
