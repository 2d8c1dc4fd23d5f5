"""User feedback on forecasts. Exact duplicate rows count as a single report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import month_start, to_utc_date
from shelfcast.functions.labels import any_of, first_matching_label
from shelfcast.operators.accuracy import error
from shelfcast.operators.constraints import SERVING_CONSTRAINTS
from shelfcast.operators.joins import flag_known_ids

STORED = "stored"

# Sign of the forecast error that confirms each issue type.
_ERROR_SIGN_BY_ISSUE_TYPE = {"Overforecast": 1, "Underforecast": -1}
_ALL_REGIONS = ""


def validate_submissions(
    submissions: DataFrame, items: DataFrame, categories: DataFrame
) -> DataFrame:
    """Deduplicate submissions and add ``outcome``: the rejection reason, or ``STORED`` if valid."""
    required_columns = ["issue_type", "severity", "region"]
    max_lengths = SERVING_CONSTRAINTS["feedback"].max_lengths
    flagged = flag_known_ids(
        submissions.distinct(), "item_id", items.select("item_id"), "_item"
    )
    flagged = flag_known_ids(
        flagged, "category_id", categories.select("item_category_id"), "_category"
    )
    rejection_rules = {
        "no_description": F.coalesce(F.length("description"), F.lit(0)) == 0,
        "missing_field": any_of(F.col(name).isNull() for name in required_columns),
        "too_long": any_of(
            F.length(name) > max_lengths[name]
            for name in ["description", *required_columns]
        ),
        "unknown_item": F.col("item_id").isNotNull() & ~F.col("_item"),
        "unknown_category": F.col("category_id").isNotNull() & ~F.col("_category"),
    }
    return flagged.select(
        *submissions.columns,
        first_matching_label(rejection_rules, STORED).alias("outcome")
    )


def summarize_feedback(feedback: DataFrame) -> DataFrame:
    """Count reports by issue type and severity, most frequent first, with overall totals."""
    counts = (
        feedback.distinct()
        .groupBy("issue_type", "severity")
        .agg(F.count("*").alias("total"))
    )
    overall = counts.agg(
        F.struct(
            F.sum("total").alias("total_reports"),
            F.count_distinct("issue_type").alias("issue_types"),
        )
    )
    summary = counts.withColumn("overall", overall.scalar()).select(
        *counts.columns, "overall.*"
    )
    return summary.orderBy(F.desc("total"))


def compare_feedback_to_actuals(
    feedback: DataFrame, matched_forecasts: DataFrame
) -> DataFrame:
    """Count the over- and underforecast reports confirmed by actual sales.

    Each report is checked against the total forecast error for its item, month and region (all
    regions if none is given). Errors are pre-aggregated at both levels, so each report matches at
    most one row and the join cannot fan out.
    """
    # Each forecast contributes to the all-regions total, and to its own region if it has one.
    scopes = F.array_distinct(F.array_compact(F.array(F.lit(_ALL_REGIONS), "region")))
    error_totals = (
        matched_forecasts.select(
            "item_id", "date", error().alias("error"), F.explode(scopes).alias("scope")
        )
        .groupBy("item_id", "date", "scope")
        .agg(F.round(F.sum("error"), 4).alias("gap"))
    )
    reports = (
        feedback.filter(F.col("issue_type").isin(*_ERROR_SIGN_BY_ISSUE_TYPE))
        .distinct()
        .withColumn("date", month_start(to_utc_date("created_at")))
        .withColumn("scope", F.coalesce("region", F.lit(_ALL_REGIONS)))
    )
    is_confirmed = any_of(
        (F.col("issue_type") == issue_type) & (F.signum("gap") == sign)
        for issue_type, sign in _ERROR_SIGN_BY_ISSUE_TYPE.items()
    )
    return (
        reports.join(error_totals, ["item_id", "date", "scope"], "left")
        .groupBy("issue_type", "severity")
        .agg(
            F.count("*").alias("reports"),
            F.count("gap").alias("with_evidence"),
            F.count_if(is_confirmed).alias("confirmed"),
        )
    )
