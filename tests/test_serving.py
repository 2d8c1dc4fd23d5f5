"""Tests for the serving layer's load, compaction, export and registration jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast import schemas
from shelfcast.jobs import forecast_store
from shelfcast.jobs.serving import ConstraintViolation, ServingTables
from shelfcast.operators import constraints
from shelfcast.operators.catalogs import Catalogs
from shelfcast.operators.forecasts import ForecastFilter
from shelfcast.plans import storage
from shelfcast.sources.data_folder import DataFolder
from shelfcast.sources.releases import ReleaseStore
from tests.awkward_data import utc
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    frame,
    run_library_sql,
    stopping_at,
    to_tuples,
)


@pytest.fixture
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


def make_serving_inputs(spark, main_category="Games", reports=()):
    """Build serving inputs with one category, item, shop and forecast, plus the given feedback."""
    catalogs = Catalogs(
        frame(spark, [("5", "Item", "1", "no_sales")], schemas.ITEM_CATALOG),
        frame(
            spark,
            [("1", "", main_category, "Play", "", "other")],
            schemas.CATEGORY_CATALOG,
        ),
        frame(spark, [("2", "Shop", "Town", "Other", "Low")], schemas.SHOP_CATALOG),
    )
    forecast = ("p", 5, 2, None, "Other", dt.date(2015, 5, 1), None, None, None, None)
    return constraints.to_serving_catalogs(catalogs) | {
        "predictions": frame(spark, [forecast], schemas.PREDICTIONS),
        "feedback": frame(spark, reports, schemas.FEEDBACK),
        "model_evaluation": frame(spark, [], schemas.EVALUATIONS),
        "system_events": frame(spark, [], schemas.SYSTEM_EVENTS),
    }


def test_rejections_cascade_and_failed_strict_load_preserves_tables(spark, tmp_path):
    def make_report(event_id, severity):
        return (event_id, "Other", severity, None, "", None, None, None)

    tables = ServingTables(spark, str(tmp_path))
    tables.refresh(make_serving_inputs(spark), strict=True)
    reports = [
        make_report("a", "Low"),
        make_report("a", "Low"),
        make_report("b", "Low"),
        make_report("b", "High"),
    ]
    invalid_inputs = make_serving_inputs(spark, main_category=None, reports=reports)
    with pytest.raises(
        ConstraintViolation, match="categories, feedback, items, predictions"
    ):
        tables.refresh(invalid_inputs, strict=True)
    assert tables.table("predictions").count() == 1
    assert tables.table("feedback").isEmpty()

    counts = {
        name: tuple(metrics)
        for name, *metrics in to_tuples(tables.refresh(invalid_inputs))
    }
    assert counts["feedback"] == (4, 1, 2, 1)
    assert_same_rows(tables.table("feedback"), reports[:1])
    reasons_by_table = {
        name: {r.reason for r in tables.quarantine(name).collect()} for name in counts
    }
    assert {name: reasons for name, reasons in reasons_by_table.items() if reasons} == {
        "categories": {"not_null:main_category"},
        "items": {"foreign_key:category_id"},
        "predictions": {"foreign_key:item_id"},
        "feedback": {"primary_key:event_id"},
    }


def test_compaction_is_idempotent_and_crash_safe(spark, data, tmp_path, monkeypatch):
    def read_forecasts():
        compacted_df = forecast_store.read_compacted(spark, str(tmp_path))
        return compacted_df.select(*schemas.PREDICTIONS.names)

    source_df = data.table("past_predictions")
    expected = run_library_sql(data.folder, "current_forecasts")
    forecast_store.compact(source_df, str(tmp_path))
    quarantine_df = spark.read.parquet(
        ReleaseStore(spark, str(tmp_path)).table("quarantine")
    )
    assert_same_rows(
        quarantine_df,
        source_df.filter("date IS NULL OR shop_id IS NULL OR item_id IS NULL"),
    )

    with stopping_at(monkeypatch, ReleaseStore, "publish"), pytest.raises(
        SimulatedCrash
    ):
        forecast_store.compact(source_df.limit(1), str(tmp_path))
    forecast_store.compact(read_forecasts(), str(tmp_path))
    assert_same_rows(read_forecasts(), expected)


def test_exports_match_across_formats_and_never_overwrite(data, tmp_path):
    filtered_df = ForecastFilter(shops=[1, 2]).apply(data.current_forecasts)
    with pytest.raises(ValueError, match="xlsx"):
        forecast_store.export(filtered_df, str(tmp_path), "sheet", "xlsx")
    assert not any(tmp_path.iterdir())

    csv_export = forecast_store.export(filtered_df, str(tmp_path), "text", "csv")
    parquet_export = forecast_store.export(
        filtered_df, str(tmp_path), "columns", "parquet"
    )
    assert csv_export.path == str(tmp_path / "exports" / "text")
    assert csv_export.row_count == parquet_export.row_count == filtered_df.count() > 0
    assert_same_rows(csv_export.rows, parquet_export.rows)
    with pytest.raises(Exception, match="already exists"):
        forecast_store.export(filtered_df, str(tmp_path), "text")


def test_feedback_is_appended_with_unique_ids(spark, awkward_dir, tmp_path):
    first_df, second_df = (
        storage.submit_feedback(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(
        first_df.drop("report_id", "stored_at"),
        run_library_sql(awkward_dir, "feedback_outcomes"),
    )

    outcomes_df = first_df.union(second_df)
    is_accepted = F.col("outcome") == "stored"
    feedback_df = spark.read.parquet(str(tmp_path / "feedback"))
    assert_same_rows(feedback_df, outcomes_df.filter(is_accepted).drop("outcome"))
    assert (
        feedback_df.select(F.count_distinct("report_id")).first()[0]
        == feedback_df.count()
        > 0
    )
    rejected_metadata_df = (
        outcomes_df.filter(~is_accepted).select("report_id", "stored_at").distinct()
    )
    assert to_tuples(rejected_metadata_df) == [(None, None)]
