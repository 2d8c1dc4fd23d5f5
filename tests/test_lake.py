"""Tests for the shuffle behavior and output of the data lake load."""

import gzip
import re

import pytest

from shelfcast.jobs.lake import Lake
from shelfcast.operators.monthly import get_latest_rows
from shelfcast.operators.sales import add_up_months, apply_aliases, merge_aliased_months
from shelfcast.schemas import RAW_SALES
from shelfcast.sources.data_folder import DataFolder
from tests.helpers import assert_same_rows, frame, plans_run


@pytest.fixture(scope="module")
def loaded(spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("lake")
    with plans_run(spark) as plans:
        Lake(spark, str(root)).load(DataFolder(spark, awkward_dir))
    return root, "".join(plans)


def test_selects_latest_history_without_shuffling_full_feature_rows(spark, loaded):
    root, plans = loaded
    assert not re.search(r"hashpartitioning\(shop_id#\d+, item_id#\d+, \d+\)", plans)
    monthly_df = spark.read.parquet(f"{root}/silver/monthly_sales")
    assert_same_rows(
        spark.read.parquet(f"{root}/gold/last_hist_data"), get_latest_rows(monthly_df)
    )


def test_merging_only_aliased_items_matches_full_aggregation(spark):
    monthly_df = spark.range(40).selectExpr(
        "date'2015-03-01' year_month_date",
        "id % 4 shop_id",
        "id div 4 item_id",
        "id sale_rows",
    )
    alias_rows = [(1, 2), (2, 3), (4, 4), (5, 77), (6, 3), (6, 3), (7, None), (None, 8)]
    aliases_df = frame(spark, alias_rows, "item_id bigint, target_id bigint")
    expected = add_up_months(apply_aliases(monthly_df, aliases_df))
    assert_same_rows(merge_aliased_months(monthly_df, aliases_df), expected)


def test_bronze_sales_are_gzipped_csv_with_headers(loaded):
    root, _ = loaded
    part_files = list((root / "bronze" / "sales").glob("part-*"))
    assert part_files
    for part_file in part_files:
        with gzip.open(part_file, "rt", encoding="utf-8") as lines:
            assert next(lines).rstrip("\n").split(",") == RAW_SALES.names
