"""Tests for sales enrichment when the full item catalog is too large to broadcast."""

import re

import pytest
from shelfcast.operators.catalogs import Catalogs
from shelfcast.operators.joins import BROADCAST_LIMIT_SETTING
from shelfcast.runtime.session import session_settings
from tests.helpers import NO_BROADCAST_CONF, assert_same_rows, frame, plans_run


@pytest.mark.parametrize("limit, shuffled", [(100_000, False), (10_000, True)])
def test_dictionary_encoded_attributes_avoid_shuffle_within_broadcast_limit(
    spark, limit, shuffled
):
    items_df = spark.range(2_000).selectExpr(
        "id item_id", "nullif(id % 4, 3) item_category_id"
    )
    categories_df = frame(
        spark, [(0, "x" * 90), (1, None)], "item_category_id bigint, device string"
    )
    shops_df = frame(spark, [(0, "North")], "shop_id bigint, region string")
    aliases_df = frame(
        spark, [(1, 4), (2, 2), (5, 9_000), (2_001, 8)], "item_id long, target_id long"
    )
    sales_df = spark.range(2_010).selectExpr(
        "date'2015-03-04' date", "id % 2 shop_id", "id item_id"
    )
    expected = (
        Catalogs(items_df, categories_df, shops_df)
        .augment(sales_df, aliases_df)
        .toArrow()
    )
    with session_settings(
        spark, NO_BROADCAST_CONF | {BROADCAST_LIMIT_SETTING: str(limit)}
    ):
        augmented_df = Catalogs(items_df, categories_df, shops_df).augment(
            sales_df, aliases_df
        )
        with plans_run(spark) as plans:
            assert_same_rows(augmented_df, expected)
    assert ("hashpartitioning" in "".join(plans)) == shuffled
