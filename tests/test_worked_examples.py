"""Tests against hand-computed results for a small, fictional retail chain."""

import datetime as dt
import math

import pytest

from shelfcast.jobs.feedback import submit_to_serving
from shelfcast.jobs.serving import ServingTables
from shelfcast.operators import constraints
from shelfcast.operators.drift import population_stability
from shelfcast.plans import accuracy, dashboard, storage
from shelfcast.schemas import FEEDBACK, INPUT_TABLES, PREDICTIONS
from tests import awkward_data
from tests.awkward_data import utc
from tests.helpers import arrow_table, assert_same_rows, frame

LAST_OCTOBER = dt.date(2014, 10, 1)
JULY, AUGUST, SEPTEMBER, OCTOBER, NOVEMBER = (
    dt.date(2015, month, 1) for month in range(7, 12)
)
FIRST, SECOND = utc(2015, 10, 1), utc(2015, 11, 1)

TABLES = {
    "shops_raw": [(1, "Alton Mall"), (2, "Brook Store")],
    "label_rules": [("macro_region", "Alton", "North")],
    "item_categories_raw": [(1, "Games - Board")],
    "items_raw": [
        (10, "Chess", 1),
        (11, "!chess ", 1),
        (12, "Chess", 1),
        (13, "Dice", 1),
        (14, "Cards", 9),
    ],
    "item_aliases": [(11, 10), (20, 21), (21, 10), (30, 31), (31, 30)],
    "sales_raw": [
        ("05.10.2014", 0, 1, 10, 10.0, 7.0, FIRST),
        ("05.07.2015", 0, 1, 10, 10.0, 4.0, FIRST),
        ("05.08.2015", 0, 1, 10, 10.0, -1.0, FIRST),
        ("05.09.2015", 0, 1, 10, 10.0, 3.0, FIRST),
        ("06.09.2015", 0, 2, 14, 2.0, 1.0, FIRST),
        ("08.09.2015", 0, 2, 20, 1.0, 1.0, FIRST),
        ("05.09.2015", 0, 1, 10, 10.0, 3.0, SECOND),
        ("05.10.2015", 0, 1, 11, 20.0, 5.0, SECOND),
        ("07.10.2015", 0, 9, 12, 1.0, 2.0, SECOND),
        ("31.09.2015", 0, None, 10, 1.0, 1.0, SECOND),
        ("09.10.2015", 0, None, 10, math.nan, 1.0, SECOND),
        ("09.10.2015", 0, 1, 10, math.nan, 1.0, SECOND),
    ],
    "test_keys": [
        *[(1, 1, 10), (2, 1, 10), (3, 1, 13), (4, 1, 14)],
        *[(5, 2, 14), (6, 2, 12), (7, 9, 12), (8, None, 10)],
    ],
    "past_predictions": [
        (
            "superseded",
            10,
            1,
            1,
            "North",
            SEPTEMBER,
            utc(2015, 8, 1),
            100.0,
            101.0,
            99.0,
        ),
        ("at the bound", 10, 1, 1, "North", SEPTEMBER, utc(2015, 8, 2), 4.0, 6.0, 2.0),
        ("too high", 14, 2, 1, "North", SEPTEMBER, None, 4.0, 5.0, 3.0),
        ("returned", 10, 1, 1, "North", AUGUST, None, 1.0, 2.0, 0.0),
        ("too low", 10, 1, 1, None, JULY, None, 1.0, 3.0, 0.0),
        ("unsold", 13, 1, 1, "North", SEPTEMBER, None, 2.5, 3.0, 2.0),
    ],
    "feedback": [
        *[("right", "Underforecast", "Low", "", "North", 10, utc(2015, 9, 9), None)]
        * 2,
        ("elsewhere", "Underforecast", "Low", "", "North", 10, utc(2015, 7, 9), None),
        ("wrong", "Overforecast", "High", "", "", 10, utc(2015, 7, 9), None),
        (
            "also right",
            "Overforecast",
            "High",
            "",
            "North",
            14,
            utc(2015, 9, 30, 23),
            None,
        ),
    ],
}


def expected_target_encoding(row_count, product):
    """Return an id's smoothed target encoding, given the product of (1 + units) over its training rows."""
    prior = math.log(8 * 5 * 7 * 2 * 2) / 5
    weight = 1 / (1 + math.exp((20 - row_count) / 10))
    return (
        prior * (1 - weight) + math.log(product) / row_count * weight
        if row_count
        else prior
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("worked")
    tables = {
        name: arrow_table(TABLES.get(name, []), schema)
        for name, schema in INPUT_TABLES.items()
    }
    awkward_data.write(directory, tables, parts=1)
    return str(directory)


@pytest.fixture
def serving_dir(spark, data_dir, tmp_path):
    storage.load_serving_tables(spark, data_dir, output=str(tmp_path))
    return str(tmp_path)


def test_submitted_feedback_appears_in_summary(spark, serving_dir):
    tables = ServingTables(spark, serving_dir)
    reports = [
        ("right", "Other", "Low", "Sold out", "", item, None, None) for item in (13, 14)
    ]
    outcomes_df = submit_to_serving(frame(spark, reports, FEEDBACK), tables)
    assert_same_rows(
        outcomes_df.select("item_id", "outcome"), [(13, "stored"), (14, "unknown_item")]
    )
    assert_same_rows(
        dashboard.feedback_summary(spark, serving_dir).select("issue_type", "total"),
        [("Underforecast", 2), ("Overforecast", 1), ("Other", 1)],
    )
    for check in (constraints.repeated_keys, constraints.broken_columns):
        assert check({"feedback": tables.table("feedback")}).isEmpty()


def test_inserted_forecasts_are_served_until_next_full_refresh(
    spark, data_dir, serving_dir
):
    tables, (_, existing_row, rejected_row, *_) = (
        ServingTables(spark, serving_dir),
        TABLES["past_predictions"],
    )
    new_row = ("new", 13, 2, None, "Other", NOVEMBER, SECOND, 10.0, 11.0, 9.0)
    incoming_df = frame(
        spark, [existing_row, rejected_row, new_row, new_row], PREDICTIONS
    )
    for change_id, inserted_count in [("first", 1), ("first", 1), ("second", 0)]:
        assert tuple(
            vars(tables.insert_predictions(change_id, incoming_df)).values()
        ) == (inserted_count, 1)
    assert dashboard.forecast_kpis(spark, serving_dir).first().total_units == 17
    storage.load_serving_tables(spark, data_dir, output=serving_dir)
    assert dashboard.forecast_kpis(spark, serving_dir).first().total_units == 7


def test_psi_for_numeric_and_categorical_columns(spark):
    schema = "size double, kind string"
    baseline_df = frame(spark, [(float(n), "ab"[n % 2]) for n in range(1, 11)], schema)
    observed_df = frame(
        spark, [(1.0000001, "a"), (1.0, "a"), (99.0, "a"), (None, "b")], schema
    )

    def compute_psi(*bin_proportions):
        return sum((new - old) * math.log(new / old) for old, new in bin_proportions)

    assert_same_rows(
        population_stability(baseline_df, observed_df, ["size"], ["kind"]),
        [
            (
                "size",
                11,
                compute_psi(
                    (0.1, 0.5), *[(0.1, 0.0001)] * 8, (0.1, 0.25), (0.0001, 0.25)
                ),
            ),
            ("kind", 2, compute_psi((0.5, 0.75), (0.5, 0.25))),
        ],
    )
    assert population_stability(
        baseline_df, observed_df.limit(0), ["size"], ["kind"]
    ).isEmpty()
