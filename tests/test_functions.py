"""Tests for column expressions against plain Python reference results."""

import datetime as dt
import random
import statistics
import uuid
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from shelfcast.functions import dates, labels, numbers, text
from shelfcast.functions.ids import name_uuid
from shelfcast.functions.series import lag_columns
from shelfcast.runtime.session import session_settings
from tests.awkward_data import INVALID_DATES, NOT_FINITE, utc
from tests.helpers import frame, to_tuples


def evaluate(spark, expression, values, data_type="string"):
    df = frame(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in to_tuples(df.select(expression))]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_accepts_only_valid_calendar_dates(spark, ansi):
    expected = dict.fromkeys(
        [*INVALID_DATES, "01.02.2015\n", "1 .02.2015", "01.02.+201"]
    )
    for year in (1, 1582, 1900, 2000, 2015, 2016, 9999):
        for month in range(14):
            for day in range(33):
                try:
                    expected_date = dt.date(year, month, day)
                except ValueError:
                    expected_date = None
                expected[f"{day:02}.{month:02}.{year:04}"] = expected_date
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, dates.parse_date("x"), expected) == list(
            expected.values()
        )


@pytest.mark.usefixtures("far_from_utc")
def test_date_and_hour_truncation_use_utc(spark):
    timestamps = [
        utc(2015, 10, 31, 23, 59, 59, 999_999),
        utc(1969, 12, 31, 23, 59, 59, 1),
    ]
    hour = dates.hour_start(dates.epoch_hour("x"))
    assert evaluate(spark, dates.to_utc_date("x"), timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert evaluate(spark, hour, timestamps, "timestamp") == [
        utc(2015, 10, 31, 23),
        utc(1969, 12, 31, 23),
    ]


def test_next_month_start_handles_year_rollover_and_treats_null_as_today(spark):
    from_december, from_null = evaluate(
        spark, dates.next_month_start(F.col("x")), [dt.date(2015, 12, 31), None], "date"
    )
    assert from_december == dt.date(2016, 1, 1)
    assert from_null.day == 1
    assert 0 <= (from_null - dt.datetime.now(dt.timezone.utc).date()).days <= 31


def test_is_finite_is_true_only_for_real_numbers(spark):
    values = [0.0, -1.7e308, *NOT_FINITE]
    assert (
        evaluate(spark, numbers.is_finite("x"), values, "double")
        == [True] * 2 + [False] * 4
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_means_round_half_away_from_zero_regardless_of_partitioning(spark, partitions):
    rng = random.Random(1)
    groups = [
        [
            Decimal(rng.randint(-99_999, 99_999)) / 100
            for _ in range(rng.choice([2, 4, 6]))
        ]
        for _ in range(2_000)
    ]
    rows = [
        (key, float(price)) for key, prices in enumerate(groups) for price in prices
    ]
    mean = numbers.round_to_two_decimals(F.sum(numbers.to_ticks("x")), F.count("*"))
    result_df = (
        frame(spark, rows, "k int, x double")
        .repartition(partitions)
        .groupBy("k")
        .agg(mean)
    )
    assert dict(to_tuples(result_df)) == {
        key: float(statistics.mean(prices).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for key, prices in enumerate(groups)
    }


def test_ticks_round_trip_very_small_and_very_large_amounts(spark):
    amounts = [1e-12, 1 / 3, 1e40, -1e300]
    round_tripped = evaluate(
        spark, numbers.from_ticks(numbers.to_ticks("x")), amounts, "double"
    )
    assert round_tripped == pytest.approx(amounts, rel=1e-15, abs=0)


def test_extracts_town_names(spark):
    towns = {
        "!Harwick Mill Lane, 5": "Harwick",
        'St. Belmar mall "East"': "St. Belmar",
        "St.\u00a0Belmar": "St.\u00a0Belmar",
        "St.Belmar": "St",
        "HARWICK big Hall": "Hall",
        "xyz 123": None,
        None: None,
    }
    assert evaluate(spark, text.extract_town("x"), towns) == list(towns.values())


def test_item_age_buckets_have_half_year_boundaries(spark):
    ages = {
        548: "1.5+ years",
        547: "1–1.5 years",
        366: "1–1.5 years",
        365: "0.5–1 year",
        183: "0.5–1 year",
        182: "< 0.5 year",
        0: "< 0.5 year",
        None: "no_sales",
    }
    assert evaluate(spark, labels.item_age(F.col("x")), ages, "int") == list(
        ages.values()
    )


def test_name_uuid_matches_uuid5(spark):
    names = [f"run/{number}é" for number in range(100)]
    expected = [str(uuid.uuid5(uuid.NAMESPACE_URL, name)) for name in names]
    assert evaluate(spark, name_uuid(F.col("x")), names) == expected


def test_lag_features_require_full_window(spark):
    features = F.array(*lag_columns(lambda lag: f"get(x, {lag - 1})").values())
    large_values = [1e9 + offset for offset in range(12)]
    two_lags, three_lags, constant_lags, all_lags = evaluate(
        spark,
        features,
        [[4.0, 1.0], [4.0, 1.0, 3.0], [0.1] * 6, large_values],
        "array<double>",
    )
    assert two_lags == [4, 0, 0, 0, 0, 0, 0]
    assert three_lags == pytest.approx(
        [4, 0, 8 / 3, 0, statistics.stdev([4, 1, 3]), 0, 1]
    )
    assert constant_lags[4:] == [0, 0, 0]
    assert all_lags == pytest.approx(
        [1e9, 1e9 + 11, 1e9 + 1, 1e9 + 2.5, 1, statistics.stdev(range(6)), -2],
        rel=1e-14,
    )
