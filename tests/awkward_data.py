"""Synthetic edge-case input tables that satisfy only the data contract of the real ones.

They contain nulls, NaN and infinities, negative and 64-bit IDs, malformed dates, names with quotes
and line breaks, alias cycles, duplicates, exact ties, and skew from one hot shop and item.
"""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.schemas import INPUT_TABLES
from tests.helpers import arrow_table

NOT_FINITE = [None, float("nan"), float("inf"), float("-inf")]
LARGE_ID = 2**40 + 7

SHOPS = {
    1: '!Harwick mall "North"',
    2: "St. Belmar arcade",
    3: "St.\u00a0Belmar pier",
    9: "Harwick, Mill Lane 4",
    10: "Webshop",
    11: "kiosk 14",
    12: None,
    13: "Évry " + "very long " * 12 + "Hall",
    14: "Lowmere depot",
    -5: "  ! Lowmere\nstation",
    LARGE_ID: "Harwick annex",
    77: "Quietby never sells",
}
CATEGORIES = {
    0: "Games - Box 4",
    1: "Παιχνίδια - Box 4 - Extra",
    2: "Films - ",
    3: "Films – Disc",
    4: None,
    5: "",
    6: " - Box 4",
    7: "Books - " + "x" * 101,
    LARGE_ID: "Films - Disc",
}
ITEMS = [
    (9, "Twin", 0),
    (10, "Twin", 0),
    (11, " !*TWIN\t", 0),
    (12, "Twin", 1),
    (13, None, 2),
    (14, None, 2),
    (15, "", 2),
    (16, "", 2),
    (17, "Loose", None),
    (18, "Loose", None),
    (19, "loose \r\n", None),
    (20, 'Say "hi", A\\B\nset\\', 3),
    (21, "🙂" * 100, 0),
    (22, "🙂" * 101, 0),
    (23, "Stray", 404),
    (24, "ÉTÉ  限定", 1),
    (25, "été 限定", 1),
    (26, "!* ", 1),
    (-3, "Below zero", 1),
    (LARGE_ID, "Wide", LARGE_ID),
    *((item, f"Item {item}", item % 8) for item in range(30, 60)),
]
ALIASES = [
    (10, 9),
    (30, 30),
    (31, 32),
    (32, 31),
    (-3, 35),
    (35, 34),
    (34, 36),
    (36, 35),
    (37, 999),
    (998, 997),
    (18, 40),
    *((item, item + 1) for item in range(40, 50)),
]
RULES = [
    ("region", "Webshop", "Other"),
    ("region", "Lowmere", "Lowmere Cross"),
    ("region", "Lowmere Cross", "Never applied"),
    ("macro_region", "Harwick", "Capital Area"),
    ("macro_region", "St. Belmar", "South Coast"),
    ("macro_region", "Lowmere Cross", "Far Plains"),
    ("main_category", "Παιχνίδια", "Games"),
    ("general_category", "Games", "Play"),
    ("general_category", "Films", "Screen"),
    ("device", "Box 4", "Box Four"),
]
INVALID_DATES = [
    None,
    "",
    "29.02.2015",
    "31.04.2015",
    "00.01.2015",
    "01.13.2015",
    "01.01.0000",
    "1.2.2015",
    " 01.02.2015",
    "01.02.2015 ",
    "2015-02-01",
    "01.02.15",
    "٠١.٠٢.٢٠١٥",
]
REGIONS = [
    "Capital Area",
    "Capital Area",
    "South Coast",
    "south coast ",
    "",
    None,
    "r" * 101,
]


def build_tables() -> dict[str, pa.Table]:
    """Generate all input tables deterministically."""
    rng = random.Random(7)
    rows = {
        "sales_raw": _with_duplicates(rng, [_random_sale(rng) for _ in range(6_000)])
        + _edge_case_sales(),
        "items_raw": ITEMS,
        "item_categories_raw": list(CATEGORIES.items()),
        "shops_raw": list(SHOPS.items()),
        "item_aliases": ALIASES,
        "label_rules": RULES,
        "test_keys": [(index - 5, _shop(rng), _item(rng)) for index in range(400)],
        "past_predictions": _with_duplicates(
            rng, [_random_prediction(rng, n) for n in range(1_500)]
        ),
        "past_evaluations": [_random_evaluation(rng, index) for index in range(80)],
        "feedback": _with_duplicates(
            rng, [_random_feedback(rng, n) for n in range(400)] + [(None,) * 8] * 2
        ),
        "system_events": _with_duplicates(
            rng, [_random_event(rng, index) for index in range(600)]
        ),
    }
    return {
        name: arrow_table(rows[name], schema) for name, schema in INPUT_TABLES.items()
    }


def write(folder: Path, tables: dict[str, pa.Table], parts: int = 3) -> None:
    """Write each table as a folder of Parquet files, distributing its rows round-robin."""
    for name, table in tables.items():
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(parts):
            shard = table.take(pa.array(range(part, len(table), parts), pa.int64()))
            pq.write_table(shard, folder / f"{name}.parquet" / f"part-{part}.parquet")


def utc(*fields: int) -> dt.datetime:
    """Build a timezone-aware UTC datetime."""
    return dt.datetime(*fields, tzinfo=dt.timezone.utc)


def _maybe_edge_case(rng, default, edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.04 else default


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 15)


def _shop(rng):
    active_shops = [shop for shop in SHOPS if shop != 77]
    return 1 if rng.random() < 0.3 else rng.choice([*active_shops, 900, None])


def _item(rng):
    active_items = [item for item, _, _ in ITEMS if item < 55 or item == LARGE_ID]
    return 33 if rng.random() < 0.3 else rng.choice([*active_items, 998, 996, None])


def _random_sale(rng):
    item = _item(rng)
    sale_date = dt.date(2015, 10, 31) - dt.timedelta(
        rng.randrange(100 + (item or 0) % 7 * 130)
    )
    upload_month = (
        sale_date.year * 12 + sale_date.month + _maybe_edge_case(rng, 0, [1, 2, 9, 30])
    )
    return (
        _maybe_edge_case(rng, f"{sale_date:%d.%m.%Y}", INVALID_DATES),
        _maybe_edge_case(
            rng, (sale_date.year - 2013) * 12 + sale_date.month - 1, [None, -1]
        ),
        _shop(rng),
        item,
        _maybe_edge_case(
            rng, rng.choice([9.99, 10.0, 0.1, 149.5]), [*NOT_FINITE, 0.0, -1.005, 1e9]
        ),
        _maybe_edge_case(
            rng,
            rng.choice([1.0, 1.0, 2.0, -1.0]),
            [*NOT_FINITE, 0.0, 0.125, -0.375, 90.0],
        ),
        utc(upload_month // 12, upload_month % 12 + 1, 1),
    )


def _edge_case_sales():
    """Build a shop-item pair whose state is deleted by a late return, and a re-uploaded row."""
    return [
        ("10.08.2015", 31, 2, 55, 5.0, 1.0, utc(2015, 9, 1)),
        ("11.08.2015", 31, 2, 55, 5.0, -2.0, utc(2015, 11, 8)),
        ("12.08.2015", 31, 2, 56, 5.0, 1.0, utc(2015, 9, 30, 23, 59, 59, 999_999)),
        ("12.08.2015", 31, 2, 56, 5.0, 1.0, utc(2015, 11, 9)),
    ]


def _random_prediction(rng, index):
    month = rng.randint(7, 11)
    value = rng.choice([0.5, 1.5, 2.5, round(rng.random() * 9, 4)])
    return (
        f"{rng.choice('aZé🙂ｚ')}{index}",
        _item(rng),
        _shop(rng),
        rng.choice([0, 0, 1, 2, 9, 10, LARGE_ID, None]),
        rng.choice(REGIONS),
        _maybe_edge_case(rng, dt.date(2015, month, 1), [None, dt.date(2015, 8, 15)]),
        rng.choice(
            [None, utc(2015, month, 1, 23, 30), utc(2015, month, 9, 0, 0, 0, 123_456)]
        ),
        _maybe_edge_case(rng, value, [*NOT_FINITE, -2.5]),
        _maybe_edge_case(rng, value + 1.5, [*NOT_FINITE, -9.0]),
        _maybe_edge_case(rng, max(value - 1.5, 0), NOT_FINITE),
    )


def _random_evaluation(rng, index):
    model = rng.choice(
        ["m1", "m2", "M2", "m3", "unmeasured", "undated", "m" * 201, None]
    )
    mape = {"unmeasured": float("nan"), "m2": 60.0, "m3": 75.0}.get(
        model, rng.uniform(20, 70)
    )
    retrained_at = None if model == "undated" else utc(2015, 5, rng.randint(1, 2), 23)
    return (
        index,
        rng.choice([*CATEGORIES, 404, None]),
        model,
        _maybe_edge_case(rng, mape, NOT_FINITE),
        rng.choice([rng.uniform(0, 9), 4.0, 0.0, -1.0, *NOT_FINITE]),
        _maybe_edge_case(rng, rng.uniform(0, 3), NOT_FINITE),
        _maybe_edge_case(rng, rng.uniform(-1, 1), NOT_FINITE),
        _maybe_edge_case(rng, 100, [None]),
        *(
            _maybe_edge_case(rng, utc(2015, n, rng.randint(1, 28), 22), [None])
            for n in range(1, 5)
        ),
        retrained_at,
    )


def _random_feedback(rng, index):
    return (
        rng.choice(
            [f"f{index}"] * 6 + ["shared", "shared", f"too-long-id-{index}", None]
        ),
        _maybe_edge_case(
            rng,
            rng.choice(["Overforecast", "Underforecast"]),
            ["other ", None, "i" * 201],
        ),
        _maybe_edge_case(rng, rng.choice(["Low", "High"]), ["high", None, "s" * 101]),
        rng.choice(["Looks off", "Two\nlines", " ", "", None, "🙁" * 500, "🙁" * 501]),
        rng.choice(REGIONS),
        _item(rng),
        _maybe_edge_case(
            rng, utc(2015, rng.randint(7, 10), rng.choice([1, 30]), 23), [None]
        ),
        rng.choice([0, 0, 1, 4, 404, None]),
    )


def _random_event(rng, index):
    hour = rng.choice([*range(0, 40), *range(43, 50), 59])
    seconds = rng.choice([0, 1800, 3599.999999])
    event_time = utc(2015, 10, 29) + dt.timedelta(hours=hour, seconds=seconds)
    return (
        _maybe_edge_case(rng, f"e{index}", [f"too-long-id-{index}"]),
        _maybe_edge_case(
            rng, event_time, [None, utc(1969, 12, 31, 23, 59, 59, 500_000)]
        ),
        _maybe_edge_case(rng, rng.choice(["m1", "m2"]), [None, "m" * 101]),
        _maybe_edge_case(rng, "scoring", [None, "t" * 51]),
        rng.choice(["success"] * 5 + ["failed", "failed", "FAILED", "success ", None]),
        _maybe_edge_case(rng, rng.randint(1, 900), [None, -1, 2**31 - 1]),
        _maybe_edge_case(rng, "ok", [None, "trace\n" * 300]),
        _maybe_edge_case(rng, rng.choice(["api", "loader"]), [None, "API"]),
    )
