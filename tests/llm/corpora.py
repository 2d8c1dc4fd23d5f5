"""Helpers for generating synthetic test documents."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ka lo mi tu ren sa vo li"

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = [
    "id",
    "row",
    "size",
    "label",
    "count",
    "version",
    "_found",
    "_RESULT",
    "_place",
    "a.b",
]


def documents(spark, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Build a DataFrame from ``rows`` and add ``COLLIDING_COLUMNS``, each set to its own name."""
    return frame(spark, rows, schema).select(
        "*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS)
    )


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    """Assert that all ``COLLIDING_COLUMNS`` are present and unchanged."""
    extras_df = result_df.select(
        *(F.col(f"`{name}`") for name in COLLIDING_COLUMNS)
    ).distinct()
    assert [list(row) for row in extras_df.collect()] == [COLLIDING_COLUMNS]


def words(rng: random.Random, count: int, syllables: str = SYLLABLES) -> list[str]:
    """Generate ``count`` random words of one to four syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Return a copy with ``num_edits`` random word insertions, deletions or substitutions."""
    edited = list(original)
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(
            len(edited) or 1
        ), rng.choice([(0, 1), (1, 0), (1, 1)])
        edited[position : position + num_deleted] = words(rng, num_inserted)
    return edited
