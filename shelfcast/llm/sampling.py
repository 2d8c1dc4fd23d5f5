"""Size-bounded sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import as_lookup
from shelfcast.runtime.scratch import intermediate_tables, materialize


@dataclass(frozen=True)
class SampleBounds:
    """Limits on the row count and total bytes of a sample collected to the driver."""

    rows: int = 20_000
    total_bytes: int = 12_000_000


def sampling_metadata(text: Column) -> list[Column]:
    """Return the columns needed for sampling: the text's hash and its size in bytes."""
    return [F.xxhash64(text).alias("draw"), F.octet_length(text).alias("size")]


def draw_sample(
    metadata_df: DataFrame, texts: DataFrame, bounds: SampleBounds
) -> pa.Table:
    """Sample full texts from the single-column ``texts``, returning ``text`` and ``label`` rows.

    ``metadata_df`` holds the ``sampling_metadata`` columns and ``label`` of each candidate text.
    Sampling is class-balanced: a rare label gets as many texts as a common one, or all it has.
    Duplicate texts count once, and the sample is independent of row order. Null labels and null or
    empty texts are excluded, as is any text that would exceed the byte budget or use more than a
    tenth of it.
    """
    with intermediate_tables(texts.sparkSession):
        has_valid_size = F.col("size").between(1, bounds.total_bytes // 10)
        valid_df = metadata_df.filter(F.col("label").isNotNull() & has_valid_size)
        distinct_df = materialize(
            valid_df.select("draw", "size", "label").distinct(), "outlines"
        )
        approx_rank = F.shiftrightunsigned("draw", 1) / 2.0**63 * F.col("count")
        candidates = (
            distinct_df.join(
                as_lookup(distinct_df.groupBy("label").count(), "labels"), "label"
            )
            # Rows ranked beyond this cutoff won't be selected, so drop them before sorting.
            .filter(approx_rank <= 2 * bounds.rows + 100)
            .orderBy(approx_rank, "draw", "label")
            .limit(bounds.rows)
            .toArrow()
        )

    fits_budget = []
    remaining_bytes = bounds.total_bytes
    for size in candidates["size"].to_pylist():
        fits_budget.append(size <= remaining_bytes)
        remaining_bytes -= size * fits_budget[-1]
    selected = candidates.select(["draw", "label"]).filter(
        pa.array(fits_budget, pa.bool_())
    )

    selected_df = F.broadcast(texts.sparkSession.createDataFrame(selected))
    return (
        texts.toDF("text")
        .join(selected_df, F.xxhash64("text") == F.col("draw"))
        .select(F.make_valid_utf8("text").alias("text"), "label", "draw")
        .distinct()
        .toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
        .drop_columns("draw")
    )
