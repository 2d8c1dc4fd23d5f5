"""Near-duplicate document clustering using LSH banding over SetSketch registers.

1. Deduplicate documents with identical shingle sets.
2. Split the registers into bands, and put documents with a matching band in the same bucket.
3. Assign each such document to an anchor: the best-connected document in its buckets. Split each
   anchor group into slices and compare each slice together with its anchor. This resolves a group
   of near duplicates of any size in linear time.
4. Compare documents that share a bucket but are not yet connected, two slices at a time. In hot
   buckets, such as those caused by a common template, first use each document's unique shingles
   to prune pairs that cannot reach the threshold.

Each task processes one bounded-size tile and returns a spanning forest of its similarity edges, so
the pairs within a group are never materialized as rows.
"""

import functools
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelfcast.llm import shingles
from shelfcast.llm.components import find_connected_components
from shelfcast.llm.set_sketch import REGISTER_TYPE, REGISTERS, band_width
from shelfcast.llm.texts import map_texts
from shelfcast.operators.joins import as_lookup
from shelfcast.runtime.scratch import intermediate_tables, materialize

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilaritySettings:
    """Matching criteria and partitioning settings for the near-duplicate search.

    ``risk`` bounds the false-negative probability for a pair exactly at the threshold, separately
    for banding and for the similarity estimate. A slice holds about ``slice_documents`` documents
    or ``slice_shingles`` shingles, whichever comes first; neither changes which pairs are sought.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    risk: float = 1e-5
    slice_documents: int = 1_000
    slice_shingles: int = 1_000_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Texts are lowercased (A to Z only) and split on ASCII whitespace. A text's shingle set is its
    distinct n-grams of ``shingle_words`` words; a shorter text forms a single shingle. Two
    documents match if the Jaccard similarity of their full sets meets the threshold.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    A null or blank text has an empty set and no matches. A row with a null id has no matches, gets
    a null component, and is kept. Rows with the same id are treated as one document, which can
    match through any of their texts. Other columns are not read. Empty input returns an empty
    result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    with intermediate_tables(docs.sparkSession) as materialize_result:
        sketches = materialize(
            _compute_sketches(texts, similarity, with_shingles=False), "sketches"
        )
        distinct_sketches, duplicate_edges = _collapse_exact_duplicates(sketches)
        edges = _find_similarity_edges(
            _find_shared_buckets(distinct_sketches, similarity), texts, similarity
        )
        components = find_connected_components(
            materialize(edges.union(duplicate_edges), "links")
        )

        component_id = F.coalesce("component", "id")
        assignments = sketches.join(
            as_lookup(components.toDF("id", "component"), "components"), "id", "left"
        ).select(
            F.col("id").alias(id_col),
            F.col("size").alias("n_shingles"),
            component_id.alias("component_id"),
            F.col("id").eqNullSafe(component_id).alias("kept"),
        )
        return materialize_result(assignments, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per cluster found by ``find_near_duplicates``, with its columns unchanged.

    If several rows share the kept id, keep the one whose text sorts last. All null ids are kept.
    """
    duplicate_ids = (
        find_near_duplicates(docs, similarity, id_col, text_col)
        .groupBy(F.col(id_col).alias("id"), "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    duplicate_ids = as_lookup(duplicate_ids.drop("count"), "dropped")
    rows = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
    retained = rows.join(duplicate_ids, "id", "left_anti")
    if not (repeated_ids := duplicate_ids.filter("kept")).isEmpty():
        dedup_window = Window.partitionBy("id").orderBy(F.col("row")[text_col].desc())
        ranked = rows.join(repeated_ids, "id").withColumn(
            "version", F.row_number().over(dedup_window)
        )
        retained = retained.union(
            ranked.filter(F.col("version") == 1).select("id", "row")
        )
    return retained.select("row.*")


def _compute_sketches(
    texts: DataFrame, similarity: SimilaritySettings, with_shingles: bool
) -> DataFrame:
    kernel = functools.partial(
        shingles.describe, width=similarity.shingle_words, with_shingles=with_shingles
    )
    result_type = shingles.SET_TYPE if with_shingles else shingles.SKETCH_TYPE
    sketch = map_texts(texts.sparkSession, F.col("text"), kernel, result_type)
    return texts.withColumn("text", sketch).select("*", "text.*").drop("text")


def _collapse_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first document's sketch for each shingle set, and edges from its duplicates."""
    valid_sketches = sketches.filter((F.col("size") > 0) & F.col("id").isNotNull())
    duplicate_groups = (
        valid_sketches.groupBy("fingerprint")
        .agg(F.min("id").alias("root"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    with_roots = valid_sketches.join(
        as_lookup(duplicate_groups.drop("count"), "copied"), "fingerprint", "left"
    )
    is_first = F.col("id") == F.coalesce("root", "id")
    return with_roots.filter(is_first), with_roots.filter(~is_first).select(
        "id", "root"
    )


def _find_shared_buckets(
    sketches: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``id``, ``bucket`` and bucket ``count`` for LSH buckets with multiple documents."""
    width = band_width(similarity.threshold, similarity.risk)
    band_bytes = width * REGISTER_TYPE.itemsize
    bands = F.explode(F.sequence(F.lit(0), F.lit(REGISTERS // width - 1)))
    bucket = F.xxhash64(
        "band", F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
    )
    entries = sketches.withColumn("band", bands).select("id", bucket.alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    return materialize(
        entries.join(as_lookup(shared_buckets, "buckets"), "bucket").distinct(),
        "members",
    )


def _find_similarity_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    anchored_texts = texts.join(
        as_lookup(_select_anchors(members), "anchors"), "id"
    ).distinct()
    sets = materialize(
        _compute_sketches(anchored_texts, similarity, with_shingles=True), "sets"
    )
    sets = sets.filter(F.col("size") > 0)
    load = F.greatest(
        F.col("size") / similarity.slice_shingles, F.lit(1 / similarity.slice_documents)
    )
    documents = sets.select("id", "anchor", load.alias("load"))

    anchor_groups = as_lookup(
        documents.groupBy("anchor").agg(_slice_count()), "gatherings"
    )
    documents = documents.join(anchor_groups, "anchor")
    first_pass_edges = _compare(
        _build_anchor_tiles(documents, anchor_groups), sets, similarity
    )

    # A closed group needs no more internal comparisons: it is connected or fit in a single tile.
    anchor_matches = first_pass_edges.select(
        "id", F.col("root").alias("anchor"), "root"
    ).distinct()
    is_closed = (
        F.col("root").isNotNull()
        | (F.col("id") == F.col("anchor"))
        | (F.col("slices") == 1)
    )
    grouped = documents.join(anchor_matches, ["id", "anchor"], "left").select(
        "id",
        "load",
        F.coalesce("root", "id").alias("known_root"),
        F.struct("anchor", is_closed.alias("closed")).alias("group"),
    )
    members = _with_reach(members, sets, similarity)
    cross_group_tiles = _build_cross_group_tiles(
        materialize(grouped, "groups"), members
    )
    return first_pass_edges.union(_compare(cross_group_tiles, sets, similarity))


def _select_anchors(members: DataFrame) -> DataFrame:
    """Select each document's anchor: the member of its buckets with the largest total bucket size."""
    weights = members.groupBy("id").agg(F.sum("count").alias("weight"))
    bucket_anchors = (
        members.join(weights, "id")
        .groupBy("bucket")
        .agg(F.min(F.struct(-F.col("weight"), "id")).alias("hub"))
    )
    return (
        members.join(as_lookup(bucket_anchors, "hubs"), "bucket")
        .groupBy("id")
        .agg(F.min("hub")["id"].alias("anchor"))
    )


def _build_anchor_tiles(documents: DataFrame, anchor_groups: DataFrame) -> DataFrame:
    non_anchors = documents.filter(F.col("id") != F.col("anchor")).select(
        "id", "anchor", _slice_index().alias("slice")
    )
    last_slice = F.col("slices") - 1
    anchors = anchor_groups.select(
        "anchor", "anchor", F.explode(F.sequence(F.lit(0), last_slice))
    )
    return non_anchors.union(anchors).select(
        "id",
        F.xxhash64("anchor", "slice").alias("tile"),
        F.xxhash64("id").alias("side"),
        F.col("id").alias("known_root"),
        (F.col("id") != F.col("anchor")).cast("bigint").alias("priority"),
    )


def _with_reach(
    members: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Add a ``crowded`` flag for hot buckets and a per-member ``reach`` used to prune pairs.

    Among documents in hot buckets, only non-unique shingles can contribute to an overlap. A
    document may have enough for no match (0), a match with a smaller document (1), or any match
    (2). All other documents get 3. Two documents can match only if their reaches sum to at least 3.
    """
    members = members.withColumn(
        "crowded", F.col("count") > similarity.slice_documents / 10
    )
    hot_bucket_sets = sets.join(members.filter("crowded").select("id").distinct(), "id")
    hot_bucket_sets = hot_bucket_sets.withColumn(
        "owner", F.xxhash64("id", "fingerprint")
    )
    unique_shingle_counts = (
        hot_bucket_sets.select("owner", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.count("*").alias("owners"))
        .filter(F.col("owners") == 1)
        .groupBy("owner")
        .agg(F.count("*").alias("private"))
    )
    shared_fraction = (
        1 - F.coalesce("private", F.lit(0)) / F.col("size") + _ROUNDING_TOLERANCE
    )
    overlap_bounds = (
        hot_bucket_sets.join(unique_shingle_counts, "owner", "left")
        .groupBy("id")
        .agg(F.max(shared_fraction))
    )
    max_overlap = F.col("share")
    threshold = similarity.threshold
    cutoffs = (threshold, 2 * threshold / (1 + threshold))
    reach = F.coalesce(
        sum((max_overlap >= cutoff).cast("int") for cutoff in cutoffs), F.lit(3)
    )
    overlap_lookup = as_lookup(overlap_bounds.toDF("id", "share"), "shares")
    return members.join(overlap_lookup, "id", "left").withColumn("reach", reach)


def _build_cross_group_tiles(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Assign each document to a tile for every slice it shares a bucket with.

    For a hot bucket, this includes all slices of every group present in the bucket.
    """
    groups = as_lookup(documents.groupBy("group").agg(_slice_count()), "group-slices")
    documents = documents.join(groups, "group").withColumn("slice", _slice_index())
    entries = members.join(documents.select("id", "group", "slice"), "id")
    bucket_slices = entries.select(
        "bucket", "group", F.when(~F.col("crowded"), F.col("slice")), "reach"
    )
    bucket_slices = bucket_slices.toDF(
        "bucket", "other", "only", "other_reach"
    ).distinct()
    candidate_slices = (
        entries.join(as_lookup(bucket_slices, "present"), "bucket")
        .filter((F.col("group") != F.col("other")) | ~F.col("group.closed"))
        .filter(F.col("reach") + F.col("other_reach") >= 3)
        .select("id", "other", "only")
        .distinct()
    )
    slice_key = F.col("own")
    other_slice_key = F.xxhash64("other", "slice")
    slice_indices = F.sequence(
        F.coalesce("only", F.lit(0)), F.coalesce("only", F.col("slices") - 1)
    )
    return (
        documents.select("id", "known_root", F.xxhash64("group", "slice").alias("own"))
        .join(candidate_slices, "id")
        .join(groups.toDF("other", "slices"), "other")
        .withColumn("slice", F.explode(slice_indices))
        .select(
            "id",
            F.xxhash64(
                F.least(slice_key, other_slice_key),
                F.greatest(slice_key, other_slice_key),
            ).alias("tile"),
            F.when(slice_key == other_slice_key, F.xxhash64("id"))
            .otherwise(slice_key)
            .alias("side"),
            "known_root",
            slice_key.alias("priority"),
        )
    )


def _compare(
    placements: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    threshold = Fraction(similarity.threshold).limit_denominator(10_000)
    risk = similarity.risk

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return shingles.link_tile(tile, threshold, risk)

    edge_schema = StructType(
        [StructField(name, sets.schema["id"].dataType) for name in ("id", "root")]
    )
    tiles = placements.distinct().join(
        sets.select("id", "size", "registers", "shingles"), "id"
    )
    return materialize(
        tiles.groupBy("tile").applyInArrow(find_tile_edges, edge_schema), "links"
    )


def _slice_count() -> Column:
    return F.ceil(F.sum("load")).alias("slices")


def _slice_index() -> Column:
    return F.pmod(F.xxhash64("id"), F.col("slices"))
