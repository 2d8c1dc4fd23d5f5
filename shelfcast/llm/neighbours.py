"""Approximate nearest neighbour search by inner product, using a k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Leaves are packed
into shards of bounded size; an oversized leaf spans several shards. Each query traverses the tree,
is routed to the shards holding its visited leaves, and is scored against those leaves. The number
of leaves to visit is calibrated against the exact neighbours of a small sample of queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shelfcast.llm.kmeans_tree import KMeansTree
from shelfcast.llm.texts import concat_ranges
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.runtime.scratch import (
    intermediate_tables,
    materialize,
    materialize_with_metric,
)
from shelfcast.runtime.shipping import ship_library

_PAIR_SCHEMA = "query_id bigint, id bigint, leaf int, score double"
_ROUTE_SCHEMA = "id bigint, vector array<double>, shard bigint, leaves array<bigint>"
_QUERIES_PER_BLOCK = 256
_QUERIES_PER_TRAVERSAL = 1_024


@dataclass(frozen=True)
class IndexSettings:
    """Tree and task size settings. The tree is fitted on at most ``sample_rows`` vectors."""

    sample_rows: int = 32_768
    branching: int = 16
    leaf_size: int = 64
    shard_rows: int = 8_192
    queries_per_task: int = 4_096
    calibration_queries: int = 256
    seed: int = 42


@dataclass(frozen=True)
class _Layout:
    """The k-means tree, with the row count and shard range of each node."""

    tree: KMeansTree
    sizes: np.ndarray
    first_shards: np.ndarray
    shard_counts: np.ndarray

    @classmethod
    def of(cls, tree: KMeansTree, sizes: np.ndarray, shard_rows: int) -> "_Layout":
        first_shards = (np.cumsum(sizes) - sizes) // shard_rows
        return cls(tree, sizes, first_shards, -(-sizes // shard_rows))

    def visit(self, query: np.ndarray, min_leaves: int, rows: int) -> np.ndarray:
        """Return a query's top leaves: at least ``min_leaves``, covering at least ``rows`` rows."""
        visited = []
        for leaf in self.tree.best_leaves(query):
            visited.append(leaf)
            rows -= self.sizes[leaf]
            if len(visited) >= min_leaves and rows <= 0:
                break
        return np.array(visited)


@dataclass(frozen=True)
class VectorIndex:
    """Indexed rows (``id``, ``vector``, ``leaf``, ``shard``) and the layout for routing queries."""

    rows: DataFrame
    layout: _Layout
    settings: IndexSettings

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return self.layout.tree.centroids.shape[1]


def build_index(
    vectors: DataFrame,
    settings: IndexSettings = IndexSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Index every valid vector by its integer id.

    A row is dropped if its id or vector is null, or if its vector is all zeros, contains a null or
    non-finite value, or differs from the most common length. Duplicate ids keep their smallest
    vector. Other columns are not read. Empty input produces an empty index.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    with intermediate_tables(spark) as keep:
        valid_df = materialize(
            _get_valid_vectors(vectors, id_col, vector_col), "vectors"
        )
        dimensions = (
            valid_df.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1
        )
        valid_df = valid_df.filter(F.size("vector") == dimensions)
        sample = _to_matrix(
            _sample_vectors(valid_df, settings.sample_rows, settings.seed)["vector"],
            dimensions,
        )
        sample = sample if len(sample) else np.zeros((1, dimensions))
        tree = KMeansTree.fit(
            sample, settings.branching, settings.leaf_size, settings.seed
        )
        broadcast_tree = spark.sparkContext.broadcast(tree)

        def assign_leaves(batch: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_tree.value.leaves_of(_to_matrix(batch, dimensions))
            )

        assigned_df = keep(
            valid_df.withColumn("leaf", F.arrow_udf(assign_leaves, "int")("vector")),
            "index",
        )

    sizes = np.zeros(len(tree.children), np.int64)
    for leaf, count in assigned_df.groupBy("leaf").count().collect():
        sizes[leaf] = count
    layout = _Layout.of(tree, sizes, settings.shard_rows)
    shard_ranges = pa.table(
        {
            "leaf": np.arange(len(sizes)),
            "first": layout.first_shards,
            "shards": layout.shard_counts,
        }
    )
    shard = F.col("first") + F.pmod(F.xxhash64("id"), F.col("shards"))
    rows = assigned_df.join(
        F.broadcast(spark.createDataFrame(shard_ranges.filter(sizes > 0))), "leaf"
    )
    return VectorIndex(
        rows.select("id", "vector", "leaf", shard.alias("shard")), layout, settings
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` neighbours: ``query_id``, ``rank``, ``id_col`` and ``score``.

    Average recall of the true neighbours is at least ``recall``. The score is the exact inner
    product in double precision, with ties broken by the smaller id. A query never matches its own
    id, and matches all other rows if there are fewer than ``k``. Queries that ``build_index`` would
    drop return no rows, as does any query against an empty index.
    """
    with intermediate_tables(queries.sparkSession) as keep:
        valid_queries = materialize(
            _get_valid_queries(index, queries, id_col, vector_col), "queries"
        )
        visits = _calibrate_leaf_visits(index, valid_queries, k, recall)
        routes = materialize(_routes(index, valid_queries, visits, k), "routes")

        # Salt hot shards to reduce skew: replicate the shard and split its queries across replicas.
        num_salts = F.ceil(F.count("*") / index.settings.queries_per_task).alias(
            "lanes"
        )
        salt_counts = routes.groupBy("shard").agg(num_salts)
        salt_counts, num_tasks = materialize_with_metric(
            salt_counts, "lanes", F.sum("lanes")
        )
        salt_counts = broadcast_if_small(salt_counts)

        def group_by_salted_shard(rows: DataFrame, salt: Column) -> GroupedData:
            salted_df = rows.join(salt_counts, "shard").select(
                *rows.columns, salt.alias("lane")
            )
            return salted_df.repartition(num_tasks or 1, "shard", "lane").groupBy(
                "shard", "lane"
            )

        query_groups = group_by_salted_shard(
            routes, F.pmod(F.xxhash64("id"), F.col("lanes"))
        )
        index_groups = group_by_salted_shard(
            index.rows, F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        )

        def search_shard(shard_queries: pa.Table, rows: pa.Table) -> pa.Table:
            return _find_top_k_pairs(shard_queries, rows, k)

        top_k_df = _rank_top_k(
            query_groups.cogroup(index_groups).applyInArrow(search_shard, _PAIR_SCHEMA),
            k,
        )
        return keep(
            top_k_df.select("query_id", "rank", F.col("id").alias(id_col), "score"),
            "nearest",
        )


def _get_valid_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("vector", lambda x: x != 0)
    return (
        rows.filter(F.col("id").isNotNull() & is_finite & is_nonzero)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _get_valid_queries(
    index: VectorIndex, queries: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    return _get_valid_vectors(queries, id_col, vector_col).filter(
        F.size("vector") == index.dimensions
    )


def _sample_vectors(vectors: DataFrame, count: int, seed: int) -> pa.Table:
    """Randomly sample up to ``count`` rows, sorting only about ``2 * count`` candidate ids."""
    sample_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 1) / 2.0**63
    candidate_ids = vectors.select("id").filter(
        sample_key * vectors.count() <= 2 * count + 100
    )
    ids = candidate_ids.orderBy(sample_key, "id").limit(count)
    return vectors.join(F.broadcast(ids), "id").toArrow().sort_by("id")


def _calibrate_leaf_visits(
    index: VectorIndex, queries: DataFrame, k: int, recall: float
) -> int:
    """Increase leaf visits until mean recall minus two standard errors reaches ``recall``."""
    sample = _sample_vectors(
        queries, index.settings.calibration_queries, index.settings.seed + 1
    )
    broadcast_sample = queries.sparkSession.sparkContext.broadcast(sample)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k_pairs(
                broadcast_sample.value, pa.table(batch), k
            ).to_batches()

    if not len(sample):
        return 1
    exact_df = _rank_top_k(index.rows.mapInArrow(brute_force_search, _PAIR_SCHEMA), k)
    true_leaves = dict(
        exact_df.groupBy("query_id").agg(F.collect_list("leaf")).collect()
    )
    visits_needed = []
    for query_id, vector in zip(
        sample["id"].to_pylist(), _to_matrix(sample["vector"], index.dimensions)
    ):
        if query_id in true_leaves:
            leaf_ranks = {
                leaf: n
                for n, leaf in enumerate(index.layout.tree.best_leaves(vector), 1)
            }
            visits_needed.append(
                np.array([leaf_ranks[leaf] for leaf in true_leaves[query_id]])
            )

    visits = 1
    while visits_needed and visits < len(index.layout.sizes):
        recalls = np.array([np.mean(needed <= visits) for needed in visits_needed])
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
            break
        visits = math.ceil(visits * 1.05)
    return visits


def _routes(index: VectorIndex, queries: DataFrame, visits: int, k: int) -> DataFrame:
    """Return one row per query and target shard, listing the leaves to search in that shard."""
    broadcast_layout = queries.sparkSession.sparkContext.broadcast(index.layout)
    dimensions = index.dimensions

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = broadcast_layout.value
        for batch in batches:
            for row_idx, vector in enumerate(_to_matrix(batch["vector"], dimensions)):
                leaves = np.sort(layout.visit(vector, visits, k + 1))
                shards = concat_ranges(
                    layout.first_shards[leaves], layout.shard_counts[leaves]
                )
                unique_shards, starts = np.unique(shards, return_index=True)
                leaves_by_shard = pa.ListArray.from_arrays(
                    np.append(starts, len(shards)),
                    np.repeat(leaves, layout.shard_counts[leaves]),
                )
                query_rows = batch.take(np.full(len(unique_shards), row_idx))
                query_rows = query_rows.append_column("shard", pa.array(unique_shards))
                yield query_rows.append_column("leaves", leaves_by_shard)

    # Partition by query count: tree traversal costs far more than the input size suggests.
    num_tasks = queries.count() // _QUERIES_PER_TRAVERSAL + 1
    return queries.repartition(num_tasks).mapInArrow(route_queries, _ROUTE_SCHEMA)


def _find_top_k_pairs(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` rows per query, restricted to its ``leaves`` if that column exists."""
    if not len(queries) or not len(rows):
        return pa.table({})
    rows = rows.sort_by("leaf")
    vectors = _to_matrix(rows["vector"], len(rows["vector"][0]))
    ids = rows["id"].to_numpy()
    leaves, results = rows["leaf"].to_numpy(), []
    for block in queries.combine_chunks().to_batches(_QUERIES_PER_BLOCK):
        query_vectors = _to_matrix(block["vector"], vectors.shape[1])
        query_ids = block["id"].to_numpy()
        if "leaves" in block.column_names:
            approx_scores = _score_visited_leaves(
                query_vectors, block["leaves"], vectors, leaves
            )
        else:
            approx_scores = query_vectors @ vectors.T
        approx_scores[query_ids[:, None] == ids] = -np.inf
        query_idx, row_idx, scores = _rerank_exact(
            approx_scores, query_vectors, vectors, ids, k
        )
        columns = [query_ids[query_idx], ids[row_idx], leaves[row_idx], scores]
        results.append(pa.table(columns, ["query_id", "id", "leaf", "score"]))
    return pa.concat_tables(results)


def _score_visited_leaves(
    query_vectors: np.ndarray,
    visited_leaves: pa.ListArray,
    vectors: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    scores = np.full((len(query_vectors), len(vectors)), -np.inf)
    query_idx = np.repeat(
        np.arange(len(query_vectors)), pc.list_value_length(visited_leaves).to_numpy()
    )
    flat_leaves = visited_leaves.flatten().to_numpy()
    for leaf in np.unique(flat_leaves):
        leaf_rows = slice(*np.searchsorted(leaves, [leaf, leaf + 1]))
        leaf_queries = query_idx[flat_leaves == leaf]
        scores[leaf_queries, leaf_rows] = (
            query_vectors[leaf_queries] @ vectors[leaf_rows].T
        )
    return scores


def _rerank_exact(
    approx_scores: np.ndarray,
    query_vectors: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rescore the top candidates in a fixed summation order and keep the top ``k`` per query.

    Rounding in a matrix product varies by position, which would make tie-breaking nondeterministic.
    """
    kth = max(len(vectors) - k, 0)
    tolerance = 1e-12 * np.abs(query_vectors).sum(axis=1) * np.abs(vectors).max()
    cutoff = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    query_idx, row_idx = np.nonzero(
        (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
    )
    scores = np.zeros(len(query_idx))
    for dim in range(vectors.shape[1]):
        scores += query_vectors[query_idx, dim] * vectors[row_idx, dim]
    order = np.lexsort((ids[row_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[top_k], row_idx[top_k], scores[top_k]


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return pairs.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimensions)
