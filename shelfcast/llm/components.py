"""Connected components for mostly star-shaped graphs, such as duplicate clusters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.joins import as_lookup
from shelfcast.runtime.scratch import materialize_with_metric


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, given a two-column undirected edge list.

    The component ID is its smallest node, which is omitted from the ``node`` column. Edges point
    from a child to a smaller parent (based on Liu and Tarjan, SOSA 2019). Each iteration moves a
    child's other edges to its minimum parent and shortcuts every edge to its parent's minimum
    parent. Path lengths halve per iteration, and a star forest converges in one.
    """
    edges_df = _edges(pairs_df.toDF("a", "b"), F.col("a"), F.col("b"), F.lit(True))
    changed = True
    while changed:
        min_parents_df = as_lookup(
            edges_df.groupBy("child").agg(F.min("parent")), "parents"
        )
        joined_df = edges_df.join(
            min_parents_df.toDF("child", "smallest"), "child"
        ).join(min_parents_df.toDF("parent", "above"), "parent", "left")
        is_non_min_parent = F.col("parent") != F.col("smallest")
        next_edges_df = _edges(
            joined_df,
            F.when(is_non_min_parent, F.col("smallest")).otherwise(F.col("child")),
            F.coalesce("above", "parent"),
            is_non_min_parent | F.col("above").isNotNull(),
        )
        edges_df, changed = materialize_with_metric(
            next_edges_df.groupBy("child", "parent").agg(F.max("moved").alias("moved")),
            "edges",
            F.max("moved"),
        )
    return edges_df.select(
        F.col("child").alias("node"), F.col("parent").alias("component")
    )


def _edges(df: DataFrame, a: Column, b: Column, changed: Column) -> DataFrame:
    return df.filter(a != b).select(
        F.greatest(a, b).alias("child"),
        F.least(a, b).alias("parent"),
        changed.alias("moved"),
    )
