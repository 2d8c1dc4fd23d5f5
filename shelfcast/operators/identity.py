"""Entity resolution: map item ids to products across alias chains and cycles of any length.

Both graph algorithms take O(log n) iterations, where n is the length of the longest chain. Each
iteration runs a few joins and materializes the result to shared storage.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import MONTH_KEY
from shelfcast.functions.numbers import from_ticks, to_ticks
from shelfcast.operators.joins import join_null_safe
from shelfcast.operators.sales import apply_aliases, sum_by_month
from shelfcast.runtime.scratch import materialize, materialize_with_metric
from shelfcast.runtime.tasks import task_count


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each alias to the end of its chain, or to the minimum id of the cycle it reaches.

    Uses pointer jumping. Each id tracks the id reached so far (``ahead``) and the minimum id on
    that path (``lowest``). Each iteration appends the path from ``ahead``, doubling the length. If
    both halves have the same minimum, the path has revisited that id, so it is a cycle's minimum.
    """
    paths = aliases.select(
        "item_id",
        F.col("target_id").alias("ahead"),
        F.col("target_id").alias("lowest"),
        F.lit(False).alias("settled"),
    )
    unresolved_count = 1
    while unresolved_count:
        paths, unresolved_count = materialize_with_metric(
            _pointer_jumping_step(paths), "alias-ways", F.count_if(~F.col("settled"))
        )
    return paths.select("item_id", F.col("ahead").alias("target_id"))


def product_sales(
    sales: DataFrame, aliases: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Sum monthly units by shop and product, with the number of source item ids.

    If ``num_partitions`` is omitted, it is derived by counting the sales.
    """
    by_item = sum_by_month(sales, {"unit_ticks": to_ticks("item_cnt_day")})
    return (
        apply_aliases(by_item, resolve_alias_chains(aliases))
        .repartition(num_partitions or task_count(sales), *MONTH_KEY)
        .groupBy("year_month_date", "shop_id", F.col("item_id").alias("product_id"))
        .agg(
            from_ticks(F.sum("unit_ticks")).alias("monthly_items"),
            F.count("*").alias("source_items"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected edges ``(a, b)``, as ``(node, component)`` rows.

    Each component is labelled with one of its node ids; nodes with only self-loops are excluded.
    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each iteration maps every
    node to the minimum of itself and its neighbours under a new pseudo-random order. The graph
    shrinks by a constant factor per iteration regardless of topology, so the total work is linear.
    """
    mappings = []
    for salt in itertools.count():
        edges = edges.filter(F.col("a") != F.col("b"))
        mapping = materialize(_min_rank_neighbours(edges, salt), "renaming")
        mappings.append(mapping)
        edges, edge_count = materialize_with_metric(
            _contract_edges(edges, mapping), "links", F.count("*")
        )
        if not edge_count:
            break

    # Compose the mappings in reverse (smallest first) so that only the final join is large.
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "later")
        components = mapping.join(final_labels, "component", "left").select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return components


def resolve_identity(items: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each item id to its product's ``canonical_id`` and number of ids.

    Ids are linked by an alias or by a matching name and category. Matching items are first
    collapsed into one node, so the graph has at most one edge per alias. The canonical id is the
    lexicographically smallest, preferring ids in the item catalog.
    """
    ids = materialize(_map_ids_to_nodes(items, aliases), "item-ids")
    nodes = ids.select("item_id", "node")
    edges = (
        aliases.join(nodes.toDF("item_id", "a"), "item_id")
        .join(nodes.toDF("target_id", "b"), "target_id")
        .select("a", "b")
    )
    components = connected_components(materialize(edges, "links"))
    members = ids.join(
        materialize(components, "components"), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    # Materialize both sides: AQE only splits skewed keys in a join of two plain shuffles.
    members = materialize(members, "members")
    id_string = F.col("item_id").cast("string")
    canonical_id = F.coalesce(
        F.min(F.when(F.col("listed"), id_string)), F.min(id_string)
    )
    products = members.groupBy("component").agg(
        canonical_id.cast("bigint").alias("canonical_id"),
        F.count("*").alias("group_size"),
    )
    products = materialize(products, "products")
    return members.join(products, "component").select(
        "item_id", "canonical_id", "group_size"
    )


def _pointer_jumping_step(paths: DataFrame) -> DataFrame:
    next_paths = paths.toDF("ahead", "next_ahead", "next_lowest", "next_settled")
    is_chain_end = F.col("next_ahead").isNull()
    has_cycle = ~F.col("next_settled") & (F.col("lowest") == F.col("next_lowest"))
    new_target = F.when(has_cycle, F.col("lowest")).otherwise(
        F.coalesce("next_ahead", "ahead")
    )
    extended_paths = (
        paths.filter(~F.col("settled"))
        .join(next_paths, "ahead", "left")
        .select(
            "item_id",
            new_target.alias("ahead"),
            F.least("lowest", "next_lowest").alias("lowest"),
            (is_chain_end | F.col("next_settled") | has_cycle).alias("settled"),
        )
    )
    return paths.filter(F.col("settled")).unionByName(extended_paths)


def _min_rank_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    rank_a, rank_b = (F.xxhash64(F.lit(salt), endpoint) for endpoint in ("a", "b"))
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a <= rank_b, F.col("a")).otherwise(F.col("b")).alias("first"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    return endpoints.groupBy("node").agg(F.min_by("first", "rank").alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )


def _map_ids_to_nodes(items: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each id to a graph ``node``, shared by items with the same name and category.

    ``listed`` indicates whether the id is in the item catalog.
    """
    product_key = ["item_name", "item_category_id"]
    duplicate_groups = (
        items.filter(F.col("item_name") != "")
        .groupBy(*product_key)
        .agg(F.min("item_id").alias("node"), F.count("*").alias("ids"))
        .filter(F.col("ids") > 1)
    )
    duplicate_groups = materialize(duplicate_groups, "namesakes")
    catalog_items = join_null_safe(items, duplicate_groups, product_key).withColumn(
        "listed", F.lit(True)
    )
    alias_ids = aliases.select(
        F.explode(F.array("item_id", "target_id")).alias("item_id")
    )
    return catalog_items.join(alias_ids.distinct(), "item_id", "full").select(
        "item_id",
        F.col("listed").isNotNull().alias("listed"),
        F.coalesce("node", "item_id").alias("node"),
    )
