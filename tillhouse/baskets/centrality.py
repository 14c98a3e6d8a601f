"""Weighted PageRank over the product co-occurrence graph.

Product pairs are never materialized, since their number is quadratic in the basket size. Scores are
aggregated per basket and propagated back to products, which is linear in the number of items.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    broadcast,
    call_function,
    col,
    count,
    desc,
    lit,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from tillhouse.baskets.items import basket_sizes
from tillhouse.operators.joins import many_to_many_join, skew_safe_join
from tillhouse.operators.lineage import Store, materialize, scratch_table
from tillhouse.operators.ordering import with_surrogate_key
from tillhouse.operators.parallel import estimate_num_partitions

# Up to this many products, scores (16 bytes each) are broadcast to avoid shuffling the items.
MAX_BROADCAST_PRODUCTS = 2_000_000

# Baskets above this size are unioned once per group of products sharing the same set of them.
GIANT_BASKET = 1_000


def cross_sell_rank(
    items: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    broadcast_products: int = MAX_BROADCAST_PRODUCTS,
) -> DataFrame:
    """Return the degree (`partners`) and PageRank `score` of each product that shares a basket.

    The edge weight between two products is their number of shared baskets. Scores sum to 1.
    """
    eligible_items = materialize(
        skew_safe_join(items, basket_sizes(items).filter("size > 1"), "basket")
    )
    weights = eligible_items.groupBy("product_id").agg(
        count("*").alias("baskets"),
        F.sum(col("size") - 1).alias("weight"),
        F.max(struct("size", "basket")).alias("largest"),
    )
    products = with_surrogate_key(
        weights, "node", [desc("weight"), "product_id"], start=0
    )
    memberships = materialize(
        skew_safe_join(eligible_items, products, "product_id").drop("product_id")
    )

    num_nodes = products.count()
    initial_score = 1 / max(num_nodes, 1)
    scores = products.select("node", lit(initial_score).alias("score"))
    run_pagerank = partial(
        _run_pagerank, scores, iterations, (1 - damping) * initial_score, damping
    )
    edges = memberships.select("basket", "node", "weight")
    if num_nodes <= broadcast_products:
        # Basket size is bounded by the product count, so each basket fits in one partition.
        num_partitions = estimate_num_partitions(items.sparkSession, edges.count())
        by_basket = (
            edges.repartition(num_partitions, "basket")
            .sortWithinPartitions("basket")
            .persist()
        )
        try:
            scores = run_pagerank(partial(_aggregate_by_window, by_basket), materialize)
        finally:
            by_basket.unpersist()
    else:
        scores = run_pagerank(
            partial(_aggregate_by_shuffle, edges, products), scratch_table
        )

    partner_count = col("largest.size") - 1 + zeroifnull("further")
    return (
        products.join(scores, "node")
        .join(_count_partners_outside_largest_basket(memberships), "node", "left")
        .select("product_id", partner_count.alias("partners"), "score")
    )


def _run_pagerank(
    scores: DataFrame,
    iterations: int,
    floor: float,
    damping: float,
    pool: Callable[[DataFrame], DataFrame],
    store: Store,
) -> DataFrame:
    """Run PageRank. `pool` returns each node's basket totals (`pooled`) and own share (`sent`)."""
    incoming_score = F.sum(col("pooled") - col("sent"))
    score = (floor + damping * incoming_score).alias("score")
    for _ in range(iterations):
        scores = store(pool(scores).groupBy("node").agg(score))
    return scores


def _aggregate_by_window(by_basket: DataFrame, scores: DataFrame) -> DataFrame:
    contributions = _compute_contributions(by_basket.join(broadcast(scores), "node"))
    return contributions.withColumn(
        "pooled", F.sum("sent").over(Window.partitionBy("basket"))
    )


def _aggregate_by_shuffle(
    edges: DataFrame, products: DataFrame, scores: DataFrame
) -> DataFrame:
    contributions = _compute_contributions(skew_safe_join(edges, scores, "node"))
    basket_totals = contributions.groupBy("basket").agg(F.sum("sent").alias("pooled"))
    incoming = skew_safe_join(edges, basket_totals, "basket").selectExpr(
        "node", "pooled", "0D AS sent"
    )
    self_contributions = products.join(scores, "node").selectExpr(
        "node", "0D", "score / weight * baskets"
    )
    return incoming.union(self_contributions)


def _compute_contributions(scored_edges: DataFrame) -> DataFrame:
    return scored_edges.selectExpr("basket", "node", "score / weight AS sent")


def _count_partners_outside_largest_basket(memberships: DataFrame) -> DataFrame:
    """Count each product's distinct partners that are not in its largest basket, as `further`.

    Baskets are encoded as bitmaps of 64-bit words, one bit per product, with popular products
    adjacent. A product's largest basket is only probed, while the rest are ORed word by word.
    Products in the same giant baskets reuse one union of those, computed for their `leader`.
    """
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (col("node") % 64).cast("int")
    )
    by_word = memberships.groupBy("basket", shiftright("node", 6).alias("word"))
    words = scratch_table(by_word.agg(bit_or(bit_mask).alias("bits")))
    is_giant = col("size") > GIANT_BASKET
    is_largest = col("basket") == col("largest.basket")
    leaders = scratch_table(_find_representative_nodes(memberships.filter(is_giant)))
    non_largest = memberships.filter(~is_largest)

    leader_nodes = leaders.filter("node = leader").select("node")
    giant_bitmaps = _union_partner_bitmaps(
        skew_safe_join(non_largest.filter(is_giant), leader_nodes, "node"), words
    )
    leader_bitmaps = scratch_table(giant_bitmaps.toDF("leader", "word", "known"))
    node_bitmaps = skew_safe_join(
        _union_partner_bitmaps(non_largest.filter(~is_giant), words),
        leaders,
        "node",
        how="left",
    )
    joined_bitmaps = skew_safe_join(
        node_bitmaps, leader_bitmaps, "leader", "word", how="left"
    )

    leader_counts = leader_bitmaps.groupBy("leader").agg(
        F.sum(bit_count("known")).alias("further")
    )
    counts = skew_safe_join(leaders, leader_counts, "leader").select("node", "further")
    counts = counts.union(
        joined_bitmaps.select("node", bit_count(_clear_bits("met", "known")))
    )
    return counts.groupBy("node").agg(F.sum("further").alias("further"))


def _find_representative_nodes(memberships: DataFrame) -> DataFrame:
    """Map each `node` to its `leader`, the lowest node with the same 128-bit basket set digest."""
    hash_columns = [
        bit_xor(xxhash64(lit(salt), "basket")).alias(salt) for salt in ("high", "low")
    ]
    digests = memberships.groupBy("node").agg(*hash_columns)
    leaders = digests.groupBy("high", "low").agg(F.min("node").alias("leader"))
    return skew_safe_join(digests, leaders, "high", "low").select("node", "leader")


def _union_partner_bitmaps(memberships: DataFrame, words: DataFrame) -> DataFrame:
    """Union bitmaps per `node` and `word` into `met`, masking out the node's largest basket."""
    node_baskets = memberships.select(
        "node", "basket", col("largest.basket").alias("largest")
    )
    partner_bitmaps = (
        many_to_many_join(node_baskets, words, "basket")
        .groupBy("node", col("largest").alias("basket"), "word")
        .agg(bit_or("bits").alias("met"))
    )
    with_largest = skew_safe_join(partner_bitmaps, words, "basket", "word", how="left")
    return with_largest.select("node", "word", _clear_bits("met", "bits").alias("met"))


def _clear_bits(bits_column: str, mask_column: str) -> Column:
    return col(bits_column).bitwiseAND(bitwise_not(zeroifnull(mask_column)))
