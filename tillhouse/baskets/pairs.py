"""Frequent product pairs and the affinity groups derived from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.baskets.items import (
    count_baskets,
    basket_sizes,
    count_baskets_per_product,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.lineage import scratch_table

MIN_SHARED_BASKETS = 3

# Two products are linked if they co-occur in at least this percentage of each product's baskets.
MIN_LINK_PERCENT = 5

# Maximum baskets per product excluded from the self-join. Each costs a lookup per candidate pair.
_MAX_EXCLUDED_BASKETS = 4

# Baskets with more products than this count as large. They are joined in blocks of about this
# size, so the work can be spread across tasks.
_BLOCK_SIZE = 32


def frequent_pairs(
    items: DataFrame, min_baskets: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Return pairs `product_a` < `product_b` whose exact `pair_baskets` is at least `min_baskets`.

    Enumerating all pairs is quadratic in the largest basket size, so this uses a prefix-filtered
    overlap join (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). For each product,
    the k largest of its large baskets are excluded, with k < `min_baskets`. A frequent pair loses
    at most k shared baskets, so it still co-occurs in a smaller one. Only candidates that can still
    reach the threshold are then looked up in the excluded baskets.
    """
    k = min(min_baskets - 1, _MAX_EXCLUDED_BASKETS)
    large_baskets = scratch_table(basket_sizes(items).filter(col("size") > _BLOCK_SIZE))
    large_basket_items = skew_safe_join(items, large_baskets, "basket")

    # Spark applies a limit on row_number within each task before the shuffle.
    size_window = Window.partitionBy("product_id").orderBy(desc("size"), "basket")
    top_k = large_basket_items.withColumn(
        "place", row_number().over(size_window)
    ).filter(col("place") <= k)
    excluded_baskets = collect_list("basket").alias("aside")
    exclusions = scratch_table(top_k.groupBy("product_id").agg(excluded_baskets))

    items_with_size = skew_safe_join(items, large_baskets, "basket", how="left")
    is_included = isnull("aside") | ~array_contains("aside", col("basket"))
    candidates = _count_cooccurrences(
        skew_safe_join(items_with_size, exclusions, "product_id", how="left").filter(
            is_included
        )
    )
    for side in "ab":
        side_exclusions = exclusions.toDF(f"product_{side}", f"aside_{side}")
        candidates = skew_safe_join(
            candidates, side_exclusions, f"product_{side}", how="left"
        )

    # Null (no lookup needed) unless both products appear in a large basket.
    baskets_to_check = array_union("aside_a", "aside_b")
    may_be_frequent = (
        col("met") + when(baskets_to_check.isNull(), 0).otherwise(k) >= min_baskets
    )
    lookup_product = when(array_contains("aside_a", col("basket")), col("product_b"))
    lookups = (
        candidates.filter(may_be_frequent)
        .withColumn("basket", explode_outer(baskets_to_check))
        .withColumn("product_id", coalesce(lookup_product, "product_a"))
    )
    return (
        skew_safe_join(lookups, large_basket_items, "basket", "product_id", how="left")
        .groupBy("product_a", "product_b")
        .agg((F.max("met") + count("size")).alias("pair_baskets"))
        .filter(col("pair_baskets") >= min_baskets)
    )


def with_product_basket_counts(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Add `baskets_a` and `baskets_b`, the number of baskets containing each product of a pair."""
    counts = count_baskets_per_product(items)
    for side in "ab":
        side_counts = counts.toDF(f"product_{side}", f"baskets_{side}")
        pairs = skew_safe_join(pairs, side_counts, f"product_{side}")
    return pairs


def basket_pairs(items: DataFrame, min_baskets: int = MIN_SHARED_BASKETS) -> DataFrame:
    """Return frequent pairs with their lift and their confidence in both directions."""
    pair_count = col("pair_baskets")
    count_a = col("baskets_a")
    count_b = col("baskets_b")
    metrics = {
        "confidence_ab": pair_count / count_a,
        "confidence_ba": pair_count / count_b,
        "lift": pair_count.cast("double")
        * count_baskets(items)
        / (count_a.cast("double") * count_b),
    }
    return with_product_basket_counts(
        frequent_pairs(items, min_baskets), items
    ).withColumns(metrics)


def affinity_groups(
    items: DataFrame, link_percent: int = MIN_LINK_PERCENT
) -> DataFrame:
    """Group linked products into connected components, each labeled by its smallest product id."""
    is_linked = (
        col("pair_baskets") * 100 >= greatest("baskets_a", "baskets_b") * link_percent
    )
    pairs = with_product_basket_counts(frequent_pairs(items), items)
    edges = scratch_table(pairs.filter(is_linked).select("product_a", "product_b"))

    endpoints = edges.select(
        explode(array("product_a", "product_b")).alias("product_id")
    )
    components = connected_components(edges).toDF("product_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    linked_products = skew_safe_join(components, group_sizes, "group_id").join(
        endpoints.groupBy("product_id").agg(count("*").alias("links")), "product_id"
    )
    products = items.select("product_id").distinct()
    return products.join(linked_products, "product_id", "left").select(
        "product_id",
        coalesce("group_id", "product_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        zeroifnull("links").alias("links"),
    )


def _count_cooccurrences(items: DataFrame) -> DataFrame:
    """Count co-occurrences per product pair as `met`. Expects a null `size` for small baskets."""
    num_blocks = coalesce(ceil(col("size") / _BLOCK_SIZE), lit(1))
    hashed_block = pmod(xxhash64("product_id"), num_blocks).alias("block")
    all_blocks = explode(sequence(lit(0), num_blocks - 1)).alias("block")
    salted = items.select("basket", hashed_block, col("product_id").alias("product_a"))
    replicated = items.select(
        "basket", all_blocks, col("product_id").alias("product_b")
    )
    return (
        salted.join(replicated, ["basket", "block"])
        .filter(col("product_a") < col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(count("*").alias("met"))
    )
