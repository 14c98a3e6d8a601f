"""Frequent itemset mining: find product sets of any size that are often ordered together.

Itemsets are mined level by level, as in Agrawal and Srikant's Apriori. MLlib's FP-growth is
unsuitable: one basket with a thousand frequent products causes a stack overflow on the executors.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    count,
    element_at,
    size,
)

from tillhouse.baskets.items import (
    count_baskets,
    basket_sizes,
    count_baskets_per_product,
)
from tillhouse.baskets.pairs import frequent_pairs
from tillhouse.operators.joins import filter_by_keys, skew_safe_join, union_all
from tillhouse.operators.lineage import scratch_table

# In baskets up to this size, an itemset is extended with every product in the basket. In larger
# baskets, its possible extensions are looked up from the candidate itemsets instead.
_SMALL_BASKET_THRESHOLD = 32


def frequent_product_sets(
    items: DataFrame, min_baskets: int = 5, one_in: int = 2000
) -> DataFrame:
    """Find frequent itemsets of two or more products.

    An itemset must occur in at least `min_baskets` baskets and have support of at least 1/`one_in`.
    """
    total_baskets = count_baskets(items)
    min_support_count = max(min_baskets, math.ceil(total_baskets / one_in))
    frequent_products = count_baskets_per_product(items).filter(
        col("baskets") >= min_support_count
    )
    items = scratch_table(filter_by_keys(items, frequent_products, "product_id"))

    pairs = frequent_pairs(items, min_support_count).select(
        array("product_a", "product_b").alias("products"),
        col("pair_baskets").alias("baskets"),
    )
    itemsets_by_level = [scratch_table(pairs)]
    items_with_size = scratch_table(
        skew_safe_join(items, basket_sizes(items).filter("size > 2"), "basket")
    )
    singletons = items_with_size.select(
        "basket", "size", array("product_id").alias("products")
    )
    occurrences = _extend_occurrences(singletons, itemsets_by_level[0], items_with_size)

    while not (
        candidates := scratch_table(
            _generate_candidates(itemsets_by_level[-1], itemsets_by_level[0])
        )
    ).isEmpty():
        prefixes = candidates.select(_itemset_prefix().alias("products"))
        prefix_matches = scratch_table(
            filter_by_keys(occurrences, prefixes, "products")
        )
        occurrences = scratch_table(
            _extend_occurrences(prefix_matches, candidates, items_with_size)
        )
        support_counts = occurrences.groupBy("products").agg(
            count("*").alias("baskets")
        )
        itemsets_by_level.append(
            scratch_table(support_counts.filter(col("baskets") >= min_support_count))
        )

    return union_all(itemsets_by_level).select(
        "products",
        size("products").alias("set_size"),
        "baskets",
        (col("baskets") / max(total_baskets, 1)).alias("support"),
    )


def _generate_candidates(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Generate (k+1)-item candidates by joining one k-itemset's suffix to another's prefix.

    Candidates are pruned unless their first and last products form a frequent pair.
    """
    first_item = element_at("products", 1).alias("first")
    last_item = element_at("products", -1).alias("last")
    left = itemsets.select(
        first_item, F.slice("products", 2, size("products")).alias("middle")
    )
    right = itemsets.select(_itemset_prefix().alias("middle"), last_item)
    return (
        left.join(right, "middle")
        .join(pairs.select(first_item, last_item), ["first", "last"], "left_semi")
        .select(concat(array("first"), "middle", array("last")).alias("products"))
    )


def _extend_occurrences(
    occurrences: DataFrame, candidates: DataFrame, items: DataFrame
) -> DataFrame:
    """Extend (basket, itemset) rows by one product to find the candidates in each basket."""
    last_item = element_at("products", -1).alias("product_id")
    extensions = candidates.select(_itemset_prefix().alias("products"), last_item)
    is_small = col("size") <= _SMALL_BASKET_THRESHOLD

    small_expanded = occurrences.filter(is_small).join(
        items.filter(is_small).drop("size"), "basket"
    )
    large_expanded = skew_safe_join(
        occurrences.filter(~is_small), extensions, "products"
    )
    small_matches = skew_safe_join(
        small_expanded, extensions, "products", "product_id", how="left_semi"
    )
    large_matches = skew_safe_join(
        large_expanded, items.filter(~is_small), "basket", "product_id", how="left_semi"
    )
    extended_itemset = array_append("products", col("product_id")).alias("products")
    return small_matches.unionByName(large_matches).select(
        "basket", "size", extended_itemset
    )


def _itemset_prefix() -> Column:
    return F.slice("products", 1, size("products") - 1)
