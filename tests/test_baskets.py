"""Compare basket analysis with brute-force results, including on very large baskets."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from tests.support import to_sorted_lines, bag, create_df
from tillhouse.baskets import centrality
from tillhouse.baskets.bundles import frequent_product_sets
from tillhouse.baskets.centrality import cross_sell_rank
from tillhouse.baskets.pairs import frequent_pairs


def create_basket_items_df(spark, baskets):
    rows = [
        (f"B{n}", product) for n, basket in enumerate(baskets) for product in basket
    ]
    return create_df(spark, "basket string, product_id string", rows)


@pytest.fixture(scope="module")
def baskets() -> list[list[str]]:
    rng = random.Random(5)
    products = [f"P{n:03d}" for n in range(200)]
    large_baskets = [
        rng.sample(products[:170], size) for size in (33, 40, 40, 60, 90, 90, 120, 160)
    ]
    small_baskets = [rng.sample(products[::5], rng.randint(1, 6)) for _ in range(300)]
    return [sorted(basket) for basket in (*large_baskets, *small_baskets, ["loner"])]


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("min_baskets", [1, 3, 7])
def test_pair_counts_are_exact(spark, baskets, min_baskets):
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    expected = Counter((*pair, n) for pair, n in counts.items() if n >= min_baskets)
    assert (
        bag(frequent_pairs(create_basket_items_df(spark, baskets), min_baskets))
        == expected
    )


def test_avoids_pair_explosion_for_large_baskets(spark):
    # Two baskets of 100,000 products would generate ten billion pairs.
    large_baskets = spark.range(100_000).select(
        explode(lit(["G1", "G2"])), col("id").cast("string")
    )
    items = create_basket_items_df(spark, [["1", "2"], ["3", "other"]]).union(
        large_baskets
    )
    assert to_sorted_lines(frequent_pairs(items)) == ["1 2 3"]

    ranks = cross_sell_rank(items, iterations=1)
    assert bag(ranks.select("partners")) == {(99_999,): 99_999, (100_000,): 1, (1,): 1}


def test_finds_frequent_itemsets_of_all_sizes(spark):
    rng = random.Random(6)
    baskets = [
        sorted(rng.sample("abcdefghijkl", rng.randint(1, 8))) for _ in range(120)
    ]
    baskets += [list("abcxyz")] * 6
    counts = Counter(
        s for b in baskets for size in range(2, 9) for s in combinations(b, size)
    )

    actual = frequent_product_sets(
        create_basket_items_df(spark, baskets), min_baskets=5, one_in=25
    ).collect()
    assert sorted((tuple(row.products), *row[1:]) for row in actual) == sorted(
        (products, len(products), n, n / 126)
        for products, n in counts.items()
        if n >= 6
    )
    assert max(row.set_size for row in actual) == 6


def test_large_basket_contributes_to_itemset_support(spark):
    # Each group of four products is in four small baskets and needs the large one to reach support 5.
    small_basket_ids = [expr(f"'{copy}-' || (id DIV 4)") for copy in range(4)]
    items = spark.range(10_000).select(
        explode(array(lit("giant"), *small_basket_ids)), F.hex("id")
    )
    actual = frequent_product_sets(items.toDF("basket", "product_id"), one_in=10**6)
    assert bag(actual.select("set_size", "baskets")) == {
        (2, 5): 15000,
        (3, 5): 10000,
        (4, 5): 2500,
    }


@pytest.mark.parametrize("broadcast_products", [0, 1000], ids=["shuffled", "broadcast"])
def test_pagerank_and_partner_counts_match_brute_force(
    spark, baskets, broadcast_products, monkeypatch
):
    monkeypatch.setattr(centrality, "GIANT_BASKET", 50)
    edges = Counter(pair for basket in baskets for pair in permutations(basket, 2))
    out_weights = Counter(a for a, _ in edges.elements())
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(20):
        contributions = Counter()
        for (a, b), edge_weight in edges.items():
            contributions[b] += scores[a] * edge_weight / out_weights[a]
        scores = {
            b: 0.15 / len(out_weights) + 0.85 * contributions[b] for b in out_weights
        }

    items = create_basket_items_df(spark, baskets)
    actual = cross_sell_rank(items, broadcast_products=broadcast_products).collect()
    assert {row.product_id: row.score for row in actual} == pytest.approx(
        scores, rel=1e-9
    )
    assert {row.product_id: row.partners for row in actual} == Counter(
        a for a, _ in edges
    )
