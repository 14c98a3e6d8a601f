"""Item-to-item recommendations of products that a customer has not yet purchased."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    to_date,
    xxhash64,
)

from tillhouse.baskets.items import count_baskets, count_baskets_per_product
from tillhouse.baskets.pairs import frequent_pairs, with_product_basket_counts
from tillhouse.operators.joins import broadcast_if_small, skew_safe_join, union_all
from tillhouse.operators.lineage import scratch_table
from tillhouse.operators.ordering import (
    SumBefore,
    with_window_columns,
    with_surrogate_key,
)
from tillhouse.operators.parallel import estimate_num_partitions
from tillhouse.quality.cleanse import filter_fact_eligible_sales

# Weight of co-purchase confidence relative to a product's overall popularity.
PERSONAL_WEIGHT = 0.5

# Confidence smoothing: subtract CHANCE_BASKET_COUNT from the pair count and add PRIOR_BASKETS to
# the antecedent count. A pair that co-occurs only by chance then scores like one that never does.
CHANCE_BASKET_COUNT = 2
PRIOR_BASKETS = 10

# A product's buyers are spread over one salt bucket per this many of its baskets.
BASKETS_PER_SALT = 20_000

# A customer with more products than this, such as a guest account, is scored by many tasks.
MOST_HELD_IN_ONE_TASK = 500

# A candidate row holds a short product list for a customer. Each scores `keenness` * `strength`.
_CANDIDATE_COLUMNS = ("customer_id", "keenness", "listed")


def product_recommendations(
    orders: DataFrame, sales: DataFrame, cutoff: date, top_k: int = 10
) -> DataFrame:
    """Return the top unpurchased products for each customer with a booked line before `cutoff`.

    Each purchased product scores every other product as the candidate's support (share of all
    baskets) plus the weighted co-purchase confidence, multiplied by the square root of how often
    the customer ordered the purchased product. A candidate's final score is the maximum of these.

    The result is the exact top k over all products, although few are scored. Pruning is safe
    because a purchased product ranks candidates identically for all its buyers: if `top_k`
    unpurchased products precede a candidate in the ranking that gives its maximum score, all of
    them also outrank it in the final result.
    """
    sales_lines = filter_fact_eligible_sales(sales).filter(
        to_date("sale_date") < cutoff
    )
    buyers = orders.select("order_id", "customer_id").distinct()
    order_items = scratch_table(
        skew_safe_join(
            sales_lines.select("order_id", "product_id").distinct(), buyers, "order_id"
        )
    )
    items = scratch_table(
        order_items.select(col("order_id").alias("basket"), "product_id").distinct()
    )
    total_baskets = max(count_baskets(items), 1)
    popularity = _rank_by_popularity(items, total_baskets, page_size=2 * top_k)
    page_lookup = broadcast_if_small(popularity.select("product_id", "page"))
    affinities = scratch_table(
        skew_safe_join(
            _build_customer_affinities(order_items), page_lookup, "product_id"
        )
    )
    popularity_pages = scratch_table(
        popularity.groupBy("page").agg(_collect_page_products("product_id"))
    )
    rankings = _rank_related_products(items, total_baskets, 2 * top_k)

    def generate_candidates(df: DataFrame) -> DataFrame:
        # A null strength marks an already purchased product for exclusion.
        null_strength = lit(None).cast("double").alias("strength")
        exclusions = df.withColumn("listed", array(struct("product_id", null_strength)))
        sources = [
            _get_related_candidates(df, rankings, top_k),
            _get_popular_candidates(df, popularity_pages, top_k),
            exclusions,
        ]
        return union_all(source.select(*_CANDIDATE_COLUMNS) for source in sources)

    # Repartition by customer before exploding the pages, so scoring needs no further shuffle.
    fits_one_task = col("held") <= MOST_HELD_IN_ONE_TASK
    num_partitions = estimate_num_partitions(
        affinities.sparkSession, affinities.count() * 2 * top_k
    )
    candidates = generate_candidates(affinities.filter(fits_one_task)).repartition(
        num_partitions, "customer_id"
    )
    return _select_top_products(candidates, top_k).unionByName(
        _select_top_products(
            generate_candidates(affinities.filter(~fits_one_task)), top_k
        )
    )


def _select_top_products(candidates: DataFrame, top_k: int) -> DataFrame:
    """Return each customer's `top_k` candidates by score, excluding products already purchased."""
    unpurchased = (
        candidates.select("customer_id", "keenness", inline("listed"))
        .groupBy("customer_id", "product_id")
        .agg(
            F.max(col("keenness") * col("strength")).alias("score"),
            count_if(isnull("strength")).alias("owned"),
        )
        .filter(col("owned") == 0)
    )

    # Spark applies a limit on row_number within each task before the shuffle.
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    ranked = unpurchased.withColumn("rec_rank", row_number().over(rank_window))
    top_products = ranked.filter(col("rec_rank") <= top_k)
    return top_products.select("customer_id", "rec_rank", "product_id", "score")


def _collect_page_products(product: str) -> Column:
    """Return an aggregate expression that collects a page's products and their `strength`."""
    return collect_list(struct(col(product).alias("product_id"), "strength")).alias(
        "listed"
    )


def _rank_by_popularity(
    items: DataFrame, total_baskets: int, page_size: int
) -> DataFrame:
    """Return each product's support as `strength`, and its `page` in the popularity ranking."""
    order_by = [desc("baskets"), "product_id"]
    ranked = with_surrogate_key(
        count_baskets_per_product(items), "rank", order_by, start=0
    )
    support = (col("baskets") / total_baskets).alias("strength")
    return ranked.select(
        "product_id", support, floor(col("rank") / page_size).alias("page")
    )


def _build_customer_affinities(order_items: DataFrame) -> DataFrame:
    """Compute product affinity (`keenness`), its maximum and the product count per customer."""
    affinity = sqrt(count("*")).alias("keenness")
    affinities = scratch_table(
        order_items.groupBy("customer_id", "product_id").agg(affinity)
    )
    customer_stats = affinities.groupBy("customer_id").agg(
        F.max("keenness").alias("keenest"), count("*").alias("held")
    )
    return skew_safe_join(affinities, customer_stats, "customer_id")


def _rank_related_products(
    items: DataFrame, total_baskets: int, page_size: int
) -> DataFrame:
    """Rank each product's co-purchased products by association rule strength, one row per page."""

    def build_rule(antecedent: str, consequent: str) -> Column:
        adjusted_count = col("pair_baskets") - CHANCE_BASKET_COUNT
        confidence = adjusted_count / (col(f"baskets_{antecedent}") + PRIOR_BASKETS)
        strength = (
            col(f"baskets_{consequent}") / total_baskets + PERSONAL_WEIGHT * confidence
        )
        return struct(
            col(f"product_{antecedent}").alias("product_id"),
            ceil(col(f"baskets_{antecedent}") / BASKETS_PER_SALT).alias("salts"),
            col(f"product_{consequent}").alias("suggested"),
            strength.alias("strength"),
        )

    pairs = with_product_basket_counts(
        frequent_pairs(items, CHANCE_BASKET_COUNT + 1), items
    )
    rules = pairs.select(inline(array(build_rule("a", "b"), build_rule("b", "a"))))
    order_by = [desc("strength"), "suggested"]
    ranked = with_window_columns(
        rules, ["product_id"], order_by, place=SumBefore(lit(1))
    )
    page = floor(col("place") / page_size).alias("page")
    return scratch_table(
        ranked.groupBy("product_id", "salts", page).agg(
            _collect_page_products("suggested")
        )
    )


def _get_related_candidates(
    affinities: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return enough pages of each purchased product's ranking to cover `top_k` unpurchased ones.

    The join attaches a full page to every buyer of a best seller. Spark detects skew from input
    sizes only and would miss this output skew, so the join is salted.
    """
    last_pages = rankings.groupBy("product_id", "salts").agg(
        F.max("page").alias("last_page")
    )
    last_page_needed = least("last_page", floor((col("held") + top_k) / (2 * top_k)))
    salted_buyers = (
        skew_safe_join(affinities, last_pages, "product_id")
        .withColumn("page", explode(sequence(lit(0), last_page_needed)))
        .withColumn("salt", pmod(xxhash64("customer_id"), col("salts")))
    )
    salted_pages = rankings.withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )
    return skew_safe_join(
        salted_buyers, salted_pages.drop("salts"), "product_id", "page", "salt"
    )


def _get_popular_candidates(
    affinities: DataFrame, popularity_pages: DataFrame, top_k: int
) -> DataFrame:
    """Return enough of the most popular products to give each customer `top_k` unpurchased ones.

    Each page holds `2 * top_k` products. Every customer gets the first page, plus the page after
    any page on which they have purchased more than half of the products.
    """
    # Use a scalar subquery for the small first page. A join would put all customers on one hot key.
    first_page = popularity_pages.filter("page = 0").select("listed")
    customer_cols = ["customer_id", col("keenest").alias("keenness")]
    base_candidates = (
        affinities.select(*customer_cols)
        .distinct()
        .withColumn("listed", first_page.scalar())
    )

    mostly_purchased_pages = (
        affinities.groupBy(*customer_cols, "page").count().filter(col("count") > top_k)
    )
    extra_candidates = skew_safe_join(
        mostly_purchased_pages.withColumn("page", col("page") + 1),
        popularity_pages,
        "page",
    )
    return base_candidates.unionByName(extra_candidates.select(*_CANDIDATE_COLUMNS))
