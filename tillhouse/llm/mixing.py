"""Mix sources to target weights using Pareto order sampling.

See Rosén, "On sampling with probability proportional to size" (1997). If a source's target is 2.3
times its word count, every document is included twice and the remaining 0.3 is sampled without
replacement. Each document gets an inclusion probability and is ranked by the ratio of randomly
drawn odds to its inclusion odds. The sample size is fixed in words: the cutoff is the rank that
comes closest to the target, so the error is at most half a document.

Only sizes and ranks are shuffled. They are reduced to one row per source holding its cutoff rank,
and each document is compared with that cutoff in its own partition.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.draws import random_fraction
from tillhouse.llm.documents import document_key, flatten_structs
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.lineage import scratch_space, scratch_table
from tillhouse.operators.ordering import (
    SumBefore,
    with_window_columns,
    with_surrogate_key,
)
from tillhouse.settings import SEED

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightAssigner = Callable[[DataFrame], DataFrame]

# Sum weights as decimals so that results do not depend on summation order.
_WEIGHT_TYPE = "decimal(28,12)"


def make_round_robin_weighter(*weights: float) -> WeightAssigner:
    """Return an assigner that cycles `weights` over sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        indexed = with_surrogate_key(
            sources, "place", [asc_nulls_last("source")], start=0
        )
        index = (col("place") % len(weights)).cast("int")
        return indexed.withColumn("weight", array(*map(lit, weights))[index]).drop(
            "place"
        )

    return assign_weights


def make_lookup_weighter(weights: DataFrame) -> WeightAssigner:
    """Return an assigner that looks up `weight` by `source`. Unlisted sources are not sampled."""
    totals = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    return lambda sources: skew_safe_join(
        sources, totals, "source", how="left", match_nulls=True
    )


def with_copy_counts(
    docs: DataFrame,
    weigh: WeightAssigner,
    share: float = 1.0,
    max_copies: int = 3,
    size_power: float = 0.5,
    seed: int = SEED,
) -> DataFrame:
    """Add each row's number of `copies` in the mix, plus `size`, `source_size` and `target`.

    Sizes are word counts. The budget, `share` times the total word count, is split across sources
    by weight. Each target is capped at `max_copies` times the source size, and the excess is
    redistributed to the other sources. Within a source, inclusion probabilities are proportional
    to `size ** size_power`, capped at 1.

    A null source is treated as a regular source. Texts that are null or have no words get size 0
    and no copies. Duplicate rows are counted separately and ranked consecutively. The result
    depends on the rows and the seed, not on row order. Existing columns with the same names as the
    added ones are replaced.
    """
    word_count = regexp_count(col("text").cast("string"), lit(r"[^\x20\x09-\x0D]+"))
    rows = docs.select(
        struct("*").alias("row"),
        col("source").cast("string").alias("source"),
        coalesce(word_count, lit(0)).cast("long").alias("size"),
        random_fraction(document_key(), seed, "mix").alias("draw"),
    )
    with scratch_space(docs.sparkSession) as store:
        sizes = store(rows.drop("row"))
        sources = store(
            weigh(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
        )
        targets = store(_with_target_sizes(sources, share, max_copies))
        scaled = store(_with_inclusion_scale(targets, sizes, size_power))
        plan = scratch_table(_with_cutoff_rank(scaled, sizes, size_power))

    ranked = _join_on_source(rows, plan).withColumn("rank", _pareto_rank(size_power))
    copies = when(col("size") > 0, col("whole") + col("drawn").cast("int")).otherwise(0)
    new_cols = struct("size", "source_size", "target", copies.alias("copies"))
    return flatten_structs(
        _with_sample_flag(ranked, plan).select("row", new_cols.alias("added"))
    )


def mix_sources(docs: DataFrame, weigh: WeightAssigner, **options) -> DataFrame:
    """Return each row of `docs`, unchanged, as many times as `with_copy_counts` specifies."""
    wrapped = docs.select("doc_id", "text", "source", struct("*").alias("original"))
    copy_counts = with_copy_counts(wrapped, weigh, **options)
    repeats = explode(array_repeat(lit(True), col("copies")))
    return copy_counts.select("original", repeats).select("original.*")


def _with_target_sizes(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add the `target` size, split into full copies (`whole`) and words to sample (`rest`).

    Each uncapped target is the source's weight times a common words-per-weight rate. Sources hit
    their caps in order of cap / weight. Capping another source raises the rate for the rest only
    if that source exceeded its cap, so the correct rate is the maximum over all candidates.
    """
    weighted = sources.select(
        "source",
        "source_size",
        greatest("weight", lit(0)).cast(_WEIGHT_TYPE).alias("weight"),
        (col("source_size") * max_copies).alias("cap"),
    )
    total_words, total_weight = weighted.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    cumulative = with_window_columns(
        weighted.filter(col("weight") > 0),
        [],
        [col("cap") / col("weight").cast("double"), "source"],
        capped_words=SumBefore(col("cap")),
        capped_weight=SumBefore(col("weight")),
    )
    words_left = (lit(share * (total_words or 0)) - col("capped_words")).cast("double")
    weight_left = (lit(total_weight) - col("capped_weight")).cast("double")
    max_rate = cumulative.agg(
        F.max(struct(words_left / weight_left, words_left, weight_left))
    )
    _, words, weight = max_rate.first()[0] or (0.0, 0.0, 1.0)

    target = least(col("cap"), col("weight").cast("double") * words / weight)
    copies = coalesce(floor(try_divide(target, "source_size")), lit(0)).cast("int")
    rest = target - copies * col("source_size")
    return weighted.select(
        "source",
        "source_size",
        target.alias("target"),
        copies.alias("whole"),
        rest.alias("rest"),
    )


def _with_inclusion_scale(
    targets: DataFrame, sizes: DataFrame, size_power: float
) -> DataFrame:
    """Add the probability `scale` at which a source's expected sample size is `rest` words.

    The longest documents reach probability 1 first, so the scale is solved the same way as the
    rate in `_with_target_sizes`. Each window partition has one row per distinct document size,
    which is at most sqrt(2n) rows for a source of n words.
    """
    by_size = (
        sizes.filter("size > 0")
        .groupBy("source", "size")
        .agg(F.sum("size").alias("words"))
    )
    window = Window.partitionBy("source")
    capped_words = F.sum("words").over(window.orderBy(desc("size"))) - col("words")
    uncapped_mass = F.sum(col("words") * F.pow("size", size_power)).over(
        window.orderBy("size")
    )
    sums = by_size.select(
        "source", capped_words.alias("certain"), uncapped_mass.alias("open_mass")
    )
    scale = F.max((col("rest") - col("certain")) / col("open_mass")).alias("scale")
    return _join_on_source(
        targets, _join_on_source(sums, targets).groupBy("source").agg(scale)
    )


def _pareto_rank(size_power: float) -> Column:
    """Return random odds / inclusion odds: 0 if inclusion is certain, null if it is impossible."""
    draw = col("draw")
    probability = col("scale") * F.pow("size", size_power)
    odds_against = try_divide(greatest(1 - probability, lit(0.0)), probability)
    return when(col("size") > 0, try_divide(draw, 1 - draw) * odds_against)


def _with_cutoff_rank(
    scaled: DataFrame, sizes: DataFrame, size_power: float
) -> DataFrame:
    """Add `last`: the cutoff `rank`, its remaining word budget (`room`) and a `tied` flag."""
    ranked = _join_on_source(sizes, scaled).withColumn("rank", _pareto_rank(size_power))
    ranks = (
        ranked.filter(col("rank").isNotNull())
        .groupBy("source", "rest", "rank")
        .agg(F.sum("size").alias("words"), F.min("size").alias("shortest"))
    )
    cumulative = with_window_columns(
        ranks, ["source"], ["rank"], before=SumBefore(col("words"))
    )
    words_left = (col("rest") - col("before")).alias("room")
    tied = (col("words") > col("shortest")).alias("tied")
    sampled = cumulative.filter(col("shortest") / 2 <= words_left)
    cutoffs = sampled.groupBy("source").agg(
        F.max(struct("rank", words_left, tied)).alias("last")
    )
    return _join_on_source(scaled, cutoffs)


def _with_sample_flag(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    """Flag sampled rows as `drawn`, breaking ties at the cutoff with a running word count."""
    within_cutoff = coalesce(col("rank") <= col("last.rank"), lit(False))
    if plan.filter("last.tied").isEmpty():
        return ranked.withColumn("drawn", within_cutoff)

    is_cutoff_tie = (col("last.tied") & (col("rank") == col("last.rank"))).eqNullSafe(
        True
    )
    tied_rows = with_window_columns(
        ranked.filter(is_cutoff_tie),
        ["source"],
        ["size", "draw"],
        before=SumBefore(col("size")),
    )
    within_budget = col("before") + col("size") / 2 <= col("last.room")
    other_rows = ranked.filter(~is_cutoff_tie).withColumn("drawn", within_cutoff)
    return other_rows.unionByName(
        tied_rows.withColumn("drawn", within_budget).drop("before")
    )


def _join_on_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    return skew_safe_join(df, sources, "source", how="left", match_nulls=True)
