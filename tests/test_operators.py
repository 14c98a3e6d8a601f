"""Test the generic operators against brute-force results, with groups spanning partitions."""

import random
from collections import Counter
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count_if, lit, when, xxhash64

from tests.support import (
    to_sorted_lines,
    bag,
    create_df,
    max_partition_rows,
    session_settings,
)
from tillhouse.operators import sieve
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import (
    many_to_many_join,
    skew_safe_join,
    with_membership_flag,
)
from tillhouse.operators.lineage import (
    materialize,
    scratch_space,
    scratch_table,
    get_checkpoint_dir,
)
from tillhouse.operators.ordering import (
    FirstAfter,
    LastBefore,
    SumBefore,
    as_of_join,
    with_window_columns,
    with_surrogate_key,
)
from tillhouse.operators.parallel import run_concurrently
from tillhouse.operators.sampling import stratified_sample
from tillhouse.operators.versions import get_latest_per_key

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.mark.parametrize("partitions", [1, 7])
def test_ordered_surrogate_keys_do_not_depend_on_partitioning(spark, partitions):
    names = [f"id{n:03d}" for n in random.Random(1).sample(range(999), 200)]
    df = create_df(spark, "name string", [(name,) for name in names]).repartition(
        partitions
    )
    keyed_df = with_surrogate_key(df, "key", ["name"], start=11)
    assert sorted(map(tuple, keyed_df.collect())) == list(
        enumerate(sorted(names), start=11)
    )


@pytest.mark.parametrize("order_by", [[], ["same"]])
def test_duplicate_rows_get_dense_keys_without_partition_skew(spark, order_by):
    duplicates_df = (
        spark.range(1000, numPartitions=20)
        .filter("id >= 100")
        .select(lit("x").alias("same"))
    )
    keyed_df = with_surrogate_key(materialize(duplicates_df), "key", order_by)
    assert sorted(row.key for row in keyed_df.collect()) == list(range(1, 901))
    assert max_partition_rows(keyed_df) <= 300


@pytest.mark.parametrize("order_by", [[], ["id"]])
def test_surrogate_keys_stay_dense_after_task_retries(spark, order_by):
    def fail_first_attempt(batches):
        yield from batches
        task = TaskContext.get()
        if task.attemptNumber() == 0 and task.partitionId() % 2:
            raise RuntimeError("planned loss of a task")

    df = (
        spark.range(4000, numPartitions=4)
        .repartition(6)
        .mapInArrow(fail_first_attempt, "id long")
    )
    keys, ids = zip(
        *with_surrogate_key(df, "key", order_by, start=0).collect(), strict=True
    )
    assert sorted(keys) == sorted(ids) == list(range(4000))


def test_window_columns_handle_groups_spanning_partitions(spark):
    rng = random.Random(2)
    rows = [
        # Keep values sparse so that some partitions of the hot key have no value to propagate.
        (rng.choice(["hot"] * 12 + ["a", "z", None]), at, at if at % 190 == 7 else None)
        for at in rng.sample(range(600), 600)
    ]
    value = col("value")
    result_df = with_window_columns(
        create_df(spark, "key string, at long, value long", rows).repartition(4),
        ["key"],
        ["at"],
        position=SumBefore(lit(1)),
        total=SumBefore(value),
        last=LastBefore(value),
        next=FirstAfter(value),
    )

    expected = Counter()
    for key, at, row_value in rows:
        group = sorted((time, v) for k, time, v in rows if k == key)
        preceding = [v for time, v in group if time < at]
        before = [v for v in preceding if v is not None]
        after = [v for time, v in group if time > at and v is not None]
        nearest = (before[-1] if before else None, after[0] if after else None)
        expected[(key, at, row_value, len(preceding), sum(before), *nearest)] += 1
    assert bag(result_df) == expected
    assert max_partition_rows(result_df.filter("key = 'hot'")) < sum(
        row[0] == "hot" for row in rows
    )


def test_as_of_join_matches_latest_record_at_or_before_timestamp(spark):
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["a", "b", None]
    times = [*range(40), None]
    rows = [(n, rng.choice([*keys, "bare"]), rng.choice(times)) for n in range(300)]
    history = [
        (rng.choice(keys), rng.choice(times[5::4] + [None]), n) for n in range(40)
    ]
    result_df = as_of_join(
        create_df(spark, "n long, key string, at long", rows),
        create_df(spark, "key string, since long, price long", history),
        "key",
        at="at",
        valid_from="since",
    )

    def get_expected_match(key, at):
        candidates = [
            (since, price)
            for k, since, price in history
            if None not in (key, at, since) and k == key and since <= at
        ]
        return max(candidates, default=(None, None))

    assert bag(result_df) == Counter(
        (n, key, at, *get_expected_match(key, at)) for n, key, at in rows
    )


def test_get_latest_per_key_keeps_latest_and_ranks_nulls_lowest(spark):
    df = create_df(
        spark,
        "id string, note string, at long",
        [
            ("a", "old", 1),
            ("a", "new", 2),
            ("a", "z", None),
            ("b", None, 1),
            ("b", "tie", 1),
        ],
    )
    assert to_sorted_lines(get_latest_per_key(df, ["id"], ["at"])) == [
        "a new 2",
        "b tie 1",
    ]


def test_null_join_keys_match_only_when_enabled(spark):
    left_df = create_df(spark, "key string", [("a",), ("b",), (None,), ("",)])
    right_df = create_df(spark, "key string, n int", [("a", 1), (None, 2)])
    assert to_sorted_lines(skew_safe_join(left_df, right_df, "key")) == ["a 1"]
    assert to_sorted_lines(
        skew_safe_join(left_df, right_df, "key", match_nulls=True)
    ) == ["None 2", "a 1"]
    assert to_sorted_lines(
        skew_safe_join(left_df, right_df, "key", how="left_anti")
    ) == ["", "None", "b"]
    assert to_sorted_lines(
        with_membership_flag(left_df, right_df, "key", "known").filter("known")
    ) == ["a True"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_splits_hot_key_against_aggregated_table(spark, how):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(60_000, numPartitions=12).select(
        key.alias("key"), xxhash64("id")
    )
    counts_df = skewed_df.filter("key % 2 = 0").groupBy("key").count()
    small_thresholds = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with session_settings(spark, small_thresholds):
        assert (
            max_partition_rows(
                materialize(skew_safe_join(skewed_df, counts_df, "key", how=how))
            )
            < 5_000
        )


def test_many_to_many_join_matches_inner_join_with_skew_on_one_or_both_sides(spark):
    def create_skewed_df(value_column, key_counts):
        keys = [key for key, count in key_counts.items() for _ in range(count)]
        return create_df(
            spark,
            f"key string, {value_column} int",
            [(k, n % 3) for n, k in enumerate(keys)],
        )

    left_df = create_skewed_df(
        "a", {"both": 700, "left": 900, "right": 2, "plain": 1, "own": 1, None: 600}
    )
    right_df = create_skewed_df(
        "b", {"both": 1100, "left": 2, "right": 900, "plain": 1, None: 600}
    )
    result_df = many_to_many_join(left_df, right_df, "key")
    expected_df = left_df.join(right_df, "key")
    assert bag(result_df.groupBy(result_df.columns).count()) == bag(
        expected_df.groupBy(result_df.columns).count()
    )
    assert max_partition_rows(result_df) < 700 * 1100 * 0.7


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(4).sample(range(100, 400), 300)
    star = [(50, n) for n in range(20, 50)]
    cycle = [(1, 2), (2, 3), (3, 1), (2, 1)]
    edges = [*pairwise(chain), *star, *cycle, (7, 7)]
    actual = dict(
        connected_components(create_df(spark, "a long, b long", edges)).collect()
    )
    expected = (
        dict.fromkeys(chain, 100)
        | dict.fromkeys(range(20, 51), 20)
        | {1: 1, 2: 1, 3: 1}
    )
    assert actual == expected


def test_stratified_sample_is_order_independent_and_weights_sum_to_row_count(spark):
    rows = (
        [("big", n % 50) for n in range(80)]
        + [(None, 1), (None, None)]
        + [("copies", 0)] * 30
    )
    df = create_df(spark, "stratum string, n long", rows)
    sample_df = stratified_sample(df, ["stratum"], 5, seed=1)
    reordered_df = create_df(spark, "stratum string, n long", rows[::-1]).repartition(3)

    assert bag(sample_df) == bag(
        stratified_sample(reordered_df, ["stratum"], 5, seed=1)
    )
    assert bag(sample_df) != bag(stratified_sample(df, ["stratum"], 5, seed=2))
    assert bag(sample_df.select("stratum", "n")) <= Counter(rows)
    expected_weights = {("big", 80, 16.0): 5, (None, 2, 1.0): 2, ("copies", 30, 6.0): 5}
    assert bag(sample_df.drop("n")) == expected_weights


def test_duplicates_are_sampled_as_separate_rows(spark):
    # Each of 2,000 strata has 6 duplicates in 12 rows. Their count in 4 draws is hypergeometric.
    df = spark.range(24_000).selectExpr(
        "id div 12 AS stratum", "greatest(id % 12, 5) AS n"
    )
    sample_df = stratified_sample(df, ["stratum"], 4, seed=1)
    strata = sample_df.groupBy("stratum").agg(count_if(sample_df.n == 5)).collect()
    histogram = Counter(count for _, count in strata)
    for count, combinations in enumerate([15, 120, 225, 120, 15]):
        expected = 2000 * combinations / 495
        assert abs(histogram[count] - expected) < 4 * expected**0.5


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark) in file
        for file in scratch_table(spark.range(9)).inputFiles()
    )
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    with scratch_space(spark) as write_scratch:
        temp_df = write_scratch(spark.range(9))
        retained_df = scratch_table(temp_df)
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in temp_df.inputFiles()
    )
    assert retained_df.count() == 9


def test_checkpoint_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(("most_words", "most_passing"), [(1000, 2000), (20, 99_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_words, most_passing
):
    monkeypatch.setattr(sieve, "MOST_WORDS", most_words)
    df = spark.range(100_000)
    filtered_df = sieve.apply_bloom_filter(df, df.filter("id % 100 = 0"), "id")
    assert (
        filtered_df.filter("id % 100 = 0").count() == 1000
        and filtered_df.count() < most_passing
    )
