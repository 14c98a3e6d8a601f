import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import bag, create_df
from tillhouse.llm.mixing import (
    make_round_robin_weighter,
    make_lookup_weighter,
    mix_sources,
    with_copy_counts,
)


def compute_redistributed_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(uncapped_weights.values())
        over_cap = [
            s for s, weight in uncapped_weights.items() if weight * scale > 3 * sizes[s]
        ]
        if not over_cap:
            return targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


@pytest.mark.usefixtures("spread_out")
def test_targets_are_redistributed_and_met_regardless_of_row_order(spark):
    rng = random.Random(9)
    doc_counts = {"big": 600, "B": 60, "b": 40, "～": 70, "😀": 25, "tiny": 2, None: 90}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(n, "w " * rng.randint(1, 40), source) for n, source in enumerate(sources)]
    rows += [(None, text, "odd") for text in EDGE_CASE_TEXTS]
    rows += [(1, "", "blank"), (2, "w " * 9999, "big")]
    rows += [(3, "all rows alike", "copies")] * 1500
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))

    docs = with_conflicting_columns(table(spark, "documents", rows))
    actual = with_copy_counts(docs, make_round_robin_weighter(1, 2, 3)).collect()
    assert Counter(row[:3] for row in actual) == Counter(rows)
    assert all(
        row.size == len(split_words(row.text)) and 0 <= row.copies <= 3
        for row in actual
    )
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows = [row for row in actual if row.source == source]
        assert {(row.source_size, round(row.target, 6)) for row in source_rows} == {
            (sizes[source], round(target, 6))
        }
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
        assert all(
            abs(row.copies - target / sizes[source]) < 1
            for row in source_rows
            if row.size
        )

    mixed_df = mix_sources(
        docs.repartition(7, "text"), make_round_robin_weighter(1, 2, 3)
    )
    assert mixed_df.columns == docs.columns
    expected = Counter(row[:3] for row in actual for _ in range(row.copies))
    assert bag(mixed_df.select("doc_id", "text", "source")) == expected


def test_inclusion_probability_is_proportional_to_size_and_capped_at_one(spark):
    # Expected split of the 10,000 sampled words: 4,000 long (all), 4,800 medium and 1,200 short.
    lengths = [1] * 8000 + [4] * 2000 + [100] * 40
    rows = [(n, "w " * length, "listed") for n, length in enumerate(lengths)]
    docs = table(spark, "documents", [*rows, (0, "w " * 20_000, "unlisted")])
    weighter = make_lookup_weighter(
        create_df(spark, "source string, weight double", [("listed", 0.3)])
    )
    copy_counts_df = with_copy_counts(docs, weighter, share=0.25, size_power=1)
    sampling_rates = dict(copy_counts_df.groupBy("size").agg(avg("copies")).collect())
    assert sampling_rates == pytest.approx(
        {1: 0.15, 4: 0.6, 100: 1, 20_000: 0}, abs=0.015
    )
