import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_table,
    run_reference_sql,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_sorted_lines, bag
from tillhouse.llm import jobs
from tillhouse.llm.digest_index import DigestIndex, text_digest
from tillhouse.sources.folders import Folder


@pytest.fixture
def add(spark, tmp_path):
    def add_batch(batch_id: str, *rows: tuple) -> list[str]:
        docs = with_conflicting_columns(table(spark, "documents", rows))
        result_df = DigestIndex(spark, str(tmp_path), buckets=2).add(docs, batch_id)
        return to_sorted_lines(result_df, "doc_id", "keep_id", "kept")

    return add_batch


@pytest.mark.usefixtures("spread_out")
def test_exact_duplicates_match_reference_sql(spark, tmp_path):
    long_text = "word " * 400_000
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "ab",
        "a\nb",
        "a  b",
        "A b",
        "a\u00a0b",
        "😀 ",
        "😀\t",
    ]
    texts += [long_text, long_text + " "]
    rows = [
        *enumerate(texts),
        *[(50, "again")] * 300,
        (None, "again"),
        (None, "no id"),
        (7, "own"),
    ]
    result_df = jobs.exact_duplicates(spark, write_corpus(tmp_path, documents=rows))
    assert bag(result_df) == Counter(
        run_reference_sql("exact_duplicates", make_corpus_table("documents", rows))
    )


def test_earlier_batches_take_precedence_and_replays_are_idempotent(
    spark, tmp_path, add
):
    first_result = add("monday", (5, "a"), (6, "b"))
    for catalog_table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")

    assert add("tuesday", (1, "a  "), (2, "c"), (3, "c ")) == [
        "1 5 False",
        "2 3 False",
        "3 3 True",
    ]
    assert add("monday", (5, "a"), (6, "b")) == first_result == ["5 5 True", "6 6 True"]
    assert add("friday", (5, "a")) == ["5 5 False"]
    index = DigestIndex(spark, str(tmp_path))
    assert index.buckets == 2 and to_sorted_lines(index.entries(), "keep_id") == [
        "3",
        "5",
        "6",
    ]


def test_batch_interrupted_before_commit_marker_is_ignored(add, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "mark", interrupt)
        add("lost", (1, "a"))
    assert add("next", (2, "a")) == ["2 2 True"]


@pytest.mark.usefixtures("spread_out")
def test_index_is_sorted_on_disk_and_joined_without_shuffle(
    spark, tmp_path, add, capsys
):
    add("first", *((n, f"text {n}") for n in range(50)))
    digests_by_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert len(digests_by_file) == 2 and all(
        digests == sorted(digests) for digests in digests_by_file
    )

    new_docs = spark.range(40, 60).selectExpr("'text ' || id AS text")
    digests = new_docs.select(text_digest(new_docs.text).alias("digest"))
    unseen_df = DigestIndex(spark, str(tmp_path)).unseen(digests)
    unseen_df.explain()
    plan = capsys.readouterr().out
    assert re.search("SortMergeJoin .* LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert unseen_df.count() == 10
