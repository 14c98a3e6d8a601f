"""Tests for the jobs on the sample corpus and empty tables, and for the end-to-end pipeline."""

import html
import random
import re
import subprocess
import sys
import zlib
from collections import Counter
from hashlib import sha256
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_sorted_lines, bag
from tillhouse.llm import jobs
from tillhouse.llm.near_duplicates import SimilarityConfig
from tillhouse.llm.tokens import get_tokenizer_path


@pytest.fixture(scope="module")
def sample(sample_extract):
    def read_rows_by_id(name: str) -> dict[int, dict]:
        rows = pq.read_table(f"{sample_extract}/{name}.parquet").to_pylist()
        return {next(iter(row.values())): row for row in rows}

    return read_rows_by_id


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(jobs.TOKENIZER_FILE)))


@pytest.mark.parametrize(
    "job",
    [
        jobs.page_main_text,
        jobs.quality_scores,
        jobs.token_round_trip,
        jobs.language_model_scores,
        jobs.secret_spans,
        jobs.exact_duplicates,
        jobs.similar_embeddings,
        jobs.source_mix,
        jobs.toxicity_scores,
        jobs.near_duplicates,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("job", "label", "fold", "accuracy"),
    [
        (jobs.quality_scores, "quality", (4, 2), 0.97),
        (jobs.toxicity_scores, "toxic", (5, 0), 0.95),
    ],
)
def test_classifiers_are_accurate_on_held_out_data_without_label_leakage(
    spark, sample, tmp_path, job, label, fold, accuracy
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1]

    # Flip the held-out labels so that any leakage into training lowers accuracy.
    true_labels = {doc_id: row[label] for doc_id, row in sample("labels").items()}
    input_labels = [
        (doc_id, *[value ^ is_held_out(doc_id)] * 2)
        for doc_id, value in true_labels.items()
    ]
    docs = [(doc_id, row["text"]) for doc_id, row in sample("documents").items()]
    rows = job(
        spark, write_corpus(tmp_path, documents=docs, labels=input_labels)
    ).collect()

    assert len(rows) == len(docs) and all(
        row.held_out == is_held_out(row.doc_id) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        fmean(row.predicted == true_labels[row.doc_id] for row in eval_rows) >= accuracy
    )


def test_page_main_text_extracts_article_from_sample_pages(
    spark, sample_extract, sample
):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    assert bag(
        jobs.page_main_text(spark, sample_extract).drop("shared_lines")
    ) == Counter(
        (page_id, row["url"], text := extract_article(row["html"]), len(text))
        for page_id, row in sample("pages").items()
    )


def test_token_digests_match_reference_tokenizer(
    spark, sample_extract, sample, library
):
    def summarize_tokens(text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            sha256(value.encode()).hexdigest() for value in digest_inputs
        )

    assert bag(jobs.token_round_trip(spark, sample_extract)) == Counter(
        (doc_id, *summarize_tokens(row["text"]))
        for doc_id, row in sample("documents").items()
    )


def test_pipeline_applies_every_stage(spark, tmp_path, library):
    # Synthetic clean, low-quality and duplicate texts.
    rng = random.Random(16)
    clean = [generate_text(rng, 100) for _ in range(60)]
    low_quality = [
        generate_text(rng, 100).upper().replace(" ", "!!$ ") for _ in range(30)
    ]
    duplicates = [text.replace(" ", "\n", 1) for text in clean[:10]] + [
        f"{t} ba" for t in clean[5:20]
    ]
    rows = [
        (n, text, "ab"[n % 2])
        for n, text in enumerate(clean + low_quality + duplicates)
    ]
    labels = [(n, int(n < 60)) for n in range(90)]
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=rows, labels=labels)
    )

    actual = result_df.collect()
    assert all(row.ids == library.encode(clean[row.doc_id]).ids for row in actual)
    assert Counter(row.source for row in actual) == {"a": 20, "b": 40}
    assert {row.doc_id for row in actual} >= set(range(1, 60, 2))


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.drop_exact_copies, ["2 s", "3 a", "3 s", "None s"]),
        (corpus_pipeline.drop_near_copies, ["1 None", "2 s", "3 a", "3 s"]),
    ],
)
def test_dedup_stage_keeps_one_complete_row_per_group(spark, capsys, stage, kept):
    rows = [
        (1, None, None),
        (2, " ", "s"),
        *[(3, "x y", "s")] * 50,
        (3, "x y", "a"),
        (3, "z", "s"),
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", [*rows, (None, "X Y", "s")])
    )
    result_df = stage(spark, docs, "unused")
    assert (
        result_df.columns == docs.columns
        and to_sorted_lines(result_df, "doc_id", "source") == kept
    )
    result_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(key") == 1


def test_executors_do_not_need_package_installed(tmp_path):
    script = "import pickle, sys, pyarrow; pickle.load(sys.stdin.buffer)(pyarrow.array(['a b']))"
    pickled = cloudpickle.dumps(SimilarityConfig(3, 0.8).sketches)
    subprocess.run(
        [sys.executable, "-I", "-c", script], input=pickled, cwd=tmp_path, check=True
    )
