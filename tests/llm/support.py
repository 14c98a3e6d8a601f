"""Builders for small test corpora and brute-force reference implementations of the operators."""

import random
from collections.abc import Iterable
from importlib.resources import files
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": pa.schema(
        [("doc_id", "int64"), ("text", "string"), ("source", "string")]
    ),
    "labels": pa.schema(
        [("doc_id", "int64"), ("quality", "int32"), ("toxic", "int32")]
    ),
    "pages": pa.schema([("page_id", "int64"), ("url", "string"), ("html", "string")]),
    "embeddings": pa.schema(
        [("vec_id", "int64"), ("embedding", pa.list_(pa.float32()))]
    ),
}

# Synthetic texts covering nulls, blanks, and unusual scripts or whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two\tWORDS\n",
    "ÀÉ İstanbul ΟΔΟΣ straße e\u0301 \u00a0 no\u00a0break \u2028 \x1c\x00",
    "日本語のテキスト 😀😀 👩\u200d👧",
]

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row added key kept Score size digest node group copies target ids decoded secrets rank draw "
    "weight number words label host path lines original a.b"
).split()


def make_corpus_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build the named corpus table in Arrow. Omitted trailing columns are null."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_corpus_table(name, rows)).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "documents", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write a corpus as Parquet and return its path. Unspecified tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_corpus_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_reference_sql(query_name: str, docs: pa.Table) -> list[tuple]:
    """Run one of the package's SQL files on the documents in DuckDB and return the rows."""
    with duckdb.connect() as conn:
        conn.register("documents", docs)
        return conn.sql(
            files("tillhouse.llm").joinpath(f"{query_name}.sql").read_text()
        ).fetchall()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random sentences of synthetic words."""
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def get_shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words(text)
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    return {tuple(words[start : start + size]) for start in starts}


def brute_force_similar_pairs(
    sets: list[set], threshold_pct: int
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a
        and 100 * (overlap := len(a & b)) >= threshold_pct * (len(a) + len(b) - overlap)
    ]


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [min(component) for component in components]
