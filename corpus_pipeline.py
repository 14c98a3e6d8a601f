"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory.
All stages but the last return complete rows with the input schema. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tillhouse.llm import jobs
from tillhouse.llm.digest_index import DigestIndex
from tillhouse.llm.documents import filter_kept_documents
from tillhouse.llm.mixing import make_round_robin_weighter, mix_sources
from tillhouse.llm.near_duplicates import find_near_duplicates
from tillhouse.llm.quality import score_quality
from tillhouse.llm.tokens import Vocabulary, round_trip, get_tokenizer_path
from tillhouse.operators.lineage import scratch_space, scratch_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the corpus's quality classifier. Null text is scored as empty."""
    wrapped_df = docs.select("text", struct("*").alias("original"))
    scored_df = score_quality(wrapped_df, jobs.quality_model(spark, sf_dir))
    return scored_df.filter(col("score") >= jobs.MIN_QUALITY).select("original.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace.

    Keeps one row per group: the longest text, with ties broken by the smallest id. Null, empty
    and blank texts count as duplicates of each other.
    """
    return filter_kept_documents(docs, DigestIndex(spark).add(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the smallest id per connected component.

    Documents are linked when their five-word shingle sets are at least 80% similar. A text with
    no words forms its own component.
    """
    return filter_kept_documents(
        docs, find_near_duplicates(docs, words=5, similarity=0.8)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so each source's share of words matches its weight.

    Null is treated as a regular source. Texts with no words are dropped.
    """
    return mix_sources(docs, make_round_robin_weighter(*jobs.SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `ids`, with a token count and digests of the ids and decoded text.

    Null text produces no tokens.
    """
    encoded_df = round_trip(
        docs, Vocabulary.load(get_tokenizer_path(jobs.TOKENIZER_FILE))
    )
    return encoded_df.select("doc_id", "source", "ids", *jobs.token_digests())


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus's documents, materializing to Parquet between stages."""
    *filter_stages, (_, final_stage) = STAGES
    docs = jobs.read_table(spark, sf_dir, "documents")
    with scratch_space(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return scratch_table(final_stage(spark, docs, sf_dir))
