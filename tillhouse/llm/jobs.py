"""Jobs that run each operator on a full corpus table and return easily comparable columns.

A corpus is a directory with one Parquet file or directory per table: `documents` (doc_id, text,
source), `labels` (doc_id, quality, toxic), `pages` (page_id, url, html) and `embeddings` (vec_id,
embedding). See each operator for how it handles null, empty and duplicate rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from tillhouse.llm.attention import AttentionModel
from tillhouse.llm.class_model import fit_class_model, score_texts
from tillhouse.llm.digest_index import DigestIndex
from tillhouse.llm.documents import in_fold
from tillhouse.llm.mixing import make_round_robin_weighter, with_copy_counts
from tillhouse.llm.near_duplicates import find_near_duplicates
from tillhouse.llm.page_differencing import extract_main_text
from tillhouse.llm.quality import fit_quality_model, score_quality
from tillhouse.llm.secret_scan import PATTERN_RULES, RANDOM, find_secrets
from tillhouse.llm.similar_vectors import find_similar_vectors
from tillhouse.llm.tokens import Vocabulary, round_trip, get_tokenizer_path
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"
SCAN_VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SOURCE_WEIGHTS = (1, 2, 3)

# Minimum scores for classifying a document as high quality or as toxic.
MIN_QUALITY = 0.7
MIN_TOXICITY = 0.5

# Each model's holdout split, as (number of folds, held-out fold).
QUALITY_FOLD = (4, 2)
TOXICITY_FOLD = (5, 0)
LANGUAGE_FOLD = (7, 2)


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def page_main_text(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each web page's main text without boilerplate, and its length in code points."""
    pages = extract_main_text(
        read_table(spark, corpus, "pages").select("page_id", "url", "html")
    )
    length = F.length("text").cast("long")
    return pages.select(
        "page_id", "url", "text", length.alias("n_chars"), "shared_lines"
    )


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's quality with a model trained on three quarters of the labels."""
    scored = score_quality(
        read_table(spark, corpus, "documents"), quality_model(spark, corpus)
    )
    return scored.select(*_prediction_columns(QUALITY_FOLD, MIN_QUALITY))


def quality_model(spark: SparkSession, corpus: str) -> AttentionModel:
    """Fit the quality model on a corpus, excluding the held-out labels."""
    labels = read_table(spark, corpus, "labels").filter(~in_fold(*QUALITY_FOLD))
    return fit_quality_model(read_table(spark, corpus, "documents"), labels)


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's toxicity and locate its toxic passages.

    The model is trained on four fifths of the labels.
    """
    docs = read_table(spark, corpus, "documents")
    labels = read_table(spark, corpus, "labels").filter(~in_fold(*TOXICITY_FOLD))
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels))
    return scored.select(*_prediction_columns(TOXICITY_FOLD, MIN_TOXICITY), "passages")


def _prediction_columns(fold: tuple[int, int], threshold: float) -> list[Column | str]:
    predicted = (col("score") >= threshold).cast("int")
    return [
        "doc_id",
        in_fold(*fold).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def language_model_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's likelihood under a class bigram model and a unigram model.

    Both models are trained on six sevenths of the documents.
    """
    docs = read_table(spark, corpus, "documents")
    docs = docs.select("doc_id", in_fold(*LANGUAGE_FOLD).alias("held_out"), "text")
    model = fit_class_model(docs.filter(~col("held_out")))
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.words + model.texts).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def token_round_trip(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load(get_tokenizer_path(TOKENIZER_FILE, tokenizers))
    docs = round_trip(read_table(spark, corpus, "documents"), vocabulary)
    return docs.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of `ids` and `decoded`."""
    decimal_ids = array_join(col("ids").cast("array<string>"), " ")
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def secret_spans(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of regex matches."""
    docs = read_table(spark, corpus, "documents")
    scanned = find_secrets(docs, get_tokenizer_path(SCAN_VOCABULARY_FILE, tokenizers))

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda span: span.kind == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    regex_spans = F.filter("secrets", lambda span: span.kind != RANDOM)
    return scanned.select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in PATTERN_RULES),
        sha2(format_spans(regex_spans), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def exact_duplicates(
    spark: SparkSession, corpus: str, index: str | None = None
) -> DataFrame:
    """Find exact duplicates, ignoring whitespace, and report the copy to keep for each document.

    If an `index` directory is given, also deduplicate against the corpora previously added to it.
    """
    results = DigestIndex(spark, index).add(
        read_table(spark, corpus, "documents"), str(corpus)
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return results.select("doc_id", "keep_id", "group_size", "kept", digest)


def near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the smallest id in each document's connected component of near-duplicates.

    Two documents are linked if they share at least 85% of their three-word shingles.
    """
    docs = read_table(spark, corpus, "documents")
    components = find_near_duplicates(docs, words=3, similarity=0.85)
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return components.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def similar_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.95 and its component's smallest id."""
    return find_similar_vectors(read_table(spark, corpus, "embeddings"), cosine=0.95)


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return how many words each document contributes to a source mix the size of the corpus."""
    docs = with_copy_counts(
        read_table(spark, corpus, "documents"),
        make_round_robin_weighter(*SOURCE_WEIGHTS),
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return docs.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
