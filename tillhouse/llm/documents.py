"""Shared helpers for document DataFrames, which have an integer `doc_id` and a `text` column.

`doc_id` may be null or duplicated, so it is not a unique key. Operators that compare documents
therefore return a composite `key` of id and text hash, used to apply their keep/drop decisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    crc32,
    isnull,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from tillhouse.llm.batches import sanitize_text


def document_key() -> Column:
    """Build a composite key from the id and text hash. Keys sort by id, with nulls last."""
    return struct(
        isnull("doc_id").alias("no_id"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each `key` marked as `kept` in `decisions`."""
    tiebreaker = to_json(
        struct(*(quoted_col(name) for name in docs.columns if name != "text"))
    )
    keyed_docs = docs.select(
        document_key().alias("key"),
        struct("*").alias("row"),
        tiebreaker.alias("details"),
    )
    # Aggregate instead of joining: texts are shuffled once, and duplicates are combined map-side.
    unioned = keyed_docs.unionByName(
        decisions.filter("kept").select("key", "kept"), allowMissingColumns=True
    )
    deduplicated = unioned.groupBy("key").agg(
        min_by("row", "details").alias("row"), bool_or("kept").alias("kept")
    )
    return deduplicated.filter("kept AND row IS NOT NULL").select("row.*")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any existing columns of the same name."""
    nested_df = df.select(struct("*").alias("row"), struct_col.alias("added"))
    return flatten_structs(nested_df)


def flatten_structs(nested_df: DataFrame) -> DataFrame:
    """Flatten the `row` and `added` structs into columns, preferring `added` on name collisions."""
    added_names = {name.lower() for name in nested_df.schema["added"].dataType.names}
    retained_names = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in added_names
    ]
    return nested_df.select(
        *(col("row")[name].alias(name) for name in retained_names), "added.*"
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its backtick-quoted name, so dots are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def in_fold(num_folds: int, fold: int) -> Column:
    """Test if the CRC-32 of the `doc_id` string mod `num_folds` is `fold`. Null ids never match."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Sample up to `size` labelled ids, each with a full `text`, 0/1 `label` and id hash `draw`.

    The ids with the smallest hashes are selected, so the sample is deterministic. Rows with a null
    label or id are ignored. Conflicting labels are resolved by majority vote, with ties going to 1.
    If an id has several texts, the first in code point order is used.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    majority_labels = valid_labels.groupBy("doc_id").agg(
        (avg("label") >= 0.5).cast("int").alias("label")
    )
    matched_labels = majority_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = (
        matched_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(size)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("draw", "label").agg(
        F.min(sanitize_text("text")).alias("text")
    )
