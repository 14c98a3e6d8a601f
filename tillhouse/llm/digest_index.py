"""Exact deduplication against a persistent digest index, using only Spark built-ins.

The index is a Parquet table bucketed and sorted by digest. Each incoming batch is reduced to its
distinct digests and sort-merge anti-joined with the index, which is never shuffled. The remaining
digests are appended. Text is hashed in the task that reads it and is never shuffled either.
"""

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from tillhouse.llm.documents import document_key
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.lineage import scratch_table, get_checkpoint_dir
from tillhouse.sources.folders import Folder

_LAYOUT_PREFIX = "buckets-"


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 of a text with ASCII whitespace removed, treating null as empty."""
    normalized_text = regexp_replace(coalesce(text, lit("")), r"[\x20\x09-\x0D]+", "")
    return unhex(sha2(normalized_text, 256))


class DigestIndex:
    """Persistent index from the digest of each ingested text to the id of the retained document.

    If `path` is omitted, a new index is created in the shared scratch directory. The number of
    `buckets` is fixed at creation and defaults to `spark.sql.shuffle.partitions`. Concurrent
    writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ):
        self._spark = spark
        root = Folder(
            spark, path or f"{get_checkpoint_dir(spark)}/digests-{uuid.uuid4().hex}"
        )
        stored_buckets = [
            name.removeprefix(_LAYOUT_PREFIX)
            for name in root.names()
            if name.startswith(_LAYOUT_PREFIX)
        ]
        self.buckets = int(
            stored_buckets[0]
            if stored_buckets
            else buckets or spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._commits = Folder(spark, f"{root.uri}/commits")
        self._table = self._register(f"{root.uri}/{_LAYOUT_PREFIX}{self.buckets}")

    def entries(self) -> DataFrame:
        """Return the committed `digest`, `keep_id` and `load` rows, excluding failed loads."""
        return self._spark.table(self._table).filter(
            col("load").isin(self._commits.names())
        )

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index."""
        return digests.join(
            self.entries().select("digest").hint("merge"), "digest", "left_anti"
        )

    def add(self, docs: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Deduplicate `docs`, append their new digests, and return a keep/drop decision per row.

        Texts are duplicates if they differ only in ASCII whitespace, so null, empty and blank texts
        all match. A document from an earlier batch takes precedence. Otherwise the row with the
        most code points is kept, with ties broken by smallest id (nulls last). If rows still tie,
        exactly one is kept. Re-adding a batch under the same `batch_id` is idempotent: it returns
        the same decisions and appends no digest twice.

        The output columns are `doc_id`, `keep_id`, `group_size` (rows in this batch with the same
        digest), `kept`, `digest` and `key`. Other columns of `docs` are ignored.
        """
        source = (
            _short_hash(batch_id) if batch_id is not None else uuid.uuid4().hex[:16]
        )
        text = col("text").cast("string")
        sort_key = struct(
            (-coalesce(length(text), lit(0))).alias("shortness"),
            document_key().alias("key"),
            monotonically_increasing_id().alias("row"),
        )
        doc_digests = scratch_table(
            docs.select(text_digest(text).alias("digest"), sort_key.alias("claim"))
        )
        groups = doc_digests.groupBy("digest").agg(
            F.min("claim").alias("best"), count("*").alias("group_size")
        )
        best_id = col("best.key.doc_id")
        self._append(
            self.unseen(groups.select("digest", best_id.alias("keep_id"))), source
        )

        indexed_groups = groups.join(self.entries().hint("merge"), "digest")
        is_new = col("load").startswith(source) & best_id.eqNullSafe(col("keep_id"))
        return skew_safe_join(doc_digests, indexed_groups, "digest").select(
            col("claim.key.doc_id").alias("doc_id"),
            "keep_id",
            "group_size",
            (is_new & (col("claim.row") == col("best.row"))).alias("kept"),
            "digest",
            col("claim.key").alias("key"),
        )

    def _append(self, entries: DataFrame, source: str) -> None:
        """Write one sorted file per bucket, then the commit marker that makes the load visible."""
        load_id = f"{source}-{uuid.uuid4().hex[:12]}"
        bucketed = entries.repartition(self.buckets, "digest")
        bucketed.select("digest", "keep_id", lit(load_id)).write.insertInto(self._table)
        self._commits.mark(load_id)

    def _register(self, location: str) -> str:
        """Register the files as a table, since Spark reads bucketing metadata from the catalog."""
        table = f"digest_index_{_short_hash(location)}"
        Folder(self._spark, location).make()
        self._spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT, load STRING)
            USING parquet PARTITIONED BY (load)
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION {{location}}
            """,
            location=location,
        )
        self._spark.catalog.recoverPartitions(table)
        return table


def _short_hash(name: str) -> str:
    return hashlib.sha256(name.encode()).hexdigest()[:16]
