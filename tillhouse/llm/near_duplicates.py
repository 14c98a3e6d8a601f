"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch each text map-side. Texts with identical shingle sets collapse into one node.
2. Put nodes that match on a band of registers in the same LSH bucket.
3. Within buckets, use the likelihood-based similarity estimate to form candidate clusters.
4. Fetch texts for the candidates only, and compare their full shingle sets.
5. Compute connected components over the verified edges.

Steps 3 and 4 work in tiles and emit spanning edges, so buckets are never capped and candidate pairs
are never materialised. A large group of near duplicates takes linear work. Only members that are
not connected to a large group's pivot are compared with the whole group.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import (
    sizes_to_offsets,
    map_text_batches,
    splitmix64_mix,
    make_struct_array,
    sanitize_text,
)
from tillhouse.llm.documents import document_key
from tillhouse.llm.setsketch import (
    NUM_REGISTERS,
    choose_band_width,
    estimate_similarity,
    sketch,
)
from tillhouse.llm.shingles import count_shared_shingles, build_shingle_sets
from tillhouse.llm.tiles import (
    BLOCK_ROWS,
    matrix_to_binary,
    binary_to_matrix,
    find_spanning_edges,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.lineage import Store, scratch_space, scratch_table
from tillhouse.operators.sieve import apply_bloom_filter

BLOCK_TEXT_BYTES = 4 << 20
# Pairs estimated up to this many standard errors below the threshold are still verified.
_TOLERANCE = 5
_PAIRS_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria: the shingle length in `words` and the minimum Jaccard `similarity`."""

    words: int
    similarity: float

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit shingle set digest and sketch registers."""
        hashes, sizes = build_shingle_sets(texts, self.words)
        terms = np.column_stack([splitmix64_mix(hashes), splitmix64_mix(~hashes)])
        digests = np.zeros((len(sizes), 2), np.uint64)
        digests[sizes > 0] = np.add.reduceat(
            terms, sizes_to_offsets(sizes[sizes > 0])[:-1]
        )
        registers = matrix_to_binary(sketch(hashes, sizes))
        return make_struct_array(
            n_shingles=sizes, digest=matrix_to_binary(digests), registers=registers
        )

    def likely(self, left: pa.Table, right: pa.Table, wanted: np.ndarray) -> np.ndarray:
        """Filter the `wanted` mask to pairs whose estimated similarity makes them candidates."""
        candidates = np.zeros_like(wanted)
        if not wanted.any():
            return candidates
        std_error = (
            math.sqrt(self.similarity * (1 - self.similarity) / NUM_REGISTERS)
            + 1 / NUM_REGISTERS
        )
        cutoff = self.similarity - _TOLERANCE * std_error
        left_regs, right_regs = (
            binary_to_matrix(side["registers"], np.uint8) for side in (left, right)
        )
        left_sizes, right_sizes = (
            side["n_shingles"].to_numpy() for side in (left, right)
        )
        pairs = np.argwhere(wanted)
        for start in range(0, len(pairs), _PAIRS_AT_ONCE):
            rows, columns = pairs[start : start + _PAIRS_AT_ONCE].T
            mask = (left_regs[rows] == right_regs[columns]).sum(
                axis=1
            ) >= cutoff * NUM_REGISTERS
            rows, columns = rows[mask], columns[mask]
            if len(rows):
                candidates[rows, columns] = cutoff <= estimate_similarity(
                    left_regs[rows],
                    right_regs[columns],
                    left_sizes[rows],
                    right_sizes[columns],
                )
        return candidates

    def confirmed(
        self, left: pa.Table, right: pa.Table, wanted: np.ndarray
    ) -> np.ndarray:
        """Verify the `wanted` pairs on their full shingle sets, using exact integer arithmetic."""
        texts = pa.concat_arrays(left["text"].chunks + right["text"].chunks)
        hashes, sizes = build_shingle_sets(texts, self.words)
        intersection = count_shared_shingles(hashes, sizes, len(left))
        union = sizes[: len(left), None] + sizes[len(left) :] - intersection
        threshold = Fraction(self.similarity).limit_denominator(1_000_000)
        return wanted & (
            intersection * threshold.denominator >= union * threshold.numerator
        )


def find_near_duplicates(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, miss_rate: float = 1e-4
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `key` for each input row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its
    distinct n-grams of `words` words; a shorter text forms a single shingle. Two texts match if
    their Jaccard similarity is at least `similarity`. Every match is verified, and a pair exactly
    at the threshold is missed with a probability of about `miss_rate`.

    `component_id` is the smallest id in the connected component, nulls last, and that document is
    kept. Duplicate rows get the same result. Texts that are null or have no words never match.
    Other columns of `docs` are ignored.
    """
    config = SimilarityConfig(words, similarity)
    sketch_col = map_text_batches(
        "text",
        "n_shingles long, digest binary, registers binary",
        lambda: config.sketches,
    )
    with scratch_space(docs.sparkSession) as store:
        rows = docs.select(
            document_key().alias("key"),
            octet_length(col("text").cast("string")).alias("bytes"),
            monotonically_increasing_id().alias("node"),
            sketch_col.alias("sketch"),
        )
        rows = store(rows.select("key", "bytes", "node", "sketch.*"))
        first_row = F.min(struct("key", "bytes", "node", "n_shingles", "registers"))
        nodes = (
            rows.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(first_row.alias("first"))
        )
        nodes = store(nodes.select("digest", "first.*"))

        buckets = store(
            _buckets(nodes, choose_band_width(similarity, miss_rate), store)
        )
        sketches = apply_bloom_filter(
            nodes.select("node", "n_shingles", "registers"), buckets, "node"
        )
        candidate_edges = find_spanning_edges(buckets, sketches, config.likely, store)

        candidates = store(
            _get_component_members(connected_components(candidate_edges, store), nodes)
        )
        texts = store(_fetch_node_texts(candidates, docs))
        edges = find_spanning_edges(
            candidates.drop("key"), texts, config.confirmed, store
        )
        return scratch_table(
            _build_dedup_results(rows, nodes, connected_components(edges, store))
        )


def _buckets(nodes: DataFrame, width: int, store: Store) -> DataFrame:
    """Return the members of multi-node LSH buckets, deduplicating buckets with the same members."""
    band = explode(sequence(lit(0), lit(NUM_REGISTERS // width - 1))).alias("band")
    band_values = col("registers").substr(col("band") * width + 1, lit(width))
    entries = nodes.select("node", "registers", band).select(
        xxhash64("band", band_values).alias("group"), "node"
    )
    buckets = entries.groupBy("group").agg(
        count("*").alias("size"), bit_xor(xxhash64("node")).alias("members")
    )
    by_members = buckets.filter("size > 1").groupBy("size", "members")
    bucket_ids = store(by_members.agg(F.min("group").alias("group")).select("group"))
    members = skew_safe_join(
        apply_bloom_filter(entries, bucket_ids, "group"),
        bucket_ids,
        "group",
        how="left_semi",
    )
    return members.withColumn("weight", lit(1 / BLOCK_ROWS))


def _get_component_members(components: DataFrame, nodes: DataFrame) -> DataFrame:
    block_fraction = least(col("bytes") / BLOCK_TEXT_BYTES, lit(0.5))
    return components.join(nodes, "node").select(
        col("component").alias("group"),
        "node",
        greatest(block_fraction, lit(1 / BLOCK_ROWS)).alias("weight"),
        "key",
    )


def _fetch_node_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    texts = apply_bloom_filter(
        docs.select(document_key().alias("key"), "text"), candidates, "key"
    )
    joined = skew_safe_join(texts, candidates.select("key", "node"), "key")
    return joined.select("node", sanitize_text("text").alias("text")).dropDuplicates(
        ["node"]
    )


def _build_dedup_results(
    rows: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    clustered = nodes.join(components, "node", "left").select(
        "digest", "key", coalesce("component", "node").alias("component")
    )
    canonical_keys = clustered.groupBy("component").agg(F.min("key").alias("keeper"))
    by_digest = skew_safe_join(clustered, canonical_keys, "component").select(
        "digest", "keeper"
    )
    canonical_key = coalesce("keeper", "key")
    return skew_safe_join(rows, by_digest, "digest", how="left").select(
        "key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (col("key") == canonical_key).alias("kept"),
        "key",
    )
