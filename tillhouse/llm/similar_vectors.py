"""Cluster near-duplicate embeddings by cosine similarity.

1. Identical vectors are deduplicated into one node, which is quantised to a binary code.
2. Each band of the code is the key for one hash table. Nodes in the same bucket are candidates if
   their full codes are within a Hamming radius. A pair is handled only in the first table where it
   collides.
3. Vectors are joined back only for nodes with a candidate, then compared by exact cosine similarity.
4. Links are counted per node and merged into connected components without materialising the pairs.

Vectors within half the threshold angle of a common centre form a clique. Cliques are built around
dense regions of the sample and their links are counted without pairwise comparison, so large
clusters of near-duplicates are processed in linear time.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.batches import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    make_struct_array,
)
from tillhouse.llm.quantisation import Quantiser, find_dense_centres, normalise_vectors
from tillhouse.llm.tiles import (
    BLOCK_ROWS,
    matrix_to_binary,
    binary_to_matrix,
    map_tiles,
    assign_tiles,
    find_tile_roots,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.lineage import Store, scratch_space, scratch_table
from tillhouse.settings import SEED

_KEY_BYTES = 4


@dataclass(frozen=True)
class CodeIndex:
    """Similarity index holding a quantiser, clique centres and the `cosine` threshold for links."""

    quantiser: Quantiser
    centres: np.ndarray
    cosine: float

    def encode(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's binary `code` and the index of its clique's `centre`, if any."""
        dimensions = self.centres.shape[1]
        unit_vectors = normalise_vectors(_to_scaled_matrix(vectors, dimensions))
        in_clique = unit_vectors @ self.centres.T >= _half_angle_cosine(self.cosine)
        in_clique[pc.list_value_length(vectors).to_numpy() != dimensions] = False
        first_match = np.column_stack(
            [in_clique, np.ones(len(in_clique), bool)]
        ).argmax(axis=1)
        centre_ids = pa.array(first_match, mask=first_match == len(self.centres))
        return make_struct_array(
            code=matrix_to_binary(self.quantiser.keys(unit_vectors)), centre=centre_ids
        )

    def candidates(
        self, left: pa.Table, right: pa.Table, wanted: np.ndarray
    ) -> np.ndarray:
        """Filter `wanted` to pairs within the Hamming radius that collide in no earlier table."""
        if not wanted.any():
            return wanted
        current_table_idx = left["group"][0]["table"].as_py()
        keys = zip(
            binary_to_matrix(left["code"], np.uint32).T,
            binary_to_matrix(right["code"], np.uint32).T,
        )
        distances = np.zeros(wanted.shape, np.uint16)
        for table_idx, (left_keys, right_keys) in enumerate(keys):
            differing_bits = np.bitwise_count(left_keys[:, None] ^ right_keys)
            distances += differing_bits
            if table_idx < current_table_idx:
                wanted = wanted & (differing_bits > 0)
        return wanted & (distances <= self.quantiser.radius)

    def shortlist(
        self, left: pa.Table, right: pa.Table, wanted: np.ndarray
    ) -> pa.Table:
        """Return the members of a tile that appear in at least one candidate pair."""
        is_candidate = self.candidates(left, right, wanted)
        members = pa.concat_tables([left, right]).select(["group", "node", "clique"])
        return members.filter(
            np.concatenate([is_candidate.any(axis=1), is_candidate.any(axis=0)])
        )

    def rerank(self, left: pa.Table, right: pa.Table, wanted: np.ndarray) -> pa.Table:
        """Verify a tile's candidate pairs by exact cosine similarity.

        Returns each linked `node` with its count of linked rows (`links`) and its tile-local `root`.
        """
        adjacency = self.candidates(left, right, wanted)
        if adjacency.any():
            dimensions = len(left["vector"][0])
            left_matrix, right_matrix = (
                _to_scaled_matrix(side["vector"], dimensions) for side in (left, right)
            )
            norm_products = np.outer(
                np.linalg.norm(left_matrix, axis=1),
                np.linalg.norm(right_matrix, axis=1),
            )
            adjacency = adjacency & (
                left_matrix @ right_matrix.T / norm_products >= self.cosine
            )
        node_ids, roots = find_tile_roots(left["node"], right["node"], adjacency)
        n_links = np.zeros(len(node_ids), np.int64)
        for side, other_side, matrix in (
            (left, right, adjacency),
            (right, left, adjacency.T),
        ):
            node_idx = node_ids.searchsorted(side["node"].to_numpy())
            n_links[node_idx] += matrix @ other_side["copies"].to_numpy()
        return pa.table({"node": node_ids, "links": n_links, "root": roots}).filter(
            n_links > 0
        )


def find_similar_vectors(
    embeddings: DataFrame,
    cosine: float = 0.95,
    recall: float = 0.99,
    sample_size: int = 4096,
    seed: int = SEED,
) -> DataFrame:
    """Find near-duplicates in a DataFrame with `vec_id` and `embedding` columns.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for each input row. Rows are linked if
    their double-precision cosine similarity is at least `cosine`. The index is fitted on
    `sample_size` distinct vectors but covers every row. `recall` is the approximate recall for
    pairs exactly at the threshold; it is higher for more similar pairs.

    `component_id` is the smallest id in the connected component, with nulls ordered last. Duplicate
    rows are linked to each other and get the same result. Vectors that are null, empty or all zero,
    or contain a null or non-finite element, have no links. Vectors of different lengths are never
    linked. Other columns are ignored.
    """
    with scratch_space(embeddings.sparkSession) as store:
        prepared_df = _prepare_vectors(embeddings)
        grouped = prepared_df.dropna(subset="vector").groupBy("digest", "vector")
        nodes_df = grouped.agg(
            count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
        nodes_df = store(nodes_df.withColumn("node", monotonically_increasing_id()))

        index = _fit_index(nodes_df, cosine, recall, sample_size, seed)
        codes_df = store(_encode_nodes(nodes_df, index))
        entries_df = _assign_hash_buckets(codes_df, index.quantiser.tables)
        candidates_df = map_tiles(
            _assign_entries_to_tiles(entries_df),
            codes_df.select("node", "code"),
            index.shortlist,
            entries_df.schema.toDDL(),
        )
        vectors_df = codes_df.join(nodes_df.select("node", "vector"), "node")
        links_df = map_tiles(
            _assign_entries_to_tiles(store(candidates_df.distinct())),
            vectors_df.select("node", "code", "copies", "vector"),
            index.rerank,
            "node long, links long, root long",
        )

        results_df = _build_node_results(codes_df, store(links_df), store)
        component_id = coalesce("component_id", "vec_id")
        return scratch_table(
            skew_safe_join(prepared_df, results_df, "digest", how="left").select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return each `vec_id` with its `vector` (null if invalid or all zero) and a 128-bit digest."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("embedding", lambda value: value != 0)
    vectors_df = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"),
        when(is_valid, col("embedding")).alias("vector"),
    )
    hash_cols = (xxhash64(lit(salt), "vector").alias(salt) for salt in ("high", "low"))
    return vectors_df.withColumn("digest", struct(*hash_cols))


def _fit_index(
    nodes_df: DataFrame, cosine: float, recall: float, size: int, seed: int
) -> CodeIndex:
    num_nodes = nodes_df.count()
    sampled_df = nodes_df.filter(
        pmod("digest.low", lit(max(num_nodes // (2 * size), 1))) == 0
    )
    vectors = (
        sampled_df.orderBy("digest").limit(size).select("vector").toArrow()["vector"]
    )
    lengths = pc.list_value_length(vectors).to_numpy()
    dimensions = max(int(np.bincount(lengths, minlength=1).argmax()), 1)
    sample = normalise_vectors(_to_scaled_matrix(vectors, dimensions))[
        lengths == dimensions
    ]

    centres = find_dense_centres(sample, _half_angle_cosine(cosine))
    # Replace each dense cluster with its centre so it does not skew the bits for other vectors.
    unclustered = sample[
        ~(sample @ centres.T >= _half_angle_cosine(cosine)).any(axis=1)
    ]
    quantiser = Quantiser.fit(
        np.vstack([unclustered, centres]), num_nodes, cosine, recall, seed
    )
    return CodeIndex(quantiser, centres, cosine)


def _encode_nodes(nodes_df: DataFrame, index: CodeIndex) -> DataFrame:
    """Add each node's `code` and `clique` (negative if near a centre, otherwise the node id)."""

    def encode(vectors: pa.Array) -> pa.Array:
        return index.encode(vectors)

    encoded_df = nodes_df.withColumn(
        "coded", arrow_udf(encode, "code binary, centre long")("vector")
    )
    return encoded_df.select(
        "node",
        "digest",
        "copies",
        "first_id",
        "coded.code",
        F.size("vector").alias("dimensions"),
        coalesce(-1 - col("coded.centre"), "node").alias("clique"),
    )


def _assign_hash_buckets(codes_df: DataFrame, num_tables: int) -> DataFrame:
    exploded_df = codes_df.withColumn(
        "table", explode(sequence(lit(0), lit(num_tables - 1)))
    )
    key = col("code").substr(col("table") * _KEY_BYTES + 1, lit(_KEY_BYTES))
    bucket = struct("table", "dimensions", key.alias("key"))
    return exploded_df.select(bucket.alias("group"), "node", "clique")


def _assign_entries_to_tiles(entries_df: DataFrame) -> DataFrame:
    return assign_tiles(entries_df.withColumn("weight", lit(1 / BLOCK_ROWS)))


def _build_node_results(
    codes_df: DataFrame, links_df: DataFrame, store: Store
) -> DataFrame:
    """Return each `digest` with its total intra- and inter-clique links and its component id."""
    edges_df = (
        links_df.select("node", "root")
        .union(codes_df.select("node", "clique"))
        .distinct()
    )
    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    labelled_df = store(
        codes_df.drop("code")
        .join(link_counts_df, "node", "left")
        .join(connected_components(edges_df, store), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    cliques_df = labelled_df.groupBy("clique").agg(F.sum("copies").alias("clique_rows"))
    components_df = labelled_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    n_links = col("clique_rows") - 1 + coalesce("links", lit(0))
    joined_df = skew_safe_join(
        skew_safe_join(labelled_df, cliques_df, "clique"), components_df, "component"
    )
    return joined_df.select("digest", n_links.alias("n_links"), "component_id")


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert vectors to a float64 matrix, padding or wrapping each row to `dimensions` columns.

    Each row is scaled by a power of two, which is exact and keeps its squared values in range.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy().astype(float)
    row_idx = sizes_to_segment_ids(lengths)
    offsets = sizes_to_offsets(lengths)[:-1]
    values = np.ldexp(
        values, -np.frexp(np.maximum.reduceat(np.abs(values), offsets))[1][row_idx]
    )
    flat_idx = (
        row_idx * dimensions + (np.arange(len(row_idx)) - offsets[row_idx]) % dimensions
    )
    return np.bincount(flat_idx, values, len(lengths) * dimensions).reshape(
        -1, dimensions
    )


def _half_angle_cosine(cosine: float) -> float:
    """Return the cosine of half the angle, plus a small margin for rounding error."""
    return math.sqrt((1 + cosine) / 2) + 1e-9
