"""Tiled pairwise comparison within groups of any size, without materialising the pairs.

Each group is partitioned into blocks of bounded weight. A task compares one block with itself or
with one other block using matrix operations, and returns at most one row per member.

Members are rows of `group`, `node` and `weight`, the fraction of a block that the node occupies.
The data to compare comes from a second table with one row per `node`, which is joined last.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.lineage import Store

BLOCK_ROWS = 512

# Takes two member tables and a mask of the pairs to compare, and returns an adjacency matrix.
LinkPredicate = Callable[[pa.Table, pa.Table, np.ndarray], np.ndarray]
TileFunction = Callable[[pa.Table, pa.Table, np.ndarray], pa.Table]


def assign_tiles(members_df: DataFrame) -> DataFrame:
    """Replicate members across tiles so each cross-clique pair in a group is compared once.

    Members of the same `clique` are already known to be connected. A group's heaviest clique gets
    dedicated blocks that are not compared with each other, so its cost is linear in its size.
    """
    cliques_df = members_df.groupBy("group", "clique").agg(
        _total_weight().alias("weight")
    )
    groups_df = cliques_df.groupBy("group").agg(
        F.max(struct("weight", "clique")).alias("main"), F.sum("weight").alias("total")
    )
    groups_df = groups_df.filter(col("main.weight") < col("total"))
    num_main_blocks = (
        when(col("total") > 1, ceil("main.weight")).otherwise(0).cast("int")
    )
    num_mixed_blocks = ceil(col("total") - col("main.weight")).cast("int")
    in_main = (num_main_blocks > 0) & (col("clique") == col("main.clique"))
    block_id = when(
        in_main, num_mixed_blocks + _assign_block(num_main_blocks)
    ).otherwise(_assign_block(num_mixed_blocks))
    num_partners = num_mixed_blocks + when(in_main, 0).otherwise(num_main_blocks)
    replicated_df = skew_safe_join(members_df, groups_df, "group").select(
        "group",
        "node",
        "clique",
        block_id.alias("block"),
        explode(sequence(lit(0), num_partners - 1)).alias("partner"),
    )
    tile_keys = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return replicated_df.withColumns(tile_keys).drop("partner")


def map_tiles(
    tiles_df: DataFrame, nodes_df: DataFrame, tile_fn: TileFunction, schema: str
) -> DataFrame:
    """Call `tile_fn` with the two sides of each tile and a mask of the pairs to compare."""

    def process_tile(tile: pa.Table) -> pa.Table:
        block_ids, low, high = (
            tile[name].to_numpy() for name in ("block", "low", "high")
        )
        if low[0] == high[0]:
            return tile_fn(tile, tile, np.triu(_in_different_cliques(tile, tile)))
        left = tile.filter(block_ids == low)
        right = tile.filter(block_ids == high)
        return tile_fn(left, right, _in_different_cliques(left, right))

    joined_df = skew_safe_join(tiles_df, nodes_df, "node")
    return joined_df.groupBy("group", "low", "high").applyInArrow(process_tile, schema)


def find_spanning_edges(
    members_df: DataFrame, nodes_df: DataFrame, predicate: LinkPredicate, store: Store
) -> DataFrame:
    """Return (`node`, `root`) edges with the same connected components as all within-group links.

    The first pass compares each block with itself and with a pivot node shared by all blocks in
    the group, which fully resolves single-block groups. In larger groups, members connected to the
    pivot form one clique, and only the remaining members need comparing with the other blocks.
    """
    groups_df = members_df.groupBy("group").agg(
        F.min("node").alias("pivot"), ceil(_total_weight()).cast("int").alias("blocks")
    )
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_block = array(_assign_block(col("blocks")))
    block_ids = when(col("node") == col("pivot"), all_blocks).otherwise(assigned_block)
    blocks_df = skew_safe_join(members_df, groups_df, "group").withColumn(
        "block", explode(block_ids)
    )

    def assign_cliques(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        cliques = block["node"].take(_find_block_components(block, predicate))
        return block.select(["group", "node", "weight", "blocks"]).append_column(
            "clique", cliques
        )

    def find_cross_clique_edges(
        left: pa.Table, right: pa.Table, pair_mask: np.ndarray
    ) -> pa.Table:
        ids, roots = find_tile_roots(
            left["clique"], right["clique"], predicate(left, right, pair_mask)
        )
        return pa.table({"node": ids, "root": roots}).filter(ids != roots)

    grouped = skew_safe_join(blocks_df, nodes_df, "node").groupBy("group", "block")
    schema = "group long, node long, weight double, blocks int, clique long"
    labelled_df = store(grouped.applyInArrow(assign_cliques, schema))
    edges_df = labelled_df.select("node", col("clique").alias("root")).filter(
        "node != root"
    )

    multi_block_df = labelled_df.filter("blocks > 1")
    if not multi_block_df.isEmpty():
        tiles_df = assign_tiles(multi_block_df.distinct())
        edges_df = edges_df.union(
            map_tiles(
                tiles_df, nodes_df, find_cross_clique_edges, "node long, root long"
            )
        )
    return store(edges_df.distinct())


def find_tile_roots(
    left: pa.ChunkedArray, right: pa.ChunkedArray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's distinct ids and, for each, the smallest id in its tile-local component."""
    ids, inverse = np.unique(
        np.concatenate([left.to_numpy(), right.to_numpy()]), return_inverse=True
    )
    row_idx, col_idx = np.nonzero(adjacency)
    return (
        ids,
        ids[label_components(len(ids), inverse[row_idx], inverse[len(left) + col_idx])],
    )


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index reachable over the undirected `src`-`dst` edges."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def binary_to_matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialise a column of equal-length binary values into a matrix with one row per value."""
    values = column.to_numpy()
    return np.frombuffer(b"".join(values), dtype).reshape(len(values), -1)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialise each row of a matrix to a binary value."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _find_block_components(block: pa.Table, predicate: LinkPredicate) -> np.ndarray:
    """Label each row with the smallest row index in its connected component.

    Pairs in which both rows link to the pivot (row 0) are already connected and are skipped.
    """
    num_rows = len(block)
    adjacency = np.zeros((num_rows, num_rows), bool)
    adjacency[:1, 1:] = predicate(
        block[:1], block[1:], np.ones((1, num_rows - 1), bool)
    )
    unlinked = ~adjacency[0, 1:]
    pair_mask = np.triu(unlinked[:, None] | unlinked, 1)
    if pair_mask.any():
        adjacency[1:, 1:] = predicate(block[1:], block[1:], pair_mask)
    return label_components(num_rows, *np.nonzero(adjacency))


def _in_different_cliques(left: pa.Table, right: pa.Table) -> np.ndarray:
    return left["clique"].to_numpy()[:, None] != right["clique"].to_numpy()


def _total_weight() -> Column:
    # Decimal sums are order-independent, so block assignment is deterministic across task retries.
    return F.sum(col("weight").cast("decimal(8,6)"))


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("node", lit("block")), num_blocks).cast("int")
