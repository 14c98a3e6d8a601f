"""Connected components of a graph, using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each iteration
redirects edges to smaller nodes and never increases the edge count. A chain of n nodes takes about
log n iterations, and no task has to hold an entire component or neighbourhood.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.lineage import Store, scratch_table


def connected_components(edges: DataFrame, store: Store = scratch_table) -> DataFrame:
    """Label each `node` of a two-column edge list with `component`, its smallest reachable node.

    Self-loops are ignored. `store` materializes the remaining edges after each iteration.
    """
    node_cols = edges.columns
    links = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("parent")
    )
    links = links.filter(col("node") != col("parent"))
    while not _is_forest_of_stars(links):
        links = store(_small_star(_large_star(links)))
    roots = links.select("parent", "parent").distinct()
    return links.union(roots).toDF("node", "component")


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own smallest parent, if it has one."""
    min_parents = _get_min_parents(links).withColumnRenamed("node", "parent")
    joined = skew_safe_join(links, min_parents, "parent", how="left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach its other parents to that parent."""
    parent = col("parent")
    min_parent = col("lowest")
    child = when(parent == min_parent, col("node")).otherwise(parent)
    joined = skew_safe_join(links, _get_min_parents(links), "node")
    return joined.select(child.alias("node"), min_parent.alias("parent")).distinct()


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("lowest"))


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    roles = links.select("node", lit(True).alias("is_child")).union(
        links.select("parent", lit(False))
    )
    is_invalid = bool_or("is_child") & (count("*") > 1)
    return (
        roles.groupBy("node")
        .agg(is_invalid.alias("misplaced"))
        .filter("misplaced")
        .isEmpty()
    )
