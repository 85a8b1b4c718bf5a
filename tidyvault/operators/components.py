"""Connected components by iterative graph contraction.

Implements Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE
2020). In each pass, every node picks the lowest-hash node in its neighborhood as its
representative, and nodes with the same representative are merged. The graph shrinks by a constant
factor per pass, so even long chains take O(log n) passes, and completed components are excluded
from later passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyvault.operators.joins import HotKeys, find_hot_keys, salted_join
from tidyvault.sources.parquet import get_cached_row_count
from tidyvault.sources.scratch import materialize, release


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node in ``input_edges``, which has two id columns.

    Each component is identified by one of its nodes. Every pass is written to the shared checkpoint
    directory to truncate lineage, so losing an executor reruns only that executor's tasks.
    """
    edges = materialize(_to_undirected_edges(input_edges.toDF("node", "neighbour")))
    passes = []
    while get_cached_row_count(edges):
        hot_keys = find_hot_keys(edges, ["node"])
        representatives = materialize(
            _choose_representatives(edges, pass_no=len(passes))
        )
        passes.append((representatives, hot_keys))
        contracted_edges = materialize(
            _contract_edges(edges, representatives, hot_keys)
        )
        release(edges)
        edges = contracted_edges

    components = edges.toDF("node", "component")
    for representatives, hot_keys in reversed(passes):
        parents = components.toDF("leader", "component")
        components = salted_join(
            representatives, parents, ["leader"], ["node"], "left", hot_keys
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return components


def cluster_rows(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add ``cluster_id``, the smallest id in the row's connected component, and ``cluster_size``.

    A row with no edges forms a singleton cluster.
    """
    components = materialize(connected_components(edges))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    assignments = salted_join(components, clusters, ["component"], ["node"]).select(
        F.col("node").alias(id_column), "cluster_id", "cluster_size"
    )
    return df.join(assignments, id_column, "left").withColumns(
        {
            "cluster_id": F.coalesce("cluster_id", id_column),
            "cluster_size": F.coalesce("cluster_size", F.lit(1)),
        }
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, excluding self-loops."""
    node = F.col("node")
    neighbour = F.col("neighbour")
    both_directions = F.array(
        F.struct(node, neighbour),
        F.struct(neighbour.alias("node"), node.alias("neighbour")),
    )
    return edges.filter(node != neighbour).select(F.inline(both_directions))


def _choose_representatives(edges: DataFrame, pass_no: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its adjacent nodes.

    The first pass ranks by id instead of by hash. Edges usually point to the first row of a group,
    so these star subgraphs contract in a single pass regardless of size.
    """

    def rank(column: str) -> Column:
        return F.xxhash64(F.lit(pass_no), column) if pass_no else F.col(column)

    candidates = edges.groupBy("node").agg(
        F.min_by("neighbour", rank("neighbour")).alias("best")
    )
    representative = F.when(rank("best") < rank("node"), F.col("best")).otherwise(
        F.col("node")
    )
    return candidates.select("node", representative.alias("leader"))


def _contract_edges(
    edges: DataFrame, representatives: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace edge endpoints with their representatives, dropping self-loops and duplicates."""
    for _ in range(2):
        edges = salted_join(
            edges, representatives, ["node"], ["neighbour"], hot=hot_keys
        ).select(F.col("neighbour").alias("node"), F.col("leader").alias("neighbour"))
        # Edges from a hot key to one representative would all get the same salt in the second join.
        edges = edges.distinct() if hot_keys else edges
    return edges.filter(F.col("node") != F.col("neighbour")).distinct()
