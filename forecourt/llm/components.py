"""Compute the connected components of an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.lookup import Lookup
from forecourt.runtime import checkpoint_and_measure


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return a (``node``, ``root``) row for each non-root node, where the root is the smallest id in its component.

    ``edge_list`` has two id columns. In each iteration, a node takes its smallest neighbour as its parent, shortcuts
    to its grandparent, and moves its other edges to the parents (Liu and Tarjan 2019), so even a chain converges in
    few iterations. A node's neighbours are only aggregated with ``min``, never collected into a list.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    while True:
        parents = Lookup.of(
            edges.groupBy("node").agg(F.min("root").alias("parent")), ["node"]
        )
        root_parents = Lookup(
            parents.table.toDF("root", "above"), ["root"], parents.n_bytes
        )
        is_parent_edge = F.col("root") == F.col("parent")
        new_dst = F.coalesce("above", "root")
        new_src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        updated_edges = root_parents.attach(parents.attach(edges)).select(
            F.greatest(new_src, new_dst).alias("node"),
            F.least(new_src, new_dst).alias("root"),
            (~is_parent_edge | F.col("above").isNotNull()).alias("has_moved"),
        )
        distinct_edges = (
            updated_edges.where("node != root")
            .groupBy("node", "root")
            .agg(F.max("has_moved").alias("has_moved"))
        )
        edges, metrics = checkpoint_and_measure(
            distinct_edges, n_moved=F.count_if("has_moved")
        )
        edges = edges.drop("has_moved")
        if not metrics["n_moved"]:
            return edges
