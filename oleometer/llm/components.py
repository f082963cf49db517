"""Distributed connected components, for graphs that need not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from oleometer.llm.frames import measure
from oleometer.runtime import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with its `root`, the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star, which takes
    a logarithmic number of iterations. Each step uses a min with partial aggregation and a join that Spark can split
    on skew, so a high-degree node is never collected in one task. Each iteration is materialised to shared storage.
    Nodes with only self-loops are excluded.
    """
    pairs = edge_list.toDF("one", "other").filter("one != other")
    edges = measure(
        pairs.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct(),
        "edges",
    )
    while edges.count and not _has_converged(edges.rows):
        num_partitions = edges.count // EDGES_PER_TASK + 1
        edges = measure(
            _small_star(
                _large_star(edges.rows, num_partitions), num_partitions
            ).coalesce(num_partitions),
            "edges",
        )
    return edges.rows.unionByName(
        edges.rows.selectExpr("root AS node", "root").distinct()
    )


def _lowest(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Find each node's minimum neighbour. Materialised because Spark only splits skewed keys in joins of plain scans."""
    return materialize(
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .coalesce(num_partitions),
        "lowest",
    )


def _large_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = edges.join(
        _lowest(edges, num_partitions).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_lowest(edges, num_partitions), "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, is_upper)")
    node_status = endpoints.groupBy("end").agg(
        expr("any(is_upper) AND count(*) > 1").alias("tangled")
    )
    return node_status.filter("tangled").count() == 0
