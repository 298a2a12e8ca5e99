"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to the shared folder, which truncates the lineage and limits the cost of a lost
executor to one iteration. Only the last iteration's output is kept.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armazem.operators.joins import lookup_join
from armazem.storage.datasets import materialize
from armazem.storage.folders import scratch

_JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each non-root node in a forest of (node, parent) edges.

    Uses pointer jumping: each node points to an ancestor and follows that ancestor's pointer, quadrupling the
    distance covered in each iteration. The edges must be acyclic.
    """
    with scratch(edges.sparkSession, keep_last=True):
        return _run_pointer_jumping(edges)


def _run_pointer_jumping(edges: DataFrame) -> DataFrame:
    initial_pointers = edges.selectExpr(
        "node", "parent AS root", "1L AS depth", "false AS settled"
    )
    pointers = materialize(initial_pointers, "roots")
    while True:
        next_hops = pointers.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "settled").alias("next"),
        )
        active = pointers.filter("NOT settled")
        for _ in range(_JUMPS_PER_PASS):
            active = lookup_join(
                active, next_hops, ["root"], sample_from=pointers
            ).selectExpr(
                "node",
                "coalesce(next.root, root) AS root",
                "depth + coalesce(next.depth, 0) AS depth",
                "coalesce(next.settled, true) AS settled",
            )
        pointers = materialize(pointers.filter("settled").unionByName(active), "roots")
        if pointers.filter("NOT settled").isEmpty():
            return pointers.drop("settled")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least(*edges.columns).alias("low"), F.greatest(*edges.columns).alias("high")
    )
    return materialize(ordered.filter("low <> high").distinct(), "edges")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column undirected edge list with its ``component``, the smallest reachable node.

    The smallest node of each component is omitted. Each iteration links every node to its smallest neighbor below
    it and contracts the resulting trees to their roots. Every two iterations at least halve the number of nodes
    that still have edges, and fully contracted components drop out.
    """
    with scratch(edges.sparkSession, keep_last=True):
        return _contract_to_roots(_normalize_edges(edges))


def _contract_to_roots(edges: DataFrame) -> DataFrame:
    parent_edges = [edges.selectExpr("high AS node", "low AS parent").limit(0)]
    while not edges.isEmpty():
        roots = find_roots(
            edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("parent"))
        )
        parent_edges.append(roots.selectExpr("node", "root AS parent"))
        contracted = edges
        for end in ("low", "high"):
            joined = lookup_join(
                contracted,
                roots.select(F.col("node").alias(end), "root"),
                [end],
                sample_from=edges,
            )
            contracted = joined.withColumn(end, F.coalesce("root", end)).drop("root")
        edges = _normalize_edges(contracted)
    return find_roots(reduce(DataFrame.unionByName, parent_edges)).selectExpr(
        "node", "root AS component"
    )
