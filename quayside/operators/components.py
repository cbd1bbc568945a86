"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in component size, and the number of edges never increases.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.skew import lookup_join
from quayside.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    ).distinct()
    # Connected nodes tend to have similar IDs, so sorting puts most components within a single batch.
    edges = materialize(
        edges.orderBy("node").mapInArrow(_contract_batches, edges.schema.toNullable())
    )
    while not _has_converged(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Use union-find to connect each node directly to the smallest node reachable within its batch."""
    for batch in batches:
        parents = {}
        for edge in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted(_find_root(parents, node) for node in edge)
            if min_root != max_root:
                parents[max_root] = min_root
        yield pa.record_batch(
            [list(parents), [_find_root(parents, node) for node in parents]],
            schema=batch.schema,
        )


def _find_root[T](parents: dict[T, T], node: T) -> T:
    while node in parents:
        grandparent = parents.get(parents[node], parents[node])
        parents[node] = grandparent
        node = grandparent
    return node


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node has at most one root and no root has a root of its own."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "name"))
    node_status = endpoints.groupBy("name").agg(
        F.expr("min(end) = 0 AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def _with_min_root(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add a ``least`` column with the minimum root of the node in ``endpoint_col``, or null if it has none."""
    min_roots = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", endpoint_col)
    )
    return lookup_join(edges, min_roots, [endpoint_col])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return materialize(
        _with_min_root(edges, "root").select(
            "node", F.coalesce("least", "root").alias("root")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_edges = _with_min_root(edges, "node").selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    )
    return materialize(new_edges.distinct())
