"""Connected components of a graph of numeric ids.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), where the number of iterations is logarithmic in the path
length. Before each iteration, every task also contracts its own edges locally, in fixed-size blocks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import skew_join
from tillhouse.session import distribute_package
from tillhouse.sources.scratch import materialize

EDGE_SCHEMA = "node bigint, parent bigint"
# Maximum number of edges that a task holds in memory at a time.
LINKS_PER_BLOCK = 500_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``edges`` has two id columns. Internally, each edge is stored as a ``node`` and a smaller ``parent``.
    """
    endpoints = [F.col(name).cast("bigint") for name in edges.columns]
    edges = _contract_locally(
        edges.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
        )
    )
    while not _has_converged(edges):
        edges = _contract_locally(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("parent", "root")


def compute_star_edges(first: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
    """Reduce in-memory edges to at most one per node, pointing to the smallest id in its component."""
    ids, endpoints = np.unique(np.concatenate([first, second]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    has_parent = ids[root] != ids
    return pa.record_batch({"node": ids[has_parent], "parent": ids[root][has_parent]})


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node to its parent's smallest neighbour, if that is smaller than the parent."""
    joined = skew_join(
        edges, _min_parents(edges).withColumnRenamed("node", "parent"), "parent", "left"
    )
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its parents to its smallest parent."""
    min_parents = _min_parents(edges)
    return (
        skew_join(edges, min_parents, "node")
        .select("parent", "least")
        .union(min_parents)
        .toDF("node", "parent")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and that parent is a root."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("role", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.bool_or(F.col("role") == 0).alias("has_parent"), F.count("*").alias("links")
    )
    return degrees.filter(F.col("has_parent") & (F.col("links") > 1)).isEmpty()


def _contract_locally(edges: DataFrame) -> DataFrame:
    """Replace each block of edges with star graphs that preserve its connectivity."""
    distribute_package(edges.sparkSession)
    distinct_edges = edges.filter(F.col("node") != F.col("parent")).distinct()
    return materialize(
        distinct_edges.mapInArrow(
            partial(_contract_partition, LINKS_PER_BLOCK), EDGE_SCHEMA
        )
    )


def _contract_partition(
    block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        while buffer.shape[1] >= block_size:
            yield compute_star_edges(*buffer[:, :block_size])
            buffer = buffer[:, block_size:]
    yield compute_star_edges(*buffer)
