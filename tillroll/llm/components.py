"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tasks import prepare_workers
from tillroll.sources.scratch import materialize

EDGE_SCHEMA = "u long, v long"


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return each vertex ``id`` and its ``root``, the minimum id in its component.

    Only vertices with an edge ``(u, v)`` to another vertex are included.

    Each task contracts its partition of the edges to one star per local component. Every vertex
    then links its larger neighbours to its smallest one, and this repeats until only stars remain.
    This is the alternating algorithm of Kiveris et al. (2014); the iteration count is roughly
    logarithmic in the longest path. A vertex's full adjacency list is never collected.
    """
    prepare_workers(edges.sparkSession)
    u, v, low = F.col("u"), F.col("v"), F.col("low")
    # The first repartition is round-robin. Contraction then leaves each vertex at most one smaller
    # neighbour per task, which avoids hot keys.
    partition_cols = []
    while True:
        edges = materialize(edges, "edges")
        num_partitions = max(ceil(edges.count() / edges_per_task), 1)
        stars = edges.repartition(num_partitions, *partition_cols).mapInArrow(
            _contract_edges, EDGE_SCHEMA
        )
        stars = materialize(stars, "stars")
        reversed_edges = stars.select(v.alias("u"), u.alias("v"))
        min_max_aggs = F.min(v).alias("low"), F.max(v).alias("high")
        neighbour_bounds = stars.union(reversed_edges).groupBy("u").agg(*min_max_aggs)
        if neighbour_bounds.where((low < u) & (low != F.col("high"))).isEmpty():
            return neighbour_bounds.select(u.alias("id"), F.least(u, low).alias("root"))
        joined = reversed_edges.join(materialize(neighbour_bounds, "neighbours"), "u")
        edges = joined.select(v.alias("u"), F.least(u, low).alias("v"))
        partition_cols = ["u"]


def star_edges(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return a minimal edge set that links each vertex to the minimum id in its component.

    ``left`` and ``right`` are the input edge endpoints, as indices into the ascending ``ids``.
    """
    root = np.arange(len(ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    is_non_root = ids != ids[root]
    return pa.table({"u": ids[is_non_root], "v": ids[root[is_non_root]]})


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.stack([batch["u"], batch["v"]]) for batch in batches]:
        ids, indices = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
        yield from star_edges(ids, *indices.reshape(2, -1)).to_batches()
