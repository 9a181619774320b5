"""Connected components, by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020).

In each pass, every task runs union-find on its partition's edges, and every node merges into the node with the
smallest hash that any task connected it to. The graph shrinks geometrically, so a chain of any length takes
logarithmically many passes, each cheaper than the last.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staypipe.operators.skew import lookup_join
from staypipe.scratch import Materializer, materialize, workspace

# A task holds its edges in memory, at about 150 bytes each.
EDGES_PER_TASK = 1_000_000


def _local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, centre) per partition, where centre is the lowest-ranked node in the node's local component."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = list(batches)
        if not buffered:
            return
        low, high, low_rank, high_rank = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        # Index nodes by rank, then link each edge's higher root to its lower root until both endpoints share one.
        _, first_idx, endpoints = np.unique(
            np.concatenate([low_rank, high_rank]),
            return_index=True,
            return_inverse=True,
        )
        nodes = np.concatenate([low, high])[first_idx]
        endpoints = endpoints.reshape(2, len(low))
        root = np.arange(len(first_idx))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "centre": nodes[root]})

    # Hashing a single 64-bit value is collision-free, so no two nodes share a rank.
    ranked = edges.selectExpr(
        "low", "high", f"xxhash64({seed}, low)", f"xxhash64({seed}, high)"
    )
    return ranked.mapInArrow(union_find, "node bigint, centre bigint")


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with the node it merged into, leaving unmapped nodes unchanged."""
    lookup = mapping.toDF(column, "_merged")
    joined = lookup_join(
        df, lookup, [column], skewed_like=skewed_like, scatter_by=df.columns
    )
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")


def _contraction_passes(
    edges: DataFrame, edges_per_task: int, materializer: Materializer
) -> Iterator[DataFrame]:
    """Yield one (node, component) mapping per pass, from each remaining node to the node it merges into."""
    for iteration in itertools.count():
        non_loop_edges = edges.toDF("one", "other").filter("one != other")
        unique_edges = materializer(
            non_loop_edges.selectExpr(
                "least(one, other) AS low", "greatest(one, other) AS high"
            ).distinct()
        )
        num_tasks = math.ceil(unique_edges.count() / edges_per_task)
        if num_tasks <= 1:
            # The remaining edges fit in one task, so its local components are complete.
            yield _local_components(unique_edges.coalesce(1), iteration).toDF(
                "node", "component"
            )
            return
        star_edges = materializer(
            _local_components(
                unique_edges.repartition(num_tasks, "low", "high"), iteration
            )
        )
        min_rank_centre = F.expr(
            f"min_by(centre, xxhash64({iteration}, centre)) AS component"
        )
        mapping = materializer(star_edges.groupBy("node").agg(min_rank_centre))
        yield mapping
        edges = _relabel_nodes(
            _relabel_nodes(star_edges, "node", mapping),
            "centre",
            mapping,
            skewed_like=star_edges,
        )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (node, component) for every node connected to at least one other node.

    ``edges`` has two bigint columns of node ids. Edge direction, duplicates and self-loops are ignored. Each
    component is identified by an arbitrary one of its nodes.
    """
    with workspace(edges.sparkSession) as materializer:
        *earlier_mappings, components = _contraction_passes(
            edges, edges_per_task, materializer
        )
        # Propagate the final component ids back through the passes, starting from the last and smallest.
        for mapping in reversed(earlier_mappings):
            components = _relabel_nodes(mapping, "component", components)
        return materialize(components)


def with_components(
    df: DataFrame, node_col: str, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a ``component`` id shared by rows whose ``node_col`` values are connected by ``edges``."""
    return _relabel_nodes(
        df.withColumn("component", F.col(node_col)),
        "component",
        connected_components(edges, edges_per_task),
    )
