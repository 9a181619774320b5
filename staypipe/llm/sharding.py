"""Shard linked documents using balanced label propagation (based on Ugander and Backstrom, WSDM 2013).

Linked documents start evenly distributed. In each step, every node counts its neighbours per shard and proposes a
move to the shard with the most. Moves are subject to quotas: two shards may swap equal numbers of nodes, and a shard
may accept more up to its free capacity. Unlinked documents skip propagation and fill the remaining capacity at the end.

Only joins, aggregations and windows are used. The driver collects only counts per shard and per shard pair.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staypipe.llm.rows import with_row_number, pack_row, unpack_row, with_skew_salt
from staypipe.operators.skew import lookup_join
from staypipe.scratch import Materializer, materialize, small_frame, workspace

# Capped because quotas are collected and broadcast for each pair of shards.
MAX_SHARDS = 1024

Routes = dict[tuple[int, int], int]


def group_links(docs: DataFrame, group_col: str) -> DataFrame:
    """Link each document to the lowest doc_id with the same ``group_col`` value, to co-locate the group."""
    members = docs.select("doc_id", F.col(group_col).alias("group"))
    hubs = (
        members.groupBy("group")
        .agg(F.min("doc_id").alias("hub"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    linked = lookup_join(members, hubs, ["group"], "inner", scatter_by=["doc_id"])
    return linked.filter("doc_id != hub").select("doc_id", "hub")


def _bidirectional_edges(
    nodes: DataFrame, links: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Return (node, neighbour) in both directions for links whose endpoints each occur exactly once in ``nodes``."""
    valid_nodes = checkpoint(
        nodes.groupBy("node").count().filter("count = 1").select("node")
    )
    pairs = links.toDF("one", "other").filter("one != other")
    edges = checkpoint(
        pairs.selectExpr(
            "least(one, other) AS node", "greatest(one, other) AS neighbour"
        ).distinct()
    )
    valid_edges = edges
    for endpoint in edges.columns:
        valid_edges = lookup_join(
            valid_edges,
            valid_nodes.toDF(endpoint),
            [endpoint],
            "semi",
            skewed_like=edges,
            scatter_by=edges.columns,
        )
    both_directions = "inline(array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour)))"
    return checkpoint(valid_edges.selectExpr(both_directions))


def _join_neighbour_attributes(edges: DataFrame, node_attrs: DataFrame) -> DataFrame:
    """Join each edge to its neighbour's columns in ``node_attrs``."""
    return lookup_join(
        edges,
        node_attrs.withColumnRenamed("node", "neighbour"),
        ["neighbour"],
        "inner",
        scatter_by=["node"],
    )


def _propose_moves(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (node, shard, target, gain, degree) where moving to ``target`` would reduce the edge cut by ``gain``."""
    votes = (
        _join_neighbour_attributes(edges, labels)
        .groupBy("node", F.col("shard").alias("target"))
        .count()
    )
    best_target = F.max_by(
        "target", F.struct("count", F.xxhash64("node", "target"))
    ).alias("target")
    gain = F.expr("max(count) - sum(if(target = shard, count, 0)) AS gain")
    candidates = (
        votes.join(labels, "node")
        .groupBy("node", "shard")
        .agg(best_target, gain, F.sum("count").alias("degree"))
    )
    return candidates.filter("gain > 0")


def _drop_conflicting_moves(
    edges: DataFrame, proposals: DataFrame, step: int
) -> DataFrame:
    """Drop a node's proposed move if a higher-priority neighbour proposes to leave the target shard.

    Otherwise two linked nodes would swap shards indefinitely. Low-degree nodes have priority in even steps and
    high-degree nodes in odd steps, so a node that cannot move does not block the others.
    """
    rank = F.struct(
        F.col("degree") * (-1) ** step, F.xxhash64("node", F.lit(step))
    ).alias("rank")
    ranked = proposals.select("*", rank)
    neighbour_moves = _join_neighbour_attributes(
        edges, ranked.select("node", F.col("shard").alias("target"), "rank")
    )
    conflicts = neighbour_moves.groupBy("node", "target").agg(
        F.min("rank").alias("rival")
    )
    return (
        ranked.join(conflicts, ["node", "target"], "left")
        .filter("rival IS NULL OR rank < rival")
        .select(proposals.columns)
    )


def _allocate_move_quotas(
    requested: Routes, free_capacity: list[int]
) -> tuple[Routes, list[int]]:
    """Return the move quota per (source, target) shard pair and each shard's free capacity after those moves."""
    quotas, free_capacity = {}, list(free_capacity)
    for (source, target), count in sorted(requested.items()):
        n_swaps = min(count, requested.get((target, source), 0))
        n_one_way = min(count - n_swaps, free_capacity[target])
        free_capacity[target] -= n_one_way
        free_capacity[source] += n_one_way
        if n_swaps + n_one_way:
            quotas[source, target] = n_swaps + n_one_way
    return quotas, free_capacity


def _apply_move_quotas(proposals: DataFrame, quotas: Routes) -> DataFrame:
    """Keep the highest-gain proposals for each (source, target) shard pair, up to its quota."""
    quota_rows = [(*shard_pair, quota) for shard_pair, quota in quotas.items()]
    quotas_df = F.broadcast(
        small_frame(
            proposals.sparkSession, quota_rows, "shard int, target int, quota bigint"
        )
    )
    ranked = with_row_number(
        proposals.withColumn("loss", -F.col("gain")),
        "turn",
        ["node"],
        ["shard", "target"],
        ["loss"],
    )
    return ranked.join(quotas_df, ["shard", "target"]).filter("turn < quota")


def _share(n_rows: int, shards: int, shard: int) -> int:
    """Return the size of ``shard`` when ``n_rows`` rows are distributed round-robin."""
    return len(range(shard, n_rows, shards))


def _propagate_labels(
    edges: DataFrame, n_rows: int, shards: int, max_steps: int, checkpoint: Materializer
) -> tuple[DataFrame, list[int]]:
    """Return (node, shard) for the linked nodes, and each shard's free capacity for the rest of the ``n_rows`` rows."""
    numbered_nodes = with_row_number(edges.select("node").distinct(), "turn", ["node"])
    labels = checkpoint(
        numbered_nodes.selectExpr("node", f"int(turn % {shards}) AS shard")
    )
    n_linked, stalled = labels.count(), False
    free_capacity = [
        _share(n_rows, shards, shard) - _share(n_linked, shards, shard)
        for shard in range(shards)
    ]
    for step in range(max_steps):
        proposals = checkpoint(_propose_moves(edges, labels))
        if proposals.isEmpty():
            break
        proposals = checkpoint(_drop_conflicting_moves(edges, proposals, step))
        requested = {
            (source, target): n
            for source, target, n in proposals.groupBy("shard", "target")
            .count()
            .collect()
        }
        quotas, free_capacity = _allocate_move_quotas(requested, free_capacity)
        if quotas:
            moves = (
                proposals
                if quotas == requested
                else _apply_move_quotas(proposals, quotas)
            ).select("node", "target")
            labels = checkpoint(
                labels.join(moves, "node", "left").selectExpr(
                    "node", "coalesce(target, shard) AS shard"
                )
            )
        elif stalled:
            break
        stalled = not quotas
    return labels, free_capacity


def _shard_with_capacity(row_index: Column, free_capacity: list[int]) -> Column:
    upper_bounds = F.array(
        *(F.lit(bound).cast("bigint") for bound in accumulate(free_capacity))
    )
    return F.size(F.filter(upper_bounds, lambda bound: bound <= row_index))


def assign_shards(
    docs: DataFrame, links: DataFrame, shards: int, max_steps: int = 10
) -> DataFrame:
    """Add ``shard`` and ``slot``, a pseudorandom zero-based position in it. Shard sizes differ by at most one row.

    ``links`` has two doc_id columns. Cross-shard links are minimised over at most ``max_steps`` iterations. Link
    direction, duplicate links, self-loops and links to unknown ids are ignored. Rows with a null or duplicate id are
    treated as unlinked. A group larger than a shard fills one shard and overflows into others.

    All columns of ``docs`` are shuffled, so drop text columns that can be joined back later.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}, not {shards}")
    rows = with_skew_salt(
        docs.select(pack_row(), F.col("doc_id").alias("node")), "node"
    )
    key_cols = ["node", "serial"]
    with workspace(docs.sparkSession) as checkpoint:
        labels, free_capacity = _propagate_labels(
            _bidirectional_edges(rows, links, checkpoint),
            docs.count(),
            shards,
            max_steps,
            checkpoint,
        )
        labelled = checkpoint(lookup_join(rows, labels, ["node"], scatter_by=key_cols))
        unlinked = with_row_number(labelled.filter("shard IS NULL"), "turn", key_cols)
        sharded_unlinked = unlinked.select(
            "row",
            *key_cols,
            _shard_with_capacity(F.col("turn"), free_capacity).alias("shard"),
        )
        sharded = materialize(
            labelled.filter("shard IS NOT NULL").unionByName(sharded_unlinked)
        )
    return unpack_row(
        with_row_number(sharded, "slot", key_cols, ["shard"]),
        shard=F.col("shard"),
        slot=F.col("slot"),
    )
