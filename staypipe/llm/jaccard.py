"""Cluster near-duplicate documents with a size-aware set similarity join (based on Deng, Tao and Li, SIGMOD 2018).

1. Identical sets are deduplicated, and each is reduced to a prefix of its rarest shingles (``shingles.ranked_sets``).
2. Small sets enumerate the shingle pairs in their prefix and are matched with small sets that share a pair. Large
   sets have too many pairs, so they probe the posting lists of their prefix shingles and are matched with sets of
   any size. The size boundary is chosen to minimise the combined estimated cost.
3. Posting lists with the same most central set are merged into one neighbourhood, whose full sets are compared
   with a matrix product. Only the links of a spanning forest are emitted, never all pairs.
4. An oversized neighbourhood is first compared in blocks that each include the central set, which connects a large
   cluster of near-duplicates in linear time. Sets left outside its largest component are then compared with all
   the others, one pair of blocks at a time, so no link is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staypipe.llm.batches import MIB
from staypipe.llm.records import Record, map_records
from staypipe.llm.rows import pack_row, unpack_row
from staypipe.llm.shingles import ranked_sets
from staypipe.operators.components import connected_components
from staypipe.operators.skew import lookup_join
from staypipe.scratch import Materializer, materialize, workspace
from staypipe.session import shuffle_partitions

# A set with more shingles than this counts as multiple sets when sizing blocks.
_SHINGLES_PER_WEIGHT_UNIT = 1024
_COLUMN_BATCH_SIZE = 4096

# Ratio between consecutive candidate size boundaries.
_SIZE_STEP = 1.25

_TILE_KEYS = ["centre", "low", "high"]


def choose_size_boundary(sets: DataFrame, block_sets: int) -> int:
    """Return the size at which sets count as large, chosen to minimise the estimated number of shuffled rows.

    A small set costs one row per pair in its prefix. A large set costs one row per prefix shingle, plus one per
    block of the posting lists it probes. Costs are collected per size bucket, of which there are fewer than 100.
    """
    length = F.size("prefix").cast("double")
    pair_cost = length * (length - 1) / 2
    probe_cost = length + F.col("list_entries") / block_sets
    buckets = sets.groupBy(F.floor(F.log(_SIZE_STEP, "size"))).agg(
        F.max("size"), F.sum(pair_cost - probe_cost)
    )
    sorted_buckets = sorted(buckets.collect())
    cumulative_costs = accumulate(cost_delta for _, _, cost_delta in sorted_buckets)
    return min(
        [
            (0.0, 0),
            *zip(cumulative_costs, (max_size + 1 for _, max_size, _ in sorted_buckets)),
        ]
    )[1]


def _build_postings(sets: DataFrame, boundary: int, min_percent: int) -> DataFrame:
    """Build the inverted index (node, centrality, key, seeks). ``seeks`` marks sets that probe a key for matches."""
    is_large = F.col("size") >= boundary
    pair_postings = (
        sets.filter(~is_large)
        .selectExpr(
            "node", "centrality", "prefix", "posexplode(prefix) AS (place, one)"
        )
        .selectExpr(
            "node",
            "centrality",
            "one",
            "explode(slice(prefix, place + 2, size(prefix))) AS later",
        )
        .selectExpr(
            "node", "centrality", "xxhash64(one, later) AS key", "true AS seeks"
        )
    )
    # Also index small sets that are big enough to match a large set, so that it can find them.
    indexed_sets = sets.filter(100 * F.col("size") >= min_percent * boundary)
    return pair_postings.union(
        indexed_sets.select("node", "centrality", F.explode("prefix"), is_large)
    )


def _candidate_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Return (centre, node) rows such that any two similar sets share at least one centre."""
    centre = F.max_by("node", F.struct("centrality", "node")).alias("centre")
    centres = (
        postings.groupBy("key")
        .agg(centre, F.expr("count(*) > 1 AND any(seeks) AS matters"))
        .filter("matters")
    )
    members = lookup_join(
        postings.select("node", "key"), centres, ["key"], "inner", scatter_by=["node"]
    )
    return members.select("centre", "node").distinct()


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes. Shingles unique to one set are skipped, so the diagonal is not valid."""
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    shared = counts > 1
    set_indices = set_indices[shared[shingle_ids]]
    columns = (np.cumsum(shared) - 1)[shingle_ids[shared[shingle_ids]]]
    overlaps = np.zeros((len(sets), len(sets)))
    n_columns = np.count_nonzero(shared)
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (len(sets), min(n_columns - start, _COLUMN_BATCH_SIZE)), np.float32
        )
        incidence[set_indices[in_batch], columns[in_batch] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _spanning_forest_edges(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest of the graph, using breadth-first search."""
    unvisited = np.ones(len(adjacency), bool)
    while unvisited.any():
        queue = [int(np.argmax(unvisited))]
        unvisited[queue] = False
        for node in queue:
            neighbours = np.flatnonzero(adjacency[node] & unvisited).tolist()
            unvisited[neighbours] = False
            queue.extend(neighbours)
            yield from ((node, neighbour) for neighbour in neighbours)


def _compare_tiles(
    min_percent: int, rows: Iterator[Record]
) -> Iterator[tuple[list[Record], np.ndarray]]:
    """Yield each tile's members and the adjacency matrix of pairs that meet the Jaccard threshold."""
    for _, tile in groupby(rows, itemgetter(*_TILE_KEYS)):
        members = list(tile)
        sets = [np.frombuffer(member["shingles"], np.uint64) for member in members]
        sizes = np.array([len(shingles) for shingles in sets])
        overlaps = _intersection_sizes(sets)
        adjacency = 100 * overlaps >= min_percent * (sizes[:, None] + sizes - overlaps)
        np.fill_diagonal(adjacency, False)
        yield members, adjacency


def _verify_candidates(min_percent: int, rows: Iterator[Record]) -> Iterator[Record]:
    for members, adjacency in _compare_tiles(min_percent, rows):
        for src, dst in _spanning_forest_edges(adjacency):
            yield {"node": members[src]["node"], "other": members[dst]["node"]}


def _count_tile_links(min_percent: int, rows: Iterator[Record]) -> Iterator[Record]:
    for members, adjacency in _compare_tiles(min_percent, rows):
        blocks, copies = (
            np.array([member[name] for member in members])
            for name in ("block", "copies")
        )
        # Links within a block are counted in that block's diagonal tile.
        if members[0]["low"] != members[0]["high"]:
            adjacency &= blocks[:, None] != blocks
        for member, n_links in zip(members, (adjacency @ copies).tolist()):
            yield {"digest": member["digest"], "partners": n_links}


def _partition_by_tile(
    members: DataFrame, tiles: Column, sets: DataFrame, *extra_cols: str
) -> DataFrame:
    """Replicate each member, with its shingles and ``extra_cols``, to its ``tiles``. Partition and sort by tile."""
    assignments = members.select(
        "centre", "node", *extra_cols, tiles.alias("tiles")
    ).filter("size(tiles) > 0")
    tiled = assignments.join(sets.select("node", "shingles"), "node")
    tiled = tiled.select(
        "centre",
        F.inline("tiles").alias("low", "high"),
        "node",
        *extra_cols,
        "shingles",
    )
    # Set the partition count explicitly, or Spark would coalesce small but compute-heavy partitions.
    return tiled.repartition(
        shuffle_partitions(sets.sparkSession), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS, "node")


def _find_verified_links(
    members: DataFrame, tiles: Column, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return verified (node, other) links that form a spanning forest within each of the members' ``tiles``."""
    return map_records(
        _partition_by_tile(members, tiles, sets),
        partial(_verify_candidates, min_percent),
        "node bigint, other bigint",
    )


def _set_weight(block_sets: int) -> Column:
    return F.least(F.ceil(F.col("size") / _SHINGLES_PER_WEIGHT_UNIT), F.lit(block_sets))


def _block_count(weight: Column, block_sets: int) -> Column:
    return F.ceil(weight / block_sets)


def _diagonal_tiles() -> Column:
    """Return the diagonal tile of a member's block, or all diagonal tiles for the centre."""
    block_ids = "if(node = centre, sequence(0L, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    return F.expr(f"transform({block_ids}, block -> struct(block, block))")


def _cross_block_tiles(other_blocks: str) -> Column:
    """Return the tiles that pair a member's block with each block in the SQL array expression ``other_blocks``."""
    return F.expr(
        f"transform({other_blocks}, other -> struct(least(block, other), greatest(block, other)))"
    )


def _plan_unmatched_tiles(
    members: DataFrame, block_sets: int
) -> tuple[DataFrame, Column]:
    """Return the members of neighbourhoods with multiple components, and the tiles to compare them in.

    The tiles pair each block outside the largest component with every other block.
    """
    component_weights = members.groupBy("centre", "component").agg(
        F.sum("weight").alias("weight")
    )
    block_counts = component_weights.groupBy("centre").agg(
        F.max_by("component", F.struct("weight", "component")).alias("largest"),
        _block_count(F.sum("weight") - F.max("weight"), block_sets).alias("outer"),
        _block_count(F.max("weight"), block_sets).alias("inner"),
    )
    candidates = lookup_join(
        members,
        block_counts.filter("outer > 0"),
        ["centre"],
        "inner",
        scatter_by=["node"],
    )
    block = "if(component = largest, outer + pmod(xxhash64(node), inner), pmod(xxhash64(node), outer))"
    other_blocks = (
        "array_remove(sequence(0L, outer + if(block < outer, inner, 0) - 1), block)"
    )
    return candidates.withColumn("block", F.expr(block)), _cross_block_tiles(
        other_blocks
    )


def _similarity_join(
    sets: DataFrame,
    min_percent: int,
    boundary: int | None,
    block_sets: int,
    store: Materializer,
) -> DataFrame:
    """Return (node, other) links with exactly the same connected components as the full similarity graph."""
    metadata = sets.drop("shingles", "doc_id")
    canonical_nodes = metadata.groupBy("digest").agg(F.min("node").alias("other"))
    metadata = store(
        lookup_join(
            metadata, canonical_nodes, ["digest"], "inner", scatter_by=["node"]
        ).drop("digest")
    )
    distinct_sets = metadata.filter("node = other")
    boundary = (
        choose_size_boundary(distinct_sets, block_sets)
        if boundary is None
        else boundary
    )

    members = _candidate_neighbourhoods(
        _build_postings(distinct_sets, boundary, min_percent)
    )
    members = store(
        members.join(
            distinct_sets.select("node", _set_weight(block_sets).alias("weight")),
            "node",
        )
    )
    block_counts = members.groupBy("centre").agg(
        _block_count(F.sum("weight"), block_sets).alias("blocks")
    )
    members = store(
        lookup_join(members, block_counts, ["centre"], "inner", scatter_by=["node"])
    )
    links = store(_find_verified_links(members, _diagonal_tiles(), sets, min_percent))

    oversized = members.filter("blocks > 1")
    if not oversized.isEmpty():
        with_components = oversized.join(connected_components(links), "node", "left")
        with_components = store(
            with_components.withColumn("component", F.coalesce("component", "node"))
        )
        links = links.union(
            _find_verified_links(
                *_plan_unmatched_tiles(with_components, block_sets), sets, min_percent
            )
        )
    return links.union(metadata.select("node", "other"))


def _with_link_counts(
    nodes: DataFrame,
    sets: DataFrame,
    min_percent: int,
    block_sets: int,
    store: Materializer,
) -> DataFrame:
    """Add ``n_links`` by comparing each component's distinct sets blockwise. Links never cross components."""
    distinct_sets = nodes.dropna(subset="component").groupBy(
        F.col("component").alias("centre"), "digest"
    )
    distinct_sets = store(
        distinct_sets.agg(
            F.min("node").alias("node"),
            F.max("size").alias("size"),
            F.count("*").alias("copies"),
        )
    )
    block_counts = distinct_sets.groupBy("centre").agg(
        _block_count(F.sum(_set_weight(block_sets)), block_sets).alias("blocks")
    )
    members = lookup_join(
        distinct_sets, block_counts, ["centre"], "inner", scatter_by=["node"]
    )
    members = members.withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
    tiled = _partition_by_tile(
        members,
        _cross_block_tiles("sequence(0L, blocks - 1)"),
        sets,
        "block",
        "digest",
        "copies",
    )
    tile_counts = map_records(
        tiled, partial(_count_tile_links, min_percent), "digest binary, partners bigint"
    )
    partial_counts = tile_counts.union(distinct_sets.selectExpr("digest", "copies - 1"))
    link_counts = store(
        partial_counts.groupBy("digest").agg(F.sum("partners").alias("n_links"))
    )
    return lookup_join(nodes, link_counts, ["digest"], scatter_by=["node"]).fillna(
        0, "n_links"
    )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    *,
    count_links: bool = False,
    boundary: int | None = None,
    block_sets: int = 256,
    block_bytes: int = 4 * MIB,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, component_size) for every row of ``docs``.

    Text is split on ASCII whitespace, with A to Z lowercased. Two documents are linked if the Jaccard similarity
    of their shingle sets is at least ``min_percent`` percent. ``component_id`` is the minimum doc_id in the connected
    component. A text with fewer than ``shingle_words`` words has one shingle. A text with no words has none and is
    never linked. Every row is a separate document, even if duplicated, and null ids are ignored for the minimum.

    ``count_links`` adds ``n_links``, the number of other rows directly linked to each row. Pairs are not materialized
    and identical sets add no cost, but the work is quadratic in the number of distinct sets in a component.

    ``boundary`` overrides the size at which a set counts as large, ``block_sets`` is the number of sets per block in
    an oversized neighbourhood, and ``block_bytes`` is the batch size for shingling. None of them affects the result.
    """
    if shingle_words < 1 or not 50 < min_percent <= 100:
        raise ValueError(
            "a shingle needs at least one word, and min_percent must be over 50 and at most 100"
        )
    with workspace(docs.sparkSession) as store:
        sets = store(ranked_sets(docs, shingle_words, min_percent, block_bytes))
        links = _similarity_join(
            sets.filter("digest IS NOT NULL"), min_percent, boundary, block_sets, store
        )
        nodes = sets.select("node", "doc_id", "size", "digest").join(
            connected_components(links), "node", "left"
        )
        if count_links:
            nodes = _with_link_counts(
                store(nodes), sets, min_percent, block_sets, store
            )
        nodes = materialize(nodes.drop("digest"))
    components = (
        nodes.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("doc_id"), F.count("*"))
    )
    joined = lookup_join(
        nodes,
        components.toDF("component", "least", "members"),
        ["component"],
        scatter_by=["node"],
    )
    return joined.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(least, doc_id) AS component_id",
        "coalesce(members, 1) AS component_size",
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the minimum doc_id in each component unchanged.

    Rows are dropped by id, so rows that share an id are kept or dropped together. Rows with a null id are kept.
    """
    duplicate_ids = (
        jaccard_components(docs, shingle_words, min_percent)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return unpack_row(
        docs.select(pack_row(), "doc_id").join(
            materialize(duplicate_ids), "doc_id", "anti"
        )
    )
