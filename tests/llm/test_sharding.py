"""Tests that shards stay balanced for any set of links and that linked documents are co-located."""

import random
import re
from collections import Counter, defaultdict

import pytest

from staypipe.llm.queries import read_corpus_table, shard_assignment
from staypipe.llm.sharding import assign_shards, group_links
from tests.comparison import assert_same_rows, explain_plan
from tests.llm.corpus import with_clashing_columns

LINKS_SCHEMA = "one bigint, other bigint"


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots)) == len(rows)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)


def test_swaps_between_full_shards_reduce_edge_cut(frame):
    rng = random.Random(2)
    links = [
        (node, node // 25 * 25 + rng.randrange(25))
        for node in range(200)
        for _ in range(5)
    ]
    docs = frame([(node,) for node in range(200)], "doc_id bigint")

    def compute_edge_cut(steps: int) -> int:
        rows = assign_shards(docs, frame(links, LINKS_SCHEMA), 4, steps).collect()
        assert_balanced_and_contiguous(rows, 4)
        shard_by_doc = {row.doc_id: row.shard for row in rows}
        return sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in links)

    assert compute_edge_cut(5) < compute_edge_cut(0) / 2


def test_oversized_group_fills_a_shard_and_small_groups_stay_colocated(
    frame, as_if_large
):
    groups = ["hot"] * 100 + [f"small {i // 3}" for i in range(60)] + [None] * 141
    docs = frame(list(enumerate(groups)), "doc_id bigint, name string")
    rows = assign_shards(docs, group_links(docs, "name"), 6, max_steps=4).collect()
    assert_balanced_and_contiguous(rows, 6)
    shard_counts_by_group = defaultdict(Counter)
    for row in rows:
        shard_counts_by_group[row.name][row.shard] += 1
    assert max(shard_counts_by_group["hot"].values()) >= 40
    assert sum(len(shard_counts_by_group[f"small {i}"]) == 1 for i in range(20)) >= 18


def test_assignment_handles_edge_cases_and_is_independent_of_partitioning(frame):
    docs = frame(
        [(1,), (2,), (3,), (3,), (None,), (None,), (-(2**63),)], "doc_id bigint"
    )
    links = frame([(1, 2), (2, 1), (1, 1), (1, 3), (2, 99), (None, 1)], LINKS_SCHEMA)
    rows = assign_shards(with_clashing_columns(docs), links, 3).collect()
    assert_balanced_and_contiguous(rows, 3)
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in docs.collect()
    )
    assert len({row.shard for row in rows if row.doc_id in (1, 2)}) == 1
    assert_same_rows(
        assign_shards(docs.repartition(3), links, 3),
        [(row.doc_id, row.shard, row.slot) for row in rows],
    )


def test_accepts_empty_input_and_rejects_too_many_shards(frame):
    assert (
        assign_shards(frame([], "doc_id bigint"), frame([], LINKS_SCHEMA), 4).collect()
        == []
    )
    with pytest.raises(ValueError, match="shards"):
        assign_shards(frame([], "doc_id bigint"), frame([], LINKS_SCHEMA), 10**6)


def test_duplicate_texts_in_sample_share_a_shard(spark, sample_dir):
    assignments = shard_assignment(spark, sample_dir)
    rows = assignments.join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert_balanced_and_contiguous(rows, 16)
    assert (
        len({(row.text, row.shard) for row in rows})
        == len({row.text for row in rows})
        < len(rows)
    )
    assert all(row.size == len(row.text.encode()) + 1 for row in rows)
    assert not re.search("Python|Arrow|Pandas", explain_plan(assignments))
