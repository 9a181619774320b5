"""Test that hot keys are spread across tasks. Two thirds of the synthetic rows are duplicates with ID 0 or null."""

from collections import Counter

import numpy as np
import pytest

from staypipe.llm.extraction import extract_main_text
from staypipe.llm.packing import pack_chunks
from staypipe.llm.rows import with_skew_salt
from staypipe.llm.sharding import assign_shards
from staypipe.llm.shingles import ranked_sets
from staypipe.llm.token_store import write_token_store
from tests.llm.corpus import DOCS_SCHEMA, PAGES_SCHEMA, random_text

REPEATS = 400
ROWS = [
    (doc_id, random_text(20, doc_id))
    for doc_id in [None] * REPEATS + [0] * REPEATS + list(range(1, REPEATS + 1))
]


@pytest.fixture
def docs(frame, as_if_large):
    return frame(ROWS, DOCS_SCHEMA)


def assert_not_skewed(partition_ids: list[int]) -> None:
    assert len(partition_ids) == len(ROWS)
    assert max(Counter(partition_ids).values()) < 0.75 * REPEATS


def test_salt_distinguishes_duplicates_and_skips_unique_ids(docs):
    assert with_skew_salt(docs, "doc_id").select(
        "doc_id", "serial"
    ).distinct().count() == len(ROWS)
    assert (
        with_skew_salt(docs.filter("doc_id > 0"), "doc_id")
        .filter("serial IS NOT NULL")
        .isEmpty()
    )


def test_shingling_spreads_duplicates_across_blocks(docs):
    shingle_sets = ranked_sets(docs, 3, 90, block_bytes=50_000).collect()
    assert_not_skewed([row.node >> 32 for row in shingle_sets])
    assert sorted(
        Counter(row.digest for row in shingle_sets if row.digest).values()
    ) == [REPEATS, REPEATS]


def test_packing_spreads_duplicates_across_partitions(docs):
    chunks = pack_chunks(
        docs.selectExpr("doc_id", "0 AS piece", "10 AS length"), len(ROWS), 100, 4, 150
    ).collect()
    assert_not_skewed([chunk.sequence_id >> 32 for chunk in chunks])
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == len(ROWS)


def test_token_store_spreads_duplicates_across_shards_and_index_files(
    spark, docs, tokenizer, plain_ids, tmp_path
):
    store = write_token_store(
        docs, str(tmp_path / "store"), tokenizer, shard_bytes=50_000, keys_per_part=100
    )
    for prefix in ("tokens", "index"):
        sizes = [path.stat().st_size for path in tmp_path.glob(f"store/{prefix}-*.bin")]
        assert max(sizes) < sum(sizes) / 5
    lengths = [len(plain_ids(text)) for _, text in ROWS]
    expected = list(
        zip((doc_id for doc_id, _ in ROWS), np.cumsum([0, *lengths]).tolist(), lengths)
    )
    assert [
        row[:3]
        for row in sorted(store.scan(spark).collect(), key=lambda row: row.start)
    ] == expected
    for doc_id in (None, 0):
        assert store.get(doc_id, REPEATS - 1).tolist() == plain_ids(
            random_text(20, doc_id)
        )
        assert store.get(doc_id, REPEATS) is None


def test_extraction_spreads_duplicates_across_range_partitions(frame, as_if_large):
    pages_df = frame(
        [
            (page_id, f"http://a.example/{page_id}", f"<p>{text}")
            for page_id, text in ROWS
        ],
        PAGES_SCHEMA,
    )
    actual = (
        extract_main_text(pages_df)
        .selectExpr("page_id", "text", "spark_partition_id() AS task")
        .collect()
    )
    assert_not_skewed([row.task for row in actual])
    assert Counter(row[:2] for row in actual) == Counter(ROWS)


def test_shards_stay_balanced_with_duplicates(frame, docs):
    rows = assign_shards(
        docs, frame([(1, 2), (0, 3)], "one bigint, other bigint"), 4, max_steps=1
    ).collect()
    expected_slots = [
        (shard, slot) for shard in range(4) for slot in range(len(ROWS) // 4)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    assert len({row.shard for row in rows if row.doc_id in (1, 2)}) == 1
