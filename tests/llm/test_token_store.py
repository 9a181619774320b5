"""Tests that the perfect hash is collision-free and that documents round-trip through the token store."""

import zlib

import numpy as np
import pytest

from staypipe.llm import perfect_hash
from staypipe.llm.queries import read_corpus_table, stored_tokens
from staypipe.llm.token_store import TokenStore, write_token_store
from staypipe.llm.tokens import ID_TYPE
from staypipe.scratch import small_frame
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    edge_case_texts,
    random_text,
    with_clashing_columns,
)

# Listed in storage order.
ROWS = [
    (None, "no id"),
    (-(2**63), "lowest"),
    *enumerate(edge_case_texts()),
    (20, "one text"),
    (20, "one text"),
    (20, "the same id again"),
    *((doc_id, random_text(doc_id, doc_id)) for doc_id in range(100, 400, 3)),
    (2**63 - 1, "highest"),
]


def expected_ordered_rows(rows: list[tuple], plain_ids) -> list[tuple]:
    expected, offset = [], 0
    for doc_id, text in rows:
        token_ids = plain_ids(text)
        expected.append(
            (doc_id, offset, len(token_ids), np.array(token_ids, ID_TYPE).tobytes())
        )
        offset += len(token_ids)
    return expected


@pytest.fixture(scope="module")
def folder(spark, tokenizer, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a store"
    docs = with_clashing_columns(small_frame(spark, ROWS[::-1], DOCS_SCHEMA))
    write_token_store(docs, str(path), tokenizer, shard_bytes=100_000, keys_per_part=2)
    return path


@pytest.mark.parametrize("count", [1, 2, 3, 8, 100, 20_000])
def test_perfect_hash_maps_each_key_to_a_unique_slot(count):
    for start in range(0, 200 if count < 10 else 1):
        keys = np.column_stack(
            [np.arange(start, start + count) // 2, np.arange(start, start + count) % 2]
        )
        seeds = perfect_hash.find_seeds(keys)[perfect_hash.bucket_indices(keys, count)]
        assert sorted(perfect_hash.slot_indices(keys, seeds, count)) == list(
            range(count)
        )


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.find_seeds(np.zeros((2, 2), np.int64))


def test_scan_returns_all_documents(spark, folder, plain_ids):
    assert_same_rows(
        TokenStore.open(str(folder)).scan(spark), expected_ordered_rows(ROWS, plain_ids)
    )


def test_shards_contain_raw_token_ids_in_order(folder, plain_ids):
    shards = [np.fromfile(path, "<u2") for path in sorted(folder.glob("tokens-*.bin"))]
    assert len(shards) > 3
    assert np.concatenate(shards).tolist() == [
        token for _, text in ROWS for token in plain_ids(text)
    ]


def test_key_lookup_returns_only_stored_documents(frame, folder, plain_ids):
    store = TokenStore.open(str(folder))
    assert store.get(103).tolist() == plain_ids(random_text(103, 103))
    assert store.get(None).tolist() == plain_ids("no id")
    assert store.get(0).tolist() == [0]
    assert store.get(20, copy=2).tolist() == plain_ids("the same id again")
    assert all(store.get(doc_id) is None for doc_id in range(1000, 1500))
    keys = frame(
        [(doc_id,) for doc_id in (100, 101, 102, 103, 103, *range(1000, 1500))],
        "doc_id bigint",
    )
    assert sorted(row.doc_id for row in store.fetch(keys).collect()) == [100, 103, 103]


def test_supports_token_ids_above_uint16_range(frame, tokenizer, tmp_path):
    store = write_token_store(
        frame([(1, None)], DOCS_SCHEMA),
        str(tmp_path / "wide"),
        tokenizer,
        end_id=70_000,
    )
    assert store.get(1).tolist() == [70_000]


def test_writes_empty_store_and_rejects_existing_directory(
    spark, frame, tokenizer, tmp_path
):
    store = write_token_store(
        frame([], DOCS_SCHEMA), str(tmp_path / "empty"), tokenizer
    )
    assert store.scan(spark).collect() == []
    assert store.get(1) is None
    with pytest.raises(FileExistsError):
        write_token_store(frame([], DOCS_SCHEMA), str(tmp_path), tokenizer)


def test_sample_corpus_round_trips(spark, sample_dir, plain_ids):
    rows = sorted(
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*document[:3], zlib.crc32(document[3]))
        for document in expected_ordered_rows(rows, plain_ids)
    ]
    assert_same_rows(stored_tokens(spark, sample_dir), expected)
