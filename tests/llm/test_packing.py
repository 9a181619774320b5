"""Test best-fit bin packing against a list-based reference, and round-trip documents through packed sequences."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from staypipe.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_documents,
    pack_chunks,
)
from staypipe.llm.queries import read_corpus_table, packed_pieces
from staypipe.llm.tokens import ID_TYPE
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    edge_case_texts,
    random_text,
    with_clashing_columns,
)


def reference_chunks(
    doc_id: int | None, token_ids: list[int], capacity: int
) -> list[tuple]:
    ends = list(range(len(token_ids), 0, -capacity))[::-1]
    return [
        (doc_id, n, start, end - start, token_ids[start:end])
        for n, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def sequence_lengths(chunks: list) -> dict[int, int]:
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return lengths


@pytest.mark.parametrize("open_bins", [1, 3, 50])
def test_packer_selects_best_fit_bin_and_evicts_fullest(open_bins):
    rng, packer, bin_loads = random.Random(open_bins), BestFitPacker(100, open_bins), []
    for length in rng.choices(range(1, 101), k=3000):
        load = max((load for load in bin_loads if load + length <= 100), default=0)
        if load or len(bin_loads) == open_bins:
            bin_loads.remove(load or max(bin_loads))
        bin_loads += [load + length] if load + length < 100 else []
        assert packer.place(length)[1] == load


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="101"):
        BestFitPacker(100, 4).place(101)


def test_edge_case_documents_round_trip_through_packing(frame, tokenizer, plain_ids):
    boundary_texts = ["a" + " a" * (count - 2) for count in (63, 64, 65, 128)]
    rows = [
        *enumerate(edge_case_texts() + boundary_texts),
        (3, "one"),
        (None, random_text(50, 1)),
    ]
    packed_df = pack_documents(
        with_clashing_columns(frame(rows, DOCS_SCHEMA)), tokenizer, capacity=64
    ).cache()
    chunks = packed_df.collect()
    sequences = {
        row[0]: np.frombuffer(row.ids, ID_TYPE).tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    packed_df.unpersist()
    actual = [
        (*chunk[:4], sequences[chunk.sequence_id][chunk.offset :][: chunk.length])
        for chunk in chunks
    ]
    assert_same_rows(
        actual,
        [
            chunk
            for doc_id, text in rows
            for chunk in reference_chunks(doc_id, plain_ids(text), 64)
        ],
    )
    assert max(sequence_lengths(chunks).values()) == 64
    assert pack_documents(frame([], DOCS_SCHEMA), tokenizer).collect() == []


def test_parallel_packing_is_dense_and_independent_of_input_partitioning(spark):
    chunks_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + pmod(hash(id), 400) AS length"
    )
    baseline, repartitioned = (
        pack_chunks(df, 20_000, 512, 128, 4000).collect()
        for df in (chunks_df, chunks_df.repartition(3))
    )
    lengths = sequence_lengths(baseline)
    assert max(lengths.values()) <= 512
    assert len(lengths) < 1.01 * sum(lengths.values()) / 512
    assert sorted(baseline) == sorted(repartitioned)


def test_sequence_count_is_near_optimal_on_sample_dataset(spark, sample_dir, plain_ids):
    chunks = packed_pieces(spark, sample_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(np.array(chunk[4], ID_TYPE).tobytes()))
        for row in read_corpus_table(spark, sample_dir, "documents").collect()
        for chunk in reference_chunks(row.doc_id, plain_ids(row.text), 2048)
    ]
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    lengths = sequence_lengths(chunks)
    assert max(lengths.values()) <= 2048
    assert len(lengths) <= math.ceil(1.005 * sum(lengths.values()) / 2048)
