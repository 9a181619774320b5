"""Build each document's word shingle set and its prefix of rarest shingles, for prefix filtering.

Shingles are 64-bit hashes. Their document frequencies are computed across the corpus without exploding to one row
per shingle: documents are partitioned into blocks, and each block sends each counting bucket one packed array of
that bucket's shingles and receives an array of their frequencies. Counts are pre-aggregated within a block, so even
a shingle that occurs in every document is sent to its bucket only once per block.
"""

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from staypipe.llm.batches import (
    lengths_to_offsets,
    split_buffer,
    prepare_workers,
    iter_text_slices,
    table_size,
    task_count,
    utf8_bytes,
)
from staypipe.llm.rows import with_skew_salt
from staypipe.llm.words import Words

SUBSET_SIZE = 2

# Frequencies are quantised to one byte on a log scale with this base. Class 0 means a frequency of exactly 1.
_FREQUENCY_STEP = 1.2

_REQUEST_SCHEMA = "bucket int, block int, marks binary, counts binary"
_RESPONSE_SCHEMA = "bucket int, block int, classes binary"
_SET_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "shingles": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "list_entries": pa.float64(),
        "centrality": pa.float64(),
    }
)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.delete(
        sorted_values, np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    )


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> list[np.ndarray]:
    """Return each text's sorted distinct shingles: one if it is shorter than a shingle, none if it has no words."""
    sets = []
    for _, text_slice in iter_text_slices(texts):
        words = Words.split(text_slice)
        *_, (_, ngrams) = words.ngram_hashes(shingle_words)
        leading_hashes = words.opening_hashes(shingle_words)
        for i, (start, n_words) in enumerate(
            zip(words.bounds.tolist(), words.counts.tolist())
        ):
            fallback = leading_hashes[i : i + min(n_words, 1)]
            sets.append(
                _sorted_unique(ngrams[start : start + n_words - shingle_words + 1])
                if n_words >= shingle_words
                else fallback
            )
    return sets


def _counter_addresses(sets: list[np.ndarray], n_buckets: int) -> np.ndarray:
    """Return each shingle's counter address: its bucket in the high 32 bits and its fingerprint in the low 32.

    The few shingles whose addresses collide are counted together. This affects their rank but never the results.
    """
    shingles = np.concatenate(sets)
    shift = np.uint64(32)
    return ((shingles >> shift) % np.uint64(n_buckets)) << shift | shingles.astype(
        np.uint32
    )


def _build_frequency_requests(
    shingle_words: int, n_buckets: int, block: pa.Table
) -> pa.Table:
    addresses, counts = np.unique(
        _counter_addresses(shingle_sets(block["text"], shingle_words), n_buckets),
        return_counts=True,
    )
    bucket_ids, bucket_sizes = np.unique(
        (addresses >> np.uint64(32)).astype(np.int32), return_counts=True
    )
    offsets = 4 * lengths_to_offsets(bucket_sizes)
    fingerprints, counts = (
        split_buffer(values.astype(np.uint32), offsets).cast(pa.binary())
        for values in (addresses, counts)
    )
    block_ids = pa.repeat(block["block"][0], len(bucket_ids))
    return pa.table(
        {
            "bucket": bucket_ids,
            "block": block_ids,
            "marks": fingerprints,
            "counts": counts,
        }
    )


def _build_frequency_responses(requests: pa.Table) -> pa.Table:
    fingerprints, counts = (requests[name].to_pylist() for name in ("marks", "counts"))
    _, inverse = np.unique(
        np.frombuffer(b"".join(fingerprints), np.uint32), return_inverse=True
    )
    frequencies = np.bincount(inverse, np.frombuffer(b"".join(counts), np.uint32))
    freq_classes = np.rint(np.log(frequencies) / math.log(_FREQUENCY_STEP)).astype(
        np.uint8
    )[inverse]
    responses = split_buffer(
        freq_classes, lengths_to_offsets([len(packed) // 4 for packed in fingerprints])
    ).cast(pa.binary())
    return requests.select(["bucket", "block"]).append_column("classes", responses)


def _build_set_record(
    shingles: np.ndarray, freq_classes: np.ndarray, min_percent: int
) -> dict:
    """Return a set's similarity join fields, or ``{}`` if it is empty or has too many singleton shingles to match."""
    max_unmatched = len(shingles) * (100 - min_percent) // 100
    n_singletons = np.count_nonzero(freq_classes == 0)
    if n_singletons > max_unmatched or not len(shingles):
        return {}
    rarest_indices = np.argsort(freq_classes, kind="stable")[
        : max_unmatched + SUBSET_SIZE
    ]
    return {
        "digest": hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
        "shingles": shingles.tobytes(),
        "prefix": shingles[rarest_indices[n_singletons:]].view(np.int64),
        "list_entries": (
            _FREQUENCY_STEP ** freq_classes[rarest_indices[n_singletons:]].astype(float)
        ).sum(),
        "centrality": freq_classes[rarest_indices].mean(),
    }


def _build_set_table(
    shingle_words: int,
    n_buckets: int,
    min_percent: int,
    block: pa.Table,
    responses: pa.Table,
) -> pa.Table:
    # Sort so that node ids are deterministic across task retries.
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    sets = shingle_sets(block["text"], shingle_words)
    _, inverse = np.unique(_counter_addresses(sets, n_buckets), return_inverse=True)
    freq_classes = np.frombuffer(
        b"".join(responses.sort_by("bucket")["classes"].to_pylist()), np.uint8
    )
    classes_per_doc = np.split(
        freq_classes[inverse], np.cumsum([len(shingles) for shingles in sets])
    )
    first_node = block["block"][0].as_py() << 32
    rows = [
        {
            "node": node,
            "doc_id": doc_id,
            "size": len(shingles),
            **_build_set_record(shingles, doc_classes, min_percent),
        }
        for node, (doc_id, shingles, doc_classes) in enumerate(
            zip(block["doc_id"].to_pylist(), sets, classes_per_doc), first_node
        )
    ]
    return pa.Table.from_pylist(rows, _SET_SCHEMA)


def ranked_sets(
    docs: DataFrame, shingle_words: int, min_percent: int, block_bytes: int
) -> DataFrame:
    """Return one row per document with a unique ``node`` id, its ``doc_id`` and the ``size`` of its shingle set.

    These columns are populated only for sets that could be ``min_percent`` similar to another, and are otherwise null:

    - ``shingles`` and ``digest``: the full set and its hash.
    - ``prefix``: the rarest shingles, excluding those found in no other document. It is long enough to share
      ``SUBSET_SIZE`` shingles with the prefix of every similar but non-identical set.
    - ``list_entries``: the total length of the prefix shingles' inverted lists.
    - ``centrality``: a score that is higher for sets with a smaller share of rare shingles.
    """
    prepare_workers(docs.sparkSession)
    n_blocks = task_count(docs.sparkSession, table_size(docs, "text")[1], block_bytes)
    texts = with_skew_salt(
        docs.select(F.col("doc_id").cast("bigint"), utf8_bytes("text").alias("text")),
        "doc_id",
        docs,
    )
    block_id = (
        F.pmod(F.xxhash64("doc_id", "serial", F.octet_length("text")), F.lit(n_blocks))
        .cast("int")
        .alias("block")
    )
    by_block = texts.select(block_id, "doc_id", "text").groupBy("block")

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_frequency_requests(shingle_words, n_blocks, block)

    def build_sets(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return _build_set_table(
            shingle_words, n_blocks, min_percent, block, block_responses
        )

    responses = (
        by_block.applyInArrow(build_requests, _REQUEST_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_build_frequency_responses, _RESPONSE_SCHEMA)
    )
    return by_block.cogroup(responses.groupBy("block")).applyInArrow(
        build_sets, from_arrow_schema(_SET_SCHEMA)
    )
