"""Pack documents into training sequences with bounded-space online best fit (Csirik and Johnson, SODA 1991).

A packer keeps a bounded number of sequences (bins) open. Each chunk goes into the open bin with the tightest fit.
If it fits in none, a new bin is opened, closing the fullest one if the limit has been reached.

Chunks are hash-partitioned, with one packer per partition (``lane``). They are processed in groups (``wave``) of about
twice the number of open bins, longest first, so a group's short chunks fill the gaps left by its long ones. If ids
are unique, the result depends only on the documents, not on their order or on the cluster.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staypipe.llm.batches import prepare_workers
from staypipe.llm.rows import pack_row, unpack_row, with_skew_salt
from staypipe.llm.tokens import ID_TYPE, token_ids
from staypipe.operators.skew import repartition_small_scan

_PLACEMENT_TYPE = pa.struct({"sequence_id": pa.int64(), "offset": pa.int64()})


class BestFitPacker:
    """Online best-fit bin packer. Bit ``n`` of ``_rooms`` is set while an open bin has exactly ``n`` tokens free."""

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._vacancies = max_open_bins
        self._rooms = 0
        self._bins_with: defaultdict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def _tightest(self, length: int) -> int | None:
        """Return the smallest free space among open bins that fit ``length``, or None if none does."""
        fit_mask = self._rooms >> length
        return length + (fit_mask & -fit_mask).bit_length() - 1 if fit_mask else None

    def _take(self, free_space: int) -> int:
        self._vacancies += 1
        if len(self._bins_with[free_space]) == 1:
            self._rooms ^= 1 << free_space
        return self._bins_with[free_space].pop()

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk of ``length`` tokens to a bin, and return the bin id and the chunk's offset in it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot go into a sequence of {self._capacity}"
            )
        if free_space := self._tightest(length):
            bin_id = self._take(free_space)
        else:
            if not self._vacancies:
                self._take(self._tightest(0))
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if free_space > length:
            self._vacancies -= 1
            self._rooms |= 1 << (free_space - length)
            self._bins_with[free_space - length].append(bin_id)
        return bin_id, self._capacity - free_space


def chunk_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and return its chunks as (doc_id, piece, start, length, ids).

    A document that fits in a sequence is one chunk. A longer one is split into chunks of ``capacity`` tokens, the
    first of which may be shorter. A null or empty text produces one chunk containing only ``eos_id``.
    """
    ids = token_ids(docs.sparkSession, "text", tokenizer, eos_id).alias("ids")
    width = ID_TYPE.itemsize
    size = f"(octet_length(ids) div {ID_TYPE.itemsize})"
    start = f"greatest(end - {capacity}, 0)"
    chunks = f"""transform(sequence(({size} - 1) % {capacity} + 1, {size}, {capacity}), (end, piece) -> named_struct(
        'piece', piece, 'start', {start}, 'length', end - {start},
        'ids', substring(ids, {width} * {start} + 1, {width} * (end - {start}))))"""
    return (
        repartition_small_scan(docs.select("doc_id", "text"))
        .select("doc_id", ids)
        .selectExpr("doc_id", f"inline({chunks})")
    )


def _pack_batches(
    capacity: int, max_open_bins: int, batches: Iterator[tuple[pa.Array, pa.Array]]
) -> Iterator[pa.Array]:
    current_partition, packer = None, None
    for partition_ids, lengths in batches:
        placements = []
        for partition_id, length in zip(partition_ids.to_pylist(), lengths.to_pylist()):
            if partition_id != current_partition:
                current_partition = partition_id
                packer = BestFitPacker(capacity, max_open_bins)
            bin_id, offset = packer.place(length)
            placements.append((partition_id << 32 | bin_id, offset))
        yield pa.array(placements, _PLACEMENT_TYPE)


def pack_chunks(
    chunks: DataFrame,
    n_documents: int,
    capacity: int = 2048,
    open_bins: int = 1024,
    lane_documents: int = 16_384,
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with doc_id, piece and a length from 1 to ``capacity``.

    ``n_documents`` determines the partition count and may be an estimate. Duplicate rows are packed separately. Ids
    are counted first to detect skew; pass ``skewed_like`` (e.g. the documents) to avoid computing ``chunks`` for that.
    """
    if min(capacity, open_bins, lane_documents) < 1:
        raise ValueError("capacity, open_bins and lane_documents must be positive")
    prepare_workers(chunks.sparkSession)
    n_partitions = max(1, math.ceil(n_documents / lane_documents))
    n_groups = max(1, round(n_documents / n_partitions / (2 * open_bins)))
    key_cols = ["row.doc_id", "row.piece", "serial"]
    partition_id, group_id = (
        F.pmod(F.xxhash64(*key_cols, F.lit(seed)), F.lit(n))
        for seed, n in enumerate((n_partitions, n_groups))
    )
    salted = with_skew_salt(chunks.select(pack_row(), "doc_id"), "doc_id", skewed_like)
    assigned = salted.select(
        "row", "serial", partition_id.alias("lane"), group_id.alias("wave")
    )
    partitioned = assigned.repartitionById(n_partitions, F.col("lane").cast("int"))
    sorted_chunks = partitioned.sortWithinPartitions(
        "lane", "wave", F.desc("row.length"), *key_cols
    )

    def place_chunks(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return _pack_batches(capacity, open_bins, batches)

    placement_udf = F.arrow_udf(
        place_chunks, "sequence_id bigint, offset bigint"
    ).asNondeterministic()
    packed = sorted_chunks.select(
        "row", placement_udf("lane", "row.length").alias("place")
    )
    return unpack_row(
        packed, sequence_id=F.col("place.sequence_id"), offset=F.col("place.offset")
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Chunk and pack documents, returning (doc_id, piece, start, length, ids, sequence_id, offset) per chunk."""
    return pack_chunks(
        chunk_documents(docs, tokenizer, capacity, eos_id),
        docs.count(),
        capacity,
        skewed_like=docs,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return (sequence_id, ids, doc_ids, offsets): each sequence's tokens, with the doc_id and offset of each chunk."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    ).alias("ids")
    sequences = packed.groupBy("sequence_id").agg(chunks)
    return sequences.select(
        "sequence_id",
        ids,
        F.expr("pieces.doc_id AS doc_ids"),
        F.expr("pieces.offset AS offsets"),
    )
