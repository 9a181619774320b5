"""Store token ids in raw binary shards, with an index for constant-time document lookup.

A store is a directory with the layout below. All numbers are little-endian.

``tokens-N.bin``
    Raw token ids, two bytes each if the vocabulary fits and four otherwise. Read in order of N, the shards contain
    all documents sorted by doc_id.
``index-N.bin``
    The index partition for keys where (CRC-32 of doc_id + ``copy``) modulo the partition count is N. Contains the
    key count (8 bytes), the seeds of a minimal perfect hash function, and one ``INDEX_ENTRY_DTYPE`` entry per slot.
``keys/``
    The keys as Parquet, since the index holds only their fingerprints. A key is (doc_id, copy), where ``copy``
    is the zero-based row number among rows with the same doc_id.
``store.json``
    The manifest: token id dtype and index partition count. It is written last, and a store is invalid without it.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staypipe.llm import perfect_hash
from staypipe.llm.batches import (
    MIB,
    prepare_workers,
    iter_text_slices,
    table_size,
    task_count,
    utf8_bytes,
)
from staypipe.llm.files import create_file, create_folder, open_file, read_ranges
from staypipe.llm.records import Record, map_records
from staypipe.llm.rows import with_skew_salt
from staypipe.llm.tokens import ID_TYPE, CachingEncoder, broadcast_encoder
from staypipe.scratch import workspace, write_parquet
from staypipe.session import shuffle_partitions

# Positions and lengths are in tokens: offset is relative to the shard, and start is the global offset.
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "<u4"),
        ("shard", "<u4"),
        ("offset", "<u8"),
        ("n_tokens", "<u8"),
        ("start", "<u8"),
    ]
)

_COUNT_BYTES = 8
_KEY_BATCH_SIZE = 65_536
_LOCATION_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, file string, offset bigint, length bigint"


def _shard_file(shard: int) -> str:
    return f"tokens-{shard:08}.bin"


def _index_file(part: int) -> str:
    return f"index-{part:08}.bin"


def _encode_keys(doc_ids: list[int | None], copies: list[int]) -> np.ndarray:
    """Encode keys as integer pairs. A negative second element distinguishes a null doc_id from doc_id 0."""
    pairs = [
        (0, ~copy) if doc_id is None else (doc_id, copy)
        for doc_id, copy in zip(doc_ids, copies)
    ]
    return np.array(pairs, np.int64).reshape(-1, 2)


def _entries_offset(n_keys: int) -> int:
    return (
        _COUNT_BYTES
        + perfect_hash.bucket_count(n_keys) * perfect_hash.SEED_TYPE.itemsize
    )


@dataclass(frozen=True)
class TokenStore:
    """Reader for a completed store. ``get`` serves data loaders without Spark; ``fetch`` and ``scan`` read in bulk."""

    folder: str
    id_type: str
    parts: int

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        with open_file(f"{folder}/store.json") as manifest:
            return cls(folder, **json.loads(manifest.read()))

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids in four small reads, or ``None`` if absent (false positive rate 2 ** -32)."""
        key = _encode_keys([doc_id], [copy])
        seed_size = perfect_hash.SEED_TYPE.itemsize
        part = (
            copy + (0 if doc_id is None else zlib.crc32(str(doc_id).encode()))
        ) % self.parts
        with open_file(f"{self.folder}/{_index_file(part)}") as index:
            n_keys = int.from_bytes(index.read_at(_COUNT_BYTES, 0), "little")
            if not n_keys:
                return None
            seed = index.read_at(
                seed_size,
                _COUNT_BYTES + perfect_hash.bucket_indices(key, n_keys)[0] * seed_size,
            )
            slot = perfect_hash.slot_indices(
                key, np.frombuffer(seed, perfect_hash.SEED_TYPE), n_keys
            )[0]
            entry = np.frombuffer(
                index.read_at(
                    INDEX_ENTRY_DTYPE.itemsize,
                    _entries_offset(n_keys) + slot * INDEX_ENTRY_DTYPE.itemsize,
                ),
                INDEX_ENTRY_DTYPE,
            )
        if entry["fingerprint"][0] != perfect_hash.fingerprints(key)[0]:
            return None
        return np.frombuffer(
            next(self._payloads([self._range(doc_id, entry[0].item())]))["ids"], ID_TYPE
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return (doc_id, start, n_tokens, ids) for each row of ``keys`` (doc_id, optional copy) found in the store."""
        n_partitions = shuffle_partitions(keys.sparkSession)
        copy = F.col("copy") if "copy" in keys.columns else F.lit(0)
        requests = (
            keys.select("doc_id", copy.alias("copy"))
            .select("*", _index_partition(self.parts))
            .repartition(n_partitions, "part")
        )
        locations = map_records(
            requests.sortWithinPartitions("part"), self._look_up, _LOCATION_SCHEMA
        )
        sorted_locations = locations.repartition(
            n_partitions, "file"
        ).sortWithinPartitions("file", "offset")
        return map_records(
            sorted_locations,
            self._payloads,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def scan(self, spark: SparkSession) -> DataFrame:
        """Fetch every document in the store."""
        return self.fetch(
            spark.read.schema("doc_id bigint, copy bigint").parquet(
                f"{self.folder}/keys"
            )
        )

    def _range(self, doc_id: int | None, entry: tuple[int, ...]) -> Record:
        _, shard, offset, n_tokens, start = entry
        bytes_per_token = np.dtype(self.id_type).itemsize
        byte_range = {
            "file": _shard_file(shard),
            "offset": offset * bytes_per_token,
            "length": n_tokens * bytes_per_token,
        }
        return {"doc_id": doc_id, "start": start, "n_tokens": n_tokens, **byte_range}

    def _look_up(self, requests: Iterator[Record]) -> Iterator[Record]:
        for part, part_requests in groupby(requests, itemgetter("part")):
            with open_file(f"{self.folder}/{_index_file(part)}") as index:
                data = index.read()
            n_keys = int.from_bytes(data[:_COUNT_BYTES], "little")
            seeds = np.frombuffer(
                data,
                perfect_hash.SEED_TYPE,
                perfect_hash.bucket_count(n_keys),
                _COUNT_BYTES,
            )
            entries = np.frombuffer(
                data, INDEX_ENTRY_DTYPE, n_keys, _entries_offset(n_keys)
            )
            while n_keys and (batch := list(islice(part_requests, _KEY_BATCH_SIZE))):
                keys = _encode_keys(
                    [row["doc_id"] for row in batch], [row["copy"] for row in batch]
                )
                candidates = entries[
                    perfect_hash.slot_indices(
                        keys, seeds[perfect_hash.bucket_indices(keys, n_keys)], n_keys
                    )
                ]
                for i in np.flatnonzero(
                    candidates["fingerprint"] == perfect_hash.fingerprints(keys)
                ):
                    yield self._range(batch[i]["doc_id"], candidates[i].item())

    def _payloads(self, locations: Iterator[Record]) -> Iterator[Record]:
        for document, data in read_ranges(self.folder, locations):
            yield document | {
                "ids": np.frombuffer(data, self.id_type).astype(ID_TYPE).tobytes()
            }


def _index_partition(n_parts: int) -> Column:
    return F.expr(f"pmod(coalesce(crc32(string(doc_id)), 0) + copy, {n_parts}) AS part")


def _write_shard(
    store: TokenStore,
    encoder: Broadcast[CachingEncoder],
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition as a shard and yield each document's location. A task retry writes the same file."""
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    if (first_batch := next(batches, None)) is None:
        return
    with create_file(f"{store.folder}/{_shard_file(shard)}") as output:
        for batch in chain([first_batch], batches):
            for start_row, texts in iter_text_slices(batch["text"]):
                ids, offsets = encoder.value.encode(texts, end_id)
                output.write(ids.astype(store.id_type))
                locations = {
                    "shard": np.full(len(texts), shard),
                    "offset": tokens_written + offsets[:-1],
                }
                doc_ids = batch["doc_id"][start_row : start_row + len(texts)]
                yield pa.record_batch(
                    {"doc_id": doc_ids, **locations, "n_tokens": np.diff(offsets)}
                )
                tokens_written += len(ids)


def _with_global_offsets(locations: DataFrame) -> DataFrame:
    """Add ``start`` (the global token offset) and ``copy`` (the row number per doc_id across shards).

    Only a shard's first doc_id can also appear in earlier shards, so each shard needs at most one ``copy`` offset.
    """
    shard_sizes = locations.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offsets = shard_sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("base"),
    )
    prior_copies = F.sum("count").over(
        Window.partitionBy("doc_id").orderBy("shard")
    ) - F.col("count")
    copy_counts = (
        locations.groupBy("shard", "doc_id").count().withColumn("carried", prior_copies)
    )
    copy_offsets = copy_counts.filter("carried > 0").selectExpr(
        "shard", "doc_id AS first_id", "carried"
    )
    copy_in_shard = (
        F.row_number().over(Window.partitionBy("shard", "doc_id").orderBy("offset")) - 1
    )
    copy = copy_in_shard + F.expr("if(doc_id <=> first_id, coalesce(carried, 0), 0)")
    with_offsets = locations.join(
        shard_offsets.join(copy_offsets, "shard", "left"), "shard"
    )
    return with_offsets.select(
        *locations.columns, F.expr("base + offset AS start"), copy.alias("copy")
    )


def _write_index_part(folder: str, part: int, index_rows: pa.Table) -> None:
    keys = _encode_keys(
        index_rows["doc_id"].to_pylist(), index_rows["copy"].to_pylist()
    )
    seeds = perfect_hash.find_seeds(keys)
    entries = np.zeros(len(keys), INDEX_ENTRY_DTYPE)
    slots = perfect_hash.slot_indices(
        keys, seeds[perfect_hash.bucket_indices(keys, len(keys))], len(keys)
    )
    entries["fingerprint"][slots] = perfect_hash.fingerprints(keys)
    for name in INDEX_ENTRY_DTYPE.names[1:]:
        entries[name][slots] = index_rows[name].to_numpy()
    with create_file(f"{folder}/{_index_file(part)}") as index:
        index.write(
            len(keys).to_bytes(_COUNT_BYTES, "little")
            + seeds.tobytes()
            + entries.tobytes()
        )


def _write_index(store: TokenStore, index_rows: DataFrame) -> None:
    """Write every index partition, including empty ones."""

    def write_part(part_id: pa.Table, rows: pa.Table) -> pa.Table:
        _write_index_part(store.folder, part_id["id"][0].as_py(), rows)
        return part_id

    part_ids = index_rows.sparkSession.range(store.parts).groupBy("id")
    by_part = index_rows.select("*", _index_partition(store.parts)).groupBy("part")
    part_ids.cogroup(by_part).applyInArrow(write_part, "id bigint").count()


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = 0,
    *,
    shard_bytes: int = 32 * MIB,
    keys_per_part: int = 100_000,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write a token store to ``folder``, which must not already exist.

    Each shard covers about ``shard_bytes`` of text. A null or empty text is encoded as just ``end_id``. Rows with
    the same doc_id are all stored, sorted by text unless there are too many for one task. Null doc_ids sort first.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    n_docs, text_bytes = table_size(docs, "text")
    encoder = broadcast_encoder(spark, tokenizer)
    id_type = "<u2" if max(end_id, encoder.value.highest_id) < 2**16 else "<u4"
    store = TokenStore(
        create_folder(spark, folder), id_type, task_count(spark, n_docs, keys_per_part)
    )

    texts = with_skew_salt(
        docs.select(F.col("doc_id").cast("bigint"), utf8_bytes("text").alias("text")),
        "doc_id",
        docs,
    )
    shards = texts.repartitionByRange(
        task_count(spark, text_bytes, shard_bytes), "doc_id", "serial"
    )
    with workspace(spark) as checkpoint:
        locations = checkpoint(
            shards.sortWithinPartitions("doc_id", "text").mapInArrow(
                partial(_write_shard, store, encoder, end_id),
                "doc_id bigint, shard bigint, offset bigint, n_tokens bigint",
            )
        )
        index_rows = checkpoint(_with_global_offsets(locations))
        _write_index(store, index_rows)
        write_parquet(index_rows.select("doc_id", "copy"), f"{store.folder}/keys")
    with create_file(f"{store.folder}/store.json") as manifest:
        manifest.write(
            json.dumps({"id_type": store.id_type, "parts": store.parts}).encode()
        )
    return store
