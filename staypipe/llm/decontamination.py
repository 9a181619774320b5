"""Detect and remove benchmark contamination in training documents by n-gram matching.

Text is tokenised into words: runs of digits, letters and non-ASCII characters, with A to Z lower-cased. A window
is a fixed-length word n-gram of a benchmark item, or the whole item if it is shorter. The n-gram hashes are
broadcast, every document n-gram is looked up in them, and each hash match is verified against the n-gram's text.
Documents are never shuffled.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staypipe.llm.batches import (
    MIB,
    lengths_to_offsets,
    iter_text_slices,
    expand_ranges,
    text_udf,
    utf8_bytes,
)
from staypipe.llm.rows import pack_row, unpack_row
from staypipe.llm.words import Words
from staypipe.operators.skew import repartition_small_scan
from staypipe.scratch import materialize, workspace

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(byte for byte in range(0x80) if not bytes([byte]).isalnum())

# A hit is a span covered by matching n-grams, given as UTF-8 byte offsets and word indices (both end-exclusive).
_FINDINGS = """struct<n_words: bigint, item_ids: array<string>,
    hits: array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>>"""

# Broadcast overhead per n-gram, excluding its text and item ids.
_WINDOW_BYTES = 48


def _benchmark_ngrams(benchmark: DataFrame, length: int) -> DataFrame:
    """Return (window, item_ids): each distinct space-joined n-gram and the ids of the items that contain it."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowered, F.lit(_WORD), 0).alias("words")
    items_df = benchmark.select(F.col("item_id").cast("string"), words).filter(
        "size(words) > 0"
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, length), " ")
    )
    exploded_df = items_df.select("item_id", F.explode(ngrams).alias("window"))
    return exploded_df.groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))


def _to_list_array(
    values: pa.Array, group_ids: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Split ``values``, which must be sorted by ``group_ids``, into one list per group, including empty groups."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32), values
    )


@dataclass(frozen=True)
class _WindowSet:
    """Benchmark n-grams sorted by hash, with a hash-prefix bitmap that rejects most lookups early."""

    hashes: np.ndarray
    texts: pa.LargeBinaryArray
    item_ids: pa.ListArray
    lengths: frozenset[int]
    occupied: np.ndarray
    shift: np.uint64

    @classmethod
    def of(cls, ngrams: pa.Table) -> "_WindowSet":
        hashes = np.zeros(len(ngrams), np.uint64)
        lengths = set()
        for start, texts in iter_text_slices(ngrams["window"]):
            words = Words.split(texts)
            hashes[start : start + len(texts)] = words.opening_hashes(
                words.counts.max()
            )
            lengths.update(words.counts.tolist())
        order = np.argsort(hashes)
        prefix_bits = max(20, (16 * len(hashes)).bit_length())
        occupied = np.zeros(2**prefix_bits, bool)
        shift = np.uint64(64 - prefix_bits)
        occupied[hashes >> shift] = True
        texts, item_ids = (
            column.combine_chunks().take(order) for column in ngrams.columns
        )
        return cls(
            hashes[order],
            texts.cast(pa.large_binary()),
            item_ids,
            frozenset(lengths),
            occupied,
            shift,
        )

    def _occurrences(
        self, words: Words, length: int, ngram_hashes: np.ndarray
    ) -> np.ndarray:
        """Return (first word, end word, n-gram index) rows for the verified matches of ``length`` words."""
        starts = np.flatnonzero(self.occupied[ngram_hashes >> self.shift])
        starts = starts[words.owners[starts] == words.owners[starts + length - 1]]
        low, high = (
            np.searchsorted(self.hashes, ngram_hashes[starts], side)
            for side in ("left", "right")
        )
        starts, ngram_indices = np.repeat(starts, high - low), expand_ranges(
            low, high - low
        )
        sizes = np.full(len(starts), length)
        candidates = pa.LargeListArray.from_arrays(
            lengths_to_offsets(sizes), words.values.take(expand_ranges(starts, sizes))
        )
        is_match = pc.equal(
            pc.binary_join(candidates, pa.scalar(b" ", pa.large_binary())),
            self.texts.take(ngram_indices),
        )
        return np.column_stack([starts, starts + length, ngram_indices])[
            is_match.to_numpy(zero_copy_only=False)
        ]

    def _items(
        self, doc_indices: np.ndarray, ngram_indices: np.ndarray, n_docs: int
    ) -> pa.ListArray:
        matches = (
            pa.table({"owner": doc_indices, "window": ngram_indices})
            .group_by(["owner", "window"], False)
            .aggregate([])
        )
        id_lists = self.item_ids.take(matches["window"])
        pairs = pa.table(
            {
                "owner": matches["owner"].take(pc.list_parent_indices(id_lists)),
                "id": pc.list_flatten(id_lists),
            }
        )
        distinct_pairs = (
            pairs.group_by(["owner", "id"], False).aggregate([]).sort_by("owner")
        )
        return _to_list_array(
            distinct_pairs["id"].combine_chunks(),
            distinct_pairs["owner"].to_numpy(),
            n_docs,
        )

    def scan(self, texts: pa.LargeBinaryArray) -> pa.StructArray:
        words = Words.split(texts, _SEPARATORS)
        ngrams = words.ngram_hashes(max(self.lengths, default=1))
        matches = [
            self._occurrences(words, length, hashes)
            for length, hashes in ngrams
            if length in self.lengths
        ]
        occurrences = np.vstack([np.empty((0, 3), np.int64), *matches])
        starts, ends, ngram_indices = occurrences[np.argsort(occurrences[:, 0])].T
        item_ids = self._items(words.owners[starts], ngram_indices, len(texts))

        # Merge overlapping matches into a single hit.
        hit_offsets = np.flatnonzero(
            starts >= np.maximum.accumulate(np.append(0, ends))[:-1]
        )
        starts = starts[hit_offsets]
        ends = np.maximum.reduceat(ends, hit_offsets)
        doc_indices = words.owners[starts]
        # Make positions relative to the document, since another pass may place it in a different slice.
        byte_base = words.text_starts[doc_indices]
        word_base = words.bounds[doc_indices]
        fields = [
            words.starts[starts] - byte_base,
            words.ends[ends - 1] - byte_base,
            starts - word_base,
            ends - word_base,
        ]
        hits = pa.StructArray.from_arrays(
            fields, ["start", "end", "first_word", "end_word"]
        )
        results = [
            words.counts,
            item_ids,
            _to_list_array(hits, doc_indices, len(texts)),
        ]
        return pa.StructArray.from_arrays(results, ["n_words", "item_ids", "hits"])


def _merged(hits: Column) -> Column:
    """Sort ``hits`` and merge overlapping spans."""

    def merge_hit(acc: Column, hit: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end", hit["end"]).withField(
            "end_word", hit["end_word"]
        )
        return (
            F.when(hit["end"] <= last["end"], acc)
            .when(
                hit["start"] < last["end"],
                F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended),
            )
            .otherwise(F.array_append(acc, hit))
        )

    return F.aggregate(F.array_sort(hits), F.slice(hits, 1, 0), merge_hit)


def _with_ngram_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> DataFrame:
    """(row, found). Windows that exceed ``broadcast_bytes`` are looked for in several passes, a share in each."""
    spark = docs.sparkSession
    scanned_df = repartition_small_scan(docs).select(pack_row())
    with workspace(spark) as checkpoint:
        ngrams_df = checkpoint(_benchmark_ngrams(benchmark, window_words))
        ngram_bytes = (
            F.octet_length("window")
            + 2 * F.octet_length(F.concat_ws(", ", "item_ids"))
            + _WINDOW_BYTES
        )
        n_passes = math.ceil(
            (ngrams_df.agg(F.sum(ngram_bytes)).first()[0] or 1) / broadcast_bytes
        )
        for pass_index in range(n_passes):
            shard_df = ngrams_df.filter(
                F.pmod(F.xxhash64("window"), F.lit(n_passes)) == pass_index
            )
            ngrams_bc = spark.sparkContext.broadcast(_WindowSet.of(shard_df.toArrow()))
            scan_udf = text_udf(
                spark,
                lambda texts, ngrams_bc=ngrams_bc: ngrams_bc.value.scan(texts),
                _FINDINGS,
            )
            scanned_df = scanned_df.withColumn("new", scan_udf("row.text"))
            findings = F.col("new")
            if pass_index:
                findings = findings.withField(
                    "hits", _merged(F.concat("found.hits", "new.hits"))
                )
                findings = findings.withField(
                    "item_ids", F.array_union("found.item_ids", "new.item_ids")
                )
            scanned_df = scanned_df.select("row", findings.alias("found"))
            if pass_index < n_passes - 1:
                scanned_df = (
                    materialize(scanned_df)
                    if pass_index == n_passes - 2
                    else checkpoint(scanned_df)
                )
    return scanned_df


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_bytes: int = 128 * MIB,
) -> DataFrame:
    """Add columns to ``docs`` describing their n-gram overlap with ``benchmark`` (item_id, text).

    - ``n_words``, the word count, and ``n_hit``, the number of words covered by a matching n-gram;
    - ``hits``, the matched spans in order, each with ``start`` and ``end`` byte offsets into the UTF-8 text;
    - ``item_ids``, the ids of the matched benchmark items, as sorted strings.

    Null document or item text has no words. Duplicate items are listed once. An item with a null id still
    produces hits but is omitted from ``item_ids``.
    """
    hit_lengths = F.transform(
        "found.hits", lambda hit: hit["end_word"] - hit["first_word"]
    )
    return unpack_row(
        _with_ngram_matches(docs, benchmark, window_words, broadcast_bytes),
        n_words=F.col("found.n_words"),
        n_hit=F.aggregate(hit_lengths, F.lit(0).cast("bigint"), lambda acc, x: acc + x),
        hits=F.col("found.hits"),
        item_ids=F.array_sort("found.item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_bytes: int = 128 * MIB,
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark n-gram, unchanged."""
    return unpack_row(
        _with_ngram_matches(docs, benchmark, window_words, broadcast_bytes).filter(
            "size(found.hits) = 0"
        )
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_bytes: int = 128 * MIB,
) -> DataFrame:
    """Return all rows with matched spans removed from ``text``. Text without hits, including null, is unchanged."""
    scanned_df = _with_ngram_matches(docs, benchmark, window_words, broadcast_bytes)
    data = utf8_bytes("row.text")
    starts = F.array_prepend("found.hits.end", 0)
    ends = F.array_append("found.hits.start", F.octet_length(data))
    clean_spans = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return unpack_row(
        scanned_df,
        text=F.when(F.size("found.hits") > 0, F.array_join(clean_spans, "")).otherwise(
            F.col("row.text")
        ),
    )
