"""Exact deduplication by MSD radix partitioning. Texts are compared by bytes; hashes are only used to route rows.

Documents are first grouped by length and byte prefix. Each group with multiple rows is split again on the next
bytes, until it holds a single document or its texts have been fully compared, and are therefore equal. The radix
digit widens at each level, so the number of levels is logarithmic in the length of the longest duplicate.

Groups are counted with partial aggregation and joined back on salted keys, so no task holds an entire group.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staypipe.llm.batches import utf8_bytes
from staypipe.llm.rows import pack_row, unpack_row
from staypipe.operators.skew import lookup_join
from staypipe.scratch import Materializer, materialize, workspace

_BRANCH_KEYS = ["parent", "digit"]
_WIDTH_GROWTH_FACTOR = 16

# Size of the broadcast Bloom filter, in 64-bit words.
_BLOOM_FILTER_WORDS = 2**21


def _with_radix_digit(df: DataFrame, depth: int, width: int) -> DataFrame:
    return df.withColumn(
        "digit", F.substring(utf8_bytes("row.text"), depth + 1, min(width, 2**31 - 1))
    )


def _resolve_duplicate_groups(
    df: DataFrame, depth: int, checkpoint: Materializer
) -> DataFrame:
    """Return (row, keep_id, group_size, kept). ``parent`` must identify a text's length and first ``depth`` bytes."""
    # Materialize immediately so that the generated ids stay stable across downstream reads.
    df = checkpoint(df.withColumn("serial", F.monotonically_increasing_id()))
    resolved_dfs = []
    while True:
        width = depth * _WIDTH_GROWTH_FACTOR
        keyed_df = _with_radix_digit(df, depth, width)
        depth = depth + width
        groups_df = keyed_df.groupBy(_BRANCH_KEYS).agg(
            F.count("*").alias("group_size"),
            F.max(F.struct("row.doc_id", "serial")).alias("keeper"),
            F.max("length").alias("longest"),
        )
        is_unresolved = F.expr(f"group_size > 1 AND longest > {depth}")
        groups_df = checkpoint(
            groups_df.withColumn(
                "child", F.when(is_unresolved, F.monotonically_increasing_id())
            )
        )
        joined_df = checkpoint(
            lookup_join(
                keyed_df,
                groups_df,
                _BRANCH_KEYS,
                "inner",
                skewed_like=groups_df,
                weight="group_size",
                scatter_by=["serial"],
            ).drop(*_BRANCH_KEYS)
        )
        result_exprs = [
            "row",
            "keeper.doc_id AS keep_id",
            "group_size",
            "serial = keeper.serial AS kept",
        ]
        resolved_dfs.append(joined_df.filter("child IS NULL").selectExpr(*result_exprs))
        df = joined_df.filter("child IS NOT NULL").selectExpr(
            "row", "length", "serial", "child AS parent"
        )
        if df.isEmpty():
            return reduce(DataFrame.union, resolved_dfs)


def _split_by_bloom_filter(
    df: DataFrame, duplicate_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``duplicate_keys_df`` and rows that cannot.

    Each duplicate key sets one bit in a fixed-size Bloom filter. The false positive rate rises as the filter fills.
    """
    position = F.pmod(F.xxhash64(*_BRANCH_KEYS), F.lit(64 * _BLOOM_FILTER_WORDS))
    word = F.shiftright(position, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))
    bloom_df = F.broadcast(
        duplicate_keys_df.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    is_set = (word == F.col("word")) & (F.col("bits").bitwiseAND(mask) != 0)
    return df.join(bloom_df, is_set, "semi"), df.join(bloom_df, is_set, "anti")


def _find_duplicates(docs: DataFrame, opening_bytes: int) -> DataFrame:
    if opening_bytes < 1:
        raise ValueError("opening_bytes must be positive")
    keyed_df = docs.select(
        pack_row(), F.octet_length(utf8_bytes("text")).alias("parent")
    )
    keyed_df = _with_radix_digit(keyed_df, 0, opening_bytes)
    with workspace(docs.sparkSession) as checkpoint:
        duplicate_keys_df = keyed_df.groupBy(_BRANCH_KEYS).count().filter("count > 1")
        duplicate_keys_df = materialize(
            duplicate_keys_df.withColumn("child", F.monotonically_increasing_id())
        )
        candidates_df, unique_df = _split_by_bloom_filter(keyed_df, duplicate_keys_df)

        def join_duplicate_keys(how: str) -> DataFrame:
            skew_options = {
                "skewed_like": duplicate_keys_df,
                "weight": "count",
                "scatter_by": ["row.doc_id"],
            }
            # Build a shuffle hash join on the narrow side, since a sort-merge join would sort the texts.
            return lookup_join(
                candidates_df,
                duplicate_keys_df.hint("shuffle_hash"),
                _BRANCH_KEYS,
                how,
                **skew_options,
            )

        matched_df = join_duplicate_keys("inner").selectExpr(
            "row", "parent AS length", "child AS parent"
        )
        resolved_df = materialize(
            _resolve_duplicate_groups(matched_df, opening_bytes, checkpoint)
        )
    # Most documents are known to be unique after the first level, and those are not materialized.
    return resolved_df.union(
        unique_df.union(join_duplicate_keys("anti")).selectExpr(
            "row", "row.doc_id", "bigint(1)", "true"
        )
    )


def mark_exact_duplicates(docs: DataFrame, opening_bytes: int = 48) -> DataFrame:
    """Add ``group_size`` (number of rows with the same text), ``keep_id`` (their largest doc_id) and a ``kept`` flag.

    Texts are compared byte by byte, and null equals empty. Exactly one row per group is kept, even if several
    tie for the largest id. Null ids sort lowest.
    """
    result_columns = {name: F.col(name) for name in ("keep_id", "group_size", "kept")}
    return unpack_row(_find_duplicates(docs, opening_bytes), **result_columns)


def drop_exact_duplicates(docs: DataFrame, opening_bytes: int = 48) -> DataFrame:
    """Deduplicate ``docs`` by text, returning the rows that ``mark_exact_duplicates`` flags as kept, unchanged."""
    return unpack_row(_find_duplicates(docs, opening_bytes).filter("kept"))
