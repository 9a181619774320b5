"""Incremental per-key summaries in Spark's state store, so batch cost scales with new data rather than history."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

from staypipe.filesystem import FileSystem
from staypipe.session import shuffle_partitions
from staypipe.shipping import ship_package

# Reduces one key's sorted entries to a smaller, equivalent list of distinct entries. It must be associative, because
# it is reapplied to its own output combined with further entries, in any grouping.
Summarise = Callable[[list[tuple]], list[tuple]]

# Each group is loaded fully into memory, so it must stay a small fraction of its task's state.
_GROUPS_PER_TASK = 64


def key_group(spark: SparkSession, folder: str, key: str) -> Column:
    """Return a hash bucket of ``key``, for use as the state key when keys are too small to justify a Python call each.

    The number of groups is derived from the shuffle partition count on the first run. It is recorded in the job's
    checkpoint under ``folder``, because changing it would map keys to groups that do not hold their state.
    """
    fs = FileSystem(spark, folder)
    marker_dir = f"{folder}/checkpoint/key_groups"
    num_groups = next(fs.glob_descending(marker_dir, "*"), None)
    if num_groups is None:
        num_groups = shuffle_partitions(spark) * _GROUPS_PER_TASK
        fs.touch(f"{marker_dir}/{num_groups}")
    return F.pmod(F.xxhash64(key), F.lit(int(num_groups)))


def _to_tuples(pdf: pd.DataFrame) -> list[tuple]:
    return list(zip(*(column.tolist() for _, column in pdf.items())))


def _pre_aggregate(
    summarise: Summarise, width: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        by_key = groupby(sorted(_to_tuples(batch)), lambda row: row[:width])
        aggregated = [
            key + entry
            for key, rows in by_key
            for entry in summarise([row[width:] for row in rows])
        ]
        yield pd.DataFrame(aggregated, columns=batch.columns)


def _update_state(
    summarise: Summarise,
    columns: list[str],
    key: tuple,
    batches: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    previous = current = (
        [tuple(entry) for entry in state.get[0]] if state.exists else []
    )
    for batch in batches:
        current = summarise(
            sorted(current + [row[len(key) :] for row in _to_tuples(batch)])
        )
    added = set(current).difference(previous)
    removed = set(previous).difference(current)
    if added or removed:
        state.update((current,))
        changes = [
            (*key, *entry, step)
            for step, entries in ((1, added), (-1, removed))
            for entry in entries
        ]
        # Use object dtype; otherwise the null rows Spark pads a batch with could coerce large integers to floats.
        yield pd.DataFrame(changes, columns=columns, dtype=object)


def summary_changes(
    df: DataFrame, keys: Sequence[str], summarise: Summarise
) -> DataFrame:
    """Return a changelog of the entries each micro-batch adds to (``step`` 1) or removes from (-1) a key's summary.

    An entry is a row without its ``keys``, which must be the leading columns. Values must be non-null numbers or
    strings. Tasks pre-aggregate before the shuffle, reducing a hot key to a few entries. Requires update output mode.
    """
    ship_package(df.sparkSession)
    state_schema = StructType().add("entries", ArrayType(df.drop(*keys).schema))
    output_schema = StructType(list(df.schema)).add("step", "integer")
    pre_aggregated = df.mapInPandas(
        partial(_pre_aggregate, summarise, len(keys)), df.schema
    )

    def update(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        return _update_state(summarise, output_schema.names, key, batches, state)

    return pre_aggregated.groupBy(*keys).applyInPandasWithState(
        update, output_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )
