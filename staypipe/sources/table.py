"""Versioned Parquet tables with atomic commits, on a plain file system or object store.

Each write goes to a new version folder and is committed by creating an empty marker file in ``_published``.
Readers therefore never see a partial write, and a job can read the table it is overwriting. A ``label`` is an
idempotency key: repeating a labelled write returns the rows stored by the first one. Markers are grouped into
folders of a thousand and indexed by label, so no write has to list the table's full history.

A table supports one writer at a time. This module never deletes data. Versions before the last overwrite and
uncommitted folders are no longer read and can be left to the storage retention policy.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import KW_ONLY, dataclass
from functools import cached_property
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staypipe.filesystem import FileSystem
from staypipe.operators.upsert import latest_delivery, get_unmatched_target_rows, upsert
from staypipe.scratch import small_frame, write_parquet

VERSION = "table_version"
_REPLACE, _ADD = "replace", "add"
_MARKERS_PER_FOLDER = 1000


def _hash_label(label: str | None) -> str:
    return (
        "unlabelled"
        if label is None
        else hashlib.sha256(label.encode()).hexdigest()[:20]
    )


def _parse_marker_version(marker: str) -> int:
    return int(marker.partition("-")[0])


@dataclass(frozen=True, eq=False)
class Table:
    """A versioned table that supports overwrites and appends.

    Args:
        schema: The schema that rows are cast to on write. Defaults to the files' embedded schema.
        seed: The initial data, used until the first overwrite. It is read in place and never modified.
        partition_by: Partition columns. They come last in the schema.
        combine: Merges appended rows on read, for example by summing partial counts.
        compact_after: The table is compacted once the appends since the last overwrite exceed this number.
        audit: Called with the written rows before each commit. It may raise to abort the commit.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    _: KW_ONLY
    seed: DataFrame | None = None
    partition_by: Sequence[str] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None
    compact_after: int | None = None
    audit: Callable[[DataFrame], None] | None = None

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the returned DataFrame."""
        base_version, append_versions = self._content()
        base_df = self.seed if base_version is None else self._scan(base_version)
        if not append_versions:
            return self._empty() if base_df is None else base_df
        merged_df = self._merge(base_df, append_versions)
        return self.combine(merged_df) if self.combine else merged_df

    def count(self) -> int:
        return self.read().count()

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        return self._store(rows, _REPLACE, label)

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append ``rows`` and return the written rows."""
        written_df = self._store(rows, _ADD, label)
        if (
            self.compact_after is not None
            and len(self._content()[1]) > self.compact_after
        ):
            self.compact()
        return written_df

    def compact(self) -> None:
        """Rewrite the table as one folder of plain Parquet files, which any tool can read."""
        self.replace(self.read())

    def added(self, after: int, up_to: int) -> DataFrame:
        """Return the rows appended between versions ``after`` (exclusive) and ``up_to`` (inclusive)."""
        newer_commits = takewhile(lambda commit: commit[0] > after, self._published())
        versions = [
            version
            for version, mode in newer_commits
            if mode == _ADD and version <= up_to
        ]
        return self._scan(*versions) if versions else self._empty()

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self._version_of(label) is not None

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return next((version for version, _ in self._published()), 0)

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    @cached_property
    def _struct(self) -> StructType | None:
        if isinstance(self.schema, str):
            return StructType.fromDDL(self.schema)
        return (
            self.seed.schema
            if self.schema is None and self.seed is not None
            else self.schema
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{VERSION}={version:010d}"

    def _marker(self, name: str) -> str:
        return f"{self.path}/_published/{_parse_marker_version(name) // _MARKERS_PER_FOLDER:07d}/{name}"

    def _published(self) -> Iterator[tuple[int, str]]:
        """Yield the version and write mode of each commit, newest first."""
        for folder in self._files.glob_descending(f"{self.path}/_published", "*"):
            for name in self._files.glob_descending(
                f"{self.path}/_published/{folder}", "*"
            ):
                yield _parse_marker_version(name), name.split("-")[1]

    def _version_of(self, label: str) -> int | None:
        attempts = self._files.glob_descending(
            f"{self.path}/_labels/{_hash_label(label)}", "*"
        )
        return next(
            (
                _parse_marker_version(name)
                for name in attempts
                if self._files.exists(self._marker(name))
            ),
            None,
        )

    def _content(self) -> tuple[int | None, list[int]]:
        """Return the versions in the current snapshot: the last overwrite, if any, and the appends since."""
        append_versions: list[int] = []
        for version, mode in self._published():
            if mode == _REPLACE:
                return version, append_versions
            append_versions.append(version)
        return None, append_versions

    def _empty(self) -> DataFrame:
        if self._struct is None:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return small_frame(self.spark, [], self._struct)

    def _scan_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read multiple versions in a single scan, including the version column."""
        reader = self.spark.read.option("basePath", self.path)
        if self._struct is not None:
            reader = reader.schema(StructType(list(self._struct)).add(VERSION, "long"))
        return reader.parquet(*map(self._folder, versions))

    def _scan(self, *versions: int) -> DataFrame:
        return self._scan_versions(versions).drop(VERSION)

    def _merge(
        self, base_df: DataFrame | None, append_versions: Sequence[int]
    ) -> DataFrame:
        appended_df = self._scan(*append_versions)
        return appended_df if base_df is None else base_df.unionByName(appended_df)

    def _write(self, rows: DataFrame, folder: str) -> None:
        write_parquet(rows, folder, self.partition_by)

    def _store(self, rows: DataFrame, mode: str, label: str | None) -> DataFrame:
        if label is not None and (existing_version := self._version_of(label)):
            return self._scan(existing_version)
        if self._struct is not None:
            rows = rows.selectExpr(
                *(
                    f"CAST(`{f.name}` AS {f.dataType.simpleString()})"
                    for f in self._struct
                )
            )
        # Skip version folders left behind by aborted writes.
        version = next(
            number
            for number in count(self.version() + 1)
            if not self._files.exists(self._folder(number))
        )
        self._write(rows, self._folder(version))
        written_df = self.spark.read.schema(rows.schema).parquet(self._folder(version))
        if self.audit:
            self.audit(written_df)
        marker_name = f"{version:010d}-{mode}-{_hash_label(label)}"
        if label is not None:
            self._files.touch(f"{self.path}/_labels/{_hash_label(label)}/{marker_name}")
        self._files.touch(self._marker(marker_name))
        return written_df


class Quarantine(Table):
    """A table of rejected rows that have no key to deduplicate on."""

    def admit(self, rows: DataFrame) -> None:
        """Append the rows not already stored, using a null-safe multiset difference.

        Each row keeps its highest count from any single batch, so replays neither duplicate nor drop rows.
        """
        self.append(
            rows.exceptAll(self.read().select(*rows.columns))
            if self.version()
            else rows
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class KeyedTable(Table):
    """A table in which appended rows replace all earlier rows with the same ``keys``.

    Upserts are merge-on-read by default: only the changes are stored, so a small batch does not rewrite a large
    table. With ``rewrite``, every upsert stores the merged table instead (copy-on-write). Set ``few_keys`` when
    key cardinality is bounded, as with dates, so that reads can avoid shuffling rows by key.
    """

    keys: Sequence[str]
    rewrite: bool = False
    few_keys: bool = False
    compact_after: int | None = 24

    def upsert(self, changes_df: DataFrame, label: str | None = None) -> None:
        """Upsert ``changes_df`` by key. With ``rewrite``, the changes are read twice."""
        if self.rewrite:
            self.replace(upsert(self.read(), changes_df, self.keys), label)
        else:
            self.append(changes_df, label)

    def _merge(
        self, base_df: DataFrame | None, append_versions: Sequence[int]
    ) -> DataFrame:
        df = self._scan_versions(append_versions)
        kwargs = {"keys": self.keys, "few_keys": self.few_keys}
        latest_df = (
            df
            if len(append_versions) == 1
            else latest_delivery(df, delivery=VERSION, **kwargs)
        )
        delta_df = latest_df.drop(VERSION)
        return (
            delta_df
            if base_df is None
            else get_unmatched_target_rows(base_df, df, **kwargs).unionByName(delta_df)
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class DailyTable(Table):
    """A table partitioned by year, month and day, in which appended partitions overwrite existing ones.

    Reads use partition pruning to skip overwritten and filtered-out days.
    """

    partition_by: Sequence[str] = ("year", "month", "day")

    def replace_days(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Atomically overwrite the day partitions present in ``rows``, leaving the others unchanged."""
        return self.append(rows, label)

    def _write(self, rows: DataFrame, folder: str) -> None:
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        super()._write(rows.hint("rebalance", *self.partition_by), folder)

    def _merge(
        self, base_df: DataFrame | None, append_versions: Sequence[int]
    ) -> DataFrame:
        if base_df is None and len(append_versions) == 1:
            return self._scan(*append_versions)
        latest_by_day = {
            name: version
            for version in sorted(append_versions)
            for name in self._files.glob_descending(
                self._folder(version), "year=*/month=*/day=*"
            )
        }
        day_path = F.format_string("year=%d/month=%d/day=%d", *self.partition_by)
        is_latest = F.concat_ws("/", VERSION, day_path).isin(
            [f"{v}/{name}" for name, v in latest_by_day.items()]
        )
        delta_df = self._scan_versions(append_versions).filter(is_latest).drop(VERSION)
        return (
            delta_df
            if base_df is None
            else base_df.filter(~day_path.isin(list(latest_by_day))).unionByName(
                delta_df
            )
        )
