"""The control table, which stores each source's watermark: the start time of its next incremental load."""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staypipe.functions.dates import to_naive_utc
from staypipe.schemas import LOAD_CONTROL
from staypipe.scratch import small_frame
from staypipe.sources.table import Table

# The watermark of a source that has never been loaded.
INITIAL_WATERMARK = datetime(1900, 1, 1)


class UnregisteredSource(LookupError):
    """Raised when the control table has no row for a source."""

    def __init__(self, source: str):
        super().__init__(
            f"source {source!r} is not in the control table; register it before loading it"
        )


def read_watermark(control_df: DataFrame, source: str) -> datetime:
    """Return the ``start_time`` of ``source``. The source name must match exactly."""
    row = control_df.filter(F.col("tablename") == source).select("start_time").first()
    if row is None:
        raise UnregisteredSource(source)
    return row.start_time


@dataclass(frozen=True, eq=False)
class ControlTable(Table):
    """A watermark table with one row per source. Each update atomically overwrites the whole table."""

    schema: StructType = LOAD_CONTROL
    # Published versions are immutable, so each is read at most once and cached.
    _by_version: dict[int, dict[str, datetime]] = field(
        default_factory=dict, init=False, repr=False
    )

    def watermark(self, source: str) -> datetime:
        """Return the ``start_time`` of ``source``. The source name must match exactly."""
        watermarks = self._watermarks()
        if source not in watermarks:
            raise UnregisteredSource(source)
        return watermarks[source]

    def register(self, *sources: str) -> None:
        """Register new sources with ``INITIAL_WATERMARK``, leaving existing sources unchanged."""
        watermarks = self._watermarks()
        if not watermarks.keys() >= set(sources):
            self._save(dict.fromkeys(sources, INITIAL_WATERMARK) | watermarks)

    def advance(
        self, source: str, watermark: datetime, label: str | None = None
    ) -> None:
        """Set a source's watermark. Call this only after the rows it covers have been written."""
        watermarks = self._watermarks()
        if source not in watermarks:
            raise UnregisteredSource(source)
        if label is None or not self.has(label):
            self._save(watermarks | {source: to_naive_utc(watermark)}, label)

    def _watermarks(self) -> dict[str, datetime]:
        version = self.version()
        if version not in self._by_version:
            self._by_version[version] = {
                row.tablename: row.start_time for row in self.read().collect()
            }
        return self._by_version[version]

    def _save(self, watermarks: dict[str, datetime], label: str | None = None) -> None:
        self.replace(
            small_frame(self.spark, sorted(watermarks.items()), LOAD_CONTROL).coalesce(
                1
            ),
            label,
        )
        self._by_version[self.version()] = watermarks
