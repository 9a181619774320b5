"""The lakehouse: the tables that the load jobs maintain under a single root path."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staypipe import schemas
from staypipe.sources.control import ControlTable
from staypipe.sources.geocoder import ANSWERS
from staypipe.sources.table import KeyedTable, Quarantine, Table
from staypipe.sources.topic import FolderTopic

# Number of hash buckets, small enough to broadcast one row per bucket regardless of booking volume.
# Stored tables depend on this value.
_STAY_GROUPS = 2**20


def stay_group() -> Column:
    """Return the hash bucket of a valid booking and its stay rows.

    A hotel has at most one valid booking per check-in date.
    """
    return F.pmod(F.xxhash64("hotel_id", "srch_ci"), F.lit(_STAY_GROUPS))


@dataclass(frozen=True)
class Lakehouse:
    """Provides the tables under ``root``. Construction performs no I/O, and a table is empty until first written."""

    spark: SparkSession
    root: str

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        """Return a plain ``Table`` under ``root``, such as ``bookings_by_country`` or ``top_preference``."""
        return Table(self.spark, f"{self.root}/{name}", schema)

    @cached_property
    def warehouse(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.root}/booking_warehouse",
            schemas.BOOKINGS,
            keys=schemas.BOOKING_KEY,
        )

    @cached_property
    def control(self) -> ControlTable:
        return ControlTable(self.spark, f"{self.root}/load_control")

    @cached_property
    def keyless_bookings(self) -> Quarantine:
        return Quarantine(
            self.spark,
            f"{self.root}/keyless_bookings",
            schemas.BOOKINGS,
            compact_after=24,
        )

    @cached_property
    def hotels(self) -> Table:
        return self.table("hotels", schemas.HOTEL_TABLE)

    @cached_property
    def unresolved_hotels(self) -> Table:
        return self.table("unresolved_hotels")

    @cached_property
    def rejected_lines(self) -> Table:
        return self.table("rejected_lines", schemas.REJECTED_LINES)

    @cached_property
    def geocoder_answers(self) -> Table:
        return self.table("geocoder_answers", ANSWERS)

    @cached_property
    def topic(self) -> FolderTopic:
        return FolderTopic(self.spark, f"{self.root}/weather_topic")

    @cached_property
    def readings(self) -> Table:
        return self.table("weather_readings", schemas.READINGS)

    @cached_property
    def malformed_messages(self) -> Table:
        return self.table("malformed_messages", schemas.MESSAGES)

    @cached_property
    def matches(self) -> Table:
        """Hotel records joined to the weather readings in their area."""
        return self.table("matches", schemas.MATCHES)

    @cached_property
    def paired_bookings(self) -> Table:
        """The valid bookings from which ``stays`` is derived."""
        return self.table("paired_bookings", schemas.PAIRED_BOOKINGS)

    @cached_property
    def stay_groups(self) -> Table:
        """The ``paired_since`` range that identifies the current stay rows of each ``stay_group``."""
        return self.table("stay_groups", schemas.STAY_GROUPS)

    @cached_property
    def stays(self) -> Table:
        """Valid bookings joined to their hotel's warm-weather matches.

        Rows outside the ranges in ``stay_groups`` are filtered out on read.
        """

        def filter_current_stays(df: DataFrame) -> DataFrame:
            in_range = F.expr("paired_since BETWEEN first_paired AND last_paired")
            groups_df = F.broadcast(self.stay_groups.read())
            return df.join(
                groups_df, (stay_group() == F.col("stay_group")) & in_range, "semi"
            )

        return Table(
            self.spark,
            f"{self.root}/stays",
            schemas.STAYS,
            combine=filter_current_stays,
        )

    def start_from(self, warehouse_df: DataFrame, control_df: DataFrame) -> None:
        """Initialize the warehouse and control tables from existing data, skipping any table already written."""
        for table, df in ((self.warehouse, warehouse_df), (self.control, control_df)):
            if not table.version():
                table.replace(df)

    def register_views(self) -> None:
        """Register the current table snapshots as temporary views."""
        views = {
            "warehouse": self.warehouse,
            "watermarks": self.control,
            "clean_hotels": self.hotels,
            "readings": self.readings,
            "matches": self.matches,
            "stays": self.stays,
            "keyless_bookings": self.keyless_bookings,
            "rejected_lines": self.rejected_lines,
            "malformed_messages": self.malformed_messages,
        }
        for name, table in views.items():
            table.read().createOrReplaceTempView(name)
