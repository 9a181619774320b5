"""Access to the warehouse's input tables, stored as ``NAME.parquet`` in a folder or in a lakehouse."""

from dataclasses import KW_ONLY, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staypipe import schemas
from staypipe.filesystem import FileSystem
from staypipe.sources.files import Files, read_hotel_csv, read_records
from staypipe.sources.lakehouse import Lakehouse

# Source names that identify the two watermarks in the control table.
BOOKING_SOURCE = "bookings"
WEATHER_SOURCE = "weather"


@dataclass(frozen=True)
class Dataset:
    """Lazily loads the tables in ``folder``. A table may be a single file or a folder of files.

    Bookings and the weather archive come from external systems and are read with their embedded schemas.
    The other tables use the schemas in ``staypipe.schemas``. Bookings, hotels and weather can each be given a
    ``Files`` to read them from another location in their source format.

    If ``folder`` is a lakehouse root, its warehouse, watermarks and readings are used as the bookings,
    control table and weather, so that reports can run on the loaded data.
    """

    spark: SparkSession
    folder: str
    _: KW_ONLY
    booking_files: Files | None = None
    hotel_files: Files | None = None
    weather_files: Files | None = None

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        return FileSystem(self.spark, self.folder).exists(self.path(table))

    def _declared(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    @cached_property
    def lakehouse(self) -> Lakehouse | None:
        """The lakehouse at ``folder`` if it contains published tables and no input tables, otherwise None."""
        fs = FileSystem(self.spark, self.folder)
        has_inputs = any(fs.glob_descending(self.folder, "*.parquet"))
        is_lakehouse_root = not has_inputs and any(
            fs.glob_descending(self.folder, "*/_published")
        )
        return Lakehouse(self.spark, self.folder) if is_lakehouse_root else None

    @cached_property
    def bookings(self) -> DataFrame:
        """Bookings from the input files, which also serve as the contents of the source table."""
        if self.booking_files:
            return read_records(self.spark, *self.booking_files)
        return (
            self.booking_warehouse
            if self.lakehouse
            else read_records(self.spark, self.path("bookings"))
        )

    @cached_property
    def booking_warehouse(self) -> DataFrame:
        """The merge target, containing the bookings from previous loads."""
        if self.lakehouse:
            return self.lakehouse.warehouse.read()
        return self._declared("booking_warehouse", schemas.BOOKINGS)

    @cached_property
    def booking_changes(self) -> DataFrame:
        """New and updated bookings. Rows with the same ``arrived_at`` form one batch."""
        return self._declared("booking_changes", schemas.BOOKING_CHANGES)

    @cached_property
    def load_control(self) -> DataFrame:
        """The stored watermark of each source."""
        return (
            self.lakehouse.control.read()
            if self.lakehouse
            else self._declared("load_control", schemas.LOAD_CONTROL)
        )

    @cached_property
    def hotels(self) -> DataFrame:
        """Raw hotel records, with coordinates as strings."""
        path, file_format = self.hotel_files or Files(self.path("hotels"))
        if file_format == "csv":
            return read_hotel_csv(self.spark, path, multi_line=True)
        return read_records(self.spark, path, file_format, schemas.HOTELS)

    @cached_property
    def hotel_lines(self) -> DataFrame:
        """Raw text of subsequent hotel CSV deliveries, one row per line."""
        return self._declared("hotel_lines", schemas.HOTEL_LINES)

    @cached_property
    def gazetteer(self) -> DataFrame:
        """Lookup table of known places and their coordinates."""
        return self._declared("gazetteer", schemas.GAZETTEER)

    @cached_property
    def weather(self) -> DataFrame:
        """The archive of daily readings."""
        if self.weather_files:
            return read_records(self.spark, *self.weather_files, schemas.WEATHER)
        if self.lakehouse:
            return self.lakehouse.readings.read().select(*schemas.WEATHER.names)
        return read_records(self.spark, self.path("weather"))

    @cached_property
    def weather_messages(self) -> DataFrame:
        """The messages retained in the weather topic."""
        return self._declared("weather_messages", schemas.MESSAGES)
