"""Hotel queries: cleaning, loading and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staypipe.jobs.hotels import (
    extend_gazetteer,
    load_deliveries,
    load_hotels,
    quarantine_rejected,
)
from staypipe.operators import hotel_groups, hotels
from staypipe.schemas import HOTEL_TABLE, REJECTED_LINES
from staypipe.scratch import materialize, create_scratch_folder
from staypipe.sources.dataset import Dataset
from staypipe.sources.files import read_hotel_csv
from staypipe.sources.geocoder import ANSWERS, Geocoder
from staypipe.sources.table import Table


def get_cleaned_hotels(data: Dataset) -> DataFrame:
    """Return the dataset's cleaned hotel records."""
    if data.lakehouse:
        return data.lakehouse.hotels.read().drop("file_name")
    return hotels.clean_hotels(data.hotels, data.gazetteer)


def get_hotel_directory(data: Dataset) -> DataFrame:
    """Return one cleaned row per hotel ID in the dataset."""
    if data.lakehouse:
        return hotels.build_directory(get_cleaned_hotels(data)).drop("listings")
    return hotels.build_directory_from_raw(data.hotels, data.gazetteer)


def materialize_directory(data: Dataset) -> DataFrame:
    """Materialize the hotel directory, without name and address, for queries that reuse it."""
    return materialize(get_hotel_directory(data).drop("name", "address"))


def load_hotel_table(data: Dataset, csv_files: str | None = None) -> Table:
    """Create a hotel table and load it from ``csv_files`` if given, otherwise from the dataset."""
    raw_df = data.hotels if csv_files is None else read_hotel_csv(data.spark, csv_files)
    scratch_dir = create_scratch_folder(data.spark, "hotels")
    table = Table(data.spark, f"{scratch_dir}/hotels", HOTEL_TABLE)
    load_hotels(
        raw_df, data.gazetteer, table, Table(data.spark, f"{scratch_dir}/unresolved")
    )
    return table


def hotel_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw records that have both coordinates."""
    valid_df, _ = hotels.split_by_coordinates(Dataset(spark, data_dir).hotels)
    return valid_df


def hotel_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records with a missing coordinate, including duplicates."""
    _, invalid_df = hotels.split_by_coordinates(Dataset(spark, data_dir).hotels)
    return invalid_df


def hotel_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up both coordinates in the gazetteer for records that are missing either one."""
    return hotels.repair_coordinates(
        hotel_invalid(spark, data_dir), Dataset(spark, data_dir).gazetteer
    )


def hotel_remote_geocode(
    spark: SparkSession, data_dir: str, geocoder: Geocoder | None = None
) -> DataFrame:
    """Geocode records with a missing coordinate using the first address match, and add a ``found`` flag.

    ``geocoder`` is an external service, called only for addresses missing from the gazetteer. If it is
    omitted, only the gazetteer is used and no data leaves the cluster.
    """
    data = Dataset(spark, data_dir)
    gazetteer = data.gazetteer
    if geocoder is not None:
        geocode_cache = Table(spark, create_scratch_folder(spark, "geocoded"), ANSWERS)
        gazetteer = extend_gazetteer(data.hotels, gazetteer, geocode_cache, geocoder)
    repaired_df = hotels.repair_coordinates(hotel_invalid(spark, data_dir), gazetteer)
    return repaired_df.withColumn("found", F.col("latitude").isNotNull())


def hotel_clean_load(
    spark: SparkSession, data_dir: str, csv_files: str | None = None
) -> DataFrame:
    """Clean, repair and geohash the raw records, append them to a new hotel table and return its contents."""
    return (
        load_hotel_table(Dataset(spark, data_dir), csv_files).read().drop("file_name")
    )


def hotel_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status and fields of every incoming CSV record, and quarantine rejected lines."""
    parsed_df = materialize(hotels.parse_lines(Dataset(spark, data_dir).hotel_lines))
    quarantine_rejected(
        parsed_df,
        Table(spark, create_scratch_folder(spark, "rejected-lines"), REJECTED_LINES),
    )
    return parsed_df.drop("line_text")


def hotel_delivery_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotel table after an initial load and two runs of the idempotent incremental CSV load."""
    data = Dataset(spark, data_dir)
    table = load_hotel_table(data)
    quarantine = Table(
        spark, create_scratch_folder(spark, "rejected-lines"), REJECTED_LINES
    )
    load_deliveries(data.hotel_lines, data.gazetteer, table, quarantine)
    load_deliveries(data.hotel_lines, data.gazetteer, table, quarantine)
    return table.read()


def hotel_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per hotel ID, with a geohash only where the coordinates are valid."""
    return hotels.build_directory(get_cleaned_hotels(Dataset(spark, data_dir)))


def hotel_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses that coordinate repair cannot resolve, with the affected booking count for each."""
    data = Dataset(spark, data_dir)
    return hotels.summarize_unresolved_addresses(
        data.hotels, data.gazetteer, data.bookings
    )


def hotel_coordinate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose coordinates are present but unparseable, swapped, out of range or far from the address."""
    data = Dataset(spark, data_dir)
    return hotels.check_coordinates(data.hotels, data.gazetteer)


def hotel_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hotel IDs that refer to the same property by transitively matching names and addresses."""
    return hotel_groups.find_duplicate_groups(Dataset(spark, data_dir).hotels)


def hotel_districts(
    spark: SparkSession, data_dir: str, within_km: float = 1.0
) -> DataFrame:
    """Cluster hotels into districts by distance, since city names are unreliable, and count their bookings."""
    data = Dataset(spark, data_dir)
    return hotel_groups.cluster_into_districts(
        materialize_directory(data), data.bookings, within_km
    )
