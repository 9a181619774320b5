"""Booking analytics that do not use weather data: validation, stay bands, occupancy, history and geography."""

from pyspark.sql import DataFrame, SparkSession

from staypipe.jobs.bookings import write_validated, validated_table
from staypipe.operators import bookings, geography, history, idle
from staypipe.plans.hotels import get_cleaned_hotels, get_hotel_directory
from staypipe.scratch import create_scratch_folder
from staypipe.sources.dataset import Dataset


def booking_idle_validation(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Return bookings with the idle days since the hotel's previous check-in and the resulting validity flag.

    Valid and invalid bookings are written to separate partitions of the table at ``destination``.
    """
    source_bookings = Dataset(spark, data_dir).bookings
    table = validated_table(
        spark,
        destination or create_scratch_folder(spark, "validated"),
        source_bookings.schema,
    )
    write_validated(source_bookings, table)
    return table.read()


def valid_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings that check in 2 to 30 days after the hotel's previous check-in."""
    return idle.valid_bookings(Dataset(spark, data_dir).bookings)


def invalid_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct bookings that fail idle-day validation."""
    _, invalid_df = idle.split_validated(
        idle.validate_bookings(Dataset(spark, data_dir).bookings)
    )
    return invalid_df


def booking_hotel_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each valid booking to all cleaned records for its hotel, leaving nulls for unknown hotels."""
    data = Dataset(spark, data_dir)
    valid_df = idle.valid_bookings(data.bookings).withColumnRenamed("id", "booking_id")
    return geography.join_hotels(valid_df, get_cleaned_hotels(data))


def _count_bookings_by(place: str, data: Dataset) -> DataFrame:
    return geography.count_by_location(
        idle.count_valid_bookings(data.bookings), get_cleaned_hotels(data), place
    )


def bookings_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid bookings by hotel country. Each booking counts once per matching hotel record."""
    return _count_bookings_by("country", Dataset(spark, data_dir))


def bookings_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid bookings per city name, a booking counting once for each record of its hotel."""
    return _count_bookings_by("city", Dataset(spark, data_dir))


def booking_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up valid bookings by country and city, with subtotals and a grand total. Each booking counts once."""
    data = Dataset(spark, data_dir)
    valid_df = idle.valid_bookings(data.bookings, ["hotel_id", "srch_children_cnt"])
    return geography.rollup_by_city(valid_df, get_hotel_directory(data))


def top_hotels_per_country(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the most booked hotels per country and check-in month, with their month-over-month change."""
    data = Dataset(spark, data_dir)
    return geography.top_hotels(data.bookings, get_hotel_directory(data), places)


def booking_stay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each booking with its stay duration, stay band and whether it includes children."""
    return bookings.label_stays(Dataset(spark, data_dir).bookings).select(
        "booking_id",
        "hotel_id",
        "stay_duration",
        "customer_preference",
        "preference_as_written",
        "with_children",
    )


def family_stay_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stay band distribution per country for bookings with and without children."""
    return geography.stay_mix(
        booking_stay_bands(spark, data_dir),
        get_hotel_directory(Dataset(spark, data_dir)),
    )


def hotel_preference_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotel's booking count per stay band and its most frequent band."""
    return bookings.preference_profile(Dataset(spark, data_dir).bookings)


def hotel_idle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the gaps between check-in dates to show which hotels are idle and for how long."""
    return idle.summarize_idle_days(Dataset(spark, data_dir).bookings)


def hotel_nightly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active stays per hotel and night, using the latest version of each booking."""
    return bookings.nightly_occupancy(Dataset(spark, data_dir).bookings)


def hotel_vacancy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when each hotel had no guests, accounting for overlapping stays."""
    return bookings.vacancy_spells(Dataset(spark, data_dir).bookings)


def booking_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history with validity intervals from the source bookings and later changes."""
    data = Dataset(spark, data_dir)
    return history.version_history(
        data.bookings.unionByName(data.booking_changes.drop("arrived_at"))
    )


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time running totals of booked nights by day for each hotel and stay month."""
    return history.booking_pace(booking_version_history(spark, data_dir))


def booking_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source bookings that fail each data quality rule required by downstream jobs."""
    data = Dataset(spark, data_dir)
    return bookings.quality_report(data.bookings, data.hotels)
