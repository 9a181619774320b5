"""Queries that join hotels and bookings to nearby weather readings."""

from pyspark.sql import DataFrame, SparkSession

from staypipe.operators import hotel_weather, matching
from staypipe.operators.bookings import label_stays
from staypipe.operators.hotel_groups import nearest_weather_points
from staypipe.operators.idle import valid_bookings
from staypipe.operators.weather import is_warm, with_geohash
from staypipe.plans.hotels import (
    get_cleaned_hotels,
    load_hotel_table,
    materialize_directory,
)
from staypipe.scratch import materialize
from staypipe.sources.dataset import Dataset


def _get_valid_stays(data: Dataset) -> DataFrame:
    return label_stays(
        valid_bookings(
            data.bookings, ["id", "hotel_id", "srch_ci", "srch_co", "srch_children_cnt"]
        )
    )


def _get_warm_readings(data: Dataset) -> DataFrame:
    return with_geohash(data.weather.filter(is_warm())).select(
        "geohash_weather", "wthr_date", "avg_tmpr_c"
    )


def _materialize_directory_and_weather(data: Dataset) -> tuple[DataFrame, DataFrame]:
    """Materialize both DataFrames so that Spark has accurate size statistics and can avoid shuffling the bookings."""
    directory_df = materialize_directory(data)
    return directory_df, materialize(
        hotel_weather.local_weather(directory_df, data.weather)
    )


def hotel_weather_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored hotel record to every reading in its geohash area and add the match precision.

    Hotels and readings without coordinates default to (0, 0), so they match each other.
    """
    data = Dataset(spark, data_dir)
    table = data.lakehouse.hotels if data.lakehouse else load_hotel_table(data)
    hotels_df = table.read().selectExpr("id AS hotel_id", "name", "geohash")
    readings_df = with_geohash(data.weather).select(
        "geohash_weather", "lat", "lng", "wthr_date", "avg_tmpr_c"
    )
    return matching.match_archive(hotels_df, readings_df)


def warm_stay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid bookings to all above-zero readings near their hotels, with stay duration, band and children flag.

    The join ignores reading dates. For the weather during the stay itself, see ``stay_weather``.
    """
    data = Dataset(spark, data_dir)
    booking_columns = ["booking_id", "hotel_id", "idle_days"]
    stay_columns = ["stay_duration", "customer_preference", "with_children"]
    stays_df = _get_valid_stays(data).select(*booking_columns, *stay_columns)
    matched_df = matching.match_booking_weather(
        stays_df, get_cleaned_hotels(data), _get_warm_readings(data)
    )
    return matched_df.select(
        *booking_columns, "wthr_date", "avg_tmpr_c", "precision", *stay_columns
    )


def preference_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``warm_stay_report`` rows per hotel and stay band, under both the intended and legacy banding schemes."""
    data = Dataset(spark, data_dir)
    reading_counts_df = matching.readings_per_hotel(
        get_cleaned_hotels(data), _get_warm_readings(data)
    )
    return matching.preference_counts(_get_valid_stays(data), reading_counts_df)


def top_hotel_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotel and stay band with the most ``warm_stay_report`` rows for each banding scheme."""
    return matching.top_preference(preference_counts(spark, data_dir))


def hotel_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weather coverage per hotel at each match precision, including hotels with no readings."""
    data = Dataset(spark, data_dir)
    return hotel_weather.weather_coverage(materialize_directory(data), data.weather)


def hotel_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one temperature per hotel and day, using the highest match precision with a reading that day."""
    return hotel_weather.hotel_days(
        *_materialize_directory_and_weather(Dataset(spark, data_dir))
    )


def hotel_nearest_weather_point(
    spark: SparkSession, data_dir: str, within_km: float = 100.0
) -> DataFrame:
    """Find each hotel's nearest weather point by distance. A geohash join can miss it at cell boundaries."""
    data = Dataset(spark, data_dir)
    return nearest_weather_points(materialize_directory(data), data.weather, within_km)


def stay_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature during each stay and its trend from the first night to the last."""
    data = Dataset(spark, data_dir)
    return hotel_weather.weather_during_stays(
        data.bookings, *_materialize_directory_and_weather(data)
    )


def checkin_latest_weather(
    spark: SparkSession, data_dir: str, max_age_days: int = 7
) -> DataFrame:
    """Join each booking to its hotel's latest temperature as of check-in."""
    data = Dataset(spark, data_dir)
    return hotel_weather.weather_at_check_in(
        data.bookings, *_materialize_directory_and_weather(data), max_age_days
    )


def city_demand_by_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute check-ins per hotel-day, grouped by city and five-degree band of daily temperature."""
    data = Dataset(spark, data_dir)
    return hotel_weather.demand_by_temperature(
        data.bookings, *_materialize_directory_and_weather(data)
    )
