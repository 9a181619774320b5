"""Hotel matching and clustering: duplicate listings, districts and nearest weather points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staypipe.functions.geo import AREA_LENGTH, geohash_area, geohash
from staypipe.functions.numbers import sum_or_zero
from staypipe.operators.components import with_components
from staypipe.operators.hotels import normalize_addresses
from staypipe.operators.skew import lookup_join
from staypipe.operators.spatial import find_nearest_points, with_clusters
from staypipe.operators.weather import POINT_KEY, filter_usable_readings
from staypipe.scratch import materialize


def _with_group_aggregates(members: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Join each hotel_id to aggregates over its ``component``. Avoids a window because one group may be huge."""
    materialized = materialize(members)
    group_stats = materialized.groupBy("component").agg(*agg_exprs)
    joined = lookup_join(
        materialized.select("hotel_id", "component"),
        group_stats,
        ["component"],
        scatter_by=["hotel_id"],
    )
    return joined.drop("component")


def find_duplicate_groups(hotels: DataFrame) -> DataFrame:
    """Group duplicate listings, returning each hotel id with its group's minimum id and size.

    Ids match if they share a name or an address within the same city and country, and matches are transitive.
    Each id is linked only to the minimum id with the same text, which avoids generating all pairs.
    """
    listings = hotels.filter(F.col("id").isNotNull())
    match_keys = ["country", "city", "kind", "text"]
    candidates = (
        normalize_addresses(listings)
        .select(
            "id",
            "country",
            "city",
            F.posexplode(F.array("name", "address")).alias("kind", "text"),
        )
        .filter(F.col("text") != "")
    )
    duplicate_keys = (
        candidates.groupBy(*match_keys)
        .agg(F.min("id").alias("lowest"), F.max("id").alias("highest"))
        .filter(F.col("lowest") < F.col("highest"))
    )
    edges = lookup_join(candidates, duplicate_keys, match_keys, "inner").select(
        "id", "lowest"
    )
    members = with_components(
        listings.select(F.col("id").alias("hotel_id")).distinct(), "hotel_id", edges
    )
    return _with_group_aggregates(
        members, F.min("hotel_id").alias("group_id"), F.count("*").alias("group_size")
    )


def _hotel_coordinates(directory: DataFrame) -> DataFrame:
    return (
        directory.filter("located")
        .select("hotel_id", "latitude", "longitude")
        .toDF("place_id", *POINT_KEY)
    )


def cluster_into_districts(
    directory: DataFrame, bookings: DataFrame, within_km: float = 1.0
) -> DataFrame:
    """Assign located hotels to districts by single-linkage clustering, linking hotels at most ``within_km`` apart."""
    members = with_clusters(_hotel_coordinates(directory), within_km).withColumnRenamed(
        "place_id", "hotel_id"
    )
    return _with_group_aggregates(
        members.join(bookings.groupBy("hotel_id").count(), "hotel_id", "left"),
        F.min("hotel_id").alias("district_id"),
        F.count("*").alias("district_hotels"),
        sum_or_zero("count").alias("district_bookings"),
    )


def nearest_weather_points(
    directory: DataFrame, weather: DataFrame, within_km: float = 100.0
) -> DataFrame:
    """Find each located hotel's nearest point with a usable reading and flag whether they share a geohash area."""
    points = filter_usable_readings(weather).select(*POINT_KEY).distinct()
    nearest = find_nearest_points(
        _hotel_coordinates(directory), points, within_km
    ).withColumnRenamed("place_id", "hotel_id")
    same_area = F.when(
        F.col("lat").isNotNull(),
        geohash_area("geohash") == geohash(*POINT_KEY, AREA_LENGTH),
    )
    return (
        directory.filter("located")
        .join(nearest, "hotel_id", "left")
        .select("hotel_id", *POINT_KEY, "distance_km", same_area.alias("same_area"))
    )
