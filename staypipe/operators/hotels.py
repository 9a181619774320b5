"""Parsing, cleaning and validating hotel records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staypipe.functions.geo import distance_km, geohash, is_valid_coordinate
from staypipe.functions.numbers import parse_bigint, parse_decimal, sum_or_zero
from staypipe.functions.text import normalize_text, split_csv_line, unquote_csv_field
from staypipe.operators.skew import lookup_join
from staypipe.schemas import ADDRESS_COLUMNS, HOTELS

# Placeholder that source files use for a missing coordinate.
MISSING_VALUE_MARKER = "NA"

_COORDINATE_COLUMNS = ("latitude", "longitude")
_LOOKUP_KEYS = [f"_{name}" for name in ADDRESS_COLUMNS]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines (file_name, line_no, line_text), adding a ``status`` and the seven hotel fields.

    Headers and empty lines are skipped. The status is ``malformed`` for invalid quoting or a wrong number of
    fields, ``bad_id`` for a non-integer id, and ``ok`` otherwise; only ``ok`` lines have values. Each line is
    parsed independently, so an unclosed quote cannot corrupt subsequent lines.
    """
    raw_fields = (
        lines.filter("line_no != 1 AND line_text != ''")
        .withColumn("_fields", split_csv_line("line_text", len(HOTELS)))
        .withColumns(
            {
                name: unquote_csv_field(f"_fields[{index}]")
                for index, name in enumerate(HOTELS.names)
            }
        )
    )
    parsed_id = parse_bigint("id")
    status = (
        F.when(F.isnull("_fields"), "malformed")
        .when(F.isnotnull("id") & F.isnull(parsed_id), "bad_id")
        .otherwise("ok")
    )
    with_status = raw_fields.withColumns({"status": status, "id": parsed_id})
    field_exprs = (
        F.expr(f"CASE status WHEN 'ok' THEN {name} END AS {name}")
        for name in HOTELS.names
    )
    return with_status.select(*lines.columns, "status", *field_exprs)


def has_missing_coordinates() -> Column:
    """Check whether a raw latitude or longitude is null or contains the missing value marker. Never returns null."""
    return F.expr(
        " OR ".join(
            f"{name} IS NULL OR contains({name}, '{MISSING_VALUE_MARKER}')"
            for name in _COORDINATE_COLUMNS
        )
    )


def split_by_coordinates(hotels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw records into those with both coordinates (deduplicated) and the rest (duplicates kept)."""
    return hotels.filter(~has_missing_coordinates()).distinct(), hotels.filter(
        has_missing_coordinates()
    )


def normalize_addresses(df: DataFrame) -> DataFrame:
    """Normalize name, address, city and country for use as join keys."""
    return df.withColumns({name: normalize_text(name) for name in ADDRESS_COLUMNS})


def with_first_gazetteer_match(hotels: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lng`` from the gazetteer address match with the lowest place_id; null if unmatched."""
    key_exprs = {
        key: normalize_text(name) for key, name in zip(_LOOKUP_KEYS, ADDRESS_COLUMNS)
    }
    first_matches = (
        gazetteer.withColumns(key_exprs)
        .groupBy(*_LOOKUP_KEYS)
        .agg(
            F.expr("min_by(lat, place_id) AS lat"),
            F.expr("min_by(lng, place_id) AS lng"),
        )
    )
    return lookup_join(hotels.withColumns(key_exprs), first_matches, _LOOKUP_KEYS).drop(
        *_LOOKUP_KEYS
    )


def repair_coordinates(hotels: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Replace both coordinates of each record with those of its gazetteer match; null if unmatched."""
    geocoded = with_first_gazetteer_match(hotels, gazetteer)
    return geocoded.withColumns(
        {"latitude": F.col("lat"), "longitude": F.col("lng")}
    ).drop("lat", "lng")


def _parse_coordinates(hotels: DataFrame) -> DataFrame:
    return hotels.withColumns(
        {name: parse_decimal(name) for name in _COORDINATE_COLUMNS}
    )


def combine_records(complete: DataFrame, repaired: DataFrame) -> DataFrame:
    """Union complete and repaired records, with numeric coordinates and a ``geohash``."""
    return (
        _parse_coordinates(complete)
        .unionByName(repaired)
        .withColumn("geohash", geohash(*_COORDINATE_COLUMNS))
    )


def clean_hotels(hotels: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Deduplicate raw records that have both coordinates, geocode the rest and add a geohash to all.

    Extra columns, such as a file name, are preserved and included in the deduplication key.
    """
    complete, incomplete = split_by_coordinates(hotels)
    return combine_records(complete, repair_coordinates(incomplete, gazetteer))


def build_directory(cleaned: DataFrame) -> DataFrame:
    """Deduplicate to one row per hotel id, so that joins to the directory do not fan out.

    Records with valid coordinates are preferred, then the minimum by coordinates and text columns. The geohash
    is null unless the coordinates are valid, and ``listings`` counts the id's records.
    """
    preferred_record = (
        "min(struct(unlocated, latitude, longitude, name, country, city, address))"
    )
    deduplicated = (
        cleaned.filter("id IS NOT NULL")
        .withColumn("unlocated", ~is_valid_coordinate(*_COORDINATE_COLUMNS))
        .groupBy("id")
        .agg(F.expr(f"{preferred_record} AS record"), F.expr("count(*) AS listings"))
        .selectExpr(
            "id AS hotel_id", "record.*", "NOT record.unlocated AS located", "listings"
        )
        .withColumn("geohash", F.when(F.col("located"), geohash(*_COORDINATE_COLUMNS)))
    )
    return deduplicated.select(
        "hotel_id", *HOTELS.names[1:], "located", "geohash", "listings"
    )


def build_directory_from_raw(hotels: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Build the directory from raw records, omitting ``listings`` to avoid the shuffle that drops duplicate rows."""
    repaired = repair_coordinates(hotels.filter(has_missing_coordinates()), gazetteer)
    complete = _parse_coordinates(hotels.filter(~has_missing_coordinates()))
    return build_directory(complete.unionByName(repaired)).drop("listings")


def find_unknown_addresses(hotels: DataFrame, places: DataFrame) -> DataFrame:
    """Return the id and normalized address of raw records with missing coordinates and no match in ``places``."""
    to_geocode = normalize_addresses(hotels.filter(has_missing_coordinates())).select(
        "id", *ADDRESS_COLUMNS
    )
    known_addresses = normalize_addresses(places).select(*ADDRESS_COLUMNS).distinct()
    return lookup_join(to_geocode, known_addresses, ADDRESS_COLUMNS, "anti")


def summarize_unresolved_addresses(
    hotels: DataFrame, gazetteer: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Count the affected records and bookings for each address that needs geocoding but is not in the gazetteer."""
    unresolved = (
        find_unknown_addresses(hotels, gazetteer)
        .groupBy("id", *ADDRESS_COLUMNS)
        .agg(F.count("*").alias("records"))
    )
    booking_counts = bookings.groupBy(F.col("hotel_id").alias("id")).agg(
        F.count("*").alias("bookings")
    )
    return (
        lookup_join(
            unresolved,
            booking_counts,
            ["id"],
            skewed_like=hotels.filter(has_missing_coordinates()),
            scatter_by=ADDRESS_COLUMNS,
        )
        .groupBy(*ADDRESS_COLUMNS)
        .agg(
            F.sum("records").alias("hotel_rows"),
            sum_or_zero("bookings").alias("booking_count"),
        )
    )


def check_coordinates(
    hotels: DataFrame, gazetteer: DataFrame, tolerance_km: float = 5.0
) -> DataFrame:
    """Return records whose coordinates are present but ``unreadable``, ``swapped``, ``out_of_range`` or ``far``.

    A record is far if it is more than ``tolerance_km`` from its gazetteer match, and swapped if exchanging
    latitude and longitude would bring it within tolerance. ``distance_km`` is null unless the coordinates are in
    range and the address has a match.
    """
    complete, _ = split_by_coordinates(hotels)
    parsed_coordinates = {
        "north": parse_decimal("latitude"),
        "east": parse_decimal("longitude"),
    }

    def distance_to_match(lat: str, lng: str) -> Column:
        return F.when(
            is_valid_coordinate(lat, lng), distance_km(lat, lng, "lat", "lng")
        )

    with_distances = (
        with_first_gazetteer_match(complete.withColumns(parsed_coordinates), gazetteer)
        .withColumn("distance_km", distance_to_match("north", "east"))
        .withColumn("swapped_km", distance_to_match("east", "north"))
    )
    in_range = is_valid_coordinate("north", "east")
    is_plausible = in_range & (
        F.col("lat").isNull() | (F.col("distance_km") <= tolerance_km)
    )
    finding = (
        F.when(F.col("north").isNull() | F.col("east").isNull(), "unreadable")
        .when(F.col("swapped_km") <= tolerance_km, "swapped")
        .when(~in_range, "out_of_range")
        .otherwise("far")
    )
    return with_distances.filter(~is_plausible).select(
        "id",
        "name",
        *_COORDINATE_COLUMNS,
        "lat",
        "lng",
        "distance_km",
        finding.alias("finding"),
    )
