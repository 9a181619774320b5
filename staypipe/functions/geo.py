"""Geohashes and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staypipe.functions.numbers import finite_sql

# The standard geohash alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
GEOHASH_LENGTH = 5

# An area is a three-character geohash cell, about 156 km across. Hotels are matched to weather in the same area.
AREA_LENGTH = 3
PRECISIONS = tuple(range(AREA_LENGTH, GEOHASH_LENGTH + 1))

EARTH_RADIUS_KM = 6371.0


def _build_interleaved_alphabet() -> str:
    """Build a lookup from three bits of one axis followed by two of the other to their bit-interleaved character."""
    bit_strings = (format(index, "05b") for index in range(32))
    return "".join(
        GEOHASH_ALPHABET[int(a + d + b + e + c, 2)] for a, b, c, d, e in bit_strings
    )


def _grid_index_sql(degrees: str, limit: int, bits: int) -> str:
    """Return SQL for the bin index of ``degrees`` among ``2 ** bits`` equal-width bins over ``[-limit, limit]``."""
    half_bins = 2 ** (bits - 1)
    clamped_sql = f"CAST(greatest(least({degrees}, {limit}D), -{limit}D) AS float)"
    # Divide before adding the offset so that a tiny negative value stays in the bin below zero.
    return f"least(floor(CAST({clamped_sql} AS double) / {limit / half_bins}D), {half_bins - 1}L) + {half_bins}L"


def geohash(lat: str, lng: str, length: int = GEOHASH_LENGTH) -> Column:
    """Encode two coordinate columns as a standard geohash, rounding them to 32-bit floats first.

    A point on a cell boundary belongs to the northern or eastern cell, and out-of-range values are clamped to
    the outermost cell. If either coordinate is null or non-finite, the point is encoded as (0, 0), or ``s0000``.
    That is also a real location, so use ``is_valid_coordinate`` to check whether a location is known.
    """
    both_finite = f"{finite_sql(lat)} AND {finite_sql(lng)}"
    bits_left = [(5 * length + 1) // 2, 5 * length // 2]
    grid = [
        _grid_index_sql(f"if({both_finite}, {lng}, 0D)", 180, bits_left[0]),
        _grid_index_sql(f"if({both_finite}, {lat}, 0D)", 90, bits_left[1]),
    ]

    def consume_bits(axis: int, count: int) -> str:
        bits_left[axis] -= count
        return f"(shiftright({grid[axis]}, {bits_left[axis]}) & {2**count - 1}L)"

    # Each character encodes three bits of one axis and two of the other, alternating and starting with longitude.
    indexes = [
        f"{consume_bits(pos % 2, 3)} * 4L + {consume_bits(1 - pos % 2, 2)}"
        for pos in range(length)
    ]
    chars = (
        f"get(split('{_build_interleaved_alphabet()}', ''), CAST({index} AS int))"
        for index in indexes
    )
    return F.expr(f"concat_ws('', {', '.join(chars)})")


def geohash_area(geohash_col: str) -> Column:
    """Return a geohash's area prefix. There are only 32 ** 3 areas, so a set of them can be broadcast."""
    return F.substring(geohash_col, 1, AREA_LENGTH)


def geohash_prefixes(geohash_col: str) -> Column:
    """Return a geohash's prefixes at every match precision, coarsest first."""
    return F.array(*(F.substring(geohash_col, 1, length) for length in PRECISIONS))


def cell_index_in_area(geohash_col: str) -> Column:
    """Pack a geohash's fourth and fifth characters into an integer, which is much cheaper to compare than a string."""
    return F.expr(
        f"ascii(substr({geohash_col}, 4)) * 256 + ascii(substr({geohash_col}, 5))"
    )


def match_precision(left: str, right: str) -> Column:
    """Return the common prefix length (5, 4 or 3) of two same-area geohashes, given their ``cell_index_in_area``."""
    return F.expr(
        f"CASE WHEN {left} = {right} THEN 5 WHEN {left} >> 8 = {right} >> 8 THEN 4 ELSE 3 END"
    )


def is_valid_coordinate(lat: str, lng: str) -> Column:
    """Return whether both coordinates are non-null and in range (inclusive). Never returns null."""
    return F.expr(f"coalesce(abs({lat}) <= 90 AND abs({lng}) <= 180, false)")


def chord_to_arc_km(chord_km: str) -> Column:
    """Convert a straight-line chord length to a great-circle distance, both in km."""
    diameter = f"{2 * EARTH_RADIUS_KM}D"
    return F.expr(
        f"asin(if({chord_km} > {diameter}, 1D, {chord_km} / {diameter})) * {diameter}"
    )


def distance_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Return the great-circle distance using the haversine formula, or null if any coordinate is null."""
    lat_term = f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
    lng_term = f"pow(sin(radians({lng2} - {lng1}) / 2), 2)"
    haversine = f"{lat_term} + cos(radians({lat1})) * cos(radians({lat2})) * {lng_term}"
    return chord_to_arc_km(f"(sqrt({haversine}) * {2 * EARTH_RADIUS_KM}D)")
