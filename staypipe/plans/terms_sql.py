"""DuckDB expressions shared by the ``*_sql`` modules. They favour clarity and correctness over performance."""

from staypipe.schemas import BOOKING_COLUMNS

BOOKING_SELECT_LIST = ", ".join(BOOKING_COLUMNS)


def strict_date(text: str) -> str:
    is_iso_date = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"(CASE WHEN {is_iso_date} THEN try_cast({text} AS DATE) END)"


CHECK_IN = strict_date("srch_ci")
CHECK_OUT = strict_date("srch_co")
CHECK_IN_MONTH = f"CAST(date_trunc('month', {CHECK_IN}) AS DATE)"
NIGHTS = f"CAST({CHECK_OUT} - {CHECK_IN} AS INTEGER)"
WITH_CHILDREN = "(CASE WHEN srch_children_cnt > 0 THEN 'Yes' ELSE 'No' END)"


def stay_band(nights: str) -> str:
    return f"""(CASE WHEN {nights} = 1 THEN 'Short Stay'
                     WHEN {nights} BETWEEN 2 AND 7 THEN 'Standard Stay'
                     WHEN {nights} BETWEEN 8 AND 14 THEN 'Standard Extended Stay'
                     WHEN {nights} BETWEEN 15 AND 29 THEN 'Long Stay'
                     ELSE 'Erroneous data' END)"""


def band_as_written(nights: str) -> str:
    return f"(CASE WHEN {nights} BETWEEN 2 AND 29 THEN 'Standard Stay' ELSE {stay_band(nights)} END)"


def finite(number: str) -> str:
    return f"(CASE WHEN isfinite({number}) THEN {number} END)"


def decimal_number(text: str) -> str:
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    number = finite(f"try_cast(trim({text}) AS DOUBLE)")
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN {number} END)"


def comparable(text: str) -> str:
    return f"regexp_replace(trim(lower(coalesce({text}, '')), ' '), ' +', ' ', 'g')"


def coordinates_in_range(lat: str, lng: str) -> str:
    return f"coalesce({lat} BETWEEN -90 AND 90 AND {lng} BETWEEN -180 AND 180, false)"


def geohash(lat: str, lng: str) -> str:
    """Build a five-character geohash expression by interleaving longitude (even) and latitude (odd) bits."""

    def quantize(degrees: str, limit: int, num_bits: int) -> str:
        clamped_float32 = f"CAST(CAST(greatest(least({degrees}, {limit}), -{limit}) AS FLOAT) AS DOUBLE)"
        midpoint = 2 ** (num_bits - 1)
        return f"least(CAST(floor({clamped_float32} * {midpoint} / {limit}) AS BIGINT) + {midpoint}, {2 * midpoint - 1})"

    lng_index = quantize(lng, 180, 13)
    lat_index = quantize(lat, 90, 12)
    bit = f"(CASE WHEN b % 2 = 0 THEN {lng_index} ELSE {lat_index} END >> (b // 2)) & 1"
    char_index = (
        f"list_sum([({bit}) << (b % 5) FOR b IN range(5 * place, 5 * place + 5)])"
    )
    chars = f"['0123456789bcdefghjkmnpqrstuvwxyz'[CAST({char_index} AS INTEGER) + 1] FOR place IN [4, 3, 2, 1, 0]]"
    return f"(CASE WHEN isfinite({lat}) AND isfinite({lng}) THEN array_to_string({chars}, '') ELSE 's0000' END)"


SAME_AREA = "left(geohash, 3) = left(geohash_weather, 3)"
PRECISION = """(CASE WHEN geohash = geohash_weather THEN 5
                     WHEN left(geohash, 4) = left(geohash_weather, 4) THEN 4 ELSE 3 END)"""


def distance_km(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    haversine = f"""(pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2))"""
    return f"(2 * 6371 * atan2(sqrt(abs({haversine})), sqrt(abs(1 - {haversine}))))"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def connected_components_sql(nodes: str, edges: str) -> str:
    """Build a query returning (id, lowest), where ``lowest`` is the minimum id in the node's connected component.

    ``nodes`` is a table of (id). ``edges`` is a table of (a, b) and must contain each edge in both directions.
    """
    return f"""
    WITH RECURSIVE reached(id, origin) AS (
        SELECT id, id FROM {nodes}
        UNION
        SELECT b, origin FROM reached JOIN {edges} ON a = id WHERE b > origin
    )
    SELECT id, min(origin) AS lowest FROM reached GROUP BY id"""


def substitute_tables(statement: str, **tables: str) -> str:
    """Wrap ``statement`` in CTEs that replace each named table with the result of the given query."""
    materialized_ctes = ", ".join(
        f"other_{name} AS MATERIALIZED ({query})" for name, query in tables.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM other_{name})" for name in tables)
    return f"WITH {materialized_ctes} FROM (WITH {alias_ctes} FROM ({statement}))"
