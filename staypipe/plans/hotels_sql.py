"""Reference DuckDB SQL for the queries in ``staypipe.plans.hotels``."""

from staypipe.plans.terms_sql import (
    comparable,
    decimal_number,
    distance_km,
    geohash,
    connected_components_sql,
    coordinates_in_range,
)

_MISSING_COORDINATES = "(latitude IS NULL OR longitude IS NULL OR contains(latitude, 'NA') OR contains(longitude, 'NA'))"
_LOOKUP_KEY = (
    "[" + ", ".join(map(comparable, ("name", "address", "city", "country"))) + "]"
)
_FIRST_GAZETTEER_MATCHES = f"""
SELECT {_LOOKUP_KEY} AS lookup, lat, lng FROM gazetteer
QUALIFY row_number() OVER (PARTITION BY {_LOOKUP_KEY} ORDER BY place_id) = 1"""


def _repair_records(source_table: str) -> str:
    return f"""
    SELECT r.* REPLACE (lat AS latitude, lng AS longitude)
    FROM {source_table} r LEFT JOIN ({_FIRST_GAZETTEER_MATCHES}) ON lookup = {_LOOKUP_KEY} WHERE {_MISSING_COORDINATES}"""


def _clean_records(source_table: str) -> str:
    return f"""
    SELECT *, {geohash("latitude", "longitude")} AS geohash FROM (
        SELECT * REPLACE ({decimal_number("latitude")} AS latitude, {decimal_number("longitude")} AS longitude)
        FROM (SELECT DISTINCT * FROM {source_table} WHERE NOT {_MISSING_COORDINATES})
        UNION ALL {_repair_records(source_table)}
    )"""


HOTEL_VALID = f"SELECT DISTINCT * FROM hotels WHERE NOT {_MISSING_COORDINATES}"

HOTEL_INVALID = f"SELECT * FROM hotels WHERE {_MISSING_COORDINATES}"

HOTEL_REPAIR = _repair_records("hotels")

HOTEL_REMOTE_GEOCODE = f"SELECT *, latitude IS NOT NULL AS found FROM ({HOTEL_REPAIR})"

HOTEL_CLEAN_LOAD = _clean_records("hotels")

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_CSV_LINE_PATTERN = ",".join([_CSV_FIELD_PATTERN] * 7)

HOTEL_CSV_PARSE = f"""
WITH split AS (
    SELECT file_name, line_no, regexp_full_match(line_text, '{_CSV_LINE_PATTERN}') AS well_formed,
           [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(',' || line_text, ',{_CSV_FIELD_PATTERN}', 1)] AS fields
    FROM hotel_lines WHERE line_no <> 1 AND line_text <> ''
), judged AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'malformed'
                   WHEN fields[1] IS NULL THEN 'ok'
                   WHEN NOT regexp_full_match(fields[1], '[+-]?[0-9]+') THEN 'bad_id'
                   WHEN try_cast(fields[1] AS BIGINT) IS NULL THEN 'bad_id'
                   ELSE 'ok' END AS status
    FROM split
)
SELECT file_name, line_no, status, CAST(f[1] AS BIGINT) AS id, f[2] AS name, f[3] AS country, f[4] AS city,
       f[5] AS address, f[6] AS latitude, f[7] AS longitude
FROM (SELECT *, CASE WHEN status = 'ok' THEN fields END AS f FROM judged)"""

HOTEL_DELIVERY_APPEND = f"""
WITH delivered AS (SELECT * EXCLUDE (line_no, status) FROM ({HOTEL_CSV_PARSE}) WHERE status = 'ok')
SELECT CAST(NULL AS VARCHAR) AS file_name, * FROM ({HOTEL_CLEAN_LOAD})
UNION ALL {_clean_records("delivered")}"""

HOTEL_DIRECTORY = f"""
SELECT id AS hotel_id, name, country, city, address, latitude, longitude, located,
       CASE WHEN located THEN geohash END AS geohash, count(*) OVER (PARTITION BY id) AS listings
FROM (SELECT *, {coordinates_in_range("latitude", "longitude")} AS located FROM ({HOTEL_CLEAN_LOAD}) WHERE id IS NOT NULL)
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY located DESC, latitude NULLS FIRST, longitude NULLS FIRST, name NULLS FIRST,
                             country NULLS FIRST, city NULLS FIRST, address NULLS FIRST)"""

HOTEL_UNRESOLVED = f"""
WITH missing AS (
    SELECT * FROM (SELECT id, {_LOOKUP_KEY} AS lookup FROM hotels WHERE {_MISSING_COORDINATES}) ANTI JOIN ({_FIRST_GAZETTEER_MATCHES}) USING (lookup)
), booked AS (
    SELECT lookup, count(*) AS n FROM (SELECT DISTINCT * FROM missing) m JOIN bookings ON hotel_id = m.id
    GROUP BY lookup
)
SELECT lookup[1] AS name, lookup[2] AS address, lookup[3] AS city, lookup[4] AS country,
       count(*) AS hotel_rows, coalesce(max(n), 0) AS booking_count
FROM missing LEFT JOIN booked USING (lookup) GROUP BY lookup"""

HOTEL_COORDINATE_CHECK = f"""
WITH measured AS (
    SELECT *, CASE WHEN {coordinates_in_range("y", "x")} THEN {distance_km("y", "x", "lat", "lng")} END AS distance_km,
              CASE WHEN {coordinates_in_range("x", "y")} THEN {distance_km("x", "y", "lat", "lng")} END AS swapped_km
    FROM (SELECT *, {decimal_number("latitude")} AS y, {decimal_number("longitude")} AS x FROM ({HOTEL_VALID}))
    LEFT JOIN ({_FIRST_GAZETTEER_MATCHES}) ON lookup = {_LOOKUP_KEY}
)
SELECT id, name, latitude, longitude, lat, lng, distance_km,
       CASE WHEN y IS NULL OR x IS NULL THEN 'unreadable'
            WHEN {coordinates_in_range("y", "x")} AND (lat IS NULL OR distance_km <= 5) THEN NULL
            WHEN swapped_km <= 5 THEN 'swapped'
            WHEN NOT {coordinates_in_range("y", "x")} THEN 'out_of_range'
            ELSE 'far' END AS finding
FROM measured WHERE finding IS NOT NULL"""

HOTEL_DUPLICATE_GROUPS = f"""
WITH listed AS (
    SELECT id, {_LOOKUP_KEY} AS t FROM hotels WHERE id IS NOT NULL
), links AS (
    SELECT DISTINCT one.id AS a, other.id AS b
    FROM listed one JOIN listed other ON one.t[3] = other.t[3] AND one.t[4] = other.t[4]
    WHERE (one.t[1] = other.t[1] AND one.t[1] <> '') OR (one.t[2] = other.t[2] AND one.t[2] <> '')
)
SELECT id AS hotel_id, lowest AS group_id, count(*) OVER (PARTITION BY lowest) AS group_size
FROM ({connected_components_sql("listed", "links")})"""

HOTEL_DISTRICTS = f"""
WITH places AS MATERIALIZED (
    SELECT hotel_id AS id, latitude AS y, longitude AS x FROM ({HOTEL_DIRECTORY}) WHERE located
), links AS MATERIALIZED (
    SELECT one.id AS a, other.id AS b
    FROM places one JOIN places other ON other.y BETWEEN one.y - 0.01 AND one.y + 0.01
    WHERE {distance_km("one.y", "one.x", "other.y", "other.x")} <= 1
)
SELECT id AS hotel_id, lowest AS district_id, count(*) OVER district AS district_hotels,
       CAST(coalesce(sum(n) OVER district, 0) AS BIGINT) AS district_bookings
FROM ({connected_components_sql("places", "links")})
LEFT JOIN (SELECT hotel_id AS id, count(*) AS n FROM bookings GROUP BY hotel_id) USING (id)
WINDOW district AS (PARTITION BY lowest)"""
