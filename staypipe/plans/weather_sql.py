"""DuckDB SQL equivalents of the queries in ``staypipe.plans.weather``."""

from staypipe.plans.terms_sql import (
    count_where,
    finite,
    geohash,
    coordinates_in_range,
    strict_date,
)

GEOHASH_WEATHER = f"{geohash('lat', 'lng')} AS geohash_weather"


def _json_field(name: str, sql_type: str, *json_types: str) -> str:
    allowed_types = ", ".join(f"'{json_type}'" for json_type in json_types)
    value = f"try_cast(json_extract_string(doc, '$.{name}') AS {sql_type})"
    return f"CASE WHEN json_type(doc, '$.{name}') IN ({allowed_types}) THEN {value} END AS {name}"


_FIELDS = [
    *(
        _json_field(name, "DOUBLE", "DOUBLE", "BIGINT", "UBIGINT")
        for name in ("lng", "lat", "avg_tmpr_f", "avg_tmpr_c")
    ),
    _json_field("wthr_date", "VARCHAR", "VARCHAR"),
    *(
        _json_field(name, "INTEGER", "BIGINT", "UBIGINT")
        for name in ("year", "month", "day")
    ),
]

# DuckDB accepts trailing commas and bare NaN, and keeps the first value of a duplicate key. This query does
# not cover such message bodies; for those, the decoder is checked against Python's JSON parser.
DECODED_MESSAGES = f"""
SELECT message_id, partition_no, enqueued_time, body, {", ".join(_FIELDS)}, doc IS NULL AS malformed
FROM (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
    FROM (SELECT *, try(decode(body)) AS text FROM weather_messages)
)"""


def usable_readings_sql(readings: str) -> str:
    """Build SQL that selects the valid rows of ``readings`` and adds reading_date and geohash_weather."""
    return f"""
    SELECT *, {strict_date("wthr_date")} AS reading_date, {GEOHASH_WEATHER} FROM {readings}
    WHERE {coordinates_in_range("lat", "lng")} AND isfinite(avg_tmpr_c) AND reading_date IS NOT NULL"""


USABLE_MESSAGES = usable_readings_sql(f"({DECODED_MESSAGES})")

WEATHER_TOPIC_INGEST = f"""
SELECT message_id, lng, lat, avg_tmpr_f, avg_tmpr_c, wthr_date, year, month, day, {GEOHASH_WEATHER}, malformed
FROM ({DECODED_MESSAGES})"""

_READING_SELECT_LIST = f"wthr_date, {finite('lat')} AS lat, {finite('lng')} AS lng, {finite('avg_tmpr_c')} AS avg_tmpr_c"

WEATHER_TOPIC_RECONCILIATION = f"""
WITH archive AS (SELECT {_READING_SELECT_LIST} FROM weather),
     topic AS MATERIALIZED (SELECT {_READING_SELECT_LIST} FROM ({DECODED_MESSAGES}) WHERE NOT malformed)
SELECT wthr_date, {count_where("kind = 'both'")} AS in_both, {count_where("kind = 'archive'")} AS archive_only,
       {count_where("kind = 'topic'")} AS topic_only, {count_where("kind = 'again'")} AS redelivered
FROM (
    SELECT 'both' AS kind, * FROM (FROM archive INTERSECT FROM topic)
    UNION ALL SELECT 'archive', * FROM (FROM archive EXCEPT FROM topic)
    UNION ALL SELECT 'topic', * FROM (FROM topic EXCEPT FROM archive)
    UNION ALL SELECT 'again', * FROM (FROM topic EXCEPT ALL SELECT DISTINCT * FROM topic)
) GROUP BY wthr_date"""

WEATHER_DAILY_STORE = f"""
SELECT lat, lng, reading_date, avg(DISTINCT avg_tmpr_c) AS avg_tmpr_c, count(*) AS source_rows, geohash_weather,
       CAST(year(reading_date) AS INTEGER) AS year, CAST(month(reading_date) AS INTEGER) AS month,
       CAST(day(reading_date) AS INTEGER) AS day
FROM ({usable_readings_sql("weather")}) GROUP BY lat, lng, reading_date, geohash_weather"""

WEATHER_STORE_REFRESH = f"""
SELECT lat, lng, reading_date, avg_tmpr_c, message_id FROM (
    SELECT * FROM ({WEATHER_DAILY_STORE})
    UNION ALL BY NAME
    SELECT * FROM ({USABLE_MESSAGES})
    WHERE enqueued_time >= (SELECT start_time FROM load_control WHERE tablename = 'weather')
)
QUALIFY row_number() OVER (PARTITION BY lat, lng, reading_date ORDER BY enqueued_time DESC, message_id DESC) = 1"""

WEATHER_CELL_MONTHLY = f"""
SELECT left(geohash_weather, precision) AS cell, CAST(date_trunc('month', reading_date) AS DATE) AS month_start,
       precision, count(*) AS readings, count(DISTINCT (lat, lng)) AS points, count(DISTINCT reading_date) AS days,
       min(avg_tmpr_c) AS min_c, max(avg_tmpr_c) AS max_c, avg(avg_tmpr_c) AS mean_c
FROM (SELECT *, unnest([3, 4, 5]) AS precision FROM ({WEATHER_DAILY_STORE})) GROUP BY ALL"""

WEATHER_WARM_SPELLS = f"""
WITH warm AS (
    SELECT geohash_weather, reading_date, max(avg_tmpr_c) AS high_c FROM ({usable_readings_sql("weather")})
    GROUP BY ALL HAVING bool_and(avg_tmpr_c > 0)
), marked AS (
    SELECT *, reading_date - 1 IS DISTINCT FROM lag(reading_date) OVER cell AS starts
    FROM warm WINDOW cell AS (PARTITION BY geohash_weather ORDER BY reading_date)
)
SELECT geohash_weather, first_day, max(reading_date) AS last_day, CAST(count(*) AS INTEGER) AS days,
       max(high_c) AS peak_c
FROM (
    SELECT *, max(CASE WHEN starts THEN reading_date END) OVER cell AS first_day
    FROM marked WINDOW cell AS (PARTITION BY geohash_weather ORDER BY reading_date)
) GROUP BY geohash_weather, first_day"""

WEATHER_READING_CHECK = f"""
WITH daily AS (
    SELECT lat, lng, reading_date, left(geohash_weather, 3) AS area, avg(DISTINCT avg_tmpr_c) AS degrees,
           count(*) FILTER (isfinite(avg_tmpr_f) AND round(abs((avg_tmpr_f - 32) * 5 / 9 - avg_tmpr_c), 6) > 0.5) > 0
               AS unit_conflict,
           bool_or([year, month, day] IS DISTINCT FROM [year(reading_date), month(reading_date), day(reading_date)])
               AS misfiled
    FROM ({usable_readings_sql("weather")}) GROUP BY lat, lng, reading_date, area
)
SELECT lat, lng, reading_date, degrees AS avg_tmpr_c, count(*) OVER around AS area_points,
       median(degrees) OVER around AS area_median_c, unit_conflict, misfiled,
       area_points >= 3 AND round(abs(degrees - area_median_c), 6) > 3 AS outlier
FROM daily WINDOW around AS (PARTITION BY area, reading_date) QUALIFY unit_conflict OR misfiled OR outlier"""
