"""DuckDB reference SQL for the queries in ``staypipe.plans.streams``. Results do not depend on batch boundaries."""

from staypipe.plans.bookings_sql import CHECK_IN_DAYS
from staypipe.plans.hotels_sql import HOTEL_DIRECTORY
from staypipe.plans.loads_sql import BOOKING_LATEST_MERGE, HAS_COMPLETE_KEY, upsert_sql
from staypipe.plans.stays_sql import HOTEL_DAILY_WEATHER
from staypipe.plans.terms_sql import (
    CHECK_IN,
    NIGHTS,
    PRECISION,
    SAME_AREA,
    WITH_CHILDREN,
    count_where,
    coordinates_in_range,
    substitute_tables,
    stay_band,
    strict_date,
)
from staypipe.plans.weather_sql import (
    DECODED_MESSAGES,
    USABLE_MESSAGES,
    WEATHER_TOPIC_INGEST,
    WEATHER_STORE_REFRESH,
)

STREAM_WEATHER_INGEST = f"""
SELECT DISTINCT * EXCLUDE (message_id, malformed) FROM ({WEATHER_TOPIC_INGEST}) WHERE NOT malformed"""

STREAM_WEATHER_LATEST = f"""
SELECT lat, lng, reading_date, avg_tmpr_c, message_id, enqueued_time FROM ({USABLE_MESSAGES})
QUALIFY 1 = row_number() OVER (
    PARTITION BY lat, lng ORDER BY reading_date DESC, enqueued_time DESC, message_id DESC)"""

STREAM_CELL_DAILY_TEMPERATURE = f"""
SELECT left(geohash_weather, 3) AS cell, reading_date, count(*) AS readings,
       {count_where("avg_tmpr_c > 0")} AS warm_readings,
       min(avg_tmpr_c) AS min_c, max(avg_tmpr_c) AS max_c, avg(avg_tmpr_c) AS mean_c
FROM (SELECT DISTINCT lat, lng, geohash_weather, reading_date, avg_tmpr_c FROM ({USABLE_MESSAGES}))
GROUP BY ALL"""

STREAM_HOTEL_WEATHER_MATCH = f"""
SELECT message_id, hotel_id, {PRECISION} AS precision, wthr_date, avg_tmpr_c
FROM ({WEATHER_TOPIC_INGEST}) JOIN ({HOTEL_DIRECTORY}) ON {SAME_AREA} WHERE {coordinates_in_range("lat", "lng")}"""

STREAM_TOPIC_HEALTH = f"""
SELECT partition_no, date_trunc('hour', enqueued_time) AS hour_start, count(*) AS messages,
       CAST(coalesce(sum(octet_length(body)), 0) AS BIGINT) AS body_bytes,
       {count_where("malformed")} AS malformed_messages, {count_where("delay >= 2")} AS late_messages
FROM (SELECT *, CAST(enqueued_time AS DATE) - {strict_date("wthr_date")} AS delay FROM ({DECODED_MESSAGES}))
GROUP BY ALL"""

STREAM_POINT_SESSIONS = f"""
WITH marked AS (
    SELECT lat, lng, enqueued_time, enqueued_time > lag(enqueued_time) OVER point + INTERVAL 48 HOUR AS starts
    FROM ({DECODED_MESSAGES}) WHERE {coordinates_in_range("lat", "lng")}
    WINDOW point AS (PARTITION BY lat, lng ORDER BY enqueued_time)
)
SELECT lat, lng, min(enqueued_time) AS first_seen, max(enqueued_time) AS last_seen, count(*) AS messages
FROM (SELECT *, {count_where("starts")} OVER (PARTITION BY lat, lng ORDER BY enqueued_time) AS n FROM marked)
GROUP BY lat, lng, n"""

STREAM_BOOKING_UPSERT = upsert_sql(
    f"""
SELECT * FROM booking_changes WHERE {HAS_COMPLETE_KEY} QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY id, hotel_id)"""
)

STREAM_HOTEL_PREFERENCE = f"""
SELECT hotel_id, {stay_band("nights")} AS customer_preference, count(*) AS booking_count
FROM (
    SELECT hotel_id, {NIGHTS} AS nights FROM booking_changes WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY date_time DESC, arrived_at DESC, hotel_id DESC, srch_ci DESC, srch_co DESC)
) GROUP BY ALL"""

STREAM_IDLE_DAYS = f"""
SELECT hotel_id, check_in, booking_count, coalesce(gap, 0) AS idle_days, idle_days BETWEEN 2 AND 30 AS is_valid
FROM ({CHECK_IN_DAYS})"""

STREAM_CHECKIN_WEATHER = f"""
SELECT id AS booking_id, hotel_id, arrived_at, reading_date AS check_in, message_id, {PRECISION} AS precision,
       avg_tmpr_c
FROM booking_changes JOIN ({HOTEL_DIRECTORY}) USING (hotel_id)
JOIN ({USABLE_MESSAGES}) ON {SAME_AREA} AND reading_date = {CHECK_IN}"""

_ALL_MESSAGES_APPLIED = substitute_tables(
    WEATHER_STORE_REFRESH,
    load_control="SELECT 'weather' AS tablename, TIMESTAMP '-infinity' AS start_time",
)
_CURRENT_WEATHER = f"SELECT *, CAST(reading_date AS VARCHAR) AS wthr_date FROM ({_ALL_MESSAGES_APPLIED})"
_HOTEL_DAYS = substitute_tables(
    HOTEL_DAILY_WEATHER,
    weather=f"SELECT * EXCLUDE (reading_date) FROM ({_CURRENT_WEATHER})",
)

STREAM_LAKEHOUSE_RUN = f"""
SELECT hotel_id, {WITH_CHILDREN} AS with_children, {stay_band("nights")} AS customer_preference,
       count(*) AS booking_count, avg(avg_tmpr_c) AS mean_c
FROM (SELECT *, {CHECK_IN} AS reading_date, {NIGHTS} AS nights FROM ({BOOKING_LATEST_MERGE}))
JOIN ({_HOTEL_DAYS}) USING (hotel_id, reading_date)
WHERE round(avg_tmpr_c, 6) > 0 GROUP BY ALL"""
