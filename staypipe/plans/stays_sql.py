"""DuckDB reference SQL for the queries in ``staypipe.plans.stays``."""

from staypipe.plans.bookings_sql import VALID_BOOKINGS
from staypipe.plans.hotels_sql import HOTEL_CLEAN_LOAD, HOTEL_DIRECTORY
from staypipe.plans.terms_sql import (
    CHECK_IN,
    NIGHTS,
    PRECISION,
    SAME_AREA,
    WITH_CHILDREN,
    band_as_written,
    count_where,
    distance_km,
    stay_band,
)
from staypipe.plans.weather_sql import GEOHASH_WEATHER, WEATHER_DAILY_STORE

HOTEL_WEATHER_MATCH = f"""
SELECT id AS hotel_id, name, geohash, geohash_weather, lat, lng, wthr_date, avg_tmpr_c, {PRECISION} AS precision
FROM ({HOTEL_CLEAN_LOAD}) JOIN (SELECT *, {GEOHASH_WEATHER} FROM weather) ON {SAME_AREA}"""

WARM_STAY_REPORT = f"""
SELECT id AS booking_id, hotel_id, idle_days, wthr_date, avg_tmpr_c, precision, stay_duration,
       {stay_band("stay_duration")} AS customer_preference, {WITH_CHILDREN} AS with_children
FROM (SELECT *, {NIGHTS} AS stay_duration FROM ({VALID_BOOKINGS})) JOIN ({HOTEL_WEATHER_MATCH}) USING (hotel_id)
WHERE avg_tmpr_c > 0 AND isfinite(avg_tmpr_c)"""

PREFERENCE_COUNTS = f"""
SELECT banding, hotel_id, band AS customer_preference, count(*) AS pair_count
FROM (
    SELECT hotel_id, unnest(['intended', 'as_written']) AS banding,
           unnest([customer_preference, {band_as_written("stay_duration")}]) AS band
    FROM ({WARM_STAY_REPORT})
) GROUP BY ALL"""

TOP_HOTEL_PREFERENCE = f"""
SELECT banding, hotel_id, customer_preference, pair_count AS hotel_max_count FROM ({PREFERENCE_COUNTS})
QUALIFY row_number() OVER (PARTITION BY banding ORDER BY pair_count DESC, hotel_id, customer_preference) = 1"""

_DAILY_MATCHES = f"""
SELECT hotel_id, reading_date, avg_tmpr_c, {PRECISION} AS precision
FROM ({HOTEL_DIRECTORY}) JOIN ({WEATHER_DAILY_STORE}) ON {SAME_AREA}"""

HOTEL_WEATHER_COVERAGE = f"""
SELECT hotel_id, {count_where("precision = 5")} AS readings_5, {count_where("precision = 4")} AS readings_4,
       {count_where("precision = 3")} AS readings_3, count(DISTINCT reading_date) AS days_covered,
       max(precision) AS best_precision
FROM ({HOTEL_DIRECTORY}) LEFT JOIN ({_DAILY_MATCHES}) USING (hotel_id) GROUP BY hotel_id"""

HOTEL_DAILY_WEATHER = f"""
SELECT hotel_id, reading_date, precision, count(*) AS points, avg(avg_tmpr_c) AS avg_tmpr_c
FROM ({_DAILY_MATCHES}) GROUP BY hotel_id, reading_date, precision
QUALIFY precision = max(precision) OVER (PARTITION BY hotel_id, reading_date)"""

HOTEL_NEAREST_WEATHER_POINT = f"""
WITH located AS MATERIALIZED (
    SELECT * FROM ({HOTEL_DIRECTORY}) WHERE located
), tied AS (
    SELECT hotel_id, lat, lng, {distance_km("latitude", "longitude", "lat", "lng")} AS distance_km,
           {SAME_AREA} AS same_area
    FROM located JOIN (SELECT DISTINCT lat, lng, geohash_weather FROM ({WEATHER_DAILY_STORE}))
        ON lat BETWEEN latitude - 1 AND latitude + 1
    WHERE distance_km <= 100
    QUALIFY distance_km - min(distance_km) OVER (PARTITION BY hotel_id) < 0.000001
)
SELECT hotel_id, lat, lng, distance_km, same_area FROM located LEFT JOIN tied USING (hotel_id)
QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY lat, lng) = 1"""

STAY_WEATHER = f"""
WITH stays AS MATERIALIZED (
    SELECT row_number() OVER () AS stay, id, hotel_id, {CHECK_IN} AS check_in, {NIGHTS} AS stay_duration
    FROM bookings WHERE stay_duration BETWEEN 1 AND 29
)
SELECT id AS booking_id, s.hotel_id, check_in, stay_duration,
       CAST(count(reading_date) AS INTEGER) AS nights_with_weather, avg(avg_tmpr_c) AS mean_c,
       arg_max(avg_tmpr_c, reading_date) - arg_min(avg_tmpr_c, reading_date) AS trend_c
FROM stays s LEFT JOIN ({HOTEL_DAILY_WEATHER}) w
    ON w.hotel_id = s.hotel_id AND reading_date >= check_in AND reading_date < check_in + stay_duration
GROUP BY stay, id, s.hotel_id, check_in, stay_duration"""

CHECKIN_LATEST_WEATHER = f"""
WITH dated AS MATERIALIZED (SELECT row_number() OVER () AS n, id, hotel_id, {CHECK_IN} AS check_in FROM bookings)
SELECT id AS booking_id, b.hotel_id, check_in, reading_date, precision, avg_tmpr_c
FROM dated b LEFT JOIN ({HOTEL_DAILY_WEATHER}) w
    ON w.hotel_id = b.hotel_id AND reading_date BETWEEN check_in - 7 AND check_in
QUALIFY row_number() OVER (PARTITION BY n ORDER BY reading_date DESC) = 1"""

CITY_DEMAND_BY_TEMPERATURE = f"""
SELECT country, city, CAST(floor(round(avg_tmpr_c, 6) / 5) * 5 AS BIGINT) AS band_low_c, count(*) AS hotel_days,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS check_ins, coalesce(sum(n), 0) / count(*) AS check_ins_per_day
FROM ({HOTEL_DAILY_WEATHER}) JOIN ({HOTEL_DIRECTORY}) USING (hotel_id)
LEFT JOIN (SELECT hotel_id, {CHECK_IN} AS reading_date, count(*) AS n FROM bookings GROUP BY ALL)
    USING (hotel_id, reading_date)
GROUP BY ALL"""
