"""Reference DuckDB SQL for the queries in ``staypipe.plans.bookings``."""

from staypipe.plans.hotels_sql import HOTEL_CLEAN_LOAD, HOTEL_DIRECTORY
from staypipe.plans.terms_sql import (
    BOOKING_SELECT_LIST,
    CHECK_IN,
    CHECK_IN_MONTH,
    CHECK_OUT,
    NIGHTS,
    WITH_CHILDREN,
    band_as_written,
    count_where,
    stay_band,
)
from staypipe.schemas import BOOKING_COLUMNS

_IDLE_DAYS = f"""
SELECT {BOOKING_SELECT_LIST}, CAST(coalesce(check_in - lag(check_in) OVER hotel, 0) AS INTEGER) AS idle_days
FROM (SELECT *, {CHECK_IN} AS check_in FROM bookings)
WINDOW hotel AS (
    PARTITION BY hotel_id ORDER BY {", ".join(f"{name} NULLS FIRST" for name in ("check_in", *BOOKING_COLUMNS))})"""

VALID_BOOKINGS = f"SELECT * FROM ({_IDLE_DAYS}) WHERE idle_days BETWEEN 2 AND 30"

INVALID_BOOKINGS = f"SELECT * FROM ({_IDLE_DAYS}) EXCEPT {VALID_BOOKINGS}"

BOOKING_IDLE_VALIDATION = f"""
SELECT *, true AS is_valid FROM ({VALID_BOOKINGS}) UNION ALL SELECT *, false FROM ({INVALID_BOOKINGS})"""

BOOKING_HOTEL_LEFT = f"""
SELECT v.id AS booking_id, v.* EXCLUDE (id), h.* EXCLUDE (id)
FROM ({VALID_BOOKINGS}) v LEFT JOIN ({HOTEL_CLEAN_LOAD}) h ON h.id = v.hotel_id"""

BOOKINGS_BY_COUNTRY = f"SELECT country, count(*) AS booking_count FROM ({BOOKING_HOTEL_LEFT}) GROUP BY country"

BOOKINGS_BY_CITY = (
    f"SELECT city, count(*) AS booking_count FROM ({BOOKING_HOTEL_LEFT}) GROUP BY city"
)

BOOKING_GEO_ROLLUP = f"""
SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       country, city, count(*) AS booking_count, count(DISTINCT hotel_id) AS hotel_count,
       {count_where("srch_children_cnt > 0")} AS family_count
FROM ({VALID_BOOKINGS}) LEFT JOIN ({HOTEL_DIRECTORY}) USING (hotel_id)
GROUP BY ROLLUP (country, city)"""

TOP_HOTELS_PER_COUNTRY = f"""
WITH counts AS (
    SELECT hotel_id, {CHECK_IN_MONTH} AS check_in_month, count(DISTINCT id) AS n
    FROM bookings WHERE id IS NOT NULL AND check_in_month IS NOT NULL GROUP BY ALL
)
SELECT country, c.check_in_month,
       CAST(row_number() OVER (PARTITION BY country, c.check_in_month ORDER BY c.n DESC, c.hotel_id) AS INTEGER)
           AS place,
       c.hotel_id, name, c.n AS booking_count, c.n - coalesce(p.n, 0) AS month_change
FROM counts c JOIN ({HOTEL_DIRECTORY}) d ON d.hotel_id = c.hotel_id
LEFT JOIN counts p ON p.hotel_id = c.hotel_id AND p.check_in_month + INTERVAL 1 MONTH = c.check_in_month
QUALIFY place <= 3"""

BOOKING_STAY_BANDS = f"""
SELECT id AS booking_id, hotel_id, stay_duration, {stay_band("stay_duration")} AS customer_preference,
       {band_as_written("stay_duration")} AS preference_as_written, {WITH_CHILDREN} AS with_children
FROM (SELECT *, {NIGHTS} AS stay_duration FROM bookings)"""

FAMILY_STAY_MIX = f"""
SELECT country, with_children, customer_preference, count(*) AS booking_count,
       count(*) / sum(count(*)) OVER (PARTITION BY country, with_children) AS share
FROM ({BOOKING_STAY_BANDS}) LEFT JOIN ({HOTEL_DIRECTORY}) USING (hotel_id)
GROUP BY country, with_children, customer_preference"""

HOTEL_PREFERENCE_PROFILE = f"""
SELECT *, CASE greatest(short_stays, standard_stays, extended_stays, long_stays)
              WHEN 0 THEN NULL WHEN short_stays THEN 'Short Stay' WHEN standard_stays THEN 'Standard Stay'
              WHEN extended_stays THEN 'Standard Extended Stay' ELSE 'Long Stay' END AS top_preference
FROM (
    SELECT hotel_id,
           {count_where("customer_preference = 'Short Stay'")} AS short_stays,
           {count_where("customer_preference = 'Standard Stay'")} AS standard_stays,
           {count_where("customer_preference = 'Standard Extended Stay'")} AS extended_stays,
           {count_where("customer_preference = 'Long Stay'")} AS long_stays,
           {count_where("customer_preference = 'Erroneous data'")} AS erroneous
    FROM ({BOOKING_STAY_BANDS}) WHERE hotel_id IS NOT NULL GROUP BY hotel_id
)"""

CHECK_IN_DAYS = f"""
SELECT *, CAST(check_in - lag(check_in) OVER (PARTITION BY hotel_id ORDER BY check_in) AS INTEGER) AS gap
FROM (
    SELECT hotel_id, {CHECK_IN} AS check_in, count(*) AS booking_count
    FROM bookings WHERE hotel_id IS NOT NULL AND check_in IS NOT NULL GROUP BY ALL
)"""

HOTEL_IDLE_SUMMARY = f"""
SELECT hotel_id, count(*) AS check_in_days, min(check_in) AS first_check_in, max(check_in) AS last_check_in,
       {count_where("gap BETWEEN 2 AND 30")} AS valid_gaps, {count_where("gap > 30")} AS long_gaps,
       max(gap) AS max_gap, median(gap) AS median_gap
FROM ({CHECK_IN_DAYS}) GROUP BY hotel_id"""


def _explode_nights(bookings_table: str) -> str:
    return f"""
    SELECT *, {CHECK_IN} + CAST(unnest(range({NIGHTS})) AS INTEGER) AS night
    FROM {bookings_table} WHERE hotel_id IS NOT NULL AND {NIGHTS} BETWEEN 1 AND 29"""


_STATE_TIEBREAK_ORDER = (
    "hotel_id DESC, srch_ci DESC, srch_co DESC, srch_children_cnt DESC"
)

HOTEL_NIGHTLY_OCCUPANCY = f"""
WITH newest AS (
    SELECT * FROM bookings WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY date_time DESC, {_STATE_TIEBREAK_ORDER}) = 1
)
SELECT hotel_id, night, count(*) AS stays, {count_where(f"night = {CHECK_IN}")} AS arrivals,
       {count_where("srch_children_cnt > 0")} AS family_stays
FROM ({_explode_nights("newest")}) GROUP BY hotel_id, night"""

HOTEL_VACANCY_SPELLS = f"""
SELECT hotel_id, previous + 1 AS first_night, night - 1 AS last_night,
       CAST(night - previous - 1 AS INTEGER) AS nights
FROM (SELECT *, lag(night) OVER (PARTITION BY hotel_id ORDER BY night) AS previous FROM ({_explode_nights("bookings")}))
WHERE night - previous > 1"""

BOOKING_VERSION_HISTORY = f"""
WITH states AS (
    SELECT *, row(hotel_id, srch_ci, srch_co, srch_children_cnt) AS state
    FROM (SELECT {BOOKING_SELECT_LIST} FROM bookings UNION ALL SELECT {BOOKING_SELECT_LIST} FROM booking_changes)
    WHERE id IS NOT NULL AND date_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, date_time ORDER BY {_STATE_TIEBREAK_ORDER}) = 1
), starts AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY date_time)
)
SELECT id, CAST(row_number() OVER booking AS INTEGER) AS version_no, hotel_id, srch_ci, srch_co,
       srch_children_cnt, date_time AS valid_from, lead(date_time) OVER booking AS valid_to
FROM starts WINDOW booking AS (PARTITION BY id ORDER BY date_time)"""

_RULES = {
    "null_key": "id IS NULL OR hotel_id IS NULL",
    "null_date_time": "date_time IS NULL",
    "bad_check_in": f"{CHECK_IN} IS NULL",
    "bad_check_out": f"{CHECK_OUT} IS NULL",
    "bad_stay": f"{NIGHTS} NOT BETWEEN 1 AND 29",
    "bad_children": "srch_children_cnt IS NULL OR srch_children_cnt < 0",
    "unknown_hotel": "hotel_id IS NOT NULL AND NOT listed",
    "repeated_row": "copy_no > 1",
    "conflicting_key": "id IS NOT NULL AND hotel_id IS NOT NULL AND same_key > same_row",
}
_RULE_COUNTS = " UNION ALL ".join(
    f"SELECT '{rule}' AS rule, {count_where(failure_condition)} AS failed_rows, count(*) AS total_rows FROM marked"
    for rule, failure_condition in _RULES.items()
)

BOOKING_QUALITY_REPORT = f"""
WITH marked AS MATERIALIZED (
    SELECT *, EXISTS (FROM hotels h WHERE h.id = hotel_id) AS listed,
           row_number() OVER (PARTITION BY {BOOKING_SELECT_LIST}) AS copy_no,
           count(*) OVER (PARTITION BY {BOOKING_SELECT_LIST}) AS same_row,
           count(*) OVER (PARTITION BY id, hotel_id) AS same_key
    FROM bookings
)
{_RULE_COUNTS}"""

BOOKING_PACE = f"""
WITH nights AS (
    SELECT hotel_id, CAST(valid_from AS DATE) AS first_day, CAST(valid_to AS DATE) AS end_day,
           {CHECK_IN} + CAST(unnest(range({NIGHTS})) AS INTEGER) AS night
    FROM ({BOOKING_VERSION_HISTORY}) WHERE hotel_id IS NOT NULL AND {NIGHTS} BETWEEN 1 AND 29
), held AS MATERIALIZED (
    SELECT hotel_id, CAST(date_trunc('month', night) AS DATE) AS stay_month, first_day, end_day, count(*) AS n
    FROM nights GROUP BY ALL
), days AS (
    SELECT DISTINCT hotel_id, stay_month, unnest([first_day, end_day]) AS as_of FROM held
), totals AS (
    SELECT hotel_id, stay_month, as_of,
           CAST(sum(if(first_day <= as_of AND (end_day IS NULL OR as_of < end_day), n, 0)) AS BIGINT) AS total
    FROM days JOIN held USING (hotel_id, stay_month) WHERE as_of IS NOT NULL GROUP BY hotel_id, stay_month, as_of
)
SELECT hotel_id, stay_month, as_of,
       total - lag(total, 1, 0) OVER (PARTITION BY hotel_id, stay_month ORDER BY as_of) AS pickup,
       total AS nights_on_books
FROM totals QUALIFY pickup != 0"""
