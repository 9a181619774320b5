"""Reference DuckDB SQL for the queries in ``staypipe.plans.lakehouse``."""

from staypipe.plans.bookings_sql import INVALID_BOOKINGS, VALID_BOOKINGS
from staypipe.plans.hotels_sql import (
    HOTEL_CLEAN_LOAD,
    HOTEL_DELIVERY_APPEND,
    HOTEL_INVALID,
    HOTEL_VALID,
)
from staypipe.plans.lakehouse import LOAD_OVERVIEW
from staypipe.plans.loads_sql import (
    BOOKING_INCREMENTAL_UPSERT,
    BOOKING_UPSERT_RESTART,
    HAS_COMPLETE_KEY,
    PENDING_EXTRACT,
    upsert_sql,
)
from staypipe.plans.stays_sql import HOTEL_WEATHER_MATCH, WARM_STAY_REPORT
from staypipe.plans.terms_sql import BOOKING_SELECT_LIST, SAME_AREA, substitute_tables
from staypipe.plans.weather_sql import DECODED_MESSAGES, GEOHASH_WEATHER

_STAGES = {
    "bookings_staged": "FROM bookings",
    "bookings_extracted": PENDING_EXTRACT,
    "warehouse_before": "FROM booking_warehouse",
    "warehouse_after": BOOKING_INCREMENTAL_UPSERT,
    "hotels_raw": "FROM hotels",
    "hotels_bad": HOTEL_INVALID,
    "hotels_good": HOTEL_VALID,
    "hotels_clean": HOTEL_CLEAN_LOAD,
    "weather_decoded": "FROM weather",
    "hotel_weather": HOTEL_WEATHER_MATCH,
    "bookings_valid": VALID_BOOKINGS,
    "bookings_invalid": INVALID_BOOKINGS,
    "warm_stays": WARM_STAY_REPORT,
}

LAKEHOUSE_FULL_RUN = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, count(*) AS row_count FROM ({query})"
    for stage, query in _STAGES.items()
)

SQL_OVER_NAMED_VIEWS = f"""
WITH raw_hotels AS (FROM hotels), clean_hotels AS ({HOTEL_CLEAN_LOAD}), booking_extract AS ({PENDING_EXTRACT}),
     warehouse AS (FROM booking_warehouse), watermarks AS (FROM load_control)
SELECT country, CAST(COLUMNS('_(hotels|bookings)$') AS BIGINT), pending_since FROM ({LOAD_OVERVIEW})"""


def _place_report(
    state: str, warehouse_sql: str, hotels_sql: str, watermark_sql: str
) -> str:
    return f"""
    SELECT '{state}' AS state, level, place, count(*) AS booking_count, ({watermark_sql}) AS loaded_until
    FROM (
        SELECT unnest(['country', 'city']) AS level, unnest([country, city]) AS place
        FROM ({substitute_tables(VALID_BOOKINGS, bookings=warehouse_sql)}) v LEFT JOIN ({hotels_sql}) h ON h.id = v.hotel_id
    ) GROUP BY level, place"""


_STORED_WATERMARK = "SELECT start_time FROM load_control WHERE tablename = 'bookings'"

STORED_TABLE_REPORTS = f"""
{_place_report("before", "FROM booking_warehouse", HOTEL_CLEAN_LOAD, _STORED_WATERMARK)}
UNION ALL
{_place_report("after", BOOKING_INCREMENTAL_UPSERT, HOTEL_DELIVERY_APPEND, "TIMESTAMP '2024-02-15'")}"""


def _stored_counts(
    run_start: str, warehouse_sql: str, hotels_sql: str, readings_sql: str
) -> str:
    return f"""(
    WITH records AS MATERIALIZED ({hotels_sql}),
         readings AS MATERIALIZED (SELECT avg_tmpr_c, {GEOHASH_WEATHER} FROM ({readings_sql})),
         valid AS MATERIALIZED ({substitute_tables(VALID_BOOKINGS, bookings=warehouse_sql)}),
         matches AS MATERIALIZED (SELECT id AS hotel_id, avg_tmpr_c FROM records JOIN readings ON {SAME_AREA}),
         stays AS (FROM valid JOIN matches USING (hotel_id) WHERE avg_tmpr_c > 0 AND isfinite(avg_tmpr_c))
    SELECT TIMESTAMP '{run_start}' AS run_start, (SELECT count(*) FROM ({warehouse_sql})) AS warehouse_rows,
           (SELECT count(*) FROM records) AS hotel_rows, (SELECT count(*) FROM readings) AS weather_rows,
           (SELECT count(*) FROM matches) AS match_rows, (SELECT count(*) FROM valid) AS valid_bookings,
           (SELECT count(*) FROM stays) AS stay_rows)"""


def _refresh_warehouse(warehouse_sql: str, watermark: str) -> str:
    source_sql = f"SELECT {BOOKING_SELECT_LIST} FROM bookings UNION ALL SELECT {BOOKING_SELECT_LIST} FROM booking_changes"
    return upsert_sql(
        f"FROM ({source_sql}) WHERE date_time >= TIMESTAMP '{watermark}' AND {HAS_COMPLETE_KEY}",
        warehouse_sql,
    )


_SECOND_WAREHOUSE = _refresh_warehouse(BOOKING_UPSERT_RESTART, "2024-02-15")
_ALL_READINGS = (
    f"FROM weather UNION ALL BY NAME FROM ({DECODED_MESSAGES}) WHERE NOT malformed"
)

LAKEHOUSE_REFRESH = " UNION ALL ".join(
    [
        _stored_counts(
            "2024-02-15", BOOKING_UPSERT_RESTART, HOTEL_CLEAN_LOAD, "FROM weather"
        ),
        _stored_counts(
            "2024-03-15", _SECOND_WAREHOUSE, HOTEL_DELIVERY_APPEND, _ALL_READINGS
        ),
        _stored_counts(
            "2024-03-16",
            _refresh_warehouse(_SECOND_WAREHOUSE, "2024-03-15"),
            HOTEL_DELIVERY_APPEND,
            _ALL_READINGS,
        ),
    ]
)
