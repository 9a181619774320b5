"""DuckDB reference SQL for the queries in ``staypipe.plans.loads``."""

from staypipe.plans.terms_sql import BOOKING_SELECT_LIST, CHECK_IN_MONTH, count_where
from staypipe.schemas import BOOKING_COLUMNS

_RUN_START = "TIMESTAMP '2024-02-15 00:00:00'"
_INITIAL_WATERMARK = "TIMESTAMP '1900-01-01 00:00:00'"
_STORED_WATERMARK = "(SELECT start_time FROM load_control WHERE tablename = 'bookings')"
_WATERMARK = f"date_trunc('second', {_STORED_WATERMARK})"

HAS_COMPLETE_KEY = "id IS NOT NULL AND hotel_id IS NOT NULL"

PENDING_EXTRACT = f"SELECT * FROM bookings WHERE date_time >= {_WATERMARK}"


def _unmatched_target_sql(
    extract_sql: str, warehouse_sql: str = "FROM booking_warehouse"
) -> str:
    return f"SELECT * FROM ({warehouse_sql}) ANTI JOIN ({extract_sql}) USING (id, hotel_id)"


def upsert_sql(extract_sql: str, warehouse_sql: str = "FROM booking_warehouse") -> str:
    """Build a query for the warehouse contents after upserting the rows of ``extract_sql`` by key."""
    return f"SELECT {BOOKING_SELECT_LIST} FROM ({extract_sql}) UNION ALL {_unmatched_target_sql(extract_sql, warehouse_sql)}"


BOOKING_STAGING_LOAD = f"SELECT {BOOKING_SELECT_LIST} FROM bookings"

_FIRST_EXTRACT = f"SELECT * FROM bookings WHERE date_time >= {_INITIAL_WATERMARK}"

BOOKING_FIRST_LOAD = f"""
SELECT 'bookings' AS tablename, {_INITIAL_WATERMARK} AS old_start_time, {_RUN_START} AS start_time,
       (SELECT count(*) FROM bookings) AS staged_rows,
       (SELECT count(*) FROM ({_FIRST_EXTRACT})) AS extracted_rows,
       (SELECT count(*) FROM booking_warehouse) AS target_rows_before,
       (SELECT count(*) FROM ({_unmatched_target_sql(_FIRST_EXTRACT)})) AS kept_rows,
       (SELECT count(*) FROM ({upsert_sql(_FIRST_EXTRACT)})) AS target_rows_after"""

TARGET_REMAINDER = _unmatched_target_sql(PENDING_EXTRACT)

BOOKING_INCREMENTAL_UPSERT = upsert_sql(PENDING_EXTRACT)

BOOKING_UPSERT_RESTART = upsert_sql(f"{PENDING_EXTRACT} AND {HAS_COMPLETE_KEY}")

BOOKING_DATABASE_UPSERT = upsert_sql(
    f"SELECT * FROM booking_changes WHERE date_time >= {_WATERMARK}"
)

_RUNS = """
SELECT *, row_number() OVER (ORDER BY run_start) AS run
FROM (SELECT DISTINCT CAST(CAST(arrived_at AS DATE) + 1 AS TIMESTAMP) AS run_start FROM booking_changes)"""
_VISIBLE_TO_RUN = (
    f"arrived_at < run_start AND date_time >= lower_bound AND {HAS_COMPLETE_KEY}"
)

BOOKING_DAILY_CATCHUP = upsert_sql(f"""
SELECT * FROM (SELECT *, coalesce(lag(run_start) OVER (ORDER BY run), {_WATERMARK}) AS lower_bound FROM ({_RUNS}))
JOIN booking_changes ON {_VISIBLE_TO_RUN}
QUALIFY run = max(run) OVER (PARTITION BY id, hotel_id)""")

# Rows too old to be extracted cannot advance the watermark, so it is a running maximum over all arrived rows.
BOOKING_LOOKBACK_CATCHUP = f"""
WITH marks AS (
    SELECT *, greatest({_STORED_WATERMARK}, (
        SELECT max(least(date_time, run_start)) FROM booking_changes
        WHERE arrived_at < run_start AND date_time IS NOT NULL AND {HAS_COMPLETE_KEY})) AS new_watermark
    FROM ({_RUNS})
), runs AS (
    SELECT *, coalesce(lag(new_watermark) OVER (ORDER BY run), {_STORED_WATERMARK}) - INTERVAL 3 DAY AS lower_bound
    FROM marks
), loaded AS MATERIALIZED (
    SELECT id, hotel_id, run AS added FROM runs JOIN booking_changes ON {_VISIBLE_TO_RUN}
), lives AS MATERIALIZED (
    SELECT added, (
        SELECT min(later.added) FROM loaded later
        WHERE later.id = r.id AND later.hotel_id = r.hotel_id AND later.added > r.added) AS removed
    FROM (SELECT * FROM loaded UNION ALL SELECT id, hotel_id, 0 FROM booking_warehouse) r
)
SELECT run_start, lower_bound,
       (SELECT count(*) FROM lives WHERE added = run) AS extracted_rows,
       (SELECT count(*) FROM lives WHERE removed = run) AS replaced_rows,
       (SELECT count(*) FROM lives WHERE added <= run AND coalesce(removed > run, true)) AS target_rows,
       new_watermark
FROM runs"""

BOOKING_LATEST_MERGE = f"""
SELECT {BOOKING_SELECT_LIST} FROM (SELECT * FROM booking_changes UNION ALL BY NAME SELECT * FROM booking_warehouse)
WHERE {HAS_COMPLETE_KEY}
QUALIFY 1 = row_number() OVER (
    PARTITION BY id, hotel_id
    ORDER BY date_time DESC, arrived_at DESC, {", ".join(f"{name} DESC" for name in BOOKING_COLUMNS[3:])})"""

WATERMARK_CONTROL_UPDATE = f"""
WITH registered AS (
    SELECT * FROM load_control
    UNION ALL
    SELECT tablename, {_INITIAL_WATERMARK} FROM (VALUES ('booking_changes'), ('bookings')) sources(tablename)
    ANTI JOIN load_control USING (tablename)
), newest AS (
    SELECT max(least(date_trunc('second', date_time), {_RUN_START})) FROM bookings WHERE date_time IS NOT NULL
)
SELECT tablename,
       CASE tablename WHEN 'bookings' THEN greatest(start_time, (FROM newest)) ELSE start_time END AS start_time
FROM registered"""

HOTEL_COUNTS_REFRESH = f"""
SELECT hotel_id, {CHECK_IN_MONTH} AS check_in_month,
       {count_where("kind = 'before'")} AS rows_before, {count_where("kind = 'added'")} AS rows_added,
       {count_where("kind = 'removed'")} AS rows_removed, {count_where("kind = 'after'")} AS rows_after
FROM (
    SELECT 'before' AS kind, * FROM booking_warehouse
    UNION ALL SELECT 'added', * FROM ({PENDING_EXTRACT})
    UNION ALL SELECT 'removed', * FROM booking_warehouse SEMI JOIN ({PENDING_EXTRACT}) USING (id, hotel_id)
    UNION ALL SELECT 'after', * FROM ({BOOKING_INCREMENTAL_UPSERT})
) GROUP BY ALL"""

BOOKING_RANGE_EXTRACT = f"""
SELECT {BOOKING_SELECT_LIST}, CAST(coalesce(10 * (id - low) // (high - low + 1), 0) AS INTEGER) AS slice_no
FROM (
    SELECT *, CAST(min(id) OVER () AS HUGEINT) AS low, CAST(max(id) OVER () AS HUGEINT) AS high
    FROM ({PENDING_EXTRACT})
)"""

UPSERT_CHANGE_REPORT = f"""
WITH extracted AS (
    SELECT id, hotel_id, count(*) AS n, list_sort(list(row({BOOKING_SELECT_LIST}))) AS content
    FROM ({PENDING_EXTRACT}) WHERE {HAS_COMPLETE_KEY} GROUP BY id, hotel_id
), stored AS (
    SELECT id, hotel_id, count(*) AS n, list_sort(list(row({BOOKING_SELECT_LIST}))) AS content
    FROM booking_warehouse WHERE {HAS_COMPLETE_KEY} GROUP BY id, hotel_id
)
SELECT id, hotel_id,
       CASE WHEN s.n IS NULL THEN CASE WHEN id IN (SELECT id FROM stored) THEN 'moved' ELSE 'insert' END
            WHEN e.content IS NOT DISTINCT FROM s.content THEN 'unchanged' ELSE 'update' END AS action,
       e.n AS new_rows, coalesce(s.n, 0) AS old_rows
FROM extracted e LEFT JOIN stored s USING (id, hotel_id)"""

SOURCE_WAREHOUSE_DIFF = f"""
WITH source AS (SELECT * FROM bookings WHERE date_time IS NULL OR date_time < {_WATERMARK}),
     stored AS (SELECT * FROM booking_warehouse WHERE date_time IS NULL OR date_time < {_WATERMARK})
SELECT 'source_only' AS side, * FROM (FROM source EXCEPT FROM stored)
UNION ALL
SELECT 'warehouse_only', * FROM (FROM stored EXCEPT FROM source)"""

LATE_BOOKING_AUDIT = f"""
SELECT arrival_date, count(*) AS arrived_rows, {count_where("date_time IS NULL")} AS undated_rows,
       {count_where("date_time < arrival_date")} AS late_rows,
       {count_where("date_time < arrival_date - 3")} AS very_late_rows,
       {count_where("date_time > arrived_at")} AS future_rows,
       CAST(floor(max(epoch_us(arrived_at) - epoch_us(date_time)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM (SELECT *, CAST(arrived_at AS DATE) AS arrival_date FROM booking_changes) GROUP BY arrival_date"""

WAREHOUSE_RESYNC = f"""
WITH differing AS (
    (FROM bookings EXCEPT ALL FROM booking_warehouse) UNION ALL (FROM booking_warehouse EXCEPT ALL FROM bookings)
), drifted AS MATERIALIZED (
    SELECT DISTINCT id, hotel_id FROM differing ANTI JOIN ({PENDING_EXTRACT}) USING (id, hotel_id) WHERE {HAS_COMPLETE_KEY}
), incoming AS (
    FROM bookings SEMI JOIN drifted USING (id, hotel_id)
), outgoing AS (
    FROM booking_warehouse SEMI JOIN drifted USING (id, hotel_id)
)
SELECT *, 'kept' AS action FROM booking_warehouse ANTI JOIN drifted USING (id, hotel_id)
UNION ALL SELECT *, 'corrected' FROM incoming SEMI JOIN booking_warehouse USING (id, hotel_id)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN booking_warehouse USING (id, hotel_id)
UNION ALL SELECT *, 'deleted' FROM outgoing ANTI JOIN bookings USING (id, hotel_id)"""
