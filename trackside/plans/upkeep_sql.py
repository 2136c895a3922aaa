"""DuckDB SQL batch queries that compute the final contents of the maintained tables."""

from trackside.plans.common_sql import (
    CALL_KEY,
    INGEST_DATE,
    HAS_CALL_KEY,
    LATEST_STOP_FIRST,
    POSITIONS_WITH_DEFAULTS,
    STOP_ORDER,
)

_PREDICTION_COLUMNS = "arrival_delay, arrival_time, departure_delay, departure_time"

EXPORTED_POSITIONS = (
    f"SELECT * EXCLUDE (record_id, ingest_ts) FROM ({POSITIONS_WITH_DEFAULTS})"
)

LATEST_PREDICTIONS = f"""
    SELECT {CALL_KEY}, record_id, route_id, {_PREDICTION_COLUMNS},
           make_timestamp(min(epoch_us(ingest_ts)) OVER (PARTITION BY {CALL_KEY})) AS first_seen,
           make_timestamp(epoch_us(ingest_ts)) AS last_seen
    FROM stop_updates WHERE {HAS_CALL_KEY}
    QUALIFY row_number() OVER (PARTITION BY {CALL_KEY} ORDER BY {LATEST_STOP_FIRST}) = 1"""

CURRENT_ENTITIES = """
    SELECT feed_id, id, record_id, make_timestamp(epoch_us(ingest_ts)) AS ingest_ts,
           trip_update IS NOT NULL AS has_trip_update, vehicle IS NOT NULL AS has_vehicle,
           coalesce(trip_update.trip.trip_id, vehicle.trip.trip_id) AS trip_id
    FROM (SELECT * FROM feed_entities WHERE id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY feed_id, id ORDER BY ingest_ts DESC, record_id DESC) = 1)
    WHERE is_deleted IS NOT TRUE"""

PREDICTION_VERSIONS = f"""
    WITH changes AS (
        SELECT *, [{_PREDICTION_COLUMNS}] IS DISTINCT FROM lag([{_PREDICTION_COLUMNS}]) OVER (PARTITION BY {CALL_KEY} ORDER BY {STOP_ORDER})
               AS changed
        FROM (SELECT DISTINCT * FROM stop_updates WHERE {HAS_CALL_KEY})),
    versions AS (
        SELECT {CALL_KEY}, version, {_PREDICTION_COLUMNS}, make_timestamp(epoch_us(min(ingest_ts))) AS valid_from,
               count(*) AS reports
        FROM (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY {CALL_KEY} ORDER BY {STOP_ORDER}) AS version
              FROM changes)
        GROUP BY ALL)
    SELECT {CALL_KEY}, CAST(version AS INT) AS version, {_PREDICTION_COLUMNS}, valid_from,
           lead(valid_from) OVER (PARTITION BY {CALL_KEY} ORDER BY version) AS valid_to, reports
    FROM versions"""

ARCHIVE_AUDIT = f"""
    SELECT {INGEST_DATE} AS ingest_date, CAST(sum(copies) AS BIGINT) AS rows_read, count(*) AS rows_written,
           count(DISTINCT record_id) AS records, CAST(sum(arrival_delay) AS BIGINT) AS delay_sum
    FROM (SELECT *, count(*) AS copies FROM stop_updates GROUP BY ALL) GROUP BY 1"""

QUALITY_PROFILE = f"""
    SELECT route_id, {INGEST_DATE} AS ingest_date, count(*) AS total_rows,
           count(*) - count(DISTINCT u) AS repeated_rows,
           count(*) FILTER (coalesce(trip_id, '') = '') AS no_trip,
           count(*) FILTER (coalesce(stop_id, '') = '') AS no_stop,
           count(*) FILTER (arrival_delay IS NULL) AS no_delay, count(*) FILTER (arrival_delay = 0) AS zero_delay,
           count(*) FILTER (arrival_delay > 3600 OR arrival_delay < -3600) AS extreme_delay,
           count(*) FILTER (coalesce(arrival_time, 0) <= 0) AS no_time,
           count(*) FILTER (departure_time > 0 AND departure_time < arrival_time) AS departs_first
    FROM stop_updates u GROUP BY 1, 2"""
