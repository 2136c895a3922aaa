"""DuckDB SQL batch queries that compute the final results of the monitoring streams."""

from trackside.plans.common_sql import (
    INGEST_SECOND,
    HAS_RUN_KEY,
    LATEST_POSITION_FIRST,
    POSITIONS_WITH_DEFAULTS,
    RUN_KEY,
)

_INGEST_TIMESTAMP = "make_timestamp(epoch_us(ingest_ts))"
_RUN_WINDOW = f"PARTITION BY {RUN_KEY} ORDER BY ingest_ts, record_id"

DELAY_WINDOWS = f"""
    SELECT coalesce(route_id, '') AS route_id,
           make_timestamp(CAST(floor({INGEST_SECOND} / 300) AS BIGINT) * 300000000) AS window_start,
           count(*) AS updates, avg(arrival_delay) AS mean_delay, max(arrival_delay) AS max_delay,
           avg(arrival_delay) > 300 AS is_alert
    FROM stop_updates WHERE arrival_delay IS NOT NULL GROUP BY 1, 2"""

ACTIVE_TRIPS = f"""
    SELECT coalesce(route_id, '') AS route_id,
           make_timestamp(CAST(floor({INGEST_SECOND} / 300) - back AS BIGINT) * 300000000) AS window_start,
           count(DISTINCT trip_id) AS active_trips
    FROM (SELECT *, unnest([0, 1]) AS back FROM vehicle_positions WHERE trip_id <> '') GROUP BY 1, 2"""

TRIP_SESSIONS = f"""
    WITH gaps AS (
        SELECT *, epoch_us(ingest_ts) - lag(epoch_us(ingest_ts)) OVER (PARTITION BY trip_id ORDER BY ingest_ts) AS quiet
        FROM (SELECT DISTINCT * FROM vehicle_positions WHERE trip_id <> '')),
    numbered AS (
        SELECT *, count(*) FILTER (quiet > 600000000) OVER (PARTITION BY trip_id ORDER BY ingest_ts) AS spell FROM gaps)
    SELECT trip_id, min({_INGEST_TIMESTAMP}) AS first_ts, max({_INGEST_TIMESTAMP}) AS last_ts, count(*) AS positions,
           count(DISTINCT nullif(stop_id, '')) AS stops
    FROM numbered GROUP BY trip_id, spell"""

DISTINCT_REPORTS = f"""
    SELECT record_id, {_INGEST_TIMESTAMP} AS ingest_ts, id, trip_id, route_id, start_date, stop_id, current_status,
           event_timestamp
    FROM vehicle_positions
    QUALIFY row_number() OVER (
        PARTITION BY id, {RUN_KEY}, stop_id, current_status, event_timestamp ORDER BY ingest_ts, record_id) = 1"""

TRANSITIONS = f"""
    WITH steps AS (
        SELECT record_id, {RUN_KEY}, {_INGEST_TIMESTAMP} AS ingest_ts, stop_id, current_status,
               lag(stop_id) OVER ({_RUN_WINDOW}) AS previous_stop_id,
               lag(current_status) OVER ({_RUN_WINDOW}) AS previous_status
        FROM (SELECT DISTINCT * FROM ({POSITIONS_WITH_DEFAULTS}) WHERE {HAS_RUN_KEY}))
    SELECT *, lag(ingest_ts) OVER ({_RUN_WINDOW}) AS previous_since
    FROM steps WHERE stop_id IS DISTINCT FROM previous_stop_id OR current_status <> previous_status"""

LATE_POSITIONS = f"""
    SELECT record_id, {RUN_KEY}, {_INGEST_TIMESTAMP} AS ingest_ts, event_timestamp,
           max(event_timestamp) OVER ({_RUN_WINDOW}) - event_timestamp AS seconds_behind
    FROM (SELECT DISTINCT * FROM vehicle_positions)
    WHERE {HAS_RUN_KEY} AND event_timestamp > 0 AND event_timestamp <= {INGEST_SECOND} + 300
    QUALIFY seconds_behind > 0"""

TRIP_STATES = f"""
    SELECT trip_id, record_id, route_id, start_date, stop_id AS current_stop_id, current_stop_sequence, current_status,
           event_timestamp
    FROM ({POSITIONS_WITH_DEFAULTS})
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {LATEST_POSITION_FIRST}) = 1"""
