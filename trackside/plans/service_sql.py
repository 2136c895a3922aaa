"""DuckDB SQL equivalents of the service queries that have exact results."""

from trackside.plans.common_sql import (
    CALL_KEY,
    INGEST_HOUR,
    INGEST_SECOND,
    HAS_CALL_KEY,
    HAS_RUN_KEY,
    RUN_KEY,
    STOP_ORDER,
    parse_date_sql,
    latest_per_call_sql,
)

_FINAL_DELAYS = f"""
    SELECT coalesce(route_id, '') AS route_id, stop_id, {INGEST_HOUR} AS hour_of_day, arrival_delay AS delay
    FROM ({latest_per_call_sql("arrival_delay IS NOT NULL")})"""

_OBSERVED_ARRIVALS = f"""
    SELECT {CALL_KEY}, min(event_timestamp) AS arrival FROM vehicle_positions
    WHERE {HAS_CALL_KEY} AND current_status = 1 AND event_timestamp > 0 GROUP BY ALL"""

NEXT_ARRIVALS = f"""
    SELECT stop_id, CAST(row_number() OVER (PARTITION BY stop_id ORDER BY arrival_time, {RUN_KEY}) AS INT) AS place,
           {RUN_KEY}, route_id, arrival_delay, arrival_time - 1741284000 AS seconds_away
    FROM ({latest_per_call_sql("epoch_us(ingest_ts) <= 1741284000000000")})
    WHERE arrival_time >= 1741284000 QUALIFY place <= 3"""

PUNCTUALITY = f"""
    SELECT CASE grouping(route_id, hour_of_day) WHEN 0 THEN 'route_hour' WHEN 1 THEN 'route' ELSE 'all' END AS level,
           route_id, hour_of_day, count(*) AS calls, count(*) FILTER (delay < -60) AS early,
           count(*) FILTER (delay > 300) AS late, (calls - early - late) / calls AS on_time_share,
           avg(delay) AS mean_delay
    FROM ({_FINAL_DELAYS}) GROUP BY ROLLUP (route_id, hour_of_day) HAVING count(*) > 0"""

WORST_STOPS = f"""
    SELECT route_id, CAST(row_number() OVER (PARTITION BY route_id ORDER BY avg(delay) DESC, stop_id) AS INT) AS place,
           stop_id, count(*) AS calls, avg(delay) AS mean_delay, max(delay) AS max_delay
    FROM ({_FINAL_DELAYS}) GROUP BY route_id, stop_id QUALIFY place <= 3"""

HEADWAYS = f"""
    SELECT stop_id, count(*) AS headways, avg(gap) AS mean_headway, count(*) FILTER (gap < 120) AS bunched,
           sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait
    FROM (SELECT stop_id, arrival - lag(arrival) OVER (PARTITION BY stop_id ORDER BY arrival) AS gap FROM ({_OBSERVED_ARRIVALS}))
    WHERE gap <= 3600 GROUP BY stop_id"""

PREDICTION_ERRORS = f"""
    SELECT route_id, CAST(horizon // 60 AS INT) AS horizon_minutes, count(*) AS predictions, avg(miss) AS mean_error,
           avg(abs(miss)) AS mean_abs_error
    FROM (SELECT coalesce(route_id, '') AS route_id, arrival - {INGEST_SECOND} AS horizon,
                 arrival_time - arrival AS miss
          FROM (SELECT DISTINCT * FROM stop_updates WHERE arrival_time > 0) JOIN ({_OBSERVED_ARRIVALS}) USING ({CALL_KEY}))
    WHERE horizon BETWEEN 0 AND 3599 GROUP BY 1, 2"""

RUN_SUMMARIES = f"""
    SELECT {RUN_KEY}, count(*) FILTER (stop_index IS NULL) AS positions, count(stop_index) AS update_rows,
           make_timestamp(epoch_us(min(ingest_ts))) AS first_seen,
           make_timestamp(epoch_us(max(ingest_ts))) AS last_seen,
           count(DISTINCT stop_id) FILTER (stop_index IS NULL AND stop_id <> '') AS stops_seen,
           max(arrival_delay) AS max_delay,
           last(arrival_delay ORDER BY {STOP_ORDER}) FILTER (arrival_delay IS NOT NULL) AS final_delay
    FROM (SELECT * FROM vehicle_positions UNION BY NAME SELECT * FROM stop_updates) WHERE {HAS_RUN_KEY} GROUP BY {RUN_KEY}"""

START_TIMESTAMPS = f"""
    SELECT {RUN_KEY}, start_time,
           CASE WHEN year(day) BETWEEN 1970 AND 2999
                 AND regexp_full_match(start_time, '[0-9][0-9]?:[0-5][0-9]:[0-5][0-9]')
                THEN day + to_seconds(clock[1] * 3600 + clock[2] * 60 + clock[3]) END AS start_ts,
           positions
    FROM (SELECT {RUN_KEY}, start_time, count(DISTINCT record_id) AS positions, {parse_date_sql("start_date")} AS day,
                 TRY_CAST(string_split(start_time, ':') AS INT[]) AS clock
          FROM vehicle_positions GROUP BY {RUN_KEY}, start_time)"""

STALLS = f"""
    SELECT first(record_id ORDER BY ingest_ts, record_id) AS first_record_id, {CALL_KEY},
           make_timestamp(epoch_us(min(ingest_ts))) AS first_ts, make_timestamp(epoch_us(max(ingest_ts))) AS last_ts,
           count(*) AS positions
    FROM (SELECT *, row_number() OVER (PARTITION BY {RUN_KEY} ORDER BY ingest_ts, record_id)
                    - row_number() OVER (PARTITION BY {CALL_KEY} ORDER BY ingest_ts, record_id) AS stay
          FROM (SELECT DISTINCT * FROM vehicle_positions WHERE {HAS_CALL_KEY}))
    GROUP BY {CALL_KEY}, stay HAVING epoch_us(max(ingest_ts)) - epoch_us(min(ingest_ts)) >= 180000000"""
