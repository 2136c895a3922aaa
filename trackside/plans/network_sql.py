"""DuckDB SQL for the run times between stops and the edges used by the graph queries."""

from trackside.plans.common_sql import HAS_RUN_KEY, LATEST_STOP_FIRST, RUN_KEY

STOP_EDGES = """
    SELECT a.record_id, a.stop_index, a.ingest_ts, a.trip_id, a.start_date, a.stop_id AS from_stop,
           b.stop_id AS to_stop, CAST(b.arrival_delay AS BIGINT) - a.departure_delay AS gain,
           CASE WHEN a.departure_time > 0 AND a.departure_time < b.arrival_time
                THEN b.arrival_time - a.departure_time END AS seconds
    FROM stop_updates a JOIN stop_updates b ON a.record_id = b.record_id AND a.stop_index + 1 = b.stop_index
    WHERE a.stop_id <> '' AND b.stop_id <> '' AND a.stop_id <> b.stop_id"""

SEGMENT_TIMES = f"""
    SELECT from_stop, to_stop, count(*) AS runs, median(seconds) AS median_seconds, avg(gain) AS mean_delay_gain
    FROM (SELECT * FROM ({STOP_EDGES}) WHERE {HAS_RUN_KEY} AND seconds IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY {RUN_KEY}, from_stop, to_stop ORDER BY {LATEST_STOP_FIRST}) = 1)
    GROUP BY from_stop, to_stop"""
