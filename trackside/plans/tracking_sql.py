"""DuckDB SQL equivalents of the tracking and board queries, computed by enumerating every matching pair."""

from trackside.plans.common_sql import (
    INGEST_SECOND,
    LATEST_POSITION_FIRST,
    POSITIONS_WITH_DEFAULTS,
    STOP_ORDER,
    UPDATES_WITH_DEFAULTS,
    delay_label_sql,
    wait_label_sql,
)

_MATCH_CONDITION = """p.trip_id = u.trip_id AND p.stop_id = u.stop_id
    AND abs(epoch_us(p.ingest_ts) - epoch_us(u.ingest_ts)) <= 600000000"""

_TRACKING_CTE = f"""
    WITH p AS ({POSITIONS_WITH_DEFAULTS}), u AS ({UPDATES_WITH_DEFAULTS}),
    board AS (
        SELECT p.*, u.arrival_delay, u.departure_delay FROM p JOIN u ON {_MATCH_CONDITION}
        QUALIFY row_number() OVER (PARTITION BY p.trip_id ORDER BY p.event_timestamp DESC, p.ingest_ts DESC,
            p.record_id DESC, u.ingest_ts DESC, u.record_id DESC, u.stop_index DESC) = 1),
    first_arrivals AS (
        SELECT trip_id, stop_id, first(arrival_time ORDER BY {STOP_ORDER}) AS scheduled_arrival FROM u GROUP BY ALL)"""

TRACKED_PAIRS = f"""{_TRACKING_CTE}
    SELECT p.trip_id, p.route_id, p.start_date, p.stop_id AS current_stop_id, current_stop_sequence, current_status,
           arrival_delay, departure_delay, event_timestamp
    FROM p JOIN u ON {_MATCH_CONDITION}"""

UNTRACKED_POSITIONS = f"""{_TRACKING_CTE}
    SELECT record_id, make_timestamp(epoch_us(ingest_ts)) AS ingest_ts, trip_id, route_id, stop_id
    FROM p ANTI JOIN u ON {_MATCH_CONDITION}"""

CURRENT_DELAYS = """
    SELECT p.record_id, p.trip_id, p.stop_id, u.record_id AS update_record_id, u.arrival_delay, u.departure_delay
    FROM vehicle_positions p LEFT JOIN (SELECT * FROM stop_updates WHERE trip_id <> '' AND stop_id <> '') u
      ON p.trip_id = u.trip_id AND p.stop_id = u.stop_id
     AND epoch_us(p.ingest_ts) - epoch_us(u.ingest_ts) BETWEEN 0 AND 600000000
    QUALIFY row_number() OVER (
        PARTITION BY p.record_id ORDER BY u.ingest_ts DESC, u.record_id DESC, u.stop_index DESC) = 1"""

MATCH_COVERAGE = f"""{_TRACKING_CTE},
    counted AS (
        SELECT p.row, p.route_id, count(u.record_id) AS matches,
               count(*) FILTER (p.start_date <> u.start_date) AS other_day
        FROM (SELECT *, row_number() OVER () AS row FROM p) p LEFT JOIN u ON {_MATCH_CONDITION} GROUP BY ALL)
    SELECT route_id, count(*) AS positions, count(*) FILTER (matches > 0) AS matched_positions,
           CAST(sum(matches) AS BIGINT) AS pairs, CAST(sum(other_day) AS BIGINT) AS other_day_pairs,
           max(matches) AS max_matches
    FROM counted GROUP BY route_id"""

_DISPLAY_COLUMNS = f"""
    route_id, trip_id, current_stop_id,
    CASE current_status WHEN 0 THEN '🟡 Approaching' WHEN 1 THEN '🔴 At Stop' WHEN 2 THEN '🟢 In Transit'
         ELSE '⚪ Unknown' END AS status,
    {delay_label_sql("arrival_delay")} AS delay,
    {wait_label_sql("(CAST(scheduled_arrival AS HUGEINT) + arrival_delay - 1741284000)")} AS time_to_stop"""

FORMATTED_BOARD = f"""{_TRACKING_CTE}
    SELECT {_DISPLAY_COLUMNS}
    FROM (SELECT *, stop_id AS current_stop_id FROM board JOIN first_arrivals USING (trip_id, stop_id))
    ORDER BY route_id, trip_id"""

WATCHED_ROUTES_BOARD = f"""{_TRACKING_CTE}
    SELECT route_id, trip_id, stop_id AS current_stop_id, current_status, arrival_delay, departure_delay,
           event_timestamp
    FROM board WHERE route_id IN ('X1', 'A2', 'B3', 'C4') ORDER BY route_id, trip_id"""

TRIPS_BY_ROUTE = f"""{_TRACKING_CTE}
    SELECT route_id, count(*) AS active_trips FROM board GROUP BY route_id ORDER BY active_trips DESC, route_id"""

BOARD_SUMMARY = f"""{_TRACKING_CTE}
    SELECT count(*) AS active_trips, count(DISTINCT route_id) AS routes,
           coalesce(list(DISTINCT route_id ORDER BY route_id), []) AS route_list
    FROM board"""

CURRENT_STOP_ARRIVALS = f"""{_TRACKING_CTE}
    SELECT trip_id, route_id, stop_id AS current_stop_id, event_timestamp, scheduled_arrival
    FROM (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {LATEST_POSITION_FIRST}) = 1)
    LEFT JOIN first_arrivals USING (trip_id, stop_id)"""

LABELS_AT_INGEST = f"""
    SELECT record_id, stop_index, {delay_label_sql("arrival_delay")} AS delay, {wait_label_sql("wait")} AS time_to_stop
    FROM (SELECT *, CAST(arrival_time AS HUGEINT) + coalesce(arrival_delay, 0) - {INGEST_SECOND} AS wait
          FROM stop_updates)"""
