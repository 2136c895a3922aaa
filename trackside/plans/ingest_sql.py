"""DuckDB reference SQL for the queries on decoded entities."""

from trackside.plans.common_sql import parse_date_sql

_STOPS_CTE = """
    WITH stops AS (
        SELECT record_id, feed_id, id, trip_update.trip AS trip, unnest(trip_update.stop_time_update) AS stop,
               CAST(generate_subscripts(trip_update.stop_time_update, 1) - 1 AS INT) AS stop_index
        FROM feed_entities)"""

FLAT_STOPS = f"""{_STOPS_CTE}
    SELECT record_id, stop_index, coalesce(id, '') AS feed_entity_id, coalesce(trip.trip_id, '') AS trip_id,
           coalesce(trip.route_id, '') AS route_id, coalesce(trip.start_date, '') AS start_date,
           coalesce(stop.stop_sequence, 0) AS stop_sequence, coalesce(stop.stop_id, '') AS stop_id,
           coalesce(stop.arrival.delay, 0) AS arrival_delay, coalesce(stop.arrival.time, 0) AS arrival_time,
           coalesce(stop.departure.delay, 0) AS departure_delay, coalesce(stop.departure.time, 0) AS departure_time
    FROM stops"""

FORWARD_FILLED_DELAYS = f"""{_STOPS_CTE}
    SELECT record_id, stop_index, stop.stop_id AS stop_id, coalesce(stop.arrival.delay, carried) AS delay,
           CASE WHEN stop.arrival.delay IS NOT NULL THEN 'given' WHEN carried IS NOT NULL THEN 'carried'
                ELSE 'unknown' END AS source
    FROM (SELECT *, last_value(coalesce(stop.departure.delay, stop.arrival.delay) IGNORE NULLS) OVER (
              PARTITION BY record_id ORDER BY stop_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS carried
          FROM stops)"""

RULE_VIOLATIONS = f"""{_STOPS_CTE},
    dates AS (
        SELECT record_id, feed_id, unnest([trip_update.trip.start_date, vehicle.trip.start_date]) AS start_date
        FROM feed_entities)
    SELECT record_id, 'no_id' AS rule, feed_id FROM feed_entities WHERE coalesce(id, '') = ''
    UNION SELECT record_id, 'two_payloads', feed_id FROM feed_entities
        WHERE trip_update IS NOT NULL AND vehicle IS NOT NULL
    UNION SELECT record_id, 'no_trip', feed_id FROM feed_entities
        WHERE trip_update IS NOT NULL AND trip_update.trip IS NULL
    UNION SELECT record_id, 'unidentified_stop', feed_id FROM stops
        WHERE stop.stop_sequence IS NULL AND coalesce(stop.stop_id, '') = ''
    UNION SELECT record_id, 'unsorted_stops', a.feed_id FROM stops a JOIN stops b USING (record_id)
        WHERE a.stop_index < b.stop_index AND a.stop.stop_sequence > b.stop.stop_sequence
    UNION SELECT record_id, 'bad_start_date', feed_id FROM dates
        WHERE start_date IS NOT NULL AND ({parse_date_sql("start_date")}) IS NULL
    UNION SELECT record_id, 'bad_status', feed_id FROM feed_entities WHERE vehicle.current_status NOT IN (0, 1, 2)"""
