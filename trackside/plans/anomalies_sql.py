"""DuckDB reference SQL for the history and rolling mean queries, using plain windows partitioned by route."""

from trackside.plans.common_sql import (
    STOP_ORDER,
    UPDATES_WITH_DEFAULTS,
    delay_label_sql,
)

_SCORES_CTE = f"""
    WITH events AS (SELECT DISTINCT * FROM ({UPDATES_WITH_DEFAULTS})),
    histories AS (
        SELECT *, count(*) OVER history AS n, sum(arrival_delay) OVER history AS total,
               sum(CAST(arrival_delay AS HUGEINT) * arrival_delay) OVER history AS squares,
               first_value(arrival_delay) OVER history AS oldest_delay,
               last_value(arrival_delay) OVER history AS newest_delay
        FROM events
        WINDOW history AS (PARTITION BY route_id ORDER BY {STOP_ORDER} ROWS BETWEEN 199 PRECEDING AND 1 PRECEDING)),
    moments AS (
        SELECT *, CASE WHEN n >= 49 THEN CAST(CAST(total AS BIGINT) AS DOUBLE) / n END AS predicted_delay,
               CASE WHEN n >= 49 THEN n * squares - total * total END AS spread, n * arrival_delay - total AS gap
        FROM histories),
    scores AS (
        SELECT *, abs(arrival_delay - predicted_delay) AS residual, sqrt(spread) / n AS sigma,
               coalesce(spread > 0 AND gap * gap > 9 * spread, false) AS is_anomaly
        FROM moments),
    page AS (SELECT * FROM scores ORDER BY residual DESC NULLS LAST, {STOP_ORDER} LIMIT 500)"""

HISTORY_SUMMARIES = f"""{_SCORES_CTE}
    SELECT record_id, stop_index, route_id, arrival_delay, CAST(n AS INT) AS history_size, oldest_delay, newest_delay,
           CAST(total AS BIGINT) AS history_sum, n >= 49 AS is_ready
    FROM histories"""

FINAL_HISTORIES = f"""{_SCORES_CTE}
    SELECT route_id, count(*) AS observations,
           list(arrival_delay ORDER BY {STOP_ORDER})[greatest(count(*) - 199, 1):] AS history,
           count(*) >= 50 AS is_ready
    FROM events GROUP BY route_id"""

ROLLING_MEAN_SCORES = f"""{_SCORES_CTE}
    SELECT record_id, stop_index, route_id, arrival_delay, predicted_delay, residual, sigma, is_anomaly FROM scores"""

TOP_RESIDUALS = f"""{_SCORES_CTE}
    SELECT record_id, stop_index, route_id, trip_id, stop_id, arrival_delay, predicted_delay, residual, is_anomaly
    FROM page ORDER BY residual DESC NULLS LAST, {STOP_ORDER}"""

PAGE_SUMMARY = f"""{_SCORES_CTE}
    SELECT *, CASE WHEN scored = 0 THEN '—' ELSE printf('%.1f%%', 100 * anomalies / scored) END AS anomaly_rate
    FROM (SELECT count(*) AS events, count(predicted_delay) AS scored, count(*) FILTER (is_anomaly) AS anomalies
          FROM page)"""

FLAGGED_BY_ROUTE = f"""{_SCORES_CTE}
    SELECT route_id, count(*) AS anomalies FROM page WHERE is_anomaly
    GROUP BY route_id ORDER BY anomalies DESC, route_id"""

SCORED_EVENTS = f"""{_SCORES_CTE}
    SELECT record_id, stop_index, CASE WHEN is_anomaly THEN '🚨' ELSE '' END AS marker, route_id, trip_id, stop_id,
           {delay_label_sql("arrival_delay")} AS delay, {delay_label_sql("trunc(predicted_delay)")} AS predicted,
           printf('%.1f', residual) AS residual_text
    FROM page WHERE predicted_delay IS NOT NULL"""

FLAGGED_EVENTS = f"SELECT * EXCLUDE (marker) FROM ({SCORED_EVENTS}) WHERE marker <> ''"

THRESHOLD_SWEEP = f"""{_SCORES_CTE}
    SELECT *, anomalies / nullif(scored, 0) AS anomaly_share
    FROM (SELECT route_id, multiplier, count(*) AS events, count(predicted_delay) AS scored,
                 count(*) FILTER (spread > 0 AND gap * gap > multiplier * multiplier * spread) AS anomalies
          FROM (SELECT *, unnest([2, 3, 4, 5]) AS multiplier FROM scores) GROUP BY ALL)"""

EPISODES = f"""{_SCORES_CTE},
    gaps AS (
        SELECT *, epoch_us(ingest_ts) - lag(epoch_us(ingest_ts)) OVER (PARTITION BY route_id ORDER BY {STOP_ORDER})
               AS quiet
        FROM scores WHERE is_anomaly),
    numbered AS (
        SELECT *, count(*) FILTER (quiet > 600000000) OVER (PARTITION BY route_id ORDER BY {STOP_ORDER}) AS episode
        FROM gaps)
    SELECT route_id, make_timestamp(epoch_us(min(ingest_ts))) AS first_ts,
           make_timestamp(epoch_us(max(ingest_ts))) AS last_ts, count(*) AS anomalies,
           count(DISTINCT trip_id) AS trips, max(residual) AS max_residual
    FROM numbered GROUP BY route_id, episode"""
