"""DuckDB reference SQL for feed outages, the only fetch log query that needs no decoding."""

OUTAGES = """
    WITH polls AS (
        SELECT session_id, feed_id, poll_id, make_timestamp(epoch_us(min(fetched_at))) AS polled_at,
               count(*) FILTER (attempt IN (1, 2) AND http_status < 400) = 0 AS failed
        FROM feed_fetches GROUP BY ALL),
    placed AS (
        SELECT *, lead(polled_at) OVER feed AS next_at,
               row_number() OVER feed
               - row_number() OVER (PARTITION BY session_id, feed_id, failed ORDER BY polled_at, poll_id) AS stretch
        FROM polls WINDOW feed AS (PARTITION BY session_id, feed_id ORDER BY polled_at, poll_id))
    SELECT session_id, feed_id, first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id,
           min(polled_at) AS started_at, count(*) AS failed_polls,
           last(next_at ORDER BY polled_at, poll_id) AS recovered_at
    FROM placed WHERE failed GROUP BY session_id, feed_id, stretch"""
