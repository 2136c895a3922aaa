"""SQL fragments shared by the DuckDB reference queries."""

STOP_ORDER = "ingest_ts, record_id, stop_index"
LATEST_STOP_FIRST = "ingest_ts DESC, record_id DESC, stop_index DESC"
LATEST_POSITION_FIRST = "event_timestamp DESC, ingest_ts DESC, record_id DESC"

RUN_KEY = "trip_id, start_date"
CALL_KEY = f"{RUN_KEY}, stop_id"
HAS_RUN_KEY = "trip_id <> '' AND start_date <> ''"
HAS_CALL_KEY = f"{HAS_RUN_KEY} AND stop_id <> ''"

INGEST_SECOND = "CAST(floor(epoch_us(ingest_ts) / 1000000) AS BIGINT)"
INGEST_DATE = "CAST(make_timestamp(epoch_us(ingest_ts)) AS DATE)"
INGEST_HOUR = "CAST(hour(make_timestamp(epoch_us(ingest_ts))) AS INT)"

POSITIONS_WITH_DEFAULTS = """
    SELECT record_id, ingest_ts, coalesce(id, '') AS id, coalesce(is_deleted, false) AS is_deleted,
           coalesce(trip_id, '') AS trip_id, coalesce(route_id, '') AS route_id,
           coalesce(start_time, '') AS start_time, coalesce(start_date, '') AS start_date,
           coalesce(stop_id, '') AS stop_id, coalesce(current_stop_sequence, 0) AS current_stop_sequence,
           coalesce(current_status, 2) AS current_status, coalesce(event_timestamp, 0) AS event_timestamp
    FROM vehicle_positions"""

UPDATES_WITH_DEFAULTS = """
    SELECT record_id, stop_index, ingest_ts, coalesce(trip_id, '') AS trip_id, coalesce(route_id, '') AS route_id,
           coalesce(start_date, '') AS start_date, coalesce(stop_id, '') AS stop_id,
           coalesce(arrival_delay, 0) AS arrival_delay, coalesce(arrival_time, 0) AS arrival_time,
           coalesce(departure_delay, 0) AS departure_delay
    FROM stop_updates"""


def latest_per_call_sql(condition: str = "true") -> str:
    """Return SQL that selects the latest stop update satisfying ``condition`` for each call (trip, start date, stop)."""
    return f"""
        SELECT * FROM stop_updates WHERE {HAS_CALL_KEY} AND {condition}
        QUALIFY row_number() OVER (PARTITION BY {CALL_KEY} ORDER BY {LATEST_STOP_FIRST}) = 1"""


def delay_label_sql(seconds: str) -> str:
    """Return SQL that formats a delay in whole seconds as a board label."""
    abs_seconds = f"abs(CAST({seconds} AS BIGINT))"
    return f"""
        CASE WHEN {seconds} IS NULL THEN '—' WHEN {seconds} = 0 THEN 'On time'
             ELSE concat(CASE WHEN {abs_seconds} >= 60 THEN concat({abs_seconds} // 60, 'm ') END, {abs_seconds} % 60,
                         CASE WHEN {seconds} > 0 THEN 's late' ELSE 's early' END) END"""


def wait_label_sql(seconds: str) -> str:
    """Return SQL that formats the seconds until a train is due as a board label."""
    return f"""
        CASE WHEN {seconds} IS NULL THEN '—' WHEN abs({seconds}) < 30 THEN 'Now'
             WHEN {seconds} > 0 THEN concat('in ', {seconds} // 60, 'm')
             ELSE concat(abs({seconds}) // 60, 'm ago') END"""


def parse_date_sql(text: str) -> str:
    """Return SQL that parses ``text`` as a YYYYMMDD date, giving null if it is invalid or before year 1."""
    return f"""
        CASE WHEN regexp_full_match({text}, '[0-9]{{8}}') AND {text} >= '0001'
             THEN TRY_CAST(concat_ws('-', {text}[1:4], {text}[5:6], {text}[7:8]) AS DATE) END"""
