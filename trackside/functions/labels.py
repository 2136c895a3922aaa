"""Display formatting for the live board and the anomaly page."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackside.functions.times import MINUTE
from trackside.schemas import APPROACHING, AT_STOP, IN_TRANSIT

# Display strings for the dashboard pages.
STATUS_LABELS = {
    APPROACHING: "🟡 Approaching",
    AT_STOP: "🔴 At Stop",
    IN_TRANSIT: "🟢 In Transit",
}
UNKNOWN_STATUS = "⚪ Unknown"
ANOMALY_MARKER = "🚨"
NO_VALUE = "—"
HEADINGS = {
    "marker": ANOMALY_MARKER,
    "route_id": "Route",
    "trip_id": "Trip ID",
    "current_stop_id": "Current Stop",
    "stop_id": "Stop",
    "status": "Status",
    "delay": "Delay",
    "time_to_stop": "Time to Stop",
    "predicted": "Predicted",
    "residual_text": "Residual (s)",
    "active_trips": "Active Trips",
}

# Arrivals less than this many seconds before or after the current time are displayed as "Now".
DUE_NOW_SECONDS = 30


def _whole_minutes(duration: Column) -> Column:
    return F.call_function("div", F.abs(duration), F.lit(MINUTE)).cast("string")


def status_label(status: Column) -> Column:
    """Map a vehicle status code to its icon and label."""
    labels = F.create_map(
        *(F.lit(item) for pair in STATUS_LABELS.items() for item in pair)
    )
    return F.coalesce(F.try_element_at(labels, status), F.lit(UNKNOWN_STATUS))


def delay_label(delay: Column) -> Column:
    """Format a delay in seconds, truncated toward zero, e.g. 'On time', '45s late' or '62m 0s early'."""
    delay_seconds = delay.try_cast("long")
    minutes_part = F.when(
        F.abs(delay_seconds) >= MINUTE,
        F.concat(_whole_minutes(delay_seconds), F.lit("m")),
    )
    seconds_part = F.concat((F.abs(delay_seconds) % MINUTE).cast("string"), F.lit("s"))
    direction = F.when(delay_seconds > 0, "late").otherwise("early")
    label = F.concat_ws(" ", minutes_part, seconds_part, direction)
    return (
        F.when(delay_seconds == 0, "On time")
        .when(delay_seconds.isNotNull(), label)
        .otherwise(NO_VALUE)
    )


def time_to_stop_label(arrival_time: Column, delay: Column, now: Column) -> Column:
    """Format ``arrival_time`` plus ``delay`` relative to ``now`` (Unix seconds), e.g. 'Now', 'in 3m' or '3m ago'."""
    # Cast to decimal to avoid overflow, since a feed may send any 64-bit timestamp.
    eta_seconds = arrival_time.cast("decimal(20,0)") + (
        F.coalesce(delay, F.lit(0)).cast("long") - now
    )
    return (
        F.when(F.abs(eta_seconds) < DUE_NOW_SECONDS, "Now")
        .when(
            eta_seconds > 0,
            F.concat(F.lit("in "), _whole_minutes(eta_seconds), F.lit("m")),
        )
        .when(eta_seconds < 0, F.concat(_whole_minutes(eta_seconds), F.lit("m ago")))
        .otherwise(NO_VALUE)
    )


def decimal_label(number: Column, unit: str = "") -> Column:
    """Format a double to one decimal place with no thousands separators, rounding its exact binary value half-even."""
    formatted = F.call_function("format_number", number, F.lit("0.0"))
    return F.coalesce(F.concat(formatted, F.lit(unit)), F.lit(NO_VALUE))


def anomaly_marker(is_anomaly: Column) -> Column:
    """Return the anomaly icon for flagged events, otherwise an empty string."""
    return F.when(is_anomaly, ANOMALY_MARKER).otherwise("")
