"""UTC date arithmetic independent of the session time zone, and parsers for the feed's date and time strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3600, 86400

_DATE_PATTERN = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"
_TIME_PATTERN = r"\A([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])\z"


def seconds(count: int) -> Column:
    """Return an interval literal of ``count`` seconds."""
    return F.expr(f"INTERVAL {count:d} SECONDS")


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``period_seconds`` since the Unix epoch."""
    return F.timestamp_seconds(
        period_number(timestamp, period_seconds) * period_seconds
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return F.pmod(period_number(timestamp, HOUR), F.lit(24)).cast("int")


def parse_service_date(date_str: Column) -> Column:
    """Parse a YYYYMMDD string, returning null if it is malformed or not a valid date."""
    return F.when(
        date_str.rlike(_DATE_PATTERN),
        F.regexp_replace(date_str, _DATE_PATTERN, "$1-$2-$3").try_cast("date"),
    )


def parse_start_timestamp(start_date: Column, start_time: Column) -> Column:
    """Parse a service date (1970 to 2999) and a time (hours may exceed 24) as a UTC timestamp, or null if invalid."""
    date = parse_service_date(start_date)
    hour, minute, second = (
        F.regexp_extract(start_time, _TIME_PATTERN, group).try_cast("int")
        for group in (1, 2, 3)
    )
    epoch_seconds = (
        F.unix_date(date).cast("long") * DAY + hour * HOUR + minute * MINUTE + second
    )
    return F.when(F.year(date).between(1970, 2999), F.timestamp_seconds(epoch_seconds))
