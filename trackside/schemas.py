"""Schemas, key columns and sort columns of the input and output tables.

Delays are in seconds, positive when late. Numeric columns named ``*_time`` or ``*timestamp`` are Unix epoch seconds.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
BYTES = BinaryType()
FLAG = BooleanType()
INSTANT = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

# A run is one trip on one service date; a call is that run's visit to one stop.
RUN_KEY = ("trip_id", "start_date")
CALL_KEY = (*RUN_KEY, "stop_id")

# Ingestion order of records, and of the stops within each record.
RECORD_ORDER = ("ingest_ts", "record_id")
STOP_ORDER = (*RECORD_ORDER, "stop_index")

VEHICLE_TOPIC = "vehicle-data"
UPDATE_TOPIC = "updates-data"
TOPIC_PAYLOADS = {VEHICLE_TOPIC: "vehicle", UPDATE_TOPIC: "trip_update"}

# Values of a vehicle's current_status.
APPROACHING, AT_STOP, IN_TRANSIT = 0, 1, 2
STATUSES = (APPROACHING, AT_STOP, IN_TRANSIT)


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``bases`` followed by the named nullable ``fields``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a struct of the named fields of ``schema``, in the order given."""
    return StructType([schema[name] for name in names])


TRIP = struct(trip_id=TEXT, route_id=TEXT, start_time=TEXT, start_date=TEXT)
STOP_EVENT = struct(delay=INT, time=LONG)
STOP_TIME_UPDATE = struct(
    stop_sequence=INT, stop_id=TEXT, arrival=STOP_EVENT, departure=STOP_EVENT
)
TRIP_UPDATE = struct(trip=TRIP, stop_time_update=ArrayType(STOP_TIME_UPDATE))
VEHICLE = struct(
    trip=TRIP,
    current_stop_sequence=INT,
    stop_id=TEXT,
    current_status=INT,
    timestamp=LONG,
)
ENTITY = struct(id=TEXT, is_deleted=FLAG, trip_update=TRIP_UPDATE, vehicle=VEHICLE)
HEADER = struct(version=TEXT, incrementality=INT, timestamp=LONG)
SNAPSHOT = struct(header=HEADER, entity=ArrayType(ENTITY))

PROCESSED_VEHICLE = struct(
    id=TEXT,
    is_deleted=FLAG,
    trip_id=TEXT,
    route_id=TEXT,
    start_time=TEXT,
    start_date=TEXT,
    stop_id=TEXT,
    current_stop_sequence=INT,
    current_status=INT,
    event_timestamp=LONG,
)
PROCESSED_STOP_UPDATES = struct(
    feed_entity_id=TEXT,
    trip_id=TEXT,
    route_id=TEXT,
    start_date=TEXT,
    stop_sequence=INT,
    stop_id=TEXT,
    arrival_delay=INT,
    arrival_time=LONG,
    departure_delay=INT,
    departure_time=LONG,
)
TRIP_TRACKING = struct(
    trip_id=TEXT,
    route_id=TEXT,
    start_date=TEXT,
    current_stop_id=TEXT,
    current_stop_sequence=INT,
    current_status=INT,
    arrival_delay=INT,
    departure_delay=INT,
    event_timestamp=LONG,
)
TRIP_DELAY_ANOMALIES = struct(
    record_id=LONG,
    stop_index=INT,
    ingest_ts=INSTANT,
    trip_id=TEXT,
    route_id=TEXT,
    start_date=TEXT,
    stop_id=TEXT,
    stop_sequence=INT,
    arrival_delay=INT,
    predicted_delay=DOUBLE,
    residual=DOUBLE,
    is_anomaly=FLAG,
)
OUTPUT_TABLES = {
    "processed_vehicle": PROCESSED_VEHICLE,
    "processed_stop_updates": PROCESSED_STOP_UPDATES,
    "trip_tracking": TRIP_TRACKING,
    "trip_delay_anomalies": TRIP_DELAY_ANOMALIES,
}
QUARANTINE = struct(
    topic=TEXT, record_id=LONG, ingest_ts=INSTANT, reason=TEXT, value=BYTES
)
# record_id and stop_index identify the last event added to the history.
ROUTE_HISTORIES = struct(
    route_id=TEXT,
    observations=LONG,
    history=ArrayType(INT),
    record_id=LONG,
    stop_index=INT,
)

FEED_SOURCES = struct(feed_id=LONG, feed_name=TEXT, url=TEXT)
FEED_FETCHES = struct(
    fetch_id=LONG,
    session_id=LONG,
    poll_id=LONG,
    feed_id=LONG,
    attempt=INT,
    fetched_at=INSTANT,
    http_status=INT,
    body=BYTES,
)
TOPIC_RECORD = struct(record_id=LONG, ingest_ts=INSTANT, value=BYTES)
FEED_ENTITIES = struct(struct(record_id=LONG, feed_id=LONG, ingest_ts=INSTANT), ENTITY)
VEHICLE_POSITIONS = struct(struct(record_id=LONG, ingest_ts=INSTANT), PROCESSED_VEHICLE)
STOP_UPDATES = struct(
    struct(record_id=LONG, stop_index=INT, ingest_ts=INSTANT), PROCESSED_STOP_UPDATES
)
INPUT_TABLES = {
    "feed_sources": FEED_SOURCES,
    "feed_fetches": FEED_FETCHES,
    "vehicle_topic": TOPIC_RECORD,
    "update_topic": TOPIC_RECORD,
    "feed_entities": FEED_ENTITIES,
    "vehicle_positions": VEHICLE_POSITIONS,
    "stop_updates": STOP_UPDATES,
}
