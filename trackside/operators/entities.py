"""Decode topic records into entities and flatten them. All transformations support streaming and need no shuffle."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions.columns import is_blank, with_defaults
from trackside.functions.times import parse_service_date
from trackside.functions.wire import decode_entity, encode_entity
from trackside.schemas import (
    ENTITY,
    QUARANTINE,
    RECORD_ORDER,
    STATUSES,
    STOP_UPDATES,
    TEXT,
    TOPIC_PAYLOADS,
    VEHICLE_POSITIONS,
    select_fields,
)

# This charset maps every byte to a character, so arbitrary bytes can round-trip through a text-only channel.
BYTE_CHARSET = "ISO-8859-1"

_STOP_UPDATES_FIELD = "trip_update.stop_time_update"


def bytes_to_text(value: Column | str) -> Column:
    """Decode bytes to a string with one character per byte."""
    return F.decode(value, BYTE_CHARSET)


def text_to_bytes(text: Column | str) -> Column:
    """Encode the output of ``bytes_to_text`` back to the original bytes."""
    return F.encode(text, BYTE_CHARSET)


def decode_records(
    records: DataFrame, topic: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Decode the ``value`` of each record in ``topic``, given as bytes or as text from ``bytes_to_text``.

    Valid records contain the entity's ``id``, ``is_deleted`` and the topic's payload. Invalid records have a null
    payload, a rejection ``reason`` and the original ``value``. With ``strict``, malformed bytes fail the job instead.

    If ``topic`` is omitted, it is read from the ``topic`` column and both payload types are decoded in one pass.
    """
    topic_col = F.col("topic") if topic is None else F.lit(topic)
    topic_by_field = {
        TOPIC_PAYLOADS[name]: name
        for name in (TOPIC_PAYLOADS if topic is None else [topic])
    }
    fields = [name for name in ENTITY.names if name in topic_by_field]
    payloads = [
        F.when(topic_col == topic_by_field[name], F.col("entity")[name]).alias(name)
        for name in fields
    ]
    if records.schema["value"].dataType == TEXT:
        records = records.withColumn("value", text_to_bytes("value"))
    decoded = records.withColumn(
        "entity",
        decode_entity("value", select_fields(ENTITY, "id", "is_deleted", *fields)),
    )
    if strict:
        error_message = F.format_string(
            "record %d of %s is not a feed entity", "record_id", topic_col
        )
        decoded = decoded.filter(
            F.assert_true(F.col("entity").isNotNull(), error_message).isNull()
        )
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(F.col("entity").isNull(), "bad_bytes")
        .when(reduce(and_, (payload.isNull() for payload in payloads)), "wrong_kind")
    )
    return decoded.select(
        topic_col.alias("topic"),
        *RECORD_ORDER,
        "entity.id",
        "entity.is_deleted",
        *payloads,
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("value")).alias("value"),
    )


def get_rejected_records(decoded: DataFrame) -> DataFrame:
    """Return the invalid records from ``decode_records`` with their raw bytes and rejection reason."""
    return decoded.filter(F.col("reason").isNotNull()).select(*QUARANTINE.names)


def encode_records(entities: DataFrame) -> DataFrame:
    """Serialize decoded entities back to topic records."""
    return entities.select(
        *RECORD_ORDER, encode_entity(F.struct(*ENTITY.names)).alias("value")
    )


def vehicle_rows(entities: DataFrame, *, defaults: bool = True) -> DataFrame:
    """Flatten each vehicle entity into a position row. Missing fields stay null if ``defaults`` is false."""
    flat = entities.filter(F.col("vehicle").isNotNull()).select(
        *RECORD_ORDER, "id", "is_deleted", "vehicle.trip.*", "vehicle.*"
    )
    flat = flat.withColumnRenamed("timestamp", "event_timestamp").select(
        *VEHICLE_POSITIONS.names
    )
    return with_defaults(flat, *flat.columns) if defaults else flat


def stop_rows(entities: DataFrame, *, defaults: bool = True) -> DataFrame:
    """Explode trip updates into one prediction row per stop. Missing fields stay null if ``defaults`` is false."""
    stops = entities.select(
        *RECORD_ORDER,
        F.col("id").alias("feed_entity_id"),
        "trip_update.trip.*",
        F.posexplode(_STOP_UPDATES_FIELD).alias("stop_index", "stop"),
    )
    event_columns = (
        F.col(f"stop.{event}.{field}").alias(f"{event}_{field}")
        for event in ("arrival", "departure")
        for field in ("delay", "time")
    )
    flat = stops.select(
        "*", "stop.stop_sequence", "stop.stop_id", *event_columns
    ).select(*STOP_UPDATES.names)
    return with_defaults(flat, *flat.columns) if defaults else flat


def rule_violations(entities: DataFrame) -> DataFrame:
    """Validate entities against the feed format and return one row per entity and violated rule."""
    update = F.col("trip_update")
    vehicle = F.col("vehicle")
    stops = F.col(_STOP_UPDATES_FIELD)
    sequences = F.array_compact(stops["stop_sequence"])

    def has_invalid_date(payload: Column) -> Column:
        start_date = payload["trip"]["start_date"]
        return start_date.isNotNull() & parse_service_date(start_date).isNull()

    rules = {
        "no_id": is_blank(F.col("id")),
        "two_payloads": update.isNotNull() & vehicle.isNotNull(),
        "no_trip": update.isNotNull() & update["trip"].isNull(),
        "unidentified_stop": F.exists(
            stops,
            lambda stop: stop["stop_sequence"].isNull() & is_blank(stop["stop_id"]),
        ),
        "unsorted_stops": sequences != F.sort_array(sequences),
        "bad_start_date": has_invalid_date(update) | has_invalid_date(vehicle),
        "bad_status": ~vehicle["current_status"].isin(*STATUSES),
    }
    violations = F.array_compact(
        F.array(*(F.when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    return entities.select("record_id", F.explode(violations).alias("rule"), "feed_id")


def forward_fill_delays(entities: DataFrame) -> DataFrame:
    """Forward-fill missing arrival delays from the nearest preceding stop with a delay in the same trip update.

    The stop list is split after every stop that has a delay. That stop's departure delay, falling back to its arrival
    delay, is the fill value for the next segment.
    """
    stops = F.col(_STOP_UPDATES_FIELD)

    def get_fill_delay(stop: Column) -> Column:
        return F.coalesce(stop["departure"]["delay"], stop["arrival"]["delay"])

    def build_segment(prev_index: Column, last_index: Column) -> Column:
        return F.struct(
            (prev_index + 1).alias("first_index"),
            get_fill_delay(F.get(stops, prev_index)).alias("carried"),
            F.slice(stops, prev_index + 2, last_index - prev_index).alias("stops"),
        )

    boundaries = F.array_compact(
        F.transform(
            stops, lambda stop, idx: F.when(get_fill_delay(stop).isNotNull(), idx)
        )
    )
    segments = F.zip_with(
        F.array_prepend(boundaries, -1),
        F.array_append(boundaries, F.size(stops) - 1),
        build_segment,
    )
    reported = F.col("stop.arrival.delay")
    fill = F.col("carried")
    return (
        entities.select("record_id", F.inline(segments))
        .select(
            "record_id",
            "first_index",
            "carried",
            F.posexplode("stops").alias("offset", "stop"),
        )
        .select(
            "record_id",
            (F.col("first_index") + F.col("offset")).alias("stop_index"),
            "stop.stop_id",
            F.coalesce(reported, fill).alias("delay"),
            F.when(reported.isNotNull(), "given")
            .when(fill.isNull(), "unknown")
            .otherwise("carried")
            .alias("source"),
        )
    )
