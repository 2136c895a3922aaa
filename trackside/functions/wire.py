"""Conversion between GTFS-realtime protobuf messages and Spark structs, in Arrow batches.

Missing fields become null. A payload is invalid, and decodes to a null struct, if it is null, fails to parse, contains
a non-UTF-8 string, or contains an unsigned integer that overflows the signed type of the same width.

The protobuf runtime validates each message and reserializes it in canonical form: known fields only, in ascending
order. Columns are then extracted from those bytes with numpy, which is several times faster than per-message access.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from trackside.functions.memory import reuse_freed_memory
from trackside.schemas import BYTES, ENTITY, INT, SNAPSHOT, STATUSES, struct

# The subset of the GTFS-realtime schema that the jobs read, keyed by message name and field number.
_MESSAGES = {
    "Snapshot": {1: "Header header", 2: "repeated Entity entity"},
    "Header": {
        1: "string version",
        2: "Incrementality incrementality",
        3: "uint64 timestamp",
    },
    "Entity": {
        1: "string id",
        2: "bool is_deleted",
        3: "TripUpdate trip_update",
        4: "Vehicle vehicle",
    },
    "TripUpdate": {1: "Trip trip", 2: "repeated StopTimeUpdate stop_time_update"},
    "StopTimeUpdate": {
        1: "uint32 stop_sequence",
        2: "Event arrival",
        3: "Event departure",
        4: "string stop_id",
    },
    "Event": {1: "int32 delay", 2: "int64 time"},
    "Vehicle": {
        1: "Trip trip",
        3: "uint32 current_stop_sequence",
        4: "Status current_status",
        5: "uint64 timestamp",
        7: "string stop_id",
    },
    "Trip": {
        1: "string trip_id",
        2: "string start_time",
        3: "string start_date",
        5: "string route_id",
    },
    # Schemas for shallow parsing: a snapshot with its entities left as raw bytes, and an arbitrary message.
    "Envelope": {2: "repeated bytes entity"},
    "Opaque": {},
}
_ENUMS = {"Incrementality": (0, 1), "Status": STATUSES}
_SIGN_BITS = {"uint32": 31, "uint64": 63}
_LENGTH_DELIMITED = 2
# Batches of large snapshots are decoded in chunks of about this size to bound the size of temporary arrays.
_CHUNK_BYTES = 4 * 2**20


def _build_message_class(name: str) -> type:
    """Build a protobuf message class. Edition 2023 keeps proto2's field presence and adds UTF-8 validation."""
    try:
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
    except ImportError as error:
        raise ImportError(
            "reading and writing feed bytes needs the protobuf package on the executors"
        ) from error

    file_proto = descriptor_pb2.FileDescriptorProto(
        name="feed.proto", syntax="editions", edition="EDITION_2023"
    )
    file_proto.options.features.enum_type = descriptor_pb2.FeatureSet.CLOSED
    for enum, numbers in _ENUMS.items():
        file_proto.enum_type.add(
            name=enum,
            value=[{"name": f"{enum}{number}", "number": number} for number in numbers],
        )
    for message_name, fields in _MESSAGES.items():
        message_proto = file_proto.message_type.add(name=message_name)
        for number, declaration in fields.items():
            *repeated, field_type, field_name = declaration.split()
            type_args = (
                {"type": f"TYPE_{field_type.upper()}"}
                if field_type.islower()
                else {"type_name": f".{field_type}"}
            )
            label = "LABEL_REPEATED" if repeated else "LABEL_OPTIONAL"
            message_proto.field.add(
                name=field_name, number=number, label=label, **type_args
            )
    return message_factory.GetMessages([file_proto], descriptor_pool.DescriptorPool())[
        name
    ]


def _canonicalize(values: pa.Array, message_class: type) -> Iterator[bytes | None]:
    """Yield each value reserialized in canonical form, or None if it is null or fails to parse."""
    from google.protobuf.message import DecodeError

    for value in values.to_numpy(zero_copy_only=False):
        try:
            message = message_class.FromString(value or b"")
        except DecodeError:
            yield None
        else:
            message.DiscardUnknownFields()
            yield None if value is None else message.SerializePartialToString()


def _read_varints(data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the varints at the ``start`` offsets and return their values and end offsets."""
    value = np.zeros_like(start)
    end = start.copy()
    pending = np.arange(len(start))
    shift = 0
    while pending.size:
        next_bytes = data[end[pending]].astype(np.int64)
        value[pending] |= (next_bytes & 0x7F) << shift
        end[pending] += 1
        pending = pending[next_bytes > 0x7F]
        shift = shift + 7
    return value, end


def _read_field(
    data: np.ndarray, cursor: np.ndarray, end: np.ndarray, field_number: int
) -> np.ndarray:
    """Advance each cursor past a field and return the message index, varint and payload offset of each occurrence."""
    matches = [np.empty((3, 0), np.int64)]
    rows = np.arange(len(cursor))
    while (
        rows := rows[
            (cursor[rows] < end[rows]) & (data[cursor[rows]] >> 3 == field_number)
        ]
    ).size:
        value, payload_start = _read_varints(data, cursor[rows] + 1)
        cursor[rows] = payload_start + value * (
            data[cursor[rows]] & 7 == _LENGTH_DELIMITED
        )
        matches.append(np.stack([rows, value, payload_start]))
    occurrences = np.hstack(matches)
    return occurrences[:, np.argsort(occurrences[0], kind="stable")]


def _read_strings(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(
        np.append(np.column_stack([start, start + length]), len(data))
    )
    strings_and_gaps = pa.Array.from_buffers(
        pa.large_binary(), 2 * len(start), [None, offsets, pa.py_buffer(data)]
    )
    return strings_and_gaps.take(2 * np.arange(len(start)))


def _read_structs(
    data: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    message_name: str,
    arrow_type: pa.StructType | None,
) -> tuple[pa.Array | None, np.ndarray]:
    """Return the ``arrow_type`` fields of the canonical messages at ``data[start:end]``, and an overflow mask."""
    cursor = start.copy()
    columns = {}
    overflows = np.zeros(len(start), bool)
    selected_types = {
        field.name: getattr(field.type, "value_type", field.type)
        for field in arrow_type or ()
    }
    for number, declaration in _MESSAGES[message_name].items():
        *repeated, field_type, name = declaration.split()
        rows, value, offset = _read_field(data, cursor, end, number)
        if field_type in _MESSAGES:
            items, nested_overflows = _read_structs(
                data, offset, offset + value, field_type, selected_types.get(name)
            )
            overflows[rows[nested_overflows]] = True
        elif field_type in _SIGN_BITS:
            overflows[rows[value >> _SIGN_BITS[field_type] != 0]] = True
        if name not in selected_types:
            continue
        if field_type in ("string", "bytes"):
            items = _read_strings(data, offset, value)
        elif field_type not in _MESSAGES:
            items = pa.array(
                value.astype(np.int32) if field_type.endswith("32") else value
            )
        row_offsets = np.searchsorted(rows, np.arange(len(start) + 1))
        if repeated:
            columns[name] = pa.ListArray.from_arrays(row_offsets, items)
        else:
            columns[name] = items.take(
                pa.array(row_offsets[:-1], mask=np.diff(row_offsets) == 0)
            )
    return (
        pa.StructArray.from_arrays(columns.values(), list(columns)) if columns else None
    ), overflows


def _decode(value: Column | str, message_name: str, schema: StructType) -> Column:
    arrow_type = to_arrow_type(schema)

    def decode_chunk(chunk: pa.Array, message_class: type) -> pa.Array:
        values = list(_canonicalize(chunk, message_class))
        offsets = np.cumsum([0, *(len(value or b"") for value in values)])
        data = np.frombuffer(b"".join([*filter(None, values), b"\0"]), np.uint8)
        structs, overflows = _read_structs(
            data, offsets[:-1], offsets[1:], message_name, arrow_type
        )
        is_invalid = overflows | np.array([value is None for value in values], bool)
        return structs.cast(arrow_type).take(
            pa.array(np.arange(len(values)), mask=is_invalid)
        )

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reuse_freed_memory()
        message_class = _build_message_class(message_name)
        for batch in batches:
            chunk_rows = len(batch) // (batch.nbytes // _CHUNK_BYTES + 1) + 1
            starts = range(0, len(batch) + 1, chunk_rows)
            yield pa.concat_arrays(
                [
                    decode_chunk(batch.slice(start, chunk_rows), message_class)
                    for start in starts
                ]
            )

    # Marked nondeterministic only to keep the optimizer from repeating the decode in every filter on its result.
    return F.arrow_udf(decode, schema).asNondeterministic()(value)


def decode_entity(value: Column | str, schema: StructType = ENTITY) -> Column:
    """Decode the entity in ``value``. A narrower ``schema`` transfers less data without changing validation."""
    return _decode(value, "Entity", schema)


def decode_snapshot(body: Column | str, schema: StructType = SNAPSHOT) -> Column:
    """Decode the snapshot in ``body``. A narrower ``schema`` transfers less data without changing validation."""
    return _decode(body, "Snapshot", schema)


def extract_entities(body: Column | str) -> Column:
    """Extract the raw bytes of each entity in a snapshot, including fields that no job reads."""
    return _decode(body, "Envelope", struct(entity=ArrayType(BYTES)))["entity"]


def field_numbers(value: Column | str) -> Column:
    """Return the distinct top-level field numbers of a well-formed message, in ascending order."""

    def list_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from google.protobuf.unknown_fields import UnknownFieldSet

        parse = _build_message_class("Opaque").FromString
        for batch in batches:
            field_sets = (
                UnknownFieldSet(parse(data))
                for data in batch.to_numpy(zero_copy_only=False)
            )
            yield pa.array(
                [
                    sorted({field.field_number for field in fields})
                    for fields in field_sets
                ],
                pa.list_(pa.int32()),
            )

    return F.arrow_udf(list_fields, ArrayType(INT))(value)


def encode_entity(entity: Column) -> Column:
    """Serialize an entity struct to protobuf bytes, returning null if an unsigned field is negative.

    Null fields, null array elements and unknown status values are omitted.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        entity_class = _build_message_class("Entity")
        for batch in batches:
            json_rows = batch.to_numpy(zero_copy_only=False)
            values = [
                row and entity_class(**json.loads(row)).SerializePartialToString()
                for row in json_rows
            ]
            yield pa.array(values, pa.binary())

    vehicle = entity["vehicle"]
    stops = entity["trip_update"]["stop_time_update"]
    status = F.when(
        vehicle["current_status"].isin(*STATUSES), vehicle["current_status"]
    )
    min_unsigned = F.least(
        vehicle["current_stop_sequence"],
        vehicle["timestamp"],
        F.array_min(stops["stop_sequence"]),
    )
    sanitized = entity.withField("vehicle.current_status", status)
    sanitized = sanitized.withField(
        "trip_update.stop_time_update", F.array_compact(stops)
    )
    return F.arrow_udf(encode, BYTES)(
        F.when(min_unsigned.isNull() | (min_unsigned >= 0), F.to_json(sanitized))
    )
