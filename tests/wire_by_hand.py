"""An unoptimized reference codec for feed messages, independent of the library and the protobuf runtime."""

MESSAGE_SCHEMAS = {
    "Snapshot": {1: ("header", "Header"), 2: ("entity", ["Entity"])},
    "Header": {
        1: ("version", "text"),
        2: ("incrementality", range(2)),
        3: ("timestamp", "u64"),
    },
    "Entity": {
        1: ("id", "text"),
        2: ("is_deleted", "flag"),
        3: ("trip_update", "Update"),
        4: ("vehicle", "Vehicle"),
    },
    "Update": {1: ("trip", "Trip"), 2: ("stop_time_update", ["Stop"])},
    "Stop": {
        1: ("stop_sequence", "u32"),
        2: ("arrival", "Event"),
        3: ("departure", "Event"),
        4: ("stop_id", "text"),
    },
    "Event": {1: ("delay", "i32"), 2: ("time", "i64")},
    "Vehicle": {
        1: ("trip", "Trip"),
        3: ("current_stop_sequence", "u32"),
        4: ("current_status", range(3)),
        5: ("timestamp", "u64"),
        7: ("stop_id", "text"),
    },
    "Trip": {
        1: ("trip_id", "text"),
        2: ("start_time", "text"),
        3: ("start_date", "text"),
        5: ("route_id", "text"),
    },
}
VARINT, FIXED64, PREFIXED, GROUP, GROUP_END, FIXED32 = range(6)


def encode_varint(value: int) -> bytes:
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def field(field_number: int, value: int | str | bytes) -> bytes:
    """Encode a single field in protobuf wire format."""
    if isinstance(value, int):
        return encode_varint(field_number * 8 + VARINT) + encode_varint(value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        encode_varint(field_number * 8 + PREFIXED)
        + encode_varint(len(payload))
        + payload
    )


def encode(message: dict, message_type: str = "Entity") -> bytes:
    """Serialize a message. Raises ValueError if an unsigned field is negative."""
    parts = []
    for field_number, (field_name, field_type) in MESSAGE_SCHEMAS[message_type].items():
        value = message.get(field_name)
        if value is None or (isinstance(field_type, range) and value not in field_type):
            continue
        if isinstance(field_type, list):
            parts += [
                field(field_number, encode(item, field_type[0]))
                for item in value
                if item is not None
            ]
        elif field_type in ("u32", "u64") and value < 0:
            raise ValueError(field_name)
        else:
            parts.append(
                field(
                    field_number,
                    (
                        encode(value, field_type)
                        if field_type in MESSAGE_SCHEMAS
                        else value
                    ),
                )
            )
    return b"".join(parts)


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    for size, byte in enumerate(data[pos : pos + 10], start=1):
        if byte < 128:
            return (
                sum(
                    digit % 128 << 7 * i
                    for i, digit in enumerate(data[pos : pos + size])
                )
                % 2**64,
                pos + size,
            )
    raise ValueError("unfinished number")


def split_fields(data: bytes) -> list[tuple[int, int, int | bytes | None]]:
    """Parse top-level fields as ``(field number, wire type, value)``. Raises ValueError on malformed input."""
    fields, open_groups, pos = [], [], 0
    while pos < len(data):
        tag, pos = _read_varint(data, pos)
        (field_number, wire_type), value, is_top_level = (
            divmod(tag, 8),
            None,
            not open_groups,
        )
        if wire_type == VARINT:
            value, pos = _read_varint(data, pos)
        elif wire_type in (PREFIXED, FIXED32, FIXED64):
            size, pos = (
                _read_varint(data, pos)
                if wire_type == PREFIXED
                else (4 if wire_type == FIXED32 else 8, pos)
            )
            value, pos = data[pos : pos + size], pos + size
        elif wire_type == GROUP:
            open_groups.append(field_number)
        elif (
            wire_type != GROUP_END or is_top_level or open_groups.pop() != field_number
        ):
            raise ValueError("stray wire type")
        if not 0 < field_number < 2**29 or pos > len(data):
            raise ValueError("malformed field")
        if is_top_level:
            fields.append((field_number, wire_type, value))
    if open_groups:
        raise ValueError("unfinished group")
    return fields


def _decode(data: bytes, message_type: str) -> dict:
    fields, message = split_fields(data), {}
    for field_number, (field_name, field_type) in MESSAGE_SCHEMAS[message_type].items():
        chunks = [
            value
            for number, wire_type, value in fields
            if (number, wire_type) == (field_number, PREFIXED)
        ]
        varints = [
            value
            for number, wire_type, value in fields
            if (number, wire_type) == (field_number, VARINT)
        ]
        if isinstance(field_type, list):
            values = [[_decode(chunk, field_type[0]) for chunk in chunks]]
        elif field_type in MESSAGE_SCHEMAS:
            # Each occurrence must be well formed on its own before they are merged into one message.
            merged_bytes = b"".join(chunk for chunk in chunks if split_fields(chunk))
            values = [_decode(merged_bytes, field_type)] if chunks else []
        elif field_type == "text":
            values = [chunk.decode() for chunk in chunks]
        elif field_type == "flag":
            values = [value != 0 for value in varints]
        elif isinstance(field_type, range):
            values = [value for value in varints if value in field_type]
        else:
            sign_bit = 2 ** (int(field_type[1:]) - 1)
            values = [
                (value + sign_bit) % (2 * sign_bit) - sign_bit for value in varints[-1:]
            ]
            if field_type.startswith("u") and values and values[0] < 0:
                raise ValueError(field_name)
        message[field_name] = values[-1] if values else None
    return message


def decode(data: bytes | None, message_type: str = "Entity") -> dict | None:
    """Deserialize a message, with None for missing singular fields. Return None for null or malformed input."""
    try:
        return None if data is None else _decode(data, message_type)
    except ValueError:
        return None


def extract_entity_bytes(body: bytes) -> list[bytes]:
    """Return the serialized bytes of each entity in a snapshot."""
    return [
        value
        for field_number, wire_type, value in split_fields(body)
        if (field_number, wire_type) == (2, PREFIXED)
    ]
