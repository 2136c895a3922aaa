"""Synthetic input rows for tests, including deliberately corrupted bytes. None of it is real feed data."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.wire_by_hand import encode, field
from trackside.schemas import INPUT_TABLES

START = datetime(2025, 3, 6, 17, tzinfo=UTC)
START_SECOND = int(START.timestamp())
INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1

MALFORMED_ENTITIES = [
    b"\x0a\x05ab",
    b"<html>busy</html>",
    b"\x00\x01",
    field(1, b"\xff\xfe"),
    field(4, field(3, 2**31)),
    field(4, field(5, 2**63)),
    field(3, field(2, field(1, 2**32 - 1))),
    field(3, field(1, field(2, b"\xc3"))) + field(4, b""),
]
EDGE_CASE_ENTITIES = [
    b"",
    field(1, "alert") + field(5, field(10, "no service")),
    field(4, field(4, 7) + field(7, "S1")) + field(1000, b"\xff" * 300),
    field(4, field(7, "S1")) + field(1, "merged") + field(4, field(5, 9)),
    field(1, 5) + field(2, 0) + field(3, b"") + field(4, b""),
    field(3, field(2, b"") + field(2, field(2, field(1, -1)))),
]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def position(record_id: int, seconds: float, **fields) -> dict:
    defaults = {
        "id": "E1",
        "trip_id": "T1",
        "route_id": "R1",
        "start_date": "20250306",
        "stop_id": "S1",
    }
    event_fields = {"current_status": 1, "event_timestamp": START_SECOND + int(seconds)}
    return {
        "record_id": record_id,
        "ingest_ts": at(seconds),
        **defaults,
        **event_fields,
        **fields,
    }


def update(record_id: int, seconds: float, **fields) -> dict:
    defaults = {
        "stop_index": 0,
        "trip_id": "T1",
        "route_id": "R1",
        "start_date": "20250306",
        "stop_id": "S1",
    }
    return {
        "record_id": record_id,
        "ingest_ts": at(seconds),
        **defaults,
        "arrival_delay": 0,
        **fields,
    }


def make_vehicle_entity(trip_id: str = "T1", stop_id: str = "S1", **fields) -> bytes:
    trip = {"trip_id": trip_id, "route_id": "R1"}
    return encode(
        {"id": f"v-{trip_id}", "vehicle": {"trip": trip, "stop_id": stop_id, **fields}}
    )


def make_update_entity(
    *delays: int, trip_id: str = "T1", route_id: str = "R1"
) -> bytes:
    stops = [
        {"stop_id": f"S{number}", "arrival": {"delay": delay}}
        for number, delay in enumerate(delays, start=1)
    ]
    trip = {"trip_id": trip_id, "route_id": route_id}
    return encode(
        {"id": f"u-{trip_id}", "trip_update": {"trip": trip, "stop_time_update": stops}}
    )


def record(record_id: int, seconds: float, value: bytes | None) -> dict:
    return {"record_id": record_id, "ingest_ts": at(seconds), "value": value}


def make_snapshot(*entities: bytes, timestamp: int | None = START_SECOND) -> bytes:
    header = encode({"version": "2.0", "timestamp": timestamp}, "Header")
    return field(1, header) + b"".join(field(2, entity) for entity in entities)


def make_fetch(
    fetch_id: int,
    poll_id: int,
    feed_id: int,
    body: bytes | None,
    status=200,
    attempt=1,
    **fields,
) -> dict:
    ids = {
        "fetch_id": fetch_id,
        "session_id": 1,
        "poll_id": poll_id,
        "feed_id": feed_id,
        "attempt": attempt,
    }
    return {
        **ids,
        "fetched_at": at(30 * poll_id + 5 * (attempt - 1)),
        "http_status": status,
        "body": body,
        **fields,
    }


def feed(feed_id: int, url: str = "https://feeds.invalid/rail") -> dict:
    return {"feed_id": feed_id, "feed_name": f"feed {feed_id}", "url": url}


def table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the input table ``name``. Missing columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name]))


def make_input_df(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(table(name, rows), INPUT_TABLES[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Tables that are not provided are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def add_stream_file(folder: Path, name: str, rows: list[dict]) -> str:
    """Atomically add a Parquet file with rows of the input table ``name`` to a streaming source directory."""
    folder.mkdir(exist_ok=True)
    pq.write_table(table(name, rows), folder / "_unfinished")
    (folder / "_unfinished").rename(folder / f"{len(list(folder.iterdir()))}.parquet")
    return str(folder)


class _RandomDataGenerator(random.Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def moment(self) -> float:
        """Return an offset in seconds on one of three days, usually minute-aligned so ties and exact ten-minute gaps are common."""
        day_offset = self.choice([-2 * 86400, -17.5 * 3600, 0, 0])
        return day_offset + 60 * self.randrange(70) + self.mostly(0, 1e-6, -1e-6, 0.5)

    def trip(self) -> dict:
        return {
            "trip_id": self.mostly(
                self.choice(["T1", f"T{self.randrange(25)}"]),
                None,
                "",
                "t1",
                "T1 ",
                "Zürich😀",
            ),
            "route_id": self.mostly(
                self.choice(["X1", "X1", "A2", "flat", "B3"]),
                None,
                "",
                "x1",
                "Ｘ",
                "😀",
            ),
            "start_date": self.mostly(
                self.choice(["20250306"] * 4 + ["20250305"]),
                None,
                "",
                "20250230",
                "2025036",
            ),
            "start_time": self.mostly(
                "08:00:00",
                None,
                "25:15:35",
                "7:05:00",
                "08:60:00",
                "08:00:00\n",
                "٠٨:00:00",
            ),
        }

    def stop(self, number: int) -> str | None:
        return self.mostly(f"S{number}", None, "", f"s{number}")

    def stop_number(self) -> int:
        return self.choice([1, 1, self.randrange(12), self.randrange(100, 112)])

    def event(self, route_id: str | None, seconds: float) -> dict:
        delay = self.mostly(
            self.choice([0, 60, 121, self.randrange(-200, 700)]),
            None,
            -60,
            300,
            3600,
            3601,
            -3601,
        )
        if self.random() < 0.004:
            delay = self.choice([INT_MAX, -INT_MAX - 1, 86400])
        time = self.mostly(
            START_SECOND + int(seconds) + 30 * self.randrange(-2, 40),
            None,
            0,
            -5,
            10**15,
        )
        return {"delay": 7 if route_id == "flat" else delay, "time": time}

    def stops(self, route_id: str | None, seconds: float) -> list[dict]:
        first_stop = self.stop_number()
        return [
            {
                "stop_sequence": self.mostly(number, None, 0, INT_MAX),
                "stop_id": "H06N" if number == 3 else self.stop(number),
                "arrival": self.mostly(self.event(route_id, seconds), None, {}),
                "departure": self.mostly(self.event(route_id, seconds), None, {}),
            }
            for number in range(first_stop, first_stop + self.randrange(6))
        ]

    def vehicle(self, seconds: float) -> dict:
        event_ts = (
            START_SECOND + int(seconds) + self.choice([0, 0, -60, -120, 300, 301])
        )
        return {
            "current_stop_sequence": self.mostly(self.randrange(9), None, INT_MAX),
            "stop_id": self.stop(self.stop_number()),
            "current_status": self.mostly(self.choice([0, 1, 1, 2]), None, 3, 7),
            "timestamp": self.mostly(
                event_ts, None, 0, 0, 0, self.choice([event_ts * 1000, LONG_MAX])
            ),
        }

    def entity(self, seconds: float, entity_type: str) -> dict:
        trip = self.trip()
        payload_types = self.mostly(
            [entity_type], [], ["vehicle", "trip_update"], ["vehicle"], ["trip_update"]
        )
        payloads = {
            "vehicle": {"trip": self.mostly(trip, None), **self.vehicle(seconds)},
            "trip_update": {
                "trip": self.mostly(trip, None),
                "stop_time_update": self.stops(trip["route_id"], seconds),
            },
        }
        entity_fields = {
            "id": self.mostly(f"E{self.randrange(9)}", None, ""),
            "is_deleted": self.mostly(None, True, False),
        }
        return {**entity_fields, **{name: payloads[name] for name in payload_types}}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        """Return the rows in random order, with a few duplicated once and one duplicated hundreds of times."""
        rows = rows + self.sample(rows, 30) + [self.choice(rows)] * (len(rows) // 3)
        return self.sample(rows, len(rows))


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table.

    The only invariants are that row ids and ingest times are never null, and rows with equal ids are duplicates.
    """
    rng = _RandomDataGenerator(seed)

    def sample_ids_and_times(count: int):
        return [
            (record_id, rng.moment())
            for record_id in rng.sample(range(-100, 10_000), count)
        ]

    positions = []
    updates = []
    entities = []
    fetches = []
    for record_id, seconds in sample_ids_and_times(900):
        vehicle = rng.vehicle(seconds)
        entity_fields = {
            "id": rng.mostly("E1", None, ""),
            "is_deleted": rng.mostly(None, True, False),
        }
        event_fields = {"event_timestamp": vehicle.pop("timestamp"), **vehicle}
        positions.append(
            position(record_id, seconds, **entity_fields, **rng.trip(), **event_fields)
        )
    for record_id, seconds in sample_ids_and_times(700):
        trip = rng.trip()
        for index, stop in enumerate(rng.stops(trip["route_id"], seconds)):
            events = {name: stop.pop(name) or {} for name in ("arrival", "departure")}
            flattened = {
                f"{name}_{key}": event.get(key)
                for name, event in events.items()
                for key in ("delay", "time")
            }
            flattened["arrival_delay"] = (
                7 if trip["route_id"] == "flat" else flattened["arrival_delay"]
            )
            updates.append(
                update(
                    record_id, seconds, stop_index=index, **trip, **stop, **flattened
                )
            )
    for record_id, seconds in sample_ids_and_times(500):
        entity = rng.entity(
            seconds, rng.choice(["vehicle", "trip_update", "trip_update"])
        )
        if "trip_update" in entity:
            stops = entity["trip_update"]["stop_time_update"]
            edge_case_stops = (
                None,
                [None, *stops, None],
                stops[::-1],
                [*stops, {"stop_sequence": -1}],
            )
            entity["trip_update"]["stop_time_update"] = rng.mostly(
                stops, *edge_case_stops
            )
        entities.append(
            {
                **record(record_id, seconds, None),
                "feed_id": rng.randrange(1, 4),
                **entity,
            }
        )

    def make_topic_records(entity_type: str) -> list[dict]:
        edge_cases = None, *MALFORMED_ENTITIES, *EDGE_CASE_ENTITIES
        return [
            record(
                record_id,
                seconds,
                rng.mostly(encode(rng.entity(seconds, entity_type)), *edge_cases),
            )
            for record_id, seconds in sample_ids_and_times(450)
        ]

    entity_pool = [
        encode(rng.entity(0, entity_type))
        for entity_type in ["vehicle", "trip_update"] * 12
    ] + EDGE_CASE_ENTITIES
    fetch_ids = iter(rng.sample(range(LONG_MAX - 5000, LONG_MAX), 1000))
    for poll_id, feed_id in (
        (poll_id, feed_id) for poll_id in range(60) for feed_id in (1, 2, 3, 9)
    ):
        for attempt in rng.mostly([1], [1, 2], [1, 2], [1, 1], [2], [1, 2, 3]):
            body = make_snapshot(
                *rng.choices(entity_pool, k=rng.randrange(9)),
                timestamp=rng.mostly(START_SECOND, 0, None),
            )
            body = rng.mostly(
                body,
                None,
                b"",
                body[:-3],
                body + field(2, rng.choice(MALFORMED_ENTITIES)),
            )
            body = b"<html>down</html>" if feed_id == 3 and poll_id > 12 else body
            status = rng.choice([200, 200, 200, 304, 400, None])
            overrides = {"fetched_at": at(600 * (poll_id // 2))}
            row = make_fetch(
                next(fetch_ids),
                poll_id,
                feed_id,
                body,
                status,
                attempt,
                session_id=poll_id // 50,
                **overrides,
            )
            fetches.append(row)
    return {
        "feed_sources": [feed(feed_id) for feed_id in (1, 2, 3, 4)],
        "feed_fetches": fetches,
        "vehicle_topic": make_topic_records("vehicle"),
        "update_topic": make_topic_records("trip_update"),
        "feed_entities": entities,
        "vehicle_positions": rng.with_copies(positions),
        "stop_updates": rng.with_copies(updates),
    }
