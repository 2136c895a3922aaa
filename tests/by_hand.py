"""Brute-force versions, in plain Python, of what the jobs compute."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow.parquet as pq

from tests import wire_by_hand


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def grouped(rows: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return groups


def _entities(topic: list[dict], payload: str) -> Iterator[tuple[dict, dict, dict]]:
    for record in topic:
        entity = wire_by_hand.decode(record["value"])
        if entity and entity[payload]:
            yield {
                **select_fields(record, "record_id", "ingest_ts"),
                **(entity[payload]["trip"] or {}),
            }, entity, entity[payload]


def flatten_positions(topic: list[dict]) -> list[dict]:
    """The flat positions in topic records, without defaults."""
    return [
        {
            **common,
            **select_fields(entity, "id", "is_deleted"),
            **vehicle,
            "event_timestamp": vehicle["timestamp"],
        }
        for common, entity, vehicle in _entities(topic, "vehicle")
    ]


def flatten_stop_updates(topic: list[dict]) -> list[dict]:
    """The flat stop updates in topic records, without defaults."""
    rows = []
    for common, entity, update in _entities(topic, "trip_update"):
        for index, stop in enumerate(update["stop_time_update"]):
            row = {
                **common,
                "stop_index": index,
                "feed_entity_id": entity["id"],
                **stop,
            }
            for event in ("arrival", "departure"):
                row.update(
                    {
                        f"{event}_{part}": (stop[event] or {}).get(part)
                        for part in ("delay", "time")
                    }
                )
            rows.append(row)
    return rows


def route_series(updates: list[dict]) -> dict[str, list[dict]]:
    """Each route's distinct stop updates in arrival order, with '' for a missing route and 0 for a missing delay."""
    distinct = {
        (row["ingest_ts"], row["record_id"], row["stop_index"]): row for row in updates
    }
    ordered = (row for _, row in sorted(distinct.items()))
    filled = (
        {
            **row,
            "route_id": row.get("route_id") or "",
            "arrival_delay": row["arrival_delay"] or 0,
        }
        for row in ordered
    )
    return grouped(filled, "route_id")


def with_histories(updates: list[dict]) -> Iterator[tuple[dict, list[int]]]:
    """Each event of ``route_series`` with the up to 199 delays before it."""
    for events in route_series(updates).values():
        delays = [event["arrival_delay"] for event in events]
        for place, event in enumerate(events):
            yield event, delays[max(place - 199, 0) : place]


def succeeded(fetch: dict) -> bool:
    return fetch["http_status"] is not None and fetch["http_status"] < 400


def select_fetches(data_dir: str) -> dict[tuple[int, int], dict | None]:
    """For each poll and listed feed, the fetch that counts, if any."""
    listed = {feed["feed_id"] for feed in load(data_dir, "feed_sources")}
    polls = grouped(
        (row for row in load(data_dir, "feed_fetches") if row["feed_id"] in listed),
        "poll_id",
        "feed_id",
    )

    def choose(rows: list[dict]) -> dict | None:
        answers = (row for row in rows if succeeded(row) and row["attempt"] in (1, 2))
        return min(answers, key=itemgetter("attempt", "fetch_id"), default=None)

    return {poll: choose(rows) for poll, rows in polls.items()}


def expected_topic_records(data_dir: str) -> list[dict]:
    """The records of both topics, in the order in which they are numbered."""
    rows = []
    for fetch in sorted(
        filter(None, select_fetches(data_dir).values()), key=itemgetter("fetch_id")
    ):
        snapshot = wire_by_hand.decode(fetch["body"], "Snapshot")
        for index, entity in enumerate(snapshot["entity"] if snapshot else []):
            place = {
                "fetch_id": fetch["fetch_id"],
                "entity_index": index,
                "entity_id": entity["id"] or "",
            }
            content = {
                "ingest_ts": fetch["fetched_at"],
                "value": wire_by_hand.extract_entity_bytes(fetch["body"])[index],
            }
            topics = {
                "updates-data": entity["trip_update"],
                "vehicle-data": entity["vehicle"],
            }
            rows += [
                {"topic": topic, **place, **content}
                for topic, payload in topics.items()
                if payload
            ]
    return rows


def arima_filter(history: list[int], phi, theta) -> tuple:
    """The log-likelihood, next value and sigma of ARIMA(1,1,1) models, by a Kalman filter. Takes arrays of models."""
    phi = np.asarray(phi, float)
    theta = np.asarray(theta, float)
    expected = np.zeros_like(phi)
    variance = (1 + 2 * phi * theta + theta**2) / (1 - phi**2)
    errors = [expected + history[0]]
    squares = 0
    log_determinant = 0
    for step in np.diff(np.array(history, float)):
        errors.append(step - expected)
        squares = squares + errors[-1] ** 2 / variance
        log_determinant = log_determinant + np.log(variance)
        expected = phi * step + theta * errors[-1] / variance
        variance = 1 + theta**2 - theta**2 / variance
    size = len(history) - 1
    likelihood = (
        -(
            size * (np.log(2 * np.pi * np.maximum(squares, 1e-300) / size) + 1)
            + log_determinant
        )
        / 2
    )
    return likelihood, history[-1] + expected, np.std(errors, axis=0)


def grid_search_arima(history: list[int]) -> tuple[float, float, float]:
    """``arima_filter`` for the best model on a dense grid."""
    axis = 0.999 * np.sin(np.linspace(-np.pi / 2, np.pi / 2, 67))
    results = arima_filter(history, *(grid.ravel() for grid in np.meshgrid(axis, axis)))
    return tuple(result[results[0].argmax()] for result in results)


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Each node's component, as a set."""
    pieces = {node: {node} for node in nodes}
    for one, other in edges:
        if pieces[one] is not pieces[other]:
            pieces[one] |= pieces[other]
            pieces.update(dict.fromkeys(pieces[other], pieces[one]))
    return pieces
