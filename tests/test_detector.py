"""Tests for the anomaly detector and its variants against brute-force reference models."""

from statistics import fmean, pstdev

import numpy as np
import pytest

from tests import by_hand, made_up
from tests.by_hand import select_fields
from tests.comparing import assert_same_rows, database, records
from tests.made_up import make_input_df, update
from trackside.functions import arima
from trackside.jobs.backfill import backfill_anomalies
from trackside.operators import baselines, detector
from trackside.plans import anomalies, ingest_sql, models, monitoring


def index_by_event(df):
    rows = records(df)
    events = {(row["record_id"], row["stop_index"]): row for row in rows}
    assert len(events) == len(rows)
    return events


def make_delay_series_df(spark, delays):
    updates = [
        update(key, key, arrival_delay=int(delay)) for key, delay in enumerate(delays)
    ]
    return make_input_df(spark, "stop_updates", updates)


def assert_scores_match_best_fit(result_df, updates):
    scores, matches = index_by_event(result_df), []
    for index, (event, history) in enumerate(by_hand.with_histories(updates)):
        score = scores.pop((event["record_id"], event["stop_index"]))
        for name in ("trip_id", "route_id", "start_date", "stop_id"):
            assert score[name] == (event.get(name) or "")
        assert (score["arrival_delay"], score["stop_sequence"]) == (
            event["arrival_delay"],
            event["stop_sequence"] or 0,
        )
        if len(history) < 49:
            assert (
                score["predicted_delay"],
                score["residual"],
                score["is_anomaly"],
            ) == (None, None, False)
            continue
        assert score["residual"] == abs(
            event["arrival_delay"] - score["predicted_delay"]
        )
        if len(set(history)) == 1:
            assert score["predicted_delay"] == history[0]
        elif index % 12 == 0 or score["is_anomaly"]:
            _, forecast, sigma = by_hand.grid_search_arima(history)
            is_anomaly = abs(event["arrival_delay"] - forecast) > 3 * sigma
            is_close = abs(score["predicted_delay"] - forecast) <= sigma / 10
            matches.append(is_close and score["is_anomaly"] == is_anomaly)
    assert not scores
    assert fmean(matches) > 0.9


def test_backfill_scores_match_maximum_likelihood_fit(spark, data_dir):
    updates = by_hand.load(data_dir, "stop_updates")
    assert_scores_match_best_fit(
        anomalies.delay_anomaly_backfill(spark, data_dir), updates
    )


def test_stream_scores_match_maximum_likelihood_fit(spark, data_dir):
    updates = by_hand.flatten_stop_updates(by_hand.load(data_dir, "update_topic"))
    assert_scores_match_best_fit(
        anomalies.delay_anomaly_stream(spark, data_dir), updates
    )


def test_scores_are_independent_of_block_boundaries(spark):
    delays = np.random.default_rng(0).integers(-50, 400, 4300)
    full_scores = index_by_event(
        detector.detect_anomalies(make_delay_series_df(spark, delays))
    )
    slice_scores = index_by_event(
        detector.detect_anomalies(make_delay_series_df(spark, delays[1000:4200]))
    )
    assert [
        slice_scores[key, 0]["predicted_delay"] for key in range(199, 3200)
    ] == pytest.approx(
        [full_scores[key + 1000, 0]["predicted_delay"] for key in range(199, 3200)]
    )


def test_anomaly_threshold_is_exclusive_and_requires_forecast_and_nonzero_sigma(spark):
    cases = {
        (131, 100.0, 10.0): True,
        (69, 100.0, 10.0): True,
        (130, 100.0, 10.0): False,
    }
    cases |= {(500, 0.0, 0.0): False, (500, None, None): False}
    forecasts_df = spark.createDataFrame(
        list(cases), "arrival_delay int, predicted_delay double, sigma double"
    )
    assert [
        row.is_anomaly for row in detector.flag_anomalies(forecasts_df).collect()
    ] == list(cases.values())


@pytest.mark.parametrize(("delay", "is_anomaly"), [(10, False), (11, True)])
def test_rolling_mean_has_no_rounding_error_at_three_sigma_boundary(
    spark, delay, is_anomaly
):
    offset = 2_000_000_000
    delays = [offset + value for value in [0] * 45 + [10] * 5 + [delay]]
    score = index_by_event(
        baselines.score_with_rolling_mean(make_delay_series_df(spark, delays))
    )[50, 0]
    assert (score["predicted_delay"], score["sigma"], score["is_anomaly"]) == (
        offset + 1,
        3,
        is_anomaly,
    )


def test_backfill_overwrites_previous_output(spark, tmp_path):
    assert [
        backfill_anomalies(
            make_delay_series_df(spark, range(size)), str(tmp_path)
        ).count()
        for size in (60, 55)
    ] == [60, 55]


def test_dashboard_ranks_stored_scores_and_exports_page_tables(
    spark, data_dir, tmp_path
):
    ranking = records(anomalies.anomaly_dashboard(spark, data_dir, str(tmp_path)))
    scores_source = f"read_parquet('{tmp_path}/trip_delay_anomalies/*/*.parquet')"
    top_sql = f"SELECT * FROM {scores_source} ORDER BY residual DESC NULLS LAST, ingest_ts, record_id, stop_index LIMIT 500"
    top_rows = records(database(data_dir).sql(top_sql))
    scored_count = sum(row["residual"] is not None for row in top_rows)
    flagged = [row for row in top_rows if row["is_anomaly"]]
    rate = f"{100 * len(flagged) / scored_count:.1f}%"
    metrics = {
        "events": len(top_rows),
        "scored": scored_count,
        "anomalies": len(flagged),
        "anomaly_rate": rate,
    }
    columns = "record_id stop_index route_id trip_id stop_id arrival_delay predicted_delay residual is_anomaly".split()
    expected = [
        {"place": rank, **select_fields(row, *columns), **metrics}
        for rank, row in enumerate(top_rows, start=1)
    ]
    assert_same_rows(ranking, expected, ordered=True)

    def read_page_table(name):
        return spark.read.parquet(f"{tmp_path}/page/{name}").drop("load")

    counts = [
        {"Route": key, "anomalies": len(rows)}
        for key, rows in by_hand.grouped(flagged, "route_id").items()
    ]
    assert_same_rows(read_page_table("flagged_by_route"), counts)
    assert (
        read_page_table("scored_events").count(),
        read_page_table("flagged_events").count(),
    ) == (scored_count, len(flagged))


def assert_refitted_periodically(result_df, updates):
    scores = index_by_event(result_df)
    event_counts = {}
    coefficients = {}
    likelihood_gaps = []
    for event, history in by_hand.with_histories(updates):
        score = scores.pop((event["record_id"], event["stop_index"]))
        route = event["route_id"]
        event_counts[route] = event_number = event_counts.get(route, 0) + 1
        assert (score["route_id"], score["event_number"]) == (route, event_number)
        if event_number % 50 == 0:
            coefficients[route] = score["phi"], score["theta"]
            likelihood_gaps.append(
                by_hand.grid_search_arima(history)[0]
                - by_hand.arima_filter(history, *coefficients[route])[0]
            )
        assert (score["phi"], score["theta"]) == coefficients.get(route, (None, None))
        if event_number >= 50 and event_number % 7 == 0:
            expected = by_hand.arima_filter(history, *coefficients[route])[1]
            assert score["predicted_delay"] == pytest.approx(expected, abs=1e-4)
            assert score["residual"] == abs(
                event["arrival_delay"] - score["predicted_delay"]
            )
    assert not scores
    assert max(likelihood_gaps) < 2


def test_periodic_refit(spark, data_dir):
    assert_refitted_periodically(
        models.arima_periodic_refit(spark, data_dir),
        by_hand.load(data_dir, "stop_updates"),
    )


def test_periodic_refit_preserves_coefficients_across_blocks(spark):
    updates_df = make_delay_series_df(
        spark, np.random.default_rng(0).integers(-50, 400, 2200)
    )
    assert_refitted_periodically(
        detector.forecast_with_periodic_refit(updates_df), records(updates_df)
    )


def test_backtest(spark, data_dir):
    ingest_times = {
        row["record_id"]: row["ingest_ts"]
        for row in by_hand.load(data_dir, "feed_entities")
    }
    flattened_rows = records(database(data_dir).sql(ingest_sql.FLAT_STOPS))
    updates = [
        {**row, "ingest_ts": ingest_times[row["record_id"]]} for row in flattened_rows
    ]
    scores = index_by_event(
        detector.detect_anomalies(make_input_df(spark, "stop_updates", updates))
    )
    errors = [
        {
            "route_id": event["route_id"],
            "last_value_mae": abs(event["arrival_delay"] - history[-1]),
            "rolling_mean_mae": abs(event["arrival_delay"] - fmean(history)),
            "arima_mae": scores[event["record_id"], event["stop_index"]]["residual"],
        }
        for event, history in by_hand.with_histories(updates)
        if len(history) >= 49
    ]
    expected = [
        {
            "route_id": route,
            "forecasts": len(rows),
            **{key: fmean(row[key] for row in rows) for key in [*rows[0]][1:]},
        }
        for route, rows in by_hand.grouped(errors, "route_id").items()
    ]
    assert expected
    assert_same_rows(models.forecast_backtest(spark, data_dir), expected)


def test_warm_start_seeds_history_with_stored_delays(spark, data_dir):
    stored_by_route = by_hand.route_series(by_hand.load(data_dir, "stop_updates"))
    expected = []
    for route, events in by_hand.route_series(
        by_hand.flatten_stop_updates(by_hand.load(data_dir, "update_topic"))
    ).items():
        history = [(event["arrival_delay"], 1) for event in stored_by_route[route]][
            -199:
        ]
        for event in events:
            metrics = {
                "history_size": len(history),
                "stored_values": sum(was_stored for _, was_stored in history),
                "history_sum": sum(delay for delay, _ in history),
            }
            expected.append(
                {
                    **select_fields(
                        event, "record_id", "stop_index", "route_id", "arrival_delay"
                    ),
                    **metrics,
                }
            )
            history = [*history, (event["arrival_delay"], 0)][-199:]
    assert_same_rows(anomalies.detector_warm_start_stream(spark, data_dir), expected)


def test_scores_against_historical_mean_delay(spark, data_dir):
    deduplicated = {
        (row["record_id"], row["stop_index"]): row
        for row in by_hand.load(data_dir, "stop_updates")
    }
    keyed_rows = (
        row for row in deduplicated.values() if row["route_id"] and row["stop_id"]
    )
    valid_rows = (row for row in keyed_rows if row["arrival_delay"] is not None)
    history_by_key = by_hand.grouped(valid_rows, "route_id", "stop_id")
    expected = []
    for event in by_hand.flatten_stop_updates(by_hand.load(data_dir, "update_topic")):
        if (delay := event["arrival_delay"]) is not None:
            join_key = {name: event.get(name) or "" for name in ("route_id", "stop_id")}
            delays = [
                row["arrival_delay"] for row in history_by_key[tuple(join_key.values())]
            ]
            mean, sigma = (
                (fmean(delays), pstdev(delays)) if len(delays) >= 49 else (None, None)
            )
            score = {
                "usual_delay": mean,
                "sigma": sigma,
                "is_anomaly": bool(sigma and abs(delay - mean) > 3 * sigma),
            }
            expected.append(
                {
                    **select_fields(event, "record_id", "stop_index"),
                    **join_key,
                    "arrival_delay": delay,
                    **score,
                }
            )
    assert_same_rows(anomalies.usual_delay_scores_stream(spark, data_dir), expected)


def reference_smoothed_scores(data_dir):
    valid_rows = [
        row
        for row in by_hand.load(data_dir, "stop_updates")
        if row["arrival_delay"] is not None
    ]
    for route, events in by_hand.route_series(valid_rows).items():
        level = float(events[0]["arrival_delay"])
        for event in events:
            event["level"] = level = 0.9 * level + 0.1 * event["arrival_delay"]
            event["hour"] = event["ingest_ts"].replace(
                minute=0, second=0, microsecond=0
            )
        for hour, rows in by_hand.grouped(events, "hour").items():
            levels = {
                "closing_level": rows[-1]["level"],
                "peak_level": max(row["level"] for row in rows),
            }
            yield {
                "route_id": route,
                "hour_start": hour,
                "updates": len(rows),
                **levels,
            }


def test_smoothed_delays(spark, data_dir):
    assert_same_rows(
        monitoring.smoothed_delay_stream(spark, data_dir),
        list(reference_smoothed_scores(data_dir)),
    )


def test_smoothing_preserves_state_across_blocks(spark, tmp_path):
    delays = np.random.default_rng(0).integers(-50, 400, 34_000).tolist()
    updates = [
        update(key, 300 * key, arrival_delay=delay) for key, delay in enumerate(delays)
    ]
    input_dir = made_up.write_tables(tmp_path, stop_updates=updates)
    assert_same_rows(
        monitoring.smoothed_delay_stream(spark, input_dir),
        list(reference_smoothed_scores(input_dir)),
    )


def test_failed_fit_leaves_only_affected_event_unscored(spark, monkeypatch):
    original_fit, failing_delay = arima.fit, 12345

    def fit_with_injected_failure(series):
        if (series[:, -1] == failing_delay).any():
            raise np.linalg.LinAlgError("singular")
        return original_fit(series)

    delays = np.random.default_rng(0).integers(-50, 400, 260)
    delays[229] = failing_delay
    monkeypatch.setattr(arima, "fit", fit_with_injected_failure)
    scores = (
        detector.detect_anomalies(make_delay_series_df(spark, delays))
        .orderBy("record_id")
        .collect()
    )
    assert [
        index for index, score in enumerate(scores) if score.predicted_delay is None
    ] == [*range(49), 230]
    assert scores[230][-3:] == (None, None, False)
