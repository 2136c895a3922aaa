"""Tests for saved models, clustering and approximate aggregates against brute-force results or held-out data."""

from collections import Counter
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest

from tests import by_hand, made_up
from tests.comparing import assert_same_rows, database, records
from tests.made_up import make_input_df, update
from trackside.jobs.training import FinalDelayModel, store_trip_sketches
from trackside.operators.models import compute_call_outcomes
from trackside.operators.profiles import estimate_distinct_trips
from trackside.plans import models, service
from trackside.plans.common_sql import (
    CALL_KEY,
    INGEST_DATE,
    INGEST_HOUR,
    HAS_CALL_KEY,
    STOP_ORDER,
    latest_per_call_sql,
)

VALID_DELAY_FILTER = "arrival_delay BETWEEN -3600 AND 3600"


def get_latest_histories(data_dir):
    series = by_hand.route_series(by_hand.load(data_dir, "stop_updates"))
    return {
        route: [row["arrival_delay"] for row in rows[-199:]]
        for route, rows in series.items()
        if len(rows) >= 49
    }


def test_route_forecasts_match_maximum_likelihood_fit(spark, data_dir):
    forecasts = by_hand.grouped(
        records(models.arima_route_forecast(spark, data_dir).orderBy("step")),
        "route_id",
    )
    histories = get_latest_histories(data_dir)
    assert forecasts.keys() == histories.keys()
    for route, history in histories.items():
        model, rows = forecasts[route][0], forecasts[route]
        assert [row["step"] for row in rows] == list(range(1, 11))
        assert (model["observations"], model["last_delay"]) == (
            len(history),
            history[-1],
        )
        log_likelihood, next_delay, _ = by_hand.arima_filter(
            history, model["phi"], model["theta"]
        )
        assert log_likelihood > by_hand.grid_search_arima(history)[0] - 2
        deltas = (next_delay - history[-1]) * model["phi"] ** np.arange(10)
        assert [row["forecast"] for row in rows] == pytest.approx(
            history[-1] + np.cumsum(deltas)
        )


def test_arima_order_selection(spark, data_dir):
    results = by_hand.grouped(
        records(models.arima_order_selection(spark, data_dir).orderBy("p", "q")),
        "route_id",
    )
    histories = {
        route: history
        for route, history in get_latest_histories(data_dir).items()
        if len(set(history)) > 1
    }
    assert results.keys() == histories.keys()
    grid = np.linspace(-0.999, 0.999, 401)
    for route, history in histories.items():
        rows = results[route]
        log_likelihoods = np.reshape([row["log_likelihood"] for row in rows], (3, 3))
        assert log_likelihoods[0, 0] == pytest.approx(
            by_hand.arima_filter(history, 0, 0)[0]
        )
        assert log_likelihoods[1, 0] == pytest.approx(
            by_hand.arima_filter(history, grid, 0 * grid)[0].max(), abs=0.5
        )
        assert log_likelihoods[0, 1] == pytest.approx(
            by_hand.arima_filter(history, 0 * grid, grid)[0].max(), abs=0.5
        )
        assert log_likelihoods[1, 1] == pytest.approx(
            by_hand.grid_search_arima(history)[0], abs=0.5
        )
        assert (
            min(
                np.diff(log_likelihoods, axis=0).min(),
                np.diff(log_likelihoods, axis=1).min(),
            )
            > -1e-6
        )
        aic_scores = [
            2 * (row["p"] + row["q"] + 1) - 2 * row["log_likelihood"] for row in rows
        ]
        assert [row["aic"] for row in rows] == pytest.approx(aic_scores)
        assert [index for index, row in enumerate(rows) if row["is_best"]] == [
            np.argmin(aic_scores)
        ]


def test_final_delay_model_predicts_every_call_after_training_cutoff(spark, data_dir):
    expected_sql = f"""
        SELECT {CALL_KEY}, first(arrival_delay ORDER BY {STOP_ORDER}) AS first_delay,
               last(arrival_delay ORDER BY {STOP_ORDER}) AS final_delay
        FROM stop_updates WHERE {HAS_CALL_KEY} AND {VALID_DELAY_FILTER} GROUP BY ALL HAVING epoch(min(ingest_ts)) >= 1741219200"""
    rows = records(models.final_delay_model(spark, data_dir))
    assert np.isfinite([row.pop("predicted_delay") for row in rows]).all()
    assert_same_rows(rows, database(data_dir).sql(expected_sql))


def test_final_delay_model_outperforms_feed_on_held_out_calls(spark, sample_dir):
    rows = records(
        models.final_delay_model(spark, str(Path(sample_dir).with_name("sf0.1")))
    )
    model_mae, feed_mae = (
        fmean(abs(row[column] - row["final_delay"]) for row in rows)
        for column in ("predicted_delay", "first_delay")
    )
    assert model_mae < 0.9 * feed_mae


def test_saved_model_predicts_from_first_update_only(spark, tmp_path):
    def make_calls_df(*final_delays):
        first_updates = [
            update(key, 0, trip_id=f"T{key}", arrival_delay=10)
            for key in range(len(final_delays))
        ]
        final_updates = [
            update(-key, 60, trip_id=f"T{key}", arrival_delay=delay)
            for key, delay in enumerate(final_delays)
        ]
        return compute_call_outcomes(
            make_input_df(spark, "stop_updates", first_updates + final_updates)
        )

    def predict_delays():
        return [
            row.predicted_delay
            for row in FinalDelayModel(spark, str(tmp_path))
            .predict(make_calls_df(0, 900))
            .collect()
        ]

    assert predict_delays() == [10, 10]
    FinalDelayModel(spark, str(tmp_path)).train(make_calls_df(*[70] * 200, 3000))
    assert predict_delays() == pytest.approx([70, 70], abs=1)


def test_stop_clusters(spark, data_dir):
    dayparts = ("night", "morning", "afternoon", "evening")
    mean_exprs = (
        f"coalesce(avg(arrival_delay) FILTER ({INGEST_HOUR} // 6 = {index}), avg(arrival_delay)) AS {name}"
        for index, name in enumerate(dayparts)
    )
    rows = records(models.stop_delay_clusters(spark, data_dir))
    labels = np.array([row.pop("cluster_id") for row in rows])
    profiles_sql = f"SELECT stop_id, {', '.join(mean_exprs)} FROM ({latest_per_call_sql(VALID_DELAY_FILTER)}) GROUP BY stop_id"
    assert_same_rows(rows, database(data_dir).sql(profiles_sql))

    points = np.array([[row[name] for name in dayparts] for row in rows])
    assert set(labels) == set(range(5))
    distances = np.array(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == labels).all()
    assert distances.min(axis=0).sum() < 0.6 * points.var(axis=0).sum() * len(points)


def test_fewer_stops_than_clusters(spark, tmp_path):
    input_dir = made_up.write_tables(
        tmp_path,
        stop_updates=[update(1, 0), update(2, 0, stop_id="S2", arrival_delay=9)],
    )
    assert (
        len(
            {
                row.cluster_id
                for row in models.stop_delay_clusters(spark, input_dir).collect()
            }
        )
        == 2
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    delays_sql = """
        SELECT coalesce(route_id, ''), list(arrival_delay) FROM stop_updates
        WHERE arrival_delay IS NOT NULL GROUP BY 1"""
    delays_by_route = dict(database(data_dir).sql(delays_sql).fetchall())
    for row in records(service.delay_quantiles_approx(spark, data_dir)):
        delays = np.array(delays_by_route.pop(row["route_id"]))
        assert row["updates"] == len(delays)
        for name, quantile in ("p50", 0.5), ("p90", 0.9), ("p99", 0.99):
            assert row[name] in delays
            assert (delays < row[name]).sum() <= (quantile + 0.002) * len(delays) + 1
            assert (delays <= row[name]).sum() >= (quantile - 0.002) * len(delays) - 1
    assert not delays_by_route


def test_approx_distinct_trips_are_within_tolerance_at_every_rollup_level(
    spark, data_dir
):
    exact_counts_sql = f"""
        SELECT ['route_day', 'route', '', 'all'][grouping(route, day) + 1], route, day,
               count(*), count(DISTINCT trip_id)
        FROM (SELECT coalesce(route_id, '') AS route, {INGEST_DATE} AS day, trip_id FROM stop_updates)
        WHERE trip_id <> '' GROUP BY ROLLUP (route, day)"""
    expected = {
        row[:4]: row[4] for row in database(data_dir).sql(exact_counts_sql).fetchall()
    }
    actual = {
        row[:4]: row[4]
        for row in service.distinct_trips_approx(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=0.03, abs=1)


def test_sketches_merge_across_loads_and_reload_overwrites_day(spark, tmp_path):
    def make_daily_df(day_offset, trips):
        return make_input_df(
            spark,
            "stop_updates",
            [update(key, 86400 * day_offset, trip_id=f"T{key}") for key in trips],
        )

    for batch_df in (
        make_daily_df(0, range(9)),
        make_daily_df(1, range(10_000, 30_000)),
        make_daily_df(0, range(20_000)),
    ):
        sketches_df = store_trip_sketches(batch_df, str(tmp_path))
    total = estimate_distinct_trips(sketches_df).filter("level = 'all'").first()
    assert (total.updates, total.trips) == (40_000, pytest.approx(30_000, rel=0.03))


def test_frequent_late_stops(spark, tmp_path):
    counts = Counter(
        {"hub": 1990, "common": 4, "rare": 1, **{f"S{index}": 1 for index in range(5)}}
    )
    late_updates = [
        update(key, 0, stop_id=stop, arrival_delay=121)
        for key, stop in enumerate(counts.elements())
    ]
    ignored_updates = [
        update(-1, 0, stop_id="punctual", arrival_delay=120),
        update(-2, 0, stop_id="", arrival_delay=500),
    ] * 50
    result_df = service.frequent_late_stops_approx(
        spark,
        made_up.write_tables(tmp_path, stop_updates=late_updates + ignored_updates),
    )
    assert sorted(map(tuple, result_df.collect())) == [
        ("common", 4, 2000),
        ("hub", 1990, 2000),
    ]
