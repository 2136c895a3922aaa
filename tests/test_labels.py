"""Tests for status, delay, time-to-stop and decimal label formatting."""

import pyarrow as pa
from pyspark.sql import functions as F

from trackside.functions import labels, times


def collect_labels(spark, values, arrow_type, label_fn):
    df = spark.createDataFrame(pa.table({"x": pa.array(values, arrow_type)}))
    return [row[0] for row in df.select(label_fn(F.col("x"))).collect()]


def assert_labels(spark, expected, arrow_type, label_fn):
    assert collect_labels(spark, list(expected), arrow_type, label_fn) == list(
        expected.values()
    )


def test_status_labels(spark):
    unknown = dict.fromkeys([3, -1, None], "⚪ Unknown")
    expected = {0: "🟡 Approaching", 1: "🔴 At Stop", 2: "🟢 In Transit", **unknown}
    assert_labels(spark, expected, pa.int32(), labels.status_label)


def test_integer_delay_labels(spark):
    expected = {
        None: "—",
        0: "On time",
        1: "1s late",
        -59: "59s early",
        60: "1m 0s late",
        -3725: "62m 5s early",
    }
    assert_labels(
        spark,
        {**expected, -(2**31): "35791394m 8s early"},
        pa.int32(),
        labels.delay_label,
    )


def test_fractional_delays_are_truncated_toward_zero(spark):
    expected = {
        -0.7: "On time",
        0.9: "On time",
        59.99: "59s late",
        -60.9: "1m 0s early",
        float("nan"): "—",
    }
    assert_labels(spark, expected, pa.float64(), labels.delay_label)


def test_time_to_stop_includes_delay(spark):
    wait_labels = {
        29: "Now",
        -29: "Now",
        30: "in 0m",
        -30: "0m ago",
        60: "in 1m",
        -119: "1m ago",
        -990: "16m ago",
    }
    expected = {
        None: "—",
        2**63 - 1: f"in {(2**63 - 991) // 60}m",
        **{990 + d: text for d, text in wait_labels.items()},
    }
    assert_labels(
        spark,
        expected,
        pa.int64(),
        lambda time: labels.time_to_stop_label(time, F.lit(10), F.lit(1000)),
    )


def test_decimal_rounding_matches_python(spark):
    values = (
        [number / 20 for number in range(4000)]
        + [abs(7 - total / 100) for total in range(1400)]
        + [1234567.85]
    )
    assert collect_labels(
        spark, [None, *values], pa.float64(), labels.decimal_label
    ) == ["—", *(f"{x:.1f}" for x in values)]


def test_service_date_parsing_is_gregorian_and_returns_null_for_invalid_input(spark):
    nonexistent_dates = "00000101", "15000229", "20250229", "20251301"
    invalid = (
        *nonexistent_dates,
        "2025036",
        "20250306\n",
        " 20250306",
        "２0250306",
        "",
        None,
    )
    expected = {
        "00010101": "0001-01-01",
        "15821010": "1582-10-10",
        "20240229": "2024-02-29",
        **dict.fromkeys(invalid),
    }
    assert_labels(
        spark,
        expected,
        pa.string(),
        lambda text: times.parse_service_date(text).cast("string"),
    )
