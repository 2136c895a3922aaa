"""Tests for running independent actions concurrently."""

import threading
import time

import pytest

from trackside.session import run_concurrently


def test_actions_run_concurrently_and_inherit_job_group(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(3, timeout=30)
    job_groups = []

    def record_job_group():
        barrier.wait()
        job_groups.append(sc.getLocalProperty("spark.jobGroup.id"))

    sc.setLocalProperty("spark.jobGroup.id", "stream")
    try:
        run_concurrently(spark, record_job_group, record_job_group, record_job_group)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["stream"] * 3


def test_error_is_raised_only_after_other_actions_complete(spark):
    completed = []

    def fail():
        raise OSError("power cut")

    def complete_after_delay():
        time.sleep(0.3)
        completed.append(True)

    with pytest.raises(OSError, match="power cut"):
        run_concurrently(spark, fail, complete_after_delay)
    assert completed
