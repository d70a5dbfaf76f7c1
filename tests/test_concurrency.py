"""Tests for running job steps concurrently."""

from functools import partial
from threading import Barrier

import pytest

from tillroll.concurrency import once, run_concurrently


def test_local_properties_are_inherited_and_isolated_per_step(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def step(label):
        sc.setLocalProperty("step", label)
        barrier.wait()
        return sc.getLocalProperty("job"), sc.getLocalProperty("step")

    sc.setLocalProperty("job", "nightly")
    results = run_concurrently(spark, [partial(step, "a"), partial(step, "b")])
    assert results == [("nightly", "a"), ("nightly", "b")]


def test_shared_step_runs_once(spark):
    runs = []

    @once
    def shared_step():
        runs.append(spark.range(3).count())
        return runs[-1]

    assert run_concurrently(spark, [shared_step] * 4) == [3] * 4 and runs == [3]


def test_exception_is_raised_after_other_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(spark.range(3).count())]
        )
    assert completed == [3]
