"""Tests for running Spark actions concurrently."""

from __future__ import annotations

from functools import partial
from threading import Barrier

import pytest

from skytill.session import run_concurrently


def test_each_action_gets_its_own_copy_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def set_and_read(value: str) -> tuple[str, str]:
        sc.setLocalProperty("test.own", value)
        barrier.wait()
        return sc.getLocalProperty("test.inherited"), sc.getLocalProperty("test.own")

    sc.setLocalProperty("test.inherited", "caller")
    try:
        results = run_concurrently(
            spark, partial(set_and_read, "first"), partial(set_and_read, "second")
        )
    finally:
        sc.setLocalProperty("test.inherited", None)
    assert results == [("caller", "first"), ("caller", "second")]
    assert sc.getLocalProperty("test.own") is None


def test_exception_is_raised_only_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
