"""Test concurrent Spark job submission."""

from functools import partial

import pytest

from foldwise.concurrency import run_in_parallel
from foldwise.learning.training_set import _get_num_workers


def test_preserves_result_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("foldwise.test", "inherited")
    tasks = [partial(sc.getLocalProperty, "foldwise.test"), spark.range(3).count]
    assert run_in_parallel(spark, tasks) == ["inherited", 3]
    assert run_in_parallel(spark, []) == []


def test_propagates_task_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [spark.range(3).count, lambda: 1 / 0])


def test_small_fits_run_concurrently_and_large_fits_run_serially():
    assert _get_num_workers(7_000_000, cores=12) == 3
    assert _get_num_workers(42_000_000, cores=12) == 1
