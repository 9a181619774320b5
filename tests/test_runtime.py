"""Tests for scratch storage and concurrent actions."""

import threading
import time
from pathlib import Path
from urllib.parse import urlparse

import pytest

from staypipe.concurrency import run_concurrently
from staypipe.scratch import materialize, workspace


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_workspace_deletes_intermediate_files_and_keeps_result(spark):
    with workspace(spark) as materialize_temp:
        intermediate_df = materialize_temp(spark.range(3))
        files = intermediate_df.inputFiles()
        result_df = materialize(intermediate_df)
    assert files
    assert not any(Path(urlparse(file).path).exists() for file in files)
    assert result_df.count() == 3


def test_actions_run_concurrently_and_return_results_in_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def wait_and_return(value):
        barrier.wait()
        return value

    assert run_concurrently(
        spark, lambda: wait_and_return("first"), lambda: wait_and_return("second")
    ) == ["first", "second"]


def test_failure_is_raised_after_other_actions_finish(spark):
    finished = []

    def run_slow_action():
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_action)
    assert finished
