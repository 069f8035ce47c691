"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.streaming import runner

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopping_at(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Fail invocation number ``call`` of ``method`` before it runs; expect the block to raise."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise OSError(INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, fail_on_nth_call)
        yield


@contextmanager
def stopping_after_a_batch() -> Iterator[None]:
    """Fail a stream after a micro-batch is written but before checkpointing, forcing a replay."""
    original_step = runner.step

    @contextmanager
    def fail_after_step(description: str) -> Iterator[None]:
        with original_step(description):
            yield
        raise OSError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(runner, "step", fail_after_step)
        yield


def inject_task_failure(df: DataFrame, column: str) -> DataFrame:
    """Return a copy of ``df`` that fails any task that evaluates ``column``."""
    always_true = F.rand() >= 0
    return df.withColumn(
        column,
        F.when(always_true, F.raise_error(INJECTED_FAILURE_MESSAGE)).otherwise(
            F.col(column)
        ),
    )
