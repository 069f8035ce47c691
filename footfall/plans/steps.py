"""Logging and timing for job steps."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from footfall.scratch import scratch_scope

logger = logging.getLogger("footfall")


@contextmanager
def step(description: str) -> Iterator[None]:
    """Log a step's duration and release its scratch data. Errors are logged and re-raised."""
    start_time = time.monotonic()
    try:
        with scratch_scope():
            yield
    except Exception as error:
        logger.error("%s failed: %s", description, error)
        raise
    logger.info("%s took %.1f s", description, time.monotonic() - start_time)
