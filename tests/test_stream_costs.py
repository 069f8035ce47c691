"""Tests that a micro-batch's shuffle volume scales with its changes, not its day's existing data."""

from __future__ import annotations

import pytest

from tests.costs import count_shuffled_rows
from tests.samples import at, deliveries, line
from tests.test_streaming import JOBS, StreamHarness

STATEFUL_JOBS = sorted(JOBS.keys() - {"stream_clean_logs", "stream_error_alerts"})
CLIENTS_PER_BATCH = 1500


@pytest.mark.parametrize("name", STATEFUL_JOBS)
def test_small_late_batch_shuffle_does_not_scale_with_existing_data(
    spark, as_on_a_cluster, tmp_path, name
):
    stream = StreamHarness(spark, tmp_path, JOBS[name])

    def deliver_batch(batch_id: int, num_clients: int) -> StreamHarness:
        statuses = (200, 500)
        lines = (
            line(at(n), f"10.{batch_id}.{n}", status=statuses[n % 2])
            for n in range(num_clients)
        )
        return stream.deliver(deliveries(lines))

    deliver_batch(0, CLIENTS_PER_BATCH).run()
    early_shuffled_rows = count_shuffled_rows(
        spark, deliver_batch(0, 4).run, tmp_path / "early"
    )
    for batch_id in (1, 2):
        deliver_batch(batch_id, CLIENTS_PER_BATCH).run()
    late_shuffled_rows = count_shuffled_rows(
        spark, deliver_batch(1, 4).run, tmp_path / "late"
    )
    assert 0 < late_shuffled_rows <= 1.5 * early_shuffled_rows < CLIENTS_PER_BATCH
