"""Structured Streaming jobs.

Lines can arrive days late and must never be dropped, so no job uses a watermark. State that grows
with traffic is therefore kept in tables partitioned by day, since a state store could never evict
it. Each micro-batch scans only the days or hours it affects, and prefilters stored rows by its keys
to avoid shuffling unrelated data.

Each job returns a stream writer. Start it with ``runner.run_available_now`` or
``runner.start_stream``.
"""
