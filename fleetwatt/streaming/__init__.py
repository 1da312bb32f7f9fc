"""Structured Streaming jobs.

Readings are corrected days later and late data is always accepted, so a watermark could never evict
anything from Spark's state store. State that grows with the readings is kept in date-partitioned
tables instead: each micro-batch rereads and rewrites only the affected dates and commits them under
its batch id, which makes reprocessing a batch after a restart idempotent.

Each ``maintain_*`` function takes a stream and returns a ``DataStreamWriter`` to start with any
trigger. The matching job replays a stored table through that writer and returns the final result.
"""
