"""Structured Streaming jobs that keep detector tables current.

Readings arrive as files in a folder.  Each job validates rows on the
stream, declares its lateness bound with ``withWatermark`` and drops
re-deliveries with ``dropDuplicatesWithinWatermark`` (state kept in the
checkpoint), then hands every micro-batch to ``foreachBatch``.  There each
batch writes partitions named after its batch id with ``overwrite``, so a
batch replayed after a failure replaces its own output instead of adding to
it; restarts resume from the checkpoint.
"""
