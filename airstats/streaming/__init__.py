"""Structured Streaming versions of the incremental jobs.

Every job reads a landing folder as a file stream with a declared schema,
keeps its progress in a checkpoint folder and writes through
``foreachBatch`` with writes that are idempotent per micro-batch, so a batch
re-run after a failure changes nothing. ``run_available`` processes all
available input and stops (``trigger(availableNow=True)``).
"""
