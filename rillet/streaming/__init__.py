"""Structured Streaming jobs.

Each job reads an unbounded DataFrame, transforms it with the operators and
writes through a sink that is idempotent per micro-batch, so a replayed
batch after a failure neither loses nor repeats output.  Checkpoints live
below the session's ``spark.checkpoint.dir``.  ``available_now=True`` runs a
job over everything present and stops; otherwise it keeps running on a
processing-time trigger for ``run_seconds``.
"""
