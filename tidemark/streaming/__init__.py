"""Structured Streaming jobs that keep stored tables current from landed files.

Each job reads a file stream with a checkpoint, so a stopped job restarts
where it left off, and applies every micro-batch with ``foreachBatch``. The
batch functions are idempotent: replaying a batch after a failure (the
at-least-once case) leaves the tables as a single application would, and
nothing is deleted to achieve it.
"""
