"""Structured Streaming jobs that keep stored tables current as data arrives.

Each job reads a file-backed stream, processes every micro-batch with
``foreachBatch`` and records progress in a checkpoint folder. Batch writes
are idempotent (a replayed batch after a restart writes nothing twice), so
together with the checkpoint each input row takes effect exactly once.
"""
