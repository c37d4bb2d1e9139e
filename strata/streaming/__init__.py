"""Structured Streaming jobs: edits, references and files that keep arriving.

Every job keeps its progress in a checkpoint below the cluster's
``spark.checkpoint.dir`` and writes each micro-batch idempotently (a batch
replayed after a failure overwrites its own output), so a stop and restart
neither loses nor repeats input.
"""
