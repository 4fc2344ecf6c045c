"""Incremental versions of the counting and ingest jobs on Structured Streaming.

Each job reads its table as a file stream, keeps its progress and state in
a checkpoint folder and writes every micro-batch through an idempotent
sink: a batch's output is staged and renamed into ``batch=<id>``, and a
replayed batch whose folder already exists is skipped.  A stop followed by
a restart therefore neither loses nor double-counts a row.
"""
