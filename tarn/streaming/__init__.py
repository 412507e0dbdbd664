"""Streaming jobs that incrementally update tables as readings arrive.

Readings can arrive up to a year late and must never be dropped, so there is no watermark, and state
is kept in Parquet tables instead of an unbounded state store. Writes are idempotent: each is tagged
with its batch ID, so a batch that Spark replays after a failure is not written twice.

Each job processes all available input and returns its table. Rerunning it with the same
`out_dir` processes only new files.
"""
