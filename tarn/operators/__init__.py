"""DataFrame transformations.

`keys` are the columns that identify a series, basin or model. Raw readings are first aggregated to
one row per key and day, using Spark's partial aggregation before the shuffle. A key's row count is
then bounded by its date range regardless of input volume, so per-key windows and fits stay small.
"""
