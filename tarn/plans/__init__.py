"""Jobs that compose operators over the input tables.

A job is a function `(spark, data_dir, ...) -> DataFrame`. Jobs that write results also accept
`out_dir`, which defaults to a new directory under the session's checkpoint directory.
"""
