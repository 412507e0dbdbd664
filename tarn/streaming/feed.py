"""Read input tables as streams and process them in micro-batches."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tarn.sources.files import FileSystem
from tarn.sources.store import OutputFolder
from tarn.sources.tables import (
    SCHEMAS,
    read_table,
    get_table_path,
    compute_tables_signature,
    replace_nan_with_null,
)
from tarn.sources.yearly_tables import AppendTable, KeyedTable

MAX_BATCH_BYTES = 16 << 30
# Split even a small backlog into roughly this many batches so that progress is checkpointed.
MIN_BATCHES = 3


def stream_table(
    out: OutputFolder, data_dir: str, name: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream table `name` in batches of at most `batch_bytes`, or one file if it is larger.

    A directory is streamed in place. A single file cannot be monitored, so it is replayed from a
    staged copy that is range-partitioned by arrival time. New rows in such a file cannot be
    identified, so if it changes, resuming the stream in the same output folder fails.
    """
    spark = out.spark
    path = get_table_path(data_dir, name)
    fs = FileSystem(spark, path)
    if fs.is_folder(path):
        out.pin(f"source_{name}", fs.uri(path))
    else:
        out.pin(f"source_{name}", compute_tables_signature(spark, data_dir, name))
        df = read_table(spark, data_dir, name)
        n_batches = max(MIN_BATCHES, math.ceil(fs.size(path) / batch_bytes))
        n_partitions = n_batches * max(1, spark.sparkContext.defaultParallelism // 2)
        stage_name = f"replay_{name}"
        range_cols = ("received_at", df.columns[0])
        out.stage(stage_name, partial(df.repartitionByRange, n_partitions, *range_cols))
        path = out.location(stage_name)
    # Files are not split across batches, so allow some headroom above an even split.
    target_bytes = math.ceil(FileSystem(spark, path).size(path) / (MIN_BATCHES - 0.5))
    reader = spark.readStream.option(
        "maxBytesPerTrigger", max(1, min(target_bytes, batch_bytes))
    )
    return replace_nan_with_null(reader.schema(SCHEMAS[name]).parquet(path))


def run_batches(
    stream: DataFrame,
    out: OutputFolder,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    target_table: AppendTable | KeyedTable,
) -> DataFrame:
    """Call `process_batch(batch, batch_id)` on all available input, then read `target_table`.

    The stream resumes from its checkpoint. If no data has ever arrived, an empty batch with
    ID -1 initializes the table schemas.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", f"{out.path}/progress_{name}"
    )
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
    if not target_table.exists():
        process_batch(out.spark.read.schema(stream.schema).parquet(), -1)
    return target_table.read()
