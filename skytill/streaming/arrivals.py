"""File stream sources and ``foreachBatch`` helpers for exactly-once table updates."""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType
from pyspark.sql.streaming import StreamingQuery

from skytill.session import scratch_folder
from skytill.sources.files import Files

# Takes a micro-batch and its tag. After a restart, the last batch is replayed with the same tag.
BatchHandler = Callable[[DataFrame, str], object]


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int = 1000,
    **options: str,
) -> DataFrame:
    """Read files arriving in a directory as a stream with an explicit schema."""
    return spark.readStream.load(
        folder, file_format, schema, maxFilesPerTrigger=files_per_batch, **options
    )


def read_path_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ``path`` of each file arriving in a directory tree, without reading file contents."""
    schema = DataType.fromDDL(
        "path string, modificationTime timestamp, length long, content binary"
    )
    return read_file_stream(
        spark, folder, schema, "binaryFile", 1_000_000, recursiveFileLookup="true"
    ).select("path")


def replay(df: DataFrame, num_batches: int = 3) -> DataFrame:
    """Replay a static DataFrame as a stream of micro-batches, roughly preserving row order.

    This lets backfills use the same code path as live data.
    """
    spark = df.sparkSession
    folder = scratch_folder(df.sparkSession, "replay")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_batches)).parquet(
        folder
    )
    file_count = Files(spark).count(folder) - Files(spark).exists(f"{folder}/_SUCCESS")
    return read_file_stream(
        spark,
        folder,
        df.schema,
        files_per_batch=max(1, math.ceil(file_count / num_batches)),
    )


def start(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, triggered at ``interval`` (e.g. ``1 minute``) or ``availableNow`` if omitted."""
    files = Files(stream.sparkSession)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with each new checkpoint, so include the stream ID to keep tags unique.
        stream_id = json.loads(files.first_line(f"{checkpoint}/metadata"))["id"]
        handler(batch, f"{stream_id}-{batch_id:010d}")

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def process_available(
    stream: DataFrame, handler: BatchHandler, checkpoint: str
) -> None:
    """Process all data that has arrived since the checkpoint, blocking until done."""
    start(stream, handler, checkpoint).awaitTermination()
