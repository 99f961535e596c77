"""Streams of arriving export files and the sinks that publish streaming results.

Each input table arrives as Parquet files dropped into a landing folder (one
folder per table). Streams read them with the declared schema, so no
inference happens while the stream runs and a file with the wrong layout
fails the batch instead of silently changing types.

Results are published to stored tables (see
:mod:`clickcredit.sources.storage`) from ``foreachBatch``. A batch that is
replayed after a failure publishes the same rows again, so publishing is
idempotent and the query's checkpoint gives exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickcredit import schemas


def stream_table(spark: SparkSession, landing: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files arriving in ``landing`` as rows of table ``name``."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def run_stream(
    df: DataFrame,
    publish: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "complete",
    until_caught_up: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start ``df`` with ``publish`` as its batch sink.

    With ``until_caught_up`` the query processes every file present and stops
    (``availableNow``), which suits scheduled runs; otherwise it keeps running
    on a fixed trigger. Either way the checkpoint lets a later start resume
    exactly where the last one stopped.
    """
    writer = (
        df.writeStream.foreachBatch(publish).outputMode(output_mode).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime=processing_time)
    return writer.start()
