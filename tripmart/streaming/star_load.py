"""Structured Streaming load of arriving trip files into the star.

Trip files are read as a file stream. The rows of a micro-batch are ordered by
file name, then row position, whatever the files' times, and folded into
``IncrementalStar``. Progress is recorded in the
stream's checkpoint folder; after a stop, Spark replays the batch that was
not committed and ``IncrementalStar`` overwrites that batch's output, so no
row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schema import ORDINAL
from tripmart.sources.parquet import FILE_SHIFT, conform_trips, with_file_ordinal
from tripmart.streaming.incremental import IncrementalStar

# Bits for the part of a micro-batch where its files are folded in a few at a time.
PART_SHIFT = 20


def start_star_stream(spark: SparkSession, source: str, root: str,
                      available_now: bool = True, files_per_batch: int | None = None):
    """Start the stream from ``source`` (a folder or glob of trip Parquet files)
    into the star under ``root``; returns the StreamingQuery.

    A micro-batch takes in all files that have arrived. With
    ``files_per_batch`` they are folded in that many at a time, in name order,
    which bounds the work of one step; keep the value when restarting.
    """
    schema = spark.read.parquet(source).schema
    stream = spark.readStream.schema(schema).parquet(source).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos")
    )
    star = IncrementalStar(spark, root)

    def fold(batch: DataFrame, batch_id: int) -> None:
        rows, first = conform_trips(with_file_ordinal(batch)), batch_id << PART_SHIFT
        if not files_per_batch:
            return star.apply(rows, first)
        file = F.shiftright(ORDINAL, FILE_SHIFT)
        last = rows.agg(F.max(file)).first()[0]
        for part, start in enumerate(range(0, 0 if last is None else last + 1, files_per_batch)):
            star.apply(rows.filter(file.between(start, start + files_per_batch - 1)), first + part)

    writer = stream.writeStream.foreachBatch(fold).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def load_star_stream(spark: SparkSession, source: str, root: str,
                     files_per_batch: int | None = None) -> IncrementalStar:
    """Process every file currently in ``source`` and return the star state."""
    query = start_star_stream(spark, source, root, available_now=True, files_per_batch=files_per_batch)
    query.awaitTermination()
    return IncrementalStar(spark, root)
