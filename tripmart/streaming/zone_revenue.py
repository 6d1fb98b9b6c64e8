"""Trips and revenue per pickup zone and hour, kept current as trip files arrive.

Spark's state store remembers every distinct cleaned trip, so a record that is
sent again counts once, however late it comes. The store looks up only the
keys of new rows; what has been loaded is never read again. Each micro-batch
adds one small table of sums, and a batch that is replayed after a stop
replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.calendar import full_hour
from tripmart.functions.rounding import cents, cents_to_amount
from tripmart.operators.cleansing import drop_missing_required, drop_violations
from tripmart.sources.parquet import conform_trips

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def batch_sums(trips: DataFrame) -> DataFrame:
    """Trips and revenue in hundredths per pickup zone and full hour of pickup."""
    return trips.groupBy(F.col("PULocationID").alias("pickup_location_id"),
                         full_hour("tpep_pickup_datetime").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum(cents("total_amount")), F.lit(0)).alias("units"))


def start_zone_revenue(spark: SparkSession, source: str, root: str, available_now: bool = True) -> StreamingQuery:
    """Stream the trip files at ``source`` into sums under ``root``, which also holds the progress.

    The state lies on disk with copies in the checkpoint, so memory does not bound the number of trips.
    """
    schema = spark.read.parquet(source).schema
    trips = drop_violations(drop_missing_required(conform_trips(spark.readStream.schema(schema).parquet(source))))

    def add(batch: DataFrame, number: int) -> None:
        batch_sums(batch).write.mode("overwrite").parquet(f"{root}/sums/batch={number}")

    writer = trips.dropDuplicates().writeStream.foreachBatch(add).option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ON_DISK)  # the query keeps the settings that it starts with
    try:
        return writer.start()
    finally:
        spark.conf.set(PROVIDER, before)


def zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The current result over all batches."""
    sums = spark.read.parquet(f"{root}/sums").groupBy("pickup_location_id", "hour_start").agg(
        F.sum("trips").alias("trip_count"), F.sum("units").alias("_units"))
    return sums.select("pickup_location_id", "hour_start", "trip_count",
                       cents_to_amount("_units").alias("total_revenue"))
