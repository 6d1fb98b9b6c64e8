"""Fares learned from earlier trips.

A regression tree splits trips by distance, duration, hour, zones and rate
code. A split only asks on which side of a value a trip lies, so a few absurd
distances or times move no estimate of other trips, and an estimate is the
mean of real fares: never negative.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING = -1.0
FEATURES = ["trip_distance", "minutes", "hour", "PULocationID", "DOLocationID", "RatecodeID", "VendorID"]


def with_features(trips: DataFrame) -> DataFrame:
    """``trips`` with what an estimate may look at, none of it money, in columns starting with an underscore."""
    ends = [F.col("tpep_dropoff_datetime"), F.col("tpep_pickup_datetime")]
    days, (hours, minutes) = F.date_diff(*ends), ([part(end) for end in ends] for part in (F.hour, F.minute))
    values = {name: F.col(name) for name in FEATURES if name in trips.columns} | {
        "minutes": days * 1440 + (hours[0] - hours[1]) * 60 + minutes[0] - minutes[1], "hour": hours[1]}
    return trips.withColumns({f"_{name}": F.coalesce(values.get(name, F.lit(None)).cast("double"), F.lit(MISSING))
                              for name in FEATURES})


def learn_fares(trips: DataFrame, depth: int = 10, bins: int = 256) -> PipelineModel:
    """A model of ``fare_amount``; raises ValueError without trips to learn from."""
    if trips.isEmpty():
        raise ValueError("there are no earlier trips to learn fares from")
    columns = VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="_features")
    tree = DecisionTreeRegressor(featuresCol="_features", labelCol="fare_amount", predictionCol="estimated_fare",
                                 maxDepth=depth, maxBins=bins, minInstancesPerNode=5, seed=1)
    return Pipeline(stages=[columns, tree]).fit(with_features(trips))


def estimate_fares(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """``trips`` with ``estimated_fare``."""
    return model.transform(with_features(trips)).select(*trips.columns, "estimated_fare")
