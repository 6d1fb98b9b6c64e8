"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every linked node.

    ``links`` has two columns of one orderable type; direction, repeats and
    self-links do not matter, nulls are dropped. Each round hangs every node
    under the smallest node that it knows (first from above, then from below),
    so long chains shrink by a constant factor a round. A node with very many
    links is reduced by a minimum before its rows are joined, and adaptive
    execution splits what remains of it.
    """
    a, b = links.columns
    edges = written(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                    .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo")))
                    .distinct(), "links")
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("m")).select(
            "node", F.least("node", "m").alias("root"))
        edges = (both.filter(F.col("other") > F.col("node")).join(least, "node")
                 .select(F.col("other").alias("hi"), F.col("root").alias("lo")).distinct())
        least = edges.groupBy("hi").agg(F.min("lo").alias("root"))
        joined = edges.join(least, "hi")
        edges = written(joined.select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
                        .union(joined.select("hi", F.col("root")))
                        .filter(F.col("hi") != F.col("lo")).distinct(), "links")
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())
