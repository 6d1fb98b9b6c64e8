"""Reading embeddings from a table into matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_rows(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, int]:
    """``vec_id`` and ``vector`` of all vectors of the commonest length, and that length.

    Null and empty vectors are left out, as are those of another length (of
    two lengths that are equally common, the greater one stays).
    """
    rows = table.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    length = F.size("vector").alias("length")
    found = rows.groupBy(length).count().filter("length > 0").orderBy(F.desc("count"), F.desc("length")).first()
    width = found[0] if found else 0
    return rows.filter((F.size("vector") == width) & (F.size("vector") > 0)), width


def matrix(batch: pa.RecordBatch, width: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and vectors of a batch, without those that hold a null or a number that is not finite."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    usable = np.isfinite(values).all(axis=1)
    return batch.column("vec_id").filter(pa.array(usable)), values[usable]
