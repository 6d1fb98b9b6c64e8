"""NaN handling: a floating NaN is a missing value, exactly like SQL NULL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(col: Column | str) -> Column:
    """Return the column with NaN replaced by NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def nan_as_null_columns(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every float and double column, keeping order and names."""
    exprs = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(
                F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType))
                .cast(field.dataType)
                .alias(field.name)
            )
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)
