"""Code-to-label decoding with a literal map (evaluated inside whole-stage codegen)."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_labels(code: Column | str, mapping: dict, key_type: str = "bigint") -> Column:
    """Label for ``code`` from ``mapping``; an unknown or NULL code gives NULL."""
    c = F.col(code) if isinstance(code, str) else code
    literal_map = F.create_map(
        *chain.from_iterable(
            (F.lit(k).cast(key_type), F.lit(v)) for k, v in mapping.items()
        )
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.try_element_at(literal_map, c.cast(key_type))
    )
