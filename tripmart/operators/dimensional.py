"""Star-schema modelling: first-seen dimensions and the fact table.

Every dimension numbers its distinct values 1, 2, 3, ... in order of first
appearance among the cleansed rows. First appearance is the smallest input
ordinal at which a value occurs, found by one aggregation that combines
map-side, so a hot value costs one partial row per task. The numbering uses
``sequence_ids``, which never sorts the whole dimension in one task, so the
pickup-time dimension can grow with the data.

The fact table swaps natural keys for surrogate keys. Joins are null-safe,
so a NULL code (allowed by the audited cleansing) finds its own key. Small
dimensions are broadcast only when the caller has proved their size.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.calendar import calendar_parts
from tripmart.functions.labels import decode_labels
from tripmart.operators.ordering import sequence_ids
from tripmart.schema import ORDINAL, PAYMENT_LABELS, RATE_LABELS, VENDOR_LABELS

# Pickup-role ids are numbered before dropoff-only ids: the role goes into the
# high bits of one order value, the first-seen ordinal into the low bits.
_ROLE_SHIFT = 1 << 62

# A dimension is broadcast to the fact join while its hashed keys take at most
# BROADCAST_BYTES of an executor's memory: up to this many rows, which the
# session setting ``tripmart.broadcastDimensionRows`` can change. A pickup-time
# dimension holds every second of two months.
BROADCAST_BYTES, HASHED_ROW_BYTES = 512 << 20, 96
SMALL_DIMENSION_ROWS = BROADCAST_BYTES // HASHED_ROW_BYTES

STAR_TABLES = ["payment_dim", "datetime_dim", "location_dim", "vendor_dim", "rate_dim", "fact_table"]


# Surrogate key and natural value column of each dimension.
DIMENSION_SPECS = {
    "payment_dim": ("payment_key", "payment_type"),
    "datetime_dim": ("datetime_key", "tpep_pickup_datetime"),
    "location_dim": ("location_key", "location_id"),
    "vendor_dim": ("vendor_key", "VendorID"),
    "rate_dim": ("rate_code_key", "RatecodeID"),
}


def first_seen_candidates(rows: DataFrame, name: str, order_col: str = ORDINAL,
                          file_shift: int | None = None) -> DataFrame:
    """Distinct natural values of dimension ``name`` with their first-seen order
    value ``_first`` (the smallest ordinal; for locations, pickups come first).

    With ``file_shift``, ordinals hold a file's number from that bit on, and
    pickups come first within each file, as if the files were taken one by one.
    """
    if name == "location_dim" and file_shift is not None:
        file, place = F.shiftright(order_col, file_shift), F.col(order_col).bitwiseAND((1 << file_shift) - 1)
        order = F.shiftleft(F.shiftleft(file, 1) + F.col("_role"), file_shift) + place
        return rows.select(order_col, F.posexplode(F.array("PULocationID", "DOLocationID"))
                           .alias("_role", "location_id")).groupBy("location_id").agg(F.min(order).alias("_first"))
    if name == "location_dim":
        roles = rows.select(
            F.posexplode(F.array(F.col("PULocationID"), F.col("DOLocationID")))
            .alias("_role", "location_id"),
            F.col(order_col),
        )
        firsts = roles.groupBy("location_id").agg(
            F.min(F.struct(F.col("_role"), F.col(order_col))).alias("_m")
        )
        return firsts.select(
            "location_id",
            (F.col("_m._role").cast("bigint") * F.lit(_ROLE_SHIFT) + F.col(f"_m.{order_col}"))
            .alias("_first"),
        )
    value = DIMENSION_SPECS[name][1]
    return rows.groupBy(value).agg(F.min(order_col).alias("_first"))


def decorate_dimension(name: str, keyed: DataFrame) -> DataFrame:
    """Final columns of a numbered dimension: labels or calendar parts added."""
    key, value = DIMENSION_SPECS[name]
    if name == "payment_dim":
        return keyed.select(key, value, decode_labels(value, PAYMENT_LABELS, "bigint").alias("payment_name"))
    if name == "vendor_dim":
        return keyed.select(key, value, decode_labels(value, VENDOR_LABELS, "bigint").alias("vendor_name"))
    if name == "rate_dim":
        # Rate codes are compared as numbers (doubles), so 1.5 is a code of its own.
        return keyed.select(key, value, decode_labels(value, RATE_LABELS, "double").alias("rate_name"))
    if name == "datetime_dim":
        parts = calendar_parts(value)
        return keyed.select(key, value, *[parts[p].alias(p) for p in
                                          ["year", "month", "day", "hour", "minute", "weekday", "quarter"]])
    return keyed.select(key, value)


def build_dimension(rows: DataFrame, name: str, start: int = 1,
                    existing: DataFrame | None = None, order_col: str = ORDINAL,
                    file_shift: int | None = None) -> DataFrame:
    """Dimension ``name`` from cleansed rows: values numbered start, start+1, ...
    in first-seen order. With ``existing``, only values absent from it are
    numbered (NULL matching NULL), so existing keys never change."""
    key, value = DIMENSION_SPECS[name]
    candidates = first_seen_candidates(rows, name, order_col, file_shift)
    if existing is not None:
        known = existing.select(F.col(value).alias("_known")).distinct()
        candidates = candidates.join(
            known, candidates[value].eqNullSafe(known["_known"]), "left_anti"
        )
    keyed = sequence_ids(candidates, "_first", key, start=start)
    return decorate_dimension(name, keyed)


def payment_dim(rows: DataFrame) -> DataFrame:
    return build_dimension(rows, "payment_dim")


def vendor_dim(rows: DataFrame) -> DataFrame:
    return build_dimension(rows, "vendor_dim")


def rate_dim(rows: DataFrame) -> DataFrame:
    return build_dimension(rows, "rate_dim")


def datetime_dim(rows: DataFrame) -> DataFrame:
    """One row per distinct pickup timestamp, untruncated, with calendar parts."""
    return build_dimension(rows, "datetime_dim")


def location_dim(rows: DataFrame) -> DataFrame:
    """One dimension for both roles: every pickup id first (by first appearance
    as a pickup), then ids seen only as dropoffs (by first appearance as one)."""
    return build_dimension(rows, "location_dim")


def build_dimensions(rows: DataFrame, only: list[str] | None = None) -> dict[str, DataFrame]:
    """The five dimensions of the trip star (or ``only`` some), from cleansed rows with an ordinal."""
    return {name: build_dimension(rows, name) for name in DIMENSION_SPECS if only is None or name in only}


def attach_key(rows: DataFrame, dim: DataFrame, natural: str, key: str,
               dim_natural: str | None = None, alias: str | None = None,
               broadcast: bool = False) -> DataFrame:
    """Many-to-one, null-safe left join adding the dimension's surrogate key."""
    src = dim_natural or natural
    lookup = dim.select(F.col(src).alias("_nat"), F.col(key).alias(alias or key))
    if broadcast:
        lookup = F.broadcast(lookup)
    joined = rows.join(lookup, rows[natural].eqNullSafe(lookup["_nat"]), "left")
    return joined.drop("_nat")


FACT_MEASURES = ["passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"]
FACT_COLUMNS = ["vendor_key", "datetime_key", "payment_key", "pickup_location_key",
                "dropoff_location_key", *FACT_MEASURES, "rate_code_key"]


# Fact key columns: (key column, dimension, natural column, dimension's natural column).
FACT_KEYS = [
    ("vendor_key", "vendor_dim", "VendorID", "VendorID"),
    ("datetime_key", "datetime_dim", "tpep_pickup_datetime", "tpep_pickup_datetime"),
    ("payment_key", "payment_dim", "payment_type", "payment_type"),
    ("pickup_location_key", "location_dim", "PULocationID", "location_id"),
    ("dropoff_location_key", "location_dim", "DOLocationID", "location_id"),
    ("rate_code_key", "rate_dim", "RatecodeID", "RatecodeID"),
]


def fact_table(rows: DataFrame, dims: dict[str, DataFrame],
               small: set[str] | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One fact row per cleansed row: surrogate keys and five measures.

    Keys are attached for the dimensions in ``dims`` (all five for the full
    star). ``small`` names the dimensions whose size has been checked and
    which may be broadcast; the others are joined with a shuffle (and
    adaptive execution may still broadcast them if they turn out small).
    Columns in ``carry`` are kept in front.
    """
    small = small or set()
    out = rows
    for key, dim_name, natural, dim_natural in FACT_KEYS:
        if dim_name not in dims:
            continue
        dim_key = DIMENSION_SPECS[dim_name][0]
        out = attach_key(out, dims[dim_name], natural, dim_key, dim_natural=dim_natural,
                         alias=key, broadcast=dim_name in small)
    return out.select(*carry, *[c for c in FACT_COLUMNS if c in out.columns])


@dataclass
class Star:
    """The five dimensions and the fact table, plus the cleansed rows they came from."""

    dims: dict[str, DataFrame]
    fact: DataFrame
    cleansed: DataFrame
    paths: dict[str, str] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return self.fact if name == "fact_table" else self.dims[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STAR_TABLES}


def star_view(star: Star) -> DataFrame:
    """Every fact row joined back to its five dimensions (location twice)."""
    f = star.fact
    d = star.dims
    pu = d["location_dim"].select(F.col("location_key").alias("pickup_location_key"),
                                  F.col("location_id").alias("PULocationID"))
    do = d["location_dim"].select(F.col("location_key").alias("dropoff_location_key"),
                                  F.col("location_id").alias("DOLocationID"))
    out = (
        f.join(d["vendor_dim"], "vendor_key", "left")
        .join(d["datetime_dim"].select("datetime_key", "tpep_pickup_datetime"), "datetime_key", "left")
        .join(d["payment_dim"], "payment_key", "left")
        .join(pu, "pickup_location_key", "left")
        .join(do, "dropoff_location_key", "left")
        .join(d["rate_dim"], "rate_code_key", "left")
    )
    return out.select(
        "VendorID", "vendor_name", "tpep_pickup_datetime", "payment_type", "payment_name",
        "PULocationID", "DOLocationID", "RatecodeID", "rate_name", *FACT_MEASURES,
    )
