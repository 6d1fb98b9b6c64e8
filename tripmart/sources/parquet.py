"""Parquet sources with a stable row ordinal.

Spark has no implicit row order, but first-seen rules (keep-first
deduplication, first-appearance surrogate keys, the first non-null sample)
need one. The ordinal ``_row_ord`` is the 0-based position of a row in input
order: files sorted by path, then the row's position within its file, taken
from the Parquet reader's ``_metadata.row_index``. It is gap-free across
files: each file's rows are offset by the row count of the files before it.
The per-file counts come from a metadata-only scan, one row per file.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.nulls import nan_as_null_columns
from tripmart.schema import ORDINAL, TRIP_COLUMNS

# One row per input file is broadcast to attach file offsets; above this many
# files the offsets are joined with a shuffle instead.
MAX_BROADCAST_FILES = 200_000

_NANOS_CONF = "spark.sql.legacy.parquet.nanosAsLong"

# Bits for a row's position within its file where ordinals name the file too.
FILE_SHIFT = 34


def _open_parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """spark.read.parquet with a clear error for a missing path.

    Nanosecond timestamps, which pandas can write, are not readable as
    timestamps by Spark; they are read as longs and converted by the caller.
    """
    paths = [path] if isinstance(path, str) else list(path)
    try:
        df = spark.read.parquet(*paths)
        _ = df.schema  # resolve the schema now so a bad path fails here
        return df
    except AnalysisException as err:
        message = str(err)
        if "PATH_NOT_FOUND" in message or "Path does not exist" in message:
            raise FileNotFoundError(f"input path not found: {path}") from err
        if "TIMESTAMP(NANOS" in message or "Illegal Parquet type" in message:
            return _open_nanoseconds(spark, paths)
        raise


def _open_nanoseconds(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files with nanosecond timestamps, which come as longs."""
    before = spark.conf.get(_NANOS_CONF, None)
    spark.conf.set(_NANOS_CONF, "true")
    try:
        return spark.read.parquet(*paths)
    finally:
        if before is None:
            spark.conf.unset(_NANOS_CONF)
        else:
            spark.conf.set(_NANOS_CONF, before)


def with_ordinal(spark: SparkSession, df: DataFrame, name: str = ORDINAL) -> DataFrame:
    """Add a gap-free 0-based input-order ordinal to a freshly read Parquet frame."""
    data_cols = df.columns
    scan = df.select(
        *[F.col(c) for c in data_cols],
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_pos"),
    )
    n_files = len(df.inputFiles())
    if n_files <= 1:
        return scan.select(F.col("_pos").cast("bigint").alias(name), *data_cols)
    counts = scan.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint").alias("_offset")
    )
    if n_files <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    joined = scan.join(offsets, "_file")
    return joined.select((F.col("_offset") + F.col("_pos")).cast("bigint").alias(name), *data_cols)


def with_file_ordinal(rows: DataFrame, name: str = ORDINAL) -> DataFrame:
    """Replace ``_file`` and ``_pos`` by one ordinal: the file's number, by name,
    in the bits from ``FILE_SHIFT`` on, and the row's position in the others."""
    names = rows.select("_file").distinct()
    number = F.row_number().over(Window.orderBy("_file")) - 1
    files = names.select("_file", number.cast("bigint").alias("_number"))  # one row per file
    if names.count() <= MAX_BROADCAST_FILES:
        files = F.broadcast(files)
    data_cols = [c for c in rows.columns if c not in ("_file", "_pos")]
    ordinal = F.shiftleft("_number", FILE_SHIFT) + F.col("_pos")
    return rows.join(files, "_file").select(ordinal.alias(name), *data_cols)


def _from_nanoseconds(name: str) -> Column:
    """The timestamp of nanoseconds since the epoch in a long column; wall-clock value kept."""
    return F.timestamp_add("MICROSECOND", F.expr(f"(`{name}` - pmod(`{name}`, 1000)) div 1000"),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def _conform(df: DataFrame, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Keep the named columns that exist, in the given order and types."""
    present = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for name, dtype in columns:
        if name not in present:
            continue
        source = present[name]
        col = F.col(name)
        if isinstance(dtype, T.TimestampNTZType) and isinstance(source, T.LongType):
            col = _from_nanoseconds(name)
        exprs.append(col.cast(dtype).alias(name))
    return df.select(*exprs)


def conform_trips(rows: DataFrame) -> DataFrame:
    """The trip columns of ``rows`` in their canonical types, behind the ordinal if there is one."""
    return nan_as_null_columns(_conform(rows, [(ORDINAL, T.LongType()), *TRIP_COLUMNS]))


def read_trip_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Trip rows of some files, with ordinals that also tell the file (see ``with_file_ordinal``)."""
    raw = _open_parquet(spark, paths).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_pos"))
    return conform_trips(with_file_ordinal(raw))


def read_trips(spark: SparkSession, path: str | list[str], ordinal: bool = True) -> DataFrame:
    """Read monthly trip Parquet files: the trip columns in their canonical
    types, NaN turned into NULL, and (optionally) the input-order ordinal first.

    Extra columns are ignored, narrower numeric types are widened and
    nanosecond timestamps are accepted. A missing path raises
    ``FileNotFoundError`` naming it.
    """
    raw = _open_parquet(spark, path)
    if ordinal:
        raw = with_ordinal(spark, raw)
    return conform_trips(raw)


def read_table(spark: SparkSession, path: str | list[str], ordinal: bool = False) -> DataFrame:
    """Read any Parquet table with every column as stored and NaN turned into NULL.

    Trip times stored in nanoseconds become timestamps.
    """
    raw = _open_parquet(spark, path)
    if ordinal:
        raw = with_ordinal(spark, raw)
    times = {n for n, t in TRIP_COLUMNS if isinstance(t, T.TimestampNTZType)}
    longs = [f.name for f in raw.schema.fields if f.name in times and isinstance(f.dataType, T.LongType)]
    return nan_as_null_columns(raw.withColumns({n: _from_nanoseconds(n) for n in longs}) if longs else raw)


def table_files(spark: SparkSession, path: str) -> list[str]:
    """The Parquet files behind ``path`` (a file, folder or glob), sorted by name."""
    return sorted(_open_parquet(spark, path).inputFiles())


def trips_path(folder: str) -> str:
    """Where a folder of tables keeps its trips: ``trips.parquet``, or files like ``trips-000.parquet``."""
    return f"{folder.rstrip('/')}/trips{{,-*}}.parquet"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables stored as ``<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"
