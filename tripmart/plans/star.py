"""Building and publishing the trip star.

The cleansed rows are written once as Parquet under the job's scratch folder
and read back. That cuts the lineage (a lost executor re-reads the table
instead of re-running the deduplication), and lets each dimension read only
the one or two columns it needs. Each dimension is written and read back
too; its row count is then known, and only dimensions below
``SMALL_DIMENSION_ROWS`` are broadcast into the fact join. The pickup-time
dimension grows with the data and is joined with a shuffle when large.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.cleansing import cleanse
from tripmart.operators.dimensional import (
    SMALL_DIMENSION_ROWS,
    STAR_TABLES,
    Star,
    build_dimensions,
    fact_table,
)
from tripmart.schema import ORDINAL
from tripmart.session import int_setting
from tripmart.sources.sinks import materialize, write_parquet


def star_from_cleansed(spark: SparkSession, cleansed: DataFrame, workdir: str,
                       write_fact: bool = False, only: list[str] | None = None,
                       with_fact: bool = True, carry: tuple[str, ...] = ()) -> Star:
    """Dimensions (written under ``workdir``) and fact from materialised cleansed rows.

    ``only`` limits the build to the named dimensions; the fact then carries
    only their keys (plus the measures, and the columns in ``carry``).
    """
    dims: dict[str, DataFrame] = {}
    paths: dict[str, str] = {}
    small: set[str] = set()
    limit = int_setting(spark, "broadcastDimensionRows", SMALL_DIMENSION_ROWS)
    for name, dim in build_dimensions(cleansed, only).items():
        paths[name] = f"{workdir}/{name}"
        dims[name] = materialize(spark, dim, paths[name])
        if dims[name].count() <= limit:
            small.add(name)
    fact = fact_table(cleansed, dims, small, carry) if with_fact else None
    if write_fact and fact is not None:
        paths["fact_table"] = f"{workdir}/fact_table"
        fact = materialize(spark, fact, paths["fact_table"])
    return Star(dims=dims, fact=fact, cleansed=cleansed, paths=paths)


def build_star(spark: SparkSession, trips: DataFrame, workdir: str,
               policy: str = "pipeline", write_fact: bool = False,
               only: list[str] | None = None, with_fact: bool = True,
               columns: list[str] | None = None) -> Star:
    """Cleanse ``trips`` (with its ordinal) under ``policy`` and build the star.

    Intermediate and output tables go under ``workdir``. The fact table stays
    lazy unless ``write_fact`` is set. ``only`` limits the build to the named
    dimensions, and the fact to their keys; ``with_fact=False`` skips the fact.
    ``columns`` are the trip columns that the dimensions and the fact need;
    others are not written after cleansing, which looks at all of them.
    """
    kept = cleanse(trips, policy)
    if columns is not None:
        kept = kept.select(ORDINAL, *columns)
    cleansed = materialize(spark, kept, f"{workdir}/cleansed")
    star = star_from_cleansed(spark, cleansed, workdir, write_fact, only, with_fact)
    star.paths["cleansed"] = f"{workdir}/cleansed"
    return star


def write_star(star: Star, target: str) -> None:
    """Replace the six tables at ``target/<table>`` by those of ``star``."""
    for name, rows in star.tables().items():
        write_parquet(rows, f"{target}/{name}")


def read_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six published tables stored as Parquet folders under ``folder``."""
    return {name: spark.read.parquet(f"{folder}/{name}") for name in STAR_TABLES}


def load_star(spark: SparkSession, folder: str) -> Star:
    """A published star (``<folder>/<table>`` Parquet folders, as ``build_star``
    writes them with ``write_fact``) ready for the star queries, without
    rebuilding it. The cleansed rows are read too when they were kept."""
    tables = read_star(spark, folder)
    dims = {name: tables[name] for name in STAR_TABLES if name != "fact_table"}
    try:
        cleansed = spark.read.parquet(f"{folder}/cleansed")
    except AnalysisException:  # a star published without its cleansed rows
        cleansed = None
    return Star(dims=dims, fact=tables["fact_table"], cleansed=cleansed,
                paths={name: f"{folder}/{name}" for name in STAR_TABLES})
