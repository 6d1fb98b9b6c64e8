"""Star-schema jobs over a folder of tables (``<folder>/trips.parquet``).

Each job takes a session and the folder, and returns a DataFrame. Work
tables go to a fresh folder under the session's checkpoint folder. The
analytical questions can also be put to a published star, whose folder is
``published``; nothing is then rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import analytics, zones
from tripmart.operators.cleansing import cleanse, data_columns, drop_incomplete
from tripmart.operators.dimensional import FACT_KEYS, STAR_TABLES, Star, build_dimension, star_view
from tripmart.operators.integrity import integrity_checks
from tripmart.operators.ordering import sequence_ids
from tripmart.plans.star import SMALL_DIMENSION_ROWS, build_star, load_star, star_from_cleansed
from tripmart.schema import ORDINAL
from tripmart.session import int_setting, lasting_path, scratch_path
from tripmart.sources.parquet import read_trips, trips_path
from tripmart.sources.sinks import materialize, publish_tables


def trips_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_trips(spark, trips_path(folder))


def _star(spark: SparkSession, folder: str, policy: str = "pipeline", name: str = "star",
          write_fact: bool = False, only: list[str] | None = None, with_fact: bool = True):
    return build_star(spark, trips_of(spark, folder), scratch_path(spark, name), policy,
                      write_fact=write_fact, only=only, with_fact=with_fact)


def _stored_star(spark: SparkSession, folder: str, policy: str, name: str, target: str | None) -> DataFrame:
    """The fact of a newly built star whose six tables replace those at ``target/<table>``,
    by default a folder of the warehouse named for the job."""
    cleansed = materialize(spark, cleanse(trips_of(spark, folder), policy), scratch_path(spark, name))
    return star_from_cleansed(spark, cleansed, target or lasting_path(spark, name), write_fact=True).fact


def star_build(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build and write the six star tables (``pipeline`` cleansing); return the fact."""
    return _stored_star(spark, folder, "pipeline", "star_build", target)


def star_build_nulls_only(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The star with only incomplete rows removed (repeats kept); return the fact."""
    return _stored_star(spark, folder, "nulls_only", "star_build_nulls_only", target)


def audited_star_build(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The star over the audited cleansing; NULL codes get keys of their own."""
    return _stored_star(spark, folder, "audited", "audited_star_build", target)


def publish_star(spark: SparkSession, folder: str, namespace: str = "trip_star",
                 location: str | None = None) -> DataFrame:
    """Build the star and publish the six tables to ``namespace``, with row counts.

    The tables lie in ``location``, by default a folder of the warehouse named
    for the namespace; each run replaces what the run before it published.
    """
    location = location or lasting_path(spark, namespace)
    work = scratch_path(spark, "publish_star")
    star = build_star(spark, trips_of(spark, folder), work, "pipeline")
    return publish_tables(spark, star.tables(), namespace, location=location,
                          order=STAR_TABLES)


def _dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One dimension alone. Removing repeats keeps each value's first row, so the
    numbering is the same without it and only the dimension's columns are read."""
    return build_dimension(drop_incomplete(trips_of(spark, folder)), name)


def payment_dim(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "payment_dim")


def datetime_dim(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "datetime_dim")


def location_dim(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "location_dim")


def vendor_dim(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "vendor_dim")


def rate_dim(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "rate_dim")


def star_trip_view(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows joined back to all five dimensions."""
    return star_view(_star(spark, folder, "pipeline", "star_view"))


def trip_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed rows (``pipeline``) numbered 0, 1, 2, ... in input order."""
    star = _star(spark, folder, "pipeline", "trip_ids", only=[], with_fact=False)
    numbered = sequence_ids(star.cleansed, ORDINAL, "trip_id", start=0)
    return numbered.select("trip_id", *data_columns(star.cleansed))


def _asked(spark: SparkSession, folder: str, published: str | None, dims: list[str], measures: list[str]) -> Star:
    """The star published at ``published``, or a new one of just these dimensions and measures."""
    if published:
        return load_star(spark, published)
    natural = {column for _, dim, column, _ in FACT_KEYS if dim in dims}
    return build_star(spark, trips_of(spark, folder), scratch_path(spark, "question"), only=dims,
                      columns=[*sorted(natural), *measures])


def revenue_by_hour_weekday(spark: SparkSession, folder: str, published: str | None = None) -> DataFrame:
    return analytics.revenue_by_hour_weekday(
        _asked(spark, folder, published, ["datetime_dim"], ["total_amount", "trip_distance"]))


def payment_breakdown(spark: SparkSession, folder: str, published: str | None = None) -> DataFrame:
    return analytics.payment_breakdown(
        _asked(spark, folder, published, ["payment_dim"], ["total_amount", "tip_amount"]))


def top_pickup_locations(spark: SparkSession, folder: str, published: str | None = None) -> DataFrame:
    return analytics.top_pickup_locations(_asked(spark, folder, published, ["location_dim"], ["total_amount"]))


def monthly_revenue_trend(spark: SparkSession, folder: str, published: str | None = None) -> DataFrame:
    return analytics.monthly_revenue_trend(_asked(spark, folder, published, ["datetime_dim"], ["total_amount"]))


def vendor_rank_by_rate(spark: SparkSession, folder: str, published: str | None = None) -> DataFrame:
    return analytics.vendor_rank_by_rate(
        _asked(spark, folder, published, ["vendor_dim", "rate_dim"], ["total_amount"]))


def fact_quality_check(spark: SparkSession, folder: str, published: str | None = None) -> DataFrame:
    # The check reads only measures, which the fact copies from the cleansed rows.
    fact = load_star(spark, published).fact if published else cleanse(trips_of(spark, folder))
    return analytics.fact_quality_check(fact)


def zone_pair_flows(spark: SparkSession, folder: str, published: str | None = None) -> DataFrame:
    """Trips and revenue for every pair of pickup and dropoff zone."""
    return zones.zone_pair_flows(_asked(spark, folder, published, ["location_dim"], ["total_amount"]))


def star_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star and count violations of its invariants."""
    star = _star(spark, folder, "pipeline", "star_integrity", write_fact=True)
    return integrity_checks(star, int_setting(spark, "broadcastDimensionRows", SMALL_DIMENSION_ROWS))
