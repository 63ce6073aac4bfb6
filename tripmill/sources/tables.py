"""Readers for the Parquet input tables, and the source types that named queries accept."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators.trip_sets import PreparedTrips, TripSet, TripYear
from tripmill.schema import DEFAULT_YEAR, LINE_SCHEMA, TRIP_SCHEMA, ZONE_SCHEMA

TABLE_SCHEMAS = {
    "trips": TRIP_SCHEMA,
    "zones": ZONE_SCHEMA,
    "trip_csv_lines": LINE_SCHEMA,
    "zone_csv_lines": LINE_SCHEMA,
}

# Accepted by every query: a folder of input tables, or already loaded records and their lookup.
YearSource = str | PathLike | TripYear

# Aggregate-only reports also accept a DataFrame of prepared trips, or any other trip set.
ReportSource = YearSource | DataFrame | TripSet


def read_table(spark: SparkSession, folder: str | PathLike, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema, avoiding an inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_year(
    spark: SparkSession, folder: str | PathLike, year: int = DEFAULT_YEAR
) -> TripYear:
    """Read one year of trips from the ``trips`` and ``zones`` tables in ``folder``."""
    trips_df = read_table(spark, folder, "trips")
    return TripYear(trips_df, lambda: read_table(spark, folder, "zones"), year)


def open_year(spark: SparkSession, source: YearSource) -> TripYear:
    """Resolve the source of a query that needs the raw records or the zone lookup."""
    if isinstance(source, TripYear):
        return source
    if isinstance(source, (str, PathLike)):
        return read_year(spark, source)
    raise TypeError(f"Expected a folder or a TripYear, not {type(source).__name__}.")


def open_trips(spark: SparkSession, source: ReportSource) -> TripSet:
    """Resolve the source of a report."""
    if isinstance(source, TripSet):
        return source
    if isinstance(source, DataFrame):
        return PreparedTrips(source)
    return open_year(spark, source)
