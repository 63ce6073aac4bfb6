"""Named queries for each data preparation stage, and the SQL views that expose them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators.prepare import with_zones
from tripmill.schema import PICKUP, SIDES, TRIP_COLUMNS
from tripmill.sources.tables import YearSource, open_year
from tripmill.sources.views import (
    PREPARED_TRIPS_VIEW,
    TIMED_TRIPS_VIEW,
    ZONE_LOOKUP_VIEW,
    register_views,
)

_VIEW_LOCATIONS = {
    TIMED_TRIPS_VIEW: PICKUP.location,
    ZONE_LOOKUP_VIEW: "location_id",
    PREPARED_TRIPS_VIEW: PICKUP.location,
}

_VIEW_PROFILE_SQL = """
    SELECT :view AS view_name,
           count(*) AS row_count,
           :width AS column_count,
           count(DISTINCT IDENTIFIER(:location)) AS location_count
    FROM IDENTIFIER(:view)
"""


def clean_trips(spark: SparkSession, source: YearSource) -> DataFrame:
    """Return the trips that start and end within the year, with their 17 columns unchanged."""
    return open_year(spark, source).kept()


def zoned_trips(spark: SparkSession, source: YearSource) -> DataFrame:
    """Return the year's trips with pickup and drop-off borough and zone, null for unmatched ids."""
    trips = open_year(spark, source)
    zone_cols = [name for side in SIDES for name in (side.borough, side.zone)]
    return with_zones(trips.kept(), trips.zones, *SIDES).select(
        *TRIP_COLUMNS, *zone_cols
    )


def enriched_trips(spark: SparkSession, source: YearSource) -> DataFrame:
    """Return the year's trips with zone, calendar and duration columns (32 columns in total)."""
    return open_year(spark, source).prepared()


def sql_view_query(spark: SparkSession, source: YearSource) -> DataFrame:
    """Register the SQL views and return the row, column and distinct location counts of each."""
    register_views(open_year(spark, source))
    profiles = [
        spark.sql(
            _VIEW_PROFILE_SQL,
            args={
                "view": view,
                "location": location_col,
                "width": len(spark.table(view).columns),
            },
        )
        for view, location_col in _VIEW_LOCATIONS.items()
    ]
    return reduce(DataFrame.unionByName, profiles)
