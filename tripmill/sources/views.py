"""Temporary views that let analysts query the trips in SQL."""

from tripmill.operators.prepare import drop_missing_timestamps
from tripmill.operators.trip_sets import TripYear

TIMED_TRIPS_VIEW = "timed_trips"
ZONE_LOOKUP_VIEW = "zone_lookup"
PREPARED_TRIPS_VIEW = "trip_data"


def register_views(trips: TripYear) -> None:
    """Create or replace three session-scoped temporary views.

    ``timed_trips`` contains the records with both timestamps, from any year; ``zone_lookup`` the
    lookup table; and ``trip_data`` the year's prepared trips. Views are lazy, so no data is read.
    """
    drop_missing_timestamps(trips.records).createOrReplaceTempView(TIMED_TRIPS_VIEW)
    trips.zones.createOrReplaceTempView(ZONE_LOOKUP_VIEW)
    trips.prepared().createOrReplaceTempView(PREPARED_TRIPS_VIEW)
