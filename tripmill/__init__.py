"""Analytics for metered cab trips on Apache Spark.

Every named query takes ``(spark, source)`` and returns a DataFrame. The source is either a
folder containing ``trips.parquet`` and ``zones.parquet``, or a :class:`TripYear` built from any
two DataFrames with those schemas.
"""

from tripmill.operators.prepare import prepare
from tripmill.operators.trip_sets import TripYear
from tripmill.schema import DROPOFF, PICKUP

__all__ = ["DROPOFF", "PICKUP", "TripYear", "prepare"]
