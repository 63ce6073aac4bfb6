"""Schemas for the input tables and the prepared table. Every field is nullable.

Timestamps are local wall-clock values without a time zone, so results do not depend on the session
time zone or on daylight saving time.
"""

from typing import NamedTuple

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DEFAULT_YEAR = 2017


class Side(NamedTuple):
    """Column names for one side of a trip (pickup or drop-off)."""

    name: str
    time: str
    location: str
    borough: str
    zone: str
    month: str
    day: str
    weekday: str
    hour: str
    minute: str


def _make_side(name: str, prefix: str) -> Side:
    suffixes = (
        "location_id",
        "borough",
        "zone",
        "month",
        "day",
        "weekday",
        "hour",
        "minute",
    )
    return Side(name, f"{name}_ts", *(f"{prefix}_{suffix}" for suffix in suffixes))


PICKUP = _make_side("pickup", "pu")
DROPOFF = _make_side("dropoff", "do")
SIDES = (PICKUP, DROPOFF)
ROUTE = (PICKUP.location, DROPOFF.location)

# Trip record schema. Field order matches the trip files.
TRIP_SCHEMA = StructType(
    [
        StructField("vendor_id", IntegerType()),
        StructField("pickup_ts", TimestampNTZType()),
        StructField("dropoff_ts", TimestampNTZType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("rate_code_id", IntegerType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("pu_location_id", LongType()),
        StructField("do_location_id", LongType()),
        StructField("payment_type", IntegerType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
    ]
)

# Zone lookup schema. Field order matches the lookup file.
ZONE_SCHEMA = StructType(
    [
        StructField("location_id", LongType()),
        StructField("borough", StringType()),
        StructField("zone", StringType()),
        StructField("service_zone", StringType()),
    ]
)

# Text file archive schema, with one row per line. Line 1 is each file's header.
LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)


def _label_fields(side: Side) -> list[StructField]:
    return [
        StructField(side.borough, StringType()),
        StructField(side.zone, StringType()),
    ]


def _calendar_fields(side: Side) -> list[StructField]:
    return [
        StructField(side.month, IntegerType()),
        StructField(side.day, IntegerType()),
        StructField(side.weekday, StringType()),
        StructField(side.hour, IntegerType()),
        StructField(side.minute, IntegerType()),
    ]


PREPARED_SCHEMA = StructType(
    [
        *TRIP_SCHEMA,
        *_label_fields(PICKUP),
        *_label_fields(DROPOFF),
        *_calendar_fields(PICKUP),
        *_calendar_fields(DROPOFF),
        StructField("trip_duration", LongType()),
    ]
)

TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)
PREPARED_COLUMNS = tuple(PREPARED_SCHEMA.names)

# Charge columns that sum to total_amount in a consistent record.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)
