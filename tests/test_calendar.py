from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import make_df, collect_rows
from tripmill import PICKUP
from tripmill.functions.calendar import (
    at_hour,
    calendar_parts,
    to_wall_clock_seconds,
    from_wall_clock_seconds,
    date_of,
    hour_of,
    time_slot,
)

# Nonexistent local times in the time zones below, a leap day and both sides of the Unix epoch.
EDGE_CASE_TIMESTAMPS = [
    datetime(2017, 3, 12, 2, 30, 15),
    datetime(2017, 10, 15, 0, 30),
    datetime(2011, 12, 30, 12),
    datetime(2020, 2, 29, 23, 59, 59),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(1970, 1, 1),
]


def expected_calendar_parts(ts):
    slot = ts.hour + (24 if ts.weekday() >= 5 else 0)
    parts = (ts.month, ts.day, ts.strftime("%A"), ts.hour, ts.minute)
    return (*parts, ts.date(), slot, ts.replace(minute=0, second=0), ts)


@pytest.mark.parametrize(
    "zone", ["UTC", "America/Chicago", "America/Sao_Paulo", "Pacific/Apia"]
)
@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(others=st.lists(st.datetimes(), min_size=50))
def test_calendar_parts_match_python_in_any_session_time_zone(spark, zone, others):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    timestamps = [ts.replace(microsecond=0) for ts in EDGE_CASE_TIMESTAMPS + others]
    df = make_df(session, [(ts,) for ts in timestamps], "pickup_ts timestamp_ntz")
    parts_df = df.withColumns(
        calendar_parts(PICKUP) | {"day": date_of(PICKUP.time)}
    ).select(
        "*",
        time_slot(PICKUP.time).alias("slot"),
        at_hour("day", PICKUP.hour).alias("hour_start"),
        from_wall_clock_seconds(to_wall_clock_seconds(PICKUP.time)).alias("restored"),
    )
    assert collect_rows(parts_df.drop(PICKUP.time)) == [
        expected_calendar_parts(ts) for ts in timestamps
    ]


def test_hour_of_uses_session_time_zone_for_tz_aware_timestamps(spark):
    df = spark.sql("SELECT TIMESTAMP '2017-05-10 22:15:00' AS time")
    assert collect_rows(df.select(hour_of("time"))) == [(22,)]
