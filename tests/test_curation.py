import pytest

from tests.support import (
    ZONES,
    assert_matches_sql,
    assert_same_rows,
    make_dirty_trips,
    trip,
    void_of,
    write_tables,
    make_trip_year,
)
from tripmill.jobs import curation
from tripmill.jobs.curation import CuratedTrips
from tripmill.schema import PREPARED_COLUMNS, TRIP_COLUMNS
from tripmill.sources.tables import read_year
from tripmill.sql_definitions import load_sql_definition


def test_every_record_is_stored_once_with_its_outcome(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(curation, "COPIES_PER_BLOCK", 3)
    voided_trip = trip("2017-06-01 08:00:00", vendor_id=None)
    outcomes = [
        (trip(), "trusted"),
        *[(trip(), "copy")] * 7,
        (trip(store_and_fwd_flag="n"), "trusted"),
        (voided_trip, "voided"),
        (voided_trip, "copy"),
        (voided_trip | {"tip_amount": 1.0}, "trusted"),
        (void_of(voided_trip), "void"),
        (void_of(voided_trip), "copy"),
        (trip(seconds=60, trip_distance=100.0, total_amount=500.0), "trusted"),
        (trip(seconds=59), "implausible"),
        (trip(trip_distance=None), "implausible"),
        *[(trip(None), "not_in_year")] * 2,
    ]
    curated = CuratedTrips(spark, str(tmp_path / "curated"))
    curated.publish(make_trip_year(spark, [record for record, _ in outcomes]))

    trusted_df, quarantine_df = curated.read()
    assert trusted_df.columns == list(PREPARED_COLUMNS)
    stored_df = quarantine_df.union(trusted_df.selectExpr(*TRIP_COLUMNS, "'trusted'"))
    assert_same_rows(
        stored_df, [(*record.values(), outcome) for record, outcome in outcomes]
    )
    with pytest.raises(FileExistsError):
        curated.publish(make_trip_year(spark, []))


@pytest.mark.parametrize("times", [1, 2], ids=["once", "twice"])
def test_records_with_nulls_are_either_trusted_or_quarantined(spark, tmp_path, times):
    records = [
        *make_dirty_trips(),
        *(trip() | {name: None} for name in TRIP_COLUMNS),
    ] * times
    input_dir = write_tables(tmp_path / "input", trips=records, zones=ZONES)
    curated = CuratedTrips(spark, str(tmp_path / "curated"))
    curated.publish(read_year(spark, input_dir))

    trusted_df, quarantine_df = (df.select(*TRIP_COLUMNS) for df in curated.read())
    assert_same_rows(
        trusted_df.union(quarantine_df), read_year(spark, input_dir).records
    )
    for reader in curated, CuratedTrips(spark, curated.folder):
        assert_matches_sql(
            reader.totals(), input_dir, load_sql_definition("curated_trip_table")
        )


def test_row_count_mismatch_prevents_publishing(spark, tmp_path):
    curated = CuratedTrips(spark, str(tmp_path / "curated"))
    with pytest.raises(ValueError, match="1 records were read, but 2 were stored"):
        curated.publish(make_trip_year(spark, [trip()], zones=[*ZONES, ZONES[0]]))
    with pytest.raises(FileNotFoundError):
        curated.read()
