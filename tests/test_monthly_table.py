import re

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_rows,
    snapshot_mtimes,
    trip,
    write_tables,
    make_trip_year,
)
from tripmill import TripYear
from tripmill.jobs.monthly_table import (
    read_monthly_table,
    reload_month,
    write_monthly_table,
)
from tripmill.plans import demand, zones
from tripmill.sources.tables import read_year

MAY, JUNE, JULY = (trip(f"2017-{month}-30 23:55:00") for month in ("05", "06", "07"))


@pytest.fixture
def table(spark, tmp_path):
    write_monthly_table(
        make_trip_year(spark, [MAY, JUNE, JULY]), str(tmp_path / "table")
    )
    return tmp_path / "table"


def counts(spark, table_path):
    return dict(
        collect_rows(
            demand.trips_by_month(spark, read_monthly_table(spark, str(table_path)))
        )
    )


def test_table_round_trips_prepared_trips(spark, odd_tables, tmp_path):
    trips = read_year(spark, odd_tables)
    write_monthly_table(trips, str(tmp_path / "table"))
    assert_same_rows(
        read_monthly_table(spark, str(tmp_path / "table")), trips.prepared()
    )


def test_write_fails_if_table_exists(spark, table):
    with pytest.raises(AnalysisException, match="already exists"):
        write_monthly_table(make_trip_year(spark, [MAY]), str(table))


def test_reload_overwrites_only_target_partition(spark, table):
    may_mtimes = snapshot_mtimes(table / "pu_month=5")
    reload_month(make_trip_year(spark, [MAY, MAY, JUNE, JUNE, JUNE]), str(table), 6)
    assert counts(spark, table) == {5: 1, 6: 3, 7: 1}
    assert snapshot_mtimes(table / "pu_month=5") == may_mtimes


def test_reload_clears_partition_only_with_allow_empty(spark, table):
    with pytest.raises(ValueError, match="no trips in month 6"):
        reload_month(make_trip_year(spark, [MAY]), str(table), 6)
    assert counts(spark, table) == {5: 1, 6: 1, 7: 1}
    reload_month(make_trip_year(spark, [MAY]), str(table), 6, allow_empty=True)
    assert counts(spark, table) == {5: 1, 7: 1}


def test_reload_rejects_mismatched_year(spark, table):
    mtimes_before = snapshot_mtimes(table)
    other_year = make_trip_year(spark, [JUNE, trip("2018-06-01 12:00:00")], year=2018)
    with pytest.raises(ValueError, match="holds 2017, not 2018"):
        reload_month(other_year, str(table), 6, allow_empty=True)
    assert snapshot_mtimes(table) == mtimes_before


def test_failed_reload_leaves_partition_unchanged(spark, table, tmp_path):
    trips = read_year(spark, write_tables(tmp_path / "input", trips=[JUNE, JUNE]))
    failing_df = trips.records.withColumn(
        "extra", F.raise_error("lost input").cast("double")
    )
    with pytest.raises(PySparkException, match="lost input"):
        reload_month(TripYear(failing_df, trips.zones), str(table), 6)
    assert counts(spark, table) == {5: 1, 6: 1, 7: 1}


def test_reload_rejects_invalid_month(spark, table):
    with pytest.raises(ValueError, match="13"):
        reload_month(make_trip_year(spark, [MAY]), str(table), 13)


def test_seasonal_report_uses_partition_pruning(spark, table, capsys):
    zones.pickup_zones_summer(spark, read_monthly_table(spark, str(table))).explain(
        "formatted"
    )
    assert re.search(r"PartitionFilters: .* IN \(6,7,8\)", capsys.readouterr().out)
