from fractions import Fraction

import pytest

from tests.support import (
    assert_same_rows,
    prepare_trips_in_pandas,
    trip,
    make_trip_year,
)
from tripmill.plans.distributions import clipped_total_by_hour


def expected_clipping_stats(totals):
    """Return the inlier and clipped counts and inlier mean, min and max, using exact arithmetic."""
    inliers = [Fraction(total) for total in totals]
    while True:
        mean = sum(inliers) / len(inliers)
        sq_deviations = [(value - mean) ** 2 for value in inliers]
        threshold = 25 * sum(sq_deviations) / len(inliers)
        if max(sq_deviations) <= threshold:
            return (
                len(inliers),
                len(totals) - len(inliers),
                *map(float, (mean, min(inliers), max(inliers))),
            )
        inliers = [
            value
            for value, sq_dev in zip(inliers, sq_deviations)
            if sq_dev <= threshold
        ]


def test_clipping_matches_exact_arithmetic(spark, any_tables):
    by_hour = (
        prepare_trips_in_pandas(any_tables)
        .dropna(subset="total_amount")
        .groupby("pu_hour")
    )
    expected = [
        (hour, *expected_clipping_stats(totals))
        for hour, totals in by_hour.total_amount
    ]
    assert_same_rows(clipped_total_by_hour(spark, any_tables), expected)


@pytest.mark.parametrize(
    "totals, clipped",
    [
        pytest.param([0.1] * 77, 0, id="all equal"),
        pytest.param([7.3] * 25 + [19.9], 0, id="exactly on the limit"),
        pytest.param([7.3] * 26 + [19.9], 1, id="just beyond the limit"),
        pytest.param(
            [9.0, 11.0] * 30 + [1e3, -1e6, 1e9], 3, id="each hidden by the next"
        ),
        pytest.param(
            [9.0, 11.0] * 30 + [40.0, 1e18], 2, id="mean far from what remains"
        ),
        pytest.param(
            [1e12, 1e12 + 1] * 30 + [1e12 + 20], 1, id="small spread far from zero"
        ),
        pytest.param([9.0, 11.0] * 30 + [40.0, 1e300], 2, id="square overflows"),
        pytest.param([9.0] * 99 + [1.7e308, 1.7e308, -1.7e308], 3, id="sum overflows"),
        pytest.param([0.3] * 999 + [0.1 + 0.2], 1, id="neighbouring doubles"),
    ],
)
def test_numerical_edge_cases(spark, totals, clipped):
    result_df = clipped_total_by_hour(
        spark, make_trip_year(spark, [trip(total_amount=t) for t in totals])
    )
    assert result_df.first().clipped_count == clipped
    assert_same_rows(result_df, [(12, *expected_clipping_stats(totals))])


def test_rejects_sigma_threshold_that_could_clip_all_values(spark):
    with pytest.raises(ValueError, match="standard deviation"):
        clipped_total_by_hour(spark, make_trip_year(spark, [trip()]), sigmas=0.5)
