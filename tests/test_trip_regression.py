import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    prepare_trips_in_pandas,
    collect_rows,
    trip,
    make_trip_year,
)
from tripmill.models.trip_regression import predict_trip_duration, predict_trip_total

NOVEMBER = "2017-11-08 12:00:00"

TARGETS = {
    "trip_duration": (predict_trip_duration, "60 <= trip_duration <= 10800"),
    "total_amount": (predict_trip_total, "0 < total_amount <= 500"),
}


def make_metered_trip(start, miles, **overrides):
    return trip(
        start,
        trip_distance=float(miles),
        **{"total_amount": 3 + 2.5 * miles, **overrides},
    )


TRAINING_TRIPS = [
    make_metered_trip("2017-05-10 12:00:00", miles) for miles in range(1, 21)
]


def predicted_totals(spark, trips):
    scored_df = predict_trip_total(spark, make_trip_year(spark, trips))
    return [row.predicted_total for row in scored_df.collect()]


@pytest.mark.parametrize("target", TARGETS)
@pytest.mark.parametrize("source", ["small_tables", "large_tables"])
def test_holdout_mae_is_below_linear_baseline(spark, request, source, target):
    folder = request.getfixturevalue(source)
    predict, target_filter = TARGETS[target]
    valid_pdf = prepare_trips_in_pandas(folder).query(
        f"{target_filter} and 0 < trip_distance <= 100"
    )
    training = valid_pdf[valid_pdf.pu_month <= 10]
    holdout = valid_pdf[valid_pdf.pu_month > 10]
    coefficients = np.polyfit(training.trip_distance, training[target], 1)
    baseline_mae = (
        (np.polyval(coefficients, holdout.trip_distance) - holdout[target]).abs().mean()
    )

    scored_pdf = predict(spark, folder).toArrow().to_pandas()
    columns = ["pickup_ts", "trip_distance", target]
    assert_same_rows(
        scored_pdf[columns].itertuples(index=False),
        holdout[columns].itertuples(index=False),
    )
    assert (scored_pdf.iloc[:, -1] - scored_pdf[target]).abs().mean(
        skipna=False
    ) < baseline_mae


@pytest.mark.parametrize("predict", [predict_trip_duration, predict_trip_total])
def test_edge_case_rows_get_finite_predictions(spark, odd_tables, predict):
    predictions = [row[-1] for row in predict(spark, odd_tables).collect()]
    assert predictions and np.isfinite(predictions).all()


def test_null_and_unseen_ids_fall_back_to_linear_baseline(spark):
    holdout = [
        make_metered_trip(NOVEMBER, 60, pu_location_id=None),
        make_metered_trip(NOVEMBER, 60, do_location_id=77),
    ]
    assert predicted_totals(spark, TRAINING_TRIPS + holdout) == pytest.approx(
        [153.0, 153.0]
    )


def test_model_learns_route_toll(spark):
    toll_trips = [
        t | {"do_location_id": 3, "total_amount": t["total_amount"] + 6}
        for t in TRAINING_TRIPS
    ]
    holdout = [
        make_metered_trip(NOVEMBER, 4),
        make_metered_trip(NOVEMBER, 4, do_location_id=3),
    ]
    predictions = sorted(
        predicted_totals(spark, (TRAINING_TRIPS + toll_trips) * 20 + holdout)
    )
    assert predictions == pytest.approx([13.0, 19.0], abs=0.2)


def make_detour_trip(start, miles, detour=0, **overrides):
    """Build a trip whose duration and total include a detour that ``trip_distance`` omits."""
    total_miles = miles + detour
    defaults = {"trip_distance": float(miles), "total_amount": 3 + 2.5 * total_miles}
    return trip(start, 120 + 180 * total_miles, **defaults | overrides)


def compute_model_and_baseline_errors(spark, target, training, holdout):
    def get_target_values(trips):
        if target == "total_amount":
            return np.array([record[target] for record in trips])
        return np.array(
            [(record["dropoff_ts"] - record["pickup_ts"]).seconds for record in trips]
        )

    baseline = np.poly1d(
        np.polyfit(
            [t["trip_distance"] for t in training], get_target_values(training), 1
        )
    )
    scored_pdf = (
        TARGETS[target][0](spark, make_trip_year(spark, training + holdout))
        .toArrow()
        .to_pandas()
    )
    predictions = (scored_pdf.iloc[:, -1], baseline(scored_pdf.trip_distance))
    return [(predicted - scored_pdf[target]).abs().mean() for predicted in predictions]


def make_two_route_trips(month, detour):
    start = f"2017-{month:02}-10 12:00:00"
    direct_trips = [make_detour_trip(start, miles) for miles in range(1, 21)]
    return (
        direct_trips
        + [
            make_detour_trip(start, miles, detour, do_location_id=3)
            for miles in range(1, 21)
        ]
    ) * 5


@pytest.mark.parametrize("target", TARGETS)
def test_falls_back_to_baseline_when_corrections_fail_validation(spark, target):
    training = (
        make_two_route_trips(5, 3)
        + make_two_route_trips(9, -1)
        + make_two_route_trips(5, 0)
        + make_two_route_trips(10, -1)
    )
    model_mae, baseline_mae = compute_model_and_baseline_errors(
        spark, target, training, make_two_route_trips(11, -1)
    )
    assert model_mae == pytest.approx(baseline_mae)


@pytest.mark.parametrize("target", TARGETS)
@pytest.mark.parametrize("month", [5, 10])
def test_model_is_no_worse_than_baseline_with_heavily_duplicated_training_trip(
    spark, target, month
):
    duplicates = [make_detour_trip(f"2017-{month:02}-10 12:00:00", 2, detour=30)] * 300
    training = (
        make_two_route_trips(5, 2)
        + make_two_route_trips(9, 2)
        + make_two_route_trips(10, 2)
        + duplicates
    )
    model_mae, baseline_mae = compute_model_and_baseline_errors(
        spark, target, training, make_two_route_trips(11, 2)
    )
    assert model_mae <= 1.05 * baseline_mae


def test_holdout_totals_do_not_leak_into_training(spark):
    holdout = [make_metered_trip(NOVEMBER, 4, total_amount=400.0)] * 50
    assert predicted_totals(spark, TRAINING_TRIPS + holdout) == pytest.approx(
        [13.0] * 50
    )


def test_predicts_mean_when_training_distance_is_constant(spark):
    training = [
        trip(trip_distance=0.1, total_amount=total) for total in (8.0, 10.0, 12.0)
    ]
    assert predicted_totals(
        spark, [*training, make_metered_trip(NOVEMBER, 9)]
    ) == pytest.approx([10.0])


def test_empty_training_set_returns_no_rows(spark):
    scored_df = predict_trip_duration(spark, make_trip_year(spark, [trip(NOVEMBER)]))
    assert scored_df.dtypes[-2:] == [
        ("trip_duration", "bigint"),
        ("predicted_duration", "double"),
    ]
    assert collect_rows(scored_df) == []
