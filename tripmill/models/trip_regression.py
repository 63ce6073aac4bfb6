"""Predict a trip's duration or total amount from its distance, zones and pickup time.

The model is a sum of linear regressions on distance. A global least-squares baseline is fitted to
all trips. A regression per distance band and time slot fits its residuals, capturing traffic and
surcharges. A regression per route fits the remaining residuals, capturing bridges, tolls and flat
fares. Coefficients of small groups are shrunk towards zero, and unseen groups get no correction.

The corrections are validated before use. They are first fitted without the last two training months
and evaluated on those months to select their weight, which may be zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.calendar import in_months, month_of, time_slot
from tripmill.models.limits import is_valid_amount, is_valid_distance, is_valid_duration
from tripmill.operators.lookup import join_lookup
from tripmill.operators.prepare import with_duration
from tripmill.operators.trip_sets import TripYear
from tripmill.schema import PICKUP, ROUTE
from tripmill.sources.tables import YearSource, open_year
from tripmill.workspace import materialize

LAST_TRAINING_MONTH = 10
VALIDATION_MONTHS = 2
CORRECTION_WEIGHTS = (1.0, 0.75, 0.5, 0.25)

# Corrections must reduce the baseline error by at least this fraction in every validation month.
MIN_GAIN = 0.01

# Regularization: each group is fitted as if it also had this many trips with zero residual, at
# distances with this variance.
PRIOR_TRIPS = 20
PRIOR_DISTANCE_VARIANCE = 4.0

_TRAFFIC_KEYS = ("_band", "_slot")


def _with_traffic_keys(trips: DataFrame) -> DataFrame:
    """Add the time slot and the distance band: below 1 mile, below 3, below 7 and so on."""
    band = F.floor(F.log2(F.col("trip_distance") + 1))
    return trips.withColumns({"_band": band, "_slot": time_slot(PICKUP.time)})


def _aggregate_regression_sums(
    trips: DataFrame, keys: Sequence[str], y: Column
) -> DataFrame:
    """Aggregate each group's sufficient statistics for regressing ``y`` on the distance ``x``."""
    x = F.col("trip_distance")
    terms = {"x": x, "y": y, "xx": x * x, "xy": x * y}
    return trips.groupBy(*keys).agg(
        F.count("*").alias("n"),
        *(F.sum(term).alias(name) for name, term in terms.items()),
    )


def _fit_ridge_coefficients(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    ridge_penalty = PRIOR_TRIPS * PRIOR_DISTANCE_VARIANCE
    return sums.selectExpr(
        *keys,
        f"(xy - x * y / n) / (xx - x * x / n + {ridge_penalty}) AS _slope",
        f"y / (n + {PRIOR_TRIPS}) - _slope * x / n AS _intercept",
    )


@dataclass(frozen=True)
class TripModel:
    """A global linear fit plus weighted corrections, stored as keys and coefficients per level."""

    intercept: float
    slope: float
    levels: tuple[tuple[Sequence[str], DataFrame], ...] = ()
    correction_share: float = 1.0

    @classmethod
    def fit(cls, trips: DataFrame, target: str) -> "TripModel | None":
        """Fit ``target`` in two scans, or return None if ``trips`` is empty.

        Every trip must have a non-null target and distance.
        """
        y = F.col(target).cast("double")
        traffic_sums = materialize(
            _aggregate_regression_sums(_with_traffic_keys(trips), _TRAFFIC_KEYS, y),
            "traffic_sums",
        )
        n, sum_x, sum_y, sum_xx, sum_xy = (
            traffic_sums.groupBy().sum("n", "x", "y", "xx", "xy").first()
        )
        if not n:
            return None
        centered_sum_xx = sum_xx - sum_x * sum_x / n
        slope = (
            (sum_xy - sum_x * sum_y / n) / centered_sum_xx
            if centered_sum_xx > 1e-9 * sum_xx
            else 0.0
        )
        intercept = (sum_y - slope * sum_x) / n

        residual_sums = {
            "y": F.col("y") - intercept * F.col("n") - slope * F.col("x"),
            "xy": F.col("xy") - intercept * F.col("x") - slope * F.col("xx"),
        }
        model = cls(intercept, slope)._corrected_by(
            _TRAFFIC_KEYS, traffic_sums.withColumns(residual_sums)
        )
        route_sums = _aggregate_regression_sums(
            model.predict(trips, "_so_far"), ROUTE, y - F.col("_so_far")
        )
        return model._corrected_by(ROUTE, materialize(route_sums, "route_sums"))

    def predict(self, trips: DataFrame, output: str) -> DataFrame:
        """Add the prediction as the column ``output``; it is null only if the distance is null."""
        x = F.col("trip_distance")
        correction = self.correction_share * F.zeroifnull(
            F.col("_intercept") + F.col("_slope") * x
        )
        df = _with_traffic_keys(trips).withColumn(
            output, self.intercept + self.slope * x
        )
        for keys, coefficients in self.levels:
            df = join_lookup(df, coefficients, keys).withColumn(
                output, F.col(output) + correction
            )
            df = df.drop("_intercept", "_slope")
        return df.select(*trips.columns, output)

    def _corrected_by(self, keys: Sequence[str], sums: DataFrame) -> "TripModel":
        return replace(
            self, levels=(*self.levels, (keys, _fit_ridge_coefficients(sums, keys)))
        )


def select_correction_weight(train_df: DataFrame, target: str, year: int) -> float:
    """Select the correction weight that performs best in its worst validation month.

    Returns 0 if no weight beats the baseline by ``MIN_GAIN`` in every month. Returns 1 if there
    are no trips before the validation months or none in them, since validation is then impossible.
    """
    is_before_validation = in_months(
        PICKUP.time, year, last=LAST_TRAINING_MONTH - VALIDATION_MONTHS
    )
    model = TripModel.fit(train_df.filter(is_before_validation), target)
    if model is None:
        return 1.0
    baseline = model.intercept + model.slope * F.col("trip_distance")
    mae_exprs = (
        F.avg(
            F.abs(baseline + weight * (F.col("_corrected") - baseline) - F.col(target))
        )
        for weight in (0.0, *CORRECTION_WEIGHTS)
    )
    predictions = model.predict(train_df.filter(~is_before_validation), "_corrected")
    monthly_rows = predictions.groupBy(month_of(PICKUP.time)).agg(*mae_exprs).collect()
    if not monthly_rows:
        return 1.0
    monthly_mae = np.array([row[1:] for row in monthly_rows])
    max_excess_error = (monthly_mae[:, 1:] - (1 - MIN_GAIN) * monthly_mae[:, :1]).max(
        axis=0
    )
    return (
        CORRECTION_WEIGHTS[max_excess_error.argmin()]
        if max_excess_error.min() < 0
        else 0.0
    )


def _score_holdout_months(
    trips: TripYear, target: str, is_valid_target: Column, output: str
) -> DataFrame:
    valid_trips = (
        with_duration(trips.kept())
        .filter(is_valid_target & is_valid_distance())
        .select(PICKUP.time, *ROUTE, "trip_distance", target)
    )
    train_df = valid_trips.filter(
        in_months(PICKUP.time, trips.year, last=LAST_TRAINING_MONTH)
    )
    holdout_df = valid_trips.filter(
        in_months(PICKUP.time, trips.year, first=LAST_TRAINING_MONTH + 1)
    )
    model = TripModel.fit(train_df, target)
    if model is None:
        return holdout_df.withColumn(output, F.lit(0.0)).limit(0)
    weight = select_correction_weight(train_df, target, trips.year)
    return replace(model, correction_share=weight).predict(holdout_df, output)


def predict_trip_duration(spark: SparkSession, source: YearSource) -> DataFrame:
    """Train on valid trips through October and predict durations for the remaining months."""
    trips = open_year(spark, source)
    return _score_holdout_months(
        trips, "trip_duration", is_valid_duration(), "predicted_duration"
    )


def predict_trip_total(spark: SparkSession, source: YearSource) -> DataFrame:
    """Train on valid trips through October and predict total amounts for the remaining months."""
    trips = open_year(spark, source)
    is_valid_target = is_valid_amount("total_amount")
    return _score_holdout_months(
        trips, "total_amount", is_valid_target, "predicted_total"
    )
