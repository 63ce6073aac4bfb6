"""Anomaly scores for detecting meter faults and overcharges.

Three log-scale features describe a trip:

* distance;
* pace: seconds per mile, relative to the baseline for that hour of a weekday or weekend;
* markup: the fare, relative to the fitted tariff's prediction for its distance and duration.

Where a missing field prevents computing these, log duration, log fare and log total are used as
fallbacks.

The model stores the mean and variance of each feature per route. Routes with few trips are shrunk
towards their borough pair, and borough pairs towards the citywide baseline.

Each feature is scored as a z-score. Invalid values, such as a negative duration, have no logarithm
and are caught by validation rules instead.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.calendar import TIME_SLOTS, time_slot
from tripmill.functions.literals import nested_literal
from tripmill.functions.measures import is_mismatched
from tripmill.models.limits import is_valid_amount, is_valid_distance, is_valid_duration
from tripmill.operators.lookup import join_lookup
from tripmill.operators.prepare import rejection_reason, with_duration, with_zones
from tripmill.operators.trip_sets import TripYear
from tripmill.schema import PICKUP, ROUTE, SIDES, TRIP_COLUMNS
from tripmill.sources.tables import YearSource, open_year
from tripmill.workspace import materialize

ANOMALY_THRESHOLD = 5.0
RULE_VIOLATION_SCORE = 10.0

# Weight, in trips, of the parent group's prior in a group's mean and variance.
PRIOR_TRIPS = 5

# Floor the standard deviation at 5%, or any deviation from a flat fare gets an unbounded score.
MIN_STDDEV = 0.05

# Fares above twice or below half the tariff are excluded from training. On a low-volume route they
# would inflate the variance enough to go undetected.
MAX_TRAINING_MARKUP = math.log(2)

# Reason codes for each feature's high and low outliers. Each feature is derived from the ones
# before it, so the first to reach the threshold is the likely cause.
FEATURES = {
    "distance": ("too_far", "too_near"),
    "pace": ("too_slow", "too_fast"),
    "markup": ("overcharge", "undercharge"),
    "duration": ("too_slow", "too_fast"),
    "fare": ("overcharge", "undercharge"),
    "total": ("overcharge", "undercharge"),
}

# The offset stabilizes the logarithm for very short trips, which meters measure imprecisely.
_LOG_MILES = "ln(trip_distance + 0.25)"
_LOG_PACE = f"ln(trip_duration) - {_LOG_MILES}"

# The tariff is a base fare plus a rate per mile and a rate per minute.
_TARIFF_TERMS = ("1D", "trip_distance", "trip_duration / 60")

_BOROUGH_COLUMNS = ("pu_borough", "do_borough")
_SUM_COLUMNS = (
    "n",
    *(f"{name}_{power}" for name in FEATURES for power in ("sum", "squares")),
)


def _fit_fare_and_pace(trips: DataFrame) -> tuple[Column, Column]:
    """Fit the least-squares fare and the baseline pace per time slot in a single scan."""
    product_sums = [
        f"sum({a} * {b})"
        for a in _TARIFF_TERMS
        for b in (*_TARIFF_TERMS, "fare_amount")
    ]
    by_slot = trips.groupBy(time_slot(PICKUP.time)).agg(
        *map(F.expr, ["count(*)", f"sum({_LOG_PACE})", *product_sums])
    )
    sums = np.zeros((TIME_SLOTS, 2 + len(product_sums)))
    for slot, *values in by_slot.collect():
        sums[slot] = values
    counts, pace_sums = sums[:, 0], sums[:, 1]

    normal_equations = sums[:, 2:].sum(axis=0).reshape(len(_TARIFF_TERMS), -1)
    rates = np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=None
    )[0].tolist()
    expected_fare = sum(rate * F.expr(term) for rate, term in zip(rates, _TARIFF_TERMS))

    overall_pace = pace_sums.sum() / max(counts.sum(), 1)
    slot_paces = (
        (pace_sums + PRIOR_TRIPS * overall_pace) / (counts + PRIOR_TRIPS)
    ).tolist()
    return expected_fare, F.get(
        nested_literal(slot_paces, "array<double>"), time_slot(PICKUP.time)
    )


def _with_features(
    trips: DataFrame, expected_fare: Column, expected_pace: Column
) -> DataFrame:
    has_distance = F.col("trip_distance") > 0
    has_distance_and_duration = has_distance & (F.col("trip_duration") > 0)
    return trips.withColumns(
        {
            "distance": F.when(has_distance, F.expr(_LOG_MILES)),
            "pace": F.when(
                has_distance_and_duration, F.expr(_LOG_PACE) - expected_pace
            ),
            "markup": F.when(
                has_distance_and_duration,
                F.ln(F.try_divide("fare_amount", expected_fare)),
            ),
            "duration": F.ln("trip_duration"),
            "fare": F.ln("fare_amount"),
            "total": F.ln("total_amount"),
        }
    )


def _mask_redundant_features(features: DataFrame) -> DataFrame:
    """Set each fallback feature to null where a more precise check of that value is available."""
    primary_checks = {
        "duration": F.col("pace"),
        "fare": F.col("markup"),
        "total": is_mismatched(),
    }
    return features.withColumns(
        {
            name: F.when(check.isNull(), F.col(name))
            for name, check in primary_checks.items()
        }
    )


def _aggregate_route_sums(features: DataFrame) -> DataFrame:
    return features.groupBy(*ROUTE).agg(
        F.count("*").alias("n"),
        *(F.expr(f"sum({name}) AS {name}_sum") for name in FEATURES),
        *(F.expr(f"sum({name} * {name}) AS {name}_squares") for name in FEATURES),
    )


def _roll_up(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sums.groupBy(*keys).sum(*_SUM_COLUMNS).toDF(*keys, *_SUM_COLUMNS)


def _compute_city_baseline(sums: DataFrame) -> dict[str, Column]:
    """Compute each feature's citywide mean and variance; null if there is no training data."""
    columns = []
    for name in FEATURES:
        variance = f"{name}_squares / n - pow({name}_sum / n, 2)"
        columns += [f"{name}_sum / n AS {name}_mean", f"{variance} AS {name}_variance"]
    baseline = _roll_up(sums, []).selectExpr(*columns).first()
    return {
        name: F.lit(value).cast("double") for name, value in baseline.asDict().items()
    }


def _shrink_to_parent(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's means and variances, shrunk towards the parent values in ``sums``."""
    weight = f"(n + {PRIOR_TRIPS})"
    columns = []
    for name in FEATURES:
        mean = f"({name}_sum + {PRIOR_TRIPS} * {name}_mean) / {weight}"
        prior_squares = f"{PRIOR_TRIPS} * ({name}_variance + pow({name}_mean, 2))"
        variance = f"({name}_squares + {prior_squares}) / {weight} - pow({mean}, 2)"
        columns += [f"{mean} AS {name}_mean", f"{variance} AS {name}_variance"]
    return sums.selectExpr(*keys, *columns)


def _feature_score(name: str, city_baseline: dict[str, Column]) -> Column:
    """Compute a feature's z-score against its route baseline, falling back to the city baseline."""
    mean, variance = (
        F.coalesce(stat, city_baseline[stat])
        for stat in (f"{name}_mean", f"{name}_variance")
    )
    stddev = F.sqrt(F.greatest(variance, F.lit(MIN_STDDEV**2)))
    return ((F.col(name) - mean) / stddev).alias(f"{name}_score")


def _first_rule_violation(year: int) -> Column:
    """Return the first validation rule that a record violates, or null if it passes them all."""
    return F.coalesce(
        rejection_reason(year),
        F.when(F.col("trip_duration") <= 0, "no_duration")
        .when(F.col("trip_distance") <= 0, "no_distance")
        .when(F.least("fare_amount", "total_amount") < 0, "negative_amount")
        .when(F.col("fare_amount") == 0, "no_fare")
        .when(is_mismatched(), "total_mismatch"),
    )


def _with_anomaly_columns(scored: DataFrame, threshold: float) -> DataFrame:
    """Combine ``fault`` and the feature scores into an overall score, a flag and a reason."""
    scores = {name: F.col(f"{name}_score") for name in FEATURES}
    rule_score = F.when(F.isnotnull("fault"), RULE_VIOLATION_SCORE).otherwise(0.0)
    is_anomaly = F.col("anomaly_score") >= threshold
    has_time_score = F.coalesce(scores["pace"], scores["duration"]).isNotNull()
    has_amount_score = F.coalesce(
        scores["markup"], scores["fare"], scores["total"]
    ).isNotNull()
    reason = F.when(
        ~is_anomaly,
        F.when(has_time_score & has_amount_score, "normal").otherwise("unscored"),
    )
    reason = reason.when(F.isnotnull("fault"), F.col("fault"))
    for name, (high_reason, low_reason) in FEATURES.items():
        reason = reason.when(scores[name] >= threshold, high_reason)
        reason = reason.when(scores[name] <= -threshold, low_reason)
    return (
        scored.withColumn(
            "anomaly_score", F.greatest(rule_score, *map(F.abs, scores.values()))
        )
        .withColumns({"is_anomaly": is_anomaly, "reason": reason})
        .drop("fault")
    )


@dataclass(frozen=True)
class NormalTrips:
    """Baseline model of normal trips, trained by :meth:`fit` and applied by :meth:`score`."""

    tariff: Column
    usual_pace: Column
    city: dict[str, Column]
    routes: DataFrame

    @classmethod
    def fit(cls, trips: TripYear) -> "NormalTrips":
        """Fit on the year's valid trips in two scans: fare and pace, then route baselines."""
        valid_trips = with_duration(trips.kept()).filter(
            is_valid_distance() & is_valid_duration() & is_valid_amount("fare_amount")
        )
        expected_fare, expected_pace = _fit_fare_and_pace(valid_trips)
        features = _with_features(valid_trips, expected_fare, expected_pace)
        is_markup_in_range = F.abs("markup") <= MAX_TRAINING_MARKUP
        train_df = features.filter(is_markup_in_range & is_valid_amount("total_amount"))
        sums = materialize(
            with_zones(_aggregate_route_sums(train_df), trips.zones, *SIDES),
            "route_sums",
        )

        city_baseline = _compute_city_baseline(sums)
        borough_baselines = _shrink_to_parent(
            _roll_up(sums, _BOROUGH_COLUMNS).withColumns(city_baseline),
            _BOROUGH_COLUMNS,
        )
        route_baselines = _shrink_to_parent(
            join_lookup(sums, borough_baselines, _BOROUGH_COLUMNS), ROUTE
        )
        return cls(
            expected_fare,
            expected_pace,
            city_baseline,
            materialize(route_baselines, "route_norms"),
        )

    def score(self, trips: TripYear, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
        """Score every record, including those that preparation would drop.

        Adds the duration and a score per feature. ``anomaly_score`` is the largest absolute score,
        at least ``RULE_VIOLATION_SCORE`` if a rule is violated, and 0 if nothing can be scored. At
        or above ``threshold``, ``is_anomaly`` is set and ``reason`` gives the cause. Below it the
        reason is ``normal``, or ``unscored`` if the record lacks a time score or an amount score.
        """
        joined = join_lookup(with_duration(trips.records), self.routes, ROUTE)
        features = _with_features(joined, self.tariff, self.usual_pace)
        scored = _mask_redundant_features(features).select(
            *TRIP_COLUMNS,
            "trip_duration",
            *(_feature_score(name, self.city) for name in FEATURES),
            _first_rule_violation(trips.year).alias("fault"),
        )
        return _with_anomaly_columns(scored, threshold)


def trip_anomaly_scores(
    spark: SparkSession, source: YearSource, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score every trip record against the baseline for its route and time, with a reason code."""
    trips = open_year(spark, source)
    return NormalTrips.fit(trips).score(trips, threshold)
