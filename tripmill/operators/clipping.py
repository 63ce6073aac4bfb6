"""Iterative sigma clipping of grouped values."""

import math
import sys
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripmill.functions.literals import nested_literal
from tripmill.workspace import materialize

# Keep values that lie exactly on the threshold, regardless of floating-point rounding.
_TOLERANCE_FACTOR = 1 + 1e-12

# Variance loses precision when computed about a point this many standard deviations from the mean,
# so the group is recentred on its mean and its moments are recomputed before clipping.
_MAX_OFFSET = 10


class _ClipRange(NamedTuple):
    """Inclusive bounds on the retained values of a group.

    Values are shifted by a ``centre`` near their mean to preserve precision, and scaled by a
    ``unit`` near their magnitude to prevent overflow when squared.
    """

    low: float = -sys.float_info.max
    high: float = sys.float_info.max
    centre: float = 0.0
    unit: float = 1.0


def _compute_moments(histogram: DataFrame, ranges: list[_ClipRange]) -> DataFrame:
    """Compute the moments, min and max of the values within each group's bounds."""
    group_bounds = nested_literal(
        [bounds._asdict() for bounds in ranges],
        "array<struct<low: double, high: double, centre: double, unit: double>>",
    )
    scaled_df = histogram.withColumn(
        "bounds", F.get(group_bounds, "group_no")
    ).selectExpr(
        "group_no",
        "weight",
        "bounds.centre",
        "bounds.unit",
        "IF(value BETWEEN bounds.low AND bounds.high, value, NULL) AS inside",
        "inside / bounds.unit - bounds.centre / bounds.unit AS scaled",
    )
    return scaled_df.groupBy("group_no", "centre", "unit").agg(
        F.expr("sum(IF(inside IS NULL, 0, weight)) AS kept"),
        F.expr("sum(IF(inside IS NULL, weight, 0)) AS clipped"),
        F.expr("min(inside) AS low"),
        F.expr("max(inside) AS high"),
        F.expr("sum(weight * scaled) / kept AS offset"),
        F.expr(
            "sqrt(sum(weight * scaled * scaled) / kept - offset * offset) AS deviation"
        ),
        F.expr("least(greatest(centre + unit * offset, low), high) AS mean"),
    )


def _update_clip_range(moments: Row, sigmas: float) -> tuple[_ClipRange, bool]:
    """Return the range after one clipping iteration, and whether the group has converged."""
    _, exponent = math.frexp(max(-moments.low, moments.high))
    current_range = _ClipRange(
        moments.low, moments.high, moments.mean, unit=2.0 ** (exponent - 1)
    )
    if moments.low == moments.high:
        return current_range, True
    if not abs(moments.offset) < _MAX_OFFSET * moments.deviation < math.inf:
        return current_range, False
    threshold = sigmas * moments.deviation * moments.unit * _TOLERANCE_FACTOR
    clipped_range = current_range._replace(
        low=max(moments.low, moments.mean - threshold),
        high=min(moments.high, moments.mean + threshold),
    )
    return clipped_range, clipped_range == current_range


def sigma_clip(histogram: DataFrame, num_groups: int, sigmas: float) -> DataFrame:
    """Remove the values more than ``sigmas`` standard deviations from their mean until none is.

    ``histogram`` holds a ``group_no`` from 0 to ``groups - 1``, a non-null ``value``, and in
    ``weight`` how often the value occurs. The result has ``group_no``, the ``kept`` and ``clipped``
    weight, and the ``mean``, ``low`` and ``high`` of the values kept.

    What remains of a group is always a range of values. So the histogram is stored once, each pass
    is one aggregation over it, and only a range per group is carried from pass to pass.
    """
    if sigmas < 1:
        raise ValueError(
            "Clipping at less than one standard deviation can remove every value."
        )
    histogram = materialize(histogram, "histogram")
    ranges = [_ClipRange()] * num_groups
    converged = False
    while not converged:
        moments = _compute_moments(histogram, ranges)
        converged = True
        for row in moments.collect():
            ranges[row.group_no], group_converged = _update_clip_range(row, sigmas)
            converged &= group_converged
    return moments.select("group_no", "kept", "clipped", "mean", "low", "high")
