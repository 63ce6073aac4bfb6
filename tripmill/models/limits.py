"""Valid value ranges for trips used in model training."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_MILES = 100
MIN_SECONDS = 60
MAX_SECONDS = 3 * 3600
MAX_AMOUNT = 500


def _is_positive_up_to(col_name: str, upper_bound: float) -> Column:
    value = F.col(col_name)
    return (value > 0) & (value <= upper_bound)


def is_valid_distance() -> Column:
    return _is_positive_up_to("trip_distance", MAX_MILES)


def is_valid_duration() -> Column:
    return F.col("trip_duration").between(MIN_SECONDS, MAX_SECONDS)


def is_valid_amount(col_name: str) -> Column:
    return _is_positive_up_to(col_name, MAX_AMOUNT)
