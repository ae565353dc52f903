"""Regression metrics as aggregate expressions, computable in a single pass for any grouping."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)


def _mean_squared_error(actual: Column, predicted: Column) -> Column:
    error = predicted - actual
    return avg(error * error)


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error."""
    return sqrt(_mean_squared_error(actual, predicted))


def mae(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(predicted - actual))


def r2(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination, or null if the actual values are constant."""
    unexplained_ratio = try_divide(
        _mean_squared_error(actual, predicted), var_pop(actual)
    )
    return when(F.min(actual) < F.max(actual), 1 - unexplained_ratio)


def error_metrics(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return `rmse`, `mae` and `r2` keyed by name. All are null for empty input."""
    return {
        "rmse": rmse(actual, predicted),
        "mae": mae(actual, predicted),
        "r2": r2(actual, predicted),
    }


def standard_error(value: Column) -> Column:
    """Return the standard error of the mean, or null for fewer than two values."""
    return try_divide(stddev_samp(value), sqrt(count(value)))
