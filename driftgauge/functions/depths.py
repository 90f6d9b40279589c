"""Snow depth unit conversion and regression metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CM_PER_INCH = 2.54


def inches_to_cm(inches: Column) -> Column:
    """Convert a depth from inches to centimetres."""
    return inches * CM_PER_INCH


def clip_at_zero(depth: Column) -> Column:
    """Clip negative depths to 0. Unlike `greatest`, this preserves nulls."""
    return F.when(depth < 0, 0.0).otherwise(depth)


def mean_absolute_error(actual: Column, predicted: Column) -> Column:
    """Aggregate function: return the mean absolute error over rows where both values are non-null."""
    return F.avg(F.abs(predicted - actual))


def mean_squared_error(actual: Column, predicted: Column) -> Column:
    """Aggregate function: return the mean squared error over rows where both values are non-null."""
    return F.avg((predicted - actual) ** 2)


def r_squared(actual: Column, predicted: Column) -> Column:
    """Aggregate function: return the coefficient of determination (not a squared correlation; may be negative).

    Constant actual depths have zero variance, so the score is 1 if all predictions are exact and 0 otherwise.
    """
    mse = mean_squared_error(actual, predicted)
    return F.when(F.min(actual) == F.max(actual), (mse == 0).cast("double")).otherwise(
        1 - F.try_divide(mse, F.var_pop(actual))
    )


def deterministic_mean(depth: Column) -> Column:
    """Aggregate function: return the mean depth, summed as decimals so the result is independent of row order."""
    return F.sum(depth.try_cast("decimal(38, 14)")).cast("double") / F.count(depth)
