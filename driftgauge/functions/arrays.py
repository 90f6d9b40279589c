"""Array literals and row-level statistics over small array columns."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(
    values: Iterable[str | float | list | None], element_type: str
) -> Column:
    """Build a typed array literal, sent to the JVM in one call rather than one call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def array_sum(values: Column) -> Column:
    """Sum an array of doubles in element order."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of an array, clamped to its min and max to guard against rounding error; null if empty."""
    mean = F.try_divide(array_sum(values), F.size(values))
    return F.least(F.greatest(mean, F.array_min(values)), F.array_max(values))


def array_stddev_pop(values: Column, mean: Column) -> Column:
    """Return the population standard deviation of a non-empty array, given its mean."""
    sum_of_squares = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
    )
    return F.sqrt(sum_of_squares / F.size(values))


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array, averaging the two middle values if its length is even."""
    last_index = F.size(values) - 1
    return (
        F.get(values, F.shiftright(last_index, 1))
        + F.get(values, F.shiftright(last_index + 1, 1))
    ) / 2


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so downstream filters reuse its result instead of re-evaluating it."""
    return F.explode(F.array(value))
