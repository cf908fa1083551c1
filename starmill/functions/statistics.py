"""Statistical functions that return null when undefined, instead of raising or returning NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums vary in their last digits depending on row order. Round to this many
# decimal places before comparing or ranking to keep results deterministic.
DECIMALS = 9


def round_statistic(value: Column) -> Column:
    """Round the value to ``DECIMALS`` decimal places."""
    return F.round(value, DECIMALS)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score, or null if the standard deviation is zero or undefined."""
    return safe_divide(value - mean, stddev)


def is_outlier(score: Column, threshold: float) -> Column:
    """Check whether the absolute z-score exceeds ``threshold`` both before and after rounding."""
    return (F.abs(score) > threshold) & (round_statistic(F.abs(score)) > threshold)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate the Pearson correlation over non-null pairs, returning null if either column is constant.

    Constant columns are detected with min and max, because a merged variance may not be exactly zero.
    """
    paired_x = F.when(y.isNotNull(), x)
    paired_y = F.when(x.isNotNull(), y)
    both_vary = (F.min(paired_x) < F.max(paired_x)) & (
        F.min(paired_y) < F.max(paired_y)
    )
    stddev_product = F.stddev_pop(paired_x) * F.stddev_pop(paired_y)
    return F.when(
        both_vary, round_statistic(safe_divide(F.covar_pop(x, y), stddev_product))
    )
