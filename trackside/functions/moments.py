"""Mean, standard deviation and sigma-rule outlier detection for integers, computed from exact sums.

Floating-point sums give a constant series a small nonzero variance, and rounding error can put a value at exactly
three sigma on either side of the threshold. Integer arithmetic handles both cases correctly.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_square(value: Column) -> Column:
    """Square a 64-bit integer, returning a decimal that can be summed without overflow."""
    decimal_value = value.cast("decimal(19,0)")
    return decimal_value * decimal_value


class Moments(NamedTuple):
    """Count, sum and exact sum of squares of a sample. A null ``size`` means there are too few observations."""

    size: Column
    total: Column
    squares: Column

    def _scaled_variance(self) -> Column:
        return self.size * self.squares - exact_square(self.total)

    def mean(self) -> Column:
        return self.total / self.size

    def sigma(self) -> Column:
        """Return the population standard deviation."""
        return F.sqrt(self._scaled_variance()) / self.size

    def is_outlier(self, value: Column, num_sigmas: int) -> Column:
        """Return whether ``value`` is over ``num_sigmas`` standard deviations from the mean; false if variance is 0."""
        scaled_variance = self._scaled_variance()
        exceeds_threshold = (
            exact_square(self.size * value.cast("long") - self.total)
            > scaled_variance * num_sigmas**2
        )
        return F.coalesce(exceeds_threshold & (scaled_variance > 0), F.lit(False))
