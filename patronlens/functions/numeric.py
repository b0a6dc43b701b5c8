"""Numeric column expressions for ratings, weights and factor vectors."""

import operator
from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

# Floating-point sums depend on summation order, so magnitudes below this are treated as zero.
ZERO_TOLERANCE = 1e-9

# A variance this small relative to the mean square is just rounding error on constant values.
RELATIVE_VARIANCE_TOLERANCE = 1e-13

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_finite(col_name: str) -> Column:
    """Return whether the column's value is not null, NaN or infinite. The result is never null."""
    # Spark sorts NaN above infinity.
    return col(col_name).isNotNull() & (F.abs(col_name) < float("inf"))


def finite_or_null(col_name: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(col_name), col(col_name))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string with optional sign, exponent and surrounding spaces as a double; null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def snap_to_zero(value: Column, tolerance: float = ZERO_TOLERANCE) -> Column:
    """Return exactly 0 if the absolute value is below ``tolerance``, otherwise ``value``."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range [``low``, ``high``], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


class CorrelationMoments(NamedTuple):
    """Sufficient statistics for the Pearson correlation of two columns, additive across disjoint sets of rows.

    Unlike the aggregation state of ``corr``, these sums are exact for whole- and half-star ratings, so a zero
    correlation is exactly zero and equal correlations tie, regardless of row order.
    """

    n: Column
    sum_x: Column
    sum_y: Column
    sum_xx: Column
    sum_yy: Column
    sum_xy: Column

    @classmethod
    def of(cls, x_col: str, y_col: str) -> Self:
        """Build the aggregate expressions for two columns."""
        x, y = col(x_col), col(y_col)
        return cls(count("*"), *map(F.sum, (x, y, x * x, y * y, x * y)))

    @classmethod
    def unpacked(cls, col_name: str) -> Self:
        """Read the moments from a struct column built by :meth:`packed`. A null struct represents zero rows."""
        return cls(*[zeroifnull(col(col_name)[field]) for field in cls._fields])

    def packed(self) -> Column:
        """Return the moments as a single struct column."""
        return struct(*[value.alias(name) for name, value in self._asdict().items()])

    def plus(self, other: Self) -> Self:
        """Merge with the moments of a disjoint set of rows."""
        return type(self)(*map(operator.add, self, other))

    def pearson(self) -> Column:
        """Return the Pearson correlation, or null if either column is constant."""
        squares_x = self.n * self.sum_xx
        squares_y = self.n * self.sum_yy
        variance_x = squares_x - self.sum_x * self.sum_x
        variance_y = squares_y - self.sum_y * self.sum_y
        covariance = self.n * self.sum_xy - self.sum_x * self.sum_y
        correlation = greatest(
            lit(-1.0), least(lit(1.0), covariance / sqrt(variance_x * variance_y))
        )
        return when(
            (variance_x > RELATIVE_VARIANCE_TOLERANCE * squares_x)
            & (variance_y > RELATIVE_VARIANCE_TOLERANCE * squares_y),
            snap_to_zero(correlation),
        )


def dot(left_col: str, right_col: str, length: int) -> Column:
    """Return the dot product of two array columns of known length."""
    return sum(col(left_col)[i] * col(right_col)[i] for i in range(length))


def root_mean_square(value: Column) -> Column:
    """Return an aggregate expression for the root mean square of ``value``."""
    return sqrt(avg(value * value))


def deterministic_uniform(seed: int, *key_cols: str) -> Column:
    """Hash ``seed`` and ``key_cols`` to a pseudo-random number in [0, 1) that is stable across retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(2**53)
