"""View count statistics that are independent of row order."""

from dataclasses import dataclass, fields
from functools import cached_property
from typing import Self

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tremorsight.functions.columns import column, alias_columns

# A spike is a value this many sample standard deviations above the baseline mean.
SIGMA_THRESHOLD = 3


def exact(count: Column | str) -> Column:
    """Cast a 64-bit count to decimal so that products of counts do not overflow."""
    return column(count).cast("decimal(19,0)")


def clamp_to_long(total: Column) -> Column:
    """Clamp an exact, non-null sum to the signed 64-bit range and cast it to long."""
    return F.greatest(F.least(total, F.lit(2**63 - 1)), F.lit(-(2**63))).cast("long")


@dataclass(frozen=True, eq=False)
class Moments:
    """Sample size, sum and sum of squares of a column of counts.

    Low-traffic articles have counts like 0, 1 and 2, which can fall exactly on a threshold. Exact moments
    resolve these ties deterministically, regardless of partitioning. Counts near the 64-bit limit can overflow
    the exact sums, making them null. The floating-point ``rough_*`` sums are then used as a fallback.
    """

    n: Column
    total: Column
    squares: Column
    rough_total: Column
    rough_squares: Column

    @classmethod
    def of(cls, counts: Column | str, weights: Column | None = None) -> Self:
        """Build aggregate expressions over a group's non-null counts, with optional frequency ``weights``."""
        value = column(counts)
        approx_value = column(counts).cast("double")
        terms = [
            value,
            exact(value) * exact(value),
            approx_value,
            approx_value * approx_value,
        ]
        if weights is not None:
            terms = [F.try_multiply(term, weights) for term in terms]
        return cls(
            F.count(counts) if weights is None else F.sum(weights),
            *map(F.try_sum, terms)
        )

    @classmethod
    def unpack(cls, struct_col: Column | str) -> Self:
        """Extract moments from a struct column created by :meth:`pack`."""
        struct_col = column(struct_col)
        return cls(*(struct_col[field.name] for field in fields(cls)))

    def pack(self) -> Column:
        """Pack the moments into a single struct column."""
        return F.struct(*alias_columns(self._by_name()))

    def over(self, window: WindowSpec) -> Self:
        """Apply the same aggregates over a window."""
        return type(self)(*(moment.over(window) for moment in self._by_name().values()))

    def without(self, subset: Self) -> Self:
        """Subtract the moments of a subset, which may be empty."""
        excluded = subset._by_name()
        return type(self)(
            *(
                moment - F.zeroifnull(excluded[name])
                for name, moment in self._by_name().items()
            )
        )

    @cached_property
    def mean(self) -> Column:
        """The mean, or null for an empty sample."""
        return F.try_divide(self._best_total, self.n)

    @cached_property
    def scatter(self) -> Column:
        """``n`` times the sum of squared deviations; exactly 0 if all counts are equal."""
        exact_scatter = F.try_multiply(self.n, self.squares) - exact(
            self.total
        ) * exact(self.total)
        approx_scatter = F.abs(
            self.n * self.rough_squares - self.rough_total * self.rough_total
        )
        return F.coalesce(exact_scatter.cast("double"), approx_scatter)

    @cached_property
    def stddev(self) -> Column:
        """The sample standard deviation, or null if ``n < 2``."""
        return F.sqrt(F.try_divide(self.scatter, self.n * (self.n - 1)))

    def threshold(self, sigmas: float | Column = SIGMA_THRESHOLD) -> Column:
        """Return the mean plus ``sigmas`` sample standard deviations."""
        return self.mean + self.stddev * sigmas

    def excess(self, count: Column | str) -> Column:
        """Return ``count - mean``, computed so that the sign is exact."""
        return F.try_divide(self._scaled_excess(count), self.n)

    def ratio(self, count: Column | str) -> Column:
        """Return ``count / mean``, or null if the mean is 0. A single division makes equal fractions compare equal."""
        return F.try_divide(column(count).cast("double") * self.n, self._best_total)

    def reached_by(
        self, count: Column | str, sigmas: float | Column = SIGMA_THRESHOLD
    ) -> Column:
        """Check ``count >= threshold`` without square roots or division, returning null if ``n < 2``."""
        return self._margin(count, sigmas) >= 0

    def exceeded_by(
        self, count: Column | str, sigmas: float | Column = SIGMA_THRESHOLD
    ) -> Column:
        """Check ``count > threshold`` without square roots or division, returning null if ``n < 2``."""
        return self._margin(count, sigmas) > 0

    def _by_name(self) -> dict[str, Column]:
        return {field.name: getattr(self, field.name) for field in fields(self)}

    @cached_property
    def _best_total(self) -> Column:
        return F.coalesce(self.total.cast("double"), self.rough_total)

    def _scaled_excess(self, count: Column | str) -> Column:
        return column(count).cast("double") * self.n - self._best_total

    def _margin(self, count: Column | str, sigmas: float | Column) -> Column:
        excess = self._scaled_excess(count)
        margin = excess * F.abs(excess) * (self.n - 1) - self.scatter * self.n * (
            sigmas * sigmas
        )
        return F.when(self.n > 1, margin)


def has_multiple_values(values: Column | str) -> Column:
    """Return an aggregate that checks whether a group has at least two distinct values."""
    return F.min(values) < F.max(values)


def clamp_correlation(value: Column) -> Column:
    """Clamp a correlation to [-1, 1], since floating-point error can push it slightly out of range."""
    return F.when(F.abs(value) > 1, F.signum(value)).otherwise(value)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute a group's Pearson correlation over non-null pairs; null for fewer than three or a constant column.

    Spark's built-in ``corr`` fails on a constant column in ANSI mode.
    """
    correlation = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return F.when(
        (F.count(x) >= 3) & has_multiple_values(x) & has_multiple_values(y),
        clamp_correlation(correlation),
    )
