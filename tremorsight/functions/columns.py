"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [expr.alias(name) for name, expr in columns.items()]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that Spark does not re-evaluate it in each downstream filter.

    Add the result as a top-level column. Predicates are pushed down through projections, but not through generators.
    """
    return F.explode(F.array(expr))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    value = column(value)
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
