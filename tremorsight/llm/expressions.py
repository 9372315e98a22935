"""Column expressions that remain efficient on very long texts."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all uses in ``body``. Spark would otherwise re-evaluate it per array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters A to Z.

    ``translate`` is slow, so it is used only when ``lower`` would also change non-ASCII letters.
    """

    def to_lower(text: Column) -> Column:
        non_ascii = F.regexp_replace(text, r"[\x00-\x7F]+", "")
        can_use_lower = (F.octet_length(text) == F.length(text)) | let(
            non_ascii, lambda chars: F.lower(chars) == chars
        )
        translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
        return F.when(can_use_lower, F.lower(text)).otherwise(translated)

    return let(text, to_lower)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    Each pass combines every element with an earlier one and doubles the stride, so n elements take log n passes.
    Appending to an array element by element would take quadratic time.
    """

    def apply_pass(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            apply_pass,
        )

    return let(values, scan)


def index_range(start: Column, stop: Column) -> Column:
    """Return the integers in ``[start, stop)``, or an empty array if the range is empty."""
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(
        F.array().cast("array<int>")
    )


def part(values: Column, start: Column, stop: Column) -> Column:
    """Return ``values[start:stop]``. Avoids Spark's ``slice``, which copies the whole array when used in a lambda."""
    return F.transform(index_range(start, stop), lambda i: values[i])
