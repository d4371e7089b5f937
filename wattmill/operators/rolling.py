"""Rolling mean and standard deviation with a per-row cost independent of the window size.

With a sliding frame, Spark re-aggregates the whole frame for every row. Subtracting two
cumulative sums takes only two additions per row. In floating point, that difference would carry
the rounding error of all earlier rows, enough to give a constant series non-zero variance. Values
are therefore encoded as fixed-point integer digits, whose sums and products are exact.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, shiftright, sqrt, try_divide

from wattmill.functions.numeric import null_to_zero

# Three 18-bit digits cover a double's precision, and a sum of 2**27 products fits in a bigint.
_DIGIT_BITS = 18
# The square of a frame's digit sum must also fit in a bigint.
MAX_SPAN = 10_000


def trailing_sum(column: Column | str, window: WindowSpec, span: int) -> Column:
    """Sum an integer `column` over the range from `span` preceding to the current row."""
    running = F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    before_frame = F.sum(column).over(
        window.rangeBetween(Window.unboundedPreceding, -span - 1)
    )
    return null_to_zero(running) - null_to_zero(before_frame)


def with_trailing_moments(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    span: int,
    series: Mapping[str, Column],
    bound: float,
) -> DataFrame:
    """Add rolling `<name>_mean` and `<name>_stddev` columns over `[position - span, position]`.

    Positions must be integers, unique within each partition. Nulls in a series are ignored.
    Values must lie in `[-bound, bound]` and are quantised to about 16 digits relative to `bound`.
    """
    if span > MAX_SPAN:
        raise ValueError(
            f"A span of {span} exceeds the {MAX_SPAN} that can be summed exactly."
        )
    min_exponent = math.ceil(math.log2(bound)) - 3 * _DIGIT_BITS
    scales = [2.0 ** (min_exponent + index * _DIGIT_BITS) for index in range(3)]
    digit_pairs = list(combinations_with_replacement(range(3), 2))

    summands, moment_cols = {}, []
    for name, value in series.items():
        digits = _split_digits(rint(value / scales[0]).cast("bigint"))
        summands[f"_{name}_n"] = value.isNotNull().cast("int")
        summands |= {f"_{name}_{i}": digit for i, digit in enumerate(digits)}
        summands |= {f"_{name}_{i}{j}": digits[i] * digits[j] for i, j in digit_pairs}

        n, sums = col(f"_{name}_n"), [col(f"_{name}_{i}") for i in range(3)]
        total = sum(
            digit_sum * scale for digit_sum, scale in zip(sums, scales, strict=True)
        )
        # Expand n * sum(x * x) - sum(x) * sum(x) by digit; cross terms (i != j) count twice.
        variance_numerator = sum(
            (n * col(f"_{name}_{i}{j}") - sums[i] * sums[j])
            * (scales[i] * scales[j] * (1 if i == j else 2))
            for i, j in digit_pairs
        )
        moment_cols.append(try_divide(total, n).alias(f"{name}_mean"))
        moment_cols.append(
            sqrt(try_divide(F.abs(variance_numerator), n * (n - 1))).alias(
                f"{name}_stddev"
            )
        )

    window = Window.partitionBy(*keys).orderBy(position)
    rolling_sums = {column: trailing_sum(column, window, span) for column in summands}
    return (
        df.withColumns(summands)
        .withColumns(rolling_sums)
        .select(*df.columns, *moment_cols)
    )


def _split_digits(value: Column) -> list[Column]:
    """Split an integer into three digits, least significant first; the last carries the sign."""
    mask = 2**_DIGIT_BITS - 1
    middle = shiftright(value, _DIGIT_BITS)
    high = shiftright(value, 2 * _DIGIT_BITS)
    return [value.bitwiseAND(mask), middle.bitwiseAND(mask), high]
