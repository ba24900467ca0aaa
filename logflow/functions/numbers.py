"""Small arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_divide(number: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", number - F.pmod(number, F.lit(divisor)), F.lit(divisor)
    )


def or_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def sums(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in col_names]


def explode_numbers(numbers: range) -> Column:
    """Generate one row per number in the range, which must be non-empty."""
    return F.explode(F.expr(f"sequence({numbers[0]}, {numbers[-1]}, {numbers.step})"))
