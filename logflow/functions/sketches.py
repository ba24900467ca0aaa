"""Approximate aggregates that keep a mergeable, bounded-size sketch instead of a group's values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2 ** 14 HyperLogLog registers give a standard error below 1%.
DISTINCT_PRECISION = 14


def approx_quantiles(
    value: Column, percentiles: Sequence[int], unit: str
) -> list[Column]:
    """Return approximate percentile aggregates, named like ``p95_ms``, that share one sketch.

    Each result is an actual input value, not an interpolation.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    sketch = F.percentile_approx(value, fractions, QUANTILE_ACCURACY)
    return [
        sketch[i].alias(f"p{percentile}_{unit}")
        for i, percentile in enumerate(percentiles)
    ]


def distinct_sketch(value: Column | str) -> Column:
    """Build a HyperLogLog sketch. Values are hashed first, as the sketch ignores empty bytes."""
    return F.hll_sketch_agg(F.xxhash64(value), DISTINCT_PRECISION)
