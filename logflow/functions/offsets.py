"""Expressions that compare a committed offset with the log's retained offset range."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logflow.functions.numbers import or_zero

# Maps each offset reset policy to the bound column it selects.
RESET_POLICIES = {"smallest": "earliest_offset", "largest": "latest_offset"}


def start_offset() -> Column:
    """Return the resume offset: the committed offset (0 if null) clamped to the retained range.

    The two bounds come from separate lookups and can be inverted. In that case the lower-bound
    check takes precedence, which ``greatest`` and ``least`` would not reproduce.
    """
    committed = or_zero("committed_offset")
    earliest = F.col("earliest_offset")
    latest = F.col("latest_offset")
    return (
        F.when(committed < earliest, earliest)
        .when(committed > latest, latest)
        .otherwise(committed)
    )


def offset_status() -> Column:
    """Classify the committed offset relative to the retained range."""
    committed = F.col("committed_offset")
    return (
        F.when(F.col("earliest_offset").isNull(), "orphaned")
        .when(committed.isNull(), "no_commit")
        .when(committed < F.col("earliest_offset"), "below_earliest")
        .when(committed > F.col("latest_offset"), "above_latest")
        .otherwise("in_range")
    )


def reset_offset(policy: Column) -> Column:
    """Return the bound selected by a reset policy (case-insensitive), or null if it is unknown."""
    candidates = (
        F.when(policy.rlike(rf"(?i)\A{name}\z"), F.col(bound_col))
        for name, bound_col in RESET_POLICIES.items()
    )
    return F.coalesce(*candidates)


def width(low: Column | str, high: Column | str) -> Column:
    """Return the number of offsets in ``[low, high)``, or 0 if the bounds are inverted."""
    low, high = (
        F.col(bound) if isinstance(bound, str) else bound for bound in (low, high)
    )
    return F.greatest(high - low, F.lit(0))


def offset_in_range(low_col: str, high_col: str) -> Column:
    """Check whether the record's offset is in ``[low_col, high_col)``."""
    return (F.col("msg_offset") >= F.col(low_col)) & (
        F.col("msg_offset") < F.col(high_col)
    )
