"""Skew-resistant joins, and range joins that avoid a cross product within each join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType

from logflow.functions.numbers import explode_numbers, or_zero

BROADCAST_ROWS_CONF = "spark.logflow.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000
BROADCAST_BYTES_CONF = "spark.logflow.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
# Use as many salts as keep the replicated table under this row count, clamped to the limits below.
MAX_SALTED_ROWS = 32_000_000
MIN_SALTS, MAX_SALTS = 2, 64

# A range spans at most 2 ** _CELL_BITS cells, so cell size grows by that factor per grid level.
_CELL_BITS = 6
_CELL_SHIFTS = range(0, 64, _CELL_BITS)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, skewed ``df`` to a narrow ``lookup_df``, such as one with a row per partition.

    The lookup table is measured eagerly, so materialize it if it is expensive to compute. A small
    one is broadcast, which avoids shuffling ``df``. A larger one is replicated for a salted join,
    which spreads each key of ``df`` over one task per salt. No downstream step can reuse the salted
    partitioning, so adaptive query execution (AQE) is free to split those tasks further. ``how`` is
    inner, left, left_semi or left_anti.
    """
    row_count, can_broadcast = measure_for_broadcast(lookup_df)
    if can_broadcast:
        return df.join(F.broadcast(lookup_df), list(on), how)
    num_salts = max(MIN_SALTS, min(MAX_SALTS, MAX_SALTED_ROWS // max(row_count, 1)))
    # Salt by input partition ID: it also spreads identical rows and is stable across task retries.
    salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn("_salt", explode_numbers(range(num_salts)))
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def measure_for_broadcast(df: DataFrame) -> tuple[int, bool]:
    """Return the row count of ``df`` and whether it is small enough to broadcast.

    The thresholds are ``spark.logflow.broadcastRows`` and ``spark.logflow.broadcastBytes``.
    """
    column_sizes = (_width(F.col(field.name), field.dataType) for field in df.schema)
    row_count, size_bytes = df.agg(
        F.count("*"), or_zero(F.sum(sum(column_sizes, F.lit(0))))
    ).first()
    get_conf = df.sparkSession.conf.get
    max_rows = int(get_conf(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))
    max_bytes = int(get_conf(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))
    return row_count, row_count <= max_rows and size_bytes <= max_bytes


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Lazily join a skewed ``df`` to an aggregate grouped by the same keys.

    AQE broadcasts the aggregate if it turns out to be small, and otherwise splits the hot keys of
    ``df``. Skew splitting applies only if both sides come directly from the join's own shuffle, so
    the aggregate is rebalanced first to discard its existing partitioning.
    """
    return df.join(agg_df.hint("rebalance"), list(on), how)


def join_ranges(
    points_df: DataFrame,
    ranges_df: DataFrame,
    on: Sequence[str],
    position: Column,
    lower: Column,
    upper: Column,
) -> DataFrame:
    """Join each point to the ranges with the same key where ``lower <= position <= upper``.

    This is an equi-join on grid cells. Each range, however wide, is assigned to the finest grid on
    which it spans few cells, and each point is replicated once per grid level. A point is therefore
    compared only with ranges that contain it or end near it.
    """
    cell_spans = (
        F.try_subtract(F.shiftright(upper, s), F.shiftright(lower, s))
        for s in _CELL_SHIFTS
    )
    finest_shift = F.coalesce(
        *(F.when(n < 1 << _CELL_BITS, s) for n, s in zip(cell_spans, _CELL_SHIFTS))
    )
    range_cells_df = (
        ranges_df.filter(lower <= upper)
        .withColumn("_shift", finest_shift)
        .withColumn(
            "_cell", F.explode(F.sequence(_grid_cell(lower), _grid_cell(upper)))
        )
    )
    exploded_points_df = points_df.withColumn("_shift", explode_numbers(_CELL_SHIFTS))
    point_cells_df = exploded_points_df.withColumn("_cell", _grid_cell(position))
    return (
        point_cells_df.join(range_cells_df, [*on, "_shift", "_cell"])
        .filter(position.between(lower, upper))
        .drop("_shift", "_cell")
    )


def _grid_cell(position: Column) -> Column:
    return F.call_function("shiftright", position, F.col("_shift"))


def _width(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in bytes. Nested types are measured by casting them to string."""
    if isinstance(data_type, StringType | BinaryType):
        return 8 + or_zero(F.octet_length(value))
    return (
        F.lit(8)
        if isinstance(data_type, AtomicType)
        else _width(value.cast("string"), StringType())
    )
