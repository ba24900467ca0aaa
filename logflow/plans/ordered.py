"""Running aggregates, previous-row lookups and row numbers over ordered groups of any size.

A plain window function sorts a whole group in one task, and a single log partition can hold a third
of all records. Here the window is evaluated within blocks of a group, and each block's results are
then merged with the aggregates of the preceding blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from logflow.functions.numbers import or_zero
from logflow.functions.times import interval_index
from logflow.plans.joins import join_lookup
from logflow.plans.workspace import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows, always excluding the current row."""

    value: Column | str
    fold: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    after: bool


def running_sum(value: Column | str, after: bool = False) -> RunningAggregate:
    """Define a running sum, which is 0 for an empty window frame."""
    return RunningAggregate(value, F.sum, lambda a, b: or_zero(a) + or_zero(b), after)


def running_min(value: Column | str, after: bool = False) -> RunningAggregate:
    """Define a running minimum, which is null if the window frame has no values."""
    return RunningAggregate(value, F.min, F.least, after)


def running_max(value: Column | str, after: bool = False) -> RunningAggregate:
    """Define a running maximum, which is null if the window frame has no values."""
    return RunningAggregate(value, F.max, F.greatest, after)


def counter_blocks(counter: str) -> list[Column]:
    """Return block expressions for mostly consecutive values, such as offsets and line numbers."""
    return [F.shiftright(counter, 16)]


def sequence_blocks(number: str) -> list[Column]:
    """Return two levels of block expressions, which bound window size at any value density."""
    return [F.shiftright(number, 40), F.shiftright(number, 18)]


def time_blocks(time_col: str, width: timedelta) -> list[Column]:
    """Return block expressions for timestamps. Pre-aggregate rows that share a timestamp."""
    return [interval_index(time_col, width)]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    blocks: Sequence[Column],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each of ``aggregates``, partitioned by ``keys`` and sorted by ``order_cols``.

    ``blocks`` are listed from coarse to fine and must be non-decreasing in the sort order. Keys
    must not be null.
    """
    block_cols = [f"_block{level}" for level in range(len(blocks))]
    # The input feeds both the windows and the block aggregates. Spark reuses it only if the two
    # plans match, and a nullable block column would add a null check to just one of them.
    with_blocks_df = df.withColumns(dict(zip(block_cols, map(or_zero, blocks))))
    return _prefix_scan(
        with_blocks_df, list(keys), block_cols, order_cols, aggregates
    ).drop(*block_cols)


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    blocks: Sequence[Column],
    *columns: str,
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``order_cols`` and ``columns``, if any."""
    return with_running_aggregates(
        df,
        keys,
        order_cols,
        blocks,
        previous=running_max(F.struct(*order_cols, *columns)),
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number per key, for a unique sort order with no natural blocks.

    Range partitioning splits the groups into evenly sized partitions. Its boundaries are sampled,
    so the result is materialized before anything depends on them.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_cols)
        .sortWithinPartitions(*keys, *order_cols)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    preceding_row_count = F.sum("_rows").over(
        _build_window_frame(keys, ["_slice"], after=False)
    )
    base_offsets_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
        .select(
            *keys,
            "_slice",
            (or_zero(preceding_row_count) - F.col("_first")).alias("_base"),
        )
    )
    return (
        join_lookup(partitioned_df, materialize(base_offsets_df), [*keys, "_slice"])
        .withColumn(output_col, F.col("_base") + F.col("_row"))
        .drop("_slice", "_row", "_base")
    )


def _prefix_scan(
    df: DataFrame,
    keys: list[str],
    block_cols: list[str],
    order_cols: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    group_cols = [*keys, *block_cols]
    window_exprs = {
        n: a.fold(a.value).over(_build_window_frame(group_cols, order_cols, a.after))
        for n, a in aggregates.items()
    }
    if not block_cols:
        return df.withColumns(window_exprs)
    # Repartition explicitly, or Spark would reuse an existing partitioning on the keys alone.
    within_block_df = df.repartition(*group_cols).withColumns(window_exprs)
    block_totals_df = df.groupBy(*group_cols).agg(
        *(a.fold(a.value).alias(n) for n, a in aggregates.items())
    )
    carry_aggs = {f"_{name}": replace(a, value=name) for name, a in aggregates.items()}
    carry_df = _prefix_scan(
        block_totals_df, keys, block_cols[:-1], block_cols[-1:], carry_aggs
    )
    return (
        within_block_df.join(carry_df.select(*group_cols, *carry_aggs), group_cols)
        .withColumns(
            {
                name: a.merge(F.col(f"_{name}"), F.col(name))
                for name, a in aggregates.items()
            }
        )
        .drop(*carry_aggs)
    )


def _build_window_frame(
    group_cols: Sequence[str], order_cols: Sequence[str], after: bool
) -> WindowSpec:
    # Sort descending to look ahead: Spark recomputes an unbounded-following frame for every row.
    direction = F.desc if after else F.asc
    window = Window.partitionBy(*group_cols).orderBy(*map(direction, order_cols))
    return window.rowsBetween(Window.unboundedPreceding, -1)
