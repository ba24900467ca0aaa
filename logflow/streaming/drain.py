"""Drain a large backlog in rounds of bounded size."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.model import PARTITION_COLS, Scope
from logflow.operators.backlog import split_into_slices, get_next_slice_ranges
from logflow.operators.records import build_offset_bitmaps
from logflow.plans.workspace import materialize
from logflow.sources.logs import ParquetLog
from logflow.sources.offset_store import OffsetStore


def drain(
    log: ParquetLog,
    starts: DataFrame,
    store: OffsetStore,
    scope: Scope,
    max_rounds: int,
    handler: Callable[[int, DataFrame], None],
) -> None:
    """Deliver the backlog from the materialized ``starts`` in at most ``max_rounds`` equal slices.

    Slice boundaries are planned once, from offsets alone. ``handler`` receives each round's number
    and records, which include the ``from_offset`` of their range. Offsets are committed after it
    returns and the next round resumes from the store, so an interrupted drain loses at most one
    round of work.
    """
    positions = starts.select(
        *PARTITION_COLS,
        F.col("start_offset").alias("from_offset"),
        F.col("latest_offset").alias("until_offset"),
    )
    slices = materialize(
        split_into_slices(
            materialize(build_offset_bitmaps(log.read(positions))), max_rounds
        )
    )
    for round_no in range(1, max_rounds + 1):
        ranges = materialize(
            get_next_slice_ranges(slices, positions.drop("until_offset"))
        )
        if ranges.isEmpty():
            return
        handler(round_no, log.read(ranges).drop("until_offset").distinct())
        store.save(scope, ranges)
        positions = store.saved(scope).withColumnRenamed(
            "committed_offset", "from_offset"
        )
