"""Deduplicate records across batches, regardless of how late they arrive.

Spark's built-in deduplication needs a watermark to bound its state, which drops late records.
Without one, it keeps a state row per record. The ledger stores offset bitmaps in a table instead.
"""

from pyspark.sql import DataFrame

from logflow.model import PARTITION_SCHEMA
from logflow.operators.records import (
    epoch_hour,
    build_hour_filter,
    build_offset_bitmaps,
    exclude_by_bitmap,
)
from logflow.sources.state import StateStore, StateTable

LEDGER = StateTable(
    "ledger",
    f"{PARTITION_SCHEMA}, word BIGINT, mask BIGINT, hour BIGINT",
    layout="hour",
)


def build_ledger_entries(records: DataFrame) -> DataFrame:
    """Build the rows to commit to ``LEDGER`` once these records have been processed."""
    return build_offset_bitmaps(records, epoch_hour("appended_at"))


def unseen(state: StateStore, records: DataFrame) -> DataFrame:
    """Return the records that are not yet in the ledger.

    Duplicates of a record share its append time, so only the matching ledger hours are read.
    """
    if state.is_empty:
        return records
    return exclude_by_bitmap(
        records, state.read(LEDGER, where=build_hour_filter(records, "appended_at"))
    )
