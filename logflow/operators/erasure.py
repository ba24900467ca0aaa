"""Identify the records to erase when a key is deleted by a tombstone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.model import RECORD_ID_COLS
from logflow.operators.records import filter_topics
from logflow.plans.joins import join_lookup


def get_latest_tombstones(log: DataFrame, state_topic: str) -> DataFrame:
    """Return each ``msg_key`` whose latest record in ``state_topic`` is a tombstone (null value).

    The ``deletion`` column identifies the tombstone. Records are ordered by append time, then by
    partition and offset. Null and empty keys are ignored, and an empty value is not a tombstone.
    """
    keyed = filter_topics(log, [state_topic]).filter(F.octet_length("msg_key") > 0)
    record = F.struct(
        "appended_at", *RECORD_ID_COLS, F.col("msg_value").isNull().alias("deletes")
    )
    return (
        keyed.groupBy("msg_key")
        .agg(F.max(record).alias("deletion"))
        .filter("deletion.deletes")
    )


def mark_erased(log: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Add an ``erased`` flag, true for rows in any topic appended at or before their key's tombstone.

    The tombstone itself is not flagged, so consumers still see the deletion. ``tombstones`` must be
    materialized.
    """
    tombstone = F.col("deletion")
    is_other_record = F.struct(*RECORD_ID_COLS) != F.struct(
        *(tombstone[name].alias(name) for name in RECORD_ID_COLS)
    )
    is_erased = (
        tombstone.isNotNull()
        & (F.col("appended_at") <= tombstone.appended_at)
        & is_other_record
    )
    return join_lookup(log, tombstones, ["msg_key"], "left").select(
        *log.columns, is_erased.alias("erased")
    )
