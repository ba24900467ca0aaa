"""Enrich each reading with the state of its key as of the reading's append time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.payloads import message_text
from logflow.functions.times import MINUTE
from logflow.operators.records import epoch_hour, filter_topics
from logflow.plans.joins import join_aggregate
from logflow.plans.ordered import running_max, with_running_aggregates, time_blocks
from logflow.plans.workspace import cached
from logflow.sources.state import StateTable
from logflow.sources.tables import LOG_COLUMNS, LOG_SCHEMA
from logflow.streaming.views import TableView

_RECORD_COLS = ("partition_id", "msg_offset")
# Stored rows are sorted by slot (key hash bucket, then hour). Each bucket adds one filter term.
_BUCKETS, _HOUR_BITS = 32, 40


class EnrichedReadings(TableView):
    """An as-of join of readings to the latest state update for their key, with unbounded lookback.

    ``status`` is ``unknown`` if no update exists at or before the reading, ``deleted`` if the
    update is a tombstone (null value), and ``found`` otherwise. A late update corrects the readings
    it affects. All tables are upserted, so duplicate rows and replayed batches have no effect.

    The latest update per key is stored in its own table. Older updates are indexed by the hour by
    which they were superseded, so a batch reads history only for the buckets and hours it needs.
    """

    READINGS = StateTable(
        "readings",
        f"{LOG_SCHEMA}, status STRING, state_at TIMESTAMP, state STRING, slot BIGINT",
        _RECORD_COLS,
        layout="slot",
    )
    LATEST = StateTable("latest", LOG_SCHEMA, ("msg_key",))
    SUPERSEDED = StateTable(
        "superseded", f"{LOG_SCHEMA}, slot BIGINT", _RECORD_COLS, layout="slot"
    )
    tables = (READINGS, LATEST, SUPERSEDED)

    def __init__(
        self, spark: SparkSession, path: str, reading_topic: str, state_topic: str
    ):
        super().__init__(spark, path)
        self._reading_topic = reading_topic
        self._state_topic = state_topic

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_topics(stream, [self._reading_topic, self._state_topic])

    def read(self) -> DataFrame:
        return super().read().drop("slot")

    def apply(self, batch: DataFrame) -> None:
        with cached(batch.distinct()) as records:
            readings = filter_topics(records, [self._reading_topic])
            keyed_records = records.filter(F.col("msg_key").isNotNull())
            recent_updates = updates = filter_topics(keyed_records, [self._state_topic])
            if not self.state.is_empty:
                readings = readings.unionByName(
                    self._overtaken_by(recent_updates)
                ).distinct()
                keys = keyed_records.select("msg_key")
                recent_updates = recent_updates.unionByName(
                    self.state.read(self.LATEST, among=keys)
                ).distinct()
                history = self.state.read(
                    self.SUPERSEDED, _build_slot_range_filter(keyed_records), keys
                )
                updates = recent_updates.unionByName(history.drop("slot"))
            latest, superseded = _split_latest_updates(recent_updates)
            enriched = _join_as_of(readings, updates).withColumn(
                "slot", _time_slot("appended_at")
            )
            self.state.commit(
                {
                    self.READINGS: enriched,
                    self.LATEST: latest,
                    self.SUPERSEDED: superseded,
                }
            )

    def _overtaken_by(self, updates: DataFrame) -> DataFrame:
        """Return the stored readings appended at or after the earliest new update for their key."""
        earliest = updates.groupBy("msg_key").agg(F.min("appended_at").alias("since"))
        stored = self.state.read(
            self.READINGS, _build_slot_range_filter(updates), updates.select("msg_key")
        )
        joined = join_aggregate(stored, earliest, ["msg_key"])
        return joined.filter(F.col("appended_at") >= F.col("since")).select(
            *LOG_COLUMNS
        )


def _split_latest_updates(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest update per key, and the superseded ones with the latest update's slot."""
    sort_key = F.struct("appended_at", *_RECORD_COLS)
    latest = updates.groupBy("msg_key").agg(F.max(sort_key).alias("newest"))
    joined = join_aggregate(updates, latest, ["msg_key"])
    is_latest = sort_key == F.col("newest")
    superseded = joined.filter(~is_latest).withColumn(
        "slot", _time_slot("newest.appended_at")
    )
    return joined.filter(is_latest), superseded


def _time_slot(time_col: str) -> Column:
    bucket = F.pmod(F.xxhash64("msg_key"), F.lit(_BUCKETS))
    # Epoch hours before 1970 are negative, so offset hours from the midpoint of the bucket's range.
    return (
        F.shiftleft(bucket, _HOUR_BITS) + (1 << _HOUR_BITS - 1) + epoch_hour(time_col)
    )


def _build_slot_range_filter(df: DataFrame) -> Column:
    """Build a literal predicate for slots at or after the minimum slot of ``df`` in each bucket."""
    slots = df.select(_time_slot("appended_at").alias("slot"))
    min_slots = slots.groupBy(F.shiftright("slot", _HOUR_BITS)).min("slot").collect()
    predicates = [
        f"slot >= {min_slot}L AND slot < {bucket + 1 << _HOUR_BITS}L"
        for bucket, min_slot in min_slots
    ]
    return F.expr(" OR ".join(predicates) or "false")


def _join_as_of(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """As-of join by unioning both inputs and forward-filling the latest update per key."""
    has_key = F.col("msg_key").isNotNull()
    update = F.struct("appended_at", *_RECORD_COLS, message_text()).alias("update")
    timeline = updates.select(
        "msg_key", "appended_at", update, F.lit(False).alias("is_reading")
    )
    timeline = timeline.unionByName(
        readings.filter(has_key).withColumn("is_reading", F.lit(True)),
        allowMissingColumns=True,
    )
    blocks = time_blocks("appended_at", 10 * MINUTE)
    order_cols = ["appended_at", "is_reading"]
    matched = with_running_aggregates(
        timeline, ["msg_key"], order_cols, blocks, match=running_max("update")
    )
    all_readings = matched.filter("is_reading").unionByName(
        readings.filter(~has_key), allowMissingColumns=True
    )
    status = F.when(F.col("match").isNull(), "unknown").when(
        F.col("match.message").isNull(), "deleted"
    )
    return all_readings.select(
        *LOG_COLUMNS,
        status.otherwise("found").alias("status"),
        F.col("match.appended_at").alias("state_at"),
        F.col("match.message").alias("state"),
    )
