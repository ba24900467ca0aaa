"""Views that keep the latest row per key, so they tolerate duplicates without a ledger."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logflow.functions.payloads import key_text, message_text
from logflow.model import ENTRY_COLS, SCOPE_COLS, SCOPE_SCHEMA
from logflow.operators.commits import get_current_offsets
from logflow.operators.lag import compute_topic_lag
from logflow.plans.workspace import cached, new_scratch_path
from logflow.sources.offset_store import OffsetStore
from logflow.sources.state import DELETED_COL, StateTable
from logflow.sources.tables import COMMITS_SCHEMA, empty_table
from logflow.streaming.batches import BATCH_INTERVAL, start_micro_batches
from logflow.streaming.views import TableView


class LatestByKey(TableView):
    """The latest record for each key. A null value is a tombstone that deletes the key.

    Spark's state store retains the latest record per key, including tombstones, so an older record
    that arrives late can neither overwrite a newer one nor restore a deleted key.
    """

    LATEST = StateTable(
        "latest",
        "key_text STRING, partition_id BIGINT, msg_offset BIGINT, appended_at TIMESTAMP,"
        " message STRING",
        ("key_text",),
    )
    tables = (LATEST,)
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest = F.max(
            F.struct("appended_at", "partition_id", "msg_offset", message_text())
        )
        keyed_records = stream.filter(F.col("msg_key").isNotNull())
        return (
            keyed_records.groupBy(key_text())
            .agg(latest.alias("newest"))
            .select("key_text", "newest.*")
        )

    def apply(self, batch: DataFrame) -> None:
        self.state.commit(
            {self.LATEST: batch.withColumn(DELETED_COL, F.col("message").isNull())}
        )


class LagMonitor(TableView):
    """Consumer lag per scope and topic, computed from a commit stream or a live offset store.

    ``bounds`` is called for each batch. If its result has changed, all rows are recomputed so that
    an idle group's lag grows with the log. Otherwise only rows with new commits are recomputed.
    """

    LAG = StateTable(
        "lag",
        f"{SCOPE_SCHEMA}, topic STRING, partitions BIGINT, total_lag BIGINT, out_of_range BIGINT,"
        " last_commit_seq BIGINT",
        (*SCOPE_COLS, "topic"),
    )
    OFFSETS = StateTable("offsets", COMMITS_SCHEMA, tuple(ENTRY_COLS))
    tables = (LAG, OFFSETS)

    def __init__(self, spark: SparkSession, path: str, bounds: Callable[[], DataFrame]):
        super().__init__(spark, path)
        self._bounds = bounds
        self._bounds_digest = None
        self._seen_parts: set[str] = set()

    def apply(self, batch: DataFrame) -> None:
        with cached(self._bounds()) as bounds:
            digest = bounds.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
            key_filter = (
                batch.select(*self.LAG.keys) if digest == self._bounds_digest else None
            )
            stored_offsets = self.state.read(self.OFFSETS, among=key_filter)
            with cached(
                get_current_offsets(stored_offsets.unionByName(batch))
            ) as current_offsets:
                lag = compute_topic_lag(current_offsets, bounds).withColumn(
                    DELETED_COL, F.lit(False)
                )
                if key_filter is None and not self.state.is_empty:
                    stale_rows = self.read().join(lag, list(self.LAG.keys), "left_anti")
                    lag = lag.unionByName(
                        stale_rows.withColumn(DELETED_COL, F.lit(True))
                    )
                updated_offsets = current_offsets.join(batch, ENTRY_COLS, "left_semi")
                self.state.commit({self.OFFSETS: updated_offsets, self.LAG: lag})
        self._bounds_digest = digest

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, applying the current bounds even without new commits."""
        self._bounds_digest = None
        super().catch_up(stream)
        if self._bounds_digest is None:
            self.apply(empty_table(stream.sparkSession, COMMITS_SCHEMA))
        return self.read()

    def poll(self, store: OffsetStore) -> DataFrame:
        """Apply the commits published to the store since the last poll and return the lag table.

        A file stream could not distinguish a published write from one that failed before publishing.
        """
        live_parts = store.live_parts()
        self.apply(
            store.read_parts(
                [part for part in live_parts if part not in self._seen_parts]
            )
        )
        self._seen_parts = set(live_parts)
        return self.read()

    def watch(
        self, store: OffsetStore, interval: timedelta = BATCH_INTERVAL
    ) -> StreamingQuery:
        """Poll the store in the background, even while no group is committing."""
        rate_stream = store.spark.readStream.format("rate").load()
        checkpoint = new_scratch_path(store.spark, "ticks")
        return start_micro_batches(
            rate_stream, lambda _: self.poll(store), checkpoint, interval
        )
