"""Track which offsets below a consumer's positions have not been delivered yet.

``RunLedger`` tracks them within one run, and ``PersistedGapLedger`` across restarts. In both,
``positions`` holds each partition's ``from_offset``, and offsets are encoded as bitmap words.
"""

import logging
from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logflow.functions.numbers import or_zero
from logflow.model import PARTITION_COLS, Scope
from logflow.operators import gaps
from logflow.operators.records import build_offset_bitmaps, filter_by_bitmap
from logflow.plans.joins import join_lookup
from logflow.plans.workspace import Scratch, materialize
from logflow.sources.offset_store import OffsetStore
from logflow.sources.state import StateStore
from logflow.streaming.ledger import LEDGER, unseen

logger = logging.getLogger(__name__)

# Gaps beyond the horizon are expired on a run's first commit, then once every this many commits.
SAVES_PER_REVIEW = 100

_WORD_KEY_COLUMNS = [*PARTITION_COLS, "word"]


class RunLedger:
    """The offsets delivered in this run. Offsets below its start offsets count as delivered."""

    def __init__(self, spark: SparkSession, path: str, grace: timedelta):
        self._state = StateStore(spark, path, [LEDGER])
        self._grace = grace

    @property
    def is_empty(self) -> bool:
        """Whether no deliveries have been recorded."""
        return self._state.is_empty

    def reading_starts(self, starts: DataFrame) -> DataFrame:
        """Return the offset to start reading from in each partition."""
        return starts

    def awaited(self, words: DataFrame, positions: DataFrame) -> DataFrame:
        """Return the offsets in ``words`` that have not been delivered yet."""
        behind, ahead = gaps.split_at_positions(words, positions)
        # An ordered source keeps no ledger: every offset below its positions has been delivered.
        if self.is_empty or behind.isEmpty():
            return ahead.select(*_WORD_KEY_COLUMNS, "mask")
        delivered = join_lookup(
            self._state.read(LEDGER),
            behind.select(*_WORD_KEY_COLUMNS),
            _WORD_KEY_COLUMNS,
            "left_semi",
        )
        delivered = delivered.groupBy(*_WORD_KEY_COLUMNS).agg(
            F.bit_or("mask").alias("noted")
        )
        pending_mask = (
            F.col("mask").bitwiseAND(F.bitwise_not(or_zero("noted"))).alias("mask")
        )
        return _merge_bitmasks(
            words.join(delivered, _WORD_KEY_COLUMNS, "left").select(
                *_WORD_KEY_COLUMNS, pending_mask
            )
        )

    def undelivered(
        self, rows: DataFrame, positions: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return the cached rows that have not been delivered yet."""
        return unseen(self._state, rows)

    def note(self, batch_bitmaps: DataFrame, positions: DataFrame) -> None:
        """Record a batch's ``word_census`` as delivered. It is not committed with the offsets."""
        self._state.commit({LEDGER: batch_bitmaps})

    def tidy_up(self) -> None:
        """Clean up state that is no longer read. Called between batches."""
        self._state.sweep(self._grace)


class PersistedGapLedger:
    """The offsets a scope has skipped, kept in its offset store. Same interface as ``RunLedger``.

    A commit writes only the gaps that its batch opened or narrowed. Existing gaps are read only
    when a batch has records below its positions.

    Most gaps in a compacted topic are never filled. With a ``horizon``, a gap eventually expires
    once it lies entirely more than that many offsets below the position. This bounds both the
    number of stored gaps and how far back a restart reads.
    """

    is_empty = False

    def __init__(self, store: OffsetStore, scope: Scope, horizon: int | None = None):
        self._store = store
        self._scope = scope
        self._horizon = horizon
        self._saves = count()
        self._may_be_rewound = True

    def reading_starts(self, starts: DataFrame) -> DataFrame:
        bound_aggs = F.min("unseen_from").alias("lowest"), F.max("unseen_until").alias(
            "highest"
        )
        saved_gaps = self._saved()
        if self._horizon is not None:
            saved_gaps = join_lookup(
                saved_gaps,
                starts.select(*PARTITION_COLS, "start_offset"),
                PARTITION_COLS,
            )
            saved_gaps = saved_gaps.filter(
                ~gaps.is_beyond_horizon(self._horizon, "start_offset")
            )
        gap_bounds = saved_gaps.groupBy(*PARTITION_COLS).agg(*bound_aggs)
        adjusted_starts = starts.join(gap_bounds, PARTITION_COLS, "left").withColumns(
            {
                "start_offset": F.least("start_offset", "lowest"),
                "rewound": F.col("highest") > F.col("start_offset"),
            }
        )
        rewind_metrics = Observation()
        adjusted_starts = materialize(
            adjusted_starts.observe(
                rewind_metrics, F.count_if("rewound").alias("partitions")
            )
        )
        self._may_be_rewound = rewind_metrics.get["partitions"] > 0
        return adjusted_starts.select(*starts.columns)

    def awaited(self, words: DataFrame, positions: DataFrame) -> DataFrame:
        behind, ahead = gaps.split_at_positions(words, positions)
        if behind.isEmpty():
            return words
        late_offsets = gaps.match_offsets_to_gaps(behind, self._saved())
        return _merge_bitmasks(
            ahead.unionByName(late_offsets, allowMissingColumns=True)
        )

    def undelivered(
        self, rows: DataFrame, positions: DataFrame, scratch: Scratch
    ) -> DataFrame:
        joined = join_lookup(rows, positions, PARTITION_COLS)
        is_behind = F.expr("msg_offset < from_offset")
        if (behind := joined.filter(is_behind)).isEmpty():
            return rows
        # Writing the late offsets gives Spark their size, so a small set avoids a payload shuffle.
        late_offsets = scratch.table(
            gaps.match_offsets_to_gaps(build_offset_bitmaps(behind), self._saved())
        )
        return (
            joined.filter(~is_behind)
            .union(filter_by_bitmap(behind, late_offsets))
            .select(*rows.columns)
        )

    def note(self, batch_bitmaps: DataFrame, positions: DataFrame) -> DataFrame:
        """Return the gap changes to commit together with the batch's offsets."""
        behind, ahead = gaps.split_at_positions(
            _merge_bitmasks(batch_bitmaps), positions
        )
        new_gaps = gaps.find_new_gaps(ahead)
        expired_gaps = self._review(positions)
        if not self._may_be_rewound and behind.isEmpty():
            return (
                gaps.merge_gap_changes(*expired_gaps, new_gaps)
                if expired_gaps
                else new_gaps
            )
        self._may_be_rewound = False
        saved_gaps = gaps.clip_gaps_to_positions(self._saved(), positions)
        narrowed_gaps = gaps.compute_remaining_gaps(
            gaps.match_offsets_to_gaps(behind, saved_gaps)
        )
        return gaps.merge_gap_changes(
            *expired_gaps, saved_gaps.filter("cut"), narrowed_gaps, new_gaps
        )

    def tidy_up(self) -> None:
        """Do nothing: the offset store cleans up after each commit."""

    def _review(self, positions: DataFrame) -> list[DataFrame]:
        """Return the gaps to expire as a one-element list, or ``[]`` if none are due this commit."""
        if self._horizon is None or next(self._saves) % SAVES_PER_REVIEW:
            return []
        expired_gaps = gaps.find_abandoned_gaps(self._saved(), positions, self._horizon)
        if not (num_expired := expired_gaps.count()):
            return []
        logger.warning(
            "giving up %d gaps more than %d offsets behind", num_expired, self._horizon
        )
        return [expired_gaps]

    def _saved(self) -> DataFrame:
        return self._store.unseen(self._scope)


def _merge_bitmasks(words: DataFrame) -> DataFrame:
    return (
        words.filter("mask != 0")
        .groupBy(*_WORD_KEY_COLUMNS)
        .agg(F.bit_or("mask").alias("mask"))
    )
