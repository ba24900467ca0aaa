"""Materialized views that are updated incrementally from a stream.

Each view stores its Spark checkpoint and tables in one directory and resumes from there after a
restart. Views use no watermark, so late records are never dropped. Applying a batch is idempotent,
so a crash between the table update and the checkpoint update is harmless.
"""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logflow.plans.workspace import cached
from logflow.sources.state import StateStore, StateTable
from logflow.streaming.batches import BATCH_INTERVAL, start_micro_batches
from logflow.streaming.ledger import LEDGER, build_ledger_entries, unseen

Changes = dict[StateTable, DataFrame]


class View(ABC):
    """Base class for a directory-backed view that is updated by each micro-batch of a stream."""

    output_mode = "append"

    def __init__(self, path: str):
        self.path = path

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Add transformations to the streaming plan, where they can be pushed down to the scan."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Process one micro-batch of the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view's current contents."""

    def start(
        self, stream: DataFrame, interval: timedelta | None = BATCH_INTERVAL
    ) -> StreamingQuery:
        """Start a streaming query that updates the view in the background."""
        prepared = self.prepare(stream)
        checkpoint = f"{self.path}/checkpoint"
        return start_micro_batches(
            prepared, self._take_in, checkpoint, interval, self.output_mode
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all currently available data and return the view's contents."""
        self.start(stream, interval=None).awaitTermination()
        return self.read()

    def _take_in(self, batch: DataFrame) -> None:
        self.apply(batch)


class TableView(View):
    """A view backed by state tables. ``read`` returns the first of its ``tables``."""

    tables: tuple[StateTable, ...]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self.state = StateStore(spark, f"{path}/tables", self.tables)

    def read(self) -> DataFrame:
        return self.state.read(self.tables[0])

    def _take_in(self, batch: DataFrame) -> None:
        self.apply(batch)
        self.state.sweep()


class CountingView(TableView):
    """A view that counts records and so must process each exactly once.

    Its deduplication ledger is committed together with its tables.
    """

    @abstractmethod
    def changes(self, records: DataFrame) -> Changes:
        """Return the rows to upsert for records that have not been processed before."""

    def apply(self, batch: DataFrame) -> None:
        with cached(unseen(self.state, batch).distinct()) as new_records:
            self.state.commit(
                {LEDGER: build_ledger_entries(new_records), **self.changes(new_records)}
            )
