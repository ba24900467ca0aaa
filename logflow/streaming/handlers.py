"""Built-in batch handlers and mappers for the consumer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.numbers import sums
from logflow.functions.parsing import (
    get_json_integer,
    parse_json_fields,
    get_json_string,
)
from logflow.functions.payloads import message_text, format_record_line
from logflow.model import PARTITION_COLS, PARTITION_SCHEMA
from logflow.operators.archive import compute_content_totals
from logflow.plans.workspace import cached
from logflow.sources.sinks import create_append_writer
from logflow.sources.state import StateStore, StateTable
from logflow.streaming.consumer import BatchHandler
from logflow.streaming.ledger import LEDGER, build_ledger_entries, unseen


def make_text_writer(path: str) -> BatchHandler:
    """Return a handler that appends each record to a text directory as ``(topic,message)``."""

    def write_batch(records: DataFrame, ranges: DataFrame) -> None:
        create_append_writer(records.select(format_record_line())).text(path)

    return write_batch


def make_parquet_writer(
    path: str, columns: Sequence[Column | str] = ("*",), where: Column | None = None
) -> BatchHandler:
    """Return a handler that appends ``columns`` to Parquet, optionally filtering by ``where``."""

    def write_batch(records: DataFrame, ranges: DataFrame) -> None:
        filtered = records if where is None else records.filter(where)
        create_append_writer(filtered.select(*columns)).parquet(path)

    return write_batch


def chain_handlers(*handlers: BatchHandler) -> BatchHandler:
    """Run several handlers on each batch. Offsets are committed only if all handlers succeed."""

    def run_handlers(records: DataFrame, ranges: DataFrame) -> None:
        with cached(records):
            for handler in handlers:
                handler(records, ranges)

    return run_handlers


class PartitionTotals:
    """A handler that maintains each partition's record count, size and checksum in a table."""

    TOTALS = StateTable(
        "totals",
        f"{PARTITION_SCHEMA}, from_offset BIGINT, until_offset BIGINT, records BIGINT,"
        " payload_bytes BIGINT, checksum BIGINT",
        tuple(PARTITION_COLS),
    )

    def __init__(self, spark: SparkSession, path: str):
        self._state = StateStore(spark, path, [self.TOTALS, LEDGER])

    def __call__(self, records: DataFrame, ranges: DataFrame) -> None:
        # The consumer redelivers a batch after a crash, so deduplicate to avoid double counting.
        new_records = unseen(self._state, records)
        offset_ranges = ranges.select(*PARTITION_COLS, "from_offset", "until_offset")
        totals = self._state.add_to(
            self.TOTALS,
            compute_content_totals(new_records, *PARTITION_COLS).join(
                offset_ranges, PARTITION_COLS
            ),
            F.min("from_offset").alias("from_offset"),
            F.max("until_offset").alias("until_offset"),
            *sums("records", "payload_bytes", "checksum"),
        )
        self._state.commit(
            {self.TOTALS: totals, LEDGER: build_ledger_entries(new_records)}
        )
        self._state.sweep()

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._state.read(self.TOTALS)


def parse_readings(records: DataFrame) -> DataFrame:
    """Parse meter readings, adding the ``valid``, ``device`` and ``wh`` columns.

    A reading is valid if it is one JSON object with a string ``device`` and an integer ``wh``.
    """
    json_fields = F.col("members")
    device = get_json_string(json_fields, "device")
    wh = get_json_integer(json_fields, "wh")
    is_valid = device.isNotNull() & wh.isNotNull()
    return (
        records.withColumn(
            "members", parse_json_fields(message_text(), ["device", "wh"])
        )
        .withColumns(
            {
                "valid": is_valid,
                "device": F.when(is_valid, device),
                "wh": F.when(is_valid, wh),
            }
        )
        .drop("members")
    )
