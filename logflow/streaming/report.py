"""The consumer's operational report, which lists every offset in order without truncation."""

from collections.abc import Callable, Iterable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.model import PARTITION_COLS, PARTITION_SCHEMA

_ENTRY_SCHEMA = f"{PARTITION_SCHEMA}, at_offset BIGINT, until_offset BIGINT"


def print_lines(lines: Iterable[str]) -> None:
    """Print each line to standard output, flushing immediately."""
    for line in lines:
        print(line, flush=True)


class RunReport:
    """A report of ``NUMBER SECTION {entry as JSON}`` lines, passed to ``emit`` section by section.

    Entries are fetched one Spark partition at a time, so sections can be arbitrarily large.
    """

    def __init__(self, emit: Callable[[Iterable[str]], None] = print_lines):
        self._emit = emit
        self._numbers = count(1)

    def start_up(self, starts: DataFrame, saved_offsets: DataFrame) -> None:
        """Report the start, saved (including deleted partitions), earliest and latest offsets."""
        self._section("start", starts, at_offset="start_offset")
        self._section("saved", saved_offsets, at_offset="committed_offset")
        self._section("smallest", starts, at_offset="earliest_offset")
        self._section("largest", starts, at_offset="latest_offset")

    def batch(self, batch_no: int, ranges: DataFrame) -> None:
        """Report a batch's offset ranges."""
        self._section(
            f"batch{batch_no}",
            ranges,
            at_offset="from_offset",
            until_offset="until_offset",
        )

    def _section(self, name: str, df: DataFrame, **offset_cols: str) -> None:
        entry = F.struct(
            *PARTITION_COLS,
            *(F.col(col_name).alias(alias) for alias, col_name in offset_cols.items()),
        )
        entries = df.orderBy(*PARTITION_COLS).select(F.to_json(entry)).toLocalIterator()
        self._emit(
            f"{next(self._numbers)} {name} {entry_json}" for (entry_json,) in entries
        )


def parse_report(lines: DataFrame) -> DataFrame:
    """Parse report lines, as loaded by ``spark.read.text``, into one row per entry."""
    entry_no, section, entry = (F.split("value", " ", 3)[index] for index in range(3))
    return lines.select(
        entry_no.cast("long").alias("entry_no"),
        section.alias("section"),
        F.from_json(entry, _ENTRY_SCHEMA).alias("entry"),
    ).select("entry_no", "section", "entry.*")
