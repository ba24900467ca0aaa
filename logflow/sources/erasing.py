"""In-place erasure of deleted keys' history from an archive, rewriting only the affected files."""

from pyspark.sql import DataFrame, SparkSession

from logflow.model import RECORD_ID_COLS, PARTITION_SCHEMA
from logflow.operators.erasure import get_latest_tombstones, mark_erased
from logflow.plans.workspace import Scratch
from logflow.sources.record_table import RecordTable
from logflow.sources.sinks import read_output, write_report
from logflow.sources.spans import collect_file_names
from logflow.sources.tables import LOG_COLUMNS


def erase_keys(table: RecordTable, state_topic: str, report_dir: str) -> list[str]:
    """Erase every record that is no newer than its key's latest tombstone in ``state_topic``.

    The initial scan reads keys and record IDs, and writes the matching IDs to ``report_dir``.
    Payloads are read only from the affected files. Offsets and partition bounds are unchanged, and
    an interrupted erasure can be completed by rerunning it.

    Returns the paths of replaced files that ``table`` did not write itself, and of abandoned loads.
    These are not read, but may still contain erased records until their owner deletes them.
    """
    index = table.index
    if index.unindexed():
        index.update()
    with Scratch(table.spark) as scratch:
        tombstones_df = scratch.table(get_latest_tombstones(index.scan(), state_topic))
        erased_df = mark_erased(index.scan(with_paths=True), tombstones_df).filter(
            "erased"
        )
        if affected_files := collect_file_names(
            write_report(
                erased_df.select(*RECORD_ID_COLS, index.files.name()), report_dir
            )
        ):
            retained_df = mark_erased(
                index.files.read(affected_files), tombstones_df
            ).filter("NOT erased")
            table.replace(affected_files, retained_df.select(*LOG_COLUMNS).distinct())
    return table.clear_retired() + index.abandoned_loads()


def read_erased_record_ids(spark: SparkSession, report_dir: str) -> DataFrame:
    """Return the distinct IDs of the erased records reported in ``report_dir``."""
    report_df = read_output(spark, report_dir, f"{PARTITION_SCHEMA}, msg_offset BIGINT")
    return report_df.select(*RECORD_ID_COLS).distinct()
