"""Jobs that inspect the log archive and rewrite it with retention, compaction or a new layout."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.payloads import payload_checksum, message_text
from logflow.functions.times import utc_datetime
from logflow.jobs.common import resolve_output_dir
from logflow.model import RECORD_ID_COLS, ENTRY_COLS, PARTITION_COLS
from logflow.operators import archive, copies
from logflow.operators.commits import get_current_offsets
from logflow.operators.ranges import rank_records
from logflow.operators.records import filter_topics
from logflow.operators.seek import filter_records_between
from logflow.plans.workspace import Scratch, materialize
from logflow.sources.data_folder import open_log_index, read_table, read_tables
from logflow.sources.erasing import erase_keys, read_erased_record_ids
from logflow.sources.files import Location
from logflow.sources.offset_store import OffsetStore
from logflow.sources.record_table import APPEND_DAY_COL, TOPIC_BUCKET_COL, RecordTable
from logflow.sources.sinks import read_output, write_report, write_table
from logflow.sources.spans import SpanIndex
from logflow.sources.tables import table_path

logger = logging.getLogger(__name__)


def topic_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List an archive's partitions without querying the brokers, using its index if available."""
    return open_log_index(spark, data_dir).bounds().select(*PARTITION_COLS)


def earliest_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starting offsets for reading an archive from the beginning."""
    return open_log_index(spark, data_dir).bounds().drop("latest_offset")


def latest_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the starting offsets for reading only records that are not yet archived."""
    return open_log_index(spark, data_dir).bounds().drop("earliest_offset")


def archive_offset_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest offset, latest offset and record count of each archived partition."""
    return archive.get_offset_bounds(read_table(spark, data_dir, "log_records"))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offsets missing from the archive. Gaps are only expected in compacted topics."""
    return archive.find_offset_gaps(
        *read_tables(spark, data_dir, "log_records", "topic_settings")
    )


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the brokers' retained range is archived, and what lies outside it."""
    return archive.compute_coverage(
        *read_tables(spark, data_dir, "log_records", "partition_bounds")
    )


def archive_log_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_until: datetime = utc_datetime(2025, 3, 10),
    second_since: datetime = utc_datetime(2025, 3, 8, 12),
) -> DataFrame:
    """Load the log in two overlapping increments into a table partitioned by topic and day.

    The table is partitioned by ``topic_bucket`` and ``append_day``, so a topic's records for one
    day share a directory, in files sorted by topic. A table already partitioned by ``topic`` keeps
    that layout. Loads are idempotent: each record is stored once. Returns the table's totals.
    """
    path = f"{resolve_output_dir(spark, out_dir, 'archive_log')}/table"
    is_partitioned_by_topic = any(
        name.startswith("topic=") for name in Location(spark, path).children()
    )
    table = RecordTable(
        spark,
        path,
        ["topic" if is_partitioned_by_topic else TOPIC_BUCKET_COL, APPEND_DAY_COL],
    )
    log_df = read_table(spark, data_dir, "log_records")
    appended_at = F.col("appended_at")
    for increment_filter in (
        appended_at < F.lit(first_until),
        appended_at >= F.lit(second_since),
    ):
        table.merge(log_df.filter(increment_filter).distinct())
    return archive.compute_content_totals(table.read(), "topic", APPEND_DAY_COL)


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: datetime = utc_datetime(2025, 3, 15),
) -> DataFrame:
    """Drop each partition's leading expired records, and write the remaining log and its bounds."""
    output_dir = resolve_output_dir(spark, out_dir, "apply_retention")
    log_df, settings_df = read_tables(spark, data_dir, "log_records", "topic_settings")
    bounds_df = write_table(
        archive.compute_bounds_after_retention(log_df, settings_df, now),
        f"{output_dir}/bounds",
    )
    write_table(archive.get_retained_records(log_df, bounds_df), f"{output_dir}/log")
    return archive.compute_trim_totals(log_df, bounds_df)


def compact_keyed_topics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest record per non-deleted key in compacted topics; quarantine null keys."""
    output_dir = resolve_output_dir(spark, out_dir, "compact_keyed_topics")
    tables = read_tables(spark, data_dir, "log_records", "topic_settings")
    log_df = archive.filter_compacted_topics(*tables)
    write_table(
        log_df.filter(F.col("msg_key").isNull()).distinct(), f"{output_dir}/quarantine"
    )
    compacted_df = write_table(archive.compact_by_key(log_df), f"{output_dir}/log")
    return compacted_df.select(*RECORD_ID_COLS, "versions", message_text())


def erase_deleted_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    state_topic: str = "device.state",
    archive_dir: str | None = None,
) -> DataFrame:
    """Erase the history of deleted keys from all topics of an archive, preserving offsets.

    Operates on ``archive_dir`` if given, otherwise on a copy of the log in the output directory.
    Returns the erased and kept record counts and the bounds of each partition. The job only deletes
    files it wrote itself; other replaced files are logged and listed in ``to_remove`` for the
    archive's owner to delete.
    """
    output_dir = resolve_output_dir(spark, out_dir, "erase_deleted_keys")
    if archive_dir:
        table = RecordTable.open(spark, archive_dir)
    else:
        table = RecordTable(spark, f"{output_dir}/archive", [APPEND_DAY_COL])
        # Copy the log only once; copying it again would restore the erased records.
        if not (copy_marker := Location(spark, f"{output_dir}/_copied")).exists():
            table.merge(read_table(spark, data_dir, "log_records").distinct())
            copy_marker.touch()
    if stale_files := erase_keys(table, state_topic, f"{output_dir}/erased"):
        write_report(
            table.index.files.table_of(stale_files, "path"), f"{output_dir}/to_remove"
        )
        logger.warning(
            "%d replaced files still hold erased records: %s/to_remove",
            len(stale_files),
            output_dir,
        )
    erased_counts_df = (
        read_erased_record_ids(spark, f"{output_dir}/erased")
        .groupBy(*PARTITION_COLS)
        .count()
    )
    return (
        table.index.bounds()
        .join(
            erased_counts_df.withColumnRenamed("count", "erased"),
            PARTITION_COLS,
            "left",
        )
        .join(
            archive.compute_content_totals(table.read().distinct(), *PARTITION_COLS),
            PARTITION_COLS,
            "left",
        )
        .withColumnRenamed("records", "kept")
        .select(
            *PARTITION_COLS,
            "erased",
            "kept",
            "checksum",
            "earliest_offset",
            "latest_offset",
        )
        .fillna(0)
    )


def repartition_by_key(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str = "meter.readings",
    partitions: int = 32,
) -> DataFrame:
    """Write a topic repartitioned by key, and return the old-to-new partition and offset map."""
    output_dir = resolve_output_dir(spark, out_dir, "repartition_by_key")
    log_df = filter_topics(read_table(spark, data_dir, "log_records"), [topic])
    reassigned_df = archive.assign_partitions_by_key(log_df, partitions)
    new_log_df = reassigned_df.withColumns(
        {
            "partition_id": F.col("new_partition").cast("long"),
            "msg_offset": F.col("new_offset"),
        }
    )
    write_table(new_log_df.select(*log_df.columns), f"{output_dir}/log")
    address_map_df = reassigned_df.select(
        "partition_id", "msg_offset", "new_partition", "new_offset"
    )
    return write_table(address_map_df, f"{output_dir}/address_map")


def rewrite_seekable_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int = 32
) -> DataFrame:
    """Rewrite the log into a few evenly sized files, with an index that lets readers skip files.

    The new archive is written to ``log`` in the output directory. Returns the offset range, record
    count and checksum for each partition and file.
    """
    path = f"{resolve_output_dir(spark, out_dir, 'seekable_archive')}/log"
    log_df = read_table(spark, data_dir, "log_records")
    assigned_df = copies.assign_balanced_files(log_df, max_files)
    assigned_df.write.partitionBy("file_no").parquet(path)
    SpanIndex(spark, path).update()
    return (
        read_output(spark, path, assigned_df.schema)
        .groupBy(*PARTITION_COLS, "file_no")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count("*").alias("records"),
            F.sum(payload_checksum()).alias("checksum"),
        )
        .select(
            *PARTITION_COLS,
            "first_offset",
            "last_offset",
            "file_no",
            "records",
            "checksum",
        )
    )


def mirror_log_with_offsets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mirror the retained log with new offsets, and translate every group's committed offsets.

    The output directory is a data directory for the new cluster, with its log, bounds and offset
    store. It also contains the ``address_map`` and the ``orphaned`` offsets, whose partitions no
    longer exist.
    """
    output_dir = resolve_output_dir(spark, out_dir, "mirror_log")
    log_df, bounds_df, commits_df = read_tables(
        spark, data_dir, "log_records", "partition_bounds", "offset_commits"
    )
    with Scratch(spark) as scratch:
        retained_df = filter_records_between(
            log_df, bounds_df, "earliest_offset", "latest_offset"
        )
        ranked_df = scratch.table(rank_records(retained_df.select(*log_df.columns)))
        renumbered_df = ranked_df.withColumn("msg_offset", F.col("rank")).drop("rank")
        mirror_df = write_table(renumbered_df, table_path(output_dir, "log_records"))
        addresses_df = ranked_df.select(
            *RECORD_ID_COLS, F.col("rank").alias("new_offset")
        )
        address_map_df = write_table(addresses_df, f"{output_dir}/address_map")
    new_bounds_df = write_table(
        copies.compute_copy_bounds(mirror_df, bounds_df),
        table_path(output_dir, "partition_bounds"),
    )
    old_offsets_df = materialize(
        get_current_offsets(commits_df).select(*ENTRY_COLS, "committed_offset")
    )
    write_table(
        old_offsets_df.join(bounds_df, PARTITION_COLS, "left_anti"),
        f"{output_dir}/orphaned",
    )
    store = OffsetStore(spark, table_path(output_dir, "offset_commits"))
    store.write(
        copies.translate_offsets(
            old_offsets_df.join(bounds_df, PARTITION_COLS, "left_semi"), address_map_df
        )
    )
    next_records_df = address_map_df.withColumnRenamed("msg_offset", "next_old_offset")
    return (
        store.current()
        .select(*ENTRY_COLS, F.col("committed_offset").alias("new_offset"))
        .join(
            old_offsets_df.withColumnRenamed("committed_offset", "old_offset"),
            ENTRY_COLS,
        )
        .join(new_bounds_df, PARTITION_COLS)
        .withColumn("unread", F.col("latest_offset") - F.col("new_offset"))
        .join(next_records_df, [*PARTITION_COLS, "new_offset"], "left")
        .select(*ENTRY_COLS, "old_offset", "new_offset", "unread", "next_old_offset")
    )
