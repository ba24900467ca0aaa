"""Maintenance jobs for the offset store.

Jobs that write modify the store in ``store_dir``. Without ``store_dir`` they do a trial run: they
write to a store in ``out_dir`` seeded from the data folder's commits, leaving the originals
unchanged. Default timestamps apply only to trial runs.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.times import utc_datetime
from logflow.jobs.common import NAMESPACE, ROOT_PATH, open_store, resolve_output_dir
from logflow.model import ENTRY_COLS, PARTITION_COLS
from logflow.operators import commits, nodes
from logflow.plans.workspace import materialize
from logflow.sources.data_folder import read_table, read_tables
from logflow.sources.offset_store import DEFAULT_SHARDS, OffsetStore
from logflow.sources.parts import GRACE_PERIOD
from logflow.sources.sinks import write_report, write_table

_TRIAL_RESTORE_TIME = utc_datetime(2025, 3, 7)
_TRIAL_COMPACTION_TIME = utc_datetime(2025, 3, 13)


def commit_offsets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Commit the end offsets of each job's last finished batch and return the updated offsets."""
    store = open_store(
        spark, data_dir, resolve_output_dir(spark, out_dir, "commit_offsets"), store_dir
    )
    before_df = store.current()
    ranges_df, jobs_df = read_tables(spark, data_dir, "batch_ranges", "consumer_jobs")
    store.write(commits.get_last_finished_offsets(ranges_df, jobs_df))
    return commits.diff_offsets(before_df, store.current())


def apply_seek_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Commit operators' valid seek requests as current offsets and report the rejected ones."""
    output_dir = resolve_output_dir(spark, out_dir, "apply_seek_requests")
    store = open_store(spark, data_dir, output_dir, store_dir)
    before_df = store.current()
    requests_df, bounds_df = read_tables(
        spark, data_dir, "seek_requests", "partition_bounds"
    )
    validated_df = materialize(commits.validate_seek_requests(requests_df, bounds_df))
    is_applied = F.col("outcome") == "applied"
    write_report(validated_df.filter(~is_applied), f"{output_dir}/rejected_requests")
    store.write(
        validated_df.filter(is_applied).withColumnRenamed(
            "target_offset", "committed_offset"
        )
    )
    return validated_df.join(
        commits.diff_offsets(before_df, store.current()), ENTRY_COLS, "left"
    ).select(
        "request_id",
        "outcome",
        F.col("previous_offset").alias("offset_before"),
        F.col("committed_offset").alias("offset_after"),
    )


def restore_offsets_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    moment: datetime | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Roll back all groups by writing their offsets as of ``moment`` as new commits."""
    moment = _resolve_required_timestamp(
        "moment", moment, store_dir, _TRIAL_RESTORE_TIME
    )
    output_dir = resolve_output_dir(spark, out_dir, "restore_offsets")
    store = open_store(spark, data_dir, output_dir, store_dir)
    restored_df = write_report(
        commits.get_offsets_to_restore(store.commits(), moment),
        f"{output_dir}/restored",
    )
    store.write(restored_df.withColumnRenamed("restored_offset", "committed_offset"))
    return restored_df


def compact_offset_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_since: datetime | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Drop superseded commits older than ``keep_since`` and return the remaining commits."""
    keep_since = _resolve_required_timestamp(
        "keep_since", keep_since, store_dir, _TRIAL_COMPACTION_TIME
    )
    store = open_store(
        spark, data_dir, resolve_output_dir(spark, out_dir, "compact_store"), store_dir
    )
    store.compact(keep_since)
    return store.commits()


def shard_offset_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    shards: int = DEFAULT_SHARDS,
    grace: timedelta = GRACE_PERIOD,
    store_dir: str | None = None,
) -> DataFrame:
    """Shard the store by scope, so that a group's startup and commits access only its own shard.

    Returns each entry's shard, commit count and latest commit. Parts from earlier runs that were
    superseded at least ``grace`` ago are listed in ``to_remove`` for the store's owner to delete.
    """
    output_dir = resolve_output_dir(spark, out_dir, "shard_store")
    store = open_store(spark, data_dir, output_dir, store_dir, grace=grace)
    store.shard(shards)
    if expired_paths := store.expire():
        write_report(
            spark.createDataFrame(zip(expired_paths), "path STRING"),
            f"{output_dir}/to_remove",
        )
    return (
        store.commits_by_shard()
        .groupBy(*ENTRY_COLS, "shard_no")
        .agg(
            F.count("*").alias("commits"),
            F.max("commit_seq").alias("commit_seq"),
            commits.latest_by_commit("committed_offset"),
        )
    )


def unused_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List committed offsets that no job will read again, without deleting them."""
    tables = read_tables(
        spark, data_dir, "offset_commits", "consumer_jobs", "partition_bounds"
    )
    return commits.find_unused_entries(*tables)


def export_offset_nodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all current offsets as node paths and values for a hierarchical store."""
    current_df = commits.get_current_offsets(
        read_table(spark, data_dir, "offset_commits")
    )
    output_dir = resolve_output_dir(spark, out_dir, "export_offset_nodes")
    return write_table(nodes.offsets_to_nodes(current_df), f"{output_dir}/nodes")


def invalid_offset_nodes(
    spark: SparkSession,
    data_dir: str,
    namespace: str = NAMESPACE,
    root_path: str = ROOT_PATH,
) -> DataFrame:
    """List the nodes in a hierarchical store dump that would make their group fail at startup."""
    leaves_df = _read_leaf_nodes(spark, data_dir, namespace, root_path)
    return nodes.get_invalid_leaves(leaves_df).select(
        "path", "group_id", "topic", "problem"
    )


def import_offset_nodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str = NAMESPACE,
    root_path: str = ROOT_PATH,
) -> DataFrame:
    """Import a hierarchical store dump into a new store, skipping groups with an invalid node."""
    output_dir = resolve_output_dir(spark, out_dir, "import_offset_nodes")
    leaves_df = _read_leaf_nodes(spark, data_dir, namespace, root_path)
    write_report(nodes.get_invalid_leaves(leaves_df), f"{output_dir}/rejected_groups")
    store = OffsetStore(spark, f"{output_dir}/store")
    store.write(nodes.get_importable_offsets(leaves_df))
    imported_df = _filter_by_root(store.current(), namespace, root_path)
    return imported_df.select("group_id", *PARTITION_COLS, "committed_offset")


def migrate_offset_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str = NAMESPACE,
    root_path: str = ROOT_PATH,
    store_dir: str | None = None,
) -> DataFrame:
    """Merge a live hierarchical store into the offset table using last-write-wins."""
    output_dir = resolve_output_dir(spark, out_dir, "migrate_offset_store")
    leaves_df = _read_leaf_nodes(spark, data_dir, namespace, root_path)
    write_report(nodes.get_invalid_leaves(leaves_df), f"{output_dir}/quarantine")
    store = open_store(spark, data_dir, output_dir, store_dir)
    before_df = _filter_by_root(store.current(), namespace, root_path)
    store.write(
        nodes.filter_newer_offsets(nodes.get_leaf_offsets(leaves_df), before_df)
    )
    after_df = _filter_by_root(store.current(), namespace, root_path)
    origin = F.when(F.col("written"), "node").otherwise("table")
    return commits.diff_offsets(before_df, after_df).select(
        "group_id", *PARTITION_COLS, "committed_offset", origin.alias("origin")
    )


def _resolve_required_timestamp(
    param_name: str,
    moment: datetime | None,
    store_dir: str | None,
    trial_default: datetime,
) -> datetime:
    if moment is None and store_dir:
        raise ValueError(f"{param_name} must be given to change a real store")
    return moment or trial_default


def _read_leaf_nodes(
    spark: SparkSession, data_dir: str, namespace: str, root_path: str
) -> DataFrame:
    return nodes.parse_leaf_nodes(
        read_table(spark, data_dir, "store_nodes"), namespace, root_path
    )


def _filter_by_root(offsets_df: DataFrame, namespace: str, root_path: str) -> DataFrame:
    return offsets_df.filter(
        (F.col("namespace") == namespace) & (F.col("root_path") == root_path)
    )
