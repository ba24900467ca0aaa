"""Defaults and input helpers shared by the jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logflow.model import DEFAULT_ROOT_PATH, Scope
from logflow.operators.commits import get_committed_offsets
from logflow.operators.records import filter_topics
from logflow.operators.starts import resolve_job_start_offsets, resolve_start_offsets
from logflow.plans.workspace import materialize, new_scratch_path
from logflow.sources.data_folder import read_table, read_tables, read_scope_commits
from logflow.sources.files import Location
from logflow.sources.offset_store import OffsetStore, is_offset_store
from logflow.sources.tables import table_path

# The production namespace, and the default consumer group for single-group jobs.
NAMESPACE = "mykafka"
ROOT_PATH = DEFAULT_ROOT_PATH
BILLING_SCOPE = Scope("billing", NAMESPACE, ROOT_PATH)
BILLING_TOPICS = ("meter.readings", "gateway.access", "device.state")


def resolve_output_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch path for the job."""
    return out_dir.rstrip("/") if out_dir else new_scratch_path(spark, job_name)


def open_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    store_dir: str | None = None,
    **options,
) -> OffsetStore:
    """Open a trial offset store in ``output_dir``, seeded with the commits in ``data_dir``.

    Pass ``store_dir`` to open a real store instead. It is also seeded with those commits if they
    are a plain table, just like a consumer's store configured with that table as its history.
    """
    history_path = table_path(data_dir, "offset_commits")
    if store_dir and (
        is_offset_store(spark, history_path)
        or not Location(spark, history_path).exists()
    ):
        return OffsetStore(spark, store_dir, **options)
    return OffsetStore(
        spark, store_dir or f"{output_dir}/store", history_path, **options
    )


def get_group_start_offsets(
    spark: SparkSession, data_dir: str, scope: Scope, topics: Sequence[str]
) -> DataFrame:
    """Compute and materialize the offsets from which a consumer group would resume."""
    bounds_df = read_table(spark, data_dir, "partition_bounds")
    committed_df = get_committed_offsets(
        read_scope_commits(spark, data_dir, scope), scope, topics
    )
    return materialize(
        resolve_start_offsets(filter_topics(bounds_df, topics), committed_df)
    )


def get_all_start_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offsets from which each consumer job would resume."""
    tables = read_tables(
        spark, data_dir, "consumer_jobs", "partition_bounds", "offset_commits"
    )
    return resolve_job_start_offsets(*tables)
