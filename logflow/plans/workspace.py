"""Shared storage for intermediate results that all executors can access and that survives their loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logflow.sources.files import Location

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OWNER_PROPERTY = "spark.logflow.internal.workingTables"

# Per session: the number of active contexts using shuffle cleanup, and the original config value.
_cleanup_state: dict[str, tuple[int, str]] = {}
_cleanup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Where that is unset, a single-machine session gets a temporary folder. A cluster does not,
    because its executors could not see one.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logflow-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, so a plan can reuse the result.

    Unlike a checkpoint, a table gives the optimizer accurate size statistics and can be counted or
    partially read without a full scan. Inside ``working_tables``, it is deleted when that context
    exits.
    """
    spark = rows.sparkSession
    job_dir = spark.conf.get(_OWNER_PROPERTY, None)
    path = (
        f"{job_dir}/{uuid.uuid4().hex}" if job_dir else new_scratch_path(spark, "table")
    )
    return _write_and_read(rows, path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything ``materialize`` wrote for this session within the context.

    Wrap the whole job in it, including the write of the final output.
    """
    job_dir = new_scratch_path(spark, "job")
    outer_job_dir = spark.conf.get(_OWNER_PROPERTY, "")
    spark.conf.set(_OWNER_PROPERTY, job_dir)
    try:
        yield
    finally:
        spark.conf.set(_OWNER_PROPERTY, outer_job_dir)
        Location(spark, job_dir).remove()


class Scratch:
    """Context manager for temporary tables, stored in a dedicated directory that is deleted on exit.

    Within the context, shuffle files are cleaned up as soon as the table that needed them is
    written. Use ``materialize`` for anything that must outlive the context. Disable
    ``tidy_shuffles`` if cached DataFrames or caller-supplied code are evaluated inside it, as they
    may reuse a shuffle.
    """

    def __init__(self, spark: SparkSession, tidy_shuffles: bool = True):
        self._spark = spark
        self._tidy_shuffles = tidy_shuffles
        self._folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> "Scratch":
        if self._tidy_shuffles:
            _update_cleanup_refcount(self._spark, 1)
        return self

    def __exit__(self, *exc_info) -> None:
        if self._tidy_shuffles:
            _update_cleanup_refcount(self._spark, -1)
        Location(self._spark, self._folder).remove()

    def table(self, rows: DataFrame, *partition_cols: str) -> DataFrame:
        """Materialize ``rows`` until the context exits, partitioned by any ``partition_cols``."""
        return _write_and_read(
            rows, f"{self._folder}/{uuid.uuid4().hex}", *partition_cols
        )


def _update_cleanup_refcount(spark: SparkSession, delta: int) -> None:
    """Adjust the session's shuffle cleanup reference count.

    Contexts on different threads can exit in any order, so only the last one restores the config.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _cleanup_lock:
        refcount, original_value = _cleanup_state.pop(session_id, None) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP_CONF),
        )
        refcount += delta
        if refcount:
            _cleanup_state[session_id] = refcount, original_value
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true" if refcount else original_value)


def _write_and_read(rows: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    rows.write.partitionBy(*partition_cols).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
