"""Writers for output directories. They only add files and never overwrite existing ones."""

import secrets
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from logflow.sources.files import Location
from logflow.sources.tables import empty_table


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return it as read back. Fails if the path already exists.

    With ``partition_by``, the output is partitioned and rebalanced on those columns. Small
    partitions share a task and large ones are split, which avoids both small files and task skew.
    """
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    output_df.write.partitionBy(*partition_by).parquet(path)
    return read_output(df.sparkSession, path, df.schema, partition_by).select(
        *df.columns
    )


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Like ``write_table``, but write each run of a recurring job to a timestamped subdirectory."""
    return write_table(df, f"{path}/written_ns={time.time_ns()}")


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer. Only one job at a time may write to the directory.

    The writer uses its own random attempt ID. Otherwise it would commit the task files left behind
    by a killed job and duplicate their rows.
    """
    attempt_id = secrets.randbelow(2**31)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def read_output(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read a Parquet directory, returning an empty DataFrame if nothing has been written to it.

    The explicit schema keeps a partition value such as topic ``001`` a string. Spark writes empty
    strings to the null partition; partition columns are never null here, so nulls are converted
    back to empty strings.
    """
    if not Location(spark, path).exists():
        return empty_table(spark, schema)
    df = spark.read.schema(schema).parquet(path)
    return df.fillna("", list(partition_by)) if partition_by else df
