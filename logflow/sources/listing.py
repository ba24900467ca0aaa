"""Distributed folder listing that runs in Spark tasks and keeps the results in a DataFrame.

Spark's built-in listing collects its results on the driver. These tasks use PyArrow file systems
instead, which ignore the Hadoop configuration. They are therefore limited to the schemes in
``spark.logflow.taskListingSchemes``: locally mounted paths by default, plus ``hdfs``, ``s3a`` or
``gs`` once PyArrow has been given access to them.
"""

import re
from collections.abc import Iterator, Sequence
from posixpath import join
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

TASK_LISTING_SCHEMES_CONF = "spark.logflow.taskListingSchemes"

_URI_PATTERN = re.compile(r"([^:]+):(?://([^/]*))?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3"}


def tasks_can_list(spark: SparkSession, base_path: str) -> bool:
    """Return whether ``list_folder_entries`` supports this fully qualified path's scheme."""
    return base_path.partition(":")[0] in spark.conf.get(
        TASK_LISTING_SCHEMES_CONF, "file"
    ).split(",")


def list_folder_entries(
    spark: SparkSession, base_path: str, folders: Sequence[str]
) -> DataFrame:
    """List ``folders`` non-recursively, as ``file`` (relative to ``base_path``) and ``is_folder``.

    Each task holds one folder's listing in memory at a time. A missing folder yields no rows, but
    a task that cannot access ``base_path`` fails, so this is never mistaken for an empty archive.
    """
    scheme, host, path = _URI_PATTERN.fullmatch(base_path).groups("")
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}{quote(path)}"

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        if fs.get_file_info(root).type != FileType.Directory:
            raise FileNotFoundError(f"this executor cannot see {uri}")
        for folder in (
            name for batch in batches for name in batch["folder"].to_pylist()
        ):
            entries = fs.get_file_info(
                FileSelector(join(root, folder), allow_not_found=True)
            )
            names = pa.array(
                [join(folder, entry.base_name) for entry in entries], pa.string()
            )
            is_folder = pa.array(
                [entry.type == FileType.Directory for entry in entries], pa.bool_()
            )
            yield pa.record_batch({"file": names, "is_folder": is_folder})

    folders_df = spark.createDataFrame(
        pa.table({"folder": pa.array(folders, pa.string())})
    )
    return folders_df.mapInArrow(list_folders, "file STRING, is_folder BOOLEAN")
