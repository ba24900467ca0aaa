"""Export offsets to and import them from a hierarchical store such as ZooKeeper.

Each offset is stored as decimal text at ``/namespace/root/group/topic/partition``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions.numbers import or_zero
from logflow.functions.parsing import parse_strict_integer
from logflow.functions.payloads import decode_utf8
from logflow.model import ENTRY_COLS
from logflow.plans.joins import join_aggregate


def offsets_to_nodes(offsets: DataFrame) -> DataFrame:
    """Convert offsets to ``path`` and ``node_data``. ``root_path`` includes its leading slash."""
    root = F.concat(F.lit("/"), "namespace", "root_path")
    path = F.concat_ws(
        "/", root, "group_id", "topic", F.col("partition_id").cast("string")
    )
    return offsets.select(
        path.alias("path"), F.col("committed_offset").cast("string").alias("node_data")
    )


def parse_leaf_nodes(nodes: DataFrame, namespace: str, root_path: str) -> DataFrame:
    """Parse the offset nodes under a root into typed columns, with a ``problem`` (null if valid)."""
    prefix = f"/{namespace}{root_path}/"
    segments = F.split(F.substr("path", F.lit(len(prefix) + 1)), "/")
    group, topic, partition = (F.get(segments, index) for index in range(3))
    validation_error = (
        F.when(F.col("partition_id").isNull(), "bad_partition")
        .when(or_zero(F.octet_length("node_data")) == 0, "no_offset")
        .when(F.col("committed_offset").isNull(), "bad_offset")
    )
    return (
        nodes.filter(F.col("path").startswith(prefix))
        .filter((F.size(segments) == 3) & ~F.array_contains(segments, ""))
        .withColumns(
            {
                "namespace": F.lit(namespace),
                "root_path": F.lit(root_path),
                "group_id": group,
                "topic": topic,
                "partition_id": parse_strict_integer(partition, "int").cast("long"),
                "committed_offset": parse_strict_integer(
                    decode_utf8("node_data"), "long"
                ),
            }
        )
        .withColumn("problem", validation_error)
    )


def get_invalid_leaves(leaves: DataFrame) -> DataFrame:
    """Return the leaf nodes that could not be parsed as an offset."""
    return leaves.filter(F.col("problem").isNotNull())


def get_leaf_offsets(leaves: DataFrame) -> DataFrame:
    """Return one offset per entry from the valid leaf nodes.

    If several paths parse to the same partition, the most recently modified node is used.
    """
    last_written = F.max_by("committed_offset", F.struct("modified_at", "path"))
    return (
        leaves.filter(F.col("problem").isNull())
        .groupBy(*ENTRY_COLS)
        .agg(
            last_written.alias("committed_offset"),
            F.max("modified_at").alias("modified_at"),
        )
    )


def get_importable_offsets(leaves: DataFrame) -> DataFrame:
    """Return the offsets of the groups that have no invalid leaf nodes.

    A partially imported group would resume from the wrong offsets.
    """
    rejected_groups = get_invalid_leaves(leaves).select("group_id").distinct()
    offsets = get_leaf_offsets(leaves)
    return join_aggregate(offsets, rejected_groups, ["group_id"], "left_anti").select(
        *offsets.columns
    )


def filter_newer_offsets(
    node_offsets: DataFrame, current_offsets: DataFrame
) -> DataFrame:
    """Keep the node offsets that have no current commit or were modified after it."""
    committed_at = F.col("committed_at")
    return node_offsets.join(
        current_offsets.select(*ENTRY_COLS, "committed_at"), ENTRY_COLS, "left"
    ).filter(committed_at.isNull() | (F.col("modified_at") > committed_at))
