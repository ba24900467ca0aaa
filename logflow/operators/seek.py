"""Read each partition of a log from its own start offset."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from logflow.functions.offsets import offset_in_range
from logflow.functions.payloads import sql_string_literal
from logflow.model import PARTITION_COLS
from logflow.plans.joins import join_lookup

# At around 100 terms the generated scan loop gets too large for the JVM to compile.
MAX_SEEK_TERMS = 48
# Terms that cover several partitions are longer, so larger assignments use fewer terms.
_OWN_TERMS, _SHARED_TERMS = 6, 6
# The predicate is serialized with every task, so limit the number of partitions it lists.
MAX_LISTED_PARTITIONS = 2000


def build_seek_filter(
    partition_offsets: DataFrame,
    low_col: str,
    high_col: str | None = None,
    extent_cols: tuple[str, str] = ("msg_offset", "msg_offset"),
) -> Column:
    """Build a literal pushdown predicate that covers the offset range of each given partition.

    Ranges are ``[low_col, high_col)``. Spark pushes literals down to Parquet to prune directories
    and row groups, which it cannot do with bounds that come from a join. The partitions with the
    highest start offsets hold the most data and get one term each. The rest share terms, grouped by
    similar start offset. The predicate only reduces I/O; the subsequent join does the exact filtering.

    For rows that represent several records, ``extent_cols`` names the first and last offset columns.
    """
    ranges = partition_offsets.select(
        *PARTITION_COLS,
        F.col(low_col).alias("low"),
        F.col(high_col or low_col).alias("high"),
    )
    top_ranges = (
        ranges.orderBy(F.desc("low"), *PARTITION_COLS)
        .limit(MAX_LISTED_PARTITIONS + 1)
        .collect()
    )
    dedicated_count = (
        MAX_SEEK_TERMS if len(top_ranges) <= MAX_SEEK_TERMS else _OWN_TERMS
    )
    group_size = max(-(-len(top_ranges[dedicated_count:]) // _SHARED_TERMS), 1)
    groups = [[row] for row in top_ranges[:dedicated_count]]
    groups += [
        top_ranges[i : i + group_size]
        for i in range(dedicated_count, len(top_ranges), group_size)
    ]

    def build_offset_predicate(lower_bound: int, upper_bound: int) -> str:
        return f"{extent_cols[1]} >= {lower_bound}L" + (
            f" AND {extent_cols[0]} < {upper_bound}L" if high_col else ""
        )

    # Build the predicate as a SQL string, because each Column literal would need a call into the JVM.
    terms = [
        f"{_build_topic_predicate(group)} AND partition_id IN ({_format_sql_list(f'{r.partition_id}L' for r in group)})"
        f" AND {build_offset_predicate(group[-1].low, max(row.high for row in group))}"
        for group in groups
    ]
    if len(top_ranges) > MAX_LISTED_PARTITIONS:
        remaining_ranges = ranges.filter(F.col("low") <= top_ranges[-1].low)
        min_topic, max_topic, *offset_bounds = remaining_ranges.agg(
            F.min("topic"), F.max("topic"), F.min("low"), F.max("high")
        ).first()
        topic_predicate = f"topic BETWEEN {sql_string_literal(min_topic)} AND {sql_string_literal(max_topic)}"
        return F.expr(
            " OR ".join(
                [
                    *terms,
                    f"{topic_predicate} AND {build_offset_predicate(*offset_bounds)}",
                ]
            )
        )
    return (
        F.expr(f"{_build_topic_predicate(top_ranges)} AND ({' OR '.join(terms)})")
        if terms
        else F.lit(False)
    )


def filter_records_between(
    log: DataFrame, partition_offsets: DataFrame, low_col: str, high_col: str
) -> DataFrame:
    """Keep the log rows within their partition's ``[low_col, high_col)`` in ``partition_offsets``."""
    return join_lookup(log, partition_offsets, PARTITION_COLS).filter(
        offset_in_range(low_col, high_col)
    )


def filter_records_from(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Keep the log rows at or above their partition's ``start_offset``, joined with ``starts``.

    ``starts`` must be materialized and have one row per partition. Other partitions are dropped.
    """
    return join_lookup(log, starts, PARTITION_COLS).filter(
        F.col("msg_offset") >= F.col("start_offset")
    )


def read_unconsumed_records(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Apply ``filter_records_from`` to a stored log, using predicate pushdown to skip data."""
    return filter_records_from(
        log.filter(build_seek_filter(starts, "start_offset")), starts
    )


def read_pending_records(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Read the unconsumed rows that were on the brokers when the offset bounds were captured."""
    return _seek_between(log, starts, "start_offset", "latest_offset")


def read_ranges(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Read the log rows in materialized ``ranges`` (one per partition), with the range columns."""
    return _seek_between(log, ranges, "from_offset", "until_offset")


def _seek_between(
    log: DataFrame, partition_offsets: DataFrame, low_col: str, high_col: str
) -> DataFrame:
    return filter_records_between(
        log.filter(build_seek_filter(partition_offsets, low_col, high_col)),
        partition_offsets,
        low_col,
        high_col,
    )


def _build_topic_predicate(rows: Sequence[Row]) -> str:
    return (
        f"topic IN ({_format_sql_list(sql_string_literal(row.topic) for row in rows)})"
    )


def _format_sql_list(literals: Iterable[str]) -> str:
    return ", ".join(sorted(set(literals)))
