"""Weighted interleaving of data sources.

Each source is shuffled and split into equal-sized blocks, measured in rows or tokens, and the Pfair
schedule assigns each block a slot. Only the narrow key columns are ranked; the full rows are
materialized once and then joined to their positions. Weights, quotas and the schedule are
DataFrames, so there is no limit on the number of sources or blocks.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.numbers import floor_divide
from logflow.llm.pfair import pfair_schedule
from logflow.plans.joins import join_lookup
from logflow.plans.ordered import with_running_aggregates, running_sum
from logflow.plans.workspace import Scratch, materialize

# One value per source: a mapping, or a two-column DataFrame of source and integer value.
PerSource = Mapping[str | None, float] | DataFrame

_MAX_PERIOD = 1 << 60
_SORT_COLUMNS = ("draw", "tie", "row_no")


def mix_sources(
    docs: DataFrame,
    weights: PerSource,
    *,
    block_size: int = 8,
    total: int | None = None,
    **options,
) -> DataFrame:
    """Assign each row a position in a stream that interleaves the sources by ``weights``.

    ``options`` are passed to ``Deck.of``; by default every row has size 1. A row belongs to the
    block of ``block_size`` in which it starts. The added ``mix`` struct holds that ``block``, its
    ``release``, ``deadline`` and ``slot``, the row's ``position`` and ``size`` in the stream, and a
    ``selected`` flag, which is true if its slot is needed for a stream of size ``total``. Without
    ``total``, every scheduled row is selected, and the cost scales with the number of slots up to
    the last row.

    Rows are sampled without replacement. The slots of an exhausted source stay empty, so the other
    sources keep their proportions. Rows from a source without a positive weight are kept but are
    unscheduled and unselected; rows beyond ``total`` may be unscheduled too. A null source is
    treated like any other. Duplicate rows and rows with a null id each get their own position, and
    empty input gives an empty result. An existing ``mix`` column is replaced.
    """
    if isinstance(weights, Mapping):
        weights = to_integer_weights(weights)
    num_slots = None if total is None else -(-total // block_size)
    return Deck.of(docs, **options).deal(
        _to_source_df(docs.sparkSession, weights), block_size, num_slots
    )


def mix_to_quotas(
    docs: DataFrame, quotas: PerSource, *, block_size: int = 8, **options
) -> DataFrame:
    """Like ``mix_sources``, but weight by integer ``quotas`` and select until each quota is met."""
    return Deck.of(docs, **options).deal_quotas(
        _to_source_df(docs.sparkSession, quotas), block_size
    )


def mix_with_temperature(
    docs: DataFrame, *, exponent: float = 0.5, block_size: int = 8, **options
) -> DataFrame:
    """Like ``mix_to_quotas`` with ``compute_temperature_quotas``, computing row sizes only once."""
    corpus = Deck.of(docs, **options)
    return corpus.deal_quotas(
        compute_temperature_quotas(corpus.rows, exponent, size="size"), block_size
    )


def compute_temperature_quotas(
    docs: DataFrame,
    exponent: float = 0.5,
    source_col: str = "source",
    size: Column | str | None = None,
) -> DataFrame:
    """Compute a sampling ``quota`` for each ``source`` so that large sources do not dominate.

    Sources up to the median size are taken in full. Above the median, the quota grows with the
    source's size raised to the power ``exponent``.
    """
    by_source = docs.groupBy(F.col(source_col).cast("string").alias("source"))
    source_sizes = materialize(
        by_source.agg(F.sum(F.lit(1) if size is None else size).alias("size"))
    )
    median = source_sizes.selectExpr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY size DESC)"
    ).first()[0]
    scaled_size = F.ceil(F.pow(F.col("size") / (median or 1), exponent) * (median or 1))
    return source_sizes.select("source", F.least("size", scaled_size).alias("quota"))


def to_integer_weights(weights: Mapping[str | None, float]) -> dict[str | None, int]:
    """Convert the positive weights to the smallest integers with the same ratios.

    Weights are read as exact decimals. The integers are scaled down only if their sum exceeds
    2 ** 60, which is beyond float precision.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in weights.items() if weight
    }
    scale = math.lcm(*(weight.denominator for weight in exact_weights.values()))
    scale = min(scale, _MAX_PERIOD / (sum(exact_weights.values()) or Fraction(1)))
    slot_counts = {
        source: math.ceil(weight * scale) for source, weight in exact_weights.items()
    }
    divisor = math.gcd(*slot_counts.values())
    return {source: count // divisor for source, count in slot_counts.items()}


@dataclass(frozen=True)
class Deck:
    """A materialized corpus with row sizes and shuffle keys, reusable with different weights."""

    rows: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        *,
        size: Column | str | None = None,
        seed: int = 0,
        source_col: str = "source",
        id_col: str = "doc_id",
    ) -> "Deck":
        """Materialize ``docs`` with shuffle keys derived from ``seed``.

        A ``size`` that is null or below 1 counts as 1. Rows are ordered by the hash of their id,
        with a hash of all columns as the tiebreaker for duplicate or null ids. Only exact
        duplicates can therefore swap positions between runs.
        """
        rows = docs.select(
            F.col(source_col).cast("string").alias("source"),
            (F.lit(1) if size is None else F.greatest(size, F.lit(1)))
            .cast("long")
            .alias("size"),
            F.xxhash64(F.lit(seed), id_col).alias("draw"),
            F.struct("*").alias("row"),
        )
        tiebreaker = F.xxhash64(F.lit(seed), F.col("row").cast("string"))
        return cls(
            materialize(
                rows.withColumns(
                    {"tie": tiebreaker, "row_no": F.monotonically_increasing_id()}
                )
            )
        )

    def deal_quotas(self, quotas: DataFrame, block_size: int) -> DataFrame:
        """Mix the sources, allocating each one enough blocks to meet its quota."""
        num_blocks = floor_divide(F.col("quota") + block_size - 1, block_size).alias(
            "weight"
        )
        weights = (
            quotas.toDF("source", "quota")
            .filter("quota > 0")
            .select("source", num_blocks)
        )
        return self.deal(
            weights, block_size, weights.agg(F.sum("weight")).first()[0] or 0
        )

    def deal(
        self, weights: DataFrame, block_size: int, num_slots: int | None
    ) -> DataFrame:
        """Add the ``mix`` struct, marking rows in the first ``num_slots`` slots as selected."""
        if block_size < 1:
            raise ValueError("block_size must be positive")
        with Scratch(self.rows.sparkSession) as scratch:
            weights = weights.toDF("source", "weight").groupBy(_source_sort_key())
            weights = weights.agg(F.sum("weight").cast("long").alias("weight"))
            weights = scratch.table(weights.filter("weight > 0"))
            period = weights.agg(F.sum("weight")).first()[0] or 1
            ranked = join_lookup(self._ranked(scratch), weights, ["source"])
            ranked = ranked.withColumn(
                "block", floor_divide(F.col("before"), block_size)
            )
            horizon = _last_deadline(ranked, period) if num_slots is None else num_slots
            # The schedule is periodic, so compute at most one period.
            schedule = pfair_schedule(weights, min(horizon, period))
            schedule = scratch.table(schedule.withColumnRenamed("block", "turn"))
            if horizon < period:
                ranked = ranked.filter("block < weight")
            ranked = ranked.withColumn("turn", F.col("block") % F.col("weight"))
            period_offset = F.expr("block div weight") * period
            slot = period_offset + F.col("slot")
            positions = join_lookup(ranked, schedule, ["source", "turn"]).select(
                "row_no",
                "block",
                *(
                    (period_offset + F.col(name)).alias(name)
                    for name in ("release", "deadline", "slot")
                ),
                (slot * block_size + F.col("before") % block_size).alias("position"),
            )
            positions = materialize(positions)
        within_limit = F.lit(True) if num_slots is None else F.col("slot") < num_slots
        selected = (F.col("slot").isNotNull() & within_limit).alias("selected")
        input_cols = [
            name
            for name in self.rows.schema["row"].dataType.names
            if name.lower() != "mix"
        ]
        return join_lookup(self.rows, positions, ["row_no"], "left").select(
            *(F.col("row")[name].alias(name) for name in input_cols),
            F.struct(*positions.columns[1:], "size", selected).alias("mix"),
        )

    def _ranked(self, scratch: Scratch) -> DataFrame:
        """Return the row keys with ``before``, the total size of preceding rows in the source."""
        keys = self.rows.select(_source_sort_key(), *_SORT_COLUMNS, "size")
        partitioned = keys.repartitionByRange("source", *_SORT_COLUMNS)
        partitioned = scratch.table(
            partitioned.withColumn("slice", F.spark_partition_id())
        )
        return with_running_aggregates(
            partitioned,
            ["source"],
            _SORT_COLUMNS,
            [F.col("slice")],
            before=running_sum("size"),
        )


def _last_deadline(ranked: DataFrame, period: int) -> int:
    """Return the slot by which all blocks are due, considering only the first period."""
    num_blocks = F.least(F.col("block") + 1, "weight").cast("decimal(19, 0)")
    last_slot = ranked.agg(
        F.max(F.call_function("div", num_blocks * period, "weight"))
    ).first()[0]
    return (last_slot or 0) + 1


def _source_sort_key() -> Column:
    """Encode the source as a non-null string that preserves sort order, with nulls first."""
    prefixed = F.concat(F.lit("="), F.col("source").cast("string"))
    return F.coalesce(prefixed, F.lit("")).alias("source")


def _to_source_df(spark: SparkSession, source_values: PerSource) -> DataFrame:
    if isinstance(source_values, DataFrame):
        return source_values
    columns = [
        pa.array(source_values, pa.string()),
        pa.array(source_values.values(), pa.int64()),
    ]
    return spark.createDataFrame(pa.table(columns, ["source", "number"]))
