"""Bounded, deterministic sampling of labelled texts for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.batches import sanitize_text

_HASH_RANGE = 1 << 40


def sample_by_label(
    df: DataFrame,
    label_col: str,
    text_col: str,
    per_label: int,
    max_labels: int = 1_000,
) -> tuple[DataFrame, dict]:
    """Return about ``per_label`` distinct texts per label, and each label's sampling fraction.

    The sample has ``label``, the full ``text`` and a pseudorandom ``draw``. Texts are sampled by
    hash, so the result does not depend on ids, row order or partitioning. Rows without a label or
    text are dropped. More than ``max_labels`` labels raise ``ValueError`` to bound the sample size.
    """
    rows = df.select(
        F.col(label_col).alias("label"), sanitize_text(text_col).alias("text")
    )
    rows = rows.filter(F.col("label").isNotNull() & (F.col("text") != ""))
    rows = rows.withColumn(
        "draw", F.pmod(F.xxhash64("text"), F.lit(_HASH_RANGE)) / _HASH_RANGE
    )
    distinct_counts = rows.groupBy("label").agg(F.approx_count_distinct("draw"))
    label_sizes = distinct_counts.limit(max_labels + 1).collect()
    if len(label_sizes) > max_labels:
        raise ValueError(f"{label_col} has more than {max_labels} values")
    fractions = {
        label: min(1.0, per_label / size) for label, size in sorted(label_sizes)
    }
    if not fractions:
        return rows.limit(0), fractions
    fraction_map = F.create_map(
        *(F.lit(value) for entry in fractions.items() for value in entry)
    )
    return (
        rows.filter(F.col("draw") < fraction_map[F.col("label")]).distinct(),
        fractions,
    )
