"""Detect license text in documents using template matching, without a shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.llm.batches import apply_text_udf, split_words
from logflow.llm.license_texts import TEMPLATES
from logflow.llm.templates import SEPARATORS, Automaton, Template

_SCAN_RESULT_TYPE = (
    "struct<n_words: bigint, matches: array<struct<template: string, label: string,"
    " first_word: bigint, last_word: bigint, completeness: double>>>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``matches``, which lists every occurrence of a template's required text.

    Each match has a ``template``, a ``label``, a zero-based ``first_word`` and ``last_word``, and a
    ``completeness``: the fraction of the template's fixed words that matched, including optional
    sections. Matches may overlap, and are sorted by first word and then by template order.

    A null or empty text has no words and no matches. Each row is scanned independently, without
    truncation or deduplication. Empty input produces an empty result, and existing columns with
    either name are replaced.
    """
    automaton = Automaton(templates)
    names = [t.name for t in templates]
    labels = [t.label for t in templates]

    def scan_batch(texts: pa.Array) -> pa.Array:
        words, starts = split_words(texts, SEPARATORS)
        first_word, template_index, last_word, matched_words = automaton.find(
            words, starts
        ).T
        text_start = starts[np.searchsorted(starts, first_word, "right") - 1]
        fields = {
            "template": pa.array(names, pa.string()).take(template_index),
            "label": pa.array(labels, pa.string()).take(template_index),
            "first_word": first_word - text_start,
            "last_word": last_word - text_start,
            "completeness": matched_words / automaton.fixed_words[template_index],
        }
        matches = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(first_word, starts), pa.int32()),
            pa.StructArray.from_arrays(fields.values(), list(fields)),
        )
        return pa.StructArray.from_arrays(
            [np.diff(starts), matches], ["n_words", "matches"]
        )

    scanned = docs.withColumn(
        "matches",
        apply_text_udf(docs.sparkSession, scan_batch, _SCAN_RESULT_TYPE, text_col),
    )
    return scanned.withColumns(
        {name: F.col("matches")[name] for name in ("n_words", "matches")}
    )


def distinct_labels(matches: Column) -> Column:
    """Return the sorted distinct labels from an array of matches."""
    return F.array_sort(F.array_distinct(matches["label"]))
