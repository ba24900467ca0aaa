"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the 1- to 4-byte n-grams shared by two texts, divided by
the geometric mean of their distinct n-gram counts. The Nyström method represents each text by its
kernel values against a small set of landmark texts, and a one-vs-rest ridge regression is fitted
for each language (Ionescu, Popescu and Cahill, 2016; Williams and Seeger, 2001).

N-grams are hashed into a fixed number of features, so a batch of texts is a binary matrix and all
kernel values can be computed as matrix products.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logflow.llm.batches import (
    apply_text_udf,
    to_byte_buffers,
    map_batches,
    ship_library,
)
from logflow.llm.samples import sample_by_label
from logflow.plans.workspace import Scratch

UNDETERMINED_LANGUAGE = "und"

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
# One random odd multiplier per n-gram length.
_HASH_MULTIPLIERS = tuple(
    map(np.uint32, (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F))
)
_TEXTS_PER_TILE = 64
_FEATURES_PER_TILE = 8192
# Inverse temperature of the softmax over the regression outputs, whose targets are 1 and -1.
_SCORE_SCALE = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier that stores a weighted sum of landmark presence vectors per language.

    The kernel is an inner product of presence vectors, so multiplying by ``weights`` is equivalent
    to computing the kernel against every landmark and applying the regression coefficients.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language for each text, with its softmax score."""
        labels = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        if self.languages:
            outputs = np.concatenate(
                [tile @ self.weights for tile in iter_feature_tiles(texts)]
            )
            exp_scores = np.exp(
                _SCORE_SCALE * (outputs - outputs.max(axis=1, keepdims=True))
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            labels[has_letter] = np.array(self.languages, object)[
                outputs.argmax(axis=1)[has_letter]
            ]
            scores[has_letter] = 1 / exp_scores.sum(axis=1, dtype=float)[has_letter]
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )


def train_language_model(
    labelled_docs: DataFrame,
    *,
    texts_per_language: int = 2_000,
    max_languages: int = 1_000,
    landmarks: int = 512,
    ridge: float = 0.01,
    label_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Train on a sample of about ``texts_per_language`` distinct, untruncated texts per language.

    The ``landmarks`` are allocated evenly across languages. Tasks compute partial sums of the
    normal equations, whose size depends on the number of landmarks rather than the sample size.
    Rows with a null or empty label or text are dropped. If none remain, the model has no languages.
    """
    spark = labelled_docs.sparkSession
    ship_library(spark)
    labelled_docs = labelled_docs.select(
        F.nullif(F.col(label_col), F.lit("")).alias("label"),
        F.col(text_col).alias("text"),
    )
    sample, label_fractions = sample_by_label(
        labelled_docs, "label", "text", texts_per_language, max_languages
    )
    languages = tuple(label_fractions)
    with Scratch(spark) as scratch:
        sample = scratch.table(sample)
        landmark_bitmaps = _select_landmarks(sample, landmarks)
        if not len(landmark_bitmaps):
            return LanguageModel((), np.zeros((_NUM_FEATURES, 0), np.float32))
        equations = _build_normal_equations(sample, landmark_bitmaps, languages)
    # In a basis where the landmarks are orthonormal, the penalty reduces to standard ridge.
    eigenvalues, eigenvectors = np.linalg.eigh(
        _kernel_matrix(landmark_bitmaps, landmark_bitmaps)
    )
    above_tolerance = eigenvalues > 1e-6 * eigenvalues[-1]
    basis = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    gram = basis.T @ equations[:, : len(landmark_bitmaps)] @ basis
    targets = basis.T @ equations[:, len(landmark_bitmaps) :]
    coefficients = basis @ np.linalg.solve(gram + ridge * np.eye(len(gram)), targets)
    weights = [
        tile.T @ coefficients for tile in _iter_normalized_columns(landmark_bitmaps)
    ]
    return LanguageModel(languages, np.concatenate(weights).astype(np.float32))


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    output_col: str = "language",
) -> DataFrame:
    """Add a struct column ``output_col`` with the predicted ``lang`` and a ``score`` from 0 to 1.

    Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if the
    model has no languages. Ties go to the language that sorts first. Each text is processed
    independently, without truncation or deduplication. Empty input produces an empty result, and
    an existing column with the same name is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return_type = "struct<lang: string, score: double>"
    prediction = apply_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        return_type,
        text_col,
    )
    return docs.withColumn(output_col, prediction)


def iter_feature_tiles(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield small batches of L2-normalized n-gram presence vectors, with one row per text."""
    data, starts = to_byte_buffers(pc.utf8_lower(texts))
    for tile_start in range(0, len(texts), _TEXTS_PER_TILE):
        offsets = starts[tile_start : tile_start + _TEXTS_PER_TILE + 1].tolist()
        tile = np.zeros((len(offsets) - 1, _NUM_FEATURES), np.float32)
        for row, start, end in zip(tile, offsets, offsets[1:]):
            features = _extract_features(b" " + data[start:end].tobytes() + b" ")
            np.multiply(
                features, np.float32(np.count_nonzero(features) ** -0.5), out=row
            )
        yield tile


def _extract_features(text: bytes) -> np.ndarray:
    features = np.zeros(_NUM_FEATURES, bool)
    windows = np.ndarray(len(text), "<u4", text + bytes(3), strides=1).copy()
    for n, multiplier in enumerate(_HASH_MULTIPLIERS, 1):
        ngrams = windows[: max(len(text) - n + 1, 0)] & np.uint32((1 << 8 * n) - 1)
        ngrams *= multiplier
        ngrams >>= np.uint32(32 - _FEATURE_BITS)
        features[ngrams.astype(np.intp)] = True
    return features


def _to_feature_bitmaps(texts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [np.packbits(tile > 0, axis=1) for tile in iter_feature_tiles(texts)]
    )


def _iter_normalized_columns(bitmaps: np.ndarray) -> Iterator[np.ndarray]:
    """Unpack bitmaps into L2-normalized rows, yielding one range of feature columns at a time."""
    scale = (np.bitwise_count(bitmaps).sum(axis=1, keepdims=True) ** -0.5).astype(
        np.float32
    )
    for start in range(0, bitmaps.shape[1], _FEATURES_PER_TILE // 8):
        yield np.unpackbits(
            bitmaps[:, start : start + _FEATURES_PER_TILE // 8], axis=1
        ) * scale


def _kernel_matrix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return sum(
        (x @ y.T).astype(float)
        for x, y in zip(_iter_normalized_columns(a), _iter_normalized_columns(b))
    )


def _select_landmarks(sample: DataFrame, count: int) -> np.ndarray:
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    ranked = sample.select("label", "draw", rank.alias("turn"))
    landmark_keys = ranked.orderBy("turn", "label").limit(count)

    def encode_bitmaps(texts: pa.Array) -> pa.Array:
        return pa.array(map(bytes, _to_feature_bitmaps(texts)), pa.binary())

    bitmap = apply_text_udf(sample.sparkSession, encode_bitmaps, "binary", "text")
    landmarks_df = sample.join(
        F.broadcast(landmark_keys), ["label", "draw"], "left_semi"
    ).select(bitmap)
    rows = sorted(bytes(row[0]) for row in landmarks_df.collect())
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, _NUM_FEATURES // 8)


def _build_normal_equations(
    sample: DataFrame, landmark_bitmaps: np.ndarray, languages: tuple[str, ...]
) -> np.ndarray:
    """Return [K'K | K'Y], where K holds the kernel values against the landmarks and Y the targets."""
    broadcast_landmarks = sample.sparkSession.sparkContext.broadcast(landmark_bitmaps)
    shape = len(landmark_bitmaps), len(landmark_bitmaps) + len(languages)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), 8 * _TEXTS_PER_TILE):
                rows = batch.slice(start, 8 * _TEXTS_PER_TILE)
                kernel = _kernel_matrix(
                    _to_feature_bitmaps(rows["text"]), broadcast_landmarks.value
                )
                labels = rows["label"].to_numpy(zero_copy_only=False)
                one_hot = labels[:, None] == np.array(languages, object)
                sums += kernel.T @ np.hstack([kernel, np.where(one_hot, 1.0, -1.0)])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    num_partitions = min(sample.sparkSession.sparkContext.defaultParallelism, 16)
    partial_sums = map_batches(
        sample.repartition(num_partitions), aggregate_partition, "sums binary"
    ).collect()
    return sum(np.frombuffer(row.sums).reshape(shape) for row in partial_sums)
