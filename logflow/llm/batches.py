"""Utilities for running vectorized NumPy code on Arrow batches of text inside Spark tasks."""

import ctypes
import gc
import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.plans.workspace import new_scratch_path
from logflow.sources.files import Location

SLICE_BYTES = 4 << 20
WHITESPACE = b" \t\n\v\f\r"

# Cap the batch size, since JVM off-heap memory and the Python worker hold several copies of a batch.
_BATCH_BYTES = 8 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    if sc in _shipped_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    # If the library was imported from an archive, it was already submitted with the application.
    if package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        zip_path = new_scratch_path(spark, "library") + ".zip"
        Location(spark, zip_path).write(zip_buffer.getvalue())
        sc.addPyFile(zip_path)
    _shipped_contexts.add(sc)


def sanitize_text(text: Column | str) -> Column:
    """Coerce text to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
) -> Column:
    """Apply ``func`` as an Arrow UDF of type ``return_type``, a few megabytes of text at a time."""
    _prepare_workers(spark)

    @F.arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[chunk]) for chunk in slice_by_bytes(texts)]
            )
        release_memory()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return text_udf.asNondeterministic()(sanitize_text(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with this library shipped, releasing worker memory between tasks."""
    _prepare_workers(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release this process's unused memory to the operating system.

    Spark reuses Python workers, and allocators retain freed memory. Without this, an idle worker
    would hold one stage's peak memory through all later stages, on top of what those stages need.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice a batch at row boundaries, so that memory use depends on bytes rather than row count."""
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = sizes_to_offsets(sizes)[:-1] // max_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these sizes, followed by the total."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given start values and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and zero-based offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(
    data, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build an Arrow array from data and offsets; the zero-copy inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE
) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of ASCII-lowercased words, plus per-text offsets into it.

    ``separators`` must be ASCII and include all whitespace characters.
    """
    data, offsets = to_byte_buffers(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    word_lists = pc.ascii_split_whitespace(
        from_byte_buffers(data.tobytes().translate(translation_table), offsets)
    )
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_non_empty),
        sizes_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of the distinct words, and each word's index into those hashes."""
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes, encoded.indices.to_numpy()


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each n-gram after appending one word."""
    combined = prefix_hashes * np.uint64(0x9E3779B97F4A7C15)
    combined ^= combined >> np.uint64(32)
    combined += word_hashes
    return combined


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the library and cap the Arrow batch size, unless the session already sets a limit."""
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
