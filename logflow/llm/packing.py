"""Pack documents into training sequences with bounded-space online best-fit bin packing.

Each task tokenizes and packs its own input partition, so text and tokens are never shuffled. A
chunk's sequence and offset are final once assigned, so only the free space of each open sequence
is tracked.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logflow.llm.batches import (
    from_byte_buffers,
    map_batches,
    ranges,
    slice_by_bytes,
    sizes_to_offsets,
    sanitize_text,
)
from logflow.llm.encoding import TOKEN_ID_DTYPE, Encoder, broadcast_encoder
from logflow.plans.joins import join_lookup
from logflow.plans.workspace import materialize

_SEQUENCE_BITS = 32
_SLICE_BYTES = 4 << 20
_PIECE_SCHEMA = "piece int, start long, length long, token_ids binary, sequence_id long, offset long"


class OpenBins:
    """Tracks up to ``limit`` open bins. Bit ``n`` of a bitset marks a bin with free space ``n``."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._bins_by_space: dict[int, list[int]] = {}
        self._spaces = 0
        self.open = 0
        self.used = 0

    def place(self, size: int) -> tuple[int, int]:
        """Add an item to the best-fitting bin and return the bin id and the item's offset.

        If no bin has room, open a new one, closing the fullest bin if needed to stay within the
        limit.
        """
        if fit_mask := self._spaces >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self.used
            self.used += 1
            if self.open == self._limit and size < free_space:
                self._take(_lowest_set_bit(self._spaces))
        if remaining := free_space - size:
            self._bins_by_space.setdefault(remaining, []).append(bin_id)
            self._spaces |= 1 << remaining
            self.open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._spaces ^= 1 << free_space
        self.open -= 1
        return bins.pop()


def pack_documents(
    docs: DataFrame,
    *,
    capacity: int = 2048,
    open_bins: int = 4096,
    look_ahead_bytes: int = 8 << 20,
    end_id: int = 0,
    tokenizer_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack each document's tokens, followed by ``end_id``, into sequences of ``capacity`` tokens.

    A document is split only if it is longer than a sequence: the first chunk holds the remainder
    and the rest are full-length. Chunks are packed in partition order, except that each buffer of
    up to ``look_ahead_bytes`` of text is stably sorted longest first. With 0, packing is fully
    online: each chunk is placed before the next is considered.

    The result has one row per chunk: ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token
    offset in the document), ``length``, ``token_ids`` (little-endian 32-bit), ``sequence_id`` and
    ``offset``. Null or empty text produces only the end token, and very long text is encoded in
    full. Duplicate rows and rows with a null id are packed like any other, empty input gives an
    empty result, and other columns are ignored.

    Task retries are deterministic if the rows arrive in the same order, as they do when read from
    files or after a sort.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    packer = _Packer(encoder, capacity, open_bins, look_ahead_bytes, end_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return packer.pack(batches, TaskContext.get().partitionId() << _SEQUENCE_BITS)

    texts = docs.select(
        F.col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    return map_batches(
        texts, pack_partition, f"doc_id {texts.dtypes[0][1]}, {_PIECE_SCHEMA}"
    )


def pack_in_order(
    docs: DataFrame,
    *,
    capacity: int = 2048,
    open_bins: int = 64,
    end_id: int = 0,
    tokenizer_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Like ``pack_documents``, but preserve the order of a table that was written sorted.

    Spark may give a task splits from several files in arbitrary order. Each file split is packed
    independently and fully online, and the sequences are then numbered from 0 by file name and
    offset in the file. The first ``n`` sequences therefore hold a prefix of the table, plus fewer
    than ``open_bins`` sequences' worth of later tokens. Rows that are not read from files are
    ordered by partition.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    packer = _Packer(encoder, capacity, open_bins, 0, end_id)

    def pack_file_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (run for batch in batches for run in _split_into_runs(batch, "stretch"))
        for split_id, split_batches in groupby(runs, lambda run: run["stretch"][0]):
            for chunks in packer.pack(split_batches, 0):
                yield chunks.append_column("stretch", pa.repeat(split_id, len(chunks)))

    split_key = F.format_string(
        "%s %020d %010d",
        F.input_file_name(),
        F.input_file_block_start(),
        F.spark_partition_id(),
    )
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        sanitize_text(text_col).alias("text"),
        split_key.alias("stretch"),
    )
    schema = f"doc_id {texts.dtypes[0][1]}, {_PIECE_SCHEMA}, stretch string"
    chunks = materialize(map_batches(texts, pack_file_splits, schema))
    # The unpartitioned window sees one row per file split, no more than the scan plan itself holds.
    sequence_counts = chunks.groupBy("stretch").agg(
        (F.max("sequence_id") + 1).alias("sequences")
    )
    first_id = F.sum("sequences").over(Window.orderBy("stretch")) - F.col("sequences")
    split_offsets = materialize(
        sequence_counts.select("stretch", first_id.alias("first"))
    )
    return (
        join_lookup(chunks, split_offsets, ["stretch"])
        .withColumn("sequence_id", F.col("first") + F.col("sequence_id"))
        .drop("stretch", "first")
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``token_ids``, ``length`` and ordered ``doc_ids``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            "length",
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )


@dataclass(frozen=True)
class _Packer:
    encoder: Broadcast
    capacity: int
    open_bins: int
    look_ahead_bytes: int
    end_id: int

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.open_bins < 1 or self.look_ahead_bytes < 0:
            raise ValueError(
                "capacity and open_bins must be positive, the look-ahead at least 0"
            )

    def pack(
        self, batches: Iterable[pa.RecordBatch], first_id: int
    ) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(self.capacity, self.open_bins)
        for batch in batches:
            for row_slice in slice_by_bytes(
                batch["text"], self.look_ahead_bytes or _SLICE_BYTES
            ):
                chunks = _chunk_documents(
                    batch[row_slice], self.encoder.value, self.capacity, self.end_id
                )
                bin_ids, offsets = _assign_to_bins(
                    chunks["length"], bins, self.look_ahead_bytes > 0
                )
                yield pa.record_batch(
                    chunks | {"sequence_id": bin_ids + first_id, "offset": offsets}
                )


def _split_into_runs(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    codes = batch[column].dictionary_encode().indices.to_numpy()
    boundaries = [*np.flatnonzero(np.diff(codes, prepend=-1)).tolist(), len(batch)]
    return (batch[start:end] for start, end in pairwise(boundaries))


def _chunk_documents(
    batch: pa.RecordBatch, encoder: Encoder, capacity: int, end_id: int
) -> dict:
    ids, doc_offsets = encoder.encode(batch["text"])
    ids = np.insert(ids, doc_offsets[1:], end_id)
    doc_lengths = np.diff(doc_offsets) + 1
    chunk_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_index = ranges(np.zeros_like(chunk_counts), chunk_counts)
    end = (
        doc_lengths[doc_index] - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    token_ids = from_byte_buffers(
        ids, sizes_to_offsets(end - start) * TOKEN_ID_DTYPE.itemsize, pa.large_binary()
    )
    return {
        "doc_id": batch["doc_id"].take(doc_index),
        "piece": chunk_index.astype(np.int32),
        "start": start,
        "length": end - start,
        "token_ids": token_ids.cast(pa.binary()),
    }


def _assign_to_bins(
    lengths: np.ndarray, bins: OpenBins, longest_first: bool
) -> np.ndarray:
    order = np.argsort(-lengths, kind="stable") if longest_first else slice(None)
    assignments = np.empty((2, len(lengths)), np.int64)
    assignments.T[order] = [bins.place(size) for size in lengths[order].tolist()]
    return assignments


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
