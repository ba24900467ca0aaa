"""Count tokens per document section or field from a single encoding of the full text.

Encoding each section separately would give counts that do not sum to the document total, because
tokens merge across boundaries. Instead, token character spans are interval-joined to the sections.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.llm.batches import (
    to_byte_buffers,
    ranges,
    slice_by_bytes,
    sizes_to_offsets,
    sanitize_text,
)
from logflow.llm.encoding import Encoder, broadcast_encoder

ATTRIBUTION_RULES = ("first_character", "largest_overlap", "proportional")
_SECTIONS_SCHEMA = "array<struct<name: string, start: bigint, end: bigint>>"
_SLICE_BYTES = 2 << 20


def count_tokens(
    docs: DataFrame,
    sections: Column | None = None,
    *,
    rule: str = "largest_overlap",
    tokenizer_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Count the tokens in each section of each document. Sections default to lines.

    ``sections`` is an array of ``(name, start, end)`` with zero-based code point offsets and an
    exclusive end. ``rule`` decides how a token that crosses a boundary is attributed: to the
    section containing its ``first_character``, to the section with the ``largest_overlap`` (the
    earlier one on a tie), or to each section in ``proportional`` shares.

    The result has one row per section: ``doc_id``, ``section_no`` (its array index), ``section``
    (its name), ``start``, ``end``, ``tokens``, ``crossing_tokens`` (tokens only partly inside it)
    and the document total ``doc_tokens``. Tokens outside all sections are counted in an extra row
    with a null number, name and span, so ``tokens`` always sums to ``doc_tokens``. A document
    without sections gets this row even if its text is empty.

    Spans are clipped to the text. Where two overlap, the one that starts first keeps the overlap.
    Null spans, spans with a null bound and null texts are treated as empty. Duplicate rows and rows
    with a null id are counted normally, and other columns are ignored. Each text, however long, is
    encoded by a single task, using about 30 bytes of memory per input byte. Empty input produces an
    empty result.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                yield _attribute_tokens(batch[row_slice], encoder.value, rule)

    columns = [F.col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")]
    if sections is not None:
        columns.append(
            F.coalesce(sections.cast(_SECTIONS_SCHEMA), F.array()).alias("sections")
        )
    texts = docs.select(columns)
    return texts.mapInArrow(
        count_partition,
        f"doc_id {texts.dtypes[0][1]}, section_no int, section string, start long, end long,"
        " tokens double, crossing_tokens long, doc_tokens long",
    )


def concat_fields(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text of ``fields`` and one section per field. Nulls become empty."""
    values = [sanitize_text(field) for field in fields]
    sections, start = [], F.lit(0)
    for field, value in zip(fields, values):
        end = start + F.length(value)
        sections.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return F.concat_ws(separator, *values), F.array(*sections)


def _attribute_tokens(
    batch: pa.RecordBatch, encoder: Encoder, rule: str
) -> pa.RecordBatch:
    """Count tokens per section, using character offsets into the batch's concatenated texts."""
    data, byte_starts = to_byte_buffers(batch["text"])
    char_offsets = sizes_to_offsets((data & 0xC0) != 0x80)
    doc_starts = char_offsets[byte_starts]
    token_ids, id_starts = encoder.encode(batch["text"])
    token_starts = sizes_to_offsets(encoder.token_bytes[token_ids])
    # A token that covers only part of a multi-byte character spans the whole character.
    token_spans = (
        char_offsets[token_starts[:-1] + 1] - 1,
        char_offsets[token_starts[1:]],
    )

    if "sections" in batch.schema.names:
        doc_idx, name, start, end = _clip_sections(batch["sections"], doc_starts)
    else:
        doc_idx, name, start, end = _split_lines(data, char_offsets, doc_starts)
    sections_per_doc = np.bincount(doc_idx, minlength=len(batch))
    boundaries, owners = _split_segments(doc_starts, start, end)
    tokens, crossing = _allocate_tokens(
        token_spans, boundaries, owners, len(doc_idx) + len(batch), rule
    )

    has_remainder = (tokens[len(doc_idx) :] > 0) | (sections_per_doc == 0)
    rows = np.concatenate(
        [np.arange(len(doc_idx)), len(doc_idx) + np.flatnonzero(has_remainder)]
    )
    row_doc_idx = np.concatenate([doc_idx, np.flatnonzero(has_remainder)])
    section_idx = pa.array(rows, mask=rows >= len(doc_idx))
    section_numbers = pa.array(
        ranges(np.zeros_like(sections_per_doc), sections_per_doc), pa.int32()
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_doc_idx),
            "section_no": section_numbers.take(section_idx),
            "section": name.take(section_idx),
            "start": pa.array(start - doc_starts[doc_idx]).take(section_idx),
            "end": pa.array(end - doc_starts[doc_idx]).take(section_idx),
            "tokens": tokens[rows],
            "crossing_tokens": crossing[rows],
            "doc_tokens": np.diff(id_starts)[row_doc_idx],
        }
    )


def _split_lines(
    data: np.ndarray, char_offsets: np.ndarray, doc_starts: np.ndarray
) -> tuple:
    """Return one section per line, including its trailing line feed."""
    boundaries = np.union1d(char_offsets[np.flatnonzero(data == 0x0A) + 1], doc_starts)
    doc_idx = np.searchsorted(doc_starts, boundaries[:-1], "right") - 1
    return doc_idx, pa.repeat("line", len(doc_idx)), boundaries[:-1], boundaries[1:]


def _clip_sections(sections: pa.Array, doc_starts: np.ndarray) -> tuple:
    doc_idx = np.repeat(
        np.arange(len(sections)), pc.list_value_length(sections).to_numpy()
    )
    name, raw_start, raw_end = sections.flatten().flatten()
    doc_length = np.diff(doc_starts)[doc_idx]
    start = np.clip(raw_start.fill_null(0).to_numpy(), 0, doc_length)
    end = np.clip(
        pc.if_else(raw_start.is_valid(), raw_end, None).fill_null(0).to_numpy(),
        start,
        doc_length,
    )
    start = start + doc_starts[doc_idx]
    end = end + doc_starts[doc_idx]
    order = np.argsort(start, kind="stable")
    max_prev_end = np.maximum.accumulate(np.concatenate([[0], end[order]]))[:-1]
    start[order] = np.minimum(np.maximum(start[order], max_prev_end), end[order])
    return doc_idx, name, start, end


def _split_segments(
    doc_starts: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple:
    """Split the text at every boundary into segments owned by a section or a document remainder."""
    boundaries = np.unique(np.concatenate([doc_starts, start, end]))
    owners = len(start) + np.searchsorted(doc_starts, boundaries[:-1], "right") - 1
    non_empty = np.flatnonzero(start < end)
    first_segment = np.searchsorted(boundaries, start[non_empty])
    segment_counts = np.searchsorted(boundaries, end[non_empty]) - first_segment
    owners[ranges(first_segment, segment_counts)] = np.repeat(non_empty, segment_counts)
    return boundaries, owners


def _allocate_tokens(
    spans: tuple, boundaries: np.ndarray, owners: np.ndarray, num_owners: int, rule: str
) -> tuple:
    """Return each owner's token count and the number of tokens it shares with another owner."""
    start, end = spans
    first_segment = np.searchsorted(boundaries, start, "right") - 1
    is_contained = end <= boundaries[first_segment + 1]
    tokens = np.bincount(
        owners[first_segment[is_contained]], minlength=num_owners
    ).astype(float)
    crossing = np.zeros(num_owners, np.int64)
    for token in np.flatnonzero(~is_contained):
        overlaps: dict[int, int] = {}
        for segment in range(
            first_segment[token], np.searchsorted(boundaries, end[token])
        ):
            overlap = min(end[token], boundaries[segment + 1]) - max(
                start[token], boundaries[segment]
            )
            overlaps[owners[segment]] = overlaps.get(owners[segment], 0) + overlap
        owner_ids = list(overlaps)
        crossing[owner_ids] += len(owner_ids) > 1
        if rule == "proportional":
            tokens[owner_ids] += np.array(list(overlaps.values())) / (
                end[token] - start[token]
            )
        else:
            tokens[
                (
                    owner_ids[0]
                    if rule == "first_character"
                    else max(owner_ids, key=overlaps.get)
                )
            ] += 1
    return tokens, crossing
