import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logflow.llm import jobs
from logflow.llm.batches import slice_by_bytes
from logflow.llm.encoding import Encoder, broadcast_encoder
from logflow.llm.packing import (
    OpenBins,
    assemble_sequences,
    pack_documents,
    pack_in_order,
)
from logflow.plans.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    load_default_tokenizer,
    generate_text,
    count_shuffles,
    add_conflicting_columns,
)

TOKENIZER = load_default_tokenizer()
ENCODER = Encoder(TOKENIZER.to_str())


def plain_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def brute_force_best_fit(sizes, capacity, max_open_bins):
    """Return each item's offset under best-fit bin packing, scanning every open bin."""
    free_spaces, offsets = [], []
    for size in sizes:
        space = min((free for free in free_spaces if free >= size), default=capacity)
        if space < capacity:
            free_spaces.remove(space)
        elif len(free_spaces) == max_open_bins and size < capacity:
            free_spaces.remove(min(free_spaces))
        free_spaces += [space - size] * (space > size)
        offsets.append(capacity - space)
    return offsets


@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 5))
def test_open_bins_match_brute_force_best_fit(sizes, max_open_bins):
    bins = OpenBins(12, max_open_bins)
    bin_sizes = Counter()
    offsets = []
    for size in sizes:
        bin_id, offset = bins.place(size)
        assert (
            offset == bin_sizes[bin_id]
            and offset + size <= 12
            and bins.open <= max_open_bins
        )
        bin_sizes[bin_id] += size
        offsets.append(offset)
    assert offsets == brute_force_best_fit(sizes, 12, max_open_bins)


def test_closes_fullest_bin_first():
    bins = OpenBins(10, 2)
    assert [bins.place(size) for size in (8, 6, 7, 2)] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 7),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text(" \n\t\r'sa1.é \u0085 日🙂", max_size=20), min_size=1, max_size=5)
)
def test_cached_word_encoding_matches_full_text_tokenization(texts):
    ids, offsets = ENCODER.encode(pa.array(["skipped", *texts])[1:])
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(plain_ids, texts)
    )


def test_slice_by_bytes_splits_on_text_boundaries():
    texts = pa.array(["a" * 10, "b", "c" * 3, "d" * 30, ""])
    assert [
        texts[text_slice].to_pylist() for text_slice in slice_by_bytes(texts, 8)
    ] == [
        ["a" * 10],
        ["b", "c" * 3, "d" * 30],
        [""],
    ]


def test_pieces_reconstruct_documents_and_fill_sequences_contiguously(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        generate_text(rng, rng.randint(1, 60)) for _ in range(300)
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts), "piece", "length", "offset", "token_ids"
    )
    pieces_df = pack_documents(docs_df, capacity=64)
    assert count_shuffles(pieces_df) == 0
    ids_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    pieces = pieces_df.collect()
    for piece in sorted(pieces, key=lambda piece: (piece.doc_id, piece.piece)):
        assert piece.start == len(ids_by_doc[piece.doc_id])
        assert piece.piece == 0 or piece.length == 64
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert ids_by_doc == {
        doc_id: [*plain_ids(text), 0] for doc_id, text in enumerate(texts)
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 64
    assert len(sequence_lengths) <= 1.02 * sequence_lengths.total() / 64


def test_packs_duplicate_rows_and_null_ids(spark):
    docs_df = documents(
        spark, ["a b", "a b", "c", None], ids=[1, 1, None, 2], partitions=1
    )
    [sequence] = assemble_sequences(pack_documents(docs_df)).collect()
    assert (sequence.doc_ids, sequence.length) == ([1, 1, None, 2], 9)
    expected = [*plain_ids("a b"), 0, *plain_ids("a b"), 0, *plain_ids("c"), 0, 0]
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == expected


def test_places_pieces_in_input_order_without_look_ahead(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(1, 12)) for _ in range(200)]
    docs_df = documents(spark, texts, partitions=1)
    pieces = pack_documents(
        docs_df, capacity=64, open_bins=3, look_ahead_bytes=0
    ).collect()
    lengths = [piece.length for piece in pieces]
    assert [piece.offset for piece in pieces] == brute_force_best_fit(lengths, 64, 3)


def test_pack_in_order_approximately_preserves_input_order_in_every_prefix(spark):
    rng = random.Random(3)
    texts = [generate_text(rng, rng.randint(1, 40)) for _ in range(900)] + [None, ""]
    sorted_df = (
        documents(spark, texts)
        .repartitionByRange(30, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    docs_df = materialize(add_conflicting_columns(sorted_df, "stretch", "first"))
    pieces = sorted(pack_in_order(docs_df, capacity=64, open_bins=4).collect())
    sequence_ids, lengths = np.array(
        [(piece.sequence_id, piece.length) for piece in pieces]
    ).T
    assert lengths.sum() == sum(len(plain_ids(text)) + 1 for text in texts)
    sequence_lengths = np.bincount(sequence_ids, lengths)
    assert sequence_lengths.min() > 0 and sequence_lengths.max() == 64
    for prefix_size in range(1, len(sequence_lengths)):
        after_prefix = np.arange(len(pieces)) > np.argmax(sequence_ids >= prefix_size)
        assert lengths[after_prefix & (sequence_ids < prefix_size)].sum() < 4 * 64


def test_document_exactly_at_capacity_is_not_split(spark):
    pieces_df = pack_documents(documents(spark, ["a b c", "a b c d"]), capacity=4)
    assert sorted(pieces_df.select("doc_id", "start", "length").collect()) == [
        (0, 0, 4),
        (1, 0, 1),
        (1, 1, 4),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).count() == 0


def test_rejects_tokenizer_that_modifies_text(spark, tmp_path):
    tokenizer = load_default_tokenizer()
    tokenizer.pre_tokenizer.add_prefix_space = True
    tokenizer.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_encoder(spark, str(tmp_path / "other.json"))


def test_packed_pieces_job_reports_token_id_checksums(spark, sample_dir):
    docs = jobs.read_corpus_table(spark, sample_dir).collect()
    ids_by_doc = {
        doc.doc_id: np.array([*plain_ids(doc.text), 0], "<u4") for doc in docs
    }
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
