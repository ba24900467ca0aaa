"""Byte-level BPE tokenization with a per-worker cache of encoded words."""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from logflow.llm.batches import (
    apply_text_udf,
    to_byte_buffers,
    from_byte_buffers,
    ship_library,
    slice_by_bytes,
    sizes_to_offsets,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 2_000
_MAX_CACHED_WORD_LENGTH = 40
_COUNT_SLICE_BYTES = 1 << 20


class Encoder:
    """Caching encoder that produces the same ids as the tokenizer, without adding special tokens.

    A byte-level BPE token never extends from a non-whitespace character into whitespace. Texts are
    split at those boundaries, and only words missing from the worker's cache are tokenized. The
    cache is stored in two Arrow arrays and uses about 40 bytes per word.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """The byte length of each token's text, indexed by token id."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        return sizes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = to_byte_buffers(texts)
        boundaries = _find_word_starts(data, text_offsets)
        words = from_byte_buffers(data, boundaries).dictionary_encode()
        ids, word_offsets = to_byte_buffers(
            self._ids_of(words.dictionary).take(words.indices)
        )
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return ids.view(TOKEN_ID_DTYPE), offsets

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, encoding in small slices to limit memory use."""
        chunks = slice_by_bytes(texts, _COUNT_SLICE_BYTES)
        return np.concatenate(
            [np.diff(self.encode(texts[chunk])[1]) for chunk in chunks]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. The words must be distinct."""
        indices = pc.index_in(self._known, words)
        hit_indices = indices.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[hit_indices] = False
        new_words = words.filter(is_new)
        batch_starts = range(0, is_new.sum(), _WORDS_PER_CALL)
        batches = (
            self._tokenize(new_words.slice(start, _WORDS_PER_CALL))
            for start in batch_starts
        )
        ids = pa.concat_arrays([self._known_ids.filter(indices.is_valid()), *batches])
        self._remember(new_words, ids[len(hit_indices) :])
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hit_indices, np.flatnonzero(is_new)])] = np.arange(
            len(words)
        )
        return ids.take(order)

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        if free_slots := WORD_CACHE_SIZE - len(self._known):
            to_cache = np.flatnonzero(
                pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
            )[:free_slots]
            self._known = pa.concat_arrays([self._known, words.take(to_cache)])
            self._known_ids = pa.concat_arrays([self._known_ids, ids.take(to_cache)])

    def _tokenize(self, words: pa.Array) -> pa.Array:
        [encoding] = self._tokenizer.encode_batch_fast(
            [words.to_numpy(zero_copy_only=False).tolist()],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        # Tokens cover the words byte for byte, so byte offsets locate each word's ids.
        offsets = np.searchsorted(
            sizes_to_offsets(self.token_bytes[ids]), to_byte_buffers(words)[1]
        )
        return from_byte_buffers(ids, offsets * ids.itemsize, pa.large_binary())


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Broadcast:
    """Broadcast an ``Encoder`` for a ``tokenizers`` file, by default from ``$TOKENIZER_DIR``."""
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = path.read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if (
        not is_byte_level
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer is not None
    ):
        raise ValueError(
            f"{path.name} is not a byte-level BPE that leaves the text as it is"
        )
    ship_library(spark)
    return spark.sparkContext.broadcast(Encoder(tokenizer_json))


def token_count(
    spark: SparkSession, text: Column | str, tokenizer_file: str | None = None
) -> Column:
    """Return the number of tokens in the full text, or 0 if it is null or empty."""
    encoder = broadcast_encoder(spark, tokenizer_file)
    return apply_text_udf(
        spark, lambda texts: pa.array(encoder.value.count(texts)), "long", text
    )


def _find_word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text starts and of spaces or line feeds after known non-whitespace."""
    separators = np.flatnonzero((data[1:] == 0x20) | (data[1:] == 0x0A)) + 1
    prev_byte = data[separators - 1]
    lead_byte = data[separators - 2]
    # Unicode has no whitespace among the two-byte characters from U+00C0 onward.
    follows_non_space = (prev_byte > 0x20) & (prev_byte < 0x7F) | (
        prev_byte >= 0x80
    ) & (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[separators[follows_non_space]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
