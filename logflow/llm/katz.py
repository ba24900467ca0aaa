"""An n-gram language model with Katz backoff, trained and evaluated on partitioned tables.

Based on Katz, "Estimation of Probabilities from Sparse Data for the Language Model Component of a
Speech Recognizer" (1987). Low counts use Good-Turing discounting, and each context's backoff
weight redistributes exactly the discounted mass to the words not seen in that context. No n-grams
are pruned.

The corpus is stored in blocks of about two million tokens. Each block pre-aggregates its counts and
looks up each distinct n-gram once, so frequent words do not create hot keys. No table is broadcast
or collected.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm import shards
from logflow.llm.batches import (
    extend_hashes,
    hash_words,
    ranges,
    ship_library,
    slice_by_bytes,
    split_words,
    sizes_to_offsets,
    sanitize_text,
)
from logflow.plans.workspace import Scratch, materialize
from logflow.sources.files import Location

# Counts above this are reliable. They are discounted only by RESERVED_MASS, which ensures that no
# word has zero probability.
MAX_DISCOUNTED_COUNT = 5
RESERVED_MASS = 0.05
# Subtracted from a count when its Good-Turing discount ratio is not between 0 and 1.
FALLBACK_DISCOUNT = 0.5

_SUMMARY_FILE = "summary.json"
_BLOCK_BYTES = 10 << 20
_TOKENS_PER_SHARD = 2_000_000
# Marks the end of a text, and also serves as the context for its first word.
_BOUNDARY_TOKEN = np.uint64(0)


@dataclass(frozen=True)
class Corpus:
    """Tokenized documents stored in ``blocks``, as returned by ``tokenize_corpus``."""

    blocks: DataFrame

    @cached_property
    def load(self) -> int:
        """Return the number of shards needed to hold the corpus's tokens."""
        return -(
            -(self.blocks.agg(F.sum("tokens")).first()[0] or 0) // _TOKENS_PER_SHARD
        )


@dataclass(frozen=True)
class Discounts:
    """Global model statistics: training ``tokens``, vocabulary size (``words``) and discounts.

    ``taken[n - 1][c]`` is the discount subtracted from an n-gram with count ``c``; the last entry
    applies to all higher counts. The discounted unigram mass is distributed uniformly over
    ``words + 1`` unseen words.
    """

    tokens: int
    words: int
    taken: tuple[np.ndarray, ...]
    unseen_probability: float

    def freed(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount for each count at the given n-gram order."""
        return self.taken[order - 1][np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model stored as sharded ``counts`` and ``backoffs`` tables.

    A newly trained model also keeps the count lookups for its ``corpus`` to reuse when scoring it.
    """

    order: int
    shard_count: int
    discounts: Discounts
    counts: DataFrame
    backoffs: DataFrame
    corpus: Corpus | None = None
    corpus_counts: DataFrame | None = None

    def save(self, path: str) -> None:
        """Write the model to a new directory. The summary is written last as a commit marker."""
        for name, table in (("counts", self.counts), ("backoffs", self.backoffs)):
            table.write.partitionBy("part").parquet(f"{path}/{name}")
        summary = {
            "order": self.order,
            "shards": self.shard_count,
            **asdict(self.discounts),
        }
        content = json.dumps(summary, default=np.ndarray.tolist).encode()
        Location(self.counts.sparkSession, f"{path}/{_SUMMARY_FILE}").write(content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model written by ``save``."""
        summary = json.loads(Location(spark, f"{path}/{_SUMMARY_FILE}").read())
        order = summary.pop("order")
        shard_count = summary.pop("shards")
        discounts = Discounts(
            **summary | {"taken": tuple(map(np.array, summary["taken"]))}
        )
        counts, backoffs = (
            spark.read.schema(shards.SLICE_DDL).parquet(f"{path}/{name}")
            for name in ("counts", "backoffs")
        )
        return cls(order, shard_count, discounts, counts, backoffs)


def tokenize_corpus(
    docs: DataFrame,
    training: Column | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Corpus:
    """Split each text on ASCII whitespace, lowercase A-Z and append an end token.

    ``training`` selects the training rows (all by default); null is treated as false. A null or
    empty text yields only the end token. Duplicate rows and rows with a null id are counted like
    any other, and other columns are ignored. Each text is processed by a single task regardless of
    length. Empty input produces an empty corpus.
    """
    ship_library(docs.sparkSession)
    is_training = (
        F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    )
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        is_training.alias("training"),
        sanitize_text(text_col).alias("text"),
    )
    blocks = texts.mapInArrow(
        _tokenize,
        f"doc_ids array<{texts.dtypes[0][1]}>, training array<boolean>, tokens long,"
        " lengths binary, words binary, codes binary",
    )
    return Corpus(
        materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    )


def train_katz(
    corpus: Corpus, order: int = 2, fan_out: int = shards.FAN_OUT
) -> KatzModel:
    """Count all n-grams up to ``order`` in the training rows and compute the backoff weights.

    With no training rows, the model is empty and assigns probability 1 to every text. Each block
    sends its n-grams to at most ``fan_out`` tasks, which affects only the execution plan.
    """
    if order < 1:
        raise ValueError("order must be positive")
    blocks = corpus.blocks
    spark = corpus.blocks.sparkSession
    shard_count = max(spark.sparkContext.defaultParallelism, corpus.load)
    hop = shards.Hop.first(shard_count, corpus.load, fan_out)
    with Scratch(spark):
        block_counts = blocks.mapInArrow(
            partial(_count_ngrams, order, hop), shards.SLICE_DDL
        )
        counts = materialize(shards.sum_by_key(block_counts, hop, np.int64))
        discounts = _estimate_discounts(counts, order)
        corpus_counts = materialize(
            _lookup_ngrams(blocks, counts, order, hop, np.int64(0))
        )
        masses = shards.map_with_lookup_results(
            blocks,
            corpus_counts,
            partial(_context_masses, discounts, hop),
            shards.SLICE_DDL,
        )
        backoffs = materialize(
            shards.sum_by_key(masses, hop, np.float64, _backoff_weights)
        )
    return KatzModel(
        order, shard_count, discounts, counts, backoffs, corpus, corpus_counts
    )


def score_corpus(
    model: KatzModel,
    corpus: Corpus,
    additive: float = 0.1,
    fan_out: int = shards.FAN_OUT,
) -> DataFrame:
    """Compute the probability of every document, both training and held-out.

    The result has ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``log10_probability`` and ``perplexity``. As a baseline, ``unigram_log10_probability`` comes
    from a unigram model smoothed by ``additive``, with all unseen words sharing a single count.
    """
    blocks = corpus.blocks
    hop = shards.Hop.first(model.shard_count, corpus.load, fan_out)
    with Scratch(blocks.sparkSession):
        counts = model.corpus_counts
        if corpus is not model.corpus:
            counts = _lookup_ngrams(blocks, model.counts, model.order, hop, np.int64(0))
        weights = _lookup_ngrams(
            blocks, model.backoffs, model.order - 1, hop, np.float64(1)
        )
        # Negate the n-gram order in ``part`` to distinguish backoff weights from counts.
        lookup_results = counts.union(weights.withColumn("part", -F.col("part")))
        scores = shards.map_with_lookup_results(
            blocks,
            lookup_results,
            partial(_score, model.discounts, additive),
            f"doc_id {blocks.schema['doc_ids'].dataType.elementType.simpleString()},"
            " training boolean, n_tokens long, n_known long, log10_probability double,"
            " unigram_log10_probability double",
        )
        perplexity = F.pow(10.0, -F.col("log10_probability") / F.col("n_tokens"))
        return materialize(scores.withColumn("perplexity", perplexity))


def good_turing_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Return the discount for each count, given ``count_of_counts[c]`` n-grams with count ``c``."""
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (
            (MAX_DISCOUNTED_COUNT + 1)
            * count_of_counts[MAX_DISCOUNTED_COUNT + 1]
            / count_of_counts[1]
        )
        turing_ratios = (
            (counts + 1)
            * count_of_counts[counts + 1]
            / (counts * count_of_counts[counts])
        )
        ratios = (turing_ratios - correction) / (1 - correction)
    is_valid = (ratios > 0) & (ratios < 1) & (correction < 1)
    return np.array(
        [
            0,
            *np.where(is_valid, counts * (1 - ratios), FALLBACK_DISCOUNT),
            RESERVED_MASS,
        ]
    )


class _TokenBlock:
    """A block's concatenated tokens, with a boundary token before and after each text."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.number = row["block"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.training = row["training"][0].values
        self._words = shards.unpack(row["words"][0], np.uint64)
        self._codes = shards.unpack(row["codes"][0], np.int32)
        sizes = shards.unpack(row["lengths"][0], np.int64) + 2
        self.starts = sizes_to_offsets(sizes)[:-1]
        self.depth = ranges(np.zeros_like(sizes), sizes).astype(np.int32)
        self.learns = np.repeat(self.training.to_numpy(zero_copy_only=False), sizes)
        self.learns[self.starts] = False

    def ngrams(self, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(n, sorted distinct n-grams, index)`` for each n from 1 to ``order``.

        The index identifies the n-gram ending at each token. Tokens with too little preceding
        context get an index one past the last n-gram.
        """
        if order >= 1:
            distinct, index = np.unique(self._words, return_inverse=True)
            yield 1, distinct, index.astype(np.int32)[self._codes]
        keys = self._words[self._codes]
        for n in range(2, order + 1):
            keys = extend_hashes(np.roll(keys, 1), self._words[self._codes])
            is_complete = self.depth >= n - 1
            distinct, inverse = np.unique(keys[is_complete], return_inverse=True)
            index = np.full(len(keys), len(distinct), np.int32)
            index[is_complete] = inverse
            yield n, distinct, index


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _BLOCK_BYTES):
            rows = batch[row_slice]
            words, starts = split_words(rows["text"])
            hashes, codes = hash_words(words)
            codes = np.insert(codes, np.repeat(starts, 2)[1:-1], len(hashes))
            # Assign the smallest codes to the most frequent words for better compression.
            by_frequency = np.argsort(-np.bincount(codes))
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
                    "training": pa.ListArray.from_arrays(
                        [0, len(rows)], rows["training"]
                    ),
                    "tokens": [len(codes) - len(rows)],
                    "lengths": [shards.pack(np.diff(starts))],
                    "words": [
                        shards.pack(np.append(hashes, _BOUNDARY_TOKEN)[by_frequency])
                    ],
                    "codes": [
                        shards.pack(np.argsort(by_frequency).astype(np.int32)[codes])
                    ],
                }
            )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_TokenBlock]:
    return (
        _TokenBlock(batch.slice(row, 1))
        for batch in batches
        for row in range(len(batch))
    )


def _count_ngrams(
    order: int, hop: shards.Hop, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for block in _iter_blocks(batches):
        for n, distinct, index in block.ngrams(order):
            counts = np.bincount(index[block.learns], minlength=len(distinct) + 1)[:-1]
            yield shards.deal(
                block.number, n, hop, distinct[counts > 0], counts[counts > 0]
            )


def _lookup_ngrams(
    blocks: DataFrame,
    table: DataFrame,
    order: int,
    hop: shards.Hop,
    default: np.generic,
) -> DataFrame:
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            for n, distinct, _ in block.ngrams(order):
                yield shards.deal(block.number, n, hop, distinct)

    return shards.lookup_values(
        blocks.mapInArrow(build_requests, shards.SLICE_DDL), hop, table, default
    )


def _estimate_discounts(counts: DataFrame, order: int) -> Discounts:
    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, packed in zip(batch["part"].to_pylist(), batch["values"]):
                values = shards.unpack(packed, np.int64)
                capped = np.minimum(values, MAX_DISCOUNTED_COUNT + 2)
                types = np.bincount(capped)
                tokens = np.bincount(capped, values).astype(np.int64)
                columns = [np.full(len(types), n), np.arange(len(types)), types, tokens]
                yield pa.record_batch(columns, ["n", "c", "types", "tokens"])

    histograms = counts.select("part", "values").mapInArrow(
        build_histograms, "n long, c long, types long, tokens long"
    )
    count_of_counts, tokens = np.zeros((order, MAX_DISCOUNTED_COUNT + 3)), 0
    for n, count, types, total in (
        histograms.groupBy("n", "c").sum("types", "tokens").collect()
    ):
        count_of_counts[n - 1, count] = types
        tokens += total * (n == 1)
    discounts_by_order = tuple(
        good_turing_discounts(histogram) for histogram in count_of_counts
    )
    vocab_size = int(count_of_counts[0].sum())
    unseen_mass = (
        count_of_counts[0] @ np.append(discounts_by_order[0], RESERVED_MASS) / tokens
        if tokens
        else 1.0
    )
    return Discounts(
        tokens, vocab_size, discounts_by_order, unseen_mass / (vocab_size + 1)
    )


def _katz_probability(
    n: int, discounts: Discounts, counts: dict, weights: dict
) -> np.ndarray:
    """Recursively compute each token's Katz probability given the preceding n - 1 tokens."""
    if n == 1:
        context_counts = discounts.tokens
        backoff_prob = discounts.unseen_probability
    else:
        context_counts = np.roll(counts[n - 1], 1)
        backoff_prob = np.roll(weights[n - 1], 1) * _katz_probability(
            n - 1, discounts, counts, weights
        )
    discounted = counts[n] - discounts.freed(n, counts[n])
    return np.where(
        counts[n] > 0, discounted / np.maximum(context_counts, 1), backoff_prob
    )


def _context_masses(
    discounts: Discounts, hop: shards.Hop, row: pa.Table, answers: pa.Table
) -> pa.Table:
    """Compute a block's partial sums of the discounted mass and lower-order mass per context.

    The lower-order mass is the probability of the context's observed successors at order n - 1.
    Both are sums over distinct n-grams, so each of an n-gram's ``c`` occurrences has weight 1/c.
    """
    block = _TokenBlock(row)
    counts = {}
    output_batches = []
    prev_ngrams = None
    for n, distinct, index in block.ngrams(len(discounts.taken)):
        counts[n] = np.append(shards.gather_values(answers, n, np.int64), 0)[index]
        if prev_ngrams:
            contexts, context_index = prev_ngrams
            positions = np.flatnonzero(block.learns & (counts[n] > 0))
            ngram_counts, suffix_counts, context_ids = (
                counts[n][positions],
                counts[n - 1][positions],
                context_index[positions - 1],
            )
            suffix_context_counts = (
                counts[n - 2][positions - 1] if n > 2 else discounts.tokens
            )
            discounted_mass = (
                discounts.freed(n, ngram_counts) / counts[n - 1][positions - 1]
            )
            lower_order_mass = (
                suffix_counts - discounts.freed(n - 1, suffix_counts)
            ) / suffix_context_counts
            sums = np.column_stack(
                [
                    np.bincount(context_ids, mass / ngram_counts)
                    for mass in (discounted_mass, lower_order_mass)
                ]
            )
            nonzero = np.flatnonzero(sums[:, 0])
            output_batches.append(
                shards.deal(block.number, n - 1, hop, contexts[nonzero], sums[nonzero])
            )
        prev_ngrams = distinct, index
    return pa.Table.from_batches(output_batches, shards.SLICE_SCHEMA)


def _backoff_weights(masses: np.ndarray) -> np.ndarray:
    discounted_mass, lower_order_mass = masses.T
    return discounted_mass / np.maximum(1 - lower_order_mass, np.finfo(float).eps)


def _score(
    discounts: Discounts, additive: float, row: pa.Table, answers: pa.Table
) -> pa.Table:
    block = _TokenBlock(row)
    order = len(discounts.taken)
    counts = {}
    weights = {}
    for n, _, index in block.ngrams(order):
        counts[n] = np.append(shards.gather_values(answers, n, np.int64), 0)[index]
        if n < order:
            weights[n] = np.append(shards.gather_values(answers, -n, np.float64), 1)[
                index
            ]

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values * (block.depth > 0), block.starts)

    probabilities = _katz_probability(order, discounts, counts, weights)
    unigram_probs = (counts[1] + additive) / (
        discounts.tokens + additive * (discounts.words + 1)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "training": block.training,
            "n_tokens": np.diff(block.starts, append=len(block.depth)) - 1,
            "n_known": sum_per_document(np.minimum(counts[1], 1)),
            "log10_probability": sum_per_document(np.log10(probabilities)),
            "unigram_log10_probability": sum_per_document(np.log10(unigram_probs)),
        }
    )
