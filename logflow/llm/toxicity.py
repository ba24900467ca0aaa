"""Toxicity scoring on deobfuscated text.

A single insult makes a long text toxic, so averaging over words would miss it. The score uses a
noisy-OR model instead: each cue (a whole word or a word prefix) independently makes a text toxic
with its own probability. Cues are learned from labelled data, in whatever languages it covers.
"""

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial, reduce
from itertools import chain
from operator import or_

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from logflow.functions.numbers import or_zero, sums
from logflow.llm.batches import (
    apply_text_udf,
    map_batches,
    release_memory,
    slice_by_bytes,
    sanitize_text,
)
from logflow.llm.deobfuscation import (
    NGRAM_ORDER,
    CharacterModel,
    Deobfuscator,
    fold,
    replace_non_letters,
)
from logflow.plans.joins import join_lookup
from logflow.plans.workspace import Scratch

_PREFIX_LENGTHS = (4, 5, 6)
# Minimum fraction of the texts containing a cue that must be toxic.
_MIN_PRECISION = 0.7
# A toxic text's contribution to support is multiplied by this for each selected cue it contains.
_EXPLAINED_THRESHOLD = 0.4
# Penalty subtracted from a cue's support for each clean text that contains it.
_FALSE_POSITIVE_COST = 2.0
# Minimum support for a cue, as an absolute value and as a fraction of the toxic texts.
_MIN_SUPPORT, _MIN_SUPPORT_SHARE = 1.5, 0.002
# Compute overlaps on the driver if the toxic texts' distinct cue sets total at most this many
# elements. Above this limit, each selection runs a Spark job and gives the same result.
DRIVER_SET_MEMBERS = 200_000
# Words are counted as Python objects, which use many times more memory than the raw text.
_COUNT_BATCH_BYTES = 1 << 20

# Maps (cue, selected cues) to a histogram: how many of the toxic texts attributed to the cue
# contain 0, 1, 2, ... selected cues.
OverlapLookup = Callable[[str, frozenset[str]], dict[int, int]]


@dataclass
class ToxicityModel:
    """Noisy-OR model with a deobfuscator, per-cue probabilities and a baseline score (``leak``).

    The probabilities apply as is up to ``usual_length``, the mean length of a clean text. Each
    doubling beyond that adds one more chance of an accidental match, which discounts low-precision
    cues but barely affects high-precision ones.
    """

    restorer: Deobfuscator
    cues: dict[str, float]
    leak: float
    usual_length: float

    @cached_property
    def _matcher(self) -> ahocorasick.Automaton:
        matcher = ahocorasick.Automaton()
        for cue in self.cues:
            matcher.add_word(cue, cue)
        matcher.make_automaton()
        return matcher

    def assess(self, text: str) -> tuple[float, list[str]]:
        """Return the text's toxicity score and the matched cues."""
        padded_text = f" {replace_non_letters(self.restorer.restore(text))} "
        matched_cues = (
            sorted({cue for _, cue in self._matcher.iter(padded_text)})
            if self.cues
            else []
        )
        length_factor = 1 + math.log2(max(len(text) / self.usual_length, 1))
        false_positive_odds = (
            (1 / self.cues[cue] - 1) * length_factor for cue in matched_cues
        )
        clean_prob = (1 - self.leak) * math.prod(
            odds / (1 + odds) for odds in false_positive_odds
        )
        return 1 - clean_prob, [cue.strip() for cue in matched_cues]


def train_toxicity_model(
    labelled_df: DataFrame, *, label_col: str = "toxic", text_col: str = "text"
) -> ToxicityModel:
    """Fit the character model and cues on all distinct, untruncated texts (nonzero label = toxic).

    Rows with a null or empty label or text are dropped, and a text with both labels counts toward
    both classes. With no toxic rows the model has no cues, and with no rows every score is 0.
    """
    texts = labelled_df.select(
        F.col(label_col).cast("boolean").alias("label"),
        sanitize_text(text_col).alias("text"),
    )
    is_clean = ~F.col("label")
    with Scratch(labelled_df.sparkSession) as scratch:
        texts = scratch.table(
            texts.filter("label IS NOT NULL AND text != ''").distinct()
        )
        num_toxic, num_clean, avg_clean_length = texts.agg(
            F.count_if("label"),
            F.count_if(is_clean),
            F.avg(F.when(is_clean, F.length("text"))),
        ).first()
        char_model = _train_character_model(texts)
        words = _extract_restored_words(texts, Deobfuscator(char_model)).alias("words")
        words = scratch.table(
            texts.select("label", F.sha2("text", 256).alias("text_id"), words)
        )
        min_support = max(_MIN_SUPPORT, _MIN_SUPPORT_SHARE * num_toxic)
        cues, num_covered = _learn_cues(words, min_support, scratch)
    leak = (num_toxic - num_covered) / (num_toxic - num_covered + num_clean + 1)
    return ToxicityModel(
        Deobfuscator(char_model, tuple(cues)), cues, leak, avg_clean_length or math.inf
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    output_col: str = "toxicity",
) -> DataFrame:
    """Add a struct column ``output_col`` with the ``score`` (0 to 1) and the matched ``cues``.

    A null or empty text has no cues and scores the model's ``leak``. Each text is decoded in full
    and independently, with no truncation or deduplication. Empty input gives empty output, and an
    existing column with the same name is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result_type = pa.struct({"score": pa.float64(), "cues": pa.list_(pa.string())})

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_model.value.assess, texts.to_pylist()), result_type
        )

    scores = apply_text_udf(
        docs.sparkSession,
        score_batch,
        "struct<score: double, cues: array<string>>",
        text_col,
    )
    return docs.withColumn(output_col, scores)


def restore_text(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    output_col: str = "restored",
) -> DataFrame:
    """Add a column with the lowercased, deobfuscated text that the model scores."""
    broadcast_deobfuscator = docs.sparkSession.sparkContext.broadcast(model.restorer)

    def restore_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_deobfuscator.value.restore, texts.to_pylist()), pa.string()
        )

    return docs.withColumn(
        output_col, apply_text_udf(docs.sparkSession, restore_batch, "string", text_col)
    )


def _train_character_model(texts: DataFrame) -> CharacterModel:
    """Fit the character model by counting words, then the n-grams of each distinct word."""
    word_counts = _count_items(
        texts.select("text"), lambda text: replace_non_letters(fold(text)).split()
    )
    word_counts = word_counts.select(
        F.concat(F.lit(" "), "item", F.lit(" ")).alias("word"), "times"
    )
    # The lookahead matches at each character. Positional substrings would be quadratic in word length.
    full_ngrams = F.regexp_extract_all(
        "word", F.lit(f"(?s)(?=(.{{{NGRAM_ORDER}}}))."), 1
    )
    prefixes = (
        F.when(F.length("word") >= n, F.substring("word", 1, n))
        for n in range(2, NGRAM_ORDER)
    )
    ngrams = word_counts.select(
        F.explode(F.concat(F.array(*prefixes), full_ngrams)).alias("gram"), "times"
    )
    model = CharacterModel(
        ngrams.dropna().groupBy("gram").agg(*sums("times")).toArrow()
    )
    release_memory()
    return model


def _count_items(
    texts: DataFrame, extract_items: Callable[[str], Iterable[str]]
) -> DataFrame:
    """Count how many ``times`` each ``item`` is extracted from a single-column DataFrame of texts."""
    schema = pa.schema({"item": pa.string(), "times": pa.int64()})

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch[0], _COUNT_BATCH_BYTES):
                counts = Counter(
                    chain.from_iterable(
                        map(extract_items, batch[0][row_slice].to_pylist())
                    )
                )
                yield pa.record_batch([list(counts), list(counts.values())], schema)

    return (
        map_batches(texts, count_batches, "item string, times long")
        .groupBy("item")
        .agg(*sums("times"))
    )


def _extract_restored_words(texts: DataFrame, deobfuscator: Deobfuscator) -> Column:
    """Return the distinct words of each deobfuscated text as a space-separated string."""
    broadcast_deobfuscator = texts.sparkSession.sparkContext.broadcast(deobfuscator)

    def extract_words(text: str) -> str:
        return " ".join(
            dict.fromkeys(
                replace_non_letters(broadcast_deobfuscator.value.restore(text)).split()
            )
        )

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(extract_words, batch.to_pylist()), pa.string())

    return apply_text_udf(texts.sparkSession, extract_batch, "string", "text")


def _extract_features(words: str) -> set[str]:
    """Return a text's candidate cues: whole words and prefixes. Spaces mark word boundaries."""
    whole_words = {f" {word} " for word in words.split()}
    return whole_words.union(
        *({word[: n + 1] for word in whole_words} for n in _PREFIX_LENGTHS)
    )


def _marks(words: DataFrame) -> DataFrame:
    """Explode texts into one row per ``text_id`` and candidate ``cue``."""
    result_type = pa.list_(pa.string())

    def extract_batch(batch: pa.Array) -> pa.Array:
        feature_arrays = [
            pa.array([list(_extract_features(text))], result_type)
            for text in batch.to_pylist()
        ]
        return pa.chunked_array(feature_arrays, result_type).combine_chunks()

    features = apply_text_udf(
        words.sparkSession, extract_batch, "array<string>", "words"
    )
    return words.withColumn("cues", features).select(
        "text_id", F.explode("cues").alias("cue")
    )


def _learn_cues(
    words: DataFrame, min_support: float, scratch: Scratch
) -> tuple[dict, int]:
    """Return each cue's precision and the number of toxic texts that the cues cover.

    In addition to the selected cues, the result includes words that share a stem with one and
    never occur in a clean text, regardless of their support.
    """
    features = scratch.table(_select_precise_features(words))
    text_cues = scratch.table(
        join_lookup(_marks(words.filter("label")), features, ["cue"])
    )
    # Minimum support scales with the number of toxic texts, so more data does not add candidates.
    is_candidate = F.col("toxic") - _FALSE_POSITIVE_COST * F.col("clean") >= min_support
    sorted_cues = F.sort_array(F.collect_list("cue")).alias("cues")
    sets = scratch.table(
        text_cues.filter(is_candidate)
        .groupBy("text_id")
        .agg(sorted_cues)
        .groupBy("cues")
        .count()
    )
    chosen = _select_cues(
        features.filter(is_candidate).collect(),
        _build_overlap_lookup(sets),
        min_support,
    )
    cue = F.col("cue")
    stem_len = 1 + min(_PREFIX_LENGTHS)
    prefix_matches = (cue.substr(1, n + 1).isin(chosen) for n in _PREFIX_LENGTHS)
    shares_stem = cue.endswith(" ") & cue.substr(1, stem_len).isin(
        [c[:stem_len] for c in chosen]
    )
    is_cue = cue.isin(chosen) | shares_stem & (F.col("clean") == 0) & ~reduce(
        or_, prefix_matches
    )
    cues = dict(sorted(features.filter(is_cue).select("cue", "precision").collect()))
    return cues, text_cues.filter(is_cue).select("text_id").distinct().count()


def _select_precise_features(words: DataFrame) -> DataFrame:
    """Return each ``cue`` meeting the minimum ``precision``, with ``toxic`` and ``clean`` counts.

    Precision is smoothed by adding 0.5 to the clean count, to avoid overconfidence in rare words.
    """
    toxic_counts, clean_counts = (
        _count_items(
            words.filter(F.col("label") == label).select("words"), _extract_features
        ).toDF("cue", name)
        for label, name in ((True, "toxic"), (False, "clean"))
    )
    precision = F.col("toxic") / (F.col("toxic") + F.col("clean") + 0.5)
    cue_stats = (
        toxic_counts.join(clean_counts, "cue", "left")
        .fillna(0)
        .withColumn("precision", precision)
    )
    return cue_stats.filter(F.col("precision") >= _MIN_PRECISION)


def _build_overlap_lookup(sets: DataFrame) -> OverlapLookup:
    """Build an ``OverlapLookup`` from the ``count`` of toxic texts for each set of ``cues``.

    A text is not attributed to a prefix if it contains a longer selected cue with that prefix.
    """
    if sets.agg(or_zero(F.sum(F.size("cues")))).first()[0] > DRIVER_SET_MEMBERS:
        get_all_overlaps = lru_cache(1)(partial(_compute_all_cue_overlaps, sets))
        return lambda cue, chosen: get_all_overlaps(chosen)[cue]
    sets_by_cue = defaultdict(list)
    for cues, count in sets.collect():
        entry = frozenset(cues), count
        for cue in cues:
            sets_by_cue[cue].append(entry)

    def get_overlaps(cue: str, chosen: frozenset[str]) -> dict[int, int]:
        histogram = Counter()
        for cues, count in sets_by_cue[cue]:
            overlap = cues & chosen
            if not any(other.startswith(cue) for other in overlap):
                histogram[len(overlap)] += count
        return histogram

    return get_overlaps


def _compute_all_cue_overlaps(
    sets: DataFrame, chosen: frozenset[str]
) -> dict[str, dict[int, int]]:
    overlap = F.filter("cues", lambda cue: cue.isin(sorted(chosen)))
    exploded = sets.withColumn("met", overlap).select(
        "count", "met", F.explode("cues").alias("cue")
    )
    attributed = exploded.filter(
        ~F.exists("met", lambda other: other.startswith(F.col("cue")))
    )
    histograms = defaultdict(dict)
    for cue, overlap_size, num_texts in (
        attributed.groupBy("cue", F.size("met")).agg(*sums("count")).collect()
    ):
        histograms[cue][overlap_size] = num_texts
    return histograms


def _select_cues(
    candidates: list[Row], get_overlaps: OverlapLookup, min_support: float
) -> list[str]:
    """Select cues greedily by their marginal gain in coverage of toxic texts.

    This excludes words that merely co-occur with real cues in toxic texts.
    """
    chosen = frozenset()
    heap = sorted((-math.inf, -len(row.cue), row.cue, row.clean) for row in candidates)
    while heap:
        neg_cached_gain, neg_length, cue, num_clean = heapq.heappop(heap)
        support = math.fsum(
            n * _EXPLAINED_THRESHOLD**overlap
            for overlap, n in get_overlaps(cue, chosen).items()
        )
        gain = support - _FALSE_POSITIVE_COST * num_clean
        if gain < min_support or cue.startswith(tuple(chosen)):
            continue
        if -gain > neg_cached_gain:
            heapq.heappush(heap, (-gain, neg_length, cue, num_clean))
        else:
            chosen |= {cue}
    return sorted(chosen)
