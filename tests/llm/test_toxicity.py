"""Tests for toxicity scoring and deobfuscation. The insults and their obfuscations are synthetic."""

import itertools
import math
import pickle
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logflow.llm import jobs, toxicity
from logflow.llm.deobfuscation import (
    LEETSPEAK,
    CharacterModel,
    Deobfuscator,
    _word_candidates,
    word_ngrams,
)
from logflow.llm.toxicity import (
    ToxicityModel,
    restore_text,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    count_shuffles,
    add_conflicting_columns,
)

INSULTS = ["idiot", "loser", "fool"]
WORDS = "you are an idiot a loser and a silly fool i will tell all of it in time ass".split()
MODEL = CharacterModel(
    Counter(ngram for word in WORDS * 20 for ngram in word_ngrams(word))
)
RESTORER = Deobfuscator(MODEL, watched=("idiot ",))
WORD_PATTERN = re.compile(rf"([a-z{re.escape(''.join(LEETSPEAK))}]+)")


def build_full_lattice(text):
    """Yield candidates for every word and separator in lowercase text, per the documented rules."""
    parts = WORD_PATTERN.split(text)
    separators = parts[::2]
    words = parts[1::2]
    separator_costs = {}
    for start, end in itertools.combinations(range(len(words) + 1), 2):
        if "".join(words[start:end]) == "idiot":
            separator_costs |= dict.fromkeys(range(start + 1, end), (0, 5))
    for start, window in enumerate(zip(words, words[1:], words[2:])):
        if all(re.fullmatch(".(!|!.*!)?", w) for w in window) and re.search(
            "[a-z]", "".join(window)
        ):
            separator_costs |= dict.fromkeys((start + 1, start + 2), (3, 0.2))
    for i, (separator, word) in enumerate(zip(separators, [*words, ""])):
        yield list(zip((separator, ""), separator_costs.get(i, (0,))))
        letters = re.sub("[^a-z]", " ", f" {word} ")
        double_letter_ngrams = (
            match[1] for match in re.finditer(r"(?=(.([a-z])\2.))", letters)
        )
        maybe_obfuscated = (
            {i, i + 1} & set(separator_costs)
            or (letters.strip() and not word.isalpha())
            or any(
                ngram not in f" {' '.join(WORDS)} " for ngram in double_letter_ngrams
            )
            or (re.fullmatch(r"\D{3,}", word) and re.search("[$@]", word))
        )
        yield from _word_candidates(word) if maybe_obfuscated else [[(word, 0)]]


def compute_model_cost(text):
    ngrams = (
        ngram for word in re.findall("[a-z]+", text) for ngram in word_ngrams(word)
    )
    return sum(MODEL.cost(ngram[:-1], ngram[-1]) for ngram in ngrams)


def find_min_cost_texts(lattice):
    """Return all minimum-cost decodings. Paths are pruned only at word boundaries."""
    paths = {"": 0.0}
    for candidates in [*lattice, [(" ", 0)]]:
        extended = [
            (cost + step_cost, text + output)
            for text, cost in paths.items()
            for output, step_cost in candidates
        ]
        paths = {text: cost for cost, text in sorted(extended, reverse=True)}
        boundary_costs = {
            text: cost + compute_model_cost(text)
            for text, cost in paths.items()
            if not text[-1:].isalpha()
        }
        threshold = min(boundary_costs.values(), default=0) + 1e-9
        paths = {
            text: cost
            for text, cost in paths.items()
            if boundary_costs.get(text, 0) <= threshold
        }
    return {text[:-1] for text in paths}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    records = [(0, generate_text(rng, 30)) for _ in range(200)]
    records += [
        (1, f"{generate_text(rng, 20)} {insult}. {generate_text(rng, 9)}")
        for insult in INSULTS * 15
    ]
    records += [(None, "kalo"), (1, None), (1, ""), records[0], (1, records[1][1])]
    labelled_df = spark.createDataFrame(records, "toxic int, text string")
    return train_toxicity_model(
        add_conflicting_columns(labelled_df, "label", "features", "draw")
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("You 1d10t!", "you idiot!"),
        ("the l o s e r here", "the loser here"),
        ("an i.d.i.o.t.", "an idiot."),
        ("looooser", "loser"),
        ("fooooool", "fool"),
        ("iddiot and fool", "idiot and fool"),
        ("si11y f00l", "silly fool"),
        ("l 0 $ 3 r", "loser"),
        ("l*ser", "loser"),
        ("ｉｄ​iоt", "idiot"),
        ("I will tell 100 of it, in 2024!", "i will tell 100 of it, in 2024!"),
        ("", ""),
        ("i. d. i. o. t", "idiot"),
        ("i,d,i,o,t!!", "idiot!!"),
        ("i  d\ti\no - t", "idiot"),
        ("i*d*i*o*t", "idiot"),
        ("an id iot, an idi-ot", "an idiot, an idiot"),
        ("@$$", "ass"),
        ("1, 2, 3 in 1.2.3 $100", "1, 2, 3 in 1.2.3 $100"),
        pytest.param(
            "-" * 194 + "i.d.i.o.t", "-" * 194 + "idiot", id="far into a span"
        ),
        pytest.param("idi" + "o" * 5_000 + "t", "idiot", id="a very long repetition"),
    ],
)
def test_restores_obfuscated_text(written, meant):
    assert RESTORER.restore(written) == meant


@pytest.mark.parametrize("span", ["1d1ot", "f*o*0*l", "siii11y", "a$$!", "t3lll"])
def test_viterbi_finds_min_cost_path(span):
    def path_to_text(path):
        return "".join(output for output, _ in path)

    paths = itertools.product(*_word_candidates(span))
    best_path = min(
        paths,
        key=lambda path: sum(cost for _, cost in path)
        + compute_model_cost(path_to_text(path)),
    )
    assert RESTORER.decode(_word_candidates(span)) == path_to_text(best_path)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from([*"idota10$@!  ,\n", "id", "iot", "oo", "ll", ". "]), max_size=9
    )
)
def test_restore_matches_full_lattice_decoding(fragments):
    text = "".join(fragments)
    assert RESTORER.restore(text) in find_min_cost_texts(build_full_lattice(text))


def test_character_model_is_normalised():
    alphabet = set("".join(WORDS)) | {" "}
    for context in (" ", " id", "zzz"):
        assert (
            0.95
            < sum(np.exp(-RESTORER.model.cost(context, letter)) for letter in alphabet)
            <= 1
        )


def test_learns_only_insults_as_cues(model):
    assert sorted(cue.strip() for cue in model.cues) == sorted(INSULTS)


def test_training_uses_all_labelled_rows(spark):
    records = [(1, f"idiot {n}") for n in range(9_000)] + [
        (1, f"kalo {n}") for n in range(500)
    ]
    clean_texts = [f"kalo {n}" for n in range(10_000)] + [
        f"idiot {n}!" for n in range(37)
    ]
    records += [(0, text) for text in clean_texts]
    model = train_toxicity_model(
        spark.createDataFrame(records, "toxic int, text string")
    )
    assert model.cues == {" idiot ": 9_000 / 9_037.5}
    assert model.leak == 500 / (500 + len(clean_texts) + 1)
    assert model.usual_length == sum(map(len, clean_texts)) / len(clean_texts)


def test_trained_character_model_matches_reference_ngram_counts(spark):
    words = [
        "a",
        "an",
        "all",
        "tell",
        "silly",
        "idiotic",
        "größe",
        "語",
        "𐐨𐐩😀abc😀de",
        "all",
    ]
    labelled_df = spark.createDataFrame(
        [(0, " ".join(words))], "toxic int, text string"
    )
    char_model = train_toxicity_model(labelled_df).restorer.model
    ngrams = [ngram for word in words for ngram in word_ngrams(word)]
    counts = Counter(ngram[start:] for ngram in ngrams for start in range(len(ngram)))
    for ngram in [*counts, "zzz", " alz", "xsill"]:
        probability = 1 / 27
        for start in reversed(range(len(ngram))):
            if successor_counts := [
                n for other, n in counts.items() if other[:-1] == ngram[start:-1]
            ]:
                smoothed_count = (
                    counts[ngram[start:]] + len(successor_counts) * probability
                )
                probability = smoothed_count / (
                    sum(successor_counts) + len(successor_counts)
                )
        assert char_model.cost(ngram[:-1], ngram[-1]) == -math.log(probability)
    assert len(pickle.dumps(char_model)) < 20 * len(counts) + 1_000


def test_driver_and_distributed_training_produce_same_cues(spark, monkeypatch):
    insults = ["idiot"] * 9 + ["idiot loser"] * 3 + ["idiot fool"] * 4 + ["idiocy"] * 2
    insults += ["moronic", "morons", "moronish"]
    records = [(1, f"kalo {text} {n}") for n, text in enumerate(insults)]
    records += [(0, f"kalo idiom {n}") for n in range(30)]
    labelled_df = spark.createDataFrame(records, "toxic int, text string")
    driver_model = train_toxicity_model(labelled_df)
    monkeypatch.setattr(toxicity, "DRIVER_SET_MEMBERS", 0)
    distributed_model = train_toxicity_model(labelled_df)
    assert list(driver_model.cues) == [" fool ", " idiocy ", " idiot ", " moron"]
    assert (distributed_model.cues, distributed_model.leak) == (
        driver_model.cues,
        driver_model.leak,
    )


def test_single_obfuscated_insult_flags_long_text_as_toxic(spark, model):
    filler = generate_text(random.Random(2), 20_000)
    texts = [
        f"{filler} {insult}"
        for insult in ("IDIOT", "1d10t", "l o s e r", "foooool", "")
    ]
    scored_df = score_toxicity(documents(spark, texts), model)
    assert count_shuffles(scored_df) == 0
    actual = [
        (row.toxicity.score >= 0.5, row.toxicity.cues) for row in scored_df.collect()
    ]
    assert actual == [
        (True, ["idiot"]),
        (True, ["idiot"]),
        (True, ["loser"]),
        (True, ["fool"]),
        (False, []),
    ]
    assert (
        restore_text(documents(spark, ["Kalo l0ser"]), model).first().restored
        == "kalo loser"
    )


def test_edge_case_texts_score_baseline_leak_probability(spark, model):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a" * 20_000, "x y " * 5_000]
    docs_df = add_conflicting_columns(
        documents(spark, texts, ids=[None] * len(texts)), "toxicity"
    )
    scores = [row.toxicity.score for row in score_toxicity(docs_df, model).collect()]
    assert scores == pytest.approx([model.leak] * len(texts)) and model.leak < 0.05
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_model_trained_on_empty_input_scores_zero(spark):
    model = train_toxicity_model(spark.createDataFrame([], "toxic int, text string"))
    assert score_toxicity(documents(spark, ["1d10t"]), model).first().toxicity == (
        0,
        [],
    )


def test_held_out_accuracy(spark, larger_sample_dir):
    held_out_df = jobs.toxicity_scores(spark, larger_sample_dir).filter("held_out")
    joined_df = held_out_df.join(
        jobs.read_corpus_table(spark, larger_sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(joined_df.select("toxic", "predicted").collect())
    assert (
        confusion_matrix[0, 1] == 0
        and confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
    )


def test_long_text_dilutes_low_confidence_cue_but_not_high_confidence_cue():
    model = ToxicityModel(
        RESTORER, {" fool ": 0.8, " idiot ": 0.99}, leak=0, usual_length=100
    )
    texts = [
        f"{'all ' * num_words}{cue}"
        for cue in ("fool", "idiot")
        for num_words in (1, 10_000)
    ]
    assert [model.assess(text)[0] >= 0.5 for text in texts] == [True, False, True, True]
