import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logflow.llm import jobs
from logflow.llm.batches import split_words
from logflow.llm.licenses import distinct_labels, scan_licenses
from logflow.llm.templates import SEPARATORS, Automaton, Template
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    documents,
    count_shuffles,
    add_conflicting_columns,
)
from tests.support import rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIT = """Copyright (c) 2020 Somebody. Permission is hereby granted, free of charge, to any person
obtaining a copy of this software and associated documentation files (the "Software"), to deal in
the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
 * The above copyright notice and this permission notice shall be included in all copies or
 * substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

# Generates (template markup, equivalent regex) pairs. The regex expects a space after each word.
TEMPLATE_REGIONS = st.recursive(
    st.sampled_from(
        [
            (" a ", "a "),
            (" b ", "b "),
            ('<<var;name="x";words="0-2">>', r"(?:\w ){0,2}"),
            ('<<var;name="x";words="2-3">>', r"(?:\w ){2,3}"),
            ('<<var;name="x";match="a c|b">>', "(?:a c |b )"),
            ('<<var;name="x";original="b";match=".+">>', r"(?:\w )+"),
            ('<<var;name="x";match=".*">>', r"(?:\w )*"),
            ('<<var;name="x";match=".{0,5}">>', r"(?:\w ){0,3}"),
        ]
    ),
    lambda inner: st.one_of(
        inner.map(
            lambda r: (f"<<beginOptional>>{r[0]}<<endOptional>>", f"(?:{r[1]})?")
        ),
        st.tuples(inner, inner).map(
            lambda pair: (pair[0][0] + pair[1][0], pair[0][1] + pair[1][1])
        ),
    ),
    max_leaves=6,
)


@settings(deadline=None, max_examples=300)
@given(
    TEMPLATE_REGIONS,
    st.lists(st.lists(st.sampled_from("abcz"), max_size=9), min_size=1, max_size=3),
)
def test_automaton_matches_equivalent_regex(region, texts):
    markup = f"a {region[0]} c"
    pattern = re.compile(f"a {region[1]}c ")
    words, starts = split_words(
        pa.array([", ".join(text) for text in texts]), SEPARATORS
    )
    matches = Automaton([Template("t", "t", markup)]).find(words, starts)
    expected = [
        start + position
        for text, start in zip(texts, starts)
        for position in range(len(text))
        if pattern.match(" ".join(text[position:]) + " ")
    ]
    assert matches[:, 0].tolist() == expected
    for first, _, last, _ in matches:
        assert pattern.fullmatch(" ".join(words[first : last + 1].to_pylist()) + " ")


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        '<<var;words="1-2">> a',
        'a <<var;name="x">>',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="template broken"):
        Automaton([Template("broken", "x", markup)])


def test_required_text_must_match_exactly(spark):
    cases = {
        MIT: ["mit"],
        MIT.replace("free of charge", "for a fee"): [],
        "It is under the GNU General Public License, version 3.": ["gpl-3"],
        "GNU Lesser General Public Licence v3; ALL RIGHTS\nRESERVED": [
            "all-rights-reserved",
            "lgpl-3",
        ],
        "Licensed under CC BY 4.0": ["cc-by"],
        "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3"],
        "they submit license plates under the mit licenses": [],
    }
    scanned = scan_licenses(documents(spark, list(cases)))
    assert count_shuffles(scanned) == 0
    assert (
        dict(scanned.select("text", distinct_labels(F.col("matches"))).collect())
        == cases
    )


def test_license_match_requires_full_disclaimer(spark):
    texts = {"mit": MIT, "bsd-2": BSD.format(""), "bsd-3": BSD.format(BSD_THIRD_CLAUSE)}
    cases = {}
    for label, text in texts.items():
        cases[text] = cases[text.replace('"AS IS"', "“AS IS”")] = [label]
        # Deliberately truncated and altered disclaimers must not match.
        cases[text.partition("IN NO EVENT")[0]] = cases[
            text.replace("NO EVENT", "ANY EVENT")
        ] = []
    scanned = scan_licenses(documents(spark, list(cases)))
    assert (
        dict(scanned.select("text", distinct_labels(F.col("matches"))).collect())
        == cases
    )


def test_optional_text_increases_completeness(spark):
    template = Template("t", "x", "a b <<beginOptional>> c d <<endOptional>>")
    scanned = scan_licenses(documents(spark, ["a b c, a b c d"]), [template])
    assert scanned.first().matches == [("t", "x", 0, 1, 0.5), ("t", "x", 3, 6, 1.0)]


def test_job_counts_all_key_phrase_occurrences(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by",
        "nc. CC-BY-NC cc_by_nc",
        "long " * 50_000 + "Apache License, Version 2.0",
    ]
    texts += ["under the MIT license; écc by nc"] * 2
    docs = documents(spark, texts, ids=[*range(len(texts) - 1), None], partitions=1)
    add_conflicting_columns(docs, "matches", "n_words", "score").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = jobs.license_labels(spark, str(tmp_path)).collect()
    assert [row.n_words for row in actual] == [
        len(split_ascii_words(text, WORD_PATTERN)) for text in texts
    ]
    assert [tuple(row[2:]) for row in actual] == [(0, None, None, "", "", 0.0)] * 9 + [
        (2, 1, 4, "cc-by-nc", "cc-by-nc", 1.0),
        (1, 50_000, 50_000, "apache-2", "apache-2", 1.0),
        *[(1, 0, 0, "mit", "mit", 1.0)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(scan_licenses(documents(spark, []))) == []


@pytest.mark.parametrize("pattern", ["licen[sc]e", "(the)?", r"\d+"])
def test_rejects_unsupported_regex(pattern):
    with pytest.raises(ValueError, match="not supported"):
        Automaton([Template("t", "t", f'a <<var;name="x";match="{pattern}">>')])
