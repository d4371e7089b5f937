"""Tests that license templates match a text if and only if it contains their required wording."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import ascii_lower, make_documents
from wattmill.llm.jobs import license_templates
from wattmill.llm.licenses import scan_licenses
from wattmill.llm.markup import MAX_REPLACED_WORDS, Automaton

BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# The copyright holder is fictional.
ISC = """// Copyright (c) 2031 Example Widgets Ltd.
// Permission to use, copy, modify, and/or distribute this software for any purpose with or without
// fee is hereby granted, provided that the above copyright notice and this permission notice appear
// in all copies.
// THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
// SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
// AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
// WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
// NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
// OF THIS SOFTWARE."""
EXPECTED_LABELS = {
    ISC: ("isc", 1.0),
    ISC.replace("and/or", "and").replace("THE AUTHOR", "Example Widgets Ltd."): (
        "isc",
        1.0,
    ),
    ISC.replace("for any purpose", "for any good purpose"): ("", 0.0),
    ISC.replace("with or without", "without"): ("", 0.0),
    ISC.replace("THE AUTHOR", "word " * (MAX_REPLACED_WORDS + 1)): ("", 0.0),
    ISC.removesuffix("SOFTWARE."): ("", 0.0),
    "Released under the MIT License.": ("mit", 1.0),
    "An MIT-license? mit_license! Submit license; mit licenses; émit license": (
        "mit",
        0.5,
    ),
    "Licensed under the Apache License, Version 2.0.": ("apache,apache-2.0", 1.0),
    "It is licensed under the GNU General Public License, version 3.": (
        "gpl,gpl-3.0",
        1.0,
    ),
    "under the terms of the GNU Lesser General Public License v2.1": (
        "gpl,lgpl-2.1",
        1.0,
    ),
    "Licensed under CC BY-NC 4.0. All rights reserved.": (
        "all-rights-reserved,cc-by-nc",
        1.0,
    ),
    "licensed under a Creative Commons Attribution-ShareAlike 3.0": ("cc-by-sa", 1.0),
    "reserved rights all, general public": ("", 0.0),
    "license": ("", 0.0),
}


def reference_phrase_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in BASE_PHRASES.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_phrase_scan_matches_reference(corpus):
    for text, scan in corpus.select("text", scan_licenses("text")).collect():
        assert scan[:5] == reference_phrase_scan(text) and set(scan.base_labels) <= set(
            scan.labels
        )


def test_labels_require_unchanged_mandatory_wording(spark):
    for text, scan in (
        make_documents(spark, EXPECTED_LABELS)
        .select("text", scan_licenses("text"))
        .collect()
    ):
        assert scan[:5] == reference_phrase_scan(text)
        assert (",".join(scan.labels), scan.score) == EXPECTED_LABELS[text], text


def test_match_spans_use_word_offsets(spark):
    custom_templates = [
        (
            "house",
            'Use <<beginOptional>>freely<<endOptional>> at <<var;match="home|the mill">>',
        )
    ]
    text = "pad " * 50_000 + "use at home. Use freely at the mill; use at the office"
    (scan,) = (
        make_documents(spark, [text])
        .select(scan_licenses("text", custom_templates))
        .first()
    )
    assert list(map(tuple, scan.matches)) == [
        ("house", 50_000, 50_003),
        ("house", 50_003, 50_008),
    ]


@settings(deadline=None, max_examples=500)
@given(st.text("abcx", max_size=12))
def test_automaton_matches_equivalent_regex(letters):
    automaton = Automaton(
        "<<beginOptional>>a <<beginOptional>>b<<endOptional>><<endOptional>> "
        '<<var;name="v";match="c|a b|">> a <<var;name="w";original="x";match=".+">> b '
        "<<beginOptional>>c c<<endOptional>>"
    )
    match_ends = [
        n for n in range(13) if re.fullmatch("(ab?)?(c|ab|)a.*b(cc)?", letters[:n])
    ]
    longest_match_end = max(
        (min(end, len(letters)) for end in match_ends), default=None
    )
    assert automaton.match_end(list(letters), 0) == longest_match_end


@pytest.mark.parametrize(
    "template",
    [
        "<<beginOptional>>a<<endOptional>>",
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        "a <<x>>",
    ],
)
def test_rejects_malformed_templates(template):
    with pytest.raises(ValueError):
        Automaton(template)


def test_job_combines_template_and_phrase_labels(spark, sample):
    score_by_labels = dict(
        license_templates(spark, sample).select("labels", "score").collect()
    )
    assert (
        score_by_labels[""] == 0
        and score_by_labels["apache,apache-2.0"] == score_by_labels["cc-by-nc"] == 1
    )
