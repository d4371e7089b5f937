"""Tests for hypervector trigram profiles and language identification on unseen documents."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_documents
from wattmill.llm.jobs import hypervector_language
from wattmill.llm.language import HypervectorSpace, LanguageProfiles

# Synthetic training sentences.
SENTENCES = {
    "en": "the weather is nice and the children are playing with their friends in the garden",
    "de": "das wetter ist schön und die kinder spielen mit ihren freunden in dem garten",
    "ru": "погода хорошая и дети играют со своими друзьями в саду",
}


def trigram_signs(space, trigram):
    code = sum(
        ord(letter) << 18 * position
        for position, letter in enumerate(reversed(trigram))
    )
    return 1 - 2 * space.bind(np.array([code]))[0].astype(int)


def test_profile_is_weighted_sum_of_trigram_vectors():
    space = HypervectorSpace(256, seed=3)
    texts = [text or "" for text in EDGE_CASE_TEXTS] * 9
    for text, profile in zip(
        texts, np.concatenate(list(space.profiles(texts))), strict=True
    ):
        normalised = re.sub(
            " +", " ", "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
        )
        counts = Counter(normalised[i : i + 3] for i in range(len(normalised) - 2))
        weighted_vectors = [
            round(4 * count**0.5) * trigram_signs(space, trigram)
            for trigram, count in counts.items()
        ]
        assert (profile == sum(weighted_vectors)).all()


def test_distinct_trigram_vectors_are_nearly_orthogonal():
    space = HypervectorSpace(4096, seed=0)
    vectors = np.array(
        [
            trigram_signs(space, trigram)
            for trigram in ("abc", "cba", "abd", "aaa", "bbb")
        ]
    )
    assert vectors @ vectors.T / 4096 == pytest.approx(np.eye(5), abs=0.08)


def test_identifies_language_of_held_out_documents(spark, sample, documents):
    held_out_df = hypervector_language(spark, sample).filter("held_out")
    predictions = held_out_df.join(documents, "doc_id").collect()
    assert len(predictions) > 100 and all(0 <= row.score <= 1 for row in predictions)
    assert np.mean([row.lang_pred == row.lang for row in predictions]) > 0.97


def test_identifies_short_texts_and_rejects_unknown_script(spark):
    train_df = spark.createDataFrame(
        SENTENCES.items(), "lang string, text string"
    ).coalesce(1)
    prediction_col = LanguageProfiles.learn(train_df).identify("text")
    texts = [
        "THE FRIENDS ARE THERE",
        "die freunde spielen",
        "дети в саду",
        "καλημέρα",
        "1 + 2",
    ]
    predictions = [
        row[0] for row in make_documents(spark, texts).select(prediction_col).collect()
    ]
    assert [row.lang for row in predictions if row.recognised] == ["en", "de", "ru"]
    assert predictions[3].lang in SENTENCES and tuple(predictions[4]) == (
        "und",
        0.0,
        False,
    )


def test_profiles_ignore_partitioning_and_only_letterless_text_is_undetermined(
    odd_documents,
):
    profiles = LanguageProfiles.learn(odd_documents)
    assert profiles.languages == ("de", "en")
    single_partition_profiles = LanguageProfiles.learn(odd_documents.coalesce(1))
    assert (profiles.prototypes == single_partition_profiles.prototypes).all()
    for text, prediction in odd_documents.select(
        "text", profiles.identify("text")
    ).collect():
        assert (prediction.lang == "und") == (not any(map(str.isalpha, text or "")))


def test_predicts_undetermined_without_training_data(spark, no_documents):
    prediction_col = LanguageProfiles.learn(no_documents).identify("text")
    assert tuple(
        make_documents(spark, ["some text"]).select(prediction_col).first()[0]
    ) == ("und", 0.0, False)
    assert no_documents.select(prediction_col).collect() == []
