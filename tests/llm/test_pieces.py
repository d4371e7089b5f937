"""Tests that the priority-queue BPE encoder matches the sentencepiece library on full texts."""

from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import collect_id_text_pairs
from wattmill.llm import pieces
from wattmill.llm.corpus import resolve_tokenizer_path
from wattmill.llm.jobs import PIECE_MODEL, sentencepiece_round_trip


@cache
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def codec():
    return pieces.SentencePieceCodec(
        Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes()
    )


def test_merges_lowest_cost_pair_first_with_leftmost_tiebreak():
    assert pieces.merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert pieces.merge_symbols("aaa", {"aa": 1}) == ["aa", "a"]
    assert pieces.merge_symbols("abcd", {"ab": 3, "bc": 1, "bcd": 2, "abcd": 9}) == [
        "abcd"
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" ▁\n\ttheaninré=-.😀") | st.text(), min_size=1, max_size=4))
def test_token_ids_match_sentencepiece_for_arbitrary_text(codec, texts):
    assert codec.encode(pa.array(texts), add_end=False).to_pylist() == library().encode(
        texts
    )


def test_encode_raises_on_sentencepiece_mismatch(codec, monkeypatch):
    monkeypatch.setattr(pieces, "merge_symbols", lambda word, costs: list(word))
    with pytest.raises(ValueError, match="library's ids"):
        codec.encode(pa.array(["unprecedentedly"]), add_end=True)


def test_encodes_and_decodes_full_texts(corpus):
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    encoded_df = corpus.select("text", pieces.encode("text", model_path).alias("ids"))
    rows = encoded_df.withColumn("decoded", pieces.decode("ids", model_path)).collect()
    assert len(rows) == corpus.count()
    for text, ids, decoded in rows:
        assert ids == library().encode(text or "", add_eos=True)
        assert decoded == library().decode(ids)


def test_decode_handles_null_and_empty_token_ids(spark):
    token_id = library().piece_to_id("▁word")
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([token_id, None],)], "ids array<int>"
    ).coalesce(1)
    decoded_rows = ids_df.select(
        pieces.decode("ids", resolve_tokenizer_path(PIECE_MODEL))
    ).collect()
    assert [text for (text,) in decoded_rows] == ["", "", "word"]


def test_job_reports_digests_of_token_ids_and_decoded_text(spark, sample, documents):
    expected = []
    for doc_id, text in collect_id_text_pairs(documents):
        ids = library().encode(text, add_eos=True)
        hash_inputs = " ".join(map(str, ids)), library().decode(ids)
        expected.append(
            (
                doc_id,
                len(ids),
                *[sha256(value.encode()).hexdigest() for value in hash_inputs],
            )
        )
    assert (
        sorted(map(tuple, sentencepiece_round_trip(spark, sample).collect()))
        == expected
    )
