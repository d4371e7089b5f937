"""Test that token files preserve token ID order and support random access to sequences."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import collect_id_text_pairs, make_documents
from wattmill.llm.corpus import resolve_tokenizer_path
from wattmill.llm.jobs import WORD_TOKENIZER, arrow_token_files
from wattmill.llm.token_files import (
    PackingSettings,
    SequenceReader,
    read_token_files,
    write_token_files,
)
from wattmill.llm.words import WordEncoder, TokenizedTexts, pack_ids


def reference_token_ids(docs, name, end_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    start = 0
    for doc_id, text in collect_id_text_pairs(docs):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        yield doc_id, start, len(ids), ids
        start += len(ids)


@pytest.mark.parametrize(
    ("name", "end_id"), [(WORD_TOKENIZER, 1), ("byte_bpe_50k.json", 70_000)]
)
def test_stored_ids_match_reference_tokenizer(
    spark, odd_documents, tmp_path, name, end_id
):
    write_token_files(
        odd_documents,
        str(tmp_path),
        resolve_tokenizer_path(name),
        PackingSettings(end_id, 64, 5),
    )
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert list(map(tuple, stored)) == list(
        reference_token_ids(odd_documents, name, end_id)
    )


def test_job_reports_checksum_per_document(spark, sample, documents):
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4").tobytes()))
        for *metadata, ids in reference_token_ids(documents, WORD_TOKENIZER, 1)
    ]
    assert sorted(map(tuple, arrow_token_files(spark, sample).collect())) == expected


def test_sequences_are_zero_copy_views_of_arrow_ipc_streams(spark, tmp_path):
    docs = make_documents(spark, [f"text number {n} " * n for n in range(30)])
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    manifest = write_token_files(
        docs, str(tmp_path), path, PackingSettings(1, 16, 4), shards=3
    )
    files = sorted(tmp_path.glob("*.arrows"))
    assert [file.name for file in files] == sorted(
        row.file_name for row in manifest.collect()
    )
    table = pa.concat_tables(
        pa.ipc.open_stream(file.read_bytes()).read_all() for file in files
    )
    assert len(files) == 3 and table["input_ids"].type == pa.list_(pa.uint16(), 16)

    sequences = SequenceReader(tmp_path.as_uri())
    all_ids = []
    assert len(sequences) == len(table)
    for index in reversed(range(len(sequences))):
        allocated_before = pa.total_allocated_bytes()
        ids, mask = sequences[index]
        assert (
            pa.total_allocated_bytes() <= allocated_before and not ids.flags.writeable
        )
        assert ids.tolist() == table["input_ids"][index].as_py()
        all_ids[:0] = ids[mask.to_pylist()].tolist()
    assert all_ids == [
        i for *_, ids in reference_token_ids(docs, WORD_TOKENIZER, 1) for i in ids
    ]
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_empty_input_writes_empty_dataset_and_rejects_overwrite(
    spark, no_documents, tmp_path
):
    args = (
        no_documents,
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        PackingSettings(1),
    )
    assert write_token_files(*args).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty() and not len(
        SequenceReader(str(tmp_path))
    )
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_full_cache_retokenizes_uncached_words_with_same_ids():
    cache_misses = []

    def tokenize(words):
        cache_misses.extend(words)
        return [pack_ids(list(word.encode())) for word in words]

    encoder = WordEncoder(tokenize, cache_bytes=500)
    texts = ["a bb a", "", "ccc dddd e f a"]
    for _ in range(2):
        ids = encoder.encode(TokenizedTexts.of(pa.array(texts)), [0]).to_pylist()
        assert ids == [[*text.replace(" ", "").encode(), 0] for text in texts]
    assert cache_misses.count("a") == 1 and cache_misses.count("f") == 2
