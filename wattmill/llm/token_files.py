"""Token ids in Arrow stream files, packed into fixed-length sequences.

A folder holds one file per shard and a Parquet table `manifest`. Each file is a plain Arrow IPC
stream with one row per sequence:

- `input_ids`, a fixed-size list of unsigned 16-bit ids, or 32-bit ids for a larger vocabulary;
- `attention_mask`, a fixed-size list that is false for the padding at the end of the shard;
- `doc_ids` and `doc_starts`, the ids and offsets of the documents that start in the sequence.

The manifest records the byte offset of every batch, so a reader can seek directly to any sequence
and get a zero-copy view of it in the memory-mapped file.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from wattmill.llm.batches import segment_offsets, cache_per_worker, iter_text_chunks
from wattmill.llm.corpus import select_id_and_text
from wattmill.llm.slices import compute_range_bounds, range_partition_id
from wattmill.llm.task_files import (
    AtomicFileWriter,
    open_file,
    require_new_manifest_path,
)
from wattmill.llm.words import WHITE_SPACE, WordEncoder, TokenizedTexts, pack_ids
from wattmill.session import get_parallelism
from wattmill.sources.files import Folder

MANIFEST = "manifest"
_SHARD_SCHEMA = """shard int, file_name string, n_documents long, n_tokens long, n_sequences long,
    batch_sequences long, batch_offsets array<long>"""
# Arrow IPC end-of-stream marker: the continuation marker followed by a zero length.
_END_OF_STREAM = b"\xff\xff\xff\xff\x00\x00\x00\x00"
_WORD_BREAK, _WORDS_PER_TEXT = "\n", 100


@dataclass(frozen=True)
class PackingSettings:
    """Packing settings: end-of-document token id, tokens per sequence and sequences per batch."""

    end_id: int
    sequence_length: int = 2048
    batch_sequences: int = 128


class TextEncoder:
    """Encodes texts exactly as a `tokenizers` JSON definition does, without adding special tokens.

    If the tokenizer splits on whitespace and discards it, each distinct word is encoded only once.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.greatest_id = max(self._tokenizer.get_vocab().values())
        self._by_word = None
        if self._drops_white_space():
            self._tokenizer.add_special_tokens([_WORD_BREAK])
            self._by_word = WordEncoder(self._tokenize_words)

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token ids of each text, followed by `end_id`."""
        if self._by_word:
            return self._by_word.encode(TokenizedTexts.of(texts), [end_id])
        id_lists = [[*ids, end_id] for ids in self._tokenize(texts.to_pylist())]
        return pa.array(id_lists, pa.list_(pa.int32()))

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _tokenize_words(self, words: list[str]) -> list[bytes]:
        """Encode many words as one text to amortize the tokenizer's per-text overhead."""
        starts = range(0, len(words), _WORDS_PER_TEXT)
        texts = [
            _WORD_BREAK.join([*words[start : start + _WORDS_PER_TEXT], ""])
            for start in starts
        ]
        ids = np.fromiter(chain.from_iterable(self._tokenize(texts)), np.int32)
        # Token ids are never negative, so the bytes of -1 are an unambiguous delimiter.
        ids[ids == self._tokenizer.token_to_id(_WORD_BREAK)] = -1
        return ids.tobytes().split(pack_ids([-1]))[:-1]

    def _drops_white_space(self) -> bool:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            set(token.content) & set(WHITE_SPACE) for token in added_tokens
        ):
            return False

        def pre_tokenize(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return [part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        return all(
            pre_tokenize(f"{space}{word}{space}{word}{space}") == 2 * pre_tokenize(word)
            for space in WHITE_SPACE
            for word in "a1."
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    packing: PackingSettings,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize each full `text` into a new folder, in ascending `doc_id`, and return the manifest.

    Null texts are treated as empty and produce only the end id. Null ids sort first, ties are
    broken by text, and rows are not deduplicated. Other columns are ignored. Empty input produces
    an empty manifest. Each shard's content and file name are determined before any task runs, so
    task retries are idempotent. By default each task writes one shard.
    """
    spark = docs.sparkSession
    manifest_path = require_new_manifest_path(spark, folder, MANIFEST)
    uri = Folder(spark, folder).uri()
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(lambda: _single_threaded_encoder(tokenizer_json))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            shard_id = TaskContext.get().partitionId()
            chunks = iter_text_chunks(chain([first_batch], batches))
            yield _write_shard(uri, shard_id, chunks, get_encoder(), packing)

    texts = select_id_and_text(docs)
    bounds = compute_range_bounds(texts, "doc_id", shards or get_parallelism(spark))
    shard_metadata = (
        texts.repartitionById(len(bounds) + 1, range_partition_id("doc_id", bounds))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    # The unpartitioned window is safe because there is only one row per shard.
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_metadata.withColumn("first_token", token_offset).write.parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is an array, or packed little-endian unsigned 32-bit integers if `as_bytes` is set.
    """
    uri = Folder(spark, folder).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(uri, shard["file_name"]) as source:
                token_offset = shard["first_token"]
                for span in _align_to_documents(pa.ipc.open_stream(source)):
                    yield span.as_documents(token_offset, as_bytes)
                    token_offset += len(span.ids)

    shards = spark.read.parquet(f"{folder}/{MANIFEST}").select(
        "shard", "file_name", "first_token"
    )
    id_type = "binary" if as_bytes else "array<int>"
    return shards.repartitionById(get_parallelism(spark), "shard").mapInArrow(
        read_partition, f"doc_id long, start long, n_tokens long, ids {id_type}"
    )


class SequenceReader:
    """Random access to the sequences in a folder, for training processes that run without Spark."""

    def __init__(self, folder_uri: str):
        self._uri = folder_uri
        self._shards = pq.read_table(f"{folder_uri}/{MANIFEST}").sort_by("shard")
        self._firsts = segment_offsets(self._shards["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._firsts[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask, as zero-copy views for local files."""
        if not 0 <= index < len(self):
            raise IndexError(f"There is no sequence {index}.")
        shard_index = int(np.searchsorted(self._firsts, index, "right")) - 1
        batch_sequences = self._shards["batch_sequences"][shard_index].as_py()
        batch_index, row = divmod(
            index - int(self._firsts[shard_index]), batch_sequences
        )
        with open_file(
            self._uri, self._shards["file_name"][shard_index].as_py()
        ) as source:
            schema = pa.ipc.read_schema(pa.ipc.read_message(source))
            source.seek(self._shards["batch_offsets"][shard_index][batch_index].as_py())
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


@dataclass(frozen=True)
class _TokenSpan:
    """A slice of the token stream, with the ids and offsets of the documents that start in it."""

    ids: np.ndarray
    doc_ids: pa.Array
    starts: np.ndarray

    @classmethod
    def none(cls) -> _TokenSpan:
        return cls(
            np.empty(0, np.uint16), pa.array([], pa.int64()), np.empty(0, np.int64)
        )

    @classmethod
    def of_sequences(cls, batch: pa.RecordBatch) -> _TokenSpan:
        ids = batch["input_ids"]
        starts = batch["doc_starts"]
        mask = batch["attention_mask"].flatten().to_numpy(zero_copy_only=False)
        row_starts = starts.value_parent_indices().to_numpy() * ids.type.list_size
        doc_starts = row_starts + starts.flatten().to_numpy()
        return cls(
            ids.flatten().to_numpy()[mask], batch["doc_ids"].flatten(), doc_starts
        )

    def followed_by(self, other: _TokenSpan) -> _TokenSpan:
        return _TokenSpan(
            np.concatenate((self.ids, other.ids)),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            np.concatenate((self.starts, other.starts + len(self.ids))),
        )

    def cut(self, offset: int) -> tuple[_TokenSpan, _TokenSpan]:
        doc_index = int(np.searchsorted(self.starts, offset))
        return (
            _TokenSpan(
                self.ids[:offset], self.doc_ids[:doc_index], self.starts[:doc_index]
            ),
            _TokenSpan(
                self.ids[offset:],
                self.doc_ids[doc_index:],
                self.starts[doc_index:] - offset,
            ),
        )

    def as_sequences(self, length: int, id_type: type) -> pa.RecordBatch:
        ids = np.pad(self.ids.astype(id_type), (0, -len(self.ids) % length))
        mask = np.arange(len(ids)) < len(self.ids)
        list_offsets = np.searchsorted(
            self.starts, np.arange(0, len(ids) + 1, length)
        ).astype(np.int32)
        columns = {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, self.doc_ids),
            "doc_starts": pa.ListArray.from_arrays(
                list_offsets, (self.starts % length).astype(np.int32)
            ),
        }
        return pa.record_batch(columns)

    def as_documents(self, token_offset: int, as_bytes: bool) -> pa.RecordBatch:
        offsets = np.append(self.starts, len(self.ids))
        values = self.ids.astype("<i4")
        if as_bytes:
            buffers = [
                None,
                pa.array(4 * offsets, pa.int32()).buffers()[1],
                pa.py_buffer(values),
            ]
            ids = pa.Array.from_buffers(pa.binary(), len(self.starts), buffers)
        else:
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
        columns = [self.doc_ids, token_offset + self.starts, np.diff(offsets), ids]
        return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _single_threaded_encoder(tokenizer_json: str) -> TextEncoder:
    """Create a single-threaded encoder; a task has one core, but the tokenizer would use them all."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(tokenizer_json)


def _encode_token_spans(
    chunks: Iterable[pa.RecordBatch], encoder: TextEncoder, packing: PackingSettings
) -> Iterator[_TokenSpan]:
    """Encode the texts and split their token ids into spans of one batch each."""
    buffer = _TokenSpan.none()
    tokens_per_batch = packing.sequence_length * packing.batch_sequences
    for chunk in chunks:
        id_lists = encoder.encode(chunk["text"], packing.end_id)
        starts = id_lists.offsets.to_numpy()[:-1].astype(np.int64)
        buffer = buffer.followed_by(
            _TokenSpan(id_lists.values.to_numpy(), chunk["doc_id"], starts)
        )
        while len(buffer.ids) >= tokens_per_batch:
            full_span, buffer = buffer.cut(tokens_per_batch)
            yield full_span
    if len(buffer.ids):
        yield buffer


def _write_shard(
    uri: str,
    shard_id: int,
    chunks: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    packing: PackingSettings,
) -> pa.RecordBatch:
    id_type = (
        np.uint16 if max(encoder.greatest_id, packing.end_id) < 1 << 16 else np.uint32
    )
    file_name = f"tokens-{shard_id:06d}.arrows"
    batch_offsets = []
    n_documents = 0
    n_tokens = 0
    with AtomicFileWriter(uri) as writer:
        for span in _encode_token_spans(chunks, encoder, packing):
            batch = span.as_sequences(packing.sequence_length, id_type)
            if not batch_offsets:
                writer.write(batch.schema.serialize())
            batch_offsets.append(writer.size)
            writer.write(batch.serialize())
            n_documents, n_tokens = n_documents + len(span.starts), n_tokens + len(
                span.ids
            )
        writer.write(_END_OF_STREAM)
        writer.publish(file_name)
    manifest_row = {
        "shard": pa.array([shard_id], pa.int32()),
        "file_name": [file_name],
        "n_documents": [n_documents],
        "n_tokens": [n_tokens],
        "n_sequences": [-(-n_tokens // packing.sequence_length)],
        "batch_sequences": [packing.batch_sequences],
        "batch_offsets": [batch_offsets],
    }
    return pa.record_batch(manifest_row)


def _align_to_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[_TokenSpan]:
    """Yield spans of complete documents, buffering the last as it may continue in the next batch."""
    buffer = _TokenSpan.none()
    for batch in batches:
        buffer = buffer.followed_by(_TokenSpan.of_sequences(batch))
        if len(buffer.starts) > 1:
            complete_docs, buffer = buffer.cut(buffer.starts[-1])
            yield complete_docs
    yield buffer
