"""Read and write web pages as WARC 1.1 archives with seekable Zstandard compression.

A folder holds one `.warc.zst` bundle per write task and a Parquet table `index`, which maps each
record ID to its bundle, frame and offset within the frame. Fetching a record decompresses one
frame. Payloads are deduplicated: each is stored once, and duplicates become revisit records.
"""

from __future__ import annotations

import hashlib
import string
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wattmill.llm.corpus import text_or_empty
from wattmill.llm.seekable import SeekableFrameReader, SeekableFrameWriter
from wattmill.llm.task_files import (
    AtomicFileWriter,
    open_file,
    require_new_manifest_path,
)
from wattmill.session import stage, get_parallelism
from wattmill.sources.files import Folder

INDEX = "index"
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "file_name": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "target_uri": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
    }
)
# Constants defined by the WARC 1.1 standard.
_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for a missing URL, since a response record requires a target URI.
NO_URI = "about:blank"
# Adjacent frames go to the same task so that it reads the file sequentially.
_FRAMES_PER_READ = 8


@dataclass(frozen=True)
class BundleSettings:
    """Compression and deduplication settings for writing bundles.

    Larger frames compress better, and smaller ones make single records cheaper to fetch.
    Payloads smaller than `min_revisit_bytes` are not deduplicated.
    """

    frame_bytes: int = 256 * 1024
    level: int = 3
    min_revisit_bytes: int = 0


def write_archives(
    pages_df: DataFrame,
    folder: str,
    settings: BundleSettings = BundleSettings(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder and return the index.

    Among pages with identical payloads, the first by ID (nulls last), then by URL, becomes the
    response record. A null `html` is treated as empty, a missing URL becomes `NO_URI`, and spaces,
    control and non-ASCII characters in a URL are percent-encoded. Rows that match in all three
    columns are the same capture, and each is written under the same record ID. Other columns are
    ignored. Empty input produces an empty index.

    Each task attempt writes its own file. The index is committed by Spark, so it references only
    files from committed attempts.
    """
    spark = pages_df.sparkSession
    index_path = require_new_manifest_path(spark, folder, INDEX)
    uri = Folder(spark, folder).uri()
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            task = TaskContext.get()
            file_name = (
                f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.zst"
            )
            yield from _write_bundle(
                uri, file_name, chain([first_batch], batches), date, settings
            )

    captures_df = _build_captures(pages_df)
    revisits_df = _find_revisits(
        captures_df.where(col("payload_bytes") >= settings.min_revisit_bytes)
    )
    records_df = captures_df.join(revisits_df, "record_id", "left")
    records_df.mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(index_path)
    return spark.read.parquet(index_path)


def read_records(
    spark: SparkSession, folder: str, record_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read all records in a folder, or only those whose `record_id` is in `record_ids_df`.

    Only frames containing requested records are read. `payload_bytes` and `payload_digest` (base32
    SHA-1) describe the full payload. A revisit has a null `payload`; `refers_to_record` and
    `refers_to` hold the record ID and page ID of its response. A corrupt frame or a payload digest
    mismatch fails the job.
    """
    uri = Folder(spark, folder).uri()
    index_df = spark.read.parquet(f"{folder}/{INDEX}")
    if record_ids_df is not None:
        index_df = index_df.join(
            record_ids_df.select("record_id").distinct(), "record_id", "left_semi"
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file_name, file_entries in groupby(entries, itemgetter("file_name")):
            with open_file(uri, file_name) as source:
                yield from _read_bundle(SeekableFrameReader(source), file_entries)

    return (
        index_df.select("file_name", "frame", "offset", "length")
        .repartition(
            get_parallelism(spark), "file_name", expr(f"frame DIV {_FRAMES_PER_READ}")
        )
        .sortWithinPartitions("file_name", "frame", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `page_id`, `url` and `html`, resolving revisits to response payloads."""
    records_df = stage(read_records(spark, folder))
    responses_df = records_df.where("record_type = 'response'")
    payloads_df = responses_df.select(
        col("record_id").alias("refers_to_record"), "payload"
    )
    revisits_df = records_df.where("record_type = 'revisit'").drop("payload")
    resolved_df = revisits_df.join(
        stage(payloads_df.dropDuplicates(["refers_to_record"])), "refers_to_record"
    )
    return responses_df.unionByName(resolved_df).select(
        "page_id",
        col("target_uri").alias("url"),
        col("payload").cast("string").alias("html"),
    )


def _name_based_urn(*columns: str) -> Column:
    """Format the MD5 hash of `columns` as a version 3 UUID URN."""
    digest = md5(to_json(struct(*columns)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _build_captures(pages_df: DataFrame) -> DataFrame:
    payload = text_or_empty("html").cast("binary")
    captures_df = pages_df.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        octet_length(payload).alias("payload_bytes"),
        sha1(payload).alias("sha1"),
    )
    return captures_df.withColumn(
        "record_id", _name_based_urn("page_id", "url", "sha1")
    )


def _find_revisits(captures_df: DataFrame) -> DataFrame:
    """Map each revisit record to its response record without shuffling payloads."""
    sort_key = struct(
        isnull("page_id").alias("unnumbered"), "page_id", "url", "record_id"
    )
    digests_df = stage(
        captures_df.select("sha1", "payload_bytes", sort_key.alias("capture"))
    )
    responses_df = stage(
        digests_df.groupBy("sha1", "payload_bytes")
        .agg(F.min("capture").alias("response"), count("*").alias("copies"))
        .where("copies > 1")
    )
    return stage(
        digests_df.join(responses_df, ["sha1", "payload_bytes"])
        .where("capture.record_id != response.record_id")
        .select("capture.record_id", "response")
        .distinct()
    )


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        _format_header(_VERSION, {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def _uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else NO_URI


def _build_warcinfo_record(folder_uri: str, file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{folder_uri}/{file_name}').urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        fields, b"software: wattmill\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: Mapping[str, Any], date: str) -> bytes:
    original_response = page["response"]
    fields = {
        "WARC-Type": "revisit" if original_response else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(page['sha1'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers)
    if not original_response:
        return _build_record(fields, block + page["payload"])
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{original_response['record_id']}>",
        "WARC-Refers-To-Target-URI": _uri(original_response["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original_response["page_id"],
    }
    return _build_record(fields | revisit_fields, block)


def _parse_page_record(record: bytes) -> dict[str, Any]:
    fields, body = _parse_message(record)
    http_headers, payload = _parse_message(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest."
        )
    page_id = fields.get("Page-ID")
    refers_to = fields.get("Refers-To-Page-ID")
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": page_id and int(page_id),
        "target_uri": fields["WARC-Target-URI"],
        "payload": payload if is_response else None,
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": digest,
        "refers_to_record": (
            None if is_response else fields["WARC-Refers-To"].strip("<>")
        ),
        "refers_to": refers_to and int(refers_to),
    }


def _write_bundle(
    uri: str,
    file_name: str,
    batches: Iterable[pa.RecordBatch],
    date: str,
    settings: BundleSettings,
) -> Iterator[pa.RecordBatch]:
    with AtomicFileWriter(uri) as file:
        writer = SeekableFrameWriter(file.write, settings.frame_bytes, settings.level)
        writer.add(_build_warcinfo_record(uri, file_name, date))
        for batch in batches:
            entries = []
            for page in batch.to_pylist():
                record = _build_page_record(page, date)
                frame_index, offset = writer.add(record)
                location = {
                    "file_name": file_name,
                    "frame": frame_index,
                    "offset": offset,
                    "length": len(record),
                }
                entries.append(
                    {"record_id": page["record_id"], "page_id": page["page_id"]}
                    | location
                )
            yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
        writer.finish()
        file.publish(file_name)


def _read_bundle(
    reader: SeekableFrameReader, entries: Iterable[dict]
) -> Iterator[pa.RecordBatch]:
    for frame_index, frame_entries in groupby(entries, itemgetter("frame")):
        frame = reader.frame(frame_index)
        records = [
            frame[entry["offset"] : entry["offset"] + entry["length"]]
            for entry in frame_entries
        ]
        yield pa.RecordBatch.from_pylist(
            list(map(_parse_page_record, records)), _RECORD_SCHEMA
        )
