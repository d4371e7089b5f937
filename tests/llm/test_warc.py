"""Test archive round trips, WARC and seekable Zstandard compliance, and random access."""

import io
import random
import re
import struct
from base64 import b32encode
from hashlib import sha1

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.support import EDGE_CASE_TEXTS, row_counts
from wattmill.llm import warc
from wattmill.llm.corpus import SCHEMAS, read_corpus_table
from wattmill.llm.jobs import seekable_warc
from wattmill.llm.seekable import SeekableFrameReader

REPORT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]
SMALL_FRAMES = warc.BundleSettings(frame_bytes=4000)


def expected_report(pages, min_bytes=0):
    rows = pages.select("page_id", "html").collect()
    first_ids = {}
    for page_id, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        response_id = (
            first_ids.setdefault(payload, page_id)
            if len(payload) >= min_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        yield page_id, len(payload), b32encode(
            sha1(payload).digest()
        ).decode(), *type_and_ref


@pytest.fixture(scope="module")
def odd_pages(spark):
    # Synthetic test data: payloads and a URL that mimic WARC record framing.
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    payloads = [*EDGE_CASE_TEXTS, fake_header, "long " * 200_000, *["copy"] * 30]
    rows = [
        (50 - n, f"http://example.org/{n}", html) for n, html in enumerate(payloads)
    ]
    rows += [
        (0, "http://example.org/é x\r\nWARC-Type: revisit", "zero"),
        (70, None, "zero"),
    ]
    rows += [
        (None, "", "copy"),
        (None, "http://example.org/", "alone"),
        rows[-1],
        rows[-2],
    ]
    pages = spark.createDataFrame(rows, SCHEMAS["pages"]).coalesce(2)
    return pages.selectExpr(
        "*", "1 AS record_id", "2 AS payload", "3 AS response", "4 AS sha1"
    )


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_round_trip_preserves_all_pages(spark, odd_pages, tmp_path, min_bytes):
    warc.write_archives(
        odd_pages, str(tmp_path), warc.BundleSettings(4000, 1, min_bytes)
    )
    records = warc.read_records(spark, str(tmp_path))
    assert row_counts(records[REPORT_COLUMNS]) == row_counts(
        expected_report(odd_pages, min_bytes)
    )
    restored = warc.read_pages(spark, str(tmp_path)).collect()
    expected_df = odd_pages.selectExpr("page_id", "coalesce(html, '')")
    assert row_counts((row.page_id, row.html) for row in restored) == row_counts(
        expected_df
    )
    urls = {row.page_id: row.url for row in restored}
    assert urls[0] == "http://example.org/%C3%A9%20x%0D%0AWARC-Type:%20revisit"
    assert (urls[50], urls[70]) == ("http://example.org/0", "about:blank")


def test_job_reports_every_page(spark, sample):
    pages = read_corpus_table(spark, sample, "pages")
    assert row_counts(seekable_warc(spark, sample)[REPORT_COLUMNS]) == row_counts(
        expected_report(pages)
    )


def test_archive_is_valid_zstandard_and_warc_with_seek_table(odd_pages, tmp_path):
    index = warc.write_archives(
        odd_pages.coalesce(1), str(tmp_path), SMALL_FRAMES
    ).collect()
    data = (tmp_path / index[0].file_name).read_bytes()
    num_frames, descriptor, magic = struct.unpack("<IBI", data[-9:])
    assert (num_frames, descriptor, magic) == (
        max(row.frame for row in index) + 1,
        0,
        0x8F92EAB1,
    )
    seek_table = data[-17 - 8 * num_frames :]
    assert struct.unpack("<II", seek_table[:8]) == (0x184D2A5E, len(seek_table) - 8)
    compressed_sizes, decompressed_sizes = zip(
        *struct.iter_unpack("<II", seek_table[8:-9])
    )
    assert 1 < num_frames < len(index) and sum(compressed_sizes) + len(
        seek_table
    ) == len(data)

    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(data), read_across_frames=True
    )
    remaining, record_types = reader.read(), []
    assert len(remaining) == sum(decompressed_sizes)
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and remaining[length : length + 4] == b"\r\n\r\n"
        )
        record_types += re.findall(rb"\r\nWARC-Type: (\w+)", header)
        remaining = remaining[length + 4 :]
    assert record_types[0] == b"warcinfo" and len(record_types) == len(index) + 1


def test_record_lookup_skips_other_frames(spark, tmp_path):
    rng = random.Random(3)
    rows = [(n, None, rng.randbytes(500).hex()) for n in range(20)]
    pages = spark.createDataFrame(rows, SCHEMAS["pages"]).coalesce(1)
    index = warc.write_archives(pages, str(tmp_path), SMALL_FRAMES)
    (archive,) = tmp_path.glob("*.warc.zst")
    # Deliberately corrupt a few bytes of the first frame.
    archive.write_bytes(
        archive.read_bytes()[:400] + b"damage" + archive.read_bytes()[406:]
    )

    (record,) = warc.read_records(
        spark, str(tmp_path), index.filter("page_id = 17")
    ).collect()
    assert record.payload.decode() == rows[17][2]
    with pytest.raises(PythonException, match="ZstdError"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, odd_pages, tmp_path):
    assert warc.write_archives(odd_pages.filter("page_id < 0"), str(tmp_path)).isEmpty()
    assert warc.read_pages(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize("data", [b"", zstandard.compress(b"frames without a table")])
def test_rejects_file_without_seek_table(data):
    with pytest.raises(ValueError, match="seek table"):
        SeekableFrameReader(pa.BufferReader(data))
