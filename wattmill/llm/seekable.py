"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The table of frame sizes is a skippable frame, so any Zstandard tool can read the file sequentially.
"""

from __future__ import annotations

import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard

from wattmill.llm.batches import segment_offsets

# Magic numbers and struct layouts defined by the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HEADER = "<II"  # magic number, payload size
ENTRY = "<II"  # compressed size, decompressed size
FOOTER = "<IBI"  # number of frames, descriptor, magic number
HAS_CHECKSUMS = 0x80


class SeekableFrameWriter:
    """Packs whole records into frames of at most `frame_bytes`; oversized records get their own."""

    def __init__(self, write: Callable[[bytes], None], frame_bytes: int, level: int):
        self._write = write
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within the decompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        offset = len(self._pending)
        self._pending += record
        return len(self._entries), offset

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        table = b"".join(self._entries) + struct.pack(
            FOOTER, len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._write(struct.pack(HEADER, SKIPPABLE_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._write(frame)
            self._entries.append(struct.pack(ENTRY, len(frame), len(self._pending)))
            self._pending.clear()


class SeekableFrameReader:
    """Provides random access to a file's frames using its seek table."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = source.size() - struct.calcsize(FOOTER)
        footer = source.read_at(struct.calcsize(FOOTER), max(footer_start, 0))
        if footer_start < 0 or not footer.endswith(
            SEEKABLE_MAGIC.to_bytes(4, "little")
        ):
            raise ValueError("The file does not end in a seek table.")
        num_frames, descriptor, _ = struct.unpack(FOOTER, footer)
        num_fields = 3 if descriptor & HAS_CHECKSUMS else 2
        entries = source.read_at(
            4 * num_fields * num_frames, footer_start - 4 * num_fields * num_frames
        )
        self._starts = segment_offsets(
            np.frombuffer(entries, "<u4")[::num_fields]
        ).tolist()

    def frame(self, index: int) -> bytes:
        """Decompress one frame, verifying its checksum."""
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._source.read_at(end - start, start))
