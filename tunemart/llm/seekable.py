"""Read and write the seekable Zstandard format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard tool can read the file as one ordinary stream.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

from tunemart.errors import DataError

# The format's magic numbers.
SKIPPABLE_FRAME_MAGIC = 0x184D2A5E
SEEK_TABLE_MAGIC = 0x8F92EAB1

_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Buffers records into frames of about `frame_bytes`. Records are never split across frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._entries: list[bytes] = []
        self._frame = bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record, and return its frame index and its offset in the uncompressed frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        self._frame += record
        return len(self._entries), len(self._frame) - len(record)

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, SEEK_TABLE_MAGIC
        )
        self._stream.write(
            _HEADER.pack(SKIPPABLE_FRAME_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._frame:
            compressed = self._compressor.compress(self._frame)
            self._stream.write(compressed)
            self._entries.append(_ENTRY.pack(len(compressed), len(self._frame)))
            self._frame = bytearray()


class SeekableReader:
    """Provides random access to a file, reading only the seek table and the requested frames."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER.size
        num_frames, flags, magic = (
            _FOOTER.unpack(file.read_at(_FOOTER.size, footer_offset))
            if footer_offset >= 0
            else (0, 0, None)
        )
        if magic != SEEK_TABLE_MAGIC or flags:
            raise DataError("the bundle does not end in a seek table")
        seek_table = file.read_at(
            num_frames * _ENTRY.size, footer_offset - num_frames * _ENTRY.size
        )
        self._file = file
        self._offsets = list(
            accumulate((size for size, _ in _ENTRY.iter_unpack(seek_table)), initial=0)
        )

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of one frame, verifying its checksum."""
        start, end = self._offsets[index : index + 2]
        return zstandard.decompress(self._file.read_at(end - start, start))
