"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard decoder can read the file as a single stream.
"""

from __future__ import annotations

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_FRAME_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_FRAME_HEADER = "<II"
_ENTRY = "<II"
_FOOTER = "<IBI"
_NO_FLAGS = 0


class FrameWriter:
    """Writes frames to a stream, each with its own checksum."""

    def __init__(self, stream: BinaryIO, level: int = 3) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    def append(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))

    def finish(self) -> None:
        """Append the seek table."""
        footer = struct.pack(_FOOTER, len(self._entries), _NO_FLAGS, _SEEKABLE_MAGIC)
        table = b"".join(self._entries) + footer
        self._stream.write(
            struct.pack(_FRAME_HEADER, _SKIPPABLE_FRAME_MAGIC, len(table)) + table
        )


class FrameReader:
    """Provides random access to the frames of a file written by ``FrameWriter``."""

    def __init__(self, file: BinaryIO) -> None:
        footer_size = struct.calcsize(_FOOTER)
        file.seek(-footer_size, os.SEEK_END)
        num_frames, flags, magic = struct.unpack(_FOOTER, file.read(footer_size))
        if (flags, magic) != (_NO_FLAGS, _SEEKABLE_MAGIC):
            raise ValueError("the file doesn't end in a seek table")
        table_size = num_frames * struct.calcsize(_ENTRY)
        file.seek(-footer_size - table_size, os.SEEK_END)
        entries = struct.iter_unpack(_ENTRY, file.read(table_size))
        self._starts = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, frame_index: int) -> bytes:
        start, end = self._starts[frame_index : frame_index + 2]
        self._file.seek(start)
        return self._decompressor.decompress(self._file.read(end - start))
