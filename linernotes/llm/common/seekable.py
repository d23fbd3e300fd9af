"""The Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

Any Zstandard decoder can decompress the whole file. A skippable frame before the seek table stores
a caller-supplied index.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from linernotes.llm.common.batches import sizes_to_offsets

# Magic numbers and struct layouts of the format.
_INDEX_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER_FORMAT = "<II"
_TABLE_ENTRY_FORMAT = "<III"
_FOOTER_FORMAT = "<IBI"


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content


class SeekableWriter:
    """Compresses a byte stream into frames of ``frame_bytes`` uncompressed bytes each."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int = 3):
        self._file = file
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def write(self, data: bytes) -> None:
        """Append to the stream."""
        self._pending += data
        while len(self._pending) >= self._frame_bytes:
            self._end_frame()

    def finish(self, index: bytes) -> None:
        """Write the last frame, the index and the seek table."""
        if self._pending:
            self._end_frame()
        self._add_frame(
            _build_skippable_frame(_INDEX_MAGIC, self._compressor.compress(index)), b""
        )
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._file.write(
            _build_skippable_frame(_TABLE_MAGIC, b"".join(self._entries) + footer)
        )

    def _end_frame(self) -> None:
        content = self._pending[: self._frame_bytes]
        del self._pending[: self._frame_bytes]
        self._add_frame(self._compressor.compress(content), content)

    def _add_frame(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        entry = struct.pack(
            _TABLE_ENTRY_FORMAT, len(frame), len(content), _checksum(content)
        )
        self._entries.append(entry)


class SeekableReader:
    """Provides random access to the stream, decompressing only the frames needed for each read."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._latest = (-1, b"")
        footer_bytes = struct.calcsize(_FOOTER_FORMAT)
        table_end = max(file.size() - footer_bytes, 0)
        footer = file.read_at(footer_bytes, table_end).ljust(footer_bytes)
        n_frames, descriptor, magic = struct.unpack(_FOOTER_FORMAT, footer)
        if (descriptor, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise ValueError("The file does not end in a seek table with checksums.")
        table_bytes = n_frames * struct.calcsize(_TABLE_ENTRY_FORMAT)
        table = np.frombuffer(file.read_at(table_bytes, table_end - table_bytes), "<u4")
        compressed_sizes, content_sizes, self._checksums = table.reshape(-1, 3).T
        self._stored_at = sizes_to_offsets(compressed_sizes)
        self._content_at = sizes_to_offsets(content_sizes)

    def index(self) -> bytes:
        """Return the index that was passed to ``SeekableWriter.finish``."""
        frame = self._stored(len(self._checksums) - 1)
        return self._decompressor.decompress(
            frame[struct.calcsize(_SKIPPABLE_HEADER_FORMAT) :]
        )

    def read(self, start: int, stop: int) -> bytes:
        """Read the uncompressed byte range ``[start, stop)``. Raises if a frame is corrupt."""
        first_frame = self._content_at.searchsorted(start, side="right") - 1
        parts = []
        for frame_idx in range(first_frame, self._content_at.searchsorted(stop)):
            frame_start = self._content_at[frame_idx]
            parts.append(
                self._content(frame_idx)[
                    max(start - frame_start, 0) : stop - frame_start
                ]
            )
        return b"".join(parts)

    def _stored(self, frame_idx: int) -> bytes:
        start, stop = self._stored_at[frame_idx : frame_idx + 2].tolist()
        return self._file.read_at(stop - start, start)

    def _content(self, frame_idx: int) -> bytes:
        if self._latest[0] != frame_idx:
            content = self._decompressor.decompress(self._stored(frame_idx))
            if _checksum(content) != self._checksums[frame_idx]:
                raise ValueError(f"Frame {frame_idx} does not match its checksum.")
            self._latest = frame_idx, content
        return self._latest[1]
