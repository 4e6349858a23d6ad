"""Read multi-member gzip files (RFC 1952), skipping corrupt members. Web archives store one record per member."""

import io
import zlib
from collections.abc import Iterator
from itertools import groupby

# Magic bytes at the start of every gzip member.
_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 << 10


def iter_readable_streams(
    file: io.BufferedReader,
) -> Iterator[io.BufferedReader | None]:
    """Yield a decompressed stream for each run of valid members, and None for each run of corrupt data."""
    for is_corrupt, chunks in groupby(
        _decompress_members(file), lambda chunk: chunk is None
    ):
        yield None if is_corrupt else io.BufferedReader(_ChunkStream(chunks))


class _ChunkStream(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]):
        self._chunks, self._rest = chunks, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._rest = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size


def _decompress_members(file: io.BufferedReader) -> Iterator[bytes | None]:
    """Yield the decompressed chunks of every member, and None whenever a member is corrupt.

    Only data errors count as corruption. File system errors propagate so that the task fails and is retried.
    """
    file_size = file.seek(0, io.SEEK_END)
    file.seek(0)
    while (member_start := file.tell()) < file_size:
        try:
            yield from filter(None, _decompress_member(file))
        except (zlib.error, EOFError):
            yield None
            _seek_next_member(file, member_start + 1)


def _decompress_member(file: io.BufferedReader) -> Iterator[bytes]:
    """Yield the decompressed chunks of one member.

    The last chunk is buffered until the checksum is verified, so a corrupt member is never emitted in full.
    """
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    pending = b""
    while not decompressor.eof:
        if not (compressed := file.read(_READ_BYTES)):
            raise EOFError
        if decompressed := decompressor.decompress(compressed):
            yield pending
            pending = decompressed
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    yield pending


def _seek_next_member(file: io.BufferedReader, offset: int) -> None:
    """Seek to the first candidate member header at or after ``offset``, or to EOF if there is none."""
    file.seek(offset)
    window = b""
    while chunk := file.read(_READ_BYTES):
        window = window[-len(_MAGIC) :] + chunk
        if (magic_index := window.find(_MAGIC)) >= 0:
            file.seek(magic_index - len(window), io.SEEK_CUR)
            return
