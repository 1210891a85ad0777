"""Recover records from a possibly corrupt WARC archive (ISO 28500).

A record is accepted if its version line, header, length, trailer and block digest are valid, and a gzip member if it
decompresses with a matching checksum. After a validation failure, the reader resynchronizes at the next valid gzip
member or record and reports the skipped bytes as a corrupt range. Only one record is in memory at a time.
"""

import base64
import hashlib
import io
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

GZIP_MAGIC, TRAILER = b"\x1f\x8b\x08", b"\r\n\r\n"
MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
MAX_HEADER_BYTES = 2**20
CHUNK_BYTES = 2**13
# A block with a larger declared length is loaded only after its trailer has been found at the expected offset.
MAX_TRUSTED_LENGTH = 2**26
# Within a gzip member, checkpoint the decompressor at this interval to allow rewinding after a validation failure.
CHECKPOINT_INTERVAL_BYTES = 2**19

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_START_MARKER = re.compile(_VERSION_LINE.pattern + b"|" + re.escape(GZIP_MAGIC))
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_HEADER_FIELD = re.compile(r"([\w-]+):[ \t]*(.*)")


@dataclass(frozen=True)
class Record:
    """A valid record. ``offset`` is the start of the record or its gzip member; field names are lower-cased."""

    offset: int
    fields: dict[str, str]
    block: bytes
    offset_in_member: int | None = None


@dataclass(frozen=True)
class CorruptRange:
    """A quarantined byte range and its first error. Ranges within a valid gzip member count decompressed bytes."""

    offset: int
    length: int
    fault: str
    offset_in_member: int | None = None


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def recover_records(archive: io.BufferedReader) -> Iterator[Record | CorruptRange]:
    """Yield all valid records of a plain or gzipped archive, and the corrupt ranges between them, in order.

    A valid record embedded in the block of a corrupt one is indistinguishable from a top-level record and is yielded.
    """
    return _scan(archive, _read_member_or_record)


def _scan(
    stream: io.BufferedReader, read: Callable[[io.BufferedReader], Iterator]
) -> Iterator[Record | CorruptRange]:
    corrupt_range = None
    while stream.peek(1):
        start = stream.tell()
        try:
            for item in read(stream):
                if corrupt_range:
                    yield replace(corrupt_range, length=start - corrupt_range.offset)
                    corrupt_range = None
                yield item
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(start, 0, str(error))
            _seek_next_start(stream, start + 1)
    if corrupt_range:
        yield replace(corrupt_range, length=stream.tell() - corrupt_range.offset)


def _seek_next_start(stream: io.BufferedReader, offset: int) -> None:
    stream.seek(offset)
    window = b""
    while chunk := stream.read(CHUNK_BYTES):
        window = window[-_MAX_START_MARKER_BYTES:] + chunk
        if match := _START_MARKER.search(window):
            stream.seek(stream.tell() - len(window) + match.start())
            return


def _read_member_or_record(
    archive: io.BufferedReader,
) -> Iterator[Record | CorruptRange]:
    start = archive.tell()
    magic = archive.read(len(GZIP_MAGIC))
    archive.seek(start)
    return _read_gzip_member(archive) if magic == GZIP_MAGIC else _read_record(archive)


def _read_gzip_member(archive: io.BufferedReader) -> Iterator[Record | CorruptRange]:
    """Yield a gzip member's items, buffering the last (usually the only one) until the checksum is verified."""
    start, pending = archive.tell(), []
    try:
        for item in _scan(io.BufferedReader(_GzipMemberReader(archive)), _read_record):
            yield from pending
            pending = [replace(item, offset=start, offset_in_member=item.offset)]
    except (zlib.error, EOFError) as error:
        raise _CorruptRecordError("broken gzip member") from error
    yield from pending


def _read_record(stream: io.BufferedReader) -> Iterator[Record]:
    start = stream.tell()
    if not _VERSION_LINE.fullmatch(stream.readline(_MAX_START_MARKER_BYTES)):
        raise _CorruptRecordError("no version line")
    fields = _read_header_fields(stream)
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("bad header")
    block = _read_block(stream, int(fields["content-length"]))
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("wrong block digest")
    yield Record(start, fields, block)


def _read_header_fields(stream: io.BufferedReader) -> dict[str, str]:
    header = bytearray()
    while (line := stream.readline(MAX_HEADER_BYTES - len(header))) != b"\r\n":
        if not line.endswith(b"\r\n"):
            raise _CorruptRecordError("bad header")
        header += line
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    matches = [_HEADER_FIELD.fullmatch(line) for line in unfolded.split("\r\n")[:-1]]
    names = [match[1].lower() for match in matches if match]
    # A truncated header runs into the version line of the next record.
    if (
        not all(matches)
        or _VERSION_LINE.search(header)
        or not MANDATORY_FIELDS.issubset(names)
    ):
        raise _CorruptRecordError("bad header")
    return {name: match[2].strip() for name, match in zip(names, matches)}


def _read_block(stream: io.BufferedReader, length: int) -> bytes:
    if length > MAX_TRUSTED_LENGTH:
        start = stream.tell()
        _skip_bytes(stream, length)
        _expect_trailer(stream)
        stream.seek(start)
    block = stream.read(length)
    _expect_trailer(stream)
    return block


def _expect_trailer(stream: io.BufferedReader) -> None:
    if stream.read(len(TRAILER)) != TRAILER:
        raise _CorruptRecordError("wrong length")


def _digest_matches(digest_header: str, block: bytes) -> bool:
    """Check a base32 or hex digest against the block. Return True if it is missing or uses an unknown algorithm."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )


def _skip_bytes(stream: io.IOBase, length: int) -> None:
    while length and (chunk := stream.read(min(length, CHUNK_BYTES))):
        length -= len(chunk)


class _GzipMemberReader(io.RawIOBase):
    """Decompresses the gzip member at the archive's current position. At EOF, the archive is just past the member."""

    def __init__(self, archive: io.BufferedReader):
        self._archive = archive
        self._first = (0, archive.tell(), zlib.decompressobj(zlib.MAX_WBITS | 16))
        self._marks = deque(maxlen=2 * MAX_TRUSTED_LENGTH // CHECKPOINT_INTERVAL_BYTES)
        self._rewind(0)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def seek(self, position: int, whence: int = io.SEEK_SET) -> int:
        if whence != io.SEEK_SET:
            raise io.UnsupportedOperation(
                "positions count from the start of the member"
            )
        if position < self._position:
            self._rewind(position)
        _skip_bytes(self, position - self._position)
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        last_checkpoint = self._marks[-1][0] if self._marks else 0
        if (
            self._position >= last_checkpoint + CHECKPOINT_INTERVAL_BYTES
            and not self._inflater.eof
        ):
            self._marks.append(
                (self._position, self._archive.tell(), self._inflater.copy())
            )
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._archive.read(
                CHUNK_BYTES
            )
            if not compressed:
                raise EOFError
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._archive.seek(
                    self._archive.tell() - len(self._inflater.unused_data)
                )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def _rewind(self, position: int) -> None:
        """Restore the latest checkpoint at or before ``position``."""
        while self._marks and self._marks[-1][0] > position:
            self._marks.pop()
        self._position, offset, inflater = (
            self._marks[-1] if self._marks else self._first
        )
        self._archive.seek(offset)
        self._inflater = inflater.copy()
