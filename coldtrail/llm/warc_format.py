"""Encode WARC records (ISO 28500) as gzip members and read them sequentially from a file."""

import base64
import binascii
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 16 << 10
_MAX_HEADER_BYTES = 16 << 20


class CorruptRecordError(Exception):
    """Raised when an archive contains a malformed or truncated record."""


class Record(NamedTuple):
    """A parsed record, with any read error in ``problem``. Header names are lowercase and the digest is hex."""

    offset: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    problem: str | None = None


def labelled_digest(data: bytes) -> str:
    """Return the digest of ``data`` in WARC header format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, omitting null headers and percent-encoding control characters in the rest."""
    headers = headers | {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {_escape_control_chars(str(value))}"
        for name, value in headers.items()
        if value is not None
    ]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    return gzip.compress(record, compresslevel=6, mtime=0)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Stream an archive one record at a time. Report corrupt data once, then resume at the next intact record."""
    reader = _GzipMemberReader(stream)
    is_resyncing = False
    while reader.open_next():
        try:
            while not reader.is_drained():
                yield _read_record(reader)
                is_resyncing = False
        except (CorruptRecordError, zlib.error) as error:
            if not is_resyncing:
                yield Record(reader.offset, problem=str(error))
            reader.skip_damage()
            is_resyncing = True


class _GzipMemberReader:
    """Reads a stream's gzip members sequentially, decompressing on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._compressed = b""
        self._inflated = bytearray()
        self._inflater = None
        self.offset = 0

    def open_next(self) -> bool:
        self._compressed = self._compressed or self._stream.read(_READ_BYTES)
        self._inflater, self._inflated = (
            zlib.decompressobj(16 + zlib.MAX_WBITS),
            bytearray(),
        )
        self.offset = self._stream.tell() - len(self._compressed)
        return bool(self._compressed)

    def is_drained(self) -> bool:
        """Return whether the current member is fully consumed, at which point zlib has verified its checksum."""
        while not self._inflated and not self._inflater.eof:
            self._inflate()
        return not self._inflated

    def read(self, size: int) -> bytes:
        while len(self._inflated) < size:
            self._inflate()
        data = bytes(self._inflated[:size])
        del self._inflated[:size]
        return data

    def read_head(self) -> bytes:
        search_start = 0
        while (end := self._inflated.find(_BLANK_LINE, search_start)) < 0:
            search_start = max(len(self._inflated) - len(_BLANK_LINE), 0)
            if search_start > _MAX_HEADER_BYTES:
                raise CorruptRecordError("the header doesn't end")
            self._inflate()
        return self.read(end + len(_BLANK_LINE))

    def skip_damage(self) -> None:
        self._stream.seek(self.offset + 1)
        buffer = b""
        while (start := buffer.find(_GZIP_MAGIC)) < 0 and (
            chunk := self._stream.read(_READ_BYTES)
        ):
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        self._compressed = buffer[start:] if start >= 0 else b""

    def _inflate(self) -> None:
        if self._inflater.eof:
            raise CorruptRecordError("the gzip member ends inside the record")
        compressed = self._compressed or self._stream.read(_READ_BYTES)
        if not compressed:
            raise CorruptRecordError("the file ends inside a gzip member")
        self._inflated += self._inflater.decompress(compressed, 4 * _READ_BYTES)
        self._compressed = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )


def _read_record(reader: _GzipMemberReader) -> Record:
    raw_header = reader.read_head()
    headers = _parse_header_fields(raw_header)
    length = _parse_content_length(headers)
    if not raw_header.startswith(b"WARC/") or length is None:
        raise CorruptRecordError("not a WARC header")
    block = reader.read(length)
    if reader.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("the record doesn't end where its Content-Length says")
    reader.is_drained()

    http_header, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    problem = _check_digest(headers, "warc-block-digest", block)
    if headers.get("warc-type") == "revisit":
        _, digest = _parse_digest(headers.get("warc-payload-digest", ""))
        return Record(
            reader.offset,
            headers,
            None,
            _parse_content_length(_parse_header_fields(http_header)),
            digest,
            problem,
        )
    problem = problem or _check_digest(headers, "warc-payload-digest", payload)
    return Record(
        reader.offset,
        headers,
        payload,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        problem,
    )


def _parse_header_fields(raw_header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding indented continuation lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines if line)
    }


def _parse_content_length(headers: dict[str, str]) -> int | None:
    value = headers.get("content-length", "")
    return int(value) if re.fullmatch("[0-9]{1,18}", value) else None


def _parse_digest(header_value: str) -> tuple[str | None, str | None]:
    """Parse a base32 or hex digest header into ``(algorithm, hex digest)``. Both are None for unknown algorithms."""
    algorithm, _, value = header_value.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None, None
    value = value.rstrip("=")
    if len(value) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, value.lower()
    try:
        return (
            algorithm,
            base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex(),
        )
    except (binascii.Error, ValueError):
        return algorithm, None


def _check_digest(headers: dict[str, str], name: str, data: bytes) -> str | None:
    algorithm, expected = _parse_digest(headers.get(name, ""))
    return (
        f"{name} doesn't match"
        if algorithm and hashlib.new(algorithm, data).hexdigest() != expected
        else None
    )


def _escape_control_chars(value: str) -> str:
    return re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", value)
