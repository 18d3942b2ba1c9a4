"""Parse and serialize WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.\d\r\n")
_FIELD = re.compile(rb"([!-9;-~]+):(.*)\r\n")
_READ_BYTES = 1 << 13


class Record(NamedTuple):
    """A record's header fields keyed by lowercase name, content block and exclusive end offset."""

    fields: dict[str, str]
    block: bytes
    end: int


def magic_bytes(compressed: bool) -> bytes:
    """Return the magic bytes that start every record. They may also occur inside a record."""
    return _GZIP_MAGIC if compressed else _PLAIN_MAGIC


def base32(digest: bytes) -> str:
    """Encode a digest in Base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of the content."""
    return base32(hashlib.sha1(content).digest())


def format_record(fields: Mapping[str, str], block: bytes, compressed: bool) -> bytes:
    """Serialize one record to bytes."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, level=3, wbits=_GZIP_WINDOW) if compressed else record


def parse_record(
    file: BinaryIO,
    offset: int,
    file_size: int,
    compressed: bool,
    with_block: bool = True,
) -> Record | None:
    """Parse the record at `offset`, or return None if no well-formed record starts there."""
    file.seek(offset)
    return (
        _parse_gzip_member(file)
        if compressed
        else _parse_plain(file, file_size, with_block)
    )


def split_http(block: bytes) -> tuple[int | None, bytes]:
    """Return an HTTP message's declared Content-Length, if any, and its actual body."""
    headers, _, body = block.partition(_BLANK_LINE)
    length_match = re.search(rb"(?im)^content-length:[ \t]*(\d{1,18})\b", headers)
    return length_match and int(length_match[1]), body


def _parse_plain(file: BinaryIO, file_size: int, with_block: bool) -> Record | None:
    if not _VERSION.fullmatch(file.read(10)):
        return None
    fields, name = {}, None
    while (line := file.readline()) != b"\r\n":
        if field := _FIELD.fullmatch(line):
            name = field[1].decode().lower()
            fields[name] = field[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            return None
    if not re.fullmatch(r"[0-9]{1,18}", length := fields.get("content-length", "")):
        return None
    if (end := file.tell() + int(length) + len(_BLANK_LINE)) > file_size:
        return None
    block = file.read(int(length)) if with_block else b""
    file.seek(end - len(_BLANK_LINE))
    return (
        Record(fields, block, end)
        if file.read(len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )


def _parse_gzip_member(file: BinaryIO) -> Record | None:
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    decompressed = bytearray()
    while not decompressor.eof:
        try:
            decompressed += decompressor.decompress(chunk := file.read(_READ_BYTES))
        except zlib.error:
            return None
        if not chunk or not _PLAIN_MAGIC.startswith(decompressed[: len(_PLAIN_MAGIC)]):
            return None
    record = _parse_plain(io.BytesIO(decompressed), len(decompressed), with_block=True)
    if record is None or record.end != len(decompressed):
        return None
    return record._replace(end=file.tell() - len(decompressor.unused_data))
