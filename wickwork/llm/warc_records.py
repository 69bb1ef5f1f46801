"""Read and write WARC records (ISO 28500) on byte streams."""

import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

LINE_END = b"\r\n"
RECORD_END = 2 * LINE_END
READ_CHUNK_BYTES = 2**20
MAX_HEADER_BYTES = 64 * 2**20
GZIP_WRAPPER = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when a stream contains a malformed or truncated WARC record."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting null fields and percent-encoding line breaks in values."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    escaped = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    header = "\r\n".join(["WARC/1.1", *escaped, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), RECORD_END, block, RECORD_END])


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header, lower-casing names and joining folded lines."""
    fields: dict[str, str] = {}
    name = None
    for line in header.decode(errors="replace").split("\n")[1:]:
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t\r")
    return fields


def read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including its terminating blank line. Return empty bytes at EOF."""
    line = LINE_END
    while line in (LINE_END, b"\n"):
        line = stream.readline(MAX_HEADER_BYTES)
    if line and not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"A record starts with {line[:20]!r}")
    header = bytearray(line)
    while header and line not in (LINE_END, b"\n"):
        line = stream.readline(MAX_HEADER_BYTES - len(header))
        if not line:
            raise CorruptArchiveError("A record's header does not end")
        header += line
    return bytes(header)


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the content block that follows a header in chunks, keeping memory bounded for any record size."""
    content_length = fields.get("content-length", "")
    if not content_length.isdecimal():
        raise CorruptArchiveError("A record has no valid Content-Length")
    remaining = int(content_length)
    while remaining:
        chunk = stream.read(min(remaining, READ_CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("A record is cut off")
        remaining -= len(chunk)
        yield chunk


def write_member(sink: BinaryIO, chunks: Iterable[bytes], level: int) -> int:
    """Write the chunks as one gzip member and return its compressed size."""
    compressor = zlib.compressobj(level, wbits=GZIP_WRAPPER)
    return sum(sink.write(compressor.compress(chunk)) for chunk in chunks) + sink.write(
        compressor.flush()
    )
