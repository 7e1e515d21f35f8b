"""Encode and decode WARC 1.1 records, compressing each as a separate gzip member."""

import base64
import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Matches a hex-encoded SHA-1, SHA-256 or SHA-512 digest.
_HEX_DIGEST_PATTERN = re.compile("[0-9A-F]{40}|[0-9A-F]{64}|[0-9A-F]{128}")
# Some servers use LF line endings instead of CRLF.
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")


def encode_base32(digest: bytes) -> str:
    """Encode a digest as base32, the format used in WARC headers."""
    return base64.b32encode(digest).decode()


def get_declared_digest(fields: dict[str, str]) -> str | None:
    """Return the declared payload digest (any algorithm) as base32, without prefix or padding."""
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2].upper()
    if _HEX_DIGEST_PATTERN.fullmatch(digest):
        digest = encode_base32(bytes.fromhex(digest))
    return digest.rstrip("=") or None


def encode_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, omitting null fields and escaping line breaks in values."""
    lines = ["WARC/1.1"]
    for name, value in {**fields, "Content-Length": len(block)}.items():
        if value is not None:
            lines.append(f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A"))
    record = b"\r\n\r\n".join(["\r\n".join(lines).encode(), block, b""])
    return gzip.compress(record, compresslevel=4, mtime=0)


def decode_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record of a plain or gzipped file, lowercasing field names."""
    stream: BinaryIO = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        fields = _read_header_fields(stream)
        content_length = int(fields.get("content-length", -1))
        block = stream.read(content_length)
        if len(block) != content_length:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def split_block(fields: dict[str, str], block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP headers (including the trailing blank line) and its payload."""
    if not fields.get("content-type", "").startswith("application/http"):
        return b"", block
    blank_line = _BLANK_LINE_PATTERN.search(block)
    header_end = blank_line.end() if blank_line else len(block)
    return block[:header_end], block[header_end:]


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields: dict[str, str] = {}
    name = ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields
