"""Serialize and parse WARC 1.1 records and ``.warc.zst`` frames.

A ``.warc.zst`` file starts with a skippable frame containing a Zstandard dictionary. Each record
follows in its own frame, compressed with that dictionary, which allows random access
(IIPC, "Zstandard Compression for WARC Files 1.0").
"""

from __future__ import annotations

import hashlib
import io
import struct
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# A skippable frame header holds a magic number and a length. This magic number identifies a dictionary frame.
_FRAME_HEADER_FORMAT = "<II"
_DICTIONARY_MAGIC = 0x184D2A5D

# Zstandard requires a minimum sample count and dictionary size, and recommends 100 sample bytes per dictionary byte.
_MIN_SAMPLES = 16
_MIN_DICTIONARY_BYTES = 1024
_SAMPLE_TO_DICTIONARY_RATIO = 100

_HEADER_TERMINATOR = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in web archives."""
    return b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is ``None``."""
    return (
        format_headers("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _HEADER_TERMINATOR
    )


def format_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize the header section of a WARC record or HTTP message."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the next blank line, keyed by lowercase name."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip(" \t")
    return fields


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields and block from a decompressed stream. Malformed records raise ``ValueError``."""
    while version := stream.readline():
        fields = read_headers(stream)
        block = stream.read(int(fields.get("content-length", 0)))
        if (
            not version.startswith(b"WARC/")
            or stream.read(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR
        ):
            raise ValueError("broken or incomplete WARC record")
        yield fields, block


def train_dictionary(
    records: list[bytes], max_bytes: int, level: int
) -> zstandard.ZstdCompressionDict:
    """Train a Zstandard dictionary on the records, scaling its size to the amount of training data."""
    samples = [
        record[start : start + max_bytes]
        for record in records
        for start in range(0, len(record), max_bytes)
    ]
    size = max(
        _MIN_DICTIONARY_BYTES,
        min(max_bytes, sum(map(len, samples)) // _SAMPLE_TO_DICTIONARY_RATIO),
    )
    return zstandard.train_dictionary(
        size, samples * -(-_MIN_SAMPLES // len(samples)), k=256, d=8, level=level
    )


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the file's leading skippable frame, which contains the compressed dictionary."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return (
        struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_MAGIC, len(compressed))
        + compressed
    )


def load_decompressor(source: BinaryIO) -> zstandard.ZstdDecompressor:
    """Return a decompressor for the file's records. ``source`` must be at offset 0 and is left at the first record."""
    magic, length = struct.unpack(
        _FRAME_HEADER_FORMAT, source.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != _DICTIONARY_MAGIC:
        source.seek(0)
        return zstandard.ZstdDecompressor()
    content = source.read(length)
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.decompress(content)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def read_archive(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield all records from an open archive, frame by frame. A truncated frame raises ``ValueError``."""
    decompressor = load_decompressor(source)
    pending = b""
    reader = io.BufferedReader(source, 1024**2)
    while pending := pending or reader.read(io.DEFAULT_BUFFER_SIZE):
        frame = decompressor.decompressobj()
        parts = [frame.decompress(pending)]
        while not frame.eof:
            if not (chunk := reader.read(io.DEFAULT_BUFFER_SIZE)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(chunk))
        pending = frame.unused_data
        yield from read_records(io.BytesIO(b"".join(parts)))
