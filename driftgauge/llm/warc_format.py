"""WARC 1.1 records, and the Zstandard framing that the IIPC specifies for `.warc.zst` files."""

import io
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# The skippable frame that holds a file's dictionary starts with this magic number, followed by the content length.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"

_END_OF_HEADERS = b"\r\n\r\n"


def serialise_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise one uncompressed record, omitting headers whose value is `None`."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _END_OF_HEADERS + block + _END_OF_HEADERS


def extract_http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP message."""
    return block.partition(_END_OF_HEADERS)[2]


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build a file's leading skippable frame, or return empty bytes if there is no dictionary."""
    if not dictionary:
        return b""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(content))
        + content
    )


def create_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor that writes one frame per record, with its size, checksum and dictionary id."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level, dict_data=compression_dict, write_checksum=True
    )


def create_record_decompressor(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor from the file's dictionary, if any, leaving the file positioned at its first record."""
    magic, length = struct.unpack(_FRAME_HEADER_FORMAT, file.read(8).ljust(8))
    if magic != DICTIONARY_FRAME_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = file.read(length)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lower-case name, and content block. One record is in memory at a time."""
    reader = io.BufferedReader(
        create_record_decompressor(file).stream_reader(
            file, read_across_frames=True, closefd=False
        )
    )
    while version := reader.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot start with {version[:20]!r}")
        headers = {}
        while line := reader.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip(" \t")
        block = reader.read(int(headers.get("content-length") or 0))
        if reader.read(len(_END_OF_HEADERS)) != _END_OF_HEADERS:
            raise ValueError(
                f"the WARC record {headers.get('warc-record-id')} is cut short"
            )
        yield headers, block
