"""WARC 1.1 records in a Zstandard archive: a dictionary in a leading skippable frame, then one frame per record."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import zstandard

# Magic numbers for a Zstandard frame, the first of the 16 skippable frame types, and the dictionary frame.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC_BYTES = struct.pack("<I", FRAME_MAGIC)
SKIPPABLE_HEADER_FORMAT = "<II"
EMPTY_FRAME = struct.pack(SKIPPABLE_HEADER_FORMAT, SKIPPABLE_MAGIC, 0)

VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
BLANK_LINE = b"\r\n\r\n"
HEADER_LINE = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):[ \t]*(.*)", re.DOTALL)
FOLDED_LINE = re.compile(r"\r\n[ \t]+")

DICTIONARY_BYTES = 32 << 10
DICTIONARY_SAMPLES = 256
SAMPLE_BYTES = 4096
READ_BYTES = 16 << 10


class InvalidRecord(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """The record parsed from the frame at ``offset``. Header names are lowercase. An invalid frame has only an ``error``."""

    offset: int
    frame_bytes: int
    headers: Mapping[str, str] = {}
    http_headers: Mapping[str, str] = {}
    payload: bytes | None = None
    error: str | None = None


def digest_label(data: bytes, algorithm: str = "sha1") -> str:
    """Return the digest of ``data`` in WARC's ``algorithm:base32`` format."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, data).digest()).decode()}"


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length to ``headers``."""
    headers = {
        **headers,
        "WARC-Block-Digest": digest_label(block),
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        [VERSIONS[-1], *(f"{name}: {value}" for name, value in headers.items())]
    )
    return b"".join([head.encode(), BLANK_LINE, block, BLANK_LINE])


def format_archive(records: Sequence[bytes], level: int = 3) -> bytes:
    """Compress each record into its own frame, using a shared dictionary if there are enough records to train one."""
    samples = [
        record[:SAMPLE_BYTES]
        for record in records[:: max(len(records) // DICTIONARY_SAMPLES, 1)]
    ]
    dict_size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 20)
    try:
        dictionary = zstandard.train_dictionary(dict_size, samples, k=512, d=8)
    except zstandard.ZstdError:
        dictionary, frames = None, []
    else:
        compressed_dict = zstandard.ZstdCompressor(
            level=level, write_checksum=True
        ).compress(dictionary.as_bytes())
        frames = [
            struct.pack(
                SKIPPABLE_HEADER_FORMAT, DICTIONARY_MAGIC, len(compressed_dict)
            ),
            compressed_dict,
        ]
    compressor = zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_checksum=True
    )
    return b"".join([*frames, *map(compressor.compress, records)])


def _fields(head: bytes, strict: bool) -> tuple[str, dict[str, str]]:
    """Parse a header block into its start line and fields. Values of a repeated field are joined with commas."""
    start_line, *lines = FOLDED_LINE.sub(" ", head.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {}
    for line in lines:
        if match := HEADER_LINE.match(line):
            name = match[1].lower()
            value = match[2].rstrip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        elif strict:
            raise InvalidRecord("malformed header line")
    return start_line, fields


def _check_digest(label: str | None, data: bytes, digest_kind: str) -> None:
    algorithm, _, expected = (label or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise InvalidRecord(f"wrong {digest_kind} digest")


def parse_record(content: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Parse exactly one record into headers, HTTP headers and payload, validating headers, lengths and digests."""
    head, _, rest = content.partition(BLANK_LINE)
    version, headers = _fields(head, strict=True)
    if version not in VERSIONS:
        raise InvalidRecord("no WARC version line")
    if missing := [name for name in REQUIRED_HEADERS if not headers.get(name)]:
        raise InvalidRecord(f"missing header {missing[0]}")
    block = rest[: -len(BLANK_LINE)]
    if not rest.endswith(BLANK_LINE) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise InvalidRecord("the block is not as long as Content-Length says")
    _check_digest(headers.get("warc-block-digest"), block, "block")

    http_headers, payload = {}, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = block.partition(BLANK_LINE)
        http_headers = _fields(http_head, strict=False)[1]
    # Revisit, truncated, segmented and chunked records don't store the exact payload that their digest covers.
    is_partial = (
        headers.keys() & {"warc-truncated", "warc-segment-number"}
        or "transfer-encoding" in http_headers
    )
    if headers["warc-type"] != "revisit" and not is_partial:
        _check_digest(headers.get("warc-payload-digest"), payload, "payload")
    return headers, http_headers, payload


def _decode_frame(
    data: bytes, offset: int, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    stream = decompressor.decompressobj()
    parts = []
    size = 0
    while not stream.eof:
        if not (chunk := data[offset : offset + READ_BYTES]):
            raise InvalidRecord("the archive ends within a frame")
        parts.append(stream.decompress(chunk))
        offset = offset + len(chunk)
        size = size + len(parts[-1])
        if size > max_bytes:
            raise InvalidRecord(f"the frame holds more than {max_bytes} bytes")
    return b"".join(parts), offset - len(stream.unused_data)


def parse_archive(data: bytes, max_record_bytes: int = 1 << 30) -> Iterator[Record]:
    """Yield every record in an archive. Corrupt data yields an error record, and parsing resumes at the next frame."""
    decompressor = zstandard.ZstdDecompressor()
    start = 0
    while start < len(data):
        end = None
        try:
            magic, size = struct.unpack_from(SKIPPABLE_HEADER_FORMAT, data, start)
            if magic & ~0xF != SKIPPABLE_MAGIC:
                content, end = _decode_frame(
                    data, start, decompressor, max_record_bytes
                )
                yield Record(start, end - start, *parse_record(content))
            elif start + len(EMPTY_FRAME) + size > len(data):
                raise InvalidRecord("the archive ends within a skippable frame")
            else:
                end = start + len(EMPTY_FRAME) + size
                if magic == DICTIONARY_MAGIC:
                    dictionary = data[end - size : end]
                    if dictionary.startswith(FRAME_MAGIC_BYTES):
                        dictionary = _decode_frame(
                            dictionary,
                            0,
                            zstandard.ZstdDecompressor(),
                            max_record_bytes,
                        )[0]
                    decompressor = zstandard.ZstdDecompressor(
                        zstandard.ZstdCompressionDict(dictionary)
                    )
        except (InvalidRecord, zstandard.ZstdError, struct.error) as exc:
            end = end or data.find(FRAME_MAGIC_BYTES, start + 1) % (len(data) + 1)
            yield Record(start, end - start, error=str(exc))
        start = end
