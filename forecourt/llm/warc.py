"""Read and write Zstandard-compressed WARC archives on any file system that Spark supports."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.arrays import Batches, map_batches, split_batches
from forecourt.llm.tables import prepare_join_side, deduplicate_by_key, materialize
from forecourt.llm.warc_format import (
    EMPTY_FRAME,
    digest_label,
    format_archive,
    format_record,
    parse_archive,
)
from forecourt.operators.skew import join_skewed_groups, repartition_small_scan
from forecourt.sources import files

SUFFIX = ".warc.zst"
PAGE_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
BATCH_BYTES = 4 << 20
RECORD_SCHEMA = (
    "archive string, offset bigint, frame_bytes bigint, headers map<string, string>, "
    "http_headers map<string, string>, payload binary, error string"
)


def _target_uri(page_id: int, url: str | None) -> str:
    return (
        INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else f"{PAGE_URN}{page_id}"
    )


def _format_page_record(
    date: str, page_id: int, url: str | None, payload: bytes, original: dict | None
) -> bytes:
    """Serialize a page as a response record, or as a headers-only revisit record if ``original`` is set."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{PAGE_URN}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page_id, url),
        "WARC-Payload-Digest": digest_label(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{PAGE_URN}{original['page_id']}>",
            "WARC-Refers-To-Target-URI": _target_uri(**original),
            "WARC-Refers-To-Date": date,
        }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return format_record(headers, http_head.encode() + (b"" if original else payload))


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return duplicate pages, each with its ``original``: the page with the same payload and the highest id."""
    candidates = pages.filter(F.octet_length("payload") >= min_bytes)
    digests = materialize(
        candidates.select(
            "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    original = F.max(F.struct("page_id", "url")).alias("original")
    groups = digests.groupBy("digest").agg(F.count("*").alias("size"), original)
    members = join_skewed_groups(
        digests.drop("url"),
        groups,
        ["digest"],
        size="size",
        spread_by="page_id",
        only="size > 1",
    )
    revisits = members.filter("page_id != original.page_id").select(
        "page_id", "original"
    )
    return prepare_join_side(revisits, F.octet_length("original.url"))


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to archives in the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the highest ``page_id`` gets a response record and
    the others get revisit records. Each archive holds about ``archive_bytes`` before compression. A null ``html``
    becomes an empty payload and a missing ``url`` falls back to the record id. Spaces and control characters in
    URLs are percent-encoded.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def build_archives(batches: Batches) -> Iterator[tuple]:
        records, buffered_bytes = [], 0
        for batch in split_batches(batches, "payload"):
            for page in batch.to_pylist():
                records.append(_format_page_record(date, **page))
                buffered_bytes += len(records[-1])
                if buffered_bytes >= archive_bytes:
                    yield ([format_archive(records)],)
                    records, buffered_bytes = [], 0
        if records:
            yield ([format_archive(records)],)

    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = repartition_small_scan(
        deduplicate_by_key(
            pages.select(F.col("page_id").cast("bigint"), "url", payload),
            "page_id",
            "payload",
        )
    )
    pages = pages.join(_find_revisits(pages, min_revisit_bytes), "page_id", "left")
    archives = map_batches(pages, build_archives, "data binary")
    # The text writer copies bytes unchanged and commits each file exactly once, even if its task is retried. The
    # line separator is set to an empty skippable frame, which every Zstandard reader ignores.
    writer = archives.select(F.col("data").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(path, compression="none", lineSep=EMPTY_FRAME.decode())

    file_system, part_glob = files.get_fs_and_path(
        pages.sparkSession, f"{path}/part-*.txt"
    )
    for part_file in file_system.globStatus(part_glob):
        archive_path = part_file.getPath().toString().removesuffix(".txt") + SUFFIX
        if not file_system.rename(
            part_file.getPath(),
            files.get_fs_and_path(pages.sparkSession, archive_path)[1],
        ):
            raise OSError(f"Could not name the archive {archive_path}")


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read the ``*.warc.zst`` files at ``path`` into a DataFrame with one row per record.

    The columns are ``archive``, the frame's ``offset`` and ``frame_bytes``, ``headers`` and ``http_headers`` keyed
    by lowercase name, ``payload`` and ``error``. A frame that can't be decoded, or has invalid headers, length or
    digests, yields a row with an ``error`` and no content, and reading continues. The same applies to a frame that
    decompresses to more than ``max_record_bytes``, which guards against decompression bombs. An empty file yields
    no rows. Each task holds one compressed archive in memory at a time.
    """

    def decode_archives(batches: Batches) -> Iterator[list]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                for record in parse_archive(content.as_py(), max_record_bytes):
                    rows.append((archive_path, *record))
                    buffered_bytes += record.frame_bytes + len(record.payload or b"")
                    if buffered_bytes >= BATCH_BYTES:
                        yield list(zip(*rows))
                        rows, buffered_bytes = [], 0
        yield list(zip(*rows))

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    return map_batches(
        archives.select("path", "content"), decode_archives, RECORD_SCHEMA
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the ``page_id`` from a record id written by ``write_archives``. Return null for any other id."""
    return F.regexp_extract(record_id, f"^<{PAGE_URN}(-?[0-9]+)>$", 1).try_cast(
        "bigint"
    )
