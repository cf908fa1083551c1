"""Write and read web pages as dictionary-compressed WARC files.

Each task writes its own archives. It trains a Zstandard dictionary on an archive's first records,
stores it at the start of the file, and uses it to compress each record independently. This keeps
records addressable by offset while storing their shared markup and headers only once.

Payloads are deduplicated: one copy is stored and the duplicates become revisit records. Duplicates
are detected from digests alone. The pages themselves are shuffled only if the table of duplicate
payloads is too large to broadcast, in which case skewed keys are spread across partitions.

An archive's name and contents depend only on its rows, so task retries are idempotent.
The ``index``, which Spark commits last, stores the location of every record.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmill.llm.arrays import CHUNK_BYTES, Batches, iter_chunks
from starmill.llm.frames import low_disk_usage, utf8_bytes
from starmill.llm.warc_format import (
    build_dictionary_frame,
    format_headers,
    format_record,
    load_decompressor,
    payload_digest,
    read_archive,
    read_headers,
    read_records,
    train_dictionary,
)
from starmill.operators.joins import spread_join
from starmill.storage.locations import Location
from starmill.storage.scratch import ScratchScope
from starmill.storage.task_files import AtomicFileWriter, open_file

# The WARC profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Records require a target URI, so pages without a URL get this placeholder.
_PLACEHOLDER_URI = "about:invalid"
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_ROW_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class ArchiveOptions:
    """Deduplication, file size and compression options for WARC archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. The writer rolls over to a new archive
    after ``archive_bytes``. Each archive's dictionary is at most ``dictionary_bytes`` and is trained on
    its first ``training_bytes`` of records; the choice of sample affects only the file size.
    """

    min_revisit_bytes: int = 0
    archive_bytes: int = 1024**3
    dictionary_bytes: int = 110 * 1024
    training_bytes: int = 11 * 1024**2
    level: int = 6


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    options: ArchiveOptions = ArchiveOptions(),
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``), and return the index.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads, the
    one with the lowest id is written as a response and the rest as revisits of it. Ties are broken by
    URL, null ids sort last, and exact duplicates of a response's row are also responses. Whitespace
    and control characters in URLs are percent-encoded. A naive ``captured_at`` is treated as UTC.
    Pages are never truncated and other columns are ignored. Empty input produces no archives and an
    empty index. ``folder`` must not already contain a collection.

    The index has ``page_id``, ``url``, ``record_type``, ``archive``, and the frame's ``offset`` and ``length``.
    """
    spark = pages.sparkSession
    archive_dir = Location(spark, f"{folder}/archives")
    archive_dir.make_folder()
    date = f"{captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at:%Y-%m-%dT%H:%M:%SZ}"
    # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
    payloads = pages.select(
        F.col("page_id").cast("bigint"), "url", utf8_bytes("html").alias("payload")
    )
    payloads = payloads.withColumn("identity", F.sha2("payload", 256))
    page_key = F.struct(F.col("page_id").isNull().alias("nameless"), "page_id", "url")
    candidates = payloads.where(
        F.length("payload") >= options.min_revisit_bytes
    ).select("identity", page_key.alias("page"))
    groups = candidates.groupBy("identity").agg(
        F.min("page").alias("original"), F.count("*").alias("pages")
    )
    with low_disk_usage(spark), ScratchScope(spark) as scratch:
        originals = scratch.keep(groups.where(F.col("pages") > 1).drop("pages"))
        joined_df = spread_join(
            payloads, originals, ["identity"], ["page_id", "url"], "left"
        )
        sorted_df = joined_df.sortWithinPartitions("page_id", "url", "identity")
        original = F.when(F.col("original") != page_key, F.col("original")).alias(
            "original"
        )
        writer = partial(_write_archives, archive_dir.uri, date, options)
        index = sorted_df.select("page_id", "url", "payload", original).mapInArrow(
            writer, from_arrow_schema(_INDEX_SCHEMA)
        )
        index.write.parquet(f"{folder}/index")
    return spark.read.schema(index.schema).parquet(f"{folder}/index")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all response and revisit records from the folder's archives, without using the index.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page
    id), ``payload_bytes`` and ``payload_digest`` (both of the full payload) and ``payload`` (null
    for a revisit). A corrupt archive or a payload digest mismatch fails the job.
    """
    files = spark.read.format("binaryFile").load(
        f"{folder}/archives", pathGlobFilter="*.warc.zst"
    )
    return files.select("path").mapInArrow(
        lambda batches: _to_record_batches(_scan_archives(batches), _RECORD_SCHEMA),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def fetch_records(index: DataFrame, folder: str) -> DataFrame:
    """Read only the records referenced by the given index rows, with the same schema as ``read_warc``."""
    archive_dir = Location(index.sparkSession, f"{folder}/archives").uri
    entries = index.select("archive", "offset", "length").sortWithinPartitions(
        "archive", "offset"
    )
    return entries.mapInArrow(
        lambda batches: _to_record_batches(
            _fetch_indexed_records(archive_dir, batches), _RECORD_SCHEMA
        ),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _write_archives(
    folder: str, date: str, options: ArchiveOptions, batches: Batches
) -> Batches:
    records = (_build_page_record(date, **page) for page in _rows(batches))
    for archive_number in count():
        training_records = list(_take_until_size(records, options.training_bytes))
        if not training_records:
            return
        name = (
            f"part-{TaskContext.get().partitionId():07d}-{archive_number:03d}.warc.zst"
        )
        yield from _to_record_batches(
            _write_archive(folder, name, date, options, training_records, records),
            _INDEX_SCHEMA,
        )


def _write_archive(
    folder: str,
    name: str,
    date: str,
    options: ArchiveOptions,
    training_records: list[tuple[dict, bytes]],
    remaining_records: Iterator[tuple[dict, bytes]],
) -> Iterator[dict]:
    """Write all training records, then remaining records until the archive is full, and yield their index rows."""
    dictionary = train_dictionary(
        [record for _, record in training_records],
        options.dictionary_bytes,
        options.level,
    )
    compressor = zstandard.ZstdCompressor(
        options.level, dictionary, write_checksum=True
    )
    with AtomicFileWriter(f"{folder}/{name}") as sink:
        offset = sink.write(
            build_dictionary_frame(dictionary)
            + compressor.compress(_build_warcinfo_record(name, date))
        )
        for n_written, (entry, record) in enumerate(
            chain(training_records, remaining_records), 1
        ):
            length = sink.write(compressor.compress(record))
            yield {**entry, "archive": name, "offset": offset, "length": length}
            offset += length
            if offset >= options.archive_bytes and n_written >= len(training_records):
                break


def _take_until_size(
    records: Iterator[tuple[dict, bytes]], size: int
) -> Iterator[tuple[dict, bytes]]:
    for entry, record in records:
        yield entry, record
        if (size := size - len(record)) <= 0:
            return


def _build_warcinfo_record(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        fields, b"software: starmill\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> tuple[dict, bytes]:
    digest = payload_digest(payload)
    record_type = "revisit" if original else "response"
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _to_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _to_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    headers = format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    record = format_record(fields, headers if original else headers + payload)
    return {"page_id": page_id, "url": url, "record_type": record_type}, record


def _record_id(*key_parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, ascii(key_parts)).urn}>"


def _to_target_uri(url: str | None) -> str:
    return (
        _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url)
        if url
        else _PLACEHOLDER_URI
    )


def _scan_archives(batches: Batches) -> Iterator[dict]:
    for file in _rows(batches):
        with open_file(file["path"]) as source:
            yield from _parse_pages(read_archive(source))


def _fetch_indexed_records(folder: str, batches: Batches) -> Iterator[dict]:
    for name, entries in groupby(_rows(batches), itemgetter("archive")):
        with open_file(f"{folder}/{name}") as source:
            decompressor = load_decompressor(source)
            for entry in entries:
                record = decompressor.decompress(
                    source.read_at(entry["length"], entry["offset"])
                )
                yield from _parse_pages(read_records(io.BytesIO(record)))


def _parse_pages(records: Iterable[tuple[dict[str, str], bytes]]) -> Iterator[dict]:
    for fields, block in records:
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        message = io.BytesIO(block)
        headers = read_headers(message)
        payload = message.read() if fields["warc-type"] == "response" else None
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if payload is not None and payload_digest(payload) != digest:
            raise ValueError(
                f"the payload of record {fields['warc-record-id']} does not match its digest"
            )
        yield {
            "page_id": int(fields["page-id"]) if "page-id" in fields else None,
            "url": (
                None
                if fields["warc-target-uri"] == _PLACEHOLDER_URI
                else fields["warc-target-uri"]
            ),
            "record_type": fields["warc-type"],
            "refers_to": (
                int(fields["refers-to-page-id"])
                if "refers-to-page-id" in fields
                else None
            ),
            "payload_bytes": (
                int(headers["content-length"]) if payload is None else len(payload)
            ),
            "payload_digest": digest,
            "payload": payload,
        }


def _rows(batches: Batches) -> Iterator[dict]:
    return chain.from_iterable(chunk.to_pylist() for chunk in iter_chunks(batches))


def _to_record_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload") or b"")
        if buffered_bytes >= CHUNK_BYTES or len(buffer) >= _ROW_BATCH_SIZE:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
