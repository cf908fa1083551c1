"""Tests for WARC archives: lossless round trips, file layout, and revisit records."""

import struct
from datetime import datetime

import pyarrow as pa
import pytest
import zstandard

from starmill.llm.warc import ArchiveOptions, fetch_records, read_warc, write_warc
from starmill.llm.warc_format import read_archive
from tests.llm.support import TABLE_SCHEMAS, generate_text, with_conflicting_columns
from tests.support import create_df, to_sorted_tuples

CAPTURE_TIME = datetime(2024, 7, 1)


def generate_site_pages(count):
    template = f"<html><nav>{generate_text('menu', 200)}</nav><p>%s</p></html>"
    return [
        (page_id, f"http://a.example/{page_id}", template % generate_text(page_id, 20))
        for page_id in range(count)
    ]


def archive(spark, folder, pages, **options):
    pages_df = with_conflicting_columns(
        create_df(spark, pages, TABLE_SCHEMAS["pages"]),
        "payload",
        "identity",
        "original",
    )
    return write_warc(
        pages_df.coalesce(1), str(folder), CAPTURE_TIME, ArchiveOptions(**options)
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    # This payload mimics WARC record boundaries and headers.
    spoofed_payload = (
        "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    pages = [
        (1, "http://a.example/é b\r\nPage-ID: 9", spoofed_payload),
        (None, None, "🙂\x00"),
        (-3, "", generate_text(1, 1_500_000)),
    ]
    archive(spark, tmp_path, [*pages, (4, "http://b.example", None)])
    records = {row.page_id: row for row in read_warc(spark, str(tmp_path)).collect()}
    assert all(records[page_id].payload == html.encode() for page_id, _, html in pages)
    assert (
        records[1].url == "http://a.example/é%20b%0D%0APage-ID:%209"
        and records[None].url is None
    )
    assert records[4][2:] == (
        "response",
        None,
        0,
        "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",
        b"",
    )


def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, as_if_large, tmp_path
):
    pages = [(page_id, "u", "often") for page_id in range(30, 10, -1)] + [
        (11, "u", "often"),
        (11, "v", "often"),
    ]
    archive(
        spark,
        tmp_path,
        [*pages, (None, "u", "often"), (2, "u", None), (1, None, ""), (3, "u", "once")],
    )
    records = read_warc(spark, str(tmp_path))
    responses = records.filter("record_type = 'response'").select(
        "page_id", "payload_bytes"
    )
    assert to_sorted_tuples(responses) == [(1, 0), (3, 4), (11, 5), (11, 5)]
    revisits = (
        records.filter("record_type = 'revisit'")
        .groupBy("refers_to", "payload_bytes", "payload")
        .count()
    )
    assert to_sorted_tuples(revisits) == [(1, 0, None, 1), (11, 5, None, 21)]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    index = archive(spark, tmp_path, pages, min_revisit_bytes=3)
    assert to_sorted_tuples(
        index.filter("record_type = 'revisit'").select("page_id")
    ) == [(4,)]


def test_archive_starts_with_dictionary_and_has_one_frame_per_record(spark, tmp_path):
    index = archive(spark, tmp_path, generate_site_pages(400)).collect()
    (file,) = (tmp_path / "archives").iterdir()
    content = file.read_bytes()
    magic, length = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + length])
    )
    frames = [content[row.offset : row.offset + row.length] for row in index]
    records = [
        zstandard.ZstdDecompressor(dictionary).decompress(frame) for frame in frames
    ]
    assert (
        magic == 0x184D2A5D
        and zstandard.get_frame_parameters(frames[0]).dict_id
        == dictionary.dict_id()
        != 0
    )
    assert all(
        record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") for record in records
    )
    assert len(content) < 0.5 * sum(
        len(zstandard.compress(record, 6)) for record in records
    )
    with pytest.raises(ValueError, match="ends within a record"):
        list(read_archive(pa.BufferReader(content[:-5])))


def test_archives_roll_over_at_size_limit_and_support_fetch_by_offset(spark, tmp_path):
    index = archive(
        spark,
        tmp_path,
        generate_site_pages(60),
        archive_bytes=4000,
        training_bytes=6000,
    )
    all_records = read_warc(spark, str(tmp_path))
    assert index.select("archive").distinct().count() > 2 and all_records.count() == 60
    predicate = "page_id % 7 = 0"
    assert to_sorted_tuples(
        fetch_records(index.filter(predicate), str(tmp_path))
    ) == to_sorted_tuples(all_records.filter(predicate))


def test_archive_files_are_independent_of_row_order(spark, tmp_path):
    for name, pages in {
        "one": generate_site_pages(20),
        "other": generate_site_pages(20)[::-1],
    }.items():
        archive(spark, tmp_path / name, pages)
    first, second = (
        {file.name: file.read_bytes() for file in folder.iterdir()}
        for folder in tmp_path.glob("*/archives")
    )
    assert first and first == second
