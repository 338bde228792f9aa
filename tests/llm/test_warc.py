"""Tests for writing and reading WARC archives. All pages, URLs and corrupt data are synthetic."""

import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from rotorlens.errors import MissingInputError, UnusableDataError
from rotorlens.llm import warc, warc_format
from tests.llm.support import documents, encoded, prose, with_conflicting_columns
from tests.support import assert_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
PAGE_TEMPLATE = f"<html><nav>{prose(200, 'menu')}</nav><p>{{}}</p><footer>{prose(100, 'footer')}</footer></html>"


def round_trip(spark, rows, output_dir, **options):
    pages = with_conflicting_columns(
        documents(spark, rows, PAGES_SCHEMA), "payload", "content", "original"
    )
    warc.write_archives(pages, str(output_dir), **options)
    return warc.resolve_revisits(warc.read_records(spark, str(output_dir)), "payload")


def test_only_large_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, either_join
):
    large, small = "é" * 500, "x" * 999
    rows = [(1, large, 30), (30, large, None), (4, large, 30), (5, f"{large}!", None)]
    rows += [(2, small, None), (3, small, None)]
    actual = round_trip(
        spark,
        [(i, f"http://example.com/{i}", html) for i, html, _ in rows],
        tmp_path / "out",
    )
    assert_rows(
        actual.select("page_id", "record_type", "refers_to", "payload"),
        [
            (i, "revisit" if original_id else "response", original_id, encoded(html))
            for i, html, original_id in rows
        ],
    )


def test_archive_has_a_leading_dictionary_and_a_frame_per_record(spark, tmp_path):
    rows = [
        (i, f"http://example.com/{i}", PAGE_TEMPLATE.format(prose(50, i)))
        for i in range(600)
    ]
    captured_at = datetime(2025, 3, 3, 12, tzinfo=UTC)
    actual = round_trip(
        spark, rows, tmp_path / "out", captured_at=captured_at, archive_bytes=300_000
    )
    assert_rows(actual.selectExpr("page_id", "url", "string(payload)"), rows)
    files = list((tmp_path / "out").glob("*.warc.zst"))
    assert len(files) >= 6

    content = max((file.read_bytes() for file in files), key=len)
    magic, length = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + length])
    )
    remaining, records = content[8 + length :], []
    while remaining != warc_format.EMPTY_SKIPPABLE_FRAME:
        header = zstandard.get_frame_parameters(remaining)
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        records.append(decompressor.decompress(remaining))
        assert (header.dict_id, header.content_size) == (
            dictionary.dict_id(),
            len(records[-1]),
        ) and header.has_checksum
        remaining = decompressor.unused_data
    assert records[0].startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    for warc_header, _, block in (record.partition(b"\r\n\r\n") for record in records):
        assert (
            warc_header.endswith(b"Content-Length: %d" % (len(block) - 4))
            and b"WARC-Date: 2025-03-03T12:00:00Z" in warc_header
        )
    assert len(content) < sum(len(zstandard.compress(record)) for record in records) / 2


def test_round_trip_handles_edge_cases(spark, tmp_path):
    long_text = prose(300_000, 1)
    injection_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"
    url = "http://example.com/"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, f"{url}ü x\r\nWARC-Type: revisit", injection_payload),
        (None, url, long_text),
    ]
    rows += [
        (4, f"{url}a", long_text),
        (4, f"{url}b", long_text),
        (4, f"{url}b", long_text),
    ]
    assert_rows(
        round_trip(spark, rows, tmp_path / "out").selectExpr(
            "page_id", "url", "record_type", "string(payload)"
        ),
        [
            (1, "about:blank", "response", ""),
            (2, "about:blank", "response", ""),
            (
                3,
                f"{url}%C3%BC%20x%0D%0AWARC-Type:%20revisit",
                "response",
                injection_payload,
            ),
            (None, url, "revisit", long_text),
            (4, f"{url}a", "revisit", long_text),
            *[(4, f"{url}b", "response", long_text)] * 2,
        ],
    )


def test_write_overwrites_archives_even_with_empty_input(spark, tmp_path):
    assert round_trip(spark, [(1, "a", "b")], tmp_path / "out").count() == 1
    assert round_trip(spark, [], tmp_path / "out").isEmpty()
    with pytest.raises(MissingInputError):
        warc.read_records(spark, str(tmp_path / "absent"))


def test_corrupt_archive_raises_error_with_file_name(spark, tmp_path):
    record = warc_format.build_page_record(
        warc_format.Capture(1, "a", "2025-03-03T12:00:00Z", ""), encoded(PAGE_TEMPLATE)
    )
    content = warc_format.pack_archive([record], "2025-03-03T12:00:00Z", 3)
    for corrupted in (
        content[:-20],
        content[:-20] + bytes(20),
        zstandard.compress(record[:-9]),
        b"junk",
    ):
        with pytest.raises((UnusableDataError, zstandard.ZstdError)):
            list(warc_format.unpack_archive(corrupted))
    (tmp_path / "cut.warc.zst").write_bytes(content[:-20])
    with pytest.raises(PythonException, match="cut.warc.zst"):
        warc.read_records(spark, str(tmp_path)).collect()
