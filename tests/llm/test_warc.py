import gzip
from collections import Counter
from hashlib import sha1
from random import Random

import pytest

from assayline.llm import queries
from assayline.llm.warc import extract_pages, read_archives, write_archives
from tests.helpers import collect_rows
from tests.llm.corpus import prose, read_sample_rows, table, with_conflicting_columns


def make_gzip_member(payload, level=9):
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


@pytest.mark.usefixtures("skew_paths")
def test_round_trip_preserves_pages_across_split_sizes(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [(n, f"http://a.test/{n}", large_html) for n in range(30)]
    pages += [
        (29, "http://a.test/again", large_html),
        (None, None, large_html),
        (30, "", small_html),
    ]
    pages += [
        (31, "http://a.test/\r\nWARC-Type: x", small_html),
        (32, "u", None),
        (33, "u", ""),
    ]
    pages += [
        (34, "u", prose(1, 40_000)),
        (35, "u", "\r\n\r\nWARC/1.1\r\n\r\n\x1f\x8b\x08"),
    ]
    pages_df = with_conflicting_columns(
        table(spark, "page_id bigint, url string, html string", pages)
    )
    archive_dir = str(tmp_path / "web archives")
    write_archives(pages_df, archive_dir)

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 29, None)
            if page_id in range(29)
            else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *record_fields)
        )
    for split_bytes in (211, 2**30):
        result_df = extract_pages(read_archives(spark, archive_dir, split_bytes)).drop(
            "url"
        )
        assert Counter(collect_rows(result_df)) == Counter(expected)
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)


@pytest.mark.parametrize("split_bytes", [1, 97, 10**6])
def test_ignores_false_gzip_headers_and_reports_corrupt_records_once(
    spark, tmp_path, split_bytes
):
    # The false headers and corruption are synthetic. Level 0 exposes the payload's gzip magic bytes.
    false_headers = (
        b"\x1f\x8b\x08" * 3
        + gzip.compress(b"no record")
        + gzip.compress(b"WARC/1.0\r\nx")
    )
    corrupt_member = bytearray(make_gzip_member(Random(0).randbytes(200)))
    corrupt_member[-6] ^= 1
    members = [
        make_gzip_member(b"a"),
        make_gzip_member(false_headers, level=0),
        corrupt_member,
        make_gzip_member(b"b"),
        make_gzip_member(b"cut off")[:-9],
    ]
    (tmp_path / "mixed.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()

    records_df = read_archives(spark, str(tmp_path), split_bytes)
    assert [
        row[1:] for row in collect_rows(records_df, "offset", "record_type", "payload")
    ] == [
        ("resource", b"a"),
        ("resource", false_headers),
        ("damaged", b""),
        ("resource", b"b"),
        ("damaged", b""),
    ]


def test_round_trip_preserves_sample_page_urls_and_digests(spark, sample_dir):
    pages = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    result_df = queries.archive_round_trip(spark, sample_dir)
    assert collect_rows(result_df, "page_id", "url", "payload_digest") == [
        (page_id, url, sha1(html.encode()).hexdigest()) for page_id, url, html in pages
    ]
