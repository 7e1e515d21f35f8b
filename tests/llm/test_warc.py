import base64
import hashlib
import zlib
from datetime import datetime, timezone

import pytest

from chainframe.llm import warc, warc_format
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    TABLE_SCHEMAS,
    make_df,
    make_edge_case_documents,
    with_conflicting_columns,
)

NOON_UTC = datetime(2024, 5, 6, 12, tzinfo=timezone.utc)


def round_trip_warc(spark, output_dir, rows, **options):
    pages = with_conflicting_columns(
        make_df(spark, rows, TABLE_SCHEMAS["pages"]), "payload", "record_id"
    )
    warc.write_archives(
        warc.build_page_captures(pages, NOON_UTC), str(output_dir), **options
    )
    return warc.resolve_revisits(warc.read_records(spark, str(output_dir)))


def members(archive_dir):
    """Yield each decompressed gzip member of the archives, without using the reader under test."""
    for path in sorted(archive_dir.glob("*.warc.gz")):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (page_id, "http://a.test/é", html)
        for page_id, html in make_edge_case_documents()
    ]
    rows += [(90, "http://a.test/é", "\r\n\r\nWARC/1.1\r\n\0")]
    rows += [(91, "http://a.test/é", "x" * 2**24)]
    result = round_trip_warc(spark, tmp_path / "out", rows, records_per_file=4)
    expected = [(page_id, url, (html or "").encode()) for page_id, url, html in rows]
    actual = collect_sorted_rows(result, "page_id", "url", "payload")
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert result.filter("record_type = 'response'").count() == len(
        {row[2] for row in expected}
    )
    assert result.select("record_id").distinct().count() == len(rows)


def test_revisit_references_response_and_omits_payload(spark, tmp_path):
    rows = [(2, "http://b.test/\r\nPage-ID: 7", "hello"), (1, None, "hello")]
    round_trip_warc(spark, tmp_path / "out", rows)
    response, revisit = sorted(member.decode() for member in members(tmp_path / "out"))
    record_id = response.split("WARC-Record-ID: ")[1].split("\r\n")[0]
    assert response.startswith("WARC/1.1\r\nWARC-Type: response\r\n")
    assert response.endswith("Content-Length: 5\r\n\r\nhello\r\n\r\n")
    assert "hello" not in revisit
    assert {
        "WARC-Payload-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N",
        f"WARC-Refers-To: {record_id}",
        "WARC-Refers-To-Target-URI: about:blank",
        "WARC-Refers-To-Date: 2024-05-06T12:00:00Z",
        "WARC-Target-URI: http://b.test/%0D%0APage-ID: 7",
    } <= set(revisit.split("\r\n"))


def test_small_payloads_remain_responses_until_archives_are_deduplicated(
    spark, tmp_path
):
    rows = [
        (page_id, "u", html)
        for page_id, html in enumerate(["ab", "abc", "ab", "abc", "abc"])
    ]
    result = round_trip_warc(spark, tmp_path / "first", rows, min_bytes=3)
    assert [ref for _, ref in collect_sorted_rows(result, "page_id", "refers_to")] == [
        None,
        None,
        None,
        1,
        1,
    ]
    warc.deduplicate_archives(spark, str(tmp_path / "first"), str(tmp_path / "second"))
    deduplicated = warc.resolve_revisits(
        warc.read_records(spark, str(tmp_path / "second"))
    )
    assert [
        ref for _, ref in collect_sorted_rows(deduplicated, "page_id", "refers_to")
    ] == [None, None, 0, 1, 1]
    assert collect_sorted_rows(
        deduplicated, *warc.CAPTURE_COLUMNS
    ) == collect_sorted_rows(result, *warc.CAPTURE_COLUMNS)


def test_external_archive_with_unresolved_revisit(spark, tmp_path):
    # Synthetic records.
    (tmp_path / "crawl.warc").write_bytes(
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
        b"WARC/1.0\r\nwarc-type:revisit\r\nWARC-Target-URI: a\r\n b\r\n"
        b"WARC-Payload-Digest: sha1:abc\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    result = warc.resolve_revisits(warc.read_records(spark, str(tmp_path)))
    assert collect_sorted_rows(result, "url", "payload_digest", "payload") == [
        ("a b", "ABC", None)
    ]
    with pytest.raises(ValueError, match="revisits"):
        warc.deduplicate_archives(spark, str(tmp_path), str(tmp_path / "out"))


def test_external_revisits_resolve_regardless_of_digest_format(spark, tmp_path):
    # Synthetic records. The first is truncated but declares the digest of the full payload.
    sha1 = hashlib.sha1(b"hello")
    sha256 = hashlib.sha256(b"hello")
    http_headers = "HTTP/1.0 200 OK\nServer: old\n\n"
    records = [
        ("response", f"sha1:{sha1.hexdigest()}", f"{http_headers}hel"),
        ("response", f"sha256:{sha256.hexdigest()}", f"{http_headers}hello"),
        ("revisit", f"sha1:{sha1.hexdigest()}", http_headers),
        ("revisit", f"sha256:{sha256.hexdigest()}", http_headers),
        (
            "revisit",
            f"SHA-256:{base64.b32encode(sha256.digest()).decode().lower()}",
            http_headers,
        ),
    ]
    archive_text = "".join(
        f"WARC/1.1\r\nWARC-Type: {record_type}\r\nPage-ID: {page_id}\r\nWARC-Payload-Digest: {digest}\r\n"
        f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
        for page_id, (record_type, digest, block) in enumerate(records)
    )
    (tmp_path / "crawl.warc").write_bytes(archive_text.encode())
    result = warc.resolve_revisits(warc.read_records(spark, str(tmp_path))).filter(
        "page_id > 1"
    )
    expected = (1, "VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N", b"hello")
    assert (
        collect_sorted_rows(result, "refers_to", "payload_digest", "payload")
        == [expected] * 3
    )


def test_all_null_capture_gets_defaults_for_mandatory_fields(spark, tmp_path):
    column_types = zip(
        warc.CAPTURE_COLUMNS, ["BIGINT", "STRING", "STRING", "BINARY", "BINARY"]
    )
    null_captures = spark.range(2).selectExpr(
        *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in column_types)
    )
    warc.write_archives(null_captures, str(tmp_path / "out"))
    response, revisit = sorted(member.decode() for member in members(tmp_path / "out"))
    assert (
        "WARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Target-URI: about:blank\r\n"
        in response
    )
    assert "WARC-Refers-To-Date: 1970-01-01T00:00:00Z\r\n" in revisit


@pytest.mark.parametrize(
    "damaged", [b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc", b"junk\r\n"]
)
def test_corrupt_archive_raises_error(damaged):
    with pytest.raises(ValueError):
        list(warc_format.decode_records(damaged))
