"""WARC revisit tests. All records, sites and headers are synthetic, and some are intentionally malformed."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from tests.builders import frame, values
from waitlake.llm.revisits import resolve_revisits
from waitlake.llm.warc import canonical_url, field, read_warc, split_records

REVISIT_PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def make_warc_record(
    name: str, warc_type: str, url: str, second: int, block: bytes, *fields: str
) -> bytes:
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {name}",
        f"WARC-Target-URI: http://example.com/{url}",
        f"WARC-Date: 2024-03-01T10:{second // 60:02}:{second % 60:02}Z",
        *fields,
        f"content-length: {len(block)}",
    ]
    return "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_http_response(status: int, headers: list[str], payload: bytes = b"") -> bytes:
    return (
        "\r\n".join([f"HTTP/1.1 {status} Status", *headers]).encode()
        + b"\r\n\r\n"
        + payload
    )


def full(
    name: str,
    url: str,
    second: int,
    headers: list[str],
    *fields: str,
    payload: bytes | None = None,
) -> bytes:
    block = make_http_response(
        200, headers, name.encode() if payload is None else payload
    )
    return make_warc_record(name, "response", url, second, block, *fields)


def revisit(
    name: str, url: str, second: int, headers: list[str], *fields: str
) -> bytes:
    return make_warc_record(
        name,
        "revisit",
        url,
        second,
        make_http_response(304, headers),
        REVISIT_PROFILE_HEADER,
        *fields,
    )


def resolve_records(spark, records: list):
    records_df = frame(
        spark, "record binary", [(record,) for record in records]
    ).repartition(3)
    return resolve_revisits(
        records_df.withColumns(
            {name: F.lit(0) for name in ["url", "kind", "payload", "length"]}
        )
    )


def test_canonical_urls(spark):
    cases = {
        "HTTPS://user@WWW.Example.com:443/A/b/?z=1&utm_source=x&a=2#top": "example.com/A/b?a=2&z=1",
        "http://example.com": "example.com",
        "http://example.com./?": "example.com",
        "http://example.com:8080/x?gclid=1": "example.com:8080/x",
        "dns:example.com": "dns:example.com",
        None: None,
    }
    urls_df = frame(spark, "url string", [(url,) for url in cases])
    assert dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == cases


def test_reads_records_from_plain_and_gzip_files(spark, tmp_path):
    records = [
        full(f"r{n}", "a", n, [], payload=b"\r\n\r\nWARC/1.1\r\n\xff" * n)
        for n in range(100)
    ]
    (tmp_path / "a crawl").mkdir()
    (tmp_path / "a crawl/one.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[:90]))
    )
    (tmp_path / "two.warc").write_bytes(b"".join(records[90:]) + b"WARC/1.1\r\ncut off")
    (tmp_path / "notes.txt").write_text("no archive")
    expected = [record.removesuffix(b"\r\n\r\n") for record in records] + [
        b"WARC/1.1\r\ncut off"
    ]
    assert [
        record for (record,) in values(read_warc(spark, str(tmp_path)), "record")
    ] == sorted(expected)


def test_corrupt_gzip_members_are_reported_without_losing_valid_records(
    spark, tmp_path
):
    random_bytes = random.Random(0).randbytes
    records = [
        full(f"f{n}", "a", n, [], payload=random_bytes(50_000) + b"\x1f\x8b\x08")
        for n in range(8)
    ]
    members = [bytearray(gzip.compress(record)) for record in records]
    members[1][0] ^= 1
    members[3][30_000] ^= 1
    del members[5][20_000:]
    del members[7][-4:]
    (tmp_path / "damaged.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    (tmp_path / "junk.warc.gz").write_bytes(b"no gzip")
    (tmp_path / "zeros.warc").write_bytes(bytes(5 << 20))

    records_df = read_warc(spark, str(tmp_path))
    intact_df = (
        split_records(records_df)
        .filter("intact")
        .select(field("warc_head", "WARC-Record-ID"))
    )
    assert sorted(record_id for (record_id,) in intact_df.collect()) == [
        "f0",
        "f2",
        "f4",
        "f6",
    ]
    assert values(records_df.filter("record IS NULL"), "file") == [
        ("damaged.warc.gz",)
    ] * 4 + [("junk.warc.gz",)]
    sizes = [
        len(record)
        for (record,) in values(records_df.filter("file = 'zeros.warc'"), "record")
    ]
    assert sum(sizes) == 5 << 20 and max(sizes) <= 2 << 20


def test_revisit_resolution_outcomes(spark):
    etag_1 = ['ETag: "1"']
    etag_2 = ['ETag: "2"']
    last_modified = ["Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"]
    long_payload = b"\xff\x00\r\n\r\n\xc3" * 300_000
    records = [
        *[full("a1", "a", 10, etag_1)] * 2,
        *[revisit("a-respelled", "a/?utm_medium=feed#x", 11, ['etag:W/"1"'])] * 2,
        revisit("a-early", "a", 9, etag_1),
        full("a2", "a", 20, etag_2),
        revisit("a-same-instant", "a", 20, etag_1),
        revisit("a-stale", "a", 21, etag_1),
        make_warc_record("a-error", "response", "a", 22, make_http_response(503, [])),
        full("a-cut", "a", 23, etag_2, "WARC-Truncated: length"),
        make_warc_record("a-304", "response", "a", 24, make_http_response(304, etag_2)),
        revisit("a-bare", "a", 25, []),
        revisit("a-refers", "a", 26, [], "WARC-Refers-To: a2"),
        revisit("a-refers-elsewhere", "a", 27, etag_2, "WARC-Refers-To: a1"),
        make_warc_record(
            "a-by-digest",
            "revisit",
            "a",
            28,
            b"",
            "WARC-Profile: revisit/identical-payload-digest",
        ),
        full("b1", "b", 1, last_modified),
        full(
            "b2",
            "b",
            1,
            last_modified + etag_1,
            "WARC-Payload-Digest: sha1:B",
            "X-Note: naïve",
            payload=long_payload,
        ),
        revisit("b-dated", "b", 2, last_modified),
        revisit("b-etag-decides", "b", 3, last_modified + etag_2),
        revisit("b-other-digest", "b", 4, etag_1, "WARC-Payload-Digest: sha1:C"),
        full("c1", "c", 1, etag_1, payload=b""),
        revisit("c-empty", "c", 2, etag_1),
        revisit("c-undated", "c", 3, etag_1).replace(b"2024-03-01", b"some day"),
        revisit("c-short", "c", 4, etag_1)[:-12],
        None,
        b"",
        b"\xfe not a record",
    ]
    assert values(
        resolve_records(spark, records),
        "record_id",
        "outcome",
        "original_id",
        "payload",
    ) == [
        *[(None, "malformed", None, None)] * 3,
        ("a-304", "resolved", "a2", b"a2"),
        ("a-bare", "unvalidated", "a2", None),
        ("a-early", "no_original", None, None),
        ("a-refers", "resolved", "a2", b"a2"),
        ("a-refers-elsewhere", "mismatch", "a2", None),
        *[("a-respelled", "resolved", "a1", b"a1")] * 2,
        ("a-same-instant", "resolved", "a1", b"a1"),
        ("a-stale", "mismatch", "a2", None),
        ("b-dated", "resolved", "b2", long_payload),
        ("b-etag-decides", "mismatch", "b2", None),
        ("b-other-digest", "mismatch", "b2", None),
        ("c-empty", "resolved", "c1", b""),
        ("c-short", "malformed", None, None),
        ("c-undated", "malformed", None, None),
    ]


def test_only_permitted_headers_are_updated(spark):
    original_headers = [
        "Content-Length: 1",
        "Vary: A",
        "Vary: B",
        "X-Long: one\r\n two",
        'ETag: "1"',
        "Expires: 0",
    ]
    revisit_headers = [
        "content-length: 0",
        "vary: C",
        "Set-Cookie: made-up",
        "Connection: close",
        'ETag: "1"',
    ]
    [row] = resolve_records(
        spark,
        [full("f", "a", 1, original_headers), revisit("r", "a", 2, revisit_headers)],
    ).collect()
    assert row.headers == [
        "Content-Length: 1",
        "X-Long: one two",
        "Expires: 0",
        "vary: C",
        'ETag: "1"',
    ]


@pytest.mark.usefixtures("every_group_is_hot")
def test_skewed_url_is_split_and_matches_brute_force(spark):
    rng = random.Random(0)
    visits = [
        (rng.randrange(600), f"r{n:03}", rng.choice("aaaabc"), rng.random() < 0.04)
        for n in range(300)
    ]
    records = [
        (full if is_full else revisit)(name, url, ts, ['ETag: "1"'])
        for ts, name, url, is_full in visits
    ]
    expected = []
    for ts, name, url, is_full in visits:
        prior_responses = [
            visit for visit in visits if visit[3] and visit[2] == url and visit[0] < ts
        ]
        expected += (
            []
            if is_full
            else [(name, max(prior_responses)[1].encode() if prior_responses else None)]
        )
    assert values(resolve_records(spark, records), "record_id", "payload") == expected


def test_empty_archive_returns_no_revisits(spark):
    assert resolve_records(spark, []).collect() == []
