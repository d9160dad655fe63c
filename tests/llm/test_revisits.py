"""Tests for WARC record parsing and revisit resolution, using synthetic records."""

import random

from pyspark.sql import functions as F

from tests.builders import at, create_df, collect_records
from tests.llm.warc_records import PROFILE, record, response, revisit
from tickframe.llm.revisits import resolve_revisits
from tickframe.llm.urls import canonical_url
from tickframe.llm.warc import parse_records


def resolved(spark, raw_records):
    parsed = parse_records(
        create_df(
            spark,
            ({"record": raw, "head": 1} for raw in raw_records),
            "record binary, head int",
        )
    )
    return collect_records(
        resolve_revisits(
            parsed.withColumns(dict.fromkeys(("row", "outcome", "response"), F.lit(1)))
        )
    )


def test_canonical_urls(spark):
    expected = {
        "HTTPS://user@WWW.Example.org:443/A/b?z=1&utm_source=x&a=2#top": "example.org/A/b?a=2&z=1",
        "http://example.org:80": "example.org/",
        "http://example.org:443/?utm_medium=x&": "example.org:443/",
        "ftp://example.org/a": "ftp://example.org/a",
        "example.org/a": None,
        None: None,
    }
    urls = create_df(spark, ({"url": url} for url in expected), "url string")
    assert dict(urls.select("url", canonical_url(F.col("url"))).collect()) == expected


def test_revisit_inherits_payload_and_updates_only_allowed_headers(spark):
    body = b"\xff\x00\r\n\r\nnot text" * 100_000
    response_headers = [
        "Content-Type: text/é",
        "Content-Length: 9",
        'ETag: "1"',
        "Vary: A",
        "Vary: B",
        "X-Long: one",
        "\ttwo",
    ]
    revisit_headers = [
        "Content-Length: 0",
        'etag: "1"',
        "VARY: C ",
        "Set-Cookie: made=up",
        "Expires: later",
    ]
    url = "http://a.test/?x=1&y=2"
    (row,) = resolved(
        spark,
        [
            response("old", url, 1, *response_headers, body=body),
            revisit("new", "https://A.test?y=2&x=1", 2, *revisit_headers),
        ],
    )
    assert (row["outcome"], row["validator"], row["response_id"]) == (
        "resolved",
        "etag",
        "old",
    )
    assert (row["fetched_at"], row["response_fetched_at"], row["payload"] == body) == (
        at(2),
        at(1),
        True,
    )
    assert [": ".join(header.values()) for header in row["headers"]] == [
        *response_headers[:2],
        "X-Long: one two",
        'etag: "1"',
        "VARY: C",
        "Expires: later",
    ]


def test_validator_matching_and_malformed_records(spark):
    url = "http://a.test/"
    weak_etag_url = "http://weak.test/"
    last_modified = "Last-Modified: then"
    full_response = response(
        "full",
        url,
        10,
        'ETag: "2"',
        last_modified,
        body=b"",
        fields=["WARC-Payload-Digest: sha1:AB"],
    )
    history = [
        response("first", url, 5, 'ETag: "1"'),
        full_response,
        full_response,
        response("also", url, 10),
        response("w", weak_etag_url, 1, 'ETag: W/"1"'),
    ]
    history += [
        response("error", url, 11, status=503),
        response("cut", url, 12, fields=["WARC-Truncated: time"]),
    ]
    history += [
        response("short", url, 13)[:-6],
        None,
        b"",
        b"\xfe\xff",
        record("request", "request", url, 14, 200),
    ]
    cases = {
        ("resolved", "etag"): [
            (url, 20, 'ETag: "2"', "Last-Modified: other"),
            (url, 20, 'ETag: W/"2"'),
            (weak_etag_url, 2, 'ETag: W/"1"'),
        ],
        ("resolved", "last_modified"): [(url, 20, last_modified)],
        ("resolved", None): [(url, 20)],
        ("validator_mismatch", "etag"): [
            (url, 20, 'ETag: "1"'),
            (url, 10, 'ETag: "2"'),
            (weak_etag_url, 2, 'ETag: "1"'),
        ],
        ("validator_mismatch", "last_modified"): [
            (url, 20, "Last-Modified: other"),
            (weak_etag_url, 2, last_modified),
        ],
        ("no_earlier_response", None): [(url, 5, 'ETag: "1"'), ("http://b.test/", 20)],
        ("malformed", None): [(url, None), ("nowhere", 20)],
    }
    expected = [result for result, group in cases.items() for _ in group]
    revisits = [
        revisit(record_id, *case)
        for record_id, case in enumerate(
            case for group in cases.values() for case in group
        )
    ]
    for field, result in {
        "WARC-Payload-Digest: SHA1:ab": ("resolved", "payload_digest"),
        "WARC-Payload-Digest: sha256:CD": ("resolved", None),
        "WARC-Payload-Digest: sha1:CD": ("validator_mismatch", "payload_digest"),
        "WARC-Refers-To: <first>": ("validator_mismatch", "refers_to"),
        PROFILE + "identical-payload-digest": ("other_profile", None),
    }.items():
        revisits.append(revisit(len(revisits), url, 20, fields=[field]))
        expected.append(result)

    rows = resolved(spark, [*history, *revisits, revisits[0]])
    assert len(rows) == len(revisits) + 1
    assert {
        int(row["record_id"]): (row["outcome"], row["validator"]) for row in rows
    } == dict(enumerate(expected))
    assert all(
        (row["payload"] is not None) == (row["outcome"] == "resolved") for row in rows
    )


def test_asof_join_finds_latest_prior_response_across_range_partitions(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(1)
    urls = ["http://hot.test/"] * 30 + [
        f"http://a.test/{number}" for number in range(15)
    ]
    responses, revisits = (
        [(f"{n}-{i}", rng.choice(urls), rng.randrange(50)) for i in range(n)]
        for n in (12, 400)
    )
    rows = resolved(
        spark,
        [
            *(response(*args) for args in responses),
            *(revisit(*args) for args in revisits),
        ],
    )
    assert {row["record_id"]: row["response_id"] for row in rows} == {
        record_id: max(
            (
                (h, response_id)
                for response_id, u, h in responses
                if u == url and h < hour
            ),
            default=(0, None),
        )[1]
        for record_id, url, hour in revisits
    }


def test_empty_input_returns_no_rows(spark):
    assert resolved(spark, []) == []
