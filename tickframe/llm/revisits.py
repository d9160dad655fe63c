"""Resolve "304 Not Modified" revisit records to the content of their original responses.

An as-of join matches each revisit to the latest earlier full response for the same canonical URL. The join sorts only
URLs, timestamps and row ids, using range partitioning so that heavily crawled URLs don't cause skew. Each payload is
shuffled once, to the revisits that need it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.ordering import with_preceding_aggregate
from tickframe.llm.scratch import Scratch, stored
from tickframe.llm.urls import canonical_url
from tickframe.llm.warc import header_value

# Headers that a 304 may update (RFC 9110, 15.4.5). All others describe the stored payload or are connection-specific.
UPDATABLE_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per revisit in ``records`` (the output of ``parse_records``), with its ``outcome``:

    ``other_profile``
        The revisit neither has the server-not-modified profile nor is a 304 without a profile.
    ``malformed``
        The revisit lacks a URL with a host, or a fetch time.
    ``no_earlier_response``
        No complete response with status 200 has the same canonical URL and a strictly earlier fetch time.
    ``validator_mismatch``
        The latest such response, with ties broken by the greatest ``record_id``, fails the check named in
        ``validator``. There is no fallback to older responses.
    ``resolved``
        ``payload`` and ``headers`` come from that response, with the revisit's ``UPDATABLE_HEADERS`` merged in.
        ``validator`` is the strongest matching validator, or null if the revisit provides none.

    Validators are the payload digest, the referenced record, and the ETag (weak comparison if the revisit's is weak) or
    else ``Last-Modified``, as in RFC 9111, 4.3.4. Empty and long payloads pass through unchanged. Duplicate revisits
    produce duplicate rows; duplicate responses don't. Records with a null or any other type are ignored, and input
    without revisits gives an empty result.
    """
    is_response = (
        (F.col("record_type") == "response")
        & (F.col("status") == 200)
        & F.col("is_complete")
    )
    columns = (
        "record_id",
        "url",
        "fetched_at",
        "profile",
        "refers_to",
        "payload_digest",
        "status",
        "headers",
        "payload",
    )
    # Row ids are stable only once materialized. Materializing also avoids parsing the records again.
    indexed_records = stored(
        records.select(
            F.monotonically_increasing_id().alias("row"),
            canonical_url(F.col("url")).alias("canonical_url"),
            F.when(is_response, True)
            .when(F.col("record_type") == "revisit", False)
            .alias("is_response"),
            *columns,
        ),
        "warc-records",
    )
    responses = indexed_records.where("is_response").select(
        F.col("row").alias("response_row"),
        F.struct(
            "record_id", "fetched_at", "payload_digest", "headers", "payload"
        ).alias("response"),
    )
    is_resolved = F.col("outcome") == "resolved"
    return (
        indexed_records.where("NOT is_response")
        .join(_latest_earlier_responses(indexed_records), "row", "left")
        .join(responses, "response_row", "left")
        .withColumns(
            {
                "failed": _strongest_validator(agreeing=False),
                "passed": _strongest_validator(agreeing=True),
            }
        )
        .withColumn(
            "outcome",
            F.when(~_is_not_modified(), "other_profile")
            .when(~_has_url_and_fetch_time(), "malformed")
            .when(F.col("response_row").isNull(), "no_earlier_response")
            .when(F.col("failed").isNotNull(), "validator_mismatch")
            .otherwise("resolved"),
        )
        .select(
            "record_id",
            "url",
            "canonical_url",
            "fetched_at",
            "outcome",
            F.when(
                F.col("response_row").isNotNull(), F.coalesce("failed", "passed")
            ).alias("validator"),
            F.col("response.record_id").alias("response_id"),
            F.col("response.fetched_at").alias("response_fetched_at"),
            F.when(
                is_resolved,
                _merged_headers(F.col("response.headers"), F.col("headers")),
            ).alias("headers"),
            F.when(is_resolved, F.col("response.payload")).alias("payload"),
        )
    )


def _is_not_modified() -> Column:
    return F.coalesce(
        F.col("profile").endswith("/server-not-modified"),
        F.col("status") == 304,
        F.lit(False),
    )


def _has_url_and_fetch_time() -> Column:
    return F.col("canonical_url").isNotNull() & F.col("fetched_at").isNotNull()


def _latest_earlier_responses(indexed_records: DataFrame) -> DataFrame:
    """As-of join each revisit to its latest earlier response, using a running maximum ordered by URL and time."""
    sort_keys = ["canonical_url", "fetched_at", "is_response", "record_id", "row"]
    events = indexed_records.where(
        _has_url_and_fetch_time()
        & (F.col("is_response") | (~F.col("is_response") & _is_not_modified()))
    )
    events = events.select(
        *sort_keys, F.when(F.col("is_response"), F.struct(*sort_keys)).alias("response")
    )
    with Scratch(indexed_records.sparkSession, "revisits") as scratch:
        pairs = (
            with_preceding_aggregate(
                events, sort_keys, "response", F.max, F.greatest, scratch
            )
            .where("NOT is_response AND preceding.canonical_url = canonical_url")
            .select("row", F.col("preceding.row").alias("response_row"))
        )
        return stored(pairs, "revisit-pairs")


def _strongest_validator(agreeing: bool) -> Column:
    """Return the first applicable validator on which revisit and response match, or differ if ``agreeing`` is false."""

    def get_header_pair(name: str) -> tuple[Column, Column]:
        return header_value(F.col("headers"), name), header_value(
            F.col("response.headers"), name
        )

    def get_algorithm(digest: Column) -> Column:
        return F.substring_index(digest, ":", 1)

    digest = F.lower("payload_digest")
    stored_digest = F.lower("response.payload_digest")
    (etag, stored_etag), (modified, stored_modified) = get_header_pair(
        "ETag"
    ), get_header_pair("Last-Modified")
    etags_match = etag.eqNullSafe(stored_etag) | etag.eqNullSafe(
        F.concat(F.lit("W/"), stored_etag)
    )
    checks = {
        "payload_digest": F.when(
            get_algorithm(digest) == get_algorithm(stored_digest),
            digest == stored_digest,
        ),
        "refers_to": F.col("refers_to") == F.col("response.record_id"),
        "etag": F.when(etag.isNotNull(), etags_match),
        "last_modified": F.when(
            etag.isNull() & modified.isNotNull(), modified.eqNullSafe(stored_modified)
        ),
    }
    return F.coalesce(
        *(F.when(is_match == agreeing, name) for name, is_match in checks.items())
    )


def _merged_headers(response_headers: Column, revisit_headers: Column) -> Column:
    updates = F.filter(
        F.coalesce(revisit_headers, F.array()),
        lambda header: F.lower(header["name"]).isin(*UPDATABLE_HEADERS),
    )
    updated_names = F.transform(updates, lambda header: F.lower(header["name"]))
    unchanged = F.filter(
        F.coalesce(response_headers, F.array()),
        lambda header: ~F.array_contains(updated_names, F.lower(header["name"])),
    )
    return F.concat(unchanged, updates)
