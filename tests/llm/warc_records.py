"""Builders for synthetic WARC test records."""

from tests.builders import at

PROFILE = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"


def record(record_id, record_type, url, hour, status, headers=(), body=b"", fields=()):
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    warc_date = "yesterday" if hour is None else at(hour).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc_headers = [
        f"WARC-Type: {record_type}",
        f"warc-record-id: <{record_id}>",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {warc_date}",
        *fields,
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *warc_headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def response(record_id, url, hour, *headers, status=200, body=b"body", fields=()):
    return record(record_id, "response", url, hour, status, headers, body, fields)


def revisit(record_id, url, hour, *headers, fields=(PROFILE + "server-not-modified",)):
    return record(record_id, "revisit", url, hour, 304, headers, fields=fields)
