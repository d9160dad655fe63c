"""Round-trip tests for WARC files. All records are synthetic, and some are intentionally corrupted."""

import gzip
import itertools
import random

import pytest

from tests.builders import collect_records
from tests.llm.warc_records import response, revisit
from tickframe.llm.revisits import resolve_revisits
from tickframe.llm.warc import parse_records
from tickframe.llm.warc_files import read_warc_files

URL = "http://a.test/"


def write(path, raw_records):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(
        b"".join(
            map(gzip.compress, raw_records) if path.suffix == ".gz" else raw_records
        )
    )


def assert_round_trip(spark, directory, records_by_file):
    rows = collect_records(read_warc_files(spark, str(directory)), "file", "offset")
    assert [
        (row["file"].rpartition("/")[2], row["offset"], row["record"]) for row in rows
    ] == [
        (name, offset, raw)
        for name, raw_records in sorted(records_by_file.items())
        for offset, raw in zip(
            itertools.accumulate(map(len, raw_records), initial=0), raw_records
        )
    ]


def test_records_round_trip_regardless_of_payload_and_input_splits(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 100_000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(1)
    nested_archive = response("inner", URL, 1) * 40
    bodies = [
        b"",
        b"\r\n",
        b"\nWARC/",
        b"\nWARC/\nWARC/1.1\r\n",
        nested_archive,
        rng.randbytes(20_000),
    ]
    records_by_file = {
        name: [
            response(record_id, URL, 1, body=rng.choice(bodies))
            for record_id in range(150)
        ]
        for name in ("a.warc", "b.warc", "c.warc.gz", "d.warc.gz")
    }
    records_by_file["d.warc.gz"].insert(
        70, response("long", URL, 1, body=bytes(9 << 20))
    )
    for name, raw_records in records_by_file.items():
        write(tmp_path / name, raw_records)
    assert_round_trip(spark, tmp_path, records_by_file)


@pytest.mark.parametrize("name", ["a.warc", "a.warc.gz"])
def test_corrupt_record_does_not_affect_other_records(spark, tmp_path, name):
    valid = response("whole", URL, 1)
    truncated = response("cut", URL, 1, body=bytes(300))[:-250] + b"\n"
    raw_records = [
        b"junk\n",
        valid,
        truncated,
        valid,
        valid,
        b"WARC/1.1\r\nno length\r\n\r\n",
        truncated,
        valid,
        valid[:-9],
    ]
    write(tmp_path / name, raw_records)
    assert_round_trip(spark, tmp_path, {name: raw_records})


def test_revisit_resolves_to_response_from_earlier_crawl(spark, tmp_path):
    write(
        tmp_path / "first" / "a.warc.gz",
        [response("old", URL, 1, 'ETag: "1"', body=b"\xff\nWARC/")],
    )
    write(tmp_path / "second" / "a.warc", [revisit("new", URL, 2, 'ETag: "1"')])
    (row,) = collect_records(
        resolve_revisits(parse_records(read_warc_files(spark, str(tmp_path))))
    )
    assert (row["outcome"], row["response_id"], row["payload"]) == (
        "resolved",
        "old",
        b"\xff\nWARC/",
    )


def test_empty_and_non_warc_files_return_no_rows(spark, tmp_path):
    assert_round_trip(spark, tmp_path, {})
    write(tmp_path / "a.warc", [])
    write(tmp_path / "b.warc.gz", [b""])
    write(tmp_path / "index.txt", [response("other", URL, 1)])
    assert_round_trip(spark, tmp_path, {})
