"""Fuzz tests comparing the parsers with plain Python references on randomly mutated synthetic input."""

import json
import math
import random
import re
from datetime import date, datetime, timedelta, timezone

from tests.builders import at, create_df, collect_records
from tickframe.functions.parsing import parse_number, parse_timestamp
from tickframe.sources.archive import parse_archived_metrics

JSON_PIECES = [
    *"[]{}\",:-+.e0159 \t\n\\'/x\x00\ufeff",
    "null",
    "true",
    "NaN",
    "[]",
    "{}",
    '"7"',
    '"prices":',
    "[3,4],",
]


def mutations(text: str, tokens: list[str], count: int) -> list[str]:
    """Return distinct variants of ``text``, each with one to three random insertions, replacements or deletions."""
    rng, variants = random.Random(11), set()
    for _ in range(count):
        mutated = text
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randrange(len(mutated) + 1)
            token = rng.choice(tokens) if rng.random() < 0.8 else ""
            mutated = (
                mutated[:start]
                + token
                + mutated[start + rng.choice([0, 0, 1, 1, 2, 5]) :]
            )
        variants.add(mutated)
    return sorted(variants)


def parse_json_object(text: str) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def number(value) -> float | None:
    if isinstance(value, str) and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value, re.ASCII
    ):
        value = float(value)
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def parse_datetime(text: str) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?",
        text,
        re.ASCII,
    ):
        return None
    try:
        ts = datetime.fromisoformat(text)
    except ValueError:
        return None
    ts = ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)
    return (
        ts
        if abs(ts.utcoffset()) <= timedelta(hours=18) and text[11:13] != "24"
        else None
    )


def test_archived_metrics_parser_matches_reference(spark):
    valid_json = '{"model_name":"m","rows":24,"accuracy":0.75,"confusion_matrix":[[3,0],[8,13]],"missing_hours_day_D":[0,9]}'
    texts = mutations(valid_json, JSON_PIECES, 8_000)
    file_metadata = {
        "asset": "a",
        "folder_date": date(2024, 3, 10),
        "file_name": "metrics.json",
    }
    files_df = create_df(
        spark,
        [{**file_metadata, "file_path": text, "file_text": text} for text in texts],
        "file_path string, asset string, folder_date date, file_name string, file_text string",
    )

    def is_int_list(values, length=None):
        return (
            type(values) is list
            and all(type(v) is int for v in values)
            and length in (None, len(values))
        )

    for row in collect_records(parse_archived_metrics(files_df)):
        metrics = parse_json_object(row["file_path"])
        assert row["is_readable"] == (metrics is not None), row
        get_field = (metrics or {}).get
        matrix, missing_hours = get_field("confusion_matrix"), get_field(
            "missing_hours_day_D"
        )
        is_valid_matrix = (
            type(matrix) is list
            and len(matrix) == 2
            and all(is_int_list(matrix_row, 2) for matrix_row in matrix)
        )
        assert [
            row[name]
            for name in ("model_name", "n_rows", "accuracy", "fn", "missing_hours_d")
        ] == [
            get_field("model_name") if type(get_field("model_name")) is str else None,
            get_field("rows") if type(get_field("rows")) is int else None,
            (
                None
                if type(get_field("accuracy")) is str
                else number(get_field("accuracy"))
            ),
            matrix[1][0] if is_valid_matrix else None,
            ",".join(map(str, missing_hours)) if is_int_list(missing_hours) else None,
        ], row


def test_timestamp_and_number_parsers_match_reference(spark):
    tokens = [*"0123456789" * 3, *" TZz:.+-eE,fd\n٣"]
    samples = (
        "2024-02-29T23:59:09.123+17:30",
        "2024-03-10 02:30:00",
        "2023-11-30T14:00:50Z",
        "-12.5e10",
        ".5",
    )
    texts = [text for sample in samples for text in mutations(sample, tokens, 4_000)]
    df = create_df(spark, ({"text": text} for text in texts), "text string")
    parsed_df = df.withColumns(
        {"ts": parse_timestamp(df.text), "number": parse_number(df.text)}
    )
    for row in collect_records(parsed_df):
        assert (row["ts"], row["number"]) == (
            parse_datetime(row["text"]),
            number(row["text"]),
        ), row
