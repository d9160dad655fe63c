"""Tests for parsing exports and archived reports. The malformed inputs are synthetic."""

import json
from datetime import date, datetime, timezone

from tests.builders import create_df, collect_records
from tickframe.sources.archive import parse_archived_metrics, parse_archived_predictions
from tickframe.sources.exports import parse_quotes

EXPORTS_SCHEMA = "line_id long, asset string, ts_text string, price_text string, market_cap_text string, total_volume_text string"
FILES_SCHEMA = "file_path string, asset string, folder_date date, file_name string, file_text string"

# This wall-clock time doesn't exist in the session's time zone.
SAMPLE_TIMESTAMP = datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc)


def parse_column_values(spark, column, raw_values):
    lines = [
        {"line_id": i, "asset": "a", f"{column}_text": text}
        for i, text in enumerate(raw_values)
    ]
    rows = collect_records(
        parse_quotes(create_df(spark, lines + lines, EXPORTS_SCHEMA)), "line_id"
    )
    return {text: row[column] for text, row in zip(raw_values, rows, strict=True)}


def create_archive_df(spark, file_name, *contents):
    metadata = {"asset": "a", "folder_date": date(2024, 3, 10), "file_name": file_name}
    return create_df(
        spark,
        [
            {**metadata, "file_path": f"{i:02d}", "file_text": text}
            for i, text in enumerate(contents)
        ],
        FILES_SCHEMA,
    )


def test_parses_supported_timestamp_formats(spark):
    equivalent_timestamps = [
        "1710037800000",
        "  2024-03-10 02:30:00 ",
        "2024-03-10T02:30:00Z",
        "2024-03-10T02:30:00.000000",
        "2024-03-10T08:15:00.0+05:45",
        "2024-03-09 08:30:00-18:00",
        "2024-03-10 02:30:00-00:00",
    ]
    assert parse_column_values(spark, "ts", equivalent_timestamps) == dict.fromkeys(
        equivalent_timestamps, SAMPLE_TIMESTAMP
    )


def test_invalid_timestamps_parse_to_null(spark):
    invalid_timestamps = [
        None,
        "",
        "today",
        "1710037800",
        "2024-03-10",
        "2024-03-10 02:30",
        "2024-02-30 02:30:00",
        "0000-01-01 00:00:00",
        "2024-03-10 24:00:00",
        "2024-03-10 02:30:60",
        "2024-03-10 02:30:00.1234567",
        "2024-03-10 02:30:00+18:01",
        "2024-03-10 02:30:00+05:60",
        "2024-03-10 02:30:00 UTC",
        "2024-03-10 02:30:00\n",
    ]
    assert parse_column_values(spark, "ts", invalid_timestamps) == dict.fromkeys(
        invalid_timestamps
    )


def test_parses_only_finite_decimal_numbers(spark):
    valid = {
        " +1.5 ": 1.5,
        "-2": -2.0,
        "3.": 3.0,
        ".5": 0.5,
        "1E-9": 1e-9,
        "1e-999": 0.0,
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            ".",
            "NaN",
            "inf",
            "1e999",
            "1,5",
            "1.5k",
            "1d",
            "0x1p3",
            "１２",
            "\t1",
            "9" * 400,
        ]
    )
    assert parse_column_values(spark, "price", [*valid, *invalid]) == valid | invalid


def test_parses_current_and_legacy_prediction_files(spark):
    current_csv = "\r\n".join(
        [
            "timestamp,hour,y_true,y_pred,y_proba_up,price_d,price_d1",
            "2024-03-10 02:30:00,9,1,0,2.5e-1,1e-9,inf",
            "timestamp,hour,y_true,y_pred,y_proba_up,price_d,price_d1",
            "2024-03-10 03:00:00,3,1,0,1.5,1,2",
            "2024-03-10 04:00:00,4,2,0,0.5,1,2",
            "2024-03-10T05:00:00,5,1,0,0.5,1,2",
            "",
            "2024-03-11 00:00:00,0,0,1,1,,2",
            "2024-03-11 01:00:00,1,0",
        ]
    )
    legacy_csv = (
        "timestamp,y_true,y_pred,y_proba_up\n2024-03-10 23:01:46.117,1,1,0.75\n"
    )
    parsed_df = parse_archived_predictions(
        create_archive_df(
            spark, "predictions.csv", current_csv, legacy_csv, None, "", "a,b\n1,2"
        )
    )
    actual_df = parsed_df.select(
        "file_path",
        "line_no",
        "utc_hour",
        "y_proba_up",
        "price_d",
        "price_d1",
        "is_misdated",
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        ("00", 2, 2, 0.25, 1e-9, None, False),
        ("00", 8, 0, 1.0, None, 2.0, True),
        ("01", 2, 23, 0.75, None, None, False),
    ]


def test_parses_current_and_legacy_metrics_files(spark):
    current_metrics = {
        "model_name": "trees",
        "model_version": 7,
        "target_utc_date": "2024-03-10",
        "rows": 24,
        "accuracy": 2 / 3,
        "roc_auc": 1,
        "confusion_matrix": [[3, 0], [8, 13]],
        "missing_hours_day_D": [],
        "missing_hours_day_D_plus_1": [16, 0],
        "generated_at_utc": "2024-03-10T03:30:00.000000+01:00",
    }
    legacy_metrics = {
        "utc_date": "2024-03-09",
        "confusion_matrix": [[1]],
        "roc_auc": None,
    }
    mistyped_metrics = {
        "model_name": 7,
        "model_version": "7",
        "Rows": 1,
        "rows": 2.5,
        "accuracy": True,
        "target_utc_date": 20240310,
        "confusion_matrix": [[1, 2], [3, "4"]],
        "missing_hours_day_D": "1,2",
        "missing_hours_day_D_plus_1": [1, None],
    }
    contents = [
        *map(json.dumps, (current_metrics, legacy_metrics, mistyped_metrics)),
        json.dumps(current_metrics)[:-1],
        "[]",
        "",
        None,
    ]
    rows = collect_records(
        parse_archived_metrics(
            create_archive_df(spark, "metrics.json", *contents)
        ).drop("asset", "folder_date"),
        "file_path",
    )
    non_null_fields = [
        {
            name: value
            for name, value in row.items()
            if value is not None and name != "file_path"
        }
        for row in rows
    ]
    assert non_null_fields[0] == {
        "is_readable": True,
        "model_name": "trees",
        "model_version": 7,
        "target_utc_date": date(2024, 3, 10),
        "n_rows": 24,
        "accuracy": 2 / 3,
        "roc_auc": 1.0,
        "tn": 3,
        "fp": 0,
        "fn": 8,
        "tp": 13,
        "missing_hours_d": "",
        "missing_hours_d1": "16,0",
        "generated_at_utc": SAMPLE_TIMESTAMP,
    }
    assert non_null_fields[1] == {
        "is_readable": True,
        "target_utc_date": date(2024, 3, 9),
    }
    assert non_null_fields[2:] == [{"is_readable": True}] + [{"is_readable": False}] * 4
