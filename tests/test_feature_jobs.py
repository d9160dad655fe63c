"""Tests for the output and idempotency of the jobs that write the feature table."""

import math

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    at,
    data_files,
    create_df,
    hours_since_start,
    append_parquet_file,
    payload,
    ramp,
    random_features,
    collect_records,
    generate_dirty_ticks,
)
from tests.comparing import assert_same_rows
from tickframe.operators import features
from tickframe.operators.audit import diff_features
from tickframe.operators.features import storable_rows
from tickframe.operators.quotes import hourly_quotes
from tickframe.operators.splits import input_names
from tickframe.plans import maintenance
from tickframe.runtime import MAX_DAY_PART_BYTES
from tickframe.schemas import (
    FEATURE_BATCHES_SCHEMA,
    FEATURES_SCHEMA,
    LABEL,
    MODEL_INPUTS,
    TICKS_SCHEMA,
)
from tickframe.sources.tables import feature_table


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "features")


def stored(spark, path):
    return feature_table(spark, path).read()


def ramp_features(spark, n_hours):
    return storable_rows(create_df(spark, ramp(n_hours), TICKS_SCHEMA))


def batch_rows(*entries):
    """Build feature batch rows from ``(batch_id, hour, overrides)`` tuples, using the row ID as the price."""
    template = random_features({"a": 1})[0]
    return [
        {
            **template,
            "row_id": i,
            "batch_id": batch_id,
            "ts": at(hour),
            "price": float(i),
            **overrides,
        }
        for i, (batch_id, hour, overrides) in enumerate(entries)
    ]


def test_catch_up_forward_fills_from_long_before_watermark(spark, tmp_path, path):
    ticks = [
        {**tick, "total_volume": None} if 60 < tick["seq"] < 200 else tick
        for tick in ramp(260)
    ]
    expected_df = storable_rows(create_df(spark, ticks, TICKS_SCHEMA))
    feature_table(spark, path).upsert(expected_df.where(expected_df.ts <= at(205)))
    source_path = append_parquet_file(tmp_path / "in", ticks, TICKS_SCHEMA)
    assert hours_since_start(maintenance.catch_up(spark, source_path, path)) == list(
        range(206, 236)
    )
    assert maintenance.catch_up(spark, source_path, path).isEmpty()
    assert_same_rows(stored(spark, path), expected_df)


def test_older_history_does_not_increase_catch_up_or_forecast_shuffle(
    spark, monkeypatch
):
    tick_counts = []
    original_hourly_quotes = features.hourly_quotes

    def hourly_quotes_spy(ticks_df):
        tick_counts.append(dict(ticks_df.groupBy("asset").count().collect()))
        return original_hourly_quotes(ticks_df)

    monkeypatch.setattr(features, "hourly_quotes", hourly_quotes_spy)
    watermarks_df = create_df(
        spark,
        [{"asset": asset, "mark_ts": at(1950)} for asset in "ab"],
        "asset string, mark_ts timestamp",
    )
    null_volume_ticks = [
        {**tick, "total_volume": None} if tick["seq"] > 40 else tick
        for tick in ramp(2000, "b")
    ]
    for optional_watermarks, n_recent in ((watermarks_df, 122), (None, 73)):
        for first_hour in (1800, 0):
            tick_counts.clear()
            hourly_df = features.recent_hourly_quotes(
                create_df(
                    spark,
                    ramp(2000, "a")[first_hour:] + null_volume_ticks,
                    TICKS_SCHEMA,
                ),
                optional_watermarks,
            )
            assert [counts_by_asset.get("a") for counts_by_asset in tick_counts] == [
                n_recent,
                None,
                None,
            ]
            assert hours_since_start(hourly_df.where("asset = 'b'")) == list(
                range(14, 2000)
            )


def test_audit_detects_and_repairs_missing_orphaned_and_stale_rows(
    spark, tmp_path, path
):
    rows_by_ts = {row["ts"]: row for row in collect_records(ramp_features(spark, 100))}
    rows_by_ts[at(30)] |= {"price": 130 + 1e-9, "ret_1h": math.nan, LABEL: None}
    rows_by_ts[at(31)] |= {
        "ma_6h": rows_by_ts[at(31)]["ma_6h"] + 2e-4,
        "ma_12h": rows_by_ts[at(31)]["ma_12h"] + 1e-4,
    }
    rows_by_ts[at(32)]["ret_6h"] += 5e-7
    rows_by_ts[at(200)] = rows_by_ts.pop(at(60)) | {"ts": at(200)}
    feature_table(spark, path).upsert(
        create_df(spark, rows_by_ts.values(), FEATURES_SCHEMA)
    )
    source_path = append_parquet_file(tmp_path / "ticks", ramp(100) * 2, TICKS_SCHEMA)

    def run_audit(run_name, table_path, repair):
        findings_df = maintenance.audit_features(
            spark, source_path, table_path, str(tmp_path / run_name), repair
        )
        assert_same_rows(spark.read.parquet(str(tmp_path / run_name)), findings_df)
        return [tuple(row.values())[1:] for row in collect_records(findings_df, "ts")]

    expected = [
        (at(30), "stale", f"price,ret_1h,{LABEL}", None, 1),
        (at(31), "stale", "ma_6h", 1, 1),
        (at(60), "missing", None, None, 1),
        (at(200), "orphaned", None, 1, None),
    ]
    assert (
        run_audit(
            "looked",
            append_parquet_file(
                tmp_path / "plain", rows_by_ts.values(), FEATURES_SCHEMA
            ),
            repair=False,
        )
        == expected
    )
    assert run_audit("repaired", path, repair=True) == expected
    assert run_audit("again", path, repair=False) == []
    assert rows_by_ts[at(32)] in collect_records(stored(spark, path))
    assert collect_records(feature_table(spark, path).marks()) == [
        {"asset": "ramp", "mark_ts": at(75), "n_stored": 50}
    ]


def test_audit_with_repair_shuffles_less_than_table_size(spark, tmp_path, path):
    ticks = generate_dirty_ticks({f"asset{i}": 120 for i in range(200)}, odd_share=0)
    missing_tick = next(
        tick
        for tick in ticks
        if tick["ts"] is not None and at(40) < tick["ts"] < at(60)
    )
    ingested_df = create_df(
        spark,
        [
            tick
            for tick in ticks
            if (tick["asset"], tick["ts"])
            != (missing_tick["asset"], missing_tick["ts"])
        ],
        TICKS_SCHEMA,
    )
    feature_table(spark, path).upsert(storable_rows(hourly_quotes(ingested_df)))
    source_path = append_parquet_file(tmp_path / "ticks", ticks, TICKS_SCHEMA)
    table_bytes = sum(file.stat().st_size for file in data_files(path))

    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    findings_df = maintenance.audit_features(
        spark, source_path, path, str(tmp_path / "findings"), repair=True
    )
    assert 0 < get_shuffle_write_bytes() - bytes_before < table_bytes
    assert {row["asset"] for row in collect_records(findings_df)} == {
        missing_tick["asset"]
    }
    assert_same_rows(
        stored(spark, path),
        storable_rows(hourly_quotes(spark.read.parquet(source_path))),
    )


def test_initial_load_does_not_shuffle_prepartitioned_rows(
    spark, path, written_shuffles
):
    feature_table(spark, path).upsert(
        storable_rows(create_df(spark, ramp(200), TICKS_SCHEMA), gathered=True),
        gathered=True,
    )
    assert max(map(len, written_shuffles)) < len(MODEL_INPUTS)
    assert_same_rows(stored(spark, path), ramp_features(spark, 200))


def test_checksums_detect_swapped_values_and_nulls_with_widened_types(spark):
    expected = random_features({"a": 30})
    expected[20] |= {"ret_1h": None}
    rows = [
        row | {"price": expected[{7: 8, 8: 7}.get(i, i)]["price"]}
        for i, row in enumerate(expected)
    ]
    widened_df = create_df(spark, rows, FEATURES_SCHEMA).withColumn(
        LABEL, F.col(LABEL).cast("bigint")
    )
    findings = collect_records(
        diff_features(widened_df, create_df(spark, expected, FEATURES_SCHEMA)), "ts"
    )
    expected_changes = [
        (expected[i]["ts"], name)
        for i, name in ((7, "price"), (8, "price"), (20, "ret_1h"))
    ]
    assert [(row["ts"], row["changed_columns"]) for row in findings] == expected_changes


def test_upsert_batches_writes_valid_rows_and_quarantines_invalid_rows(
    spark, tmp_path, path
):
    feature_table(spark, path).upsert(
        create_df(
            spark,
            [{**r, "price": -1.0} for r in random_features({"a": 3})],
            FEATURES_SCHEMA,
        )
    )
    input_rows = batch_rows(
        (2, 1, {}),
        (1, 1, {}),
        (1, 5, {}),
        (3, 2, {LABEL: -1}),
        (3, 0, {"is_weekend": 2**40}),
        (3, 0, {"ts": None}),
    )
    source_path = append_parquet_file(
        tmp_path / "in", input_rows + input_rows, FEATURE_BATCHES_SCHEMA
    )
    rejects_path = str(tmp_path / "rejects")
    for _ in range(2):
        maintenance.upsert_batches(spark, source_path, path, rejects_path)
        assert [row["price"] for row in collect_records(stored(spark, path), "ts")] == [
            -1,
            0,
            -1,
            2,
        ]
        assert [
            row["row_id"]
            for row in collect_records(spark.read.parquet(rejects_path), "row_id")
        ] == [3, 4, 5]
    assert (
        spark.read.parquet(path).drop("utc_date").dtypes
        == create_df(spark, [], FEATURES_SCHEMA).dtypes
    )


def test_append_batches_advances_watermark_after_each_batch(spark, tmp_path, path):
    feature_table(spark, path).upsert(
        create_df(spark, random_features({"a": 3}), FEATURES_SCHEMA)
    )
    input_rows = batch_rows(
        (2, 4, {}),
        (2, 7, {}),
        (1, 2, {}),
        (1, 6, {}),
        (1, 6, {}),
        (1, 9, {LABEL: None}),
        (3, 7, {}),
    )
    source_path = append_parquet_file(
        tmp_path / "in", input_rows, FEATURE_BATCHES_SCHEMA
    )
    appended_rows = collect_records(
        maintenance.append_batches(spark, source_path, path), "ts"
    )
    assert [(row["ts"], row["batch_id"], row["price"]) for row in appended_rows] == [
        (at(6), 1, 4),
        (at(7), 2, 1),
    ]
    assert maintenance.append_batches(spark, source_path, path).isEmpty()
    assert hours_since_start(stored(spark, path)) == [0, 1, 2, 6, 7]


def test_repair_labels_updates_only_incorrect_labels(spark, path):
    expected_df = ramp_features(spark, 120)
    corrupted_rows = collect_records(expected_df, "ts")
    corrupted_rows[0][LABEL], corrupted_rows[30][LABEL] = 0, None
    feature_table(spark, path).upsert(create_df(spark, corrupted_rows, FEATURES_SCHEMA))
    assert hours_since_start(maintenance.repair_labels(spark, path)) == [26, 56]
    assert maintenance.repair_labels(spark, path).isEmpty()
    assert_same_rows(stored(spark, path), expected_df)


def test_per_day_features_are_exact_and_large_partitions_are_split_on_write(
    spark, path, configure, monkeypatch, written_shuffles
):
    monkeypatch.setattr(features, "_MAX_TASK_QUOTES", 8000)
    configure(MAX_DAY_PART_BYTES, 300_000)
    quotes_df = hourly_quotes(
        create_df(
            spark,
            generate_dirty_ticks({f"asset{i}": 150 for i in range(200)}),
            TICKS_SCHEMA,
        )
    )
    features_df = features.storable_rows_after_watermark(
        quotes_df.selectExpr("*", "timestamp(NULL) AS mark_ts")
    )
    feature_table(spark, path).append(features_df, gathered=True)
    assert collect_records(stored(spark, path), "asset", "ts") == collect_records(
        storable_rows(quotes_df), "asset", "ts"
    )
    assert "asset_part=3of4" in {file.parent.name for file in data_files(path)}
    assert not written_shuffles
