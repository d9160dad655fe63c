"""Tests for table growth: splitting day partitions, compacting small files and maintaining high-water marks."""

import math
import random
from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    at,
    data_files,
    create_df,
    append_parquet_file,
    ramp,
    random_features,
    collect_records,
)
from tests.comparing import assert_same_rows
from tests.stopping import SimulatedCrash, stopping_at, unreadable
from tickframe.operators.marks import high_water_marks
from tickframe.plans.maintenance import compact_features
from tickframe.runtime import MAX_DAY_PART_BYTES
from tickframe.schemas import (
    FEATURES_SCHEMA,
    KEY_COLUMNS,
    STRING,
    TICKS_SCHEMA,
    build_schema,
)
from tickframe.sources.folders import Folder
from tickframe.sources.layout import MAX_SMALL_FILES, grow_part_count, shrink_part_count
from tickframe.sources.tables import (
    DatePartitionedTable,
    KeyedTable,
    IncompleteWriteError,
    feature_table,
    read_features,
)

FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (8, 9, 10))


def generate_multi_asset_ticks(assets: range, hours: range) -> list[dict]:
    """Generate hourly ticks for each asset, taking about 20 bytes per row on disk."""
    rng = random.Random(assets.start)
    ticks = (
        tick
        for asset_id in assets
        for tick in ramp(hours.stop, f"asset{asset_id}")[hours.start :]
    )
    return [
        tick | {"price": rng.random(), "market_cap": rng.random()} for tick in ticks
    ]


def write_hourly_files(folder: Path, rows: list[dict], schema=FEATURES_SCHEMA) -> str:
    """Write a table with one file per hour to simulate appends from an external writer."""
    for hour in sorted({row["ts"] for row in rows}):
        append_parquet_file(
            folder / f"utc_date={hour.date()}",
            [row for row in rows if row["ts"] == hour],
            schema,
        )
    return str(folder)


@pytest.fixture
def table(spark, tmp_path, configure):
    """Create a table seeded with a single row."""
    configure(MAX_DAY_PART_BYTES, 20_000)
    table = KeyedTable(spark, str(tmp_path / "table"), TICKS_SCHEMA, KEY_COLUMNS)
    table.upsert(create_df(spark, ramp(1), TICKS_SCHEMA))
    return table


def test_grow_and_shrink_part_count():
    assert [
        grow_part_count(1, n_bytes, 100) for n_bytes in (0, 100, 101, 200, 201, 10**6)
    ] == [1, 1, 4, 4, 8, 2**15]
    assert [grow_part_count(8, n_bytes, 100) for n_bytes in (1, 800, 801)] == [8, 8, 32]
    assert [
        shrink_part_count(8, n_bytes, 100) for n_bytes in (0, 199, 200, 799, 800, 10**6)
    ] == [1, 1, 2, 4, 8, 8]


def test_partitions_split_as_they_grow_and_upsert_rewrites_one_part(spark, table):
    (first_file,), rows = data_files(table.path), ramp(1)
    part_counts = []
    for assets, hours in (
        (range(5), range(24, 72)),
        (range(5, 60), range(24, 48)),
        (range(60, 400), range(24, 48)),
    ):
        rows += generate_multi_asset_ticks(assets, hours)
        table.append(
            create_df(spark, generate_multi_asset_ticks(assets, hours), TICKS_SCHEMA)
        )
        part_counts.append(
            list(map(table.layout(table.days()).n_parts, (FIRST, SECOND, THIRD)))
        )
    assert (
        part_counts[:2] == [[1, 1, 1], [1, 4, 1]]
        and part_counts[2][::2] == [1, 1]
        and part_counts[2][1] >= 16
    )
    assert first_file.name in {file.name for file in data_files(table.path)}

    files_before, rows[-1] = data_files(table.path), rows[-1] | {"price": -1.0}
    table.upsert(create_df(spark, rows[-1:], TICKS_SCHEMA))
    (old_file,), (new_file,) = (
        files_before - data_files(table.path),
        data_files(table.path) - files_before,
    )
    assert old_file.parent == new_file.parent and new_file.stat().st_size < 20_000
    assert_same_rows(
        spark.read.parquet(table.path).select(*TICKS_SCHEMA.names),
        create_df(spark, rows, TICKS_SCHEMA),
    )
    assert table.read_beside(
        create_df(spark, rows[-1:], TICKS_SCHEMA)
    ).inputFiles() == [f"file://{new_file}"]


def test_rewrite_moves_all_rows_between_split_partitions(spark, table):
    moved_rows = generate_multi_asset_ticks(range(60), range(71, 72))
    unchanged_rows = generate_multi_asset_ticks(range(60), range(48, 71))
    table.append(
        create_df(
            spark,
            generate_multi_asset_ticks(range(60), range(24, 48)) + unchanged_rows,
            TICKS_SCHEMA,
        )
    )
    assert table.layout([SECOND, THIRD]).counts == {SECOND: 4, THIRD: 4}
    table.rewrite([SECOND], lambda df: create_df(spark, moved_rows, TICKS_SCHEMA))
    moved_rows[0]["price"] = -1.0
    table.upsert(create_df(spark, moved_rows[:1], TICKS_SCHEMA))
    assert_same_rows(
        table.read(),
        create_df(spark, ramp(1) + moved_rows + unchanged_rows, TICKS_SCHEMA),
    )


@pytest.mark.parametrize(
    "point",
    [
        (Folder, "move_to", 3),
        (DatePartitionedTable, "_overwrite", 1),
        (Folder, "remove", 2),
    ],
    ids=[
        "while undivided days get their part",
        "after the day is divided",
        "while the stage is removed",
    ],
)
def test_crash_during_first_partition_split_causes_no_data_loss_or_duplicates(
    spark, table, point
):
    existing_rows = generate_multi_asset_ticks(range(3), range(24, 72))
    new_rows = generate_multi_asset_ticks(range(3, 60), range(24, 49))
    table.append(create_df(spark, existing_rows, TICKS_SCHEMA))
    with stopping_at(*point), pytest.raises(SimulatedCrash):
        table.append(create_df(spark, new_rows, TICKS_SCHEMA))
    reopened = KeyedTable(spark, table.path, TICKS_SCHEMA, KEY_COLUMNS).for_writing()
    assert reopened.layout([SECOND]).n_parts(SECOND) == 4
    assert_same_rows(
        spark.read.parquet(table.path).select(*TICKS_SCHEMA.names),
        create_df(spark, ramp(1) + existing_rows + new_rows, TICKS_SCHEMA),
    )


def test_repeated_appends_keep_file_count_bounded(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TICKS_SCHEMA, KEY_COLUMNS)
    rows = generate_multi_asset_ticks(range(50), range(1))
    for row in rows:
        table.append(create_df(spark, [row], TICKS_SCHEMA))
        assert len(data_files(table.path)) <= MAX_SMALL_FILES
    assert_same_rows(table.read(), create_df(spark, rows, TICKS_SCHEMA))


def test_compaction_preserves_rows_and_skips_compacted_partitions(spark, tmp_path):
    rows = [row | {"note": "extra"} for row in random_features({"a": 49, "b": 30})]
    rows[0] |= {
        "price": math.nan,
        "ret_1h": -math.inf,
        "ma_6h": None,
        "label_up_24h": None,
    }
    schema = build_schema(
        **{field.name: field.dataType for field in FEATURES_SCHEMA}, note=STRING
    )
    path = write_hourly_files(tmp_path, rows, schema)
    n_bytes = sum(file.stat().st_size for file in data_files(path))
    already_compacted = data_files(f"{path}/utc_date={THIRD}")

    report = collect_records(compact_features(spark, path), "utc_date")
    assert [(day["files_before"], day["files_after"]) for day in report] == [
        (24, 1),
        (24, 1),
        (1, 1),
    ]
    assert sum(day["bytes_before"] for day in report) == n_bytes
    assert_same_rows(read_features(spark, path), create_df(spark, rows, schema))
    files = data_files(path)
    compact_features(spark, path)
    assert already_compacted < files == data_files(path) and len(files) == 3
    assert compact_features(spark, str(tmp_path / "_absent")).isEmpty()


def test_interrupted_compaction_recovers_on_rerun_and_table_accepts_writes(
    spark, tmp_path
):
    rows = random_features({"a": 40})
    table = feature_table(spark, write_hourly_files(tmp_path, rows[:30]))
    with stopping_at(Folder, "write_text", 1), pytest.raises(SimulatedCrash):
        compact_features(spark, table.path)
    # Simulate a crash after Spark deletes a partition's old files but before it commits the new one.
    for file in data_files(f"{table.path}/utc_date={FIRST}"):
        file.unlink()
    with pytest.raises(IncompleteWriteError):
        table.read()
    assert [
        day.files_after for day in compact_features(spark, table.path).collect()
    ] == [1, 1]

    rows[3]["price"] = -1.0
    table.append(create_df(spark, rows[30:], FEATURES_SCHEMA))
    table.upsert(create_df(spark, rows[3:4], FEATURES_SCHEMA))
    assert_same_rows(table.read(at(0), at(48)), create_df(spark, rows, FEATURES_SCHEMA))
    assert collect_records(table.marks()) == [
        {"asset": "a", "mark_ts": at(39), "n_stored": 40}
    ]


@pytest.mark.parametrize("target_bytes", [12_000, 60_000, 10**7])
def test_compaction_of_split_partition_respects_target_file_size(
    spark, table, target_bytes
):
    rows = ramp(1)
    for hours in (
        range(24, 44),
        range(44, 45),
        range(45, 46),
        range(46, 47),
        range(47, 48),
    ):
        rows += generate_multi_asset_ticks(range(200), hours)
        table.append(
            create_df(
                spark, generate_multi_asset_ticks(range(200), hours), TICKS_SCHEMA
            )
        )
    before, after = table.compact(target_bytes, first_day=SECOND)[SECOND]
    files = data_files(table.path)
    assert (
        after.n_files
        == len(files) - 1
        <= 1 + 2 * before.n_bytes / target_bytes
        < before.n_files
    )
    assert max(file.stat().st_size for file in files) < 2 * target_bytes
    table.compact(target_bytes)
    assert data_files(table.path) == files

    rows[-1]["price"] = -1.0
    table.upsert(create_df(spark, rows[-1:], TICKS_SCHEMA))
    assert_same_rows(table.read(), create_df(spark, rows, TICKS_SCHEMA))


def test_deleting_latest_row_recomputes_high_water_mark_without_full_scan(
    spark, tmp_path
):
    hours = {
        "steady": range(0, 961, 24),
        "gappy": [0, 840, 960],
        "twice": [0, 960, 961],
        "brief": [960],
    }
    rows = [
        row | {"ts": at(hour)}
        for asset in hours
        for row, hour in zip(random_features({asset: 99}), hours[asset])
    ]
    table = feature_table(spark, str(tmp_path))
    table.upsert(create_df(spark, rows, FEATURES_SCHEMA))
    with unreadable(
        file
        for file in data_files(tmp_path)
        if file.parent.name < f"utc_date={at(840).date()}"
    ):
        table.rewrite(
            [at(960).date()],
            lambda df: df.where((df.asset == "twice") & (df.ts == at(960))),
        )
    assert {row["asset"]: row["mark_ts"] for row in collect_records(table.marks())} == {
        "steady": at(936),
        "gappy": at(840),
        "twice": at(960),
    }

    table.rewrite([at(840).date(), at(960).date()], lambda df: df.limit(0))
    assert_same_rows(table.marks(), high_water_marks(table.read()))


def test_high_water_marks_match_full_aggregation_after_each_write_type(spark, tmp_path):
    table = feature_table(spark, str(tmp_path))
    rows = random_features({"a": 80, "b": 30, "c": 2})

    def filter_features(condition: str):
        hour_expr = f"(unix_seconds(ts) - {at(0).timestamp()}) / 3600 AS hour"
        return (
            create_df(spark, rows, FEATURES_SCHEMA)
            .selectExpr("*", hour_expr)
            .where(condition)
        )

    def crash_and_recover_rewrite():
        with stopping_at(DatePartitionedTable, "_empty", 1), pytest.raises(
            SimulatedCrash
        ):
            table.rewrite([FIRST, THIRD], lambda df: df.where("asset = 'b'"))
        with pytest.raises(IncompleteWriteError):
            table.marks()
        table.for_writing()

    assert table.marks().isEmpty()
    for write, expected_hours in (
        (lambda: table.upsert(filter_features("hour < 20")), [19, 19, 1]),
        (lambda: table.append(filter_features("hour BETWEEN 25 AND 50")), [50, 29, 1]),
        (lambda: table.insert_missing(filter_features("hour < 60")), [59, 29, 1]),
        (lambda: table.upsert(filter_features("hour IN (0, 59, 79)")), [79, 29, 1]),
        (
            lambda: table.rewrite(
                filter_features("hour IN (24, 79)"), lambda df: df.limit(0)
            ),
            [59, 23, 1],
        ),
        (crash_and_recover_rewrite, [23]),
    ):
        write()
        assert [
            row["mark_ts"] for row in collect_records(table.marks(), "asset")
        ] == list(map(at, expected_hours))
        assert_same_rows(table.marks(), high_water_marks(table.read()))
        assert not any("utc_date=" in file for file in table.marks().inputFiles())
