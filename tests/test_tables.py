"""Tests for date-partitioned tables: which partitions a write modifies, and recovery from interrupted writes."""

from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    at,
    data_files,
    create_df,
    hours_since_start,
    ramp,
    collect_records,
)
from tests.stopping import SimulatedCrash, stopping_at
from tickframe.operators import joins
from tickframe.runtime import MAX_DAY_PART_BYTES
from tickframe.schemas import KEY_COLUMNS, TICKS_SCHEMA
from tickframe.sources.folders import Folder
from tickframe.sources.tables import DatePartitionedTable, KeyedTable, append_new_rows


@pytest.fixture(params=["whole days", "days in parts"])
def table(spark, tmp_path, configure, request):
    """Create a table with three days of hourly rows."""
    if request.param == "days in parts":
        configure(MAX_DAY_PART_BYTES, 500)
    table = KeyedTable(spark, str(tmp_path / "table"), TICKS_SCHEMA, KEY_COLUMNS)
    table.upsert(create_df(spark, ramp(72), TICKS_SCHEMA))
    assert table.layout().has_parts == (request.param == "days in parts")
    return table


def files_by_day(table):
    return {
        folder.name: sorted(folder.rglob("*.parquet"))
        for folder in Path(table.path).glob("utc_date=*")
    }


def create_revised_ticks(spark, *hours):
    return create_df(
        spark, [{**ramp(100)[hour], "price": -1.0} for hour in hours], TICKS_SCHEMA
    )


def test_missing_table_is_empty_and_non_table_directory_raises(spark, tmp_path):
    assert (
        KeyedTable(spark, str(tmp_path / "absent"), TICKS_SCHEMA, KEY_COLUMNS)
        .read()
        .isEmpty()
    )
    (tmp_path / "notes.txt").write_text("not a table")
    with pytest.raises(ValueError, match="not a table of day folders"):
        KeyedTable(spark, str(tmp_path), TICKS_SCHEMA, KEY_COLUMNS).read()


def test_read_range_is_half_open(table):
    assert hours_since_start(table.read(at(24), at(48))) == list(range(24, 48))
    assert hours_since_start(table.read(at(23.5), at(25.5))) == [24, 25]
    assert hours_since_start(table.read(at(70))) == [70, 71]
    assert hours_since_start(table.read(at(30), at(30))) == []


def test_upsert_rewrites_only_affected_partitions(spark, table):
    before = files_by_day(table)
    table.upsert(create_revised_ticks(spark, 30, 80))
    after = files_by_day(table)
    assert {day for day in after if after[day] != before.get(day)} == {
        "utc_date=2024-03-09",
        "utc_date=2024-03-11",
    }
    assert hours_since_start(table.read()) == [*range(72), 80]
    assert hours_since_start(table.read().where("price < 0")) == [30, 80]
    assert list(Path(table.path).glob("_staged/*")) == []


def test_insert_missing_preserves_existing_rows(spark, table):
    table.insert_missing(create_revised_ticks(spark, 30, 80))
    assert hours_since_start(table.read().where("price < 0")) == [80]
    assert table.read().count() == 73


def test_empty_append_writes_nothing(spark, tmp_path):
    KeyedTable(spark, str(tmp_path / "table"), TICKS_SCHEMA, KEY_COLUMNS).append(
        create_df(spark, [], TICKS_SCHEMA)
    )
    assert not (tmp_path / "table").exists()


def test_rewrite_can_clear_partition(table):
    table.rewrite({date(2024, 3, 8), date(2024, 3, 9)}, lambda df: df.where("seq > 40"))
    assert hours_since_start(table.read()) == list(range(41, 72))


def test_replace_days_clears_covered_partitions_without_new_rows(spark, table):
    partitioned_table = DatePartitionedTable(spark, table.path, TICKS_SCHEMA)
    partitioned_table.replace_days(
        create_revised_ticks(spark, 3), covered={date(2024, 3, 8), date(2024, 3, 9)}
    )
    assert hours_since_start(partitioned_table.read()) == [3, *range(48, 72)]


def test_crash_during_partition_overwrite_causes_no_data_loss(
    spark, table, monkeypatch
):
    def crash_after_clearing_partition(df, mode):
        partitioned_table = DatePartitionedTable(spark, table.path, TICKS_SCHEMA)
        partitioned_table.replace_days(
            create_df(spark, [], TICKS_SCHEMA), covered={date(2024, 3, 9)}
        )
        raise SimulatedCrash

    monkeypatch.setattr(table, "_write", crash_after_clearing_partition)
    with pytest.raises(SimulatedCrash):
        table.upsert(create_revised_ticks(spark, 30))
    assert spark.read.parquet(table.path).count() == 48

    reopened = KeyedTable(spark, table.path, TICKS_SCHEMA, KEY_COLUMNS).for_writing()
    assert hours_since_start(reopened.read()) == list(range(72))
    assert hours_since_start(reopened.read().where("price < 0")) == [30]

    reopened.upsert(create_df(spark, ramp(72)[30:31], TICKS_SCHEMA))
    assert (
        KeyedTable(spark, table.path, TICKS_SCHEMA, KEY_COLUMNS)
        .read()
        .where("price < 0")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "point",
    [(Folder, "touch", 1), (Folder, "move_to", 1)],
    ids=["overwritten", "half moved"],
)
def test_rewrite_moves_large_staged_files_and_recovers_from_crash(
    spark, table, configure, point
):
    configure(MAX_DAY_PART_BYTES, MAX_DAY_PART_BYTES.default)
    with stopping_at(*point), pytest.raises(SimulatedCrash):
        table.rewrite(
            table.days()[:2],
            lambda df: df.where("seq NOT IN (3, 30)"),
            create_revised_ticks(spark, 3, 30),
        )
    staged_files = {file.name for file in Path(table.path).glob("_staged/**/*.parquet")}
    assert hours_since_start(table.for_writing().read()) == list(range(72))
    assert hours_since_start(table.read().where("price < 0")) == [3, 30]
    assert staged_files & {file.name for file in data_files(table.path)}


def test_replace_keys_preserves_bloom_filter_false_positives(spark, table, monkeypatch):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    stale_df = create_revised_ticks(spark, *range(0, 60, 2), 80)
    assert (
        30
        < joins.KeyBloomFilter(stale_df, KEY_COLUMNS).candidates(table.read()).count()
        < 72
    )
    table.replace_keys(stale_df, create_revised_ticks(spark, 30, 80))
    assert hours_since_start(table.read()) == sorted(
        [*range(1, 60, 2), *range(60, 72), 30, 80]
    )
    assert hours_since_start(table.read().where("price < 0")) == [30, 80]


def test_crash_during_append_causes_no_data_loss_or_duplicates(
    spark, table, monkeypatch
):
    original_move_to = Folder.move_to

    def crash_after_first_move(source, target):
        original_move_to(source, target)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move_to", crash_after_first_move)
        table.append(create_df(spark, ramp(100)[72:], TICKS_SCHEMA))
    assert 72 < spark.read.parquet(table.path).count() < 100
    KeyedTable(spark, table.path, TICKS_SCHEMA, KEY_COLUMNS).append(
        create_df(spark, ramp(101)[100:], TICKS_SCHEMA)
    )
    assert hours_since_start(table.read()) == list(range(101))


def test_append_new_rows_skips_existing_keys(spark, tmp_path):
    for n_rows in (3, 5):
        append_new_rows(
            create_df(spark, ramp(n_rows), TICKS_SCHEMA),
            str(tmp_path / "rejects"),
            "seq",
        )
    assert [
        row["seq"]
        for row in collect_records(spark.read.parquet(str(tmp_path / "rejects")), "seq")
    ] == list(range(5))
