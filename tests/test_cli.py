"""Tests for the command-line interface."""

import pytest

from tests.builders import append_parquet_file, payload, generate_dirty_ticks
from tickframe.cli import JOBS, main
from tickframe.ml.store import ModelStore
from tickframe.schemas import PAYLOADS_SCHEMA, TICKS_SCHEMA


@pytest.mark.parametrize("command", JOBS)
def test_every_job_prints_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert (
        exc_info.value.code == 0
        and f"usage: tickframe {command}" in capsys.readouterr().out
    )


def test_reports_missing_path_argument(capsys):
    with pytest.raises(SystemExit):
        main(["backfill", "--source", "somewhere"])
    assert "--table-path" in capsys.readouterr().err


def test_end_to_end_pipeline_writes_report_and_forecast(spark, tmp_path):
    ticks = generate_dirty_ticks({"a": 200}, odd_share=0)[:-1]
    append_parquet_file(tmp_path / "payloads", [payload(1, ticks, 30)], PAYLOADS_SCHEMA)
    append_parquet_file(tmp_path / "ticks", ticks, TICKS_SCHEMA)
    for command in (
        "backfill --source @payloads --table-path @features --days-window 30",
        "train --table-path @features --model-path @models --n-trees 3 --learning-rate 0.5",
        "evaluate-day --table-path @features --model-path @models --report-path @reports --day 2024-03-10",
        "forecast --source @ticks --model-path @models --table-path @forecasts",
        "stream-gaps --source @ticks --table-path @gaps --checkpoint @checkpoint --max-files 1",
    ):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)

    assert len(ModelStore(spark, str(tmp_path / "models")).load().ensemble.trees) == 3
    assert [
        partition_dir.name
        for partition_dir in tmp_path.glob("reports/metrics/utc_date=*")
    ] == ["utc_date=2024-03-10"]
    assert spark.read.parquet(str(tmp_path / "forecasts")).count() == 1
    assert not spark.read.parquet(str(tmp_path / "gaps")).isEmpty()


def test_query_command_prints_or_saves_result(spark, small_data_dir, tmp_path, capsys):
    argv = ["query", "high_water_marks", "--data-dir", small_data_dir]
    main(argv, spark)
    assert "n_pending" in capsys.readouterr().out
    main([*argv, "--result-path", str(tmp_path / "marks")], spark)
    assert not spark.read.parquet(str(tmp_path / "marks")).isEmpty()
