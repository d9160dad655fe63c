"""Parity tests comparing each query with its reference SQL, where one exists, run in DuckDB."""

import importlib
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, connect_duckdb

MODULES = (
    "payloads",
    "quotes",
    "features",
    "feature_table",
    "datasets",
    "scoring",
    "monitoring",
    "streams",
)

# Tables to inject dirty data into: name -> (whether duplicates are allowed, non-nullable columns).
DIRTY_TABLE_SPECS = {
    "quote_ticks": (True, {"seq", "asset", "landed_at"}),
    "market_payloads": (True, {"payload_id", "asset", "fetched_at", "days_window"}),
    "quote_exports": (True, {"line_id"}),
    "feature_rows": (False, {"asset", "ts"}),
    "feature_batches": (True, {"row_id", "batch_id", "asset"}),
    "prediction_log": (
        True,
        {"prediction_id", "asset", "ts", "model_version", "scored_at"},
    ),
    "report_files": (False, {"file_path", "asset", "folder_date", "file_name"}),
}


def sql_parity_cases() -> list:
    cases = []
    for module_name in MODULES:
        query_module, sql_module = (
            importlib.import_module(f"tickframe.queries.{module_name}{suffix}")
            for suffix in ("", "_sql")
        )
        for constant_name, sql in vars(sql_module).items():
            query = getattr(
                query_module, constant_name.removesuffix("_SQL").lower(), None
            )
            if constant_name.endswith("_SQL") and query:
                cases.append(pytest.param(query, sql, id=query.__name__))
    return cases


@pytest.fixture(scope="module")
def rough_data_dir(small_data_dir, tmp_path_factory) -> str:
    """Write dirty copies of the small tables with random row order, injected nulls and duplicate rows."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for table_name in (*DIRTY_TABLE_SPECS, "model_versions", "model_nodes"):
        table = pq.read_table(Path(small_data_dir) / f"{table_name}.parquet")
        allow_duplicates, non_nullable_columns = DIRTY_TABLE_SPECS.get(
            table_name, (False, set(table.column_names))
        )
        nullable_columns = [
            column
            for column in table.column_names
            if column not in non_nullable_columns
        ]
        for column in nullable_columns:
            values_with_nulls = pc.if_else(
                rng.random(len(table)) < 0.03 / len(nullable_columns),
                None,
                table[column],
            )
            table = table.set_column(
                table.column_names.index(column), column, values_with_nulls
            )
        duplicate_indices = rng.integers(
            len(table), size=len(table) // 10 if allow_duplicates else 0
        )
        row_indices = rng.permutation(
            np.concatenate([np.arange(len(table)), duplicate_indices])
        )
        pq.write_table(table.take(row_indices), output_dir / f"{table_name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(("query", "sql"), sql_parity_cases())
def test_query_matches_sql_on_sample_tables(spark, data_dir, query, sql):
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("query", "sql"), sql_parity_cases())
def test_query_matches_sql_on_dirty_tables_with_large_data_plans(
    spark, rough_data_dir, query, sql
):
    assert_same_rows(
        query(spark, rough_data_dir),
        connect_duckdb(rough_data_dir).sql(sql).to_arrow_table(),
    )
