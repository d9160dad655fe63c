"""Built-in queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains one ``NAME.parquet`` per input table and is never modified. Queries that run
a job use a new scratch directory under ``spark.checkpoint.dir``. Each ``*_sql`` module provides
DuckDB SQL reference implementations that the tests compare with the corresponding query module.
"""
