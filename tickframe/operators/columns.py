"""DataFrame cleaning helpers for types, column order and missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickframe.functions.numbers import all_finite, finite_columns, quoted


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name, casting and ordering them to match ``schema``. Other columns are dropped."""
    return df.selectExpr(
        *(
            f"CAST({quoted(f.name)} AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in schema
        )
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(finite_columns(float_columns))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows in which all of ``columns`` are finite."""
    return df.where(all_finite(columns))


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns whose expensive expressions, such as text parsing, are evaluated once per row.

    The expressions are wrapped in a single-row generator. With a plain projection, Catalyst would inline them
    into every downstream filter on those columns.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def unpivot_inputs(
    df: DataFrame, id_columns: Sequence[str], input_names: Sequence[str]
) -> DataFrame:
    """Unpivot input columns into ``(input_name, value)`` rows so that a single aggregation covers all inputs."""
    return df.unpivot(list(id_columns), list(input_names), "input_name", "value")
