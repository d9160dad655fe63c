"""Non-finite value handling. Spark orders NaN above every number, so NaN and infinite inputs are set to null."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(F.abs(value) < math.inf, value)


def finite_columns(columns: Sequence[str]) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that applies the equivalent of ``finite_or_null`` to each column."""
    return {
        name: F.expr(f"if(abs({quoted(name)}) < double('inf'), {quoted(name)}, NULL)")
        for name in columns
    }


def all_finite(columns: Sequence[str]) -> Column:
    """Return whether all the given columns are finite. The result is never null.

    Zero stays zero only when multiplied by finite numbers. Checking that product generates half as much
    code as checking each column, which keeps wide stages small enough for the JIT compiler.
    """
    return F.expr(f"({' * '.join(['0D', *map(quoted, columns)])}) <=> 0D")
