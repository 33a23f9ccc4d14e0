"""Column expressions for the sales measures.

A missing amount means nothing was sold, so NULL and NaN count as 0 in every
total. Infinities and negative values (returns) are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def double_or_zero(col: Column | str) -> Column:
    """NULL and NaN become 0.0; every other double is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def int_or_zero(col: Column | str) -> Column:
    """NULL becomes 0; every other integer is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0))


def usable_double(col: Column | str) -> Column:
    """True where a double is neither NULL nor NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def zero_fill(df: DataFrame) -> DataFrame:
    """Replace NULL (and NaN for floating columns) with 0 in every numeric column.

    Text and other non-numeric columns are left untouched, NULLs included.
    Column order and types are preserved.
    """
    out = []
    for field in df.schema.fields:
        name = field.name
        dtype = field.dataType
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            out.append(double_or_zero(name).cast(dtype).alias(name))
        elif isinstance(dtype, T.NumericType):
            out.append(F.coalesce(F.col(name), F.lit(0).cast(dtype)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)
