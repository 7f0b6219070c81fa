"""Rendering values as text the way Spark casts them, with timestamps shown in UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quoted(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quoted(name))


def as_text(c: Column, dtype: T.DataType) -> Column:
    """``c`` cast to string; a timestamp is rendered as its UTC wall-clock time."""
    if isinstance(dtype, T.TimestampType):
        return F.to_utc_timestamp(c, F.current_timezone()).cast("timestamp_ntz").cast("string")
    return c.cast("string")


def text_columns(df: DataFrame) -> list[Column]:
    """Every column of ``df`` as text, names and order kept."""
    return [as_text(col(f.name), f.dataType).alias(f.name) for f in df.schema.fields]


def short_type(dtype: T.DataType) -> str:
    """Spark's short type name, e.g. ``bigint``, ``int``, ``decimal(14,2)``, ``timestamp``."""
    return dtype.simpleString()
