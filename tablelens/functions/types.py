"""Type families: how a column's storage type decides the way it is profiled.

Every column falls into one of four families:

* ``numeric``: integral, floating, decimal and boolean columns;
* ``temporal``: ``timestamp``, ``timestamp_ntz`` and ``date``;
* ``unsupported``: arrays, maps, structs and variants (only null counts apply);
* ``categorical``: everything else, including strings, binary and intervals.

The family comes from the schema alone, so no Spark job runs to find it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

NUMERIC = "numeric"
TEMPORAL = "temporal"
CATEGORICAL = "categorical"
UNSUPPORTED = "unsupported"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)
_TEMPORAL = (T.TimestampType, T.TimestampNTZType, T.DateType)
_NESTED = (T.ArrayType, T.MapType, T.StructType, T.VariantType)


def type_family(dtype: T.DataType) -> str:
    """Return the profiling family of a Spark data type."""
    if isinstance(dtype, _INTEGRAL + _FLOATING + (T.DecimalType, T.BooleanType)):
        return NUMERIC
    if isinstance(dtype, _TEMPORAL):
        return TEMPORAL
    if isinstance(dtype, _NESTED):
        return UNSUPPORTED
    return CATEGORICAL


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, _INTEGRAL)


def is_floating(dtype: T.DataType) -> bool:
    """Float and double columns, the only ones where NaN counts as missing."""
    return isinstance(dtype, _FLOATING)


def is_decimal(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.DecimalType)


def is_boolean(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.BooleanType)


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.CharType, T.VarcharType))


def is_binary(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.BinaryType)


def storage_type(dtype: T.DataType) -> str:
    """Spark's short SQL form of a type, e.g. ``decimal(5,2)`` or ``array<string>``."""
    return dtype.simpleString()


@dataclass(frozen=True)
class ColumnInfo:
    """One top-level column: its name, 0-based position, type and family."""

    name: str
    position: int
    dtype: T.DataType

    @property
    def family(self) -> str:
        return type_family(self.dtype)

    @property
    def storage_type(self) -> str:
        return storage_type(self.dtype)


def columns_of(df: DataFrame, columns: list[str] | None = None) -> list[ColumnInfo]:
    """Validate a frame's schema and return the requested columns in schema order.

    Raises ``TypeError`` for a non-DataFrame, ``ValueError`` for a streaming frame,
    a frame without columns, duplicate column names or an unknown requested column.
    """
    if not isinstance(df, DataFrame):
        raise TypeError(f"expected a pyspark DataFrame, got {type(df).__name__}")
    if df.isStreaming:
        raise ValueError("a streaming DataFrame cannot be profiled in batch; use tablelens.streaming")
    fields = df.schema.fields
    if not fields:
        raise ValueError("the DataFrame has no columns")
    names = [f.name for f in fields]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"duplicate column names: {dupes}")
    infos = [ColumnInfo(f.name, i, f.dataType) for i, f in enumerate(fields)]
    if columns is None:
        return infos
    by_name = {c.name: c for c in infos}
    missing = [c for c in columns if c not in by_name]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    wanted = set(columns)
    return [c for c in infos if c.name in wanted]


def numeric_columns(df: DataFrame, columns: list[str] | None = None, strict: bool = False) -> list[ColumnInfo]:
    """The numeric columns among ``columns`` (all columns if None).

    With ``strict`` every requested column must be numeric, else ``ValueError``.
    """
    infos = columns_of(df, columns)
    if strict and columns is not None:
        bad = [c.name for c in infos if c.family != NUMERIC]
        if bad:
            raise ValueError(f"not numeric: {bad}")
    return [c for c in infos if c.family == NUMERIC]


def family_columns(df: DataFrame, family: str, columns: list[str] | None = None) -> list[ColumnInfo]:
    return [c for c in columns_of(df, columns) if c.family == family]
