"""Hashes of values of any type, nested ones included, for telling whether two are the same."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions import expressions as X
from tablelens.functions import types as ty
from tablelens.functions.types import ColumnInfo


def _text(value: Column, dtype: T.DataType) -> Column:
    """Text that is the same for equal values only; NULL for NULL."""
    if isinstance(dtype, T.StructType):
        parts = [_framed(value.getField(f.name), f.dataType) for f in dtype.fields]
        return F.when(value.isNotNull(), F.concat(F.lit(""), *parts))
    if isinstance(dtype, T.ArrayType):
        return F.array_join(F.transform(value, lambda x: _framed(x, dtype.elementType)), "")
    if isinstance(dtype, T.MapType):
        pair = lambda e: F.concat(_framed(e["key"], dtype.keyType), _framed(e["value"], dtype.valueType))
        return F.array_join(F.array_sort(F.transform(F.map_entries(value), pair)), "")
    if ty.is_binary(dtype):
        return F.hex(value)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(value).cast("string")
    if ty.is_floating(dtype):
        value = value + F.lit(0.0).cast(dtype)  # turns -0.0 into 0.0
    return value.cast("string")


def _framed(value: Column, dtype: T.DataType) -> Column:
    """A value's text with its length before it, so that neighbours can't run into each other."""
    text = _text(value, dtype)
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def same_text(column: ColumnInfo) -> Column:
    """Text that two rows share exactly if they hold the same value in ``column``.

    NULL and NaN are the same, as are 0.0 and -0.0, and maps whatever the order of their entries.
    """
    value = X.col(column.name)
    if ty.is_floating(column.dtype):
        value = F.when(~F.isnan(value), value)
    return _framed(value, column.dtype)


def row_hash(columns: list[ColumnInfo]) -> list[Column]:
    """Columns ``hash_a`` and ``hash_b``: 128 bits that tell rows apart by ``columns``."""
    text = F.concat(F.lit(""), *[same_text(c) for c in columns])
    return [F.xxhash64(text).alias("hash_a"), F.xxhash64(F.lit(1), text).alias("hash_b")]
