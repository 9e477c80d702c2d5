"""Column expressions shared by every operator.

All helpers return built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions import types as ty

# Stored column names may hold dots, spaces or backticks; always address them quoted.


def col(name: str) -> Column:
    """Reference a top-level column by its exact name."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_missing(name: str, dtype: T.DataType) -> Column:
    """True when a cell is missing: NULL, or NaN in a float or double column."""
    c = col(name)
    if ty.is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present_double(name: str, dtype: T.DataType) -> Column:
    """The value as a double, NULL when missing; -0.0 becomes 0.0 and booleans 0/1."""
    c = col(name)
    if ty.is_boolean(dtype):
        c = c.cast("int")
    x = c.cast("double")
    if ty.is_floating(dtype):
        x = F.when(~F.isnan(x), x)
    return x + F.lit(0.0)


def exact_key(name: str, dtype: T.DataType) -> tuple[Column, Column, Column]:
    """Exact grouping key of a numeric value as ``(ikey, dkey, skey)``.

    Integral and boolean values are keyed as bigint, so integers above 2^53 are never
    merged; floating values as double with NaN removed and -0.0 folded into 0.0;
    decimals by their canonical text, which compares by value within one column.
    Exactly one of the three is non-NULL for a present value.
    """
    c = col(name)
    null_l = F.lit(None).cast("bigint")
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    if ty.is_integral(dtype) or ty.is_boolean(dtype):
        return c.cast("int").cast("bigint") if ty.is_boolean(dtype) else c.cast("bigint"), null_d, null_s
    if ty.is_floating(dtype):
        return null_l, present_double(name, dtype), null_s
    if ty.is_decimal(dtype):
        return null_l, null_d, c.cast("string")
    raise TypeError(f"not a numeric type: {dtype.simpleString()}")


def round_half_even(c: Column, places: int) -> Column:
    """Round a double half to even at ``places`` decimals, as NumPy does.

    Works on the double itself (``rint(v * 10^d) / 10^d``), which differs from
    Spark's ``round``/``bround`` on values such as 0.575. Adding 0.0 clears -0.0,
    and a NaN result becomes NULL.
    """
    scale = float(10 ** places)
    r = F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
    return F.when(~F.isnan(r), r)


def nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def pct(part: Column, whole: Column, places: int = 2, empty: float | None = 0.0) -> Column:
    """``100 * part / whole`` rounded half to even; ``empty`` when ``whole`` is 0."""
    ratio = F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
    value = round_half_even(ratio, places)
    if empty is None:
        return value
    return F.when(whole.cast("double") == 0, F.lit(float(empty))).otherwise(value)


def utc_wall_clock(name: str, dtype: T.DataType) -> Column:
    """A time value as ``timestamp_ntz``, independent of the session time zone.

    Zoned timestamps become their UTC wall-clock time, dates midnight of the day.
    """
    c = col(name)
    if isinstance(dtype, T.TimestampType):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_add("MICROSECOND", F.unix_micros(c), epoch)
    return c.cast("timestamp_ntz")


def time_text(ntz: Column, date_only: bool = False) -> Column:
    """Text form of a ``timestamp_ntz``: ``yyyy-MM-dd HH:mm:ss.SSSSSS`` or ``yyyy-MM-dd``.

    Built from the value's own text, so no session time zone is involved.
    """
    if date_only:
        return ntz.cast("date").cast("string")
    s = ntz.cast("string")
    return F.when(F.instr(s, ".") == 0, F.concat(s, F.lit(".000000"))).otherwise(
        F.rpad(s, F.length(F.substring_index(s, ".", 1)) + 7, "0")
    )


def span_micros(lo: Column, hi: Column) -> Column:
    """Microseconds between two ``timestamp_ntz`` values."""
    return F.timestamp_diff("MICROSECOND", lo, hi)


def categorical_text(name: str, dtype: T.DataType) -> Column:
    """Text under which a categorical value is compared and reported.

    Strings unchanged, binary as lower-case hex, other types as their string form.
    """
    c = col(name)
    if ty.is_string(dtype):
        return c
    if ty.is_binary(dtype):
        return F.lower(F.hex(c))
    return c.cast("string")
