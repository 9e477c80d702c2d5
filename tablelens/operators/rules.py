"""Learn simple validation rules from rows known to be good, and check new rows against them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions import expressions as X
from tablelens.functions import types as ty
from tablelens.functions.types import ColumnInfo
from tablelens.operators import longform as LF

#: Most different values of a text column whose values are held to a list.
KNOWN_VALUES = 100


@dataclass(frozen=True)
class Rule:
    """A rule of one column: its kind, its bounds if it is a range, and when a row breaks it."""

    column_name: str
    kind: str
    lower: float | None
    upper: float | None
    broken: Column


def _present(c: ColumnInfo) -> Column:
    value = X.col(c.name)
    return value.isNotNull() & ~F.isnan(value) if ty.is_floating(c.dtype) else value.isNotNull()


def learn_rules(baseline: DataFrame, known_values: int = KNOWN_VALUES) -> list[Rule]:
    """Rules that every row of ``baseline`` keeps.

    * ``filled``: a column that misses no value must not miss one;
    * ``range``: present numbers lie between the least and greatest seen;
    * ``known``: present texts are among those seen, for columns with ``known_values`` of them at most.

    NULL and NaN are missing. Without rows there are no rules. What comes to the driver is one row of
    extremes and ``known_values`` short keys for each text column at most.
    """
    columns = ty.columns_of(baseline)
    ranged = [c for c in columns if c.family == ty.NUMERIC and not ty.is_boolean(c.dtype)]
    texts = [c for c in columns if ty.is_string(c.dtype)]
    present = lambda c: F.when(_present(c), X.col(c.name))
    found = baseline.agg(
        F.count("*").alias("row_count"),
        *[F.count_if(~_present(c)).alias(f"missing{c.position}") for c in columns],
        *[f(present(c)).alias(f"{name}{c.position}") for c in ranged for name, f in (("min", F.min), ("max", F.max))],
    ).first()
    if not found["row_count"]:
        return []

    values = LF.text_freq(baseline, texts)
    few = values.groupBy("column_name").agg(F.count("*").alias("n")).collect()
    kinds = {row["column_name"]: row["n"] for row in few}
    listed = [c.name for c in texts if kinds.get(c.name, 0) <= known_values]
    keys: dict[str, list] = {name: [] for name in listed}
    if any(name in kinds for name in listed):
        for row in values.where(F.col("column_name").isin(listed)).select("column_name", "head", "digest").collect():
            keys[row["column_name"]].append((row["head"], row["digest"]))

    rules = [Rule(c.name, "filled", None, None, ~_present(c)) for c in columns if not found[f"missing{c.position}"]]
    for c in ranged:
        low, high = found[f"min{c.position}"], found[f"max{c.position}"]
        if low is not None:
            outside = ~X.col(c.name).between(F.lit(low).cast(c.dtype), F.lit(high).cast(c.dtype))
            rules.append(Rule(c.name, "range", float(low), float(high), _present(c) & outside))
    for name in listed:
        head, digest = LF.text_key(X.col(name))
        short = [h for h, d in keys[name] if d is None]
        long = [bytes(d) for _, d in keys[name] if d is not None]
        is_short = F.octet_length(X.col(name)) <= LF.HEAD
        seen = F.when(is_short, head.isin(short) if short else F.lit(False)).otherwise(digest.isin(long) if long else F.lit(False))
        rules.append(Rule(name, "known", None, None, X.col(name).isNotNull() & ~seen))
    return rules


def broken_rules(rules: list[Rule]) -> Column:
    """Array of the rules that a row breaks, each with ``column_name`` and ``rule``."""
    name = lambda r: F.struct(F.lit(r.column_name).alias("column_name"), F.lit(r.kind).alias("rule"))
    if not rules:
        return F.expr("CAST(array() AS array<struct<column_name: string, rule: string>>)")
    return F.array_compact(F.array(*[F.when(F.coalesce(r.broken, F.lit(False)), name(r)) for r in rules]))
