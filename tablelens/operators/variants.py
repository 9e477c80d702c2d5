"""Find spellings of one text value that differ only in case, white space or accents."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelens.functions import types as ty
from tablelens.operators import longform as LF

#: Characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_form(text: str) -> str:
    """``text`` in lower case, without accents, with single blanks and none at its ends."""
    parts = unicodedata.normalize("NFD", text.lower())
    if not parts.isascii():
        parts = "".join(c for c in parts if unicodedata.category(c) != "Mn")
    return WHITE_SPACE.sub(" ", parts).strip(" ")


@F.pandas_udf(T.StringType())
def plain_forms(texts: pd.Series) -> pd.Series:
    """:func:`plain_form` of each text; NULL for NULL."""
    return texts.map(plain_form, na_action="ignore")


def label_variants(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Values of string columns that have variants in their column, with a proposed spelling.

    Two values are variants if their :func:`plain_form` is the same. Returns ``column_name``,
    ``value`` as stored, ``row_count`` and ``preferred_value``: the most frequent of the variants,
    the smallest in code point order on ties. The forms are computed once for each different
    value, in Python, as Spark has no function for Unicode normal forms.
    """
    cols = [c for c in ty.columns_of(df, columns) if ty.is_string(c.dtype)]
    values = LF.categorical_freq(df, cols)
    # Forms of long texts are compared by digest.
    values = values.withColumn("form", plain_forms("value")).select("column_name", "value", "cnt", *LF.text_key(F.col("form")))
    alike = Window.partitionBy("column_name", "head", "digest")
    found = values.select(
        "column_name", "value", F.col("cnt").alias("row_count"),
        F.first("value").over(alike.orderBy(F.desc("cnt"), "value")).alias("preferred_value"),
        F.count(F.lit(1)).over(alike).alias("variants"),
    )
    return found.where("variants > 1").drop("variants")
