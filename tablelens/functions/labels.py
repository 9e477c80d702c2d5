"""Classification rules: missingness severity, shape labels, modality and the ordinal test.

The thresholds follow the classic EDA rules of thumb: a rounded missing share of 0 is
``ok``, below 5% ``low``, below 30% ``medium`` and otherwise ``high``; skewness beyond
+-0.5 marks a tail; excess kurtosis above or below 0 marks heavy or light tails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords whose presence (as a lower-case substring of any value) marks a text
# column as ordinal: Spanish quality and rank words, then English size and level words.
ORDINAL_KEYWORDS = (
    "malo", "regular", "bueno", "excelente",
    "bajo", "medio", "alto",
    "primero", "segundo", "tercero",
    "small", "medium", "large",
    "low", "high",
)

SEVERITY_OK, SEVERITY_LOW, SEVERITY_MEDIUM, SEVERITY_HIGH = "ok", "low", "medium", "high"


def severity(rounded_pct: Column) -> Column:
    """Missingness band of a missing share already rounded to 2 places."""
    return (
        F.when(rounded_pct == 0, SEVERITY_OK)
        .when(rounded_pct < 5, SEVERITY_LOW)
        .when(rounded_pct < 30, SEVERITY_MEDIUM)
        .otherwise(SEVERITY_HIGH)
    )


def skew_class(skewness: Column) -> Column:
    """Direction of the tail from the unrounded skewness; NULL reads as symmetric."""
    return (
        F.when(skewness > 0.5, "right_skewed")
        .when(skewness < -0.5, "left_skewed")
        .otherwise("symmetric")
    )


def kurtosis_class(kurtosis: Column) -> Column:
    """Tail weight from the unrounded excess kurtosis; NULL reads as mesokurtic."""
    return (
        F.when(kurtosis > 0, "leptokurtic")
        .when(kurtosis < 0, "platykurtic")
        .otherwise("mesokurtic")
    )


def modality(mode_count: Column) -> Column:
    """Modality band from the number of modes: 1, 2-3, 4-5, 6 or more; NULL for none."""
    return (
        F.when(mode_count == 1, "unimodal")
        .when(mode_count.between(2, 3), "bimodal")
        .when(mode_count.between(4, 5), "trimodal")
        .when(mode_count >= 6, "multimodal")
    )


def keyword_pattern(keywords: tuple[str, ...]) -> str:
    """A Java regular expression matching any keyword literally, anywhere in the text."""
    return "|".join("\\Q" + kw.lower() + "\\E" for kw in keywords)


def ordinal_hit(text: Column, keywords: tuple[str, ...] = ORDINAL_KEYWORDS) -> Column:
    """True when the lower-cased text contains any keyword as a substring.

    One regular-expression search per value, which reads long texts once rather than
    once per keyword.
    """
    return F.lower(text).rlike(keyword_pattern(keywords))


def numeric_kind(non_null: Column, fractional: Column) -> Column:
    """``empty``, ``discrete`` or ``continuous`` from counts of present and non-whole values."""
    return F.when(non_null == 0, "empty").when(fractional == 0, "discrete").otherwise("continuous")


def is_fractional(x: Column) -> Column:
    """True when a present double has a fractional part; infinities count as fractional."""
    return F.isnan(x % 1) | (x % 1 != 0)
