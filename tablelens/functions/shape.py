"""Bias corrections that turn Spark's population shape statistics into sample ones.

Spark's ``skewness`` and ``kurtosis`` return g1 = m3 / m2^1.5 and g2 = m4 / m2^2 - 3
with central moments of divisor n. The adjusted Fisher-Pearson coefficients are

    G1 = g1 * sqrt(n (n - 1)) / (n - 2)                  when n > 2, else g1
    G2 = ((n + 1) g2 + 6) (n - 1) / ((n - 2) (n - 3))    when n > 3, else g2

Undefined or NaN results (no values, zero variance, infinite input) become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _defined(c: Column) -> Column:
    return F.when(c.isNotNull() & ~F.isnan(c), c)


def corrected_skewness(g1: Column, n: Column) -> Column:
    nd = n.cast("double")
    g = _defined(g1)
    adj = F.when(nd > 2, g * F.sqrt(nd * (nd - 1)) / (nd - 2)).otherwise(g)
    return _defined(adj)


def corrected_kurtosis(g2: Column, n: Column) -> Column:
    nd = n.cast("double")
    g = _defined(g2)
    adj = F.when(nd > 3, ((nd + 1) * g + 6) * (nd - 1) / ((nd - 2) * (nd - 3))).otherwise(g)
    return _defined(adj)
