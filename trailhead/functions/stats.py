"""Tail probabilities of the normal, chi-square and Student t distributions.

Spark SQL has no error function or incomplete beta function, so these are
Arrow-batched pandas UDFs.  They are applied to one-row test summaries,
never to fact rows.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from trailhead.functions.dates import as_column


def _normal_two_sided(z: float) -> float:
    if z is None or not math.isfinite(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularized incomplete beta (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def _betainc(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def _student_two_sided(t: float, df: float) -> float:
    if t is None or df is None or not (math.isfinite(t) and math.isfinite(df)) or df <= 0:
        return float("nan")
    return _betainc(df / 2.0, 0.5, df / (df + t * t))


@pandas_udf(DoubleType())
def _normal_two_sided_udf(z: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(v) else _normal_two_sided(float(v)) for v in z],
                     dtype="float64")


@pandas_udf(DoubleType())
def _student_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    out = [None if (pd.isna(a) or pd.isna(b)) else _student_two_sided(float(a), float(b))
           for a, b in zip(t, df)]
    return pd.Series(out, dtype="float64")


def normal_two_sided_p(z: str | Column) -> Column:
    """``2 (1 - Phi(|z|))``; null for a null ``z``."""
    c = as_column(z)
    p = _normal_two_sided_udf(c)
    return F.when(c.isNotNull() & ~F.isnan(c), p)


def chi_square_1df_upper(x: str | Column) -> Column:
    """Upper tail of chi-square with one degree of freedom: ``2 (1 - Phi(sqrt(x)))``."""
    return normal_two_sided_p(F.sqrt(as_column(x)))


def student_two_sided_p(t: str | Column, df: str | Column) -> Column:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom."""
    tc, dc = as_column(t), as_column(df)
    p = _student_two_sided_udf(tc, dc)
    return F.when(tc.isNotNull() & dc.isNotNull() & ~F.isnan(tc) & ~F.isnan(dc), p)


def normal_two_sided_py(z: float) -> float:
    return _normal_two_sided(z)


def student_two_sided_py(t: float, df: float) -> float:
    return _student_two_sided(t, df)


__all__ = ["normal_two_sided_p", "chi_square_1df_upper", "student_two_sided_p",
           "normal_two_sided_py", "student_two_sided_py"]
