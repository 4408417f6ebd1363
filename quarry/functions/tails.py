"""Vectorised tail-probability columns for result rows (t, F, chi-square, normal).

Spark has no built-in distribution functions, so these are Arrow-batched
pandas UDFs over the small result tables of tests and models (one row per
group, model or lag). They never run over row-level data.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from quarry.functions import distributions as dist


def _apply(fn, *series: pd.Series) -> pd.Series:
    vals = [fn(*[None if pd.isna(v) else float(v) for v in row]) for row in zip(*series)]
    return pd.Series(vals, dtype="float64")


@pandas_udf(DoubleType())
def t_two_sided(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided p-value of a t statistic."""
    return _apply(dist.t_two_sided, t, df)


@pandas_udf(DoubleType())
def t_quantile(p: pd.Series, df: pd.Series) -> pd.Series:
    """Quantile of Student's t."""
    return _apply(dist.t_quantile, p, df)


@pandas_udf(DoubleType())
def f_upper(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    """Upper-tail probability of an F statistic."""
    return _apply(dist.f_sf, f, d1, d2)


@pandas_udf(DoubleType())
def chi2_upper(x: pd.Series, df: pd.Series) -> pd.Series:
    """Upper-tail probability of a chi-square statistic."""
    return _apply(dist.chi2_sf, x, df)


@pandas_udf(DoubleType())
def normal_cdf(z: pd.Series) -> pd.Series:
    """Standard normal distribution function."""
    return _apply(lambda v: None if v is None else dist.norm_cdf(v), z)
