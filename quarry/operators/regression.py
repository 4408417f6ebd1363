"""Distributed least squares: cross-product (Gram) passes and row-level predictions.

A model over any number of rows is fitted in two steps. One aggregation pass
computes, per group, the row count and every cross-product of the design
columns and the response (map-side partial sums, so a huge group costs one
small row per partition). The p x p solve then runs per group in a grouped
``applyInPandas`` over those single rows. Predictions, residuals and leverages
go back to the rows as JVM array expressions against the per-group
coefficients, so rows never leave the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.linalg import unpack_upper, upper_pairs


def design(df: DataFrame, by: Sequence[str], terms: dict[str, Column], y: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Design columns from term expressions; rows missing any term or the response are dropped."""
    cols = [F.col(b) for b in by] + [F.col(k) for k in keep]
    cols += [e.cast("double").alias(name) for name, e in terms.items()]
    cols.append(y.cast("double").alias("_y"))
    out = df.select(*cols)
    complete = F.lit(True)
    for name in list(terms) + ["_y"]:
        complete = complete & F.col(name).isNotNull()
    return out.filter(complete)


def gram(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per group: ``n`` and the upper triangle of Z'Z for Z = the given columns, as ``g``."""
    k = len(cols)
    sums = [F.sum(F.col(cols[i]) * F.col(cols[j])) for i, j in upper_pairs(k)]
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("g"))


def solve_groups(
    g: DataFrame,
    by: Sequence[str],
    k: int,
    fn: Callable[[dict, object, float], list[dict]],
    schema: str,
) -> DataFrame:
    """Run ``fn(keys, G, n) -> rows`` on each group's Gram matrix in a grouped pandas task."""
    by = list(by)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, r in pdf.iterrows():
            G = unpack_upper(r["g"], k)
            keys = {b: r[b] for b in by}
            for out in fn(keys, G, float(r["n"])):
                rows.append({**keys, **out})
        names = [c.strip().split(" ")[0] for c in _split_schema(schema)]
        return pd.DataFrame(rows, columns=names)

    return g.groupBy(*by).applyInPandas(run, schema)


def _split_schema(schema: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in schema:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        parts.append(cur)
    return parts


def dot(x: Column, beta: Column) -> Column:
    """Sum of element-wise products of two equal-length numeric arrays."""
    return F.aggregate(F.zip_with(x, beta, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def quadratic_form(x: Column, m: Column, p: int) -> Column:
    """x' M x for an array x of length p and M flattened row-major (length p*p)."""
    idx = F.sequence(F.lit(0), F.lit(p - 1))
    return F.aggregate(
        idx,
        F.lit(0.0),
        lambda acc, j: acc
        + F.element_at(x, j + 1)
        * F.aggregate(idx, F.lit(0.0), lambda a2, c: a2 + F.element_at(m, j * p + c + 1) * F.element_at(x, c + 1)),
    )
