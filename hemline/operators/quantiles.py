"""Exact, linearly interpolated quantiles over a whole column.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which for a global quantile means one task holds the column. Here
an approximate sketch (``percentile_approx``) first brackets each wanted
order statistic; one more pass counts the values below each bracket and
brings back only the distinct values inside it (a bounded slice, about
4/accuracy of the rows); if these are many, running counts in Spark find the
wanted ones instead. The k-th value is then read off exactly, and the
interpolation is done in exact decimal arithmetic, so an edge such as 29.8
is 29.8 and not 29.799999999999997.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemline.operators.numbering import running_totals

ACCURACY = 100_000
# Up to so many distinct values are read off on the driver; beyond, Spark ranks them.
DRIVER_VALUES = 100_000


def _ranked_values(df: DataFrame, col: str, ranks: list[int]) -> dict[int, object]:
    """Values at 0-based ranks, from running counts over the distinct values."""
    counts = df.groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    wanted = F.array(*[F.lit(r).cast("long") for r in ranks])
    hits = running_totals(counts, ["v"], "position", "c", "cum").select("v", F.explode(F.filter(
        wanted, lambda r: (r < F.col("cum")) & (r >= F.col("cum") - F.col("c")))).alias("r"))
    return {row["r"]: row["v"] for row in hits.collect()}


def _order_statistics(df: DataFrame, col: str, n: int, ranks: list[int]) -> dict[int, object]:
    """Values at 0-based ranks of the sorted non-null column ``col``."""
    x = F.col(col)
    spread = 2.0 / ACCURACY
    lows = [max(0.0, (r - 1) / n - spread) for r in ranks]
    highs = [min(1.0, (r + 2) / n + spread) for r in ranks]
    row = df.agg(
        F.percentile_approx(x, F.array(*[F.lit(p) for p in lows]), ACCURACY).alias("lo"),
        F.percentile_approx(x, F.array(*[F.lit(p) for p in highs]), ACCURACY).alias("hi"),
    ).first()
    brackets = []
    for r, lo, hi in zip(ranks, row["lo"], row["hi"]):
        brackets.append((r, None if r == 0 else lo, None if r == n - 1 else hi))
    # One pass counts the values below every bracket.
    below_row = df.agg(*[
        (F.count_if(x < F.lit(lo)) if lo is not None else F.lit(0)).alias(f"b{i}")
        for i, (_, lo, _) in enumerate(brackets)]).first()
    # One more brings back the distinct values inside any bracket.
    inside_cond = F.lit(False)
    for _, lo, hi in brackets:
        c = F.lit(True)
        if lo is not None:
            c = c & (x >= F.lit(lo))
        if hi is not None:
            c = c & (x <= F.lit(hi))
        inside_cond = inside_cond | c
    inside = df.where(inside_cond).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    values = inside.limit(DRIVER_VALUES + 1).collect()
    if len(values) > DRIVER_VALUES:
        return _ranked_values(df, col, ranks)
    values = sorted((t["v"], t["c"]) for t in values)
    found: dict[int, object] = {}
    for i, (r, lo, hi) in enumerate(brackets):
        pos = r - below_row[f"b{i}"]
        cum = 0
        for v, c in values:
            if lo is not None and v < lo:
                continue
            if cum <= pos < cum + c:
                found[r] = v
                break
            cum += c
        if r not in found:
            raise RuntimeError("quantile bracket missed its order statistic")
    return found


def exact_quantiles(df: DataFrame, col: str, probs: list) -> list:
    """Linearly interpolated quantiles of the non-null values of ``col``.

    h = (n - 1) p; the quantile is x[floor h] + (h - floor h)(x[ceil h] -
    x[floor h]) on the sorted values. Decimal and integer columns give
    Decimal results; an empty column gives None for every p.
    """
    vals = df.select(F.col(col)).where(F.col(col).isNotNull())
    vals = vals.persist()
    try:
        n = vals.select(F.count(F.lit(1))).first()[0]
        if n == 0:
            return [None] * len(probs)
        hs = [(p if isinstance(p, Fraction) else Fraction(str(p))) * (n - 1) for p in probs]
        ranks = sorted({int(h) for h in hs} | {min(int(h) + (h.denominator != 1), n - 1) for h in hs})
        stats = _order_statistics(vals, col, n, ranks)
    finally:
        vals.unpersist()
    out = []
    for h in hs:
        lo = int(h)
        frac = h - lo
        a = stats[lo]
        if frac == 0:
            out.append(Decimal(a) if not isinstance(a, float) else a)
            continue
        b = stats[lo + 1]
        if isinstance(a, float) or isinstance(b, float):
            out.append(a + float(frac) * (b - a))
        else:
            da, db = Decimal(a), Decimal(b)
            fr = Decimal(frac.numerator) / Decimal(frac.denominator)
            out.append(da + fr * (db - da))
    return out
