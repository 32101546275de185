"""The effect of each attribute value on a target, the other attributes held fixed.

A least-squares fit with one coefficient per attribute value needs no row of
the table itself, only how often each pair of values occurs together and the
target's sum per value. Spark counts these; the equations that are left have
one unknown per value and are solved in place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EFFECT_SCHEMA = "factor string, value string, cases bigint, effect double"
# Scaled to unit columns, a direction of less variance than this carries no information.
NO_VARIANCE = 1e-11
NOT_INVOLVED = 1e-6


def _solve(pairs: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients, and whether the data determine each of them.

    A coefficient is undetermined if the fit doesn't change when it and others
    move together, as when two attributes always have the same values.
    """
    scale = 1 / np.sqrt(np.diag(pairs))
    variance, directions = np.linalg.eigh(pairs * scale[:, None] * scale)
    empty = variance < NO_VARIANCE * len(pairs)
    known = directions[:, ~empty]
    solution = scale * (known @ ((known.T @ (scale * sums)) / variance[~empty]))
    return solution, np.abs(directions[:, empty]).max(axis=1, initial=0) < NOT_INVOLVED


def factor_effects(cases: DataFrame, factors: list[str], target: Column) -> DataFrame:
    """One row per factor and value: its cases and its effect on the target.

    ``effect`` is the expected target less that for the factor's most common
    value (ties: the smallest text), all other factors equal; for that value it
    is 0. It is null where the data can't tell it apart from another factor's.
    Missing values form the value "none".
    """
    spark = cases.sparkSession
    named = cases.select(target.cast("double").alias("y"), *[
        F.coalesce(F.col(f).cast("string"), F.lit("none")).alias(f) for f in factors])
    cells = named.groupBy(*factors).agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y")).checkpoint(eager=True)
    # Every case has the value "" of the factor "", which stands for the intercept.
    terms = F.array(F.struct(F.lit("").alias("factor"), F.lit("").alias("value")), *[
        F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in factors])
    together = (cells.select("n", "y", terms.alias("terms"), F.explode(terms).alias("a"))
                .select("n", "y", "a", F.explode("terms").alias("b"))
                .groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("y").alias("y")).collect())
    count = {(tuple(r["a"]), tuple(r["b"])): r["n"] for r in together}
    total = {tuple(r["a"]): r["y"] for r in together if r["a"] == r["b"]}
    size = {a: n for (a, b), n in count.items() if a == b}
    base = {f: min((v for v in size if v[0] == f), key=lambda v: (-size[v], v[1].encode()))
            for f in {v[0] for v in size} - {""}}
    free = sorted(v for v in size if v not in base.values())
    rows = [(*v, size[v], 0.0) for v in base.values()]
    if free:
        effects, determined = _solve(np.array([[count.get((a, b), 0) for b in free] for a in free], float),
                                     np.array([total[v] for v in free]))
        rows += [(*v, size[v], float(e) if known else None)
                 for v, e, known in zip(free, effects, determined) if v[0]]
    return spark.createDataFrame(rows, EFFECT_SCHEMA)
