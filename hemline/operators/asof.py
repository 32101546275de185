"""Join rows to the version of a record that was in force at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, versions: DataFrame, keys: list[str], at: str, since: str, name: str,
               following: bool = False) -> DataFrame:
    """Add the matching version of each row as a struct column ``name``.

    That is the key's latest version with ``since`` at or before the row's
    ``at``, or with ``following`` the earliest one at or after it; null if there
    is none. All rows stay. A key's versions travel together, in one sorted
    array, so every row is joined once however many versions there are; they
    should be few beside the rows, such as a product's prices.
    """
    others = [c for c in versions.columns if c not in keys and c != since]
    history = versions.groupBy(*keys).agg(
        F.array_sort(F.collect_set(F.struct(since, *others))).alias("_versions"))
    if following:
        match = F.try_element_at(F.filter("_versions", lambda v: v[since] >= F.col(at)), F.lit(1))
    else:
        match = F.try_element_at(F.filter("_versions", lambda v: v[since] <= F.col(at)), F.lit(-1))
    return rows.join(history, keys, "left").withColumn(name, match).drop("_versions")
