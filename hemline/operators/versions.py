"""Choosing one record per key: the latest version, or the first seen.

Both aggregate with a partial (map-side) step, so each key's records are
reduced before the shuffle and no key's group is ever gathered whole. A record
travels as one struct, which costs a single comparison per row however many
columns it has; callers select the columns they need first, so that the scan
reads no others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], version: str) -> DataFrame:
    """One row per key: the record with the greatest ``version`` value.

    Records equal in key and version must be identical copies, so which of
    them survives does not matter.
    """
    return _one_per_key(df, key, version, F.max_by)


def first_per_key(df: DataFrame, key: str | list[str], order: str) -> DataFrame:
    """One row per key: the record with the smallest ``order`` value."""
    return _one_per_key(df, key, order, F.min_by)


def _one_per_key(df: DataFrame, key: str | list[str], order: str,
                 pick: Callable[[Column, Column], Column]) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    record = pick(F.struct(*others), F.col(order)).alias("_record")
    return df.groupBy(*keys).agg(record).select(*keys, "_record.*").select(*df.columns)
