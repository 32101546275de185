"""Running this package's functions in Spark's Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hemline.session import ship_package


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``mapInArrow`` for functions of this package, which workers may not have installed."""
    ship_package(df.sparkSession)
    return df.mapInArrow(work, schema)
