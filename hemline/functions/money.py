"""Line pricing on exact decimals.

Each step is rounded to pennies half-up, the way a till does it:
unit price from the list price and discount, unit cost from the list price
and margin (the discount does not touch cost), totals times quantity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.schemas import MONEY


def unit_price(list_price="list_price", discount="discount") -> Column:
    lp, d = F.col(list_price), F.col(discount)
    return F.round(lp * (F.lit(1) - d), 2).cast(MONEY)


def unit_cost(list_price="list_price", margin="margin") -> Column:
    lp, m = F.col(list_price), F.col(margin)
    return F.round(lp * (F.lit(1) - m), 2).cast(MONEY)


def extend(unit: Column, quantity="quantity") -> Column:
    return F.round(unit * F.col(quantity), 2).cast(MONEY)


def line_economics(lines: DataFrame) -> DataFrame:
    """Add unit_price, total_amount, unit_cost, total_cost and profit."""
    return (
        lines
        .withColumn("unit_price", unit_price())
        .withColumn("unit_cost", unit_cost())
        .withColumn("total_amount", extend(F.col("unit_price")))
        .withColumn("total_cost", extend(F.col("unit_cost")))
        .withColumn("profit", (F.col("total_amount") - F.col("total_cost")).cast(MONEY))
    )


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
