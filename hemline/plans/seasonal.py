"""A revenue forecast that knows weekdays and seasons."""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.plans.common import star_lines
from hemline.schemas import TOTAL

HORIZON = 30
YEAR = 365
FORECAST_SCHEMA = "category string, forecast_date date, forecast double"

# How far a category's pattern is expected to lie from that of all revenue, as shares of its
# mean: its level, trend over the whole period, each weekday, and each month.
LEVEL_SPREAD, TREND_SPREAD, WEEKDAY_SPREAD, MONTH_SPREAD = 1.0, 0.3, 0.1, 0.1

# Ship these functions to executors by value, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def calendar_terms(first: dt.date, days: np.ndarray, trained: int) -> tuple[np.ndarray, np.ndarray]:
    """One row per day: level, trend, weekday and, after a year of data, month; and each term's spread."""
    dates = pd.Timestamp(first) + pd.to_timedelta(days, "D")
    weekdays = (np.asarray(dates.weekday)[:, None] == np.arange(1, 7)).astype(float)
    terms = [np.ones((len(days), 1)), (days / trained - 0.5)[:, None], weekdays]
    spreads = [LEVEL_SPREAD, TREND_SPREAD] + [WEEKDAY_SPREAD] * 6
    if trained >= YEAR:
        terms.append((np.asarray(dates.month)[:, None] == np.arange(2, 13)).astype(float))
        spreads += [MONTH_SPREAD] * 11
    return np.hstack(terms), np.array(spreads)


def pattern(terms: np.ndarray, revenue: np.ndarray, spreads: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Coefficients that fit the revenue, drawn towards the expected ones as far as it is noisy.

    A series that repeats exactly is followed exactly. In a thin, noisy one most
    of the pattern comes from what all categories have in common.
    """
    mean = revenue.mean()
    if mean <= 0:
        return np.zeros(terms.shape[1])
    plain = np.linalg.lstsq(terms, revenue, rcond=None)[0]
    noise = ((revenue - terms @ plain) ** 2).sum() / max(len(revenue) - terms.shape[1], 1)
    pull = np.diag(max(noise, 1e-12 * mean ** 2) / (spreads * mean) ** 2)
    return np.linalg.solve(terms.T @ terms + pull, terms.T @ revenue + pull @ (expected * mean))


def typical(expected: np.ndarray, revenue: np.ndarray) -> np.ndarray:
    """Move expected revenue towards that of a typical day, which has as many better days as worse.

    A category with a few large sales has a mean that hardly any day reaches.
    Half the way to the median keeps the daily error low and the sum in sight.
    """
    seen = expected[:len(revenue)]
    if not seen.sum():
        return expected
    ratios = np.divide(revenue, seen, out=np.ones(len(seen)), where=seen > 0)
    order = np.argsort(ratios)
    median = ratios[order][np.searchsorted(np.cumsum(seen[order]), seen.sum() / 2)]
    return expected * (1 + median) / 2


def seasonal_revenue(days: DataFrame, first: dt.date, last: dt.date, horizon: int = HORIZON) -> DataFrame:
    """Forecasts of each category for ``horizon`` days after ``last``, and for as many up to it.

    ``days`` has category, sale_date and revenue (a double), with days without
    sales left out. The forecasts up to ``last`` learn from earlier days alone.
    Every category is fitted in a task of its own; only the revenue per day of
    all categories together comes to the driver.
    """
    total = {r["sale_date"]: r["revenue"] for r in days.groupBy("sale_date").agg(F.sum("revenue").alias("revenue")).collect()}
    n = (last - first).days + 1

    def series(of: dict) -> np.ndarray:
        return np.array([of.get(first + dt.timedelta(i), 0.0) for i in range(n)])

    def forecast(revenue: np.ndarray, trained: int, common: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        terms, spreads = calendar_terms(first, np.arange(trained + horizon), trained)
        if common is None:
            common = np.eye(len(spreads))[0]
        fit = pattern(terms[:trained], revenue[:trained], spreads, common)
        expected = np.maximum(terms @ fit, 0.0)
        return typical(expected, revenue[:trained])[trained:], fit / (revenue[:trained].mean() or 1.0)

    spans = [t for t in (n - horizon, n) if t > 0]
    shared = {t: forecast(series(total), t, None)[1] for t in spans}

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        own = series(dict(zip(rows["sale_date"], rows["revenue"])))
        parts = [pd.DataFrame({"forecast_date": [first + dt.timedelta(t + i) for i in range(horizon)],
                               "forecast": forecast(own, t, shared[t])[0]}) for t in spans]
        return pd.concat(parts).assign(category=rows["category"].iloc[0])[["category", "forecast_date", "forecast"]]

    return days.groupBy("category").applyInPandas(fit, FORECAST_SCHEMA)


def seasonal_forecast(spark: SparkSession, tables_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Daily revenue per category: the last days beside their forecast, and the days to come.

    Less than ``horizon`` days of sales leave no earlier ones to learn from, and
    so no forecast for the past.
    """
    days = star_lines(spark, tables_dir).groupBy("category", "sale_date").agg(
        F.sum("total_amount").cast(TOTAL).alias("revenue")).checkpoint(eager=True)
    span = days.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last")).first()
    if span["first"] is None:
        return spark.createDataFrame([], "category string, forecast_date date, revenue decimal(28,2), forecast double")
    ahead = seasonal_revenue(days.withColumn("revenue", F.col("revenue").cast("double")), *span, horizon)
    actual = days.withColumnRenamed("sale_date", "forecast_date")
    known = F.when(F.col("forecast_date") <= F.lit(span["last"]), F.coalesce("revenue", F.lit(0))).cast(TOTAL)
    return ahead.join(actual, ["category", "forecast_date"], "left").select(
        "category", "forecast_date", known.alias("revenue"), "forecast")
