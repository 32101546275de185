"""Drop the lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.llm.common import free_name, landed, let, read_documents
from hemline.llm.near_duplicates import near_duplicate_groups

MAX_PAGE_RATIO = 0.01
MIN_PAGES = 5


def line_key(line: Column) -> Column:
    """Lines that differ in outer white space only are the same line."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r\f\v ")))


def site_boilerplate(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                     max_ratio: float = MAX_PAGE_RATIO, min_pages: int = MIN_PAGES,
                     id_col: str = "doc_id") -> DataFrame:
    """Per host, the keys of lines on more than ``max_ratio`` of its pages.

    Near copies of a page count as one page, here and in the host's total, so
    what they have in common isn't taken for a frame. A line must stand on at
    least ``min_pages`` pages. A host's list can't exceed its mean number of
    lines per page divided by the ratio, however many pages it has. Rows that
    share an id count as one page, rows without one aren't counted.
    """
    pages = docs.where(F.col(host_col).isNotNull() & F.col(text_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(host_col).alias("host"), F.col(id_col).alias("page"), F.col(text_col).alias("text"))
    groups = near_duplicate_groups(pages, "page").select(
        F.col("doc_id").alias("page"), F.col("component_id").alias("original")).distinct()
    keys = F.array_distinct(F.transform(
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"\S")), line_key))
    framed = landed(pages.select("host", "page", keys.alias("lines")).join(groups, "page"), "page_lines")
    totals = framed.groupBy("host").agg(F.countDistinct("original").alias("total"))
    lines = (framed.select("host", "original", F.explode("lines").alias("line"))
             .groupBy("host", "line").agg(F.countDistinct("original").alias("pages"))
             .where(F.col("pages") >= min_pages))
    return (lines.join(totals, "host").where(F.col("pages") > max_ratio * F.col("total"))
            .groupBy("host").agg(F.collect_set("line").alias("lines")))


def without_boilerplate(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                        max_ratio: float = MAX_PAGE_RATIO, min_pages: int = MIN_PAGES,
                        dropped_col: str | None = None) -> DataFrame:
    """The documents with their site's boilerplate lines cut from the text.

    All rows and other columns stay. Null and empty texts and pages without a
    host are unchanged. So is a page that has nothing but boilerplate: it is a
    copy of other pages rather than their frame, and a matter for
    deduplication. ``dropped_col`` names an extra column with the number of
    lines dropped.
    """
    found = landed(site_boilerplate(docs, text_col, host_col, max_ratio, min_pages), "boilerplate")
    host, lines = free_name(docs, "_host"), free_name(docs, "_lines")
    kept = F.filter(F.split(text_col, "\n"), lambda x: ~F.array_contains(lines, line_key(x)))
    count = free_name(docs, "_dropped")
    cut = F.when(F.col(lines).isNotNull(), let(
        F.array_join(kept, "\n"), lambda rest: F.when(rest.rlike(r"\S"), rest).otherwise(F.col(text_col)))).otherwise(
        F.col(text_col))
    out = docs.join(found.select(F.col("host").alias(host), F.col("lines").alias(lines)),
                    F.col(host_col) == F.col(host), "left").withColumn(count, cut)
    result = [F.col(count).alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    if dropped_col:
        fewer = F.size(F.split(text_col, "\n")) - F.size(F.split(count, "\n"))
        result.append(F.when(F.col(text_col) == F.col(count), 0).otherwise(fewer).alias(dropped_col))
    return out.select(*result)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats."""
    return without_boilerplate(read_documents(spark, tables_dir), dropped_col="lines_dropped")
