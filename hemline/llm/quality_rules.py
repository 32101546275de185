"""Rule-based page quality, judged per page and per host.

Simple counts mark pages that are too short, repetitive or full of symbols.
A host whose pages mostly fail is dropped as a whole; the failure rates of
hosts with few pages are first shrunk towards that of all hosts, by a beta
prior fitted to the hosts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.llm.common import WORD_BREAK, landed, let, read_documents, window_hashes, words_of

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_SYMBOL_SHARE = 0.1
MAX_DUP_LINE_SHARE = 0.3
MAX_HOST_RATE = 0.5
REPEAT_WINDOW = 8


def repeated_words(words: Column, length: int = REPEAT_WINDOW) -> Column:
    """Words inside windows of ``length`` words that the text has twice or more."""
    def covered(starts: Column) -> Column:
        last = F.size(starts) - 1
        gaps = F.zip_with(F.slice(starts, 1, last), F.slice(starts, 2, last),
                          lambda a, b: F.least(b - a, F.lit(length)))
        return F.aggregate(gaps, F.lit(length), lambda total, gap: total + gap)

    def count(hashes: Column) -> Column:
        # Sorted with their places, equal windows are neighbours.
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = let(placed, lambda p: F.zip_with(
            F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p) - 1),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(
                F.expr("cast(array() as array<int>)"))))
        repeats = let(F.sort_array(F.array_distinct(F.flatten(twins))), covered)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(repeats)

    return let(window_hashes(words, length), count)


def page_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                host_col: str = "source") -> DataFrame:
    """The counts that the rules use, one row per page; a null text has no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_words(words).cast("long").alias("n_repeat_words")))
    dup_lines = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return docs.select(
        F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), counts.alias("c"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        dup_lines.cast("long").alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"),
    ).select("doc_id", "host", "c.*", "n_symbols", "n_dup_lines", "n_lines")


def base_failed() -> Column:
    """Too short, or mostly repeated passages."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def page_failed() -> Column:
    """Any rule broken: the base rules, symbols among the text, or repeated lines."""
    return (base_failed()
            | (F.col("n_symbols") > MAX_SYMBOL_SHARE * F.col("word_chars"))
            | (F.col("n_dup_lines") > MAX_DUP_LINE_SHARE * F.col("n_lines")))


def host_rates(pages: DataFrame) -> DataFrame:
    """Failure rate of every host, shrunk by a beta prior fitted to all hosts.

    The prior's mean is the failure rate of all pages. Its weight, in pages,
    follows from how far the hosts' rates differ beyond chance (the method of
    moments); if they don't, every host gets the common rate. Pages without a
    host belong to none.
    """
    hosts = landed(pages.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.sum(page_failed().cast("long")).alias("failures")),
        "host_failures")
    share = F.col("failures") / F.col("pages")
    mean = hosts.agg((F.sum("failures") / F.sum("pages")).alias("m")).first()["m"] or 0.0
    spread = hosts.agg(
        (F.sum(F.col("pages") * (share - mean) ** 2)).alias("between"),
        F.count(F.lit(1)).alias("hosts"), F.sum("pages").alias("pages"),
        F.sum(F.col("pages") ** 2).alias("squares")).first()
    chance = mean * (1 - mean)
    room = (spread["pages"] or 0) - (spread["squares"] or 0) / (spread["pages"] or 1)
    variance = ((spread["between"] or 0) - (spread["hosts"] - 1) * chance) / room if room > 0 else 0.0
    if variance > 0:
        weight = max(chance / variance - 1, 0.0)
        rate = (F.col("failures") + mean * weight) / (F.col("pages") + weight)
    else:
        rate = F.lit(float(mean))
    return hosts.withColumn("rate", rate)


def judged_pages(pages: DataFrame, max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Add base_failed and kept: no base rule broken and the host not rejected."""
    rejected = host_rates(pages).where(F.col("rate") > max_host_rate).select(
        "host", F.lit(True).alias("host_rejected"))
    return (pages.join(rejected, "host", "left")
            .withColumn("host_rejected", F.coalesce("host_rejected", F.lit(False)))
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected")))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, its source as the host."""
    pages = landed(page_counts(read_documents(spark, tables_dir)), "page_counts")
    return judged_pages(pages).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host", "host_rejected")
