"""Find benchmark items inside training documents.

A short test item inside a long document makes the two look nothing alike, so
the search asks how much of the item the document contains. Each item keeps
only its smallest shingle hashes, its MinHash sketch. The sketch's length
depends on the item's size class and is just long enough that a document which
contains the required share of the item's shingles must hold at least one of
them. Documents that hold one are compared with the whole item. An item of fewer
words than a shingle is looked for as one run of its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.llm.common import free_name, landed, let, read_benchmark, read_documents, row_key, window_hashes, words_of

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MIN_LETTERS = 12  # shorter items, such as "yes" or "in 1990", are everyday phrases and no sign of a leak
NOT_WORD = r"[^\p{L}\p{N}]+"
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]"


def plain_words(text: Column) -> Column:
    """Words without case and punctuation; scripts without spaces give one word per character."""
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)
    return words_of(F.lower(spaced), NOT_WORD)


def shingles(words: Column, lengths: list[int]) -> Column:
    """Distinct hashes of all runs of each of the given lengths."""
    return F.array_distinct(F.concat(*(window_hashes(words, n) for n in lengths)))


def item_shingles(words: Column) -> Column:
    """An item's five-word shingles, or its only run if it is shorter."""
    short = F.when(F.size(words) == 1, shingles(words, [1]))
    for n in range(2, SHINGLE_WORDS):
        short = short.when(F.size(words) == n, shingles(words, [n]))
    return short.otherwise(shingles(words, [SHINGLE_WORDS]))


def item_sketches(items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row per item and hash of its sketch.

    Items are grouped into size classes by powers of two. A document may lack
    up to (1 - min_containment) of an item's shingles; one more than that many,
    taken for the largest item of the class, is the sketch's length.
    """
    n = F.size("shingles")
    largest = F.pow(F.lit(2), F.floor(F.log2(n)) + 1) - 1
    may_lack = F.floor(largest * (1 - min_containment) + 1e-9)
    return items.select(
        "item_id", "run", F.explode(F.slice(F.sort_array("shingles"), F.lit(1), (may_lack + 1).cast("int"))).alias("h"))


def contained_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text",
                    min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    An item counts as contained if the document has at least
    ``min_containment`` of its distinct shingles; one of fewer than five words
    must stand there whole. ``n_letters`` counts the item's letters and digits.
    Items without words are never found; nor is anything in a null or empty
    text. Rows that share a document id are reported once, with the highest
    containment.
    """
    items = benchmark.select(
        "item_id", F.length(F.regexp_replace("text", NOT_WORD, "")).alias("n_letters"),
        plain_words(F.col("text")).alias("words"))
    items = landed(items.where(F.size("words") > 0).select(
        "item_id", "n_letters", F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("run"),
        let(F.col("words"), item_shingles).alias("shingles")), "benchmark_shingles")
    short = sorted(r["run"] for r in items.where(F.col("run") < SHINGLE_WORDS).select("run").distinct().collect())
    sketches = landed(item_sketches(items, min_containment), "benchmark_sketches")
    # Sketches of longer items hold small hashes only, so most of a document's shingles need no lookup.
    highest = sketches.where(F.col("run") == SHINGLE_WORDS).agg(F.max("h")).first()[0]

    def probes(words: Column) -> Column:
        small = F.filter(shingles(words, [SHINGLE_WORDS]), lambda h: h <= F.lit(highest).cast("long"))
        return F.concat(small, shingles(words, short)) if short else small

    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    asked = own.select("doc_id", F.explode(let(plain_words(F.col("text")), probes)).alias("h"))
    found = landed(asked.join(sketches, "h").select("doc_id", "item_id").distinct(), "leak_candidates")

    every = let(plain_words(F.col("text")), lambda words: shingles(words, [*short, SHINGLE_WORDS]))
    suspects = own.join(found.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", every.alias("doc_shingles"))
    shared = F.size(F.array_intersect("shingles", "doc_shingles"))
    return (suspects.join(found, "doc_id").join(items, "item_id")
            .select("doc_id", "item_id", "n_letters", F.size("shingles").alias("n_shingles"), shared.alias("n_shared"))
            .groupBy("doc_id", "item_id", "n_letters", "n_shingles").agg(F.max("n_shared").alias("n_shared"))
            .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
            .where(F.col("containment") >= min_containment))


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """The documents that contain no benchmark item, all columns unchanged.

    Items of fewer than ``min_letters`` letters and digits remove nothing. Rows
    are judged one by one, whether their ids are null, repeated or unique.
    """
    row = free_name(docs, "_row")
    keyed = docs.withColumn(row, row_key())
    leaks = contained_items(keyed, benchmark, row).where(F.col("n_letters") >= min_letters)
    leaking = landed(leaks.select(F.col("doc_id").alias(row)).distinct(), "leaking_documents")
    return keyed.join(leaking, row, "left_anti").select(*(f"`{c}`" for c in docs.columns))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contained_items(read_documents(spark, tables_dir), read_benchmark(spark, tables_dir))
