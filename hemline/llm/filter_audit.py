"""How a set of filters would act in every possible order.

Rows are first counted by their mask, the set of filters that they fail. A row
is removed by the first filter of its mask, and all orders that begin with the
same letters are neighbours when orders are listed alphabetically. So a mask's
removals at one step cover a few intervals of ranks in that list. Counts are
added at the intervals' ends, and one running sum over the ranks gives the
removals of every order, however many rows there are.
"""

from __future__ import annotations

from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemline.llm.common import landed, let, read_documents, read_labels, words_of

MEASURES = ["removed", "good_lost", "toxic_lost"]


def order_rank(letters: tuple[str, ...], filters: str) -> int:
    """Place, from 0, of the first order that begins with these letters (its Lehmer code)."""
    left, rank = sorted(filters), 0
    for letter in letters:
        rank += left.index(letter) * factorial(len(left) - 1)
        left.remove(letter)
    return rank


def removal_intervals(filters: str) -> list[tuple[str, int, int, int]]:
    """Per mask and step, the ranks [first, after) of the orders that remove its rows there."""
    rows = []
    for step in range(1, len(filters) + 1):
        for begin in permutations(sorted(filters), step):
            first, rest = order_rank(begin, filters), sorted(set(filters) - set(begin))
            for more in range(len(rest) + 1):
                for others in combinations(rest, more):
                    mask = "".join(sorted((begin[-1], *others)))
                    rows.append((mask, step, first, first + factorial(len(rest))))
    return rows


def filter_interactions(counts: DataFrame, filters: str) -> DataFrame:
    """Totals of every order and step from the number of rows per part and mask.

    ``counts`` has the columns part, mask (the letters of the failed filters in
    alphabetical order, perhaps none), rows, good and toxic; several rows may
    share a part and mask. ``filters`` holds one letter per filter. Each part
    gives one row per order and step, zeros included:

    * kept, removed: rows left after the step and removed by it;
    * redundant: rows that fail its filter but were removed earlier;
    * unique_fails: rows that fail this filter alone;
    * good_lost, toxic_lost: good and toxic rows among the removed;
    * shapley: the filter's removals summed over all orders.
    """
    spark, letters = counts.sparkSession, sorted(filters)
    orders = spark.createDataFrame(
        [("".join(order), rank, step, letter) for rank, order in enumerate(permutations(letters))
         for step, letter in enumerate(order, 1)], "filter_order string, rank int, step int, letter string")
    intervals = spark.createDataFrame(removal_intervals(filters), "mask string, step int, first int, after int")

    cells = counts.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("rows", "good", "toxic")])
    per_part = cells.groupBy("part").agg(
        F.sum("rows").alias("total"),
        F.map_from_entries(F.array(*[F.struct(F.lit(x), F.sum(F.when(F.contains("mask", F.lit(x)), F.col("rows"))
                                                              .otherwise(0))) for x in letters])).alias("fails"),
        F.map_from_entries(F.array(*[F.struct(F.lit(x), F.sum(F.when(F.col("mask") == x, F.col("rows"))
                                                              .otherwise(0))) for x in letters])).alias("alone"))

    # Both tables of orders are fixed: their size depends on the number of filters alone.
    changes = cells.join(F.broadcast(intervals), "mask").select(
        "part", "step", F.explode(F.array(*[F.struct(F.col(at).alias("rank"), *[
            (sign * F.col(c)).alias(m) for c, m in zip(("rows", "good", "toxic"), MEASURES)])
            for at, sign in (("first", 1), ("after", -1))])).alias("c")).select("part", "step", "c.*")
    grid = per_part.select("part", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step")).select(
        "part", "step", F.explode(F.sequence(F.lit(0), F.lit(factorial(len(letters)) - 1))).alias("rank"),
        *[F.lit(0).cast("long").alias(m) for m in MEASURES])
    at_rank = changes.unionByName(grid).groupBy("part", "step", "rank").agg(*[F.sum(m).alias(m) for m in MEASURES])
    up_to_rank = Window.partitionBy("part", "step").orderBy("rank")
    by_order = at_rank.select("part", "step", "rank", *[F.sum(m).over(up_to_rank).alias(m) for m in MEASURES])

    so_far = Window.partitionBy("part", "rank").orderBy("step")
    return by_order.join(F.broadcast(orders), ["rank", "step"]).join(per_part, "part").select(
        "part", "filter_order", "step", (F.col("total") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (F.col("fails")[F.col("letter")] - F.col("removed")).alias("redundant"),
        F.col("alone")[F.col("letter")].alias("unique_fails"), "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "letter")).alias("shapley"))


def failed_text_filters(text: Column) -> Column:
    """The letters of the text filters that a text fails, in alphabetical order.

    A: fewer than 50 words. B: fewer than 65 % of the words are distinct.
    C: over 5 % of the characters are capitals A-Z. D: has a character of #$%&*|.
    """
    def size_and_variety(words: Column) -> Column:
        few = F.when(F.size(words) < 50, "A").otherwise("")
        dull = F.when(100 * F.size(F.array_distinct(words)) < 65 * F.size(words), "B").otherwise("")
        return F.concat(few, dull)

    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return F.concat(let(words_of(text), size_and_variety),
                    F.when(100 * capitals > 5 * F.length(text), "C").otherwise(""),
                    F.when(text.rlike(r"[#$%&*|]"), "D").otherwise(""))


def masked_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows, good and toxic ones per source and mask of the filters A to E.

    E: the same text stands at a smaller doc_id, anywhere in the table. All
    rows of a text but the first fail it, and equal texts agree in the other
    filters. So the rows are counted as if all failed E, and the first row of
    each text is then moved to the mask without it; no row has to look for its
    copies. Null texts count as empty and null sources as "". Of rows that
    share text and id, one is the first. Labels of repeated ids count once.
    """
    text = F.coalesce("text", F.lit(""))
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max((F.coalesce("quality", F.lit(0)) == 1).cast("long")).alias("good"),
        F.max((F.coalesce("toxic", F.lit(0)) == 1).cast("long")).alias("toxic"))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failed_text_filters(text).alias("mask"),
                       F.unhex(F.sha2(text, 256)).alias("same")).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    rows = landed(rows, "failed_filters")
    first = rows.groupBy("same").agg(
        F.min(F.struct("doc_id", "part", "mask", "good", "toxic")).alias("first")).select("first.*")

    def counted(some: DataFrame, ending: str, sign: int) -> DataFrame:
        return some.groupBy("part", "mask").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")).select(
            "part", F.concat("mask", F.lit(ending)).alias("mask"),
            *[(sign * F.col(c)).alias(c) for c in ("rows", "good", "toxic")])

    firsts = landed(first, "first_of_text")
    return counted(rows, "E", 1).unionByName(counted(firsts, "E", -1)).unionByName(counted(firsts, "", 1))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source in all 120 orders."""
    counts = masked_counts(read_documents(spark, tables_dir), read_labels(spark, tables_dir))
    return filter_interactions(counts, "ABCDE")
