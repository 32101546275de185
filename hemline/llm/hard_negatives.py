"""Mine hard negatives: rows that score nearly as high as a true match but are none.

The search reads vectors one dimension at a time, in blocks of rows. For each
anchor the dimensions come in order of its own largest components, as these
decide most of the score. After every few dimensions, the least and the most
that the unread ones can still add, by the block's smallest and largest value
in each, bound every row's score. Rows whose bounds lie outside the scores
that are looked for leave the candidate bitmap, and only the remaining rows
are scored in full. All scores are exact.

Anchors are taken in groups of bounded size. Each group is compared with the
whole table in one pass that shuffles nothing but the best rows of each task.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemline.llm.common import landed
from hemline.llm.workers import map_batches
from hemline.session import fresh_work_path

ANCHORS_AT_ONCE = 20_000
DIMENSIONS_AT_ONCE = 8

# Ship these functions to executors by value, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", scale: float = 256.0) -> DataFrame:
    """Rows that take part, with components as whole numbers, floor(scale * x).

    Rows without an id, label or vector, or with a component that is null or
    not finite, are left out.
    """
    def finite(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))

    return vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()
                         & F.coalesce(F.forall(vector_col, finite), F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


class Block:
    """Rows of one batch, stored by dimension; shorter vectors end in zeros."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch.column("id").to_numpy()
        self.labels = batch.column("label").to_numpy()
        vectors = batch.column("vector")
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        sizes = np.diff(vectors.offsets.to_numpy())
        self.columns = np.zeros((int(sizes.max(initial=0)), len(sizes)))
        row = np.repeat(np.arange(len(sizes)), sizes)
        self.columns[np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes), row] = values
        self.lowest, self.highest = self.columns.min(axis=1), self.columns.max(axis=1)

    def search(self, anchor: np.ndarray, candidates: np.ndarray, at_least: float, at_most: float,
               best: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Candidates whose score lies between two limits, and their scores.

        With ``best``, rows that can't be among that many highest are dropped
        as well; ties with the last of them stay.
        """
        anchor = anchor[:len(self.columns)]
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.lowest[:len(anchor)], anchor * self.highest[:len(anchor)]], axis=0)[:, order]
        unread = ends.sum(axis=1)
        rows = np.flatnonzero(candidates)
        scores = np.zeros(len(rows))
        for at in range(0, len(order), DIMENSIONS_AT_ONCE):
            some = order[at:at + DIMENSIONS_AT_ONCE]
            scores += anchor[some] @ self.columns[some[:, None], rows]
            unread = unread - ends[:, at:at + DIMENSIONS_AT_ONCE].sum(axis=1)
            if best and len(rows) > best:
                at_least = max(at_least, np.partition(scores, -best)[-best] + unread[0])
            alive = (scores + unread[1] >= at_least) & (scores + unread[0] <= at_most)
            rows, scores = rows[alive], scores[alive]
            if not len(rows):
                break
        fits = (scores >= at_least) & (scores <= at_most)
        return rows[fits], scores[fits]


class Best:
    """The few highest scores seen so far; of equal scores, the smaller ids."""

    def __init__(self, size: int):
        self.size = size
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(ids):
            scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
            first = np.lexsort((ids, -scores))[:self.size]
            self.scores, self.ids = scores[first], ids[first]

    @property
    def floor(self) -> float:
        """Rows below this score can't get in."""
        return self.scores[-1] if len(self.scores) == self.size else -math.inf


NEGATIVE_SCHEMA = ("anchor_id long, positive_id long, rank int, negative_id long, "
                   "positive_score long, negative_score long")
FOUND_SCHEMA = "anchor_id long, slot int, found_id long, score long"


def found_batch(anchor_ids: list[int], kept: list[list[Best]]) -> pa.RecordBatch:
    rows = [(anchor, slot, int(i), int(s)) for anchor, slots in zip(anchor_ids, kept)
            for slot, best in enumerate(slots) for i, s in zip(best.ids, best.scores)]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    columns = zip(*rows) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      names=[f.split()[0] for f in FOUND_SCHEMA.split(", ")])


def best_matches(rows: DataFrame, anchors: list, size: int) -> DataFrame:
    """Each task's ``size`` highest-scoring other rows with the anchor's label."""
    ids, labels = [a["id"] for a in anchors], [a["label"] for a in anchors]
    vectors = [np.array(a["vector"], float) for a in anchors]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [[Best(size)] for _ in ids]
        for block in (Block(b) for b in batches if len(b)):
            for anchor, label, vector, (best,) in zip(ids, labels, vectors, kept):
                same = (block.labels == label) & (block.ids != anchor)
                found, scores = block.search(vector, same, best.floor, math.inf, size)
                best.add(scores, block.ids[found])
        yield found_batch(ids, kept)

    return map_batches(rows, scan, FOUND_SCHEMA)


def best_negatives(rows: DataFrame, anchors: list, size: int, percent: int) -> DataFrame:
    """Each task's ``size`` highest-scoring rows of other labels below each positive.

    A row counts if its score is at most the positive's and at least
    ``percent`` of it. A slot is the place of the positive in the anchor's list.
    """
    ids, labels = [a["id"] for a in anchors], [a["label"] for a in anchors]
    vectors = [np.array(a["vector"], float) for a in anchors]
    windows = [[(-(-percent * p["score"] // 100), p["score"]) for p in a["positives"]] for a in anchors]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [[Best(size) for _ in slots] for slots in windows]
        for block in (Block(b) for b in batches if len(b)):
            for label, vector, slots, bests in zip(labels, vectors, windows, kept):
                lows = [max(low, best.floor) for (low, _), best in zip(slots, bests)]
                found, scores = block.search(vector, block.labels != label, min(lows), slots[0][1])
                for low, (_, high), best in zip(lows, slots, bests):
                    fits = (scores >= low) & (scores <= high)
                    best.add(scores[fits], block.ids[found[fits]])
        yield found_batch(ids, kept)

    return map_batches(rows, scan, FOUND_SCHEMA)


def ranked(found: DataFrame, size: int) -> DataFrame:
    """The best rows over all tasks, with their rank from 1."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   percent: int = 80) -> DataFrame:
    """The hardest negatives of each anchor's best positives.

    ``vectors`` and ``anchors`` come from :func:`usable_vectors`. An anchor's
    positives are the other rows of its label with the highest inner products.
    The negatives of a positive are the highest-scoring rows of other labels
    whose score lies between ``percent`` of the positive's and the positive's own.
    Equal scores go by the smaller id. Fewer rows come back where fewer exist;
    a positive with a negative score has none. Anchor ids should be unique: of
    repeated ones, one row is used. Scores are exact up to 2**53.
    """
    spark = vectors.sparkSession
    rows = landed(vectors, "vectors")
    chosen = landed(anchors.dropDuplicates(["id"]), "anchors")
    groups = max(1, -(-chosen.count() // ANCHORS_AT_ONCE))
    result = fresh_work_path(spark, "llm", "hard_negatives")
    for group in range(groups):
        some = chosen.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group)
        matches = landed(ranked(best_matches(rows, some.collect(), positives), positives), "positives")
        by_anchor = matches.groupBy(F.col("anchor_id").alias("id")).agg(
            F.sort_array(F.collect_list(F.struct("rank", "found_id", "score"))).alias("positives"))
        with_positives = some.join(by_anchor, "id").collect()
        best = ranked(best_negatives(rows, with_positives, negatives, percent), negatives)
        positive = matches.select("anchor_id", (F.col("rank") - 1).alias("slot"),
                                  F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
        best.join(positive, ["anchor_id", "slot"]).select(
            "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(f"{result}/anchors={group}")
    return spark.read.schema(NEGATIVE_SCHEMA).parquet(*[f"{result}/anchors={g}" for g in range(groups)])
