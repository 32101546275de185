"""Text quality from a generalised additive model with pairwise interactions.

Each text is measured by a few plain features. The model adds up one number
per feature, read from a table by the bin that the value falls into, and one
per chosen pair of features. The tables are learnt by boosting: very shallow
trees on one feature at a time, in turns, so that every feature's table can be
read on its own.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.llm.common import held_out, landed, read_documents, read_labels, training_sample
from hemline.llm.workers import map_batches

PER_CLASS = 20_000  # labelled documents of either class to learn from, at most
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.15
THRESHOLD = 0.3

FEATURES = ("log_words", "mean_word_bytes", "symbol_share", "punctuation_share", "digit_share",
            "upper_share", "space_share", "distinct_words", "top_word_share", "adjacent_repeats",
            "repeated_pairs", "log_line_words", "repeated_lines", "final_stop")

SYMBOLS = b"#*$%&|<>{}[]\\^~=+_@/"
PUNCTUATION = b".,;:!?'\"()-"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
SPACES = b" \t\r\n\f\v"


def text_features(text: str) -> tuple[float, ...]:
    """The values of FEATURES for one text; all 0 for an empty one."""
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURES)
    data = text.encode("utf-8", "replace")
    size, n = len(data), len(words)

    def share(chars: bytes) -> float:
        return 1 - len(data.translate(None, chars)) / size

    counts = Counter(words)
    pairs = set(zip(words, words[1:]))
    lines = [x for x in text.split("\n") if x and not x.isspace()]
    return (np.log1p(n), (size - n) / n, share(SYMBOLS), share(PUNCTUATION), share(DIGITS), share(UPPER),
            share(SPACES), len(counts) / n, max(counts.values()) / n,
            sum(map(str.__eq__, words, words[1:])) / n, 1 - len(pairs) / max(n - 1, 1),
            np.log1p(n / len(lines)), 1 - len(set(lines)) / len(lines), float(words[-1][-1] in ".!?"))


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the features of every row; a null text counts as empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_features(t.as_py() or "") for t in batch.column(1)], float)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c) for c in rows.reshape(-1, len(FEATURES)).T)],
                names=["doc_id", *FEATURES])

    return map_batches(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col)), measure,
        "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES))


@dataclass
class AdditiveModel:
    """Bin edges per feature, one table per feature and one per pair of features."""

    edges: list[np.ndarray]
    tables: np.ndarray                       # feature x bin
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]  # bin x bin
    intercept: float

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        total = np.full(len(values), self.intercept)
        for f, edges in enumerate(self.edges):
            total += self.tables[f][np.searchsorted(edges, values[:, f], "right")]
        coarse = binned(values, self.pair_edges)
        for (a, b), table in self.pairs.items():
            total += table[coarse[:, a], coarse[:, b]]
        return total


def binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, values[:, f], "right") for f, e in enumerate(edges)])


def _edges(values: np.ndarray, bins: int) -> list[np.ndarray]:
    cuts = np.linspace(0, 1, bins + 1)[1:-1]
    return [np.unique(np.quantile(column, cuts)) for column in values.T]


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _stump_forest(g: np.ndarray, h: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A tree with few leaves over ordered bins: the step for each bin."""
    parts = [(0, len(g))]
    while len(parts) < leaves:
        best = (1e-9, None, 0)
        for part in parts:
            a, b = part
            if b - a > 1:
                left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
                all_g, all_h = g[a:b].sum(), h[a:b].sum()
                gains = _gain(left_g, left_h) + _gain(all_g - left_g, all_h - left_h) - _gain(all_g, all_h)
                at = int(gains.argmax())
                best = max(best, (gains[at], part, a + at + 1), key=lambda x: x[0])
        if best[1] is None:
            break
        parts.remove(best[1])
        parts += [(best[1][0], best[2]), (best[2], best[1][1])]
    step = np.zeros(len(g))
    for a, b in parts:
        step[a:b] = g[a:b].sum() / (h[a:b].sum() + 1.0)
    return step


def _corner_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a grid into four corners: its gain and the step for each cell."""
    def corners(x: np.ndarray) -> np.ndarray:
        low = x.cumsum(0).cumsum(1)
        a = low[:-1, :-1]
        b, c = low[:-1, -1:] - a, low[-1:, :-1] - a
        return np.stack([a, b, c, low[-1, -1] - a - b - c])

    if min(g.shape) < 2:
        return 0.0, np.zeros_like(g)
    cg, ch = corners(g), corners(h)
    gains = _gain(cg, ch).sum(0) - _gain(g.sum(), h.sum())
    i, j = np.unravel_index(int(gains.argmax()), gains.shape)
    leaf = cg[:, i, j] / (ch[:, i, j] + 1.0)
    step = np.empty_like(g)
    step[:i + 1, :j + 1], step[:i + 1, j + 1:], step[i + 1:, :j + 1], step[i + 1:, j + 1:] = leaf
    return float(gains[i, j]), step


def fit_additive(values: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, pairs: int = PAIRS) -> AdditiveModel:
    """Learn the tables by cyclic boosting, then those of the pairs that still help most."""
    rate_of_ones = (labels.sum() + 1) / (len(labels) + 2)
    edges, pair_edges = _edges(values, BINS), _edges(values, PAIR_BINS)
    model = AdditiveModel(edges, np.zeros((len(edges), BINS)), pair_edges, {},
                          float(np.log(rate_of_ones / (1 - rate_of_ones))))
    bins, coarse = binned(values, edges), binned(values, pair_edges)
    total = np.full(len(values), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for f, e in enumerate(edges):
            (g, h), n = slopes(), len(e) + 1
            step = RATE * _stump_forest(np.bincount(bins[:, f], g, n), np.bincount(bins[:, f], h, n))
            model.tables[f, :n] += step
            total += step[bins[:, f]]

    def grid(a: int, b: int) -> tuple[float, np.ndarray, np.ndarray]:
        (g, h), shape = slopes(), (len(pair_edges[a]) + 1, len(pair_edges[b]) + 1)
        cell = coarse[:, a] * shape[1] + coarse[:, b]
        gain, step = _corner_tree(*(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (g, h)))
        return gain, step, cell

    by_gain = sorted(itertools.combinations(range(len(edges)), 2), key=lambda p: -grid(*p)[0])
    for _ in range(rounds // 3):
        for pair in by_gain[:pairs]:
            _, step, cell = grid(*pair)
            model.pairs[pair] = model.pairs.get(pair, 0) + RATE * step
            total += RATE * step.ravel()[cell]
    return model


def fit_quality(features: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> AdditiveModel:
    """Learn from at most ``per_class`` documents of either label.

    Classes are weighed as they are in the sample. Without any label the model
    gives every text the same score of one half.
    """
    ids = training_sample(labels, "quality", per_class)
    rows = features.join(F.broadcast(ids), "doc_id").select("label", *FEATURES).toPandas()
    if rows.empty:
        none = [np.array([])] * len(FEATURES)
        return AdditiveModel(none, np.zeros((len(FEATURES), BINS)), none, {}, 0.0)
    return fit_additive(rows[list(FEATURES)].to_numpy(float), rows["label"].to_numpy(float))


def quality_scores(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and the probability of good quality for every measured row."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]])
            scores = 1 / (1 + np.exp(-np.clip(model.log_odds(values), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return map_batches(features.select("doc_id", *FEATURES), score, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    features = landed(measured(read_documents(spark, tables_dir)), "text_features")
    model = fit_quality(features, read_labels(spark, tables_dir))
    return quality_scores(features, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
