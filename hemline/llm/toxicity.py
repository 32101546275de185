"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that look-alike letters and digits standing in for
letters don't hide a word. One Aho-Corasick automaton then finds every lexicon
entry and every exception phrase in a single pass. The summed weight, divided
by the text's length, is turned into a probability.

The lexicon starts from a few common insults and learns further words and word
beginnings, with their weights, from labelled documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemline.llm.common import held_out, landed, read_documents, read_labels, training_sample
from hemline.llm.workers import map_batches

PER_CLASS = 4000       # labelled documents of either class to learn from, at most
MIN_CONTEXTS = 8       # different surroundings that a learnt term must occur in
MIN_EVIDENCE = 30.0    # likelihood-ratio statistic; chance reaches this about once in 10**8 terms
STEM_LENGTHS = (4, 5, 6)

# Common insults, each matched at the beginning of a word.
INSULTS = ("idiot", "moron", "imbecile", "stupid", "scum", "loser", "pathetic", "worthless",
           "disgusting", "trash", "clown", "vermin", "bastard", "dumbass", "shithead")
INSULT_WEIGHT = 4.0
# Harmless phrases that contain such a word.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown", "pathetic fallacy")

# Letters of other scripts that look like Latin ones, and digits used for letters.
FOLD = str.maketrans("авекмнорстухіѕјαειοκνρτυ" "0134578", "abekmhopctyxisjaeiokvptu" "oieastb")
SIGNS_IN_WORDS = re.compile(r"[@$](?=\w)")
NOT_LETTERS = re.compile(r"[\W_]+")


def folded(text: str) -> str:
    """Lower case, look-alikes replaced, words separated by single spaces."""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    if "@" in text or "$" in text:
        text = SIGNS_IN_WORDS.sub(lambda m: "a" if m[0] == "@" else "s", text)
    return f" {NOT_LETTERS.sub(' ', text.lower().translate(FOLD)).strip()} "


@dataclass
class ToxicityModel:
    """Lexicon, exceptions, and the line that maps a weight density to log-odds."""

    weights: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, INSULT_WEIGHT))
    exceptions: tuple[str, ...] = EXCEPTIONS
    intercept: float = -4.0
    slope: float = 6.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(f" {folded(term).strip()}", (len(folded(term)) - 1, weight))
        for phrase in self.exceptions:
            found.add_word(folded(phrase), (len(folded(phrase)), 0.0))
        found.make_automaton()
        return found

    def probability(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * density, -30, 30)))


def density(text: str, automaton: ahocorasick.Automaton) -> float:
    """Weight of all lexicon words per hundred words, on a log scale; 0 without any.

    A word counts once, by its heaviest entry, and not at all inside an
    exception phrase.
    """
    clean = folded(text)
    hits: dict[int, float] = {}
    spared: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(clean):
        start = end - length + 1
        if weight:
            hits[start] = max(weight, hits.get(start, 0.0))
        else:
            spared.append((start, end))
    total = sum(w for s, w in hits.items() if not any(a <= s < b for a, b in spared)) if hits else 0.0
    return math.log1p(100 * total / max(clean.count(" ") - 1, 1)) if total else 0.0


def _terms(word: str) -> set[str]:
    """The word itself and its beginnings."""
    return {word[:n] for n in STEM_LENGTHS if n < len(word)} | ({word} if len(word) > 3 else set())


def _evidence(toxic: float, clean: float, toxic_all: float, clean_all: float) -> float:
    """How surely a term prefers toxic texts: the likelihood-ratio statistic, 0 if it doesn't."""
    share = toxic_all / max(toxic_all + clean_all, 1)
    n = toxic + clean
    if not n or toxic / n <= share:
        return 0.0
    return 2 * sum(k * math.log(k / (n * p)) for k, p in ((toxic, share), (clean, 1 - share)) if k and p)


def _counts(sample: DataFrame, candidates: set[str] | None) -> DataFrame:
    """Rows of term, context and label; context is 0 unless candidates are given."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                words = folded(text).split()
                if candidates is None:
                    found.update((t, 0, label) for t in set().union(*map(_terms, set(words))))
                else:
                    around = zip(["", *words], words, [*words[1:], ""])
                    found.update((t, hash_of(a, c), label) for a, b, c in around for t in _terms(b) & candidates)
            if found:
                terms, contexts, labels = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms, pa.string()), pa.array(contexts, pa.int64()),
                     pa.array(labels, pa.int32()), pa.array(found.values(), pa.int64())],
                    names=["term", "context", "label", "n"])

    return map_batches(sample.select("text", "label"), count, "term string, context long, label int, n long")


def hash_of(left: str, right: str) -> int:
    """The same number in every worker, unlike Python's own hash."""
    return zlib.crc32(f"{left} {right}".encode()) << 16 | zlib.crc32(f"{right} {left}".encode()) & 0xFFFF


def learnt_weights(sample: DataFrame) -> dict[str, float]:
    """Terms that mark toxic texts, with their log-odds as weights.

    ``sample`` has a text and a label of 0 or 1. Copied texts and passages
    would make any word in them look telling, so a term's evidence is the
    number of different neighbours it has, not the number of texts.
    """
    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic_all, clean_all = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic_all or not clean_all:
        return {}

    def by_term(rows: DataFrame, measure) -> DataFrame:
        return rows.groupBy("term").agg(
            F.coalesce(measure(F.when(F.col("label") == 1, F.col("n"))), F.lit(0)).alias("toxic"),
            F.coalesce(measure(F.when(F.col("label") == 0, F.col("n"))), F.lit(0)).alias("clean"))

    telling = by_term(_counts(sample, None), F.sum).where(
        (F.col("toxic") >= MIN_CONTEXTS / 2) & (F.col("toxic") * clean_all > 4 * F.col("clean") * toxic_all))
    # The sample is bounded, and so are the terms that several of its toxic texts have.
    candidates = {r["term"] for r in telling.select("term").collect()} | set(INSULTS)
    contexts = _counts(sample, candidates).select("term", "context", "label", F.lit(1).alias("n")).distinct()
    learnt: dict[str, float] = {}
    for r in sorted(by_term(contexts, F.sum).collect(), key=lambda r: (len(r["term"]), r["term"])):
        sure = _evidence(r["toxic"], r["clean"], toxic_all, clean_all) >= MIN_EVIDENCE
        weight = math.log((r["toxic"] + 0.5) / (toxic_all + 1)) - math.log((r["clean"] + 0.5) / (clean_all + 1))
        covered = any(learnt.get(r["term"][:n], 0) >= weight - 1 for n in STEM_LENGTHS)
        if r["toxic"] >= MIN_CONTEXTS and sure and weight > 2 and not covered:
            learnt[r["term"]] = weight
    return learnt


def fitted_line(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Logistic regression on one feature by Newton's method; both classes weigh the same."""
    weight = np.where(y == 1, 0.5 / max((y == 1).sum(), 1), 0.5 / max((y == 0).sum(), 1)) * len(y)
    design, beta = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - ridge * beta
        curvature = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Learn lexicon and calibration from at most ``per_class`` documents of either label.

    Without labels of both classes the model is the built-in lexicon. Null
    texts are not learnt from.
    """
    ids = F.broadcast(training_sample(labels, "toxic", per_class))  # two bounded lists of ids
    sample = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(ids, "doc_id")
    sample = landed(sample.select("text", "label").distinct(), "toxicity_sample")
    model = ToxicityModel()
    learnt = learnt_weights(sample)
    if not learnt:
        return model
    model.weights |= learnt
    rows = densities(sample, model, ["label"]).select("label", "density").collect()
    y, x = np.array([r["label"] for r in rows], float), np.array([r["density"] for r in rows])
    model.intercept, model.slope = fitted_line(x, y)
    return model


def densities(docs: DataFrame, model: ToxicityModel, keep: Iterable[str]) -> DataFrame:
    """The ``keep`` columns of every row with its density; a null text has density 0."""
    keep = list(keep)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            values = [density(t.as_py() or "", automaton) for t in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(values, pa.float64())],
                                             names=[*keep, "density"])

    rows = docs.select(*keep, "text")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return map_batches(rows, measure, f"{kinds}, density double")


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and probability of being toxic for every row, null and empty texts included."""
    odds = F.lit(model.intercept) + F.lit(model.slope) * F.col("density")
    return densities(docs, model, ["doc_id"]).select(
        "doc_id", (1 / (1 + F.exp(-odds))).alias("score"), "density")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows whose text scores below the threshold, all columns unchanged."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            values = np.array([density(t.as_py() or "", automaton) for t in texts])
            yield batch.filter(pa.array(model.probability(values) < threshold))

    return map_batches(docs, keep, docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_documents(spark, tables_dir)
    model = fit_toxicity(docs, read_labels(spark, tables_dir))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "density")
