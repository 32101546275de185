"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph (a line) is hashed to a wide vector, and a text's fingerprint
is the sum of its paragraphs' vectors, each place modulo 2**32. The order of
paragraphs therefore doesn't matter, and a paragraph is put in or taken out by
adding or subtracting its vector, without reading the rest of the text.

A vector has three parts: the number of word runs in the paragraph; places
hashed from the whole paragraph, which tell different texts apart; and, for
each bit of a run's hash, how many runs have it set. The last part changes
little when a text changes little, so two fingerprints also say how alike
their texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.llm.common import let, window_hashes, words_of

PLACE = 1 << 32
IDENTITY_PLACES = 16
RUN_WORDS = 3
BITS = 64
FIRST_BIT = IDENTITY_PLACES + 2  # arrays count from 1, and the number of runs comes first

# Eight byte-wide counters fit a long; 127 runs can't overflow any of them.
COUNTERS = 0x0101010101010101
RUNS_AT_ONCE = 127


def run_hashes(paragraph: Column) -> Column:
    """A hash of every run of three words; a shorter paragraph is one run."""
    return let(words_of(paragraph), lambda words: F.when(F.size(words) >= RUN_WORDS, window_hashes(words, RUN_WORDS))
               .when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>")))


def bit_counts(hashes: Column) -> Column:
    """For each of the 64 bits, how many of the hashes have it set."""
    def counted(part: Column) -> Column:
        zero = F.struct(*[F.lit(0).cast("long").alias(f"c{k}") for k in range(8)])
        sums = F.aggregate(part, zero, lambda acc, h: F.struct(*[
            (acc[f"c{k}"] + F.shiftrightunsigned(h, k).bitwiseAND(F.lit(COUNTERS))).alias(f"c{k}")
            for k in range(8)]))
        return let(sums, lambda s: F.array(*[
            F.shiftrightunsigned(s[f"c{k}"], 8 * byte).bitwiseAND(F.lit(255)) for byte in range(8) for k in range(8)]))

    starts = F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / RUNS_AT_ONCE).cast("int"))
    parts = F.transform(starts, lambda i: counted(F.slice(hashes, i * RUNS_AT_ONCE + 1, F.lit(RUNS_AT_ONCE))))
    none = F.array_repeat(F.lit(0).cast("long"), BITS)
    return F.when(F.size(hashes) == 0, none).otherwise(
        F.aggregate(parts, none, lambda a, b: F.zip_with(a, b, lambda x, y: x + y)))


def fingerprint(text: Column) -> Column:
    """The sum of the paragraphs' vectors, an array of longs. A null text counts as empty."""
    def of(paragraphs: Column) -> Column:
        keys = F.transform(paragraphs, lambda p: F.xxhash64(F.sha2(p, 256)))
        identity = let(keys, lambda ks: F.transform(F.sequence(F.lit(1), F.lit(IDENTITY_PLACES)), lambda i: F.aggregate(
            ks, F.lit(0).cast("long"), lambda a, key: a + F.pmod(F.xxhash64(key, i), F.lit(PLACE)))))
        runs = F.flatten(F.transform(paragraphs, run_hashes))
        return let(runs, lambda r: F.transform(
            F.concat(F.array(F.size(r).cast("long")), identity, bit_counts(r)), lambda x: F.pmod(x, F.lit(PLACE))))

    return let(F.split(F.coalesce(text, F.lit("")), "\n"), of)


def with_paragraphs(mark: Column, text: Column) -> Column:
    """The fingerprint after the paragraphs of ``text`` are put in anywhere."""
    return F.zip_with(mark, fingerprint(text), lambda a, b: F.pmod(a + b, F.lit(PLACE)))


def without_paragraphs(mark: Column, text: Column) -> Column:
    """The fingerprint after the paragraphs of ``text`` are taken out."""
    return F.zip_with(mark, fingerprint(text), lambda a, b: F.pmod(a - b, F.lit(PLACE)))


def likeness(a: Column, b: Column) -> Column:
    """How alike two texts are by their fingerprints, from 0 to 1.

    It estimates the cosine between the texts' word runs: 1 for the same runs
    and about 0 for texts without a common one. The error is about 0.1 for
    unlike texts and falls towards 0 for like ones.
    """
    def leanings(mark: Column) -> Column:  # per bit: runs that have it less those that haven't
        return F.transform(F.slice(mark, FIRST_BIT, BITS), lambda c: (2 * c - mark[0]).cast("double"))

    def product(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda i, j: i * j), F.lit(0.0), lambda s, v: s + v)

    def cosine(x: Column, y: Column) -> Column:
        size = F.sqrt(product(x, x)) * F.sqrt(product(y, y))
        return F.when(size > 0, F.least(F.greatest(product(x, y) / size, F.lit(0.0)), F.lit(1.0))).otherwise(0.0)

    return F.when(a == b, 1.0).otherwise(let(leanings(a), lambda x: let(leanings(b), lambda y: cosine(x, y))))


def as_text(mark: Column) -> Column:
    """A fingerprint as a string of hexadecimal numbers."""
    return F.lower(F.array_join(F.transform(mark, F.hex), "."))


def fingerprinted(docs: DataFrame, text_col: str = "text", into: str = "fingerprint") -> DataFrame:
    """The table with the fingerprint of each row's text in column ``into``.

    All rows and other columns stay; a column named ``into`` is replaced.
    Null texts count as empty, and equal texts have equal fingerprints.
    """
    return docs.withColumn(into, fingerprint(F.col(text_col)))
