"""Fingerprints that don't depend on the order of paragraphs, on made-up texts."""

import random

from pyspark.sql import functions as F

from hemline.llm import fingerprints

WORDS = [a + b for a in "ba de fi go lu me ni po ra su".split() for b in "lan mer tok vis zu".split()]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def marks(spark, *texts):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, fingerprint string")
    return [r.fingerprint for r in fingerprints.fingerprinted(rows).orderBy("id").collect()]


def test_equal_for_equal_paragraphs_in_any_order(spark):
    a, b, c = prose(1, 40), prose(2, 3), "one"
    first, moved, twice, blank, other = marks(spark, f"{a}\n{b}\n{c}", f"{c}\n{a}\n{b}", f"{a}\n{b}\n{c}\n{c}",
                                              f"{a}\n{b}\n{c}\n", f"{a}\n{b}\none ")
    assert first == moved
    assert len({tuple(x) for x in (first, twice, blank, other)}) == 4


def test_odd_texts(spark):
    null, empty, space, long = marks(spark, None, "", "  ", prose(3, 50_000))
    assert null == empty != space
    assert long[0] == 49_998 and max(long[fingerprints.FIRST_BIT - 1:]) < 49_998
    assert fingerprints.fingerprinted(spark.createDataFrame([], "text string")).count() == 0


def test_bits_are_counted_exactly(spark):
    rng = random.Random(5)
    hashes = [[rng.getrandbits(64) - (1 << 63) for _ in range(n)] for n in (0, 1, 126, 127, 128, 700)] + [[-1] * 300]
    rows = spark.createDataFrame([(i, h) for i, h in enumerate(hashes)], "id long, h array<long>")
    for r in rows.select("h", fingerprints.bit_counts(F.col("h")).alias("n")).collect():
        assert sorted(r.n) == sorted(sum(x >> bit & 1 for x in r.h) for bit in range(64))


def test_paragraphs_go_in_and_out(spark):
    kept, gone, new = prose(1, 60), prose(2, 20), prose(3, 9)
    row = spark.createDataFrame([(f"{kept}\n{gone}", gone, new, f"{new}\n{kept}")], "old string, gone string, new string, now string")
    mark = fingerprints.with_paragraphs(fingerprints.without_paragraphs(
        fingerprints.fingerprint(F.col("old")), F.col("gone")), F.col("new"))
    got = row.select(mark.alias("a"), fingerprints.fingerprint(F.col("now")).alias("b")).first()
    assert got.a == got.b


def test_likeness_follows_the_shared_part(spark):
    rows = []
    for seed in range(40):
        words = prose(seed, 300).split()
        for share in (0.0, 0.5, 0.9, 1.0):
            cut = int(300 * share)
            rows.append((share, " ".join(words), " ".join(words[:cut] + prose(1000 + seed, 300 - cut).split())))
    rows += [(2.0, "", None), (3.0, "", "some words here")]
    near = fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    got = {r.share: r for r in spark.createDataFrame(rows, "share double, a string, b string").withColumn(
        "near", near).groupBy("share").agg(F.avg("near").alias("mean"), F.max("near").alias("most"),
                                           F.min("near").alias("least")).collect()}
    assert got[0].mean < 0.1 and got[0].most < 0.5
    assert 0.4 < got[0.5].mean < 0.6 and 0.8 < got[0.9].mean < 0.95
    assert got[1].least == 1 == got[2].mean and got[3].mean == 0
