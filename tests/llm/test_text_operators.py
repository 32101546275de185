"""Training-data operators on small made-up documents, odd rows included."""

import itertools
import math
import os
import random
import re
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from hemline.llm import (boilerplate, decontamination, licences, near_duplicates, packing, quality_model,
                         quality_rules, sharding, token_store, toxicity)
from hemline.llm.common import DOCUMENT_SCHEMA, LABEL_SCHEMA
from hemline.llm.tokenizing import default_tokenizer, text_encoder
from hemline.session import fresh_work_path

WORDS = [a + b for a in "ba de fi go lu me ni po ra su".split() for b in "lan mer tok vis zu".split()]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts, source="site"):
    return spark.createDataFrame([(i, t, None, source, None) for i, t in enumerate(texts)], DOCUMENT_SCHEMA)


ODD = [None, "", "   \n\t", "word", "é　ü  a \n b", prose(1, 30_000)]


def test_similarity_groups_equal_brute_force(spark):
    rng, texts = random.Random(7), list(ODD) + ["word", "two words", "Two words"]
    for seed, size in itertools.product(range(6), (5, 9, 14, 30, 60, 200)):
        words = prose(100 * seed + size, size).split()
        texts.append(" ".join(words))
        for edits in (1, 2, size // 20):
            near = list(words)
            for _ in range(edits):
                near[rng.randrange(size)] = rng.choice(WORDS)
            texts.append(" ".join(near))
    sets = [set(near_duplicates.shingle_set(t, 4).tolist()) for t in texts]
    root = list(range(len(texts)))
    for _ in root:  # spread the smallest id until nothing changes
        before = list(root)
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    groups = near_duplicates.near_duplicate_groups(documents(spark, texts), length=4, percent=85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in groups.collect()} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_shingles_are_runs_of_words():
    for text in [*ODD, "A b\x0bc\x1cd  e f g", "x" * 70_000 + " y " + "z" * 70_000, "to be or not to be or not to be"]:
        words = (text or "").encode().lower().split()
        length = min(4, len(words))
        runs = {tuple(words[i:i + length]) for i in range(len(words) - length + 1)} if words else ()
        assert len(near_duplicates.shingle_set(text, 4)) == len(runs)
    assert near_duplicates.word_hashes(f"{'x' * 70_000} yes")[1] == near_duplicates.word_hashes("YES")[0]


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_share_a_signature(percent):
    rng, index = np.random.default_rng(3), near_duplicates.SegmentIndex(percent)
    pool, sets = rng.integers(0, 1 << 63, 9000).astype(np.uint64), []
    for size in [1, 3, 5, 6, 7, 8, 20, 63, 64, 100, 127, 300, 511, 1000, 4000] * 10:
        changes = size * (100 - percent) // percent  # as many as a linked set can have
        lost = rng.integers(0, changes // 2 + 1)
        sets += [np.sort(pool[:size]), np.sort(pool[lost:size + rng.integers(0, changes - 2 * lost + 1)])]
    signatures, numbers = index.signatures(np.concatenate(sets), np.array([len(s) for s in sets]))
    each = np.split(signatures, np.cumsum(numbers)[:-1])
    for a, b, x, y in zip(sets[::2], sets[1::2], each[::2], each[1::2]):
        shared = len(np.intersect1d(a, b))
        if not np.array_equal(a, b) and 100 * shared >= percent * (len(a) + len(b) - shared):
            assert len(np.intersect1d(x, y))


def test_packing_places_every_id_once(spark):
    texts = [*ODD, *(prose(i, 5 * i) for i in range(80))]
    rows = packing.packed_documents(documents(spark, texts)).collect()
    encoder = text_encoder(default_tokenizer())
    for i, text in enumerate(texts):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(r.ids for r in mine) == encoder.whole(text or "") + bytes(4)
    by_sequence = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 1024


def test_token_store_round_trip(spark):
    texts = [t or "" for t in ODD] + [prose(i, 40) for i in range(50)]
    docs, path = documents(spark, texts).select("doc_id", "text"), fresh_work_path(spark, "store")
    token_store.write_store(docs, path, default_tokenizer())
    encoder, start = text_encoder(default_tokenizer()), 0
    got = {r.doc_id: r for r in token_store.read_store(spark, path).collect()}
    for i, text in enumerate(texts):
        ids = encoder.whole(text) + (2).to_bytes(4, "little")
        assert (bytes(got[i].ids), got[i].start) == (ids, start)
        start += len(ids) // 4
    assert [r.doc_id for r in token_store.read_store(spark, path, [7]).collect()] == [7]


def test_repeated_words_equal_a_plain_loop(spark):
    texts = [*ODD, prose(3, 12) + " " + prose(3, 12), "a " * 50, prose(4, 9) + " x " + prose(4, 9) + " y " + prose(4, 8)]
    got = {r.doc_id: r for r in quality_rules.page_counts(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        twice = {r for r in runs if runs.count(r) > 1} if len(runs) < 1000 else {
            r for r, n in __import__("collections").Counter(runs).items() if n > 1}
        covered = {k + j for k, r in enumerate(runs) if r in twice for j in range(8)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(covered))


def test_only_a_bad_host_is_rejected(spark):
    pages = spark.createDataFrame(
        [(i, "bad" if i < 40 else "good", 5 if i < 36 else 100, 500, 0, 0, 0, 5) for i in range(100)],
        "doc_id long, host string, n_words long, word_chars long, n_repeat_words long, n_symbols long, "
        "n_dup_lines long, n_lines long")
    kept = {r.doc_id for r in quality_rules.judged_pages(pages).where("kept").collect()}
    assert kept == set(range(40, 100))


def test_leak_inside_a_long_document(spark):
    item = prose(50, 40)
    texts = [*ODD, prose(1, 5000) + "\n" + item.upper() + ", " + prose(2, 3000), prose(8, 500), " ".join(item.split()[:20])]
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, item)], "item_id long, text string")
    found = decontamination.contained_items(documents(spark, texts), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(6, 1), (6, 4)}
    assert decontamination.without_leaks(documents(spark, texts), benchmark).count() == len(texts) - 1


def test_site_lines_go_and_content_stays(spark):
    texts = [*(f"Home | About\n{prose(i, 20)}" for i in range(20)), *ODD, *["Home | About"] * 3]
    got = {r.doc_id: r.text for r in boilerplate.without_boilerplate(documents(spark, texts)).collect()}
    want = [t.split("\n")[1] if i < 20 else t for i, t in enumerate(texts)]
    assert [got[i] for i in range(len(texts))] == want
    assert boilerplate.without_boilerplate(documents(spark, texts, None)).where("text like 'Home%'").count() == 23


def test_frames_of_few_pages_go_and_content_of_near_copies_stays(spark):
    texts = [prose(i, 40) for i in range(400)]
    for header, n in (("Home | News", 5), ("Home | Sport", 12), ("Home | Travel", 19)):  # 1 to 5 % of the pages
        at = texts.index(next(t for t in texts if "\n" not in t))
        texts[at:at + n] = [f"{header}\n{t}" for t in texts[at:at + n]]
    texts += [f"{prose(900, 60)}\n{prose(901, 60)}\nPrinted {i} times" for i in range(30)]
    got = boilerplate.without_boilerplate(documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in got} == {
        i: t.split("\n")[1] if t.startswith("Home") else t for i, t in enumerate(texts)}


def test_hidden_insults_and_exceptions():
    automaton = toxicity.ToxicityModel().automaton()
    assert toxicity.density("you 1d10t", automaton) > 0
    assert toxicity.density("ты іdіоt", automaton) > 0  # look-alike letters of another script
    assert toxicity.density("put it in the trash can", automaton) == 0
    assert toxicity.density("", automaton) == 0


def test_toxic_words_are_learnt(spark):
    toxic = [f"{prose(i, 30)} grumblo {prose(i + 500, 30)}" for i in range(60)]
    docs = documents(spark, [*ODD, *toxic, *(prose(i + 900, 60) for i in range(120))])
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.col("text").contains("grumblo").cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    scores = toxicity.toxicity_scores(docs, model).join(labels, "doc_id").collect()
    assert len(scores) == docs.count()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scores)
    none = spark.createDataFrame([], LABEL_SCHEMA)
    assert toxicity.fit_toxicity(docs, none) == toxicity.ToxicityModel()


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit_additive(x[:3000], y[:3000], rounds=60, pairs=2)
    assert ((model.log_odds(x[3000:]) > 0) == y[3000:]).mean() > 0.9
    assert len({len(quality_model.text_features(t or "")) for t in ODD}) == 1


def test_licence_families(spark):
    texts = [*ODD, *(prose(i, 40) for i in range(40)), "Released under the MIT License.",
             f"{prose(3, 10)} Licensed under the Apache License, Version 2.0. {prose(4, 10)}",
             "She lost her driving licence in the rain."]
    got = {r.doc_id: r.family for r in licences.licence_notices(documents(spark, texts)).collect()}
    assert got == {46: "MIT", 47: "Apache-2.0", 48: "unknown"}


def test_licences_in_long_paragraphs(spark):
    wordings = [(family, text) for family, texts in licences.NOTICES.items() for text in texts]
    texts = [f"{prose(i, 2000 + 7 * i)} {text} {prose(i + 100, 2000)}" for i, (_, text) in enumerate(wordings)]
    texts += [prose(i + 200, 300) for i in range(60)]
    got = licences.licence_notices(documents(spark, texts)).select("doc_id", "family").collect()
    assert sorted(map(tuple, got)) == [(i, family) for i, (family, _) in enumerate(wordings)]


def test_wrapped_and_short_licences(spark):
    header = ("This program is free software: you can redistribute it and/or modify\n"
              "it under the terms of the GNU {}General Public License as published by\nthe Free Software Foundation.")
    cases = [(header.format(""), {"GPL"}), (header.format("Lesser "), {"LGPL"}),
             (" * " + header.format("").replace("\n", "\n * "), {"GPL"}),
             ("MIT License\n\nCopyright (c) 2020 Ann", {"MIT", "unknown"}), ("# SPDX-License-Identifier: MIT", {"MIT"}),
             ("// SPDX-License-Identifier: Apache-2.0", {"Apache-2.0"}), ("BSD 3-Clause License", {"BSD"}),
             ("Released under the MIT License.\nLicensed under CC BY 4.0.", {"MIT", "CC-BY"}),
             ("She renewed her driving\nlicence in the rain.", {"unknown"})]
    texts = [f"{prose(i, 30)}\n{text}\n{prose(i + 50, 30)}" for i, (text, _) in enumerate(cases)]
    got = licences.licence_notices(documents(spark, texts + [prose(i + 200, 60) for i in range(60)]))
    found = {r.doc_id: set(r.f) for r in got.groupBy("doc_id").agg(F.collect_set("family").alias("f")).collect()}
    assert found == {i: want for i, (_, want) in enumerate(cases)}


def test_a_new_shard_takes_its_share_and_little_else_moves(spark):
    records = sharding.sized_records(documents(spark, [*ODD[:5], *(prose(i, 50) for i in range(600))]), slots=256)
    totals = sharding.slot_totals(records, 256)
    path = fresh_work_path(spark, "slots")
    before = {r.virtual_slot: r.shard for r in sharding.rebalance(totals, path, 4).collect()}
    after = {r.virtual_slot: r.shard for r in sharding.rebalance(totals, path, 5).collect()}
    assert len(before) == len(after) == 256 and set(after.values()) == set(range(5))
    size = {r.virtual_slot: r.bytes for r in totals.collect()}
    assert sum(size[s] for s in before if before[s] != after[s]) < 0.3 * sum(size.values())
    placed = sharding.placed_records(records, totals, sharding.edited_map(totals, 4)).groupBy("shard").agg(
        F.sum("size").alias("size"), F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("d"))
    rows = placed.collect()
    assert all(r.last + 1 == r.n == r.d for r in rows)
    assert max(r["size"] for r in rows) < 1.05 * min(r["size"] for r in rows)


@pytest.mark.parametrize("run", [
    lambda d, b: near_duplicates.near_duplicate_groups(d), lambda d, b: packing.packed_documents(d),
    lambda d, b: boilerplate.without_boilerplate(d), lambda d, b: decontamination.contained_items(d, b),
    lambda d, b: quality_rules.judged_pages(quality_rules.page_counts(d))])
def test_empty_tables(spark, run):
    empty = documents(spark, ["x"]).limit(0)
    assert run(empty, empty.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_bare_licence_identifiers(spark):
    cases = {"GPL-3.0-or-later": "GPL", "Apache-2.0": "Apache-2.0", "Code: GPLv3": "GPL",
             "This text is CC BY-SA 4.0.": "CC-BY-SA", "_CC BY 4.0_": "CC-BY", "LGPL-2.1-only": "LGPL"}
    texts = [f"{prose(i, 30)}\n{text}\n{prose(i + 50, 30)}" for i, text in enumerate(cases)]
    got = licences.licence_notices(documents(spark, texts + [prose(i + 200, 60) for i in range(60)]))
    assert sorted((r.doc_id, r.family) for r in got.collect()) == list(enumerate(cases.values()))


def test_no_possible_notice_escapes_the_first_look():
    pattern = re.compile(licences.TELLTALE.replace(r"\p{L}\p{N}", "a-z0-9"))
    rng = random.Random(5)
    for notice in (n for texts in licences.NOTICES.values() for n in texts):
        terms = licences.wording_terms(notice)
        for _ in range(50):  # as many of its word pairs as just suffice, apart from each other
            some = rng.sample(terms, math.ceil(len(terms) * licences.MIN_SIMILARITY - 1e-9))
            assert any(pattern.search(term) for term in some)


def test_short_and_unspaced_benchmark_items(spark):
    items = ["yes", "Who wrote Hamlet?", "床前明月光疑是地上霜举头望明月", None, "...", prose(70, 30)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = [*ODD, f"{prose(1, 50)} who wrote HAMLET {prose(2, 50)}", "who wrote", "他说:床前明月光疑是地上霜举头望明月。然后走了",
             f"yes, {prose(3, 40)}", f"{prose(4, 90)} {items[5]}"]
    found = decontamination.contained_items(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(6, 1), (8, 2), (9, 0), (10, 5)}
    left = decontamination.without_leaks(documents(spark, texts), benchmark).collect()
    assert {r.doc_id for r in left} == set(range(len(texts))) - {6, 8, 10}  # "yes" alone gives nothing away


def test_rows_are_removed_one_by_one(spark):
    item, page = prose(60, 40), prose(61, 80)
    rows = [(1, page), (1, page), (2, page + " end"), (3, prose(62, 80)), (3, page), (None, page), (None, item),
            (None, prose(63, 80)), (4, None), (4, None), (5, item), (5, prose(64, 80))]
    docs = spark.createDataFrame([(i, t, None, None, None, 7) for i, t in rows], DOCUMENT_SCHEMA + ", _row int")
    once = near_duplicates.without_near_duplicates(docs)
    assert once.columns == docs.columns
    texts = [r.text for r in once.collect()]
    assert sum(t is not None and t.startswith(page) for t in texts) == 1
    assert sorted(t for t in texts if t and not t.startswith(page)) == sorted(
        [prose(62, 80), item, prose(63, 80), prose(64, 80)])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    clean = decontamination.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and sorted(clean.select("doc_id", "text").collect(), key=str) == sorted(
        (r for r in docs.select("doc_id", "text").collect() if r.text != item), key=str)


def test_workers_need_no_installed_package(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(near_duplicates.__file__))))
    script = f"""
import sys
sys.path.insert(0, {root!r})
from hemline.llm.near_duplicates import near_duplicate_groups
from hemline.session import build_session
spark = build_session("local[2]", extra={{"spark.checkpoint.dir": {str(tmp_path)!r}, "spark.sql.shuffle.partitions": "2"}})
docs = spark.createDataFrame([(1, "a b c d e f"), (2, "A b c d e f"), (3, "x")], "doc_id long, text string")
print(sorted(tuple(r) for r in near_duplicate_groups(docs).collect()))
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert run.stdout.strip() == "[(1, 2, 1), (2, 2, 1), (3, 1, 3)]", run.stderr[-2000:]
