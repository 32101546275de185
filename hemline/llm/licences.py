"""Find licence notices in text, paragraph by paragraph.

A logistic regression on word n-grams names the licence family. It reads a
paragraph in short overlapping passages, so that a notice counts as much in a
long paragraph as in a short one. It is trained on the standard wording of each
family, alone and inside other prose, against passages of the corpus itself,
which stand for everything unknown. A prediction counts if it is surer than the
model ever is about unknown text and if the passage really holds the wording of
one of the family's notices.
"""

from __future__ import annotations

import itertools
import math
import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hemline.llm.common import landed, let, read_documents, thinned, words_of

UNKNOWN = "unknown"

# The usual wording of licence notices, titles and tags, by family.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "MIT License", "SPDX-License-Identifier: MIT", "Licensed under the MIT license.", "License: MIT"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the "
        "License at apache.org/licenses/LICENSE-2.0",
        "Apache License", "SPDX-License-Identifier: Apache-2.0", "Released under the Apache 2.0 license.",
        "Apache-2.0"),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "GNU General Public License", "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only", "Licensed under the GPL.",
        "GPL-3.0-or-later", "GPL-3.0-only", "GPL-2.0-or-later", "GPL-2.0-only", "GPL-3.0", "GPL-2.0", "GPLv3", "GPLv2"),
    "LGPL": (
        "This library is licensed under the GNU Lesser General Public License.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "GNU Lesser General Public License", "SPDX-License-Identifier: LGPL-3.0-or-later",
        "SPDX-License-Identifier: LGPL-2.1-only", "Licensed under the LGPL.",
        "LGPL-3.0-or-later", "LGPL-3.0-only", "LGPL-2.1-or-later", "LGPL-2.1-only", "LGPL-3.0", "LGPL-2.1", "LGPLv3"),
    "BSD": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "BSD 3-Clause License", "BSD 2-Clause License", "SPDX-License-Identifier: BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause", "Licensed under the BSD license.",
        "BSD-3-Clause", "BSD-2-Clause"),
    "MPL-2.0": (
        "subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "Mozilla Public License", "SPDX-License-Identifier: MPL-2.0", "MPL-2.0"),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Creative Commons Attribution 4.0 International", "SPDX-License-Identifier: CC-BY-4.0", "CC BY 4.0"),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Creative Commons Attribution-ShareAlike 4.0 International", "SPDX-License-Identifier: CC-BY-SA-4.0",
        "CC BY-SA 4.0"),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Creative Commons Attribution-NonCommercial 4.0 International", "SPDX-License-Identifier: CC-BY-NC-4.0",
        "CC BY-NC 4.0"),
    "CC0": (
        "dedicated to the public domain under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related rights",
        "Creative Commons CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0", "CC0-1.0"),
    "all-rights-reserved": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission."),
}
# Sentences that mention licences or rights without granting any.
MENTIONS = (
    "He renewed his driving licence last week.", "The bar lost its liquor license in May.",
    "A copyright dispute between two publishers went to court.", "The right to vote was reserved for men.",
    "You need a fishing license and written permission of the owner.", "Table reserved under the name Apache.")

# Words about licences and rights in general.
MENTION = (r"(?i)licen[cs]|copyright|rights?\W+reserved|permi(?:ssion|tted)|redistribut|public\W+domain|"
           r"creative\W+commons")

NOT_WORD = r"[^\p{L}\p{N}]+"
BLANK_LINES = r"\n(?:[ \t\r\f\x0B]*\n)+"
BACKGROUND_LINES = 2000  # paragraphs of the corpus that stand for unknown text, at most
PASSAGE_WORDS = 60
PASSAGE_STEP = 20  # a notice of up to PASSAGE_WORDS - PASSAGE_STEP words is whole in some passage
FEATURES = 1 << 13
FALSE_ALARMS = 0.01  # before the wording is compared
MIN_SIMILARITY = 0.7
PARTLY = 0.3  # a line with so much of a notice may hold a part of one


def wording_terms(notice: str) -> list[str]:
    """The distinct word pairs of a notice, or its only word."""
    words = re.findall(r"[a-z0-9]+", notice.lower())
    return list(dict.fromkeys(map(" ".join, zip(words, words[1:])))) or words


def telltale_pattern() -> str:
    """Matches every text that could be similar enough to a notice.

    Such a text may lack some of the notice's word pairs, so it has at least
    one of any larger number of them. Pairs that mention licences come first,
    then the longest, which are the rarest.
    """
    pairs: dict[str, None] = {}
    for notice in (n for texts in NOTICES.values() for n in texts):
        own = sorted(wording_terms(notice), key=lambda t: (not re.search(MENTION, t), -len(t)))
        may_lack = math.floor(len(own) * (1 - MIN_SIMILARITY) + 1e-9)
        pairs |= dict.fromkeys(t for t in own[:may_lack + 1] if not re.search(MENTION, t))
    # Pairs with the same first letter share a branch, which saves the pattern most attempts.
    branches = "|".join(f"{first}(?:{'|'.join(t[1:] for t in some)})"
                        for first, some in itertools.groupby(sorted(pairs), key=lambda t: t[0]))
    return rf"{MENTION}|(?<![a-z0-9])(?:{branches.replace(' ', NOT_WORD)})"


TELLTALE = telltale_pattern()


def paragraph_words(text: Column) -> Column:
    return words_of(F.lower(text), NOT_WORD)


def ngrams(words: Column, length: int) -> Column:
    """All runs of ``length`` words as texts."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1)).otherwise(
        F.expr("cast(array() as array<int>)"))
    return F.transform(starts, lambda i: F.array_join(F.slice(words, i, length), " "))


def passages(text: Column) -> Column:
    """The text in overlapping passages, which keep its spelling and punctuation."""
    def cut(words: Column) -> Column:
        last = F.greatest(F.size(words) - PASSAGE_WORDS + PASSAGE_STEP, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last, F.lit(PASSAGE_STEP)),
                           lambda i: F.array_join(F.slice(words, i, PASSAGE_WORDS), ""))

    return let(F.split(text, r"(?<=[^\p{L}\p{N}])(?=[\p{L}\p{N}])"), cut)


def with_grams(rows: DataFrame) -> DataFrame:
    grams = let(paragraph_words(F.col("text")), lambda w: F.concat(w, ngrams(w, 2), ngrams(w, 3)))
    return rows.withColumn("grams", grams)


def text_terms(text: Column) -> Column:
    """All words and word pairs of a text."""
    return let(paragraph_words(text), lambda w: F.concat(w, ngrams(w, 2)))


def likeness(wording: Column, own: Column) -> Column:
    """The share of a notice's terms that a text has."""
    return F.size(F.array_intersect(wording, own)) / F.size(wording)


def notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(f, t) for f, texts in NOTICES.items() for t in texts],
                                 "family string, text string")


def unlicensed_passages(docs: DataFrame) -> DataFrame:
    """Passages of the corpus that resemble no notice, numbered from 1.

    At most BACKGROUND_LINES, picked by hashes over the whole table. Up to half
    of them match TELLTALE, as all scored passages do.
    """
    lines = thinned(docs, "doc_id", 2 * BACKGROUND_LINES).select(F.explode(F.split("text", "\n")).alias("text"))
    wordings = F.array(*(F.array(*map(F.lit, wording_terms(n))) for texts in NOTICES.values() for n in texts))
    resembles = let(text_terms(F.col("text")), lambda own: F.exists(wordings, lambda w: likeness(w, own) >= PARTLY))
    # Lines are judged whole: a passage may end in the middle of a notice.
    lines = lines.where((F.length("text") > 0) & (~F.col("text").rlike(TELLTALE) | ~resembles))
    parts = lines.select(F.explode(passages(F.col("text"))).alias("text")).distinct()
    parts = parts.withColumn("telltale", F.col("text").rlike(TELLTALE)).withColumn("h", F.xxhash64("text"))
    chosen = parts.where("telltale").orderBy("h").limit(BACKGROUND_LINES // 2).union(
        parts.where("not telltale").orderBy("h").limit(BACKGROUND_LINES))
    order = Window.orderBy(F.desc("telltale"), "h", "text")
    return chosen.select("text", F.row_number().over(order).alias("n")).where(F.col("n") <= BACKGROUND_LINES)


def fit_licences(docs: DataFrame) -> tuple[PipelineModel, list[str], float]:
    """The model, its classes and the probability from which it is believed.

    Passages of the corpus without a notice serve as unknown text. Half of them
    train the model; of the other half, unseen, it must take all but a share of
    FALSE_ALARMS for unknown.
    """
    spark = docs.sparkSession
    background = landed(unlicensed_passages(docs), "licence_background")
    families = [*NOTICES, UNKNOWN]
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1

    wording = notices(spark)
    inside = (wording.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(50))))
              .withColumn("n", 2 * (F.pmod(F.xxhash64("text", "copy"), F.lit(BACKGROUND_LINES // 2))).cast("int"))
              .join(background.select("n", F.col("text").alias("prose")), "n")
              .select("family", F.concat_ws(" ", "prose", "text").alias("text")))
    mentions = spark.createDataFrame([(UNKNOWN, t) for t in MENTIONS], "family string, text string")
    known = background.where("n % 2 = 0").select(F.lit(UNKNOWN).alias("family"), "text")
    rows = with_grams(wording.union(inside).union(mentions).union(known)).select(label.alias("label"), "grams")
    rows = landed(rows.coalesce(2), "licence_training")  # a few thousand rows, read once per iteration

    model = Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(family="multinomial", regParam=0.001, maxIter=50)]).fit(rows)
    unseen = model.transform(with_grams(background.where("n % 2 = 1")))
    chances = F.slice(vector_to_array("probability"), 1, len(NOTICES))
    surest = unseen.agg(F.percentile(F.array_max(chances), F.lit(1 - FALSE_ALARMS))).first()[0]
    return model, families, max(0.5, surest or 0.0)


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence family in a paragraph, with the passage that shows it best.

    ``paragraph`` counts the text's paragraphs from 0; blank lines part them. A
    notice may run over several lines of its paragraph; each line is also read
    alone, so that short notices below each other stay apart. ``similarity`` is the largest
    share of a notice's word pairs that the passage has, among the notices of
    the predicted family. The family counts if model and wording agree. A
    paragraph that mentions licences or rights but has no such passage is one
    row with the family "unknown". Null and empty texts have no paragraphs.
    """
    spark = docs.sparkSession
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    model, families, believed = fit_licences(own)

    signalled = own.where(F.col("text").rlike(TELLTALE)).withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", F.posexplode(F.split("text", BLANK_LINES)).alias("paragraph", "text")).where(
        F.col("text").rlike(TELLTALE))
    whole_and_lines = F.array_distinct(F.concat(F.array("text"), F.split("text", "\n")))
    signalled = signalled.withColumn("text", F.explode(whole_and_lines)).where(F.col("text").rlike(TELLTALE))
    read = signalled.select("row", "doc_id", "paragraph", F.explode(passages(F.col("text"))).alias("text")).where(
        F.col("text").rlike(TELLTALE))
    scored = model.transform(with_grams(read)).withColumn("chances", vector_to_array("probability"))
    scored = scored.select(
        "row", "doc_id", "paragraph", "text", F.element_at(F.array(*map(F.lit, families)),
                                                           F.col("prediction").cast("int") + 1).alias("guess"),
        F.array_max("chances").alias("probability"))

    wording = spark.createDataFrame(
        [(family, [wording_terms(n) for n in texts]) for family, texts in NOTICES.items()],
        "family string, wordings array<array<string>>")
    similarity = let(text_terms(F.col("text")), lambda own: F.array_max(F.transform(
        "wordings", lambda w: likeness(w, own))))
    judged = scored.join(F.broadcast(wording), scored["guess"] == wording["family"], "left").withColumn(
        "similarity", F.coalesce(similarity, F.lit(0.0)))
    agreed = (F.col("probability") >= believed) & (F.col("similarity") >= MIN_SIMILARITY)
    best = judged.groupBy("row", "doc_id", "paragraph",
                          F.when(agreed, F.col("guess")).otherwise(UNKNOWN).alias("family")).agg(
        F.max(F.struct("probability", "similarity", "guess", "text")).alias("best"),
        F.bool_or(F.col("text").rlike(MENTION)).alias("mention"))
    found = best.groupBy("row", "doc_id", "paragraph").agg(
        F.collect_list(F.struct("family", "best")).alias("all"), F.bool_or("mention").alias("mention"))
    known = F.filter("all", lambda x: x["family"] != UNKNOWN)
    return found.where((F.size(known) > 0) | F.col("mention")).select("doc_id", "paragraph", F.inline(F.when(F.size(known) > 0, known).otherwise(F.col("all")))).select(
        "doc_id", "paragraph", "family", "best.guess", "best.probability", "best.similarity", "best.text")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return licence_notices(read_documents(spark, tables_dir))
