"""Licence notices in documents, found by a trained paragraph classifier.

A logistic regression over word n-grams names the licence family of a
paragraph. It learns from the usual wording of each notice, in versions with
words left out, and from sentences that speak of licences without granting
one. A prediction stands only if the paragraph also shares enough wording with
a notice of that family; otherwise the licence is unknown.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The usual wording of notices, by licence family.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0"],
    "mit": [
        "Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT"],
    "bsd": [
        "Released under the BSD License.", "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause"],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GPL.", "Released under GPLv2.", "Released under GPLv3.", "Licensed under GPL-3.0.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1-only"],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0"],
    "cc-by": [
        "CC BY 4.0", "Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": [
        "CC BY-SA 4.0", "Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": [
        "CC BY-NC 4.0", "Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc0": [
        "Released into the public domain under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "proprietary": [
        "All rights reserved.", "Copyright. All rights reserved.", "No part of this publication may be reproduced without the prior written permission of the publisher."],
}
# Sentences that share words with notices but grant nothing.
OTHER = [
    "He lost his driver's license after the accident.", "The court ruled on copyright infringement last week.",
    "You need a licence to fish in this lake.", "She asked permission to leave the room.",
    "The warranty covers repairs for two years.", "Permission was denied by the city council.",
    "The bar had its liquor license revoked.", "A software license can be expensive for small firms.",
    "The minister spoke about copyright reform.",     "They were licensed to sell food at the public market.", "All rights of the workers were defended in court.",
    "The front seats are reserved for guests.", "The book was released under a different title."]
# Words and names that speak of licences. Without one, only the wording of a known notice makes a paragraph a notice.
CUE = (r"(?i)licen[cs]e|copyright|permission|permitted|public domain|rights reserved|creative commons"
       r"|(?<![\p{L}\p{N}])(?:[al]?gpl|spdx|cc0|cc[ -]by)")


def _words(notice: str) -> list[str]:
    return re.findall(r"[^\W_][\w.-]*[^\W_]|[^\W_]", notice.lower())


def _signs(overlap: float) -> str:
    """A pattern that every text with a share of ``overlap`` of some notice's words and pairs fits.

    Of each notice it has as many words, longest first, as leave less than that
    share to a text with none of them.
    """
    signs = set()
    for notice in (n for texts in NOTICES.values() for n in texts):
        words = _words(notice)
        grams = {(w,) for w in words} | set(zip(words, words[1:], strict=False))
        chosen: set[str] = set()
        for word in sorted(set(words), key=lambda w: (-len(w), w)):
            if sum(chosen.isdisjoint(g) for g in grams) < overlap * len(grams):
                break
            chosen.add(word)
        signs |= chosen
    return r"(?i)(?<![\p{L}\p{N}])(?:" + "|".join(re.escape(w) for w in sorted(signs)) + r")(?![\p{L}\p{N}])"


def _grams(text: Column) -> Column:
    """Words and pairs of neighbouring words, in lower case."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}][\p{L}\p{N}.-]*[\p{L}\p{N}]|[\p{L}\p{N}]"), F.lit(0))
    pairs = F.zip_with(words, F.slice(words, 2, 1_000_000_000), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda x: x.contains(" "))))


def _paragraphs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` and ``notice``: lines with those they run on into, and the first one's number.

    A line runs on into the next unless it ends a sentence, one of them is blank,
    or the next begins with the first two words of a notice.
    """
    firsts = {tuple(re.findall(r"[\w.-]*\w", n)[:2]) for texts in NOTICES.values() for n in texts}
    opening = r"^\s*$|^[^\p{L}\p{N}]*(?:" + "|".join(r"[^\p{L}\p{N}]+".join(map(re.escape, f)) for f in sorted(firsts)) + r")(?![\p{L}\p{N}])"
    begins = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: (i == 0) | F.get("lines", i).rlike(opening)
                      | F.get("lines", i - 1).rlike(r"^\s*$|[.!?:][\"')\]]*\s*$"))

    def paragraph(i: Column, k: Column) -> Column:
        end = F.coalesce(F.get("begins", k + 1), F.size("lines"))
        return F.struct(i.alias("line"), F.array_join(F.slice("lines", i + 1, end - i), "\n").alias("notice"))

    return (documents.select("doc_id", F.split("text", "\n").alias("lines")).withColumn("begins", begins)
            .select("doc_id", F.inline(F.transform("begins", paragraph))))


def _trimmed(paragraphs: DataFrame) -> DataFrame:
    """Without the lines before and after those that have two neighbouring words of a notice, such as headings."""
    pairs = {p for texts in NOTICES.values() for n in texts for p in zip(_words(n), _words(n)[1:], strict=False)}
    gap = r"[^\p{L}\p{N}]+"
    pattern = r"(?i)(?<![\p{L}\p{N}])(?:" + "|".join(re.escape(a) + gap + re.escape(b) for a, b in sorted(pairs)) + r")(?![\p{L}\p{N}])"
    worded = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.get("lines", i).rlike(pattern))
    first, last = F.coalesce(F.array_min("worded"), F.lit(0)), F.coalesce(F.array_max("worded"), F.size("lines") - 1)
    return (paragraphs.withColumn("lines", F.split("notice", "\n"))
            .withColumn("worded", F.when(F.size("lines") > 1, worded))
            .select("doc_id", (F.col("line") + first).alias("line"),
                    F.array_join(F.slice("lines", first + 1, last - first + 1), "\n").alias("notice")))


def train(spark: SparkSession, versions: int = 30, missed: float = 0.05) -> tuple[PipelineModel, float]:
    """The classifier, and the probability under which a licence counts as unknown.

    Each notice is learned in ``versions`` versions with about a tenth of its
    words left out. A fifth of them is kept back to set that probability, which
    ``missed`` of them fall below.
    """
    rows = [(family, text) for family, texts in [*NOTICES.items(), ("none", OTHER)] for text in texts]
    labels = {family: float(i) for i, family in enumerate([*NOTICES, "none"])}
    version = F.explode(F.sequence(F.lit(0), F.lit(versions - 1)))
    kept = F.filter(F.split("notice", " "), lambda w, i: (F.col("version") == 0) | (F.pmod(F.xxhash64(w, i, F.col("version")), F.lit(10)) > 0))
    data = (spark.createDataFrame([(labels[family], text) for family, text in rows], "label double, notice string")
            .withColumn("version", version).withColumn("grams", _grams(F.array_join(kept, " "))).coalesce(1).cache())
    model = Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 14, binary=True),
        LogisticRegression(regParam=0.001, maxIter=60)]).fit(data.where("version % 5 <> 4"))
    right = (model.transform(data.where("version % 5 = 4")).where("prediction = label")
             .select(F.array_max(vector_to_array("probability")).alias("p")))
    cutoff = right.approxQuantile("p", [missed], 0.001)
    data.unpersist()
    return model, cutoff[0] if cutoff else 1.0


def licences(documents: DataFrame, overlap: float = 0.5) -> DataFrame:
    """Licence notices: ``doc_id``, ``line``, ``family``, ``probability``, ``overlap`` and the ``notice``.

    A paragraph is a line with those that it runs on into, and ``line`` is where
    the notice starts. Its family is ``unknown`` if the classifier is not
    sure enough, or if less than ``overlap`` of the wording of every notice of the
    predicted family is in it; such a paragraph must have a word or name that
    speaks of licences. Paragraphs that grant no licence, and missing or
    empty texts, give no row; repeated rows repeat theirs.
    """
    model, cutoff = train(documents.sparkSession)
    families = F.array(*[F.lit(f) for f in [*NOTICES, "none"]])
    known = documents.sparkSession.createDataFrame([(f, t) for f, texts in NOTICES.items() for t in texts], "family string, notice string")
    known = known.select("family", _grams(F.col("notice")).alias("grams")).groupBy("family").agg(F.collect_list("grams").alias("known"))
    signs = _signs(overlap)

    def notable(text: str) -> Column:
        return F.col(text).rlike(signs) | F.col(text).rlike(CUE)

    lines = (_paragraphs(documents.where(notable("text"))).where(notable("notice")).transform(_trimmed)
             .withColumn("grams", _grams(F.col("notice"))))
    found = (model.transform(lines).withColumn("probability", F.array_max(vector_to_array("probability")))
             .withColumn("family", F.element_at(families, (F.col("prediction") + 1).cast("int"))).where("family <> 'none'"))
    # One row per licence family.
    same = F.array_max(F.transform("known", lambda k: F.size(F.array_intersect(k, "grams")) / F.size(k)))
    return (found.join(F.broadcast(known), "family").withColumn("overlap", same)
            .withColumn("family", F.when((F.col("probability") >= cutoff) & (F.col("overlap") >= overlap), F.col("family")).otherwise("unknown"))
            .where((F.col("family") != "unknown") | F.col("notice").rlike(CUE))
            .select("doc_id", "line", "family", "probability", "overlap", "notice"))
