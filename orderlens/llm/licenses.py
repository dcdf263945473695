"""Find licence notices in texts by their likeness to known wordings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.llm.storage import read_table, store

LIKENESS = 0.8

# Wordings of public licences and of the notices that point to them.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]

# GNU licences: name, the word that tells it apart, and version.
GNU_LICENSES = [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")]
for license_name, word, version in GNU_LICENSES:
    TEMPLATES += [
        (license_name, f"This work is licensed under the GNU {word}General Public License, version {version}."),
        (license_name, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {word}General Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."),
    ]

# Creative Commons licences of version 4.0: short and full name.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for short, full in CREATIVE_COMMONS.items():
    TEMPLATES += [
        (f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {full} 4.0 International License."),
        (f"CC-{short}-4.0", f"Licensed under CC {short} 4.0."),
    ]

TELLING = ["1", "2", "3", "4", "affero", "lesser", "library", "nc", "noncommercial", "nd", "noderivatives", "noderivs", "sa", "sharealike"]
"""Words that tell related licences apart. A notice must hold exactly those of its wording."""


def words_of(text: Column) -> Column:
    """The words of a text, case and punctuation aside."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _telling(words: Column) -> Column:
    return F.array_sort(F.array_distinct(F.filter(words, lambda word: word.isin(TELLING))))


def word_bigrams(text: Column) -> Column:
    """Codes of the different pairs of neighbouring words."""
    words = words_of(text)
    befores, afters = F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, 2, F.size(words))
    return F.array_distinct(F.zip_with(befores, afters, lambda before, after: F.xxhash64(before, after)))


def scan_licenses(
    docs: DataFrame, likeness: float = LIKENESS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find the licence wordings that each document holds, wherever they stand in its text.

    Runs of words are compared with each wording by the Dice coefficient of their word
    pairs. A run may begin and end anywhere and go over line breaks. One shorter than the
    wording counts as long as the wording, or as the whole lines that it stands on if they
    are shorter, so the beginning of another licence's name isn't taken for a notice.
    Likeness alone can't tell a licence from its sisters, so a run must also hold the same
    TELLING words as the wording. Of runs that overlap, the one most like its wording counts.

    Returns the id, `license`, `likeness` (the best one) and `mentions` for each
    licence found in a document. Documents without any, null and empty texts give no
    rows. Documents must have different ids. Other columns are ignored.
    """
    known = docs.sparkSession.createDataFrame([(k, *t) for k, t in enumerate(TEMPLATES)], "wording int, license string, notice string")
    wordings = known.select(
        "wording", "license", word_bigrams(F.col("notice")).alias("pairs"), F.size(words_of(F.col("notice"))).alias("words")
    ).collect()
    reach = likeness / (2 - likeness)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = store(_candidates(docs, [w["pairs"] for w in wordings], reach), "licence-texts")
    hits = _hits(texts, wordings)
    runs = (
        hits.groupBy("id", "wording", "license", "size", "words")
        .agg(F.array_sort(F.collect_list(F.struct("at", "before", "first", "last"))).alias("hits"))
        .filter(F.size("hits") >= F.col("size") * reach)
        .select("id", "wording", "license", F.explode(_best_runs(F.ceil(F.col("words") / reach).cast("int"))).alias("run"))
        .filter(F.col("run.likeness") >= likeness)
    )
    placed = F.transform(words_of(F.col("text")), lambda word, at: F.struct(word.alias("word"), (at + 1).alias("at")))
    told = texts.select("id", F.filter(placed, lambda word: word["word"].isin(TELLING)).alias("told"))
    within = F.filter("told", lambda word: word["at"].between(F.col("run.start"), F.col("run.end") + 1))
    runs = (
        runs.join(told, "id")
        .join(F.broadcast(known.select("wording", _telling(words_of(F.col("notice"))).alias("expected"))), "wording")
        .filter(_telling(F.transform(within, lambda word: word["word"])) == F.col("expected"))
    )
    ranked = F.sort_array(F.collect_list(F.struct("run.likeness", (F.col("run.end") - F.col("run.start")).alias("length"), "license", "run.start", "run.end")), asc=False)
    apart = lambda kept, run: ~F.exists(kept, lambda other: (run["start"] <= other["end"]) & (other["start"] <= run["end"]))
    notices = F.aggregate("ranked", F.slice("ranked", 1, 1), lambda kept, run: F.when(apart(kept, run), F.concat(kept, F.array(run))).otherwise(kept))
    return (
        runs.groupBy("id")
        .agg(ranked.alias("ranked"))
        .select("id", F.explode(notices).alias("notice"))
        .groupBy("id", F.col("notice.license").alias("license"))
        .agg(F.max("notice.likeness").alias("likeness"), F.count("*").alias("mentions"))
        .withColumnRenamed("id", id_col)
    )


def _candidates(docs: DataFrame, wordings: list[list[int]], reach: float) -> DataFrame:
    """Documents that hold enough word pairs of some wording, in whatever order."""
    codes = lambda pairs: F.array(*[F.lit(p) for p in pairs])
    known = F.array_intersect(word_bigrams(F.col("text")), codes(sorted({p for pairs in wordings for p in pairs})))
    enough = F.lit(False)
    for pairs in wordings:
        enough |= F.size(F.array_intersect("known", codes(pairs))) >= len(pairs) * reach
    few = min(map(len, wordings)) * reach
    return docs.withColumn("known", known).filter(F.size("known") >= few).filter(enough).select("id", "text")


def _hits(docs: DataFrame, wordings: list) -> DataFrame:
    """Where word pairs of the wordings stand: `at`, the same pair's place `before`, and the ends of their lines."""
    pairs = docs.sparkSession.createDataFrame(
        [(w["wording"], w["license"], len(w["pairs"]), w["words"], p) for w in wordings for p in w["pairs"]],
        "wording int, license string, size int, words int, code bigint",
    )
    text, line = Window.partitionBy("id").orderBy("line", "place"), Window.partitionBy("id", "line")
    words = (
        docs.select("id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
        .select("id", "line", F.posexplode(words_of(F.col("content"))).alias("place", "word"))
        .filter("word <> ''")
        .withColumn("at", F.row_number().over(text))
        .withColumns({"first": F.min("at").over(line), "end": F.max("at").over(line)})
        .withColumns({"code": F.xxhash64("word", F.lead("word").over(text)), "last": F.lead("end").over(text)})
        .filter("last is not null")
    )
    same = Window.partitionBy("id", "wording", "code").orderBy("at")
    return words.join(F.broadcast(pairs), "code").withColumn("before", F.coalesce(F.lag("at").over(same), F.lit(0)))


def _best_runs(longest: Column) -> Column:
    """For each of the `hits` the run from there that is most like the wording; repeated pairs count once."""

    def from_here(start: Column, index: Column) -> Column:
        def longer(done: Column, hit: Column) -> Column:
            new = (hit["before"] < start["at"]).cast("int")
            shared, repeats = done["shared"] + new, done["repeats"] + 1 - new
            length = F.least(F.greatest(hit["at"] - start["at"] + 1 - repeats, F.col("size")), hit["last"] - start["first"] - repeats)
            run = F.struct((2 * shared / (length + F.col("size"))).alias("likeness"), start["at"].alias("start"), hit["at"].alias("end"))
            return F.struct(shared.alias("shared"), repeats.alias("repeats"), F.when(run["likeness"] > done["best"]["likeness"], run).otherwise(done["best"]).alias("best"))

        none = F.struct(F.lit(0.0).alias("likeness"), F.lit(0).alias("start"), F.lit(0).alias("end"))
        nothing = F.struct(F.lit(0).alias("shared"), F.lit(0).alias("repeats"), none.alias("best"))
        return F.aggregate(F.slice("hits", index + 1, longest), nothing, longer, lambda done: done["best"])

    return F.transform("hits", from_here)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in `documents`."""
    return scan_licenses(read_table(spark, folder, "documents"))
