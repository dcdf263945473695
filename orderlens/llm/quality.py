"""A quality classifier trained without labels, from heuristics that disagree."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import read_table, store

FEATURES = 1 << 16
TRAINING_DOCS = 10_000
ROUNDS = 50

ECHO = r"(?<!\S)(\S++)(?=(?:\s\1){2}(?!\S))"
"""A word that comes twice more at once."""


def _matching(text: Column, runs: str) -> Column:
    """Characters in all matches of `runs`, without a copy of each match."""
    return F.length(text) - F.length(F.regexp_replace(text, runs, ""))


def measures(text: Column) -> dict[str, Column]:
    """Counts that the heuristics look at."""
    lines = F.split(text, "\n")
    return {
        "chars": F.length(text),
        "words": F.regexp_count(text, F.lit(r"\S+")),
        "letters": _matching(text, r"\p{L}++"),
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "symbols": _matching(text, r"[^\p{L}\p{N}\s.,]++"),
        "marked": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,'\"()-](?=\s|$)")),
        "stops": F.regexp_count(text, F.lit(r"[.!?](?=\s|$)")),
        "echoes": F.regexp_count(text, F.lit(ECHO)),
        "lines": F.size(lines),
        "own_lines": F.size(F.array_distinct(lines)),
        "own_words": F.size(F.array_distinct(F.split(text, " "))),
    }


# Each heuristic: when it calls a text good, and when bad. Otherwise it has no opinion.
HEURISTICS = {
    "votes_symbols": ("symbols < 0.01 * chars", "symbols > 0.03 * chars"),
    "votes_marked_words": ("marked < 0.05 * words", "marked > 0.2 * words"),
    "votes_capitals": ("capitals < 0.1 * letters", "capitals > 0.3 * letters"),
    "votes_sentences": ("words between 4 * stops and 40 * stops", "words > 80 * stops"),
    "votes_lines": ("own_lines > 0.9 * lines", "lines > 3 and own_lines < 0.6 * lines"),
    "votes_variety": ("own_words > 4 * sqrt(words)", "words > 30 and own_words < 2 * sqrt(words)"),
    "votes_echoes": ("echoes < 0.02 * words", "echoes > 0.2 * words"),
}


def vote(docs: DataFrame) -> DataFrame:
    """Add each heuristic's vote on `text`: 1 for good, 0 for bad, -1 for no opinion."""
    counted = docs.withColumns(measures(F.col("text")))
    cases = {n: F.expr(f"case when {good} then 1 when {bad} then 0 else -1 end") for n, (good, bad) in HEURISTICS.items()}
    return counted.select(*docs.columns, *(c.alias(n) for n, c in cases.items()))


def fit_label_model(patterns: list[tuple[tuple[int, ...], int]]) -> dict[tuple[int, ...], float]:
    """Chance that a text is good for each pattern of votes, by expectation-maximisation.

    `patterns` counts the texts with each pattern. The model gives every voter a
    rate for each of its answers in good and in bad texts, and starts from the
    share of positive votes. Having no opinion says nothing about a text. Texts'
    true labels aren't used.
    """
    good = {p: (1 + sum(v == 1 for v in p)) / (2 + sum(v >= 0 for v in p)) for p, _ in patterns}
    for _ in range(ROUNDS):
        total = sum(n for _, n in patterns)
        prior = sum(good[p] * n for p, n in patterns) / total
        rates = {}
        for voter in range(len(patterns[0][0])):
            voted = [(p[voter], good[p], n) for p, n in patterns if p[voter] >= 0]
            goods, bads = sum(g * n for _, g, n in voted), sum((1 - g) * n for _, g, n in voted)
            for answer in (0, 1):
                rates[voter, answer] = (
                    (sum(g * n for v, g, n in voted if v == answer) + 1) / (goods + 2),
                    (sum((1 - g) * n for v, g, n in voted if v == answer) + 1) / (bads + 2),
                )
        odds = math.log((prior + 1e-9) / (1 - prior + 1e-9))
        for p, _ in patterns:
            score = odds + sum(math.log(a / b) for a, b in (rates[v, x] for v, x in enumerate(p) if x >= 0))
            good[p] = 1 / (1 + math.exp(-max(-30.0, min(30.0, score))))
    return good


def token_shapes(text: Column) -> Column:
    """Words of a text as they look: runs of letters become `a` or `A`, digits `0`, echoes `=`."""
    shape = F.regexp_replace(F.regexp_replace(text, ECHO, "="), r"\p{Lu}{2,}", "A")
    shape = F.regexp_replace(shape, r"\p{L}*\p{Ll}+", "a")
    return F.split(F.regexp_replace(shape, r"\p{N}+", "0"), r"\s+")


def _features(docs: DataFrame) -> DataFrame:
    """Hashed counts of word shapes, scaled to the same length for all texts."""
    shapes = docs.withColumn("shapes", token_shapes(F.col("text")))
    counts = HashingTF(numFeatures=FEATURES, inputCol="shapes", outputCol="counts").transform(shapes)
    return Normalizer(inputCol="counts", outputCol="features").transform(counts)


def train(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> LogisticRegressionModel | None:
    """Train the scorer on posterior labels of the heuristics.

    The votes of all documents are counted by pattern, of which there are 2,187 at most.
    The linear model learns from about TRAINING_DOCS documents, chosen by a hash
    of id and text, so that copies can't fill the sample; each counts as good and as bad by its posterior. Returns None
    when no document has text.
    """
    texts = docs.select(F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("place")).filter("text <> ''")
    names = list(HEURISTICS)
    counts = [(tuple(r[n] for n in names), r["count"]) for r in vote(texts).groupBy(*names).count().collect()]
    if not counts:
        return None
    posterior = fit_label_model(counts)
    labels = docs.sparkSession.createDataFrame([(*p, g) for p, g in posterior.items()], [*names, "good"])
    share = min(1.0, TRAINING_DOCS / sum(n for _, n in counts))
    sample = texts.filter(F.pmod("place", F.lit(1 << 20)) < share * (1 << 20))
    labelled = vote(sample).join(F.broadcast(labels), names)
    sides = F.expr("inline(array(named_struct('label', 1.0D, 'weight', good), named_struct('label', 0.0D, 'weight', 1 - good)))")
    rows = store(_features(labelled).select("features", sides), "training")
    return LogisticRegression(weightCol="weight", regParam=0.0001, maxIter=50).fit(rows)


def score(docs: DataFrame, model: LogisticRegressionModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality of every whole text.

    Returns one row per document: the id, `quality` (0 to 1) and `good`
    (half or more). A null or empty text has quality 0. Each row of a repeated id is
    scored alone. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    if model is None:
        quality = rows.select("id", F.lit(0.0).alias("quality"))
    else:
        chance = vector_to_array("probability")[1]
        quality = model.transform(_features(rows)).select(
            "id", F.when(F.col("text") == "", 0.0).otherwise(chance).alias("quality")
        )
    return quality.select(F.col("id").alias(id_col), "quality", (F.col("quality") >= 0.5).alias("good"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model trained on `documents` without labels."""
    docs = read_table(spark, folder, "documents")
    return score(docs, train(docs))
