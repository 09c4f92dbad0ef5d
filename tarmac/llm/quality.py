"""Quality classifier: a sparse ensemble of readable rules over text statistics.

Shallow decision trees are grown on labelled documents.  Every path from a root to a node becomes a
rule such as "at most 2 % symbols and more than 40 words".  A logistic model with a lasso penalty
then gives most rules the weight 0 and keeps the useful ones.  The result is one Spark column
expression, so scoring needs no model at run time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import stored, word_count, words
from tarmac.llm.language import held_out
from tarmac.sources.tables import read_table

#: Labelled documents that the trees and weights are fitted on at most, chosen by a hash of their id.
MAX_LABELLED = 50_000
TREES, DEPTH, LASSO = 20, 3, 0.002
THRESHOLD = 0.3

Condition = tuple[str, str, float]


@dataclass(frozen=True)
class Rules:
    """Conjunctions of conditions on statistics, each with its weight in the log-odds."""

    intercept: float
    weighted: list[tuple[tuple[Condition, ...], float]]

    def score(self) -> Column:
        """Probability of good quality, over the columns of :func:`statistics`."""
        odds = reduce(Column.__add__, [F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.weighted],
                      F.lit(self.intercept))
        return 1 / (1 + F.exp(-odds))


def holds(rule: tuple[Condition, ...]) -> Column:
    """Whether all conditions of a rule are met."""
    return reduce(Column.__and__, [F.col(name) <= limit if sign == "<=" else F.col(name) > limit
                                   for name, sign, limit in rule])


def statistics(text: Column) -> dict[str, Column]:
    """What the rules look at, over the whole text; NULL is read as an empty text."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / size
    lines = F.split(text, "\n")
    return {
        "characters": F.length(text).cast("double"),
        "words": word_count(text).cast("double"),
        "word_length": size / F.greatest(word_count(text), F.lit(1)),
        "distinct_words": F.size(F.array_distinct(words(text))) / F.greatest(word_count(text), F.lit(1)),
        "capitals": share(r"\p{Lu}"),
        "digits": share("[0-9]"),
        "symbols": share(r"[^\p{L}0-9\s.,]"),
        "sentences": share(r"[.!?](?:\s|$)"),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_length": size / F.size(lines),
    }


def tree_rules(tree: str, names: list[str]) -> list[tuple[Condition, ...]]:
    """The path to every node but the root, from a tree's printed form."""
    path: list[tuple[int, Condition]] = []
    rules = []
    for indent, feature, sign, limit in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", tree, re.MULTILINE):
        path = [(depth, c) for depth, c in path if depth < len(indent)]
        path.append((len(indent), (names[int(feature)], sign, float(limit))))
        rules.append(tuple(sorted(c for _, c in path)))
    return rules


def fit_rules(labelled: DataFrame, names: list[str], label: str = "label", seed: int = 5) -> Rules:
    """Learn rules from rows with the statistics ``names`` and a 0/1 ``label``.

    Without rows of both labels there is nothing to tell apart: the result then has no rules and
    gives every document the share of good ones, or 0.5 without any rows.
    """
    labelled = labelled.where(F.col(label).isin(0, 1)).select(*names, F.col(label).cast("double").alias("label"))
    n, good = labelled.agg(F.count("*"), F.sum("label")).first()
    if not n or good in (0, n):
        return Rules(0.0 if not n else 20.0 if good else -20.0, [])
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, featureSubsetStrategy="onethird").fit(rows)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString, names)})
    flags = labelled.select("label", *[holds(rule).cast("double").alias(f"rule{k}") for k, rule in enumerate(rules)])
    flags = VectorAssembler(inputCols=[f"rule{k}" for k in range(len(rules))], outputCol="features").transform(flags)
    model = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False).fit(flags.select("label", "features"))
    return Rules(float(model.intercept), [(r, float(w)) for r, w in zip(rules, model.coefficients.toArray()) if w])


def score_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Add ``score`` and ``predicted`` to ``doc_id`` and ``learn`` of ``docs``.

    ``docs`` has ``doc_id, text`` and ``learn``, which says whose labels may be used; ``labels`` has
    ``doc_id, quality``, 0 or 1, other values are ignored.  At most about ``max_labelled`` labelled
    documents are learned from.  ``score`` is the probability of label 1, ``predicted`` is 1 from
    ``THRESHOLD`` on.  NULL and empty texts get a score like all others.
    """
    stats = statistics(F.col("text"))
    measured = stored(docs.select("doc_id", "learn", *[c.cast("double").alias(n) for n, c in stats.items()]), "statistics")
    known = measured.where("learn").join(labels.select("doc_id", "quality"), "doc_id").where("quality in (0, 1)")
    share = max(1, known.count()) / max_labelled
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * share < 1 << 30)
    rules = fit_rules(stored(known, "labelled"), list(stats), "quality")
    score = rules.score()
    return measured.select("doc_id", "learn", score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))


def rate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths: ``doc_id, held_out, score, predicted``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", (~held_out()).alias("learn"))
    scored = score_quality(docs, read_table(spark, root, "labels"))
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "score", "predicted")
