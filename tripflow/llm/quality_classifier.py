"""Text quality scored by a sparse ensemble of readable rules.

A random forest of shallow trees is grown on a few statistics of labelled
texts. Every path of its trees is a rule, such as "at most 3% symbols and mean
word length above 2.5". A logistic regression with an L1 penalty keeps the few
rules that matter and weighs them. The result is an ordinary column expression,
so scoring is one narrow stage inside the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables
from tripflow.llm.expressions import count_chars, let, share, with_columns_once, words

# Labelled texts used for a fit, at most; they are the first in the order of a hash of their id.
TRAINING_ROWS = 20_000
FOREST = {"numTrees": 20, "maxDepth": 3, "minInstancesPerNode": 5, "seed": 42}
LASSO = {"elasticNetParam": 1.0, "regParam": 0.002, "maxIter": 100}

Rule = tuple[tuple[str, str, float], ...]  # conditions (statistic, "<=" or ">", threshold), all of which must hold


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text that tell prose from junk; all 0 for NULL and for a text without words."""
    text = F.coalesce(text, F.lit(""))
    length = F.char_length(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line != "")
    word_part = let(
        words(text),
        lambda w: F.struct(
            F.size(w).alias("n"),
            F.size(F.array_distinct(w)).alias("distinct"),
            F.aggregate(w, F.lit(0), lambda total, word: total + F.char_length(word)).alias("chars"),
        ),
    )
    line_part = let(
        lines,
        lambda ls: F.struct(
            F.size(ls).alias("n"),
            F.size(F.array_distinct(ls)).alias("distinct"),
            F.size(F.filter(ls, lambda line: line.rlike(r"[.!?。\"')\]]\s*$"))).alias("ended"),
        ),
    )
    return {
        "_symbols": share(count_chars(text, r"[^\p{L}\p{N}\s.,;:!?'\"()-]"), length),
        "_capitals": share(count_chars(text, r"\p{Lu}"), length),
        "_digits": share(count_chars(text, r"\p{N}"), length),
        "_marks": share(count_chars(text, r"[!?]"), length),
        "_words": word_part,
        "_lines": line_part,
    }


def quality_features(df: DataFrame, text: str = "text") -> tuple[DataFrame, list[str]]:
    """``df`` with its texts' statistics as columns ``_q_...``, and the names of these columns."""
    raw = with_columns_once(df, text_statistics(F.col(text)))
    features = {
        "_q_symbols": F.col("_symbols"),
        "_q_capitals": F.col("_capitals"),
        "_q_digits": F.col("_digits"),
        "_q_marks": F.col("_marks"),
        "_q_words": F.log1p(F.col("_words.n").cast("double")),
        "_q_word_length": share(F.col("_words.chars"), F.col("_words.n")),
        "_q_distinct_words": share(F.col("_words.distinct"), F.col("_words.n")),
        "_q_distinct_lines": share(F.col("_lines.distinct"), F.col("_lines.n")),
        "_q_ended_lines": share(F.col("_lines.ended"), F.col("_lines.n")),
        "_q_line_words": share(F.col("_words.n"), F.col("_lines.n")),
    }
    statistics = ["_symbols", "_capitals", "_digits", "_marks", "_words", "_lines"]
    return with_columns_once(raw, features).drop(*statistics), list(features)


def tree_rules(description: str, features: list[str]) -> set[Rule]:
    """The path to every node of a tree below its root, read from Spark's description of the tree."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            indent, feature, sign, threshold = found.groups()
            path = [c for c in path if c[0] < len(indent)] + [
                (len(indent), (features[int(feature)], sign, float(threshold)))
            ]
            rules.add(tuple(sorted({condition for _, condition in path})))
    return rules


def rule_column(rule: Rule) -> Column:
    """1.0 where all conditions of a rule hold, else 0.0."""
    holds = F.lit(True)
    for name, sign, threshold in rule:
        holds = holds & (F.col(name) <= threshold if sign == "<=" else F.col(name) > threshold)
    return holds.cast("double")


@dataclass
class RuleEnsemble:
    """Weighted rules; without any, the score is the same for all texts."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Probability of label 1, from the statistics' columns."""
        total = F.lit(float(self.intercept))
        for rule, weight in self.weights.items():
            total = total + rule_column(rule) * F.lit(float(weight))
        return 1 / (1 + F.exp(-total))


def fit_rules(examples: DataFrame, features: list[str], label: str = "label") -> RuleEnsemble:
    """Grow the forest on labelled statistics, read its rules and weigh them with an L1 penalty.

    Rows without a label are ignored. Without examples of both labels the
    ensemble has no rules and leans to the label seen, or to neither.
    """
    examples = examples.where(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), *features)
    examples = examples.checkpoint()
    seen = {row["label"] for row in examples.select("label").distinct().collect()}
    if len(seen) < 2:
        return RuleEnsemble({0.0: -5.0, 1.0: 5.0}[seen.pop()] if seen else 0.0, {})
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(examples)
    forest = RandomForestClassifier(**FOREST).fit(vectors)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString, features) for tree in forest.trees)))
    if not rules:
        return RuleEnsemble(0.0, {})
    held = examples.select("label", *[rule_column(rule).alias(f"rule{i}") for i, rule in enumerate(rules)])
    inputs = VectorAssembler(inputCols=[f"rule{i}" for i in range(len(rules))], outputCol="features")
    fitted = LogisticRegression(**LASSO).fit(inputs.transform(held))
    weights = {rule: w for rule, w in zip(rules, fitted.coefficients.toArray()) if w}
    return RuleEnsemble(fitted.intercept, weights)


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit_quality(
    documents: DataFrame, labels: DataFrame, text: str = "text", id_column: str = "doc_id",
    training_rows: int = TRAINING_ROWS,
) -> RuleEnsemble:
    """Learn from at most ``training_rows`` labelled documents outside the held-out third.

    Only these few ids are sent to the scan of the documents, so no text is
    shuffled and no other text is measured.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col(id_column)))
    sample = (
        usable.select(F.col(id_column).alias("_id"), F.col("quality").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(training_rows)
    )
    texts = documents.select(F.col(id_column).alias("_id"), F.col(text).alias("text"))
    measured, features = quality_features(texts.join(F.broadcast(sample), "_id"))
    return fit_rules(measured, features)


def score_quality(
    documents: DataFrame, ensemble: RuleEnsemble, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    Every row stays, repeated ones too. NULL and empty texts have statistics of
    0 and are scored like any other. Columns named ``score`` or ``predicted``
    are replaced.
    """
    measured, features = quality_features(documents.drop("score", "predicted"), text)
    scored = with_columns_once(measured, {"score": ensemble.score()}).drop(*features)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out of the fit."""
    documents = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    ensemble = fit_quality(documents, tables.read(spark, data_dir, "labels"))
    scored = score_quality(documents, ensemble)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
