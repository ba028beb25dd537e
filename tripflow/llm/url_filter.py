"""URL filter: listed rules first, boosted trees on the address's form for the rest.

Examples are labelled addresses or, without such a table, the addresses that
rules judge. The trees see only lexical features (lengths, depths, shares of
digits, entropy, parameters) and how often addresses under the same suffix were
blocked.

Rules say little about addresses that they do not cover, so the trees have to
prove themselves first: whole rules (or hosts) are left out of a fit and judged by
it. Only probabilities that were precise there block an address.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables
from tripflow.llm.expressions import let, share, with_columns_once

ALLOW, BLOCK = "allow", "block"
TREES = {"maxIter": 20, "maxDepth": 4, "seed": 42}
# Suffixes are hashed to this many slots, each with its own block rate, so the table of rates has a fixed size.
SUFFIX_SLOTS = 1 << 16
# Parts that the examples are divided into; each is left out once.
FOLDS = 5
# Share of addresses blocked by the trees that must be right among those left out.
PRECISION = 0.9
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host, its subdomains and the paths that start with the rule's path."""

    verdict: str
    pattern: str  # host and path, such as ``example.org/en/``

    def fits(self, host: Column, path: Column) -> Column:
        own_host, slash, rest = self.pattern.partition("/")
        return ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + rest)


RULES = (
    UrlRule(ALLOW, "org/"),
    UrlRule(BLOCK, "example.org/es/"),
    UrlRule(BLOCK, "example.org/en/1"),
    UrlRule(ALLOW, "com/fr/"),
    UrlRule(BLOCK, "com/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of an address; both empty for NULL or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> tuple[Column, Column]:
    """Pattern and verdict of the longest rule that fits, or NULL."""
    ordered = sorted(rules, key=lambda rule: (-len(rule.pattern), rule.pattern))
    none = F.lit(None).cast("string")
    pattern = F.coalesce(*[F.when(r.fits(host, path), F.lit(r.pattern)) for r in ordered], none)
    verdict = F.coalesce(*[F.when(r.fits(host, path), F.lit(r.verdict)) for r in ordered], none)
    return pattern, verdict


def entropy(text: Column) -> Column:
    """Bits per character of a short text, from the frequencies of its characters; 0 for an empty one."""
    return let(
        F.filter(F.split(text, ""), lambda c: c != ""),
        lambda chars: F.aggregate(
            F.transform(
                F.array_distinct(chars), lambda c: F.size(F.filter(chars, lambda other: other == c)) / F.size(chars)
            ),
            F.lit(0.0),
            lambda total, p: total - p * F.log2(p),
        ),
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """What the form of an address says, without any list of words or hosts."""
    text = F.coalesce(url, F.lit(""))
    query = F.regexp_extract(text, r"\?([^#]*)", 1)
    digits = F.regexp_count(text, F.lit("[0-9]"))
    return {
        "_u_length": F.char_length(text).cast("double"),
        "_u_host_length": F.char_length(host).cast("double"),
        "_u_host_depth": F.regexp_count(host, F.lit(r"\.")).cast("double"),
        "_u_host_hyphens": F.regexp_count(host, F.lit("-")).cast("double"),
        "_u_path_depth": F.regexp_count(path, F.lit("/[^/]")).cast("double"),
        "_u_path_length": F.char_length(path).cast("double"),
        "_u_digits": share(digits, F.char_length(text)),
        "_u_entropy": entropy(host),
        "_u_path_entropy": entropy(path),
        "_u_parameters": F.regexp_count(query, F.lit("[^&]+")).cast("double"),
        "_u_secure": text.startswith("https://").cast("double"),
    }


def suffix_slot(host: Column) -> Column:
    return F.pmod(F.xxhash64(F.substring_index(host, ".", -1)), F.lit(SUFFIX_SLOTS)).cast("int")


def fold_of(rules: tuple[UrlRule, ...] | None) -> Column:
    """The part an example belongs to: that of its rule, or without ``rules`` that of its host.

    Rules of one verdict come one after the other, so they lie in different parts.
    """
    if rules is None:
        return F.pmod(F.xxhash64("host"), F.lit(FOLDS)).cast("int")
    ordered = sorted(rules, key=lambda rule: (rule.verdict, rule.pattern))
    position = F.array_position(F.array(*[F.lit(rule.pattern) for rule in ordered]), F.col("rule"))
    return (position % FOLDS).cast("int")


class AddressTrees:
    """Trees fitted on ``examples``, with the block rates of suffixes from ``counts``.

    ``examples`` have the lexical features, ``_slot`` and ``label``; ``counts`` have
    ``_slot``, the number ``n`` of known addresses and how many are ``blocked``.
    """

    def __init__(self, examples: DataFrame, counts: DataFrame, features: list[str]):
        total = counts.agg(F.sum("blocked") / F.sum("n")).first()[0]
        rate = (F.sum("blocked") + 2 * total) / (F.sum("n") + 2)
        self._rates = counts.groupBy("_slot").agg(rate.alias("_u_suffix"))
        self._overall = total
        self._assembler = VectorAssembler(inputCols=[*features, "_u_suffix"], outputCol="_features")
        trees = GBTClassifier(featuresCol="_features", predictionCol="_predicted", **TREES)
        self._model = trees.fit(self._vectors(examples)).setRawPredictionCol("_raw").setProbabilityCol("_p")

    def _vectors(self, df: DataFrame) -> DataFrame:
        rated = df.join(F.broadcast(self._rates), "_slot", "left").fillna(self._overall, ["_u_suffix"])
        return self._assembler.transform(rated)

    def percent(self, df: DataFrame) -> DataFrame:
        """``df`` with ``_percent``, the probability of being blocked in whole percent."""
        scored = self._model.transform(self._vectors(df))
        percent = F.floor(vector_to_array("_p")[1] * 100).cast("int")
        return scored.withColumn("_percent", percent).drop("_u_suffix", "_features", "_raw", "_p", "_predicted")


def precise_percent(examples: DataFrame, counts: DataFrame, features: list[str], precision: float) -> int | None:
    """The lowest percentage, 50 or more, from which on left-out addresses were blocked with ``precision``.

    A part is not measured if the others have a single verdict. None if no
    percentage is precise enough.
    """
    verdicts: dict[int, set[float]] = {}
    for row in examples.select("_fold", "label").distinct().collect():  # two rows a part, at most
        verdicts.setdefault(row["_fold"], set()).add(row["label"])
    judged: dict[int, list[float]] = {}
    for fold in sorted(verdicts):
        if len(set().union(*(seen for other, seen in verdicts.items() if other != fold))) < 2:
            continue
        others = F.col("_fold") != fold
        trees = AddressTrees(examples.where(others), counts.where(others), features)
        steps = trees.percent(examples.where(~others)).groupBy("_percent").agg(F.count("*"), F.sum("label"))
        for percent, n, blocked in steps.collect():  # 101 rows, at most
            before = judged.get(percent, [0, 0.0])
            judged[percent] = [before[0] + n, before[1] + blocked]
    least, total, right = None, 0, 0.0
    for percent in sorted((p for p in judged if p >= 50), reverse=True):
        total, right = total + judged[percent][0], right + judged[percent][1]
        if right >= precision * total:
            least = percent
    return least


def filter_urls(
    pages: DataFrame,
    rules: tuple[UrlRule, ...] = RULES,
    url: str = "url",
    labelled: DataFrame | None = None,
    precision: float = PRECISION,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decided (or NULL) and the ``verdict``.

    The longest fitting rule decides. Other addresses are judged by trees fitted
    on all addresses of ``labelled`` (columns ``url`` and ``blocked``, a boolean)
    or, without it, on all that rules judge. The trees block from the lowest probability on that had the given ``precision`` on rules
    left out of the fit, or on hosts left out if a verdict has fewer than two
    rules. Without a precise probability or examples of both verdicts, they allow
    everything. A NULL or malformed address has an empty host and path and is
    judged by the trees. Every row stays; columns with the added names are replaced.
    """
    host, path = host_and_path(F.col(url))
    pattern, listed = matching_rule(F.col("host"), F.col("path"), rules)
    lexical = lexical_features(F.col(url), F.col("host"), F.col("path"))
    measures = {**lexical, "_slot": suffix_slot(F.col("host"))}
    split = with_columns_once(pages.drop("host", "path", "rule", "verdict"), {"host": host, "path": path})
    judged = split.withColumns({"rule": pattern, "_listed": listed})

    if labelled is None:
        known = judged.where("_listed is not null").withColumn("label", (F.col("_listed") == BLOCK).cast("double"))
    else:
        given = labelled.where("blocked is not null").select(F.col("url").alias(url), F.col("blocked").cast("double").alias("label"))
        known = with_columns_once(given, {"host": host, "path": path}).withColumn("rule", F.lit(None).cast("string"))
    known = known.select(url, "host", "path", "rule", "label")
    used = known.groupBy("label").agg(F.count_distinct("rule").alias("rules")).collect()
    least = None
    if len(used) == 2:
        fold = fold_of(rules if min(row["rules"] for row in used) > 1 else None)
        examples = with_columns_once(known.withColumn("_fold", fold), measures).select("_fold", "label", *measures).checkpoint()
        counts = (
            examples.groupBy("_slot", "_fold").agg(F.count("*").alias("n"), F.sum("label").alias("blocked")).checkpoint()
        )
        least = precise_percent(examples, counts, list(lexical), precision)
    if least is None:
        return judged.withColumn("verdict", F.coalesce("_listed", F.lit(ALLOW))).drop("_listed")
    decided = AddressTrees(examples, counts, list(lexical)).percent(with_columns_once(judged, measures))
    by_trees = F.when(F.col("_percent") >= least, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return decided.withColumn("verdict", F.coalesce("_listed", by_trees)).drop(*measures, "_listed", "_percent")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's address is allowed or blocked, and by which rule."""
    pages = tables.read(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")
