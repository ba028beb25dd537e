"""Severity of toxic language by cumulative-link ordinal regression on words and their stems.

Grades 0, 1, 2, ... are ordered. The model estimates, for each threshold k, the
probability that a text's grade exceeds k, with one weight per term shared by
all thresholds and one cut point per threshold. A term is a whole word, or the
longest beginning that several forms of a toxic word share; other words with
the same first letters stay apart. Its feature is its share of the words.

Such a model is an ordinary logistic regression on every example repeated once
per threshold, so Spark's distributed solver fits it. The expected severity is
the sum of the exceedance probabilities. An L1 penalty leaves few terms with a
weight; scoring is then a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, Interaction, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables
from tripflow.llm.expressions import let, share, with_columns_once

# Labelled texts used for a fit, at most; they are the first in the order of a hash of their id.
TRAINING_ROWS = 20_000
# A beginning of words has so many characters, least and most; a whole word may be longer.
STEM_LETTERS, LONGEST = 5, 20
WORD_END = "."
# Words judged together, so that a short abusive passage in a long text counts; windows overlap by half.
WINDOW_WORDS = 200
# A term counts as evidence only if so many examples hold it.
MIN_EXAMPLES = 3
SOLVER = {"elasticNetParam": 1.0, "regParam": 0.0003, "maxIter": 100, "standardization": False}
# Terms this many times as frequent in toxic examples as in others mark a toxic text.
MARKER_LIFT = 5.0


def marked_words(text: Column) -> Column:
    """Every word of a text in lower case with an end mark; none for a text without letters or NULL.

    With the mark, a whole word is a beginning like any other: ``worth.`` does not begin ``worthless.``.
    """
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+")
    return F.transform(F.filter(parts, lambda word: word != ""), lambda word: F.concat(word, F.lit(WORD_END)))


def stem(word: Column) -> Column:
    return F.substring(word, 1, STEM_LETTERS)


def term_values(words: Column, terms: dict[str, str] | dict[str, float]) -> Column:
    """The value of the term that begins a word, for every word that has one, else NULL; empty if no word has."""
    by_stem: dict[str, list[Column]] = {}
    for term, value in terms.items():
        by_stem.setdefault(term[:STEM_LETTERS], []).append(F.struct(F.lit(term).alias("term"), F.lit(value).alias("value")))
    if not by_stem:
        return F.array().cast("array<double>")
    entries = F.create_map(*[x for key, group in by_stem.items() for x in (F.lit(key), F.array(*group))])

    def value(word: Column) -> Column:
        return F.get(F.filter(entries[stem(word)], lambda entry: word.startswith(entry["term"])), F.lit(0))["value"]

    return let(
        F.array_intersect(F.transform(words, stem), F.lit(list(by_stem))),
        lambda found: F.transform(
            F.when(F.size(found) > 0, words).otherwise(F.array().cast("array<string>")),
            lambda word: F.when(F.array_contains(found, stem(word)), value(word)),
        ),
    )


def held_terms(words: Column, terms: list[str]) -> Column:
    """The terms that begin any of the words, as often as they do."""
    return F.filter(term_values(words, {term: term for term in terms}), lambda term: term.isNotNull())


def weight_share(values: Column, n_words: Column) -> Column:
    """Sum of the weights per 100 words."""
    total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + F.coalesce(value, F.lit(0.0)))
    return share(total * 100, n_words)


def worst_share(values: Column, n_words: Column) -> Column:
    """The largest :func:`weight_share` of the whole text and of its windows."""
    last = F.greatest(F.size(values) - WINDOW_WORDS, F.lit(0)) + 1
    starts = F.concat(F.sequence(F.lit(1), last, F.lit(WINDOW_WORDS // 2)), F.array(last))
    windows = F.transform(
        starts,
        lambda start: weight_share(F.slice(values, start, WINDOW_WORDS), F.least(n_words, F.lit(WINDOW_WORDS))),
    )
    return F.greatest(weight_share(values, n_words), F.array_max(windows))


@dataclass
class SeverityModel:
    """Shared term weights, and a cut point per threshold in descending order of probability."""

    weights: dict[str, float]
    cuts: list[float]

    def exceedance(self, text: Column) -> Column:
        """Array of the probabilities that the grade exceeds 0, 1, 2, ..."""
        total = let(marked_words(text), lambda words: let(
            term_values(words, self.weights), lambda values: worst_share(values, F.size(words))
        ))
        return let(total, lambda z: F.array(*[1 / (1 + F.exp(-(z + F.lit(cut)))) for cut in self.cuts]))


def beginnings(words: Column) -> Column:
    """The beginnings and the whole of every different word, sorted, each with whether it is the first of its kind."""
    each = F.transform(F.array_distinct(words), lambda word: F.concat(
        F.transform(
            F.sequence(F.lit(STEM_LETTERS), F.greatest(F.least(F.char_length(word) - 1, F.lit(LONGEST)), F.lit(STEM_LETTERS))),
            lambda length: F.when(length < F.char_length(word), F.substring(word, F.lit(1), length)),
        ),
        F.array(word),
    ))
    in_order = F.array_sort(F.filter(F.flatten(each), lambda term: term.isNotNull()))
    return let(in_order, lambda terms: F.transform(terms, lambda term, at: F.struct(
        term.alias("term"), ((at == 0) | (term != F.get(terms, at - 1))).alias("first")
    )))


def marker_terms(examples: DataFrame, positive: Column) -> list[str]:
    """Terms that are far more frequent in positive examples than in others, the most frequent first.

    A beginning stands for its words only if those apart from its most frequent
    continuation are markers too. So ``worthless`` never makes ``worth`` one. No
    term begins another. Only terms that enough positive examples hold are
    counted in the others.
    """
    hit, miss = F.sum(positive.cast("int")), F.sum((~positive).cast("int"))
    sizes = examples.agg(F.coalesce(hit, F.lit(0)).alias("hit"), F.coalesce(miss, F.lit(0)).alias("miss")).first()

    def marks(hit, miss):
        lift = (hit / max(sizes["hit"], 1)) / ((miss + 1) / max(sizes["miss"], 1))
        return (hit >= MIN_EXAMPLES) & (lift >= MARKER_LIFT)

    def counted(rows: DataFrame, name: str, only: DataFrame | None = None) -> DataFrame:
        """In how many examples a term occurs, and how many different words of theirs it begins."""
        terms = rows.select(F.inline(beginnings(F.col("words"))))
        terms = terms if only is None else terms.join(only, "term", "left_semi")
        return terms.groupBy("term").agg(F.count_if("first").alias(name), F.count("*").alias(f"{name}_forms"))

    hits = counted(examples.where(positive), "hit").where(F.col("hit") >= MIN_EXAMPLES).checkpoint()
    misses = counted(examples.where(~positive), "miss", only=F.broadcast(hits.select("term")))
    found = hits.join(misses, "term", "left").fillna(0).where(marks(F.col("hit"), F.col("miss"))).orderBy(F.desc("hit"), "term")
    counts = {row["term"]: (row["hit_forms"], row["miss_forms"]) for row in found.collect()}
    continued: dict[str, tuple[int, int]] = {}
    for term, count in counts.items():
        shorter = term[: min(len(term) - 1, LONGEST)]
        continued[shorter] = max(count, continued.get(shorter, count))
    kept = {
        term for term, (hits, misses) in counts.items()
        if term not in continued or marks(hits - continued[term][0], misses - continued[term][1])
    }
    return [t for t in counts if t in kept and not any(t[:n] in kept for n in range(STEM_LETTERS, len(t)))]


def grade_toxic(examples: DataFrame, markers: list[str] | None = None) -> DataFrame:
    """Severity grades for examples (``words``, ``toxic``) whose labels say only toxic (1) or not (0).

    Grade 0 is not toxic. A toxic text gets grade 2 if a larger share of its words
    are markers than in the median toxic text, else 1. The markers found are kept as ``terms``.
    """
    markers = marker_terms(examples, F.col("toxic") == 1) if markers is None else markers
    held = with_columns_once(examples, {"terms": held_terms(F.col("words"), markers)})
    counted = held.withColumn("markers", share(F.size("terms"), F.size("words"))).checkpoint()
    median = counted.where("toxic = 1").agg(F.median("markers")).first()[0] or 0.0
    return counted.withColumn("grade", F.col("toxic") * (1 + (F.col("markers") > median).cast("int"))).drop("markers")


def fit_severity(examples: DataFrame, vocabulary: list[str] | None = None) -> SeverityModel:
    """Fit the model on examples with an array of ``words`` and an integer ``grade`` from 0.

    The terms of ``vocabulary`` are features, by default the marker terms of texts above grade 0.
    A column ``terms`` saves looking them up again. With fewer than two grades
    among the examples, every text gets the lowest severity, or the highest seen.
    """
    highest, n_grades = examples.agg(F.max("grade"), F.countDistinct("grade")).first()
    if n_grades < 2:
        return SeverityModel({}, [5.0] * highest if highest else [-5.0])
    vocabulary = marker_terms(examples, F.col("grade") > 0) if vocabulary is None else vocabulary
    if not vocabulary:
        return SeverityModel({}, [-5.0] * highest)
    counter = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="counts")
    shares = Interaction(inputCols=["per_word", "counts"], outputCol="shares")  # a number times a vector
    terms = F.col("terms") if "terms" in examples.columns else held_terms(F.col("words"), vocabulary)
    per_word = F.lit(100.0) / F.greatest(F.size("words"), F.lit(1))
    counted = counter.transform(examples.withColumns({"terms": terms, "per_word": per_word}))
    thresholds = shares.transform(counted).select(
        "shares", "grade",
        F.explode(F.sequence(F.lit(0), F.lit(highest - 1))).alias("k"),
    )
    steps = [F.when(F.col("k") >= i, 1.0).otherwise(0.0).alias(f"step{i}") for i in range(1, highest)]
    rows = thresholds.select("shares", *steps, (F.col("grade") > F.col("k")).cast("double").alias("label"))
    names = ["shares", *(f"step{i}" for i in range(1, highest))]
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    fitted = LogisticRegression(**SOLVER).fit(vectors)
    coefficients = fitted.coefficients.toArray()
    cuts = [float(fitted.intercept)]
    for step in coefficients[len(vocabulary) :]:
        cuts.append(cuts[-1] + min(float(step), 0.0))  # a higher grade is never likelier than a lower one
    return SeverityModel({term: float(c) for term, c in zip(vocabulary, coefficients) if c}, cuts)


def labelled_words(
    documents: DataFrame, labels: DataFrame, text: str = "text", id_column: str = "doc_id",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """``words`` and ``toxic`` of at most ``training_rows`` labelled documents; only their ids are sent to the scan."""
    sample = (
        labels.where(F.col("toxic").isin(0, 1)).select(F.col(id_column).alias("_id"), "toxic")
        .orderBy(F.xxhash64("_id"), "_id").limit(training_rows)
    )
    texts = documents.select(F.col(id_column).alias("_id"), F.col(text).alias("text"))
    return texts.join(F.broadcast(sample), "_id").select(marked_words(F.col("text")).alias("words"), "toxic")


def score_severity(documents: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """``documents`` with the expected ``severity``, the likeliest ``grade`` and whether the text is ``toxic``.

    ``grade`` counts the thresholds exceeded with a probability of at least
    one half; ``toxic`` is a grade above 0. Whole texts are read, and the worst
    window of ``WINDOW_WORDS`` words counts if it is worse than the whole. NULL and empty
    texts hold no words and get the severity of a text without evidence. Every
    row stays; columns of these names are replaced.
    """
    scored = with_columns_once(
        documents.drop("severity", "grade", "toxic"), {"_exceeds": model.exceedance(F.col(text))}
    )
    return scored.withColumns(
        {
            "severity": F.aggregate("_exceeds", F.lit(0.0), lambda total, p: total + p),
            "grade": F.size(F.filter("_exceeds", lambda p: p >= 0.5)),
            "toxic": F.col("_exceeds")[0] >= 0.5,
        }
    ).drop("_exceeds")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    documents = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    examples = labelled_words(documents, tables.read(spark, data_dir, "labels")).checkpoint()
    markers = marker_terms(examples, F.col("toxic") == 1)
    model = fit_severity(grade_toxic(examples, markers), markers)
    return score_severity(documents, model).select("doc_id", "severity", "grade", "toxic")
