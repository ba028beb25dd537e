"""Line-first cleaning: drop failing lines, then drop documents that lose too much.

Each line is judged by itself, so a page with a menu and a good article keeps
the article. All rules are column expressions on one row's text: one narrow
stage without Python, whatever the number and length of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables
from tripflow.llm.expressions import SPACE, count_chars, let, share, with_columns_once, words

SYMBOLS = "[#*$%&|<>]"
# Menus, breadcrumbs and link bars: at least three separators in one line, and mostly short labels between them.
# A · between two l is a Catalan letter pair.
SEPARATOR = r"[|»•]|>+|(?<![lL])·|·(?![lL])"
LEAST_SEPARATORS = 3
CHARACTERS_PER_LABEL = 30
# « French », »German« and »Swedish» quotations, whose marks separate nothing.
QUOTATION = r"«[^«»]*»|»[^«»]*«|(?<!\S)»(?=\S)[^«»]*»"
# Phrases of consent banners, footers and calls to action. Prose may mention them, so they must make up
# at least BOILERPLATE_SHARE of a line's characters.
BOILERPLATE = (
    r"(?i)\b(?:accept (?:all )?cookies|we use cookies|privacy policy|terms of (?:use|service)|all rights reserved|"
    r"subscribe (?:now|to our)|sign up (?:now|for)|click here|enable javascript|skip to (?:main )?content)\b"
)
BOILERPLATE_SHARE = 0.2
# A mark of punctuation that a line of prose holds somewhere.
SENTENCE_MARK = r"[.,;:!?…。！？]"
LONG_LINE = 120  # characters; a shorter line may be a heading
# Two or more marks after one word, as in shouting and symbol spam. Prose has at most one such run in
# CHARACTERS_PER_RUN characters.
RUN_OF_MARKS = r"(?:!{2,}|\?{2,}|[#*$%&]{2,})(?=\s|$)"
CHARACTERS_PER_RUN = 30
# So many repeated windows of a text are looked up one by one.
FEW_WINDOWS = 16


def is_navigation(line: Column) -> Column:
    """Whether a line is made up mostly of short labels between separators."""
    separators = F.regexp_count(F.regexp_replace(line, QUOTATION, ""), F.lit(SEPARATOR))
    return line.rlike("[|>»•·]") & let(
        separators, lambda n: (n >= LEAST_SEPARATORS) & (n * CHARACTERS_PER_LABEL > F.char_length(line))
    )


def is_boilerplate(line: Column) -> Column:
    """Whether the phrases of banners and footers make up a large share of a line."""
    rest = F.char_length(F.regexp_replace(line, BOILERPLATE, ""))
    return line.rlike(BOILERPLATE) & (rest <= F.char_length(line) * (1 - BOILERPLATE_SHARE))


def line_fails(line: Column) -> Column:
    """Whether a line is navigation, boilerplate, symbol spam or long and without any punctuation."""
    return (
        is_navigation(line)
        | is_boilerplate(line)
        | (F.regexp_count(line, F.lit(RUN_OF_MARKS)) * CHARACTERS_PER_RUN > F.char_length(line))
        | ((F.char_length(line) >= LONG_LINE) & ~line.rlike(SENTENCE_MARK))
    )


def repeated_words(word_list: Column) -> Column:
    """Words covered by three-word windows that occur twice or more in the text.

    Sorted hashes show which windows repeat. Mostly there are none or few, which
    are then looked up; for many, the windows are sorted with their places, so
    the work never grows with the square of a text's length.
    """

    def covered(starts: Column) -> Column:
        places = F.concat(starts, F.transform(starts, lambda i: i + 1), F.transform(starts, lambda i: i + 2))
        return F.size(F.array_distinct(places))

    def looked_up(hashes: Column, repeated: Column) -> Column:
        found = F.transform(hashes, lambda h, i: F.when(F.array_contains(repeated, h), i))
        return let(F.filter(found, lambda i: i.isNotNull()), covered)

    def sorted_places(hashes: Column) -> Column:
        places = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        found = let(
            places,
            lambda s: F.transform(
                s, lambda x, i: F.when((x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]), x["i"])
            ),
        )
        return let(F.filter(found, lambda i: i.isNotNull()), covered)

    def count(hashes: Column) -> Column:
        repeated = let(
            F.sort_array(hashes), lambda s: F.array_distinct(F.filter(s, lambda h, i: h == F.get(s, i - 1)))
        )
        return let(
            repeated,
            lambda r: F.when(F.size(r) == 0, 0)
            .when(F.size(r) <= FEW_WINDOWS, looked_up(hashes, r))
            .otherwise(sorted_places(hashes)),
        )

    windows = let(
        word_list,
        lambda w: F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)),
        ),
    )
    return let(windows, count)


def clean_lines(
    documents: DataFrame, text: str = "text", min_words: int = 50, max_repeated: float = 0.5, max_lost: float = 0.5
) -> DataFrame:
    """``documents`` with figures of each text, its cleaned text and the verdict ``kept``.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` (see
    :func:`repeated_words`), ``base_failed`` (fewer than ``min_words`` words, or
    more than ``max_repeated`` of them repeated), ``clean_text`` (the lines that
    pass, in order) and ``kept``: not ``base_failed``, and at most ``max_lost``
    of the characters were on removed lines. Input columns of these names are
    replaced.

    A NULL text counts as empty: 0 words, so it is not kept, and its clean text
    is empty. Repeated rows get equal verdicts, and every row stays.
    """
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(body, "\n")
    counted = let(
        words(body),
        lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")),
    )
    duplicates = let(
        F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        lambda ls: F.size(ls) - F.size(F.array_distinct(ls)),
    )
    measured = with_columns_once(
        documents.drop(*base, "base_failed", "clean_text", "kept"),
        {
            "_words": counted,
            "word_chars": F.char_length(F.regexp_replace(body, f"{SPACE}+", "")).cast("bigint"),
            "n_symbols": count_chars(body, SYMBOLS).cast("bigint"),
            "n_dup_lines": duplicates.cast("bigint"),
            "clean_text": F.array_join(F.filter(lines, lambda line: ~line_fails(line)), "\n"),
        },
    )
    n_words, repeated = F.col("_words.n").cast("bigint"), F.col("_words.repeated").cast("bigint")
    judged = measured.withColumns(
        {
            "n_words": n_words,
            "n_repeat_words": repeated,
            "base_failed": (n_words < min_words) | (repeated > n_words * max_repeated),
        }
    ).drop("_words")
    lost = 1 - share(F.char_length("clean_text"), F.char_length(body))
    return judged.withColumn("kept", ~F.col("base_failed") & (lost <= max_lost))


def document_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text figures and the line rules' verdict for every document."""
    documents = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    return clean_lines(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
