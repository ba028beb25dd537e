"""Quality, toxicity, URL and mixing operators on hand-worked and held-out rows (all texts are made up)."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm import mixing, quality_classifier, quality_rules, toxicity, url_filter

PROSE = "\n".join(" ".join(f"word{i}x{k}" for k in range(12)) + "." for i in range(5))


def sentence(choose, words):
    return " ".join(choose.choices(words, k=12)).capitalize() + ". "


def labelled(spark, bad, n=400):
    """Documents with prose, every third of them spoilt by ``bad``, and their labels."""
    choose = random.Random(9)
    words = ["river", "boat", "stone", "garden", "winter", "letter", "music", "bread", "window", "paper"]
    texts, labels = [], []
    for i in range(n):
        text = "".join(sentence(choose, words) for _ in range(choose.randint(3, 12)))
        spoilt = i % 3 == 0
        texts.append((i, bad(choose, text) if spoilt else text, 1))
        labels.append((i, int(not spoilt), int(spoilt)))
    documents = spark.createDataFrame(texts, "doc_id bigint, text string, score int")
    return documents, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def test_quality_of_held_out_texts(spark):
    documents, labels = labelled(spark, lambda choose, text: text.replace(" ", "$$ # "))
    ensemble = quality_classifier.fit_quality(documents, labels)
    assert ensemble.weights
    scored = quality_classifier.score_quality(documents, ensemble).join(labels, "doc_id")
    held_out = scored.where(quality_classifier.held_out(F.col("doc_id")))
    right, n = held_out.agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 100 and right >= 0.95 * n


def test_quality_of_odd_texts_and_missing_labels(spark):
    odd = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "x" * 200_000)], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    ensemble = quality_classifier.fit_quality(odd, labels)
    assert [r.score for r in quality_classifier.score_quality(odd, ensemble).collect()] == [0.5] * 4
    assert quality_classifier.score_quality(odd.limit(0), ensemble).count() == 0


def test_tree_paths_become_rules():
    tree = """DecisionTree
  If (feature 0 <= 0.5)
   If (feature 1 <= 2.0)
    Predict: 0.0
   Else (feature 1 > 2.0)
    Predict: 1.0
  Else (feature 0 > 0.5)
   Predict: 1.0
"""
    assert quality_classifier.tree_rules(tree, ["a", "b"]) == {
        (("a", "<=", 0.5),), (("a", ">", 0.5),), (("a", "<=", 0.5), ("b", "<=", 2.0)), (("a", "<=", 0.5), ("b", ">", 2.0)),
    }


def repeated(words):
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_repeated_words_against_all_windows(spark):
    choose = random.Random(1)
    texts = [" ".join(choose.choices("abcdef"[: choose.randint(1, 6)], k=choose.randint(0, 120))) for _ in range(150)]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: (r.n_words, r.n_repeat_words) for r in quality_rules.clean_lines(documents).collect()}
    assert got == {i: (len(t.split()), repeated(t.split())) for i, t in enumerate(texts)}


def test_lines_and_verdicts(spark):
    menu = "Home | News | Sport | Weather | Contact"
    texts = {
        1: None,
        2: "",
        3: PROSE,
        4: f"{menu}\n{PROSE}\nWe use cookies here.",
        5: "\n".join(" | ".join(f"link{i}x{k}" for k in range(9)) for i in range(9)),
        6: "a #*b\n \na #*b\nc",
    }
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, kept string")
    rows = {r.doc_id: r for r in quality_rules.clean_lines(documents).collect()}
    assert {i: r.kept for i, r in rows.items()} == {1: False, 2: False, 3: True, 4: True, 5: False, 6: False}
    assert rows[4].clean_text == texts[3] and not rows[5].base_failed and rows[6].base_failed
    assert (rows[6].n_words, rows[6].word_chars, rows[6].n_symbols, rows[6].n_dup_lines) == (5, 9, 4, 1)
    assert (rows[1].n_words, rows[1].n_repeat_words, rows[1].clean_text) == (0, 0, "")
    assert quality_rules.clean_lines(documents.limit(0)).count() == 0


def failing(spark, lines):
    rows = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    return [r.fails for r in rows.orderBy("i").select(quality_rules.line_fails(F.col("line")).alias("fails")).collect()]


def test_quotations_and_long_lines_are_no_menus(spark):
    prose = [
        "Elle a dit « oui », « non », « peut-être », puis elle est partie sans attendre la réponse.",
        "« Oui », « non », « peut-être ».",
        "»Ja«, »nein«, »vielleicht«, sagte sie.",
        "»Ja», »nej», »kanske», sade hon.",
        "La col·lecció il·lustra la novel·la, i és excel·lent.",
        "The long walk went on. " * 20 + "It led from the mill > the bridge > the church > the inn. " + "They slept well. " * 20,
    ]
    menus = [
        "Home | News | Sport | Weather | Contact", "Accueil » Actualités » Sport » Football", "Home»News»Sport»Football",
        "Home > News > Sport > Football", "Home · News · Sport · Football", "• Apples • Pears • Plums",
    ]
    assert failing(spark, prose) == [False] * len(prose)
    assert failing(spark, menus) == [True] * len(menus)


def test_prose_may_mention_boilerplate(spark):
    article = (
        "The council debated for an hour whether its new privacy policy and the terms of use were clear enough, "
        "and a member said that nobody reads a page that only tells visitors to click here."
    )
    banners = [
        "We use cookies here.", "Copyright 2020 Example Ltd. All rights reserved.",
        "By using this site you agree to our privacy policy and terms of use.",
    ]
    assert failing(spark, [article, *banners]) == [False, True, True, True]
    one_line = spark.createDataFrame([(1, f"{PROSE} {article}".replace("\n", " "))], "doc_id bigint, text string")
    assert quality_rules.clean_lines(one_line).first().kept


def insulted(choose, text):
    words = text.split(" ")
    for _ in range(max(2, len(words) // 30)):
        words.insert(choose.randrange(len(words)), choose.choice(["blockhead", "nitwits", "blockheads", "numbskull"]))
    return " ".join(words)


def test_severity_of_unseen_texts(spark):
    documents, labels = labelled(spark, insulted)
    seen = labels.where("doc_id < 250")
    model = toxicity.fit_severity(toxicity.grade_toxic(toxicity.labelled_words(documents, seen)))
    assert len(model.cuts) == 2 and model.cuts[0] >= model.cuts[1]
    truth = labels.where("doc_id >= 250").withColumnRenamed("toxic", "is_toxic")
    scored = toxicity.score_severity(documents, model).join(truth, "doc_id").collect()
    assert sum(r.toxic == bool(r.is_toxic) for r in scored) >= 0.95 * len(scored)
    assert np.mean([r.severity for r in scored if r.is_toxic]) > 1 > 0.3 > np.mean([r.severity for r in scored if not r.is_toxic])


def test_clean_words_that_begin_like_insults(spark):
    def spoil(choose, text):
        words = text.split(" ")
        for _ in range(max(2, len(words) // 30)):
            words.insert(choose.randrange(len(words)), choose.choice(["worthless", "disgusting", "disgusted"]))
        return " ".join(words)

    model = toxicity.fit_severity(toxicity.grade_toxic(toxicity.labelled_words(*labelled(spark, spoil))))
    texts = ["The river walk is worth it, and worthwhile in winter.", "A boat in disguise.", "You worthless, disgusting boat."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.toxic for r in toxicity.score_severity(rows, model).orderBy("doc_id").collect()] == [False, False, True]


def test_abusive_passage_in_a_long_clean_text(spark):
    model = toxicity.fit_severity(toxicity.grade_toxic(toxicity.labelled_words(*labelled(spark, insulted))))
    clean = "The river and the garden are quiet in winter. " * 300
    texts = [clean * 2, clean + "You blockhead and nitwits. " * 10 + clean, clean + "He said blockhead once. " + clean]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.toxic for r in toxicity.score_severity(rows, model).orderBy("doc_id").collect()] == [False, True, False]


def test_severity_without_examples_or_words(spark):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "?! " * 50_000)], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    model = toxicity.fit_severity(toxicity.grade_toxic(toxicity.labelled_words(odd, none)))
    assert [r.toxic for r in toxicity.score_severity(odd, model).collect()] == [False] * 3
    assert toxicity.score_severity(odd.limit(0), model).count() == 0


URLS = {
    "https://Sub.Example.ORG/en/7?x=/es/": ("sub.example.org", "/en/7", "org/", "allow"),
    "http://example.org/es/1": ("example.org", "/es/1", "example.org/es/", "block"),
    "http://a.example.org/en/12#top": ("a.example.org", "/en/12", "example.org/en/1", "block"),
    "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
    "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
    "http://x.com/fr/a?b": ("x.com", "/fr/a", "com/fr/", "allow"),
    "ftp://y.org": ("y.org", "", None, None),
    "http://y.org?a://b/c": ("y.org", "", None, None),
    "no-scheme.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
    "http://z.net/en/3": ("z.net", "/en/3", None, None),
}


def test_urls_and_their_rules(spark):
    rows = [(u, "x", 1) for u in URLS] * 3
    pages = spark.createDataFrame(rows, "url string, host string, label int")
    judged = url_filter.filter_urls(pages).collect()
    assert len(judged) == len(rows)
    for row in judged:
        host, path, rule, verdict = URLS[row.url]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")
    assert url_filter.filter_urls(pages.limit(0)).count() == 0


def test_urls_like_blocked_ones_are_blocked(spark):
    choose = random.Random(6)
    name = lambda n: "".join(choose.choices("abcdefghij", k=n))
    rows = []
    for i in range(600):
        spam = i % 2 == 0
        suffix = ("bad" if spam else "good") if i < 400 else "new"
        tail = f"{name(8)}-{name(9)}/{choose.randrange(10**9)}?a={i}&b={i}&c=1" if spam else f"{name(5)}/about"
        rows.append((f"https://{name(6)}.{suffix}/{tail}", spam))
    rules = (url_filter.UrlRule("block", "bad/"), url_filter.UrlRule("allow", "good/"))
    judged = url_filter.filter_urls(spark.createDataFrame(rows, "url string, spam boolean"), rules)
    unseen = judged.where("rule is null").collect()
    assert len(unseen) == 200 and sum((r.verdict == "block") == r.spam for r in unseen) >= 190


def made_up_addresses(suffix: str, spam: bool, n: int, path: str = "") -> list[tuple[str, bool]]:
    """Addresses made up for the tests; only those of spam have hyphens, long numbers and parameters."""
    choose = random.Random(f"{suffix}{path}")
    name = lambda k: "".join(choose.choices("abcdefghij", k=k))
    tail = lambda i: f"{name(8)}-{name(9)}/{choose.randrange(10**9)}?a={i}&b={i}&c=1" if spam else f"{name(5)}/about"
    return [(f"https://{name(6)}.{suffix}/{path}{tail(i)}", spam) for i in range(n)]


def unlisted_blocked(spark, rows, rules, **options):
    judged = url_filter.filter_urls(spark.createDataFrame(rows, "url string, spam boolean"), rules, **options)
    counts = {True: [0, 0], False: [0, 0]}
    for row in judged.where("rule is null").collect():
        counts[row.spam][0] += row.verdict == "block"
        counts[row.spam][1] += 1
    return counts


def test_trees_block_what_left_out_rules_confirm(spark):
    rules = tuple(url_filter.UrlRule(v, s + "/") for v, s in (("block", "aa"), ("block", "bb"), ("allow", "cc"), ("allow", "dd")))
    rows = [row for r in rules for row in made_up_addresses(r.pattern[:-1], r.verdict == "block", 100)]
    rows += made_up_addresses("new", True, 100) + made_up_addresses("new", False, 100, "x/")
    blocked = unlisted_blocked(spark, rows, rules)
    assert blocked[True][0] >= 95 and blocked[False][0] <= 5 and blocked[True][1] == blocked[False][1] == 100


def test_trees_allow_where_rules_say_nothing_about_form(spark):
    # Addresses under all suffixes look alike, so no verdict carries over to a suffix without a rule.
    rules = tuple(url_filter.UrlRule(v, s + "/") for v, s in (("block", "aa"), ("block", "bb"), ("allow", "cc"), ("allow", "dd")))
    rows = [row for s in ("aa", "bb", "cc", "dd", "new") for row in made_up_addresses(s, False, 200)]
    assert unlisted_blocked(spark, rows, rules)[False] == [0, 200]


def test_trees_learn_from_labelled_addresses(spark):
    known = made_up_addresses("aa", True, 200) + made_up_addresses("aa", False, 200, "x/") + [(None, None), ("", None)]
    labelled = spark.createDataFrame(known, "url string, blocked boolean")
    rows = made_up_addresses("new", True, 100) + made_up_addresses("new", False, 100, "x/")
    blocked = unlisted_blocked(spark, rows, (), labelled=labelled)
    assert blocked[True][0] >= 95 and blocked[False][0] <= 5


@pytest.mark.parametrize("budget", range(0, 41, 4))
def test_counts_fit_the_budget_as_well_as_any_choice(budget):
    lengths, counts = np.array([3, 5, 7]), np.array([3, 2, 3])
    taken = mixing.fit_counts(lengths, counts, budget)
    assert (taken >= 0).all() and (taken <= counts).all()
    sums = {int(lengths @ np.array(c)) for c in itertools.product(range(4), range(3), range(4))}
    assert budget - int(lengths @ taken) <= 7 and int(lengths @ taken) <= max(s for s in sums if s <= budget)


def targets(sizes):
    """Shares of all words by weights 1, 2, 3, ..., none above three times its source."""
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: i % 3 + 1 for i, n in enumerate(names)}
    fixed, rest = {}, float(sum(sizes.values()))
    while True:
        free = [n for n in names if n not in fixed]
        level = rest / sum(weight[n] for n in free) if free else 0
        over = [n for n in free if weight[n] * level > 3 * sizes[n]]
        if not over:
            return fixed | {n: weight[n] * level for n in free}
        for n in over:
            fixed[n] = 3.0 * sizes[n]
            rest -= fixed[n]


def test_mix_meets_its_targets(spark):
    choose = random.Random(8)
    rows = []
    for source, n in (("b", 400), ("a", 30), ("é", 12), (None, 25), ("c", 3), ("empty", 1)):
        for _ in range(n):
            length = 0 if source == "empty" else choose.choice([0, 5, 5, 17, 40, 90])
            rows.append((len(rows), source, " \n".join(["w"] * length) if length else None, "x"))
    documents = spark.createDataFrame(rows, "doc_id bigint, source string, text string, size string")
    mixed = mixing.mix_sources(documents).collect()
    assert len(mixed) == len(rows)
    sizes = {}
    for r in mixed:
        assert r.size == len((r.text or "").split()) and 0 <= r.copies <= 3
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    expected = targets(sizes)
    for source, size in sizes.items():
        own = [r for r in mixed if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(expected[source])
        assert sum(r.copies * r.size for r in own) == pytest.approx(expected[source], abs=90)
    again = mixing.mix_sources(documents.repartition(7)).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in mixed}
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_pipeline_keeps_good_texts(spark, sf0001):
    import corpus_pipeline

    documents = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, sf0001)
        assert result.columns == documents.columns
        docs = result.checkpoint()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.where("start = 0").count() == docs.count() > 50


def test_marker_terms_against_a_plain_count(spark):
    """Made-up words; long ones with equal beginnings stay apart."""
    long = "x" * 30
    toxic = [["worthless", "text", long + "a"], ["worthless", "fooling"], ["worthless", "fooled", long + "a"], ["fools", "text", long + "a"]]
    clean = [["worth", "text"], ["worthwhile", "text", long + "b"], ["text", long + "b"], ["food", "worth"]] * 10
    rows = [([w + "." for w in words], 1) for words in toxic] + [([w + "." for w in words], 0) for words in clean]
    examples = spark.createDataFrame(rows, "words array<string>, toxic int")

    def holding(texts, term):
        return sum(any((w + ".").startswith(term) for w in words) for words in texts)

    found = toxicity.marker_terms(examples, F.col("toxic") == 1)
    assert set(found) >= {"worthless.", long + "a."} and "worth" not in found and "worth." not in found
    assert all(holding(toxic, t) >= 3 and holding(toxic, t) / 4 >= 5 * (holding(clean, t) + 1) / 40 for t in found)
    assert not any(t != other and other.startswith(t) for t in found for other in found)


def test_trees_learn_from_every_known_address(spark, monkeypatch):
    """Made-up addresses; how many of them reach the fits."""
    seen = []
    monkeypatch.setattr(url_filter, "precise_percent", lambda examples, *_: seen.append(examples.count()))
    labelled = spark.range(60_000).selectExpr("concat('http://h', id, '.test/') AS url", "id % 2 = 0 AS blocked")
    url_filter.filter_urls(labelled.select("url"), labelled=labelled)
    assert seen == [60_000]
