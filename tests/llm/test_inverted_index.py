"""The positional index against a plain search of all texts (all texts are made up)."""

import random
import re
import tempfile

from pyspark.sql import functions as F

from tripflow.llm.inverted_index import contamination, find_near, item_words, write_index

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(documents, items, window):
    for doc_id, text in documents:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            length = min(window, len(item))
            for start in range(len(item) - length + 1 if item else 0):
                for at in range(len(own) - length + 1):
                    if own[at : at + length] == item[start : start + length]:
                        hit.update(range(at, at + length))
                        found |= {str(item_id)} - {"None"}
        yield doc_id, len(own), len(hit), sorted(found)


def check(spark, documents, items, window):
    docs = spark.createDataFrame(documents, "doc_id bigint, text string").withColumn("row", F.lit("x")).withColumn("item", F.lit(1))
    tests = spark.createDataFrame(items, "item_id bigint, text string").withColumn("words", F.lit("x"))
    got = contamination(docs, tests.drop("words"), window).select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(documents, items, window), key=str)


def test_passages_against_plain_search(spark):
    choose = random.Random(5)
    text = lambda n: " ".join(choose.choices("abcdefgh", k=n))
    documents = [(i, text(choose.randint(0, 80))) for i in range(120)]
    items = [(i, text(choose.randint(0, 12))) for i in range(40)]
    documents += [(500 + i, f"{text(3)}. {items[i][1].upper()}, {text(3)}") for i in range(40)]
    check(spark, documents, items, window=4)


def test_odd_texts(spark):
    item = "One two THREE four five six seven eight nine ten eleven"
    documents = [
        (1, None), (1, ""), (None, " ,. "), (2, item), (2, item), (3, f"...{item.lower()}!"), (4, "É one two"), (5, "é one two"),
        (6, item.replace("three", "tree").replace("THREE", "tree")), (7, f"{item} {item}"), (8, "one " * 30_000 + item),
        (9, "ten eleven"),
    ]
    items = [(1, item), (1, "é one"), (10, item), (2, None), (3, ""), (None, "ten eleven"), (4, "absent word")]
    check(spark, documents, items, window=10)
    check(spark, documents, [], window=10)
    check(spark, [], items, window=10)


def test_words_close_together(spark):
    documents = [(1, "red x x blue x green"), (2, "green red blue"), (3, "red x x x x x x blue green"), (4, "blue")]
    docs = spark.createDataFrame(documents, "doc_id bigint, text string")
    items = item_words(spark.createDataFrame([(1, "blue green red"), (2, "blue")], "item_id int, text string"))
    path = tempfile.mkdtemp(prefix="index-test-")
    write_index(docs.coalesce(1), path)
    got = find_near(spark, path, items, distance=5).join(items, "item").select("item_id", "row").distinct().collect()
    assert sorted(map(tuple, got)) == [(1, 0), (1, 1), (2, 0), (2, 1), (2, 2), (2, 3)]
