"""Near-duplicate texts and vectors against comparisons of all pairs (made-up rows)."""

import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tripflow.llm import pairs
from tripflow.llm.text_duplicates import fewest_matches, near_duplicate_texts
from tripflow.llm.vector_duplicates import CapFilters, near_duplicate_vectors


def brute_force(ids, linked):
    """``id: (links, smallest reachable id, kept)`` by comparing all pairs."""
    neighbours = {i: [j for j in range(len(ids)) if j != i and linked(i, j)] for i in range(len(ids))}
    result = {}
    for i in range(len(ids)):
        seen, todo = {i}, [i]
        while todo:
            for j in neighbours[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        low = min(ids[j] for j in seen)
        result[ids[i]] = (len(neighbours[i]), low, low == ids[i])
    return result


def found(df, key):
    return {r[key]: (r.n_links, r.component_id, r.kept) for r in df.collect()}


def made_up_texts():
    choose = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \n", "one", "one", "two", "one two three", "one  two\nthree", "one two", "a b c d e", "a b c d e"]
    for _ in range(12):
        base = choose.choices(words, k=choose.randint(30, 300))
        texts.append(" ".join(base))
        for edits in (0, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(edits):
                copy[choose.randrange(len(copy))] = "changed"
            texts.append("\n".join(copy) if edits == 1 else " ".join(copy))
    return texts


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_texts_equal_brute_force(spark):
    texts = made_up_texts()
    ids = [(i * 7919) % 1009 for i in range(len(texts))]
    rows = [(i, t, "x", 1, 2) for i, t in zip(ids, texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, content string, copies int, id int")
    sets = [shingles(t) for t in texts]
    similar = lambda a, b: bool(sets[a]) and bool(sets[b]) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    assert found(near_duplicate_texts(documents.repartition(5)), "doc_id") == brute_force(ids, similar)
    assert near_duplicate_texts(documents.limit(0)).count() == 0


def test_pruning_keeps_pairs_that_may_reach_the_threshold():
    least = fewest_matches(0.8)
    assert len(least) == 5 and least == sorted(least)
    assert least[-1] < 0.8 * 125 - 3 * math.sqrt(125 * 0.16)


def test_vectors_equal_brute_force(spark):
    random_ = np.random.default_rng(2)
    vectors, labels = [], []
    for label in (1, 2, None):
        for _ in range(25):
            base = random_.standard_normal(16)
            for noise in (0, 0, 0.1, 0.2, 0.3):
                vectors.append((base * random_.uniform(0.5, 2) + noise * random_.standard_normal(16)).tolist())
                labels.append(label)
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    vectors, labels = vectors + odd, labels + [1] * len(odd)
    ids = list(range(500, 500 + len(vectors)))
    rows = [(i, v, label, "x", 1) for i, v, label in zip(ids, vectors, labels)]
    embeddings = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, id string, copies int")

    def linked(a, b):
        x, y = vectors[a], vectors[b]
        if labels[a] is None or labels[a] != labels[b] or not x or not y or len(x) != len(y) or None in x or None in y:
            return False
        norm = math.sqrt(sum(v * v for v in x)) * math.sqrt(sum(v * v for v in y))
        return math.isfinite(norm) and norm > 0 and float(np.dot(x, y)) / norm >= 0.93

    assert found(near_duplicate_vectors(embeddings), "vec_id") == brute_force(ids, linked)
    assert near_duplicate_vectors(embeddings.limit(0)).count() == 0


def test_close_vectors_share_filters():
    random_ = np.random.default_rng(4)
    a = random_.standard_normal((400, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = random_.standard_normal((400, 64))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.93 * a + math.sqrt(1 - 0.93**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    caps = CapFilters(64)
    owned = [{}, {}]
    for side, vectors in enumerate((a, b)):
        for row, number in zip(*caps.decode(vectors)):
            owned[side].setdefault(row, set()).add(number)
    shared = sum(bool(owned[0].get(i, set()) & owned[1].get(i, set())) for i in range(400))
    assert shared >= 0.95 * 400


def test_each_pair_of_a_split_bucket_meets_once(spark):
    members = spark.range(23).withColumn("key", F.when(F.col("id") < 20, 1).otherwise(F.col("id")))
    rows = pairs.deal_buckets(members, "key", block_rows=4).collect()
    runs = {}
    for row in rows:
        runs.setdefault(row.run, []).append(row)
    met = []
    for run in runs.values():
        side = np.array([r.side for r in run])
        for left, right in pairs.run_pairs(np.zeros(len(run)), side):
            met += [tuple(sorted((run[a].id, run[b].id))) for a, b in zip(left, right)]
    assert sorted(met) == [(a, b) for a in range(20) for b in range(a + 1, 20)]


def test_components_of_chains_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    got = {r.id: r.component for r in pairs.connected_components(spark.createDataFrame(edges, "id bigint, root bigint")).collect()}
    expected = {i: 0 for i in range(61)} | {i: 100 for i in range(100, 130)} | {i: 200 for i in (200, 201, 202)}
    assert got == expected
