"""The conversation trie against a plain build (all turns are made up)."""

import hashlib
import random

from pyspark.sql import functions as F

from tripflow.llm.prefix_trie import prefix_trie

DDL = "conv_id bigint, turn bigint, role string, text string"


def expected(rows, named=()):
    turns = {c: [] for c in named}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns.setdefault(conv_id, []).append(((turn is not None, turn), (role or "", text or "")))
    members = {}
    for conv_id, own in turns.items():
        own = tuple(content for _, content in sorted(own, key=lambda t: (t[0][0], t[0][1] or 0)))
        turns[conv_id] = own
        for depth in range(len(own) + 1):
            members.setdefault(own[:depth], []).append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        children = [other for other in members if len(other) == len(node) + 1 and other[:-1] == node]
        leaves[node] = sum(leaves[c] for c in children) or 1
        saved[node] = sum(saved[c] for c in children) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if turns[c] == node)
        parent = min(members[node[:-1]]) if node else None
        yield (
            min(members[node]), len(node), parent, len(members[node]), len(children), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest(),
        )


def check(spark, rows, named=()):
    turns = spark.createDataFrame(rows, DDL).withColumns({"path": F.lit("x"), "key": F.lit(1)})
    conversations = spark.createDataFrame([(c,) for c in named], "conv_id bigint") if named else None
    got = prefix_trie(turns, conversations).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected(rows, named), key=str)


def test_random_conversations(spark):
    choose = random.Random(3)
    rows = [(c, t, choose.choice("ua"), choose.choice(["", "hm", "héllo"])) for c in range(300) for t in range(choose.randint(0, 6))]
    choose.shuffle(rows)
    check(spark, rows, named=range(-3, 310))


def test_many_equal_conversations_and_odd_turns(spark):
    rows = [(c, t, "user", f"turn {t}") for c in range(3000) for t in range(2)]
    rows += [(5000, None, None, None), (5000, 1, "user", "x" * 100_000), (None, 1, "user", "lost"), (5001, None, "", "")]
    rows += [(5002, 1, "user", "twice"), (5002, 1, "user", "twice")]
    check(spark, rows)
    check(spark, [])
