"""Merkle manifest of a dataset, and proofs of single rows against its root.

Every row is a leaf, and runs of consecutive nodes are hashed into the next
level until one root is left. Rows form one tree per group, and the groups'
roots form a tree of their own. The levels are stored as node rows with a link
to their parent. To check rows later, a recursive query climbs from each leaf to
the root, appends the siblings on its way and folds the row's present hash with
them. A row that was altered after the manifest was written gives another root.

A stored row's parent lies ``STRIDE`` levels higher, and the row holds the
siblings of all levels between. So the query takes a few steps whatever the
number of rows, and joins the leaves with a small part of the nodes only.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.sources.storage import workspace

RUN = 2  # consecutive nodes hashed together
STRIDE = 9  # levels between a stored row and its parent
SPAN = RUN**STRIDE

# Folds a hash with its siblings level by level. Hashes move as bytes and are hashed as hexadecimal
# texts; LIMIT ALL lifts the limit on the rows of a recursion.
CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT id, unhex(digest) AS leaf, parent AS node, CAST(NULL AS BINARY) AS subroot,
         aggregate(siblings, X'', (proof, s) -> concat(proof, s.before, s.after)) AS proof,
         unhex(aggregate(siblings, found,
           (hash, s) -> sha2(concat(lower(hex(s.before)), hash, lower(hex(s.after))), 256))) AS folded
  FROM {leaves}
  UNION ALL
  SELECT c.id, c.leaf, n.parent, coalesce(c.subroot, n.subroot),
         aggregate(n.siblings, c.proof, (proof, s) -> concat(proof, s.before, s.after)),
         unhex(aggregate(n.siblings, lower(hex(c.folded)),
           (hash, s) -> sha2(concat(lower(hex(s.before)), hash, lower(hex(s.after))), 256)))
  FROM climb c JOIN {nodes} n ON c.node = n.node WHERE n.parent IS NOT NULL
)
SELECT id, lower(hex(leaf)) AS leaf, lower(hex(coalesce(c.subroot, r.subroot))) AS subroot, r.digest AS root,
       sha2(lower(hex(proof)), 256) AS proof_sha256, lower(hex(folded)) AS folded_root,
       coalesce(lower(hex(folded)) = r.digest, false) AS verified
FROM (SELECT * FROM climb LIMIT ALL) c JOIN {nodes} r ON c.node = r.node AND r.parent IS NULL
"""


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 in hexadecimal of a row's values, each as its UTF-8 length, ``:`` and its text; NULL is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``position`` in their ``tree`` and the tree's ``size``.

    Rows are dealt by ranges of tree and first key, so a tree with most of the
    rows spreads over all tasks; only counts per range and tree are summed up.
    """
    place = F.shiftright("_row", 33).alias("_part")
    sorted_rows = rows.repartitionByRange("tree", order[0]).sortWithinPartitions("tree", *order)
    dealt = sorted_rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint().select("*", place)
    whole = Window.partitionBy("tree")
    counts = dealt.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).select(
        "tree", "_part", F.sum("_n").over(whole).alias("size"),
        (F.sum("_n").over(whole.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"),
    )
    ranked = dealt.join(counts, ["tree", "_part"]).withColumn("position", F.col("_row") + F.col("_shift"))
    return ranked.drop("_row", "_part", "_shift")


def _hashed(digests: Column) -> Column:
    """The next level: each run of digests, the last one maybe shorter, hashed together."""
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / RUN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(digests, i * RUN + 1, F.lit(RUN)), ""), 256))


def _siblings(levels: Column, at: Column) -> Column:
    """What is hashed before and after a node at each level up to its parent."""

    def beside(level: int) -> Column:
        digests, own = levels[level], F.floor(at / RUN**level).cast("int")
        place = own % RUN
        return F.struct(
            F.unhex(F.array_join(F.slice(digests, own - place + 1, place), "")).alias("before"),
            F.unhex(F.array_join(F.slice(digests, own + 2, RUN - 1 - place), "")).alias("after"),
        )

    return F.array(*[beside(level) for level in range(STRIDE)])


def _linked(rows: DataFrame, height: int, *kept: str) -> DataFrame:
    """Node rows with ``parent`` and ``siblings``, from ``node, tree, position, size, digest`` and the ``kept`` columns.

    ``SPAN`` neighbours meet in one group, whose levels are hashed in one go.
    """
    block = F.floor(F.col("position") / SPAN).alias("_block")
    members = F.sort_array(F.collect_list(F.struct("position", "node", "digest", *kept)))
    blocks = rows.groupBy("tree", "size", block).agg(members.alias("_members"))
    levels = F.aggregate(
        F.sequence(F.lit(2), F.lit(STRIDE)), F.array(F.col("_members.digest")),
        lambda done, _: F.concat(done, F.array(_hashed(F.element_at(done, -1)))),
    )
    parent = F.concat(F.lit(f"{height + 1}/"), F.col("_block").cast("string"), F.lit("/"), F.col("tree"))
    steps = sum(((F.col("size") > RUN**level).cast("int") for level in range(STRIDE)), F.lit(0))
    linked = F.transform("_members", lambda member, at: F.struct(
        member["node"].alias("node"), member["position"].alias("position"), member["digest"].alias("digest"),
        *[member[name].alias(name) for name in kept],
        F.slice(_siblings(F.col("_levels"), at), F.lit(1), F.col("_steps")).alias("siblings"),
    ))
    hashed = blocks.select("*", F.inline(F.array(F.struct(levels.alias("_levels"), steps.alias("_steps")))))
    return hashed.select("tree", "size", parent.alias("parent"), F.inline(linked))


def _parents(rows: DataFrame) -> DataFrame:
    """The nodes to which linked rows point; the first row of each span gives the digest."""
    text = lambda digest: F.lower(F.hex(digest))
    folded = F.aggregate(
        "siblings", F.col("digest"), lambda digest, s: F.sha2(F.concat(text(s["before"]), digest, text(s["after"])), 256)
    )
    return rows.where(F.col("position") % SPAN == 0).select(
        F.col("parent").alias("node"), "tree", F.floor(F.col("position") / SPAN).alias("position"),
        F.ceil(F.col("size") / SPAN).alias("size"), folded.alias("digest"),
    )


def write_manifest(rows: DataFrame, path: str) -> None:
    """Build the trees of ``rows`` (``id``, ``tree``, ``digest``) and store their nodes under the new folder ``path``.

    ``digest`` is a row's hash (see :func:`row_digest`), ``tree`` the text of its
    group, NULL allowed. Leaves stand in the order of their ids, NULL first; rows
    with equal ids stand in the order of their digests. Every row is a leaf,
    repeated ones too. A group of one row has its leaf as root. An empty table has no nodes.
    """
    spark = rows.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), "tree"), F.lit(""))  # sorts like the group, NULL first
    leaves = _ranked(rows.select("id", tree.alias("tree"), "digest").checkpoint(), "id", "digest")

    def store(linked: DataFrame, name: str) -> DataFrame:
        linked.write.parquet(os.path.join(path, name))
        return spark.read.parquet(os.path.join(path, name))

    none = F.lit(None).cast("string")
    unknown = F.lit(None).cast("binary")
    level, height = store(_linked(leaves.withColumn("node", none), 0, "id"), "leaves"), 1
    nodes = _parents(level)
    while (nodes.agg(F.max("size")).first()[0] or 1) > 1:
        level = store(_linked(nodes.withColumn("subroot", unknown), height, "subroot"), f"nodes/height={height}")
        nodes, height = _parents(level), height + 1

    tops = _ranked(nodes.select("node", "tree", "digest", F.unhex("digest").alias("subroot")).withColumns(
        {"group": F.col("tree"), "tree": F.lit("")}
    ), "group").drop("group")
    while (tops.agg(F.max("size")).first()[0] or 1) > 1:
        level = store(_linked(tops, height, "subroot"), f"nodes/height={height}")
        tops, height = _parents(level).withColumn("subroot", unknown), height + 1
    root = tops.select(
        "tree", "size", none.alias("parent"), "node", "position", "digest", "subroot",
        F.array().cast("array<struct<before:binary,after:binary>>").alias("siblings"),
    )
    store(root, f"nodes/height={height}")


def verify_rows(rows: DataFrame, path: str) -> DataFrame:
    """Prove every leaf of the manifest at ``path`` against the present ``rows`` (``id``, ``digest``).

    Returns ``id, leaf, subroot, root, proof_sha256, folded_root, verified``, one
    row per leaf. A leaf passes if a present row with its id still has its
    digest. If not, the largest digest under that id is folded, so the root
    differs; for a row that is gone ``folded_root`` is NULL. Present rows with new
    ids have no leaf and are left out.
    """
    spark = rows.sparkSession
    leaves = spark.read.parquet(os.path.join(path, "leaves")).select("id", "digest", "parent", "siblings")
    present = rows.select(F.col("id").alias("_id"), F.col("digest").alias("_digest"))
    same_id = F.col("id").eqNullSafe(F.col("_id"))
    # Only ids and hashes are compared; the leaves themselves meet nothing but the rows that changed.
    changed = leaves.select("id", "digest").distinct().join(present, same_id & (F.col("digest") == F.col("_digest")), "left_anti")
    latest = present.groupBy("_id").agg(F.max("_digest").alias("_latest"))
    folder = workspace(spark, "changed-rows")
    changed.join(latest, same_id, "left").select(
        F.col("id").alias("_id"), F.col("digest").alias("_digest"), "_latest", F.lit(True).alias("_changed")
    ).write.parquet(folder)
    found = leaves.join(spark.read.parquet(folder), same_id & (F.col("digest") == F.col("_digest")), "left")
    claimed = found.withColumn("found", F.when(F.col("_changed"), F.col("_latest")).otherwise(F.col("digest")))
    return spark.sql(
        CLIMB_SQL, leaves=claimed.select("id", "digest", "parent", "siblings", "found"),
        nodes=spark.read.parquet(os.path.join(path, "nodes")),
    )
