"""Prefix trie of conversations, built from the leaves up.

Conversations that begin with the same turns share the nodes of these turns.
The trie is peeled by depth: at the greatest depth stand the longest
conversations. Each round strips the last turn of all nodes, which makes them
children of their new, shorter selves, lets conversations of that length join
them and groups equal beginnings. So every node is found and summed up in the
same pass, and no turn's text is compared or moved after it has been hashed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.sources.storage import workspace

ENDS_DDL = "key binary, path array<binary>, lengths array<int>, conv_id bigint, n_convs bigint, ends_sha256 string"
TRIE_DDL = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string"
)
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_paths(turns: DataFrame) -> DataFrame:
    """Per conversation, ``path`` and ``lengths``: a hash of each of its beginnings, and each turn's code points.

    ``turns`` has ``conv_id, turn, role, text``. Only hashes and lengths of turns
    are brought together, 20 bytes a turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    short = turns.select(
        "conv_id", "turn", F.substring(F.unhex(content), 1, 16).alias("content"), F.char_length(text).alias("length")
    )
    ordered = F.sort_array(F.collect_list(F.struct("turn", "content", "length")))
    whole = short.groupBy("conv_id").agg(ordered.alias("turns"))
    chained = F.aggregate(
        "turns.content", F.array().cast("array<binary>"),
        lambda path, turn: F.concat(path, F.array(F.substring(F.unhex(F.sha2(
            F.concat(F.when(F.size(path) > 0, F.element_at(path, -1)).otherwise(F.lit(b"")), turn), 256
        )), 1, 16))),
    )
    return whole.select("conv_id", chained.alias("path"), F.col("turns.length").alias("lengths"))


def _ended(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal conversations as one row with their number and a hash of their ids; rows come sorted by key and id.

    Ids go into the hash as they pass, so a conversation held a billion times needs no memory.
    """
    first, count, digest = None, 0, None  # the open group: its first row, size and hash so far
    rows: list[pa.RecordBatch] = []
    sizes: list[int] = []
    hashes: list[str] = []

    def close() -> None:
        rows.append(first)
        sizes.append(count)
        hashes.append(digest.hexdigest())

    def closed() -> Iterator[pa.RecordBatch]:
        if rows:
            table = pa.Table.from_batches(rows).append_column("n_convs", pa.array(sizes, pa.int64()))
            yield from table.append_column("ends_sha256", pa.array(hashes)).combine_chunks().to_batches()
            rows.clear(), sizes.clear(), hashes.clear()

    for batch in batches:
        if not batch.num_rows:
            continue
        key, ids = batch.column("key"), batch.column("conv_id").to_numpy()
        changes = np.flatnonzero(pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)) + 1
        bounds = [0, *changes.tolist(), batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            if first is None or start or first.column("key")[0] != key[0]:
                if first is not None:
                    close()
                first, count, digest = batch.slice(start, 1), 0, hashlib.sha256()
            digest.update((b"," if count else b"") + b",".join(b"%d" % i for i in ids[start:end].tolist()))
            count += end - start
        yield from closed()
    if first is not None:
        close()
        yield from closed()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of all conversations in ``turns`` (``conv_id, turn, role, text``).

    A node stands for a beginning that conversations share, the root for the empty
    one. Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (NULL
    for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes from here
    on), ``saved_tokens`` (code points that need not be processed again if each node's
    last turn is processed once, summed from here on) and ``ends_sha256``, a hash of
    the ids of conversations that end here.

    Turns are taken in the order of ``turn``, NULL first, equal ones in the order of
    their content; NULL roles and texts are empty. Turns without a ``conv_id`` belong
    to no conversation. ``conversations`` (``conv_id``) may name further ones, which
    have no turns and end at the root. Without any conversation there are no nodes.
    Each round of depth ends in a checkpoint.
    """
    spark = turns.sparkSession
    paths = turn_paths(turns.where("conv_id is not null"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select("conv_id").distinct()
        none = {"path": F.array().cast("array<binary>"), "lengths": F.array().cast("array<int>")}
        paths = named.join(paths, "conv_id", "full").withColumns({c: F.coalesce(c, empty) for c, empty in none.items()})
    keyed = paths.select(_last("path").alias("key"), "path", "lengths", "conv_id")
    ended = keyed.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_ended, ENDS_DDL)
    folder = workspace(spark, "conversation-ends")
    ended.withColumn("depth", F.size("path")).write.partitionBy("depth").parquet(folder)
    ended = spark.read.schema(f"{ENDS_DDL}, depth int").parquet(folder)
    deepest = ended.agg(F.max("depth")).first()[0]

    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    levels, stripped = [], None
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        joining = ended.where(F.col("depth") == depth).select(
            "path", "lengths", "conv_id", "n_convs", *[F.lit(0).cast("bigint").alias(c) for c in sums[1:]]
        )
        found = joining if stripped is None else stripped.unionByName(joining)
        nodes = found.groupBy("path", "lengths").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums])
        last_length = F.element_at("lengths", -1) if depth else F.lit(0)
        nodes = nodes.withColumns({
            "n_leaves": F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves")).cast("bigint"),
            "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * last_length,
        }).checkpoint()
        shorter = {c: F.slice(c, 1, max(depth - 1, 0)) for c in ("path", "lengths")}
        stripped = nodes.withColumns({**shorter, "n_children": F.lit(1).cast("bigint")})
        parent = _last(F.slice("path", 1, depth - 1)) if depth else F.lit(None).cast("binary")
        levels.append(nodes.select(
            F.lit(depth).cast("bigint").alias("depth"), _last("path").alias("key"), parent.alias("parent"), "conv_id", *sums
        ))
    if not levels:
        return spark.createDataFrame([], TRIE_DDL)
    trie = reduce(DataFrame.unionByName, levels)
    parents = trie.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return trie.join(parents, "parent", "left").join(ended.select("key", "ends_sha256"), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", *sums, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")
    )


def _last(path: str | Column) -> Column:
    """The hash of the longest of some beginnings; empty for the root."""
    return F.coalesce(F.try_element_at(path, F.lit(-1)), F.lit(b""))
