"""Comparing the members of buckets at scale, and the groups that links form.

Candidate pairs are never written out. Buckets are sorted runs of rows, tasks
compare the rows of a run with NumPy, and what leaves a task is one row per
member: how many links it has and the smallest member it is linked to. Buckets
of any size are cut into blocks, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1_000
LINKS_DDL = "id bigint, links bigint, root bigint"
SAME = -1  # side of rows whose whole run is compared; else only rows of different sides are


def deal_buckets(members: DataFrame, key: str, id_column: str = "id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows of buckets with two or more members, with ``run`` (what one task compares) and ``side``.

    A bucket with more than ``block_rows`` rows is split by a hash of the id. Each
    pair of its blocks forms a run of its own, so every pair of rows still meets
    exactly once, in tasks of bounded size.
    """
    sizes = members.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block_rows).cast("int")
    dealt = (
        members.join(sizes, key)
        .withColumn("_blocks", blocks)
        .withColumn("_own", F.pmod(F.xxhash64(id_column), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    )
    side = F.when(F.col("_own") == F.col("_other"), SAME).otherwise((F.col("_own") > F.col("_other")).cast("int"))
    run = F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return dealt.withColumns({"run": run, "side": side}).drop("_n", "_blocks", "_own", "_other", key)


def in_runs(dealt: DataFrame) -> DataFrame:
    """Bring the rows of each run together, in order."""
    return dealt.repartition("run").sortWithinPartitions("run")


def complete_runs(batches: Iterable[pa.RecordBatch], least_rows: int = 4 * BLOCK_ROWS) -> Iterator[pa.Table]:
    """Tables of whole runs; a run that goes on in the next batch waits for it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) < least_rows:
            continue
        table = pa.Table.from_batches(waiting).combine_chunks()
        run = table["run"].to_numpy()
        end = int(np.searchsorted(run, run[-1]))
        if end:
            yield table.slice(0, end).combine_chunks()
        waiting = table.slice(end).combine_chunks().to_batches()
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def run_bounds(run: np.ndarray) -> np.ndarray:
    """Where each run starts, and the end of the last."""
    return np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1], [True]]))


def run_pairs(run: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of positions to compare, a distance at a time."""
    left, distance = np.arange(len(run)), 1
    while True:
        left = left[left + distance < len(run)]
        left = left[run[left] == run[left + distance]]
        if not len(left):
            return
        right = left + distance
        wanted = (side[left] == SAME) | (side[left] != side[right])
        if wanted.any():
            yield left[wanted], right[wanted]
        distance += 1


def linked_members(ids: np.ndarray, weights: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """One row per linked member: the weight of its partners and the smallest id reachable by these links."""
    members, position = np.unique(np.concatenate([ids[left], ids[right]]), return_inverse=True)
    a, b = position[: len(left)], position[len(left) :]
    links = np.bincount(a, weights[right], len(members)) + np.bincount(b, weights[left], len(members))
    root = np.arange(len(members))
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if np.array_equal(root, before):
            break
    return pa.RecordBatch.from_arrays(
        [pa.array(members), pa.array(links.astype(np.int64)), pa.array(members[root])], names=["id", "links", "root"]
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every id of the edges ``id, root``: the smallest id it can reach.

    Each round links all neighbours of an id to the smallest of them, first the
    larger ones, then the smaller ones, until every component is a star. The
    number of rounds grows with the logarithm of a component's length. Rounds
    end in a checkpoint, so a lost executor never repeats earlier ones, and only
    two sums reach the driver.
    """
    stars = edges.where("id != root").select(
        F.greatest("id", "root").alias("u"), F.least("id", "root").alias("v")
    ).distinct().checkpoint()
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if state == seen:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                stars.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        seen = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = small.unionByName(lowest.withColumnRenamed("m", "v")).distinct().checkpoint()


def classes(members: DataFrame, links: DataFrame) -> DataFrame:
    """Each row's number of links and the smallest id reachable, copies counted.

    ``members`` has ``id``, its group of exact copies' smallest id ``first`` and
    their number ``copies`` (NULL where the row links with nothing); ``links``
    has what :func:`linked_members` gave for those smallest ids.
    """
    links = links.checkpoint()
    degrees = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = degrees.join(connected_components(links.select("id", "root")), "id").withColumnRenamed("id", "first")
    joined = members.join(found, "first", "left")
    component = F.coalesce("component", "first", "id")
    return joined.select(
        "id",
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )
