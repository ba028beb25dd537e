"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector belongs to all filters whose direction it is
close to. Vectors with a high cosine share filters, others rarely do. The
directions are products of short random codes: the best code combinations of a
vector are found block by block, so each vector is compared with a few hundred
codes although there are hundreds of thousands of filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables
from tripflow.llm.pairs import (
    LINKS_DDL, SAME, classes, complete_runs, connected_components, deal_buckets, in_runs, linked_members,
    run_bounds, run_pairs,
)

BLOCKS = 3
LEAST_CODES = 64  # per block; the filters grow with the third power
VECTORS_PER_FILTER = 20
FILTERS_PER_VECTOR = 24
SEED = 42
SAMPLE, PAIRS = 200, 2_000  # random directions for the filters' threshold, and best combinations of each
MATRIX_RUN = 64  # in longer runs, matrix products find the pairs worth comparing
MARGIN = 1e-9  # more than two ways of summing a cosine can differ


class CapFilters:
    """Random product codes for vectors of ``dimension`` components."""

    def __init__(self, dimension: int, codes: int = LEAST_CODES, per_vector: int = FILTERS_PER_VECTOR, seed: int = SEED):
        random = np.random.default_rng(seed)
        self.width = -(-dimension // BLOCKS)
        padded = self.width * BLOCKS
        self.rotation = np.linalg.qr(random.standard_normal((padded, padded)))[0][:dimension]
        books = random.standard_normal((BLOCKS, codes, self.width))
        self.books = books / np.linalg.norm(books, axis=2, keepdims=True) / np.sqrt(BLOCKS)
        self.least = max(1, per_vector // 2)
        # The threshold that random directions exceed for `per_vector` filters on average. One direction
        # is looked at after the other, and few of its best filters can matter.
        sample = random.standard_normal((SAMPLE, dimension))
        first, second, third = self._scores(sample / np.linalg.norm(sample, axis=1, keepdims=True))
        best = []
        for a, b, c in zip(first, second, third):
            pairs = np.partition(np.add.outer(a, b).ravel(), -PAIRS)[-PAIRS:]
            best.append(np.partition(np.add.outer(pairs, c).ravel(), -PAIRS)[-PAIRS:].copy())
        self.threshold = float(np.sort(np.concatenate(best))[-per_vector * SAMPLE])

    def _scores(self, vectors: np.ndarray) -> np.ndarray:
        """Inner products with every code, by block."""
        turned = (vectors @ self.rotation).reshape(len(vectors), BLOCKS, self.width)
        return np.einsum("nbw,bcw->bnc", turned, self.books)

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All filters that unit vectors exceed: positions of the vectors, and filter numbers.

        A vector that exceeds few, because it lies between the codes, gets a lower
        threshold until it has a fair number.
        """
        scores = self._scores(vectors)
        threshold, open_rows, found = self.threshold, np.arange(len(vectors)), []
        while len(open_rows):
            row, number = self._exceeding(scores[:, open_rows], threshold)
            enough = np.bincount(row, minlength=len(open_rows)) >= self.least
            found.append((open_rows[row[enough[row]]], number[enough[row]]))
            open_rows, threshold = open_rows[~enough], 0.9 * threshold
        rows, numbers = zip(*found)
        return np.concatenate(rows), np.concatenate(numbers)

    def _exceeding(self, scores: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Code combinations above the threshold; pairs that no third code can lift are left out early."""
        first, second, third = scores
        codes = first.shape[1]
        open_after_two = threshold - third.max(axis=1)
        row, i, j = np.nonzero(first[:, :, None] + second[:, None, :] >= open_after_two[:, None, None])
        at, k = np.nonzero((first[row, i] + second[row, j])[:, None] + third[row] >= threshold)
        return row[at], (i[at] * codes + j[at]) * codes + k


def _units(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision; shorter ones end in zeros.

    Scaling by the largest component first keeps extreme vectors finite.
    """
    vectors = [np.asarray(v, float) for v in column.to_pylist()]
    units = np.zeros((len(vectors), max(map(len, vectors))))
    for row, vector in zip(units, vectors):
        row[: len(vector)] = vector / np.abs(vector).max()
    return units / np.linalg.norm(units, axis=1, keepdims=True)


@lru_cache(maxsize=8)
def cap_filters(dimension: int, codes: int, per_vector: int) -> CapFilters:
    """The worker's filters, made once for all its tasks."""
    return CapFilters(dimension, codes, per_vector)


def codes_for(n_vectors: int, per_vector: int = FILTERS_PER_VECTOR) -> int:
    """Codes per block with which a filter holds about ``VECTORS_PER_FILTER`` of so many unrelated vectors, or fewer."""
    return max(LEAST_CODES, round((n_vectors * per_vector / VECTORS_PER_FILTER) ** (1 / BLOCKS)))


def _reaching(units: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs have a cosine of at least ``threshold``, a bounded number of pairs at a time."""
    parts = range(0, len(left), 20_000)
    cosines = [np.einsum("ij,ij->i", units[left[i : i + 20_000]], units[right[i : i + 20_000]]) for i in parts]
    return np.concatenate([*cosines, np.empty(0)]) >= threshold


def _close_pairs(threshold: float):
    """A task's comparison of the runs' vectors by matrix products; copies of a vector count as its links too."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_runs(batches):
            run, side, ids, copies = (table[name].to_numpy() for name in ("run", "side", "id", "copies"))
            units = _units(table["vector"])
            pairs = []
            bounds = run_bounds(run)
            long = np.diff(bounds) > MATRIX_RUN
            for start, end in zip(bounds[:-1][long], bounds[1:][long]):
                a, b = np.nonzero(np.triu(units[start:end] @ units[start:end].T >= threshold - MARGIN, 1))
                a, b = a + start, b + start
                wanted = (side[a] == SAME) | (side[a] != side[b])
                a, b = a[wanted], b[wanted]
                close = _reaching(units, a, b, threshold)
                pairs.append((a[close], b[close]))
            short = np.flatnonzero(~np.repeat(long, np.diff(bounds)))
            for a, b in run_pairs(run[short], side[short]):
                a, b = short[a], short[b]
                close = _reaching(units, a, b, threshold)
                pairs.append((a[close], b[close]))
            left, right = (np.concatenate(p) for p in zip(*pairs)) if pairs else ((), ())
            if len(left):
                yield linked_members(ids, copies, left, right)

    return compare


def link_vectors(vectors: DataFrame, threshold: float, per_vector: int, codes: int) -> DataFrame:
    """Links among distinct vectors ``id, label, vector, copies``: one row per member and task.

    Vectors that share a filter and are close enough tie small groups together.
    Then every pair of a group is compared once, so a pair is counted once however
    many filters it shares, and pairs that share none are found through others.
    """

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, 500 * LEAST_CODES**3 // codes**3)  # vectors decoded at once
        for batch in batches:
            lengths = pc.list_value_length(batch.column("vector")).to_numpy()
            for dimension in np.unique(lengths).tolist():
                rows = batch.filter(pa.array(lengths == dimension))
                for start in range(0, rows.num_rows, step):
                    part = rows.slice(start, step)
                    row, number = cap_filters(dimension, codes, per_vector).decode(_units(part.column("vector")))
                    taken = part.select(["id", "label"]).take(pa.array(row))
                    yield taken.append_column("filter", pa.array(number + dimension * codes**BLOCKS, pa.int64()))

    assigned = vectors.mapInArrow(assign, "id bigint, label string, filter bigint")
    shared = deal_buckets(assigned.select("id", F.xxhash64("label", "filter").alias("bucket")), "bucket")
    payload = vectors.select("id", "vector", "copies")
    compare = _close_pairs(threshold)
    ties = in_runs(shared.join(payload, "id")).mapInArrow(compare, LINKS_DDL)
    groups = connected_components(ties.select("id", "root").distinct())
    return in_runs(deal_buckets(groups, "component").join(payload, "id")).mapInArrow(compare, LINKS_DDL)


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.93, vector: str = "embedding", label: str = "label",
    id_column: str = "vec_id", per_vector: int = FILTERS_PER_VECTOR, codes: int | None = None,
) -> DataFrame:
    """One row per vector: ``id_column``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and their cosine, in double
    precision, is at least ``threshold``. ``component_id`` is the smallest id
    reachable by links, ``kept`` marks the vector with that id. Vectors without a
    label, NULL or zero vectors and those with a NULL or non-finite component
    link with nothing, as do vectors of different lengths.

    Exact copies are counted once, so a vector that fills a third of the table
    costs one comparison. ``per_vector`` sets how many filters a vector joins on
    average: more find more of the pairs near the threshold. ``codes`` per block grow
    with the number of vectors unless given.
    """
    usable = (
        F.col(label).isNotNull()
        & F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))
    )
    rows = embeddings.select(
        F.col(id_column).alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).alias("vector"),
        F.when(usable, F.struct(F.xxhash64(label, vector), F.xxhash64(vector, label, F.lit(1)))).alias("content"),
    )
    groups = (
        rows.where("content is not null").groupBy("content")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies")).checkpoint()
    )
    distinct = (
        rows.join(groups.select(F.col("first").alias("id"), "copies"), "id")
        .select("id", "label", "vector", "copies").dropDuplicates(["id"])
    )
    members = rows.select("id", "content").join(groups, "content", "left").select("id", "first", "copies")
    codes = codes or codes_for(groups.count(), per_vector)
    found = classes(members, link_vectors(distinct, threshold, per_vector, codes))
    return found.withColumnRenamed("id", id_column)


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings of equal label, at a cosine of 0.93."""
    return near_duplicate_vectors(tables.read(spark, data_dir, "embeddings"))
