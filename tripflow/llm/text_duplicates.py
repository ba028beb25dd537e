"""Near-duplicate texts: Jaccard similarity of word shingles, with Bayesian pruning.

1. Every text gets MinHash values of its five-word shingles. Exact copies are
   counted and set aside.
2. Texts that agree in a whole band of values are candidates. Their values are
   compared a few at a time. Once the observed agreement makes it improbable
   that the pair reaches the threshold, the pair is dropped.
3. The pairs left tie texts into small clusters. Inside a cluster every pair's
   shingle sets are intersected exactly, and these are the links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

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

WORDS = 5
# 25 bands of 5 values: a pair at the threshold of 0.8 misses all bands once in 20,000 times.
BANDS, BAND_VALUES = 25, 5
VALUE_BYTES = 2
# Pairs are dropped once their chance of reaching the threshold is below this.
TOLERANCE = 1e-5
SEED = 42
PART_BYTES = 2_000_000

_PRIME = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles of a batch of texts, each text's number of them, and a hash of its word sequence.

    Words are runs of bytes other than ASCII white space. A text of fewer words
    than a shingle has one shingle of all its words; a text without words has none.
    The hash of a word comes from running sums over all bytes of the batch, so
    there is no loop over texts or words.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    letter = (raw != 32) & ((raw < 9) | (raw > 13))
    cut = np.zeros(len(raw) + 1, bool)
    cut[bounds] = True
    before = np.concatenate([[False], letter[:-1]]) if len(raw) else letter
    start = np.flatnonzero(letter & (~before | cut[:-1]))
    after = np.concatenate([letter[1:], [False]]) if len(raw) else letter
    end = np.flatnonzero(letter & (~after | cut[1:])) + 1

    # A word's bytes times rising powers of a prime, divided by the power at its start.
    power = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(raw), _PRIME)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[:-1])])
    inverse = np.uint64(pow(int(_PRIME), -1, 1 << 64))
    back = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(raw), inverse)]))
    word = _mixed((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))

    first_word = np.searchsorted(start, bounds)
    n_words = np.diff(first_word)
    position = np.arange(1, len(word) + 1) - np.repeat(first_word[:-1], n_words)
    total = np.concatenate([[np.uint64(0)], np.cumsum(_mixed(_mixed(position.astype(np.uint64)) * word))])
    whole = total[first_word[1:]] - total[first_word[:-1]]

    rolled = word.copy()
    for ahead in range(1, min(WORDS, len(word))):
        rolled[:-ahead] = _mixed(rolled[:-ahead]) + word[ahead:]
    n_shingles = np.maximum(n_words - WORDS + 1, np.minimum(n_words, 1))
    place = np.arange(n_shingles.sum()) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles)
    shingles = rolled[np.repeat(first_word[:-1], n_shingles) + place] if len(place) else np.empty(0, np.uint64)
    short = np.flatnonzero((n_words > 0) & (n_words < WORDS))
    shingles[(np.cumsum(n_shingles) - n_shingles)[short]] = whole[short]
    return _mixed(shingles), n_shingles, whole


def _parts(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch of about equal size in bytes."""
    sizes = np.cumsum(np.asarray(pc.binary_length(batch.column(column)).fill_null(0)))
    cuts = np.flatnonzero(np.diff(sizes // PART_BYTES)) + 1
    for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
        if end > start:
            yield batch.slice(start, end - start)


def sign_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """MinHash values (two bytes of each) and the content key of every text with a word."""
    random = np.random.default_rng(SEED)
    factors = random.integers(1 << 62, 1 << 63, BANDS * BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = random.integers(0, 1 << 63, BANDS * BAND_VALUES, dtype=np.uint64)
    for batch in batches:
        for part in _parts(batch, "text"):
            shingles, counts, whole = shingle_hashes(part.column("text"))
            filled = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[filled]
            values = np.empty((len(filled), len(factors)), "<u2")
            for i, (factor, shift) in enumerate(zip(factors, shifts)):
                if len(filled):
                    values[:, i] = np.minimum.reduceat(shingles * factor + shift, starts) >> np.uint64(24) & np.uint64(0xFFFF)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(pa.array(filled)),
                    pa.array(whole[filled].view(np.int64)),
                    pa.array(counts[filled]),
                    pa.array([row.tobytes() for row in values], pa.binary()),
                ],
                names=["id", "content", "n_shingles", "minhash"],
            )


def fewest_matches(threshold: float, tolerance: float = TOLERANCE) -> list[int]:
    """After each band's worth of compared values: the matches below which a pair is dropped.

    With a uniform prior, the similarity after m matches in n values follows a
    beta distribution; its mass above the threshold is summed on a grid.
    """
    grid = np.linspace(0, 1, 20_001)[1:-1]
    least = []
    for n in range(BANDS, BANDS * BAND_VALUES + 1, BANDS):
        matches = np.arange(n + 1)[:, None]
        log = matches * np.log(grid) + (n - matches) * np.log1p(-grid)
        density = np.exp(log - log.max(axis=1, keepdims=True))
        above = density[:, grid >= threshold].sum(axis=1) / density.sum(axis=1)
        least.append(int(np.argmax(above >= tolerance)))
    return least


def prune_candidates(least: list[int]):
    """A task's comparison of MinHash values inside the runs of candidates; gives the ties that survive."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_runs(batches):
            run, side, ids = (table[name].to_numpy() for name in ("run", "side", "id"))
            values = np.frombuffer(b"".join(table["minhash"].to_pylist()), "<u2").reshape(len(ids), -1)
            kept = []
            for left, right in run_pairs(run, side):
                matches = np.zeros(len(left), int)
                for step, fewest in enumerate(least):
                    part = slice(step * BANDS, (step + 1) * BANDS)
                    matches += (values[left, part] == values[right, part]).sum(axis=1)
                    alive = matches >= fewest
                    left, right, matches = left[alive], right[alive], matches[alive]
                kept.append((left, right))
            if kept and sum(len(left) for left, _ in kept):
                left, right = (np.concatenate(p) for p in zip(*kept))
                yield linked_members(ids, np.ones(len(ids), int), left, right)

    return compare


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, by products of slices of their incidence matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, number, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[number] > 1
    owner, number = owner[shared], (np.cumsum(uses > 1) - 1)[number[shared]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        a, b = np.searchsorted(number, [first, first + width])
        incidence = np.zeros((len(sets), width), np.float32)
        incidence[owner[a:b], number[a:b] - first] = 1
        common += incidence @ incidence.T
    return common


def verify_clusters(threshold: float):
    """A task's exact comparison of all texts of a cluster; copies of a text count as its links too."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in complete_runs(batches, least_rows=256):
            run, side, ids = (table[name].to_numpy() for name in ("run", "side", "id"))
            copies = table["copies"].to_numpy()
            sets = []
            for batch in table.select(["text"]).to_batches():
                for part in _parts(batch, "text"):
                    shingles, counts, _ = shingle_hashes(part.column("text"))
                    sets += [np.unique(s) for s in np.split(shingles, np.cumsum(counts)[:-1])]
            sizes = np.array([len(s) for s in sets])
            pairs = []
            bounds = run_bounds(run)
            for start, end in zip(bounds[:-1], bounds[1:]):
                at = start + np.unique(ids[start:end], return_index=True)[1]  # a repeated row is one text
                common = _intersections([sets[i] for i in at])
                union = sizes[at, None] + sizes[None, at] - common
                a, b = np.nonzero(np.triu(common >= threshold * union - 1e-6, 1))
                a, b = at[a], at[b]
                wanted = (side[a] == SAME) | (side[a] != side[b])
                pairs.append((a[wanted], b[wanted]))
            left, right = (np.concatenate(p) for p in zip(*pairs))
            if len(left):
                yield linked_members(ids, copies, left, right)

    return compare


def near_duplicate_texts(
    documents: DataFrame, threshold: float = 0.8, text: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """One row per document: ``id_column``, ``n_links``, ``component_id`` and ``kept``.

    Two documents are linked if the Jaccard similarity of their sets of
    five-word shingles is at least ``threshold``. ``component_id`` is the smallest
    id reachable by links, and ``kept`` marks the document with that id. Words
    are compared exactly as written. Texts without words, NULL included, link with
    nothing. Texts of fewer than five words link only with texts of the same words.

    Exact copies are reduced to one text before any comparison. No pairs are
    written: a cluster of any size leaves one row per text and task.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    signed = texts.where("text is not null").mapInArrow(
        sign_texts, "id bigint, content bigint, n_shingles bigint, minhash binary"
    ).checkpoint()
    content = ["content", "n_shingles"]
    groups = signed.groupBy(*content).agg(F.min("id").alias("first"), F.count("*").alias("copies")).checkpoint()
    firsts = groups.select(F.col("first").alias("id"), "copies")
    distinct = signed.join(firsts, "id").dropDuplicates(["id"]).checkpoint()

    bands = distinct.select(
        "id", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), _band)).alias("band", "bucket")
    ).drop("band")
    candidates = deal_buckets(bands, "bucket").join(distinct.select("id", "minhash"), "id")
    ties = in_runs(candidates).mapInArrow(prune_candidates(fewest_matches(threshold)), LINKS_DDL)
    clusters = connected_components(ties.select("id", "root").distinct())

    dealt = deal_buckets(clusters.join(distinct.select("id", "copies"), "id"), "component")
    compared = in_runs(dealt.join(texts, "id")).mapInArrow(verify_clusters(threshold), LINKS_DDL)

    members = texts.select("id").join(signed.select("id", *content).dropDuplicates(["id"]), "id", "left")
    members = members.join(groups, content, "left").select("id", "first", "copies")
    return classes(members, compared).withColumnRenamed("id", id_column)


def _band(i):
    """Hash of the i-th band's values."""
    width = BAND_VALUES * VALUE_BYTES
    return F.xxhash64(i, F.substring(F.col("minhash"), i * width + 1, F.lit(width)))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all documents: five-word shingles, similarity of 0.8 or more."""
    return near_duplicate_texts(tables.read(spark, data_dir, "documents"))
