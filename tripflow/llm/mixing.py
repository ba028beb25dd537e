"""Mixing sources to target weights by fitting exact word budgets.

Every source gets a budget of words. As many whole passes over the source as
fit are taken first. The rest of the budget is a subset-sum problem over the
documents' lengths: only the number of documents of each length matters, so it
is solved on that small table, and documents of each length are then chosen by
a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm import tables
from tripflow.llm.expressions import NOT_SPACE, with_columns_once

MAX_COPIES = 3
# The last words of a budget are fitted exactly, by dynamic programming over at most so many words.
EXACT_WORDS = 1 << 16
# Documents of one source and length are counted in so many buckets of their hash and ranked in one of them only.
HASH_BUCKETS = 4096
NO_SOURCE = "~"  # sorts after every named source, which starts with "="


def cycled_weight(rank: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... for the first, second, third ... source."""
    return ((rank - 1) % 3 + 1).cast("double")


def source_targets(sizes: DataFrame, weight=cycled_weight, max_copies: int = MAX_COPIES) -> DataFrame:
    """Each source's share of all words: ``source, source_size, target``.

    Sources are weighed in the order of ``source``. A target stops at
    ``max_copies`` times its source, and the excess is shared by weight among
    the others. With limits reached in ascending order of limit per weight, the
    common level of the rest follows from running sums over the source table,
    which has one row per source.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("weight", weight(F.row_number().over(Window.orderBy("source")))).withColumns(
        {
            "total": F.sum("source_size").over(everything).cast("double"),
            "limit": F.col("source_size").cast("double") * max_copies,
        }
    )
    order = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levelled = ranked.withColumn("level", level)
    reached = F.col("limit") <= F.col("level") * F.col("weight")
    common = F.max(F.when(~reached, F.col("level"))).over(everything)
    return levelled.withColumn(
        "target", F.when(reached, F.col("limit")).otherwise(common * F.col("weight"))
    ).select("source", "source_size", "target")


def fit_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to the budget, or nearly.

    The same share of every length is taken first, then whole documents from the
    longest to the shortest while more than ``EXACT_WORDS`` are open, and the
    rest is a bounded knapsack: the sums that can be reached are the set bits of
    one large integer, doubled per length by powers of two.
    """
    total = int(lengths @ counts)
    if budget <= 0 or not total:
        return np.zeros_like(counts)
    if budget >= total:
        return counts.copy()
    taken = np.array([int(c) * budget // total for c in counts.tolist()], dtype=np.int64)
    rest = budget - int(lengths @ taken)
    for i in np.argsort(-lengths, kind="stable").tolist():
        if rest <= EXACT_WORDS:
            break
        more = min(int(counts[i] - taken[i]), -(-(rest - EXACT_WORDS) // int(lengths[i])), rest // int(lengths[i]))
        taken[i] += more
        rest -= more * int(lengths[i])
    mask = (1 << rest + 1) - 1
    reachable, steps = 1, []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length, left, size = int(lengths[i]), int(counts[i] - taken[i]), 1
        left = min(left, rest // length)
        while left > 0 and not reachable >> rest & 1:
            size = min(size, left)
            steps.append((i, size, reachable))
            reachable |= reachable << size * length & mask
            left -= size
            size *= 2
    at = reachable.bit_length() - 1
    for i, size, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += size
            at -= size * int(lengths[i])
    return taken


def _fit_source(group: pd.DataFrame) -> pd.DataFrame:
    """Documents to take beyond the whole passes, per length of one source."""
    group = group.sort_values("size").reset_index(drop=True)
    size, target = int(group["source_size"].iloc[0]), float(group["target"].iloc[0])
    passes = int(target // size)
    extra = fit_counts(group["size"].to_numpy(), group["n"].to_numpy(), round(target - passes * size))
    return pd.DataFrame({"source": group["source"], "size": group["size"], "extra": extra})


def mix_sources(
    documents: DataFrame, weight=cycled_weight, seed: int = 42, text: str = "text", source: str = "source",
    id_column: str = "doc_id",
) -> DataFrame:
    """``documents`` with ``size`` (words), ``source_size``, ``target`` and ``copies`` to take of each.

    Sources are weighed in code point order, a NULL source last. A source's
    copies add up to its target within one document, mostly exactly; nothing is
    taken more than :data:`MAX_COPIES` times. NULL and empty texts have size 0
    and get the whole passes of their source. The choice depends on ids, sizes
    and the seed alone, so a rerun agrees; rows with equal id and size are chosen
    together. Every row stays. Input columns with the names of added ones are
    replaced.

    Counts by source, length and hash bucket are summed in each partition before
    they are shuffled, so a source or length with a large part of all rows sends
    no more than any other. The decisions form a table of lengths that is joined
    back to the documents.
    """
    added = ["size", "source_size", "target", "copies"]
    body = F.coalesce(F.col(text), F.lit(""))
    sized = with_columns_once(
        documents.drop(*added),
        {
            "size": F.regexp_count(body, F.lit(f"{NOT_SPACE}+")).cast("bigint"),
            "_source": F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(NO_SOURCE)),
            "_hash": F.xxhash64(F.lit(seed), F.col(id_column)),
        },
    )
    key = ["source", "size"]
    rows = sized.select(
        F.col("_source").alias("source"), "size", F.col("_hash").alias("hash"),
        F.pmod("_hash", F.lit(HASH_BUCKETS)).alias("bucket"),
    ).checkpoint()
    buckets = rows.groupBy(*key, "bucket").agg(F.count("*").alias("n")).checkpoint()
    lengths = buckets.groupBy(*key).agg(F.sum("n").alias("n"))
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sizes, weight).checkpoint()
    counts = (
        lengths.where("size > 0").join(targets, "source").groupBy("source")
        .applyInPandas(_fit_source, "source string, size bigint, extra bigint").where("extra > 0").checkpoint()
    )

    in_order = Window.partitionBy(*key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    last_bucket = (
        buckets.withColumn("before", F.coalesce(F.sum("n").over(in_order), F.lit(0))).join(counts, key)
        .where("before < extra and extra <= before + n")
        .select(*key, "bucket", (F.col("extra") - F.col("before")).alias("open"))
    )
    ranked = rows.join(last_bucket, [*key, "bucket"]).withColumn(
        "rank", F.row_number().over(Window.partitionBy(*key).orderBy("hash"))
    )
    last = ranked.where("rank = open").select(
        F.col("source").alias("_source"), "size",
        F.col("bucket").alias("_last_bucket"), F.col("hash").alias("_last_hash"),
    )

    bucket = F.pmod("_hash", F.lit(HASH_BUCKETS))
    in_last_bucket = (bucket == F.col("_last_bucket")) & (F.col("_hash") <= F.col("_last_hash"))
    chosen = (bucket < F.col("_last_bucket")) | in_last_bucket
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    return (
        sized.join(targets.withColumnRenamed("source", "_source"), "_source")
        .join(last, ["_source", "size"], "left")
        .withColumn("copies", (passes + F.coalesce(chosen, F.lit(False)).cast("int")).cast("int"))
        .drop("_source", "_hash", "_last_bucket", "_last_hash")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with source weights 1, 2, 3, ... takes."""
    documents = tables.read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(documents).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
