"""Benchmark decontamination with a positional inverted index of the training texts.

The index stores where in which text each word stands, sorted by word within
each file. A benchmark item is looked up from its rarest words: the places of a
window's rarest word, less its offset in the item, are where the item could
begin. The list of the second rarest word, shifted the same way, thins these out.
Only then are the other words looked up at the places left.

Everything is an ordinary join; no text is read again after the index is built.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm import tables
from tripflow.llm.expressions import share
from tripflow.sources.storage import workspace

WINDOW_WORDS = 10
ROW_GROUPS = 1 << 20
# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def end_mark() -> Column:
    """The hash of the empty word, which ends every text."""
    return F.xxhash64(F.lit(""))


def word_parts(text: Column) -> Column:
    """The words of a text in lower case (A-Z only), an empty one at the end and maybe one at the start."""
    text = F.coalesce(text, F.lit(""))
    lowered = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))
    return F.split(F.concat(lowered, F.lit(" ")), BETWEEN_WORDS)


def item_words(items: DataFrame, text: str = "text") -> DataFrame:
    """``items`` with a key ``item`` of their own and the hashes of their words; items without words are left out."""
    found = F.transform(F.filter(word_parts(F.col(text)), lambda w: w != ""), lambda w: F.xxhash64(w))
    hashed = items.select(F.monotonically_increasing_id().alias("item"), "*", found.alias("words")).where("size(words) > 0")
    return hashed.checkpoint()


def write_index(
    documents: DataFrame, path: str, terms: DataFrame | None = None, text: str = "text", id_column: str = "doc_id"
) -> None:
    """Store ``term, row, position`` for the words of every text under the new folder ``path``.

    ``row`` is a number of its own for each row, so repeated and NULL ids stay
    apart; a text's end is a posting of the empty word and carries the id. NULL
    counts as an empty text. With ``terms`` (a column ``term`` of word hashes, such as
    those of all benchmark items) only these words are stored, which is all that
    looking up these items needs.
    """
    spark = documents.sparkSession
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text).alias("text"))
    words = texts.select("row", "id", F.posexplode(word_parts(F.col("text"))).alias("position", "word"))
    postings = words.select(
        F.xxhash64("word").alias("term"), "row", "position", F.when(F.col("word") == "", F.col("id")).alias("id")
    )
    if terms is not None:
        wanted = terms.select("term").union(spark.range(1).select(end_mark())).distinct()
        wanted.write.parquet(os.path.join(path, "terms"))  # read back, its size decides how it is joined
        postings = postings.join(spark.read.parquet(os.path.join(path, "terms")), "term", "left_semi")
    postings.sortWithinPartitions("term").write.parquet(os.path.join(path, "postings"))


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(os.path.join(path, "postings"))


def indexed_rows(spark: SparkSession, path: str) -> DataFrame:
    """``row, id, n_words`` of every indexed text; a text that starts with no word has an empty word there too."""
    ends = read_postings(spark, path).where(F.col("term") == end_mark())
    return ends.groupBy("row").agg(F.max("id").alias("id"), (F.max("position") - F.count("*") + 1).alias("n_words"))


def _counted_words(postings: DataFrame, items: DataFrame) -> DataFrame:
    """``item`` and its words in order as structs of frequency in the index, offset and term."""
    placed = items.select("item", F.posexplode("words").alias("offset", "term"))
    counts = postings.join(placed.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count("*").alias("n"))
    word = F.struct("offset", F.coalesce("n", F.lit(0)).alias("n"), "term")
    in_order = F.sort_array(F.collect_list(word))
    counted = placed.join(counts, "term", "left").groupBy("item").agg(in_order.alias("words"))
    return counted.select("item", F.transform("words", lambda w: F.struct(w["n"], w["offset"], w["term"])).alias("words"))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written and read back, so that its size decides how it is joined."""
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def find_phrases(spark: SparkSession, path: str, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every longest run of at least ``window`` words that an item shares with an indexed text.

    ``items`` come from :func:`item_words`. An item of fewer words must occur
    whole. Returns ``row, item, position, offset, length``: where the run begins in
    the text and in the item, and its words. The index must hold all words of the items.
    """
    postings = read_postings(spark, path).select("term", "row", "position")
    counted = _stored(_counted_words(postings, items), "item-words")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    by_rarity = F.transform(starts, lambda start: F.sort_array(F.slice("words", start, window)))
    seeds = counted.select("item", F.explode(F.array_distinct(F.transform(
        by_rarity, lambda words: F.struct(words[0].alias("first"), F.coalesce(F.get(words, F.lit(1)), words[0]).alias("second"))
    ))).alias("seed")).where("seed.first.n > 0").select(
        "item", F.col("seed.first.term").alias("term"), F.col("seed.first.offset").alias("offset"), "seed.second"
    )
    # A diagonal is the place in the text where the item's first word would stand; it may lie before the text.
    stored_seeds = _stored(seeds, "item-seeds")
    places = postings.join(stored_seeds, "term").select(
        "row", "item", (F.col("position") - F.col("offset")).alias("diagonal"), F.col("second.term").alias("term"),
        (F.col("position") - F.col("offset") + F.col("second.offset")).alias("position"),
    )
    seconds = postings.join(stored_seeds.select("second.term").distinct(), "term", "left_semi")
    thinned = seconds.join(_stored(places.distinct(), "item-places"), ["term", "row", "position"])
    diagonals = _stored(thinned.select("row", "item", "diagonal").distinct(), "item-diagonals")
    wanted = diagonals.join(counted, "item").select(
        "row", "item", "diagonal", F.size("words").alias("n_words"), F.explode("words").alias("word")
    ).select("row", "item", "diagonal", "n_words", "word.term", "word.offset", (F.col("diagonal") + F.col("word.offset")).alias("position"))
    # Postings of texts without a place left need not move. The numbers sent to all tasks are at most ROW_GROUPS.
    group = F.pmod(F.xxhash64("row"), F.lit(ROW_GROUPS)).alias("_group")
    held = postings.select("*", group).join(F.broadcast(diagonals.select(group).distinct()), "_group", "left_semi").drop("_group")
    same = held.join(_stored(wanted, "item-lookups"), ["term", "row", "position"])

    along = Window.partitionBy("row", "item", "diagonal").orderBy("offset")
    runs = same.withColumn("_run", F.col("offset") - F.row_number().over(along))
    return (
        runs.groupBy("row", "item", "diagonal", "_run")
        .agg(F.min("position").alias("position"), F.min("offset").alias("offset"), F.count("*").alias("length"), F.max("n_words").alias("_n"))
        .where(F.col("length") >= F.least(F.col("_n"), F.lit(window)))
        .select("row", "item", "position", "offset", "length")
    )


def find_near(spark: SparkSession, path: str, items: DataFrame, distance: int) -> DataFrame:
    """Where all words of an item stand close together, in any order: ``row, item, position``.

    ``position`` is that of the item's rarest word; every other word of the item
    occurs at most ``distance`` words from it.
    """
    postings = read_postings(spark, path).select("term", "row", "position")
    counted = _counted_words(postings, items).select("item", F.array_sort("words").alias("words"))
    others = F.array_remove(F.array_distinct("words.term"), F.col("words")[0]["term"])
    seeds = _stored(counted.select("item", F.col("words")[0]["term"].alias("term"), others.alias("others")), "near-seeds")
    anchors = postings.join(seeds, "term").select("row", "item", F.col("position").alias("at"), "others")
    alone = anchors.where("size(others) = 0").select("row", "item", F.col("at").alias("position"))
    # Words are looked up by stretches of the text, so a frequent word in a long text is not paired with all places.
    stretch = F.floor(F.col("at") / distance)
    wanted = anchors.select("row", "item", "at", F.size("others").alias("n"), F.explode("others").alias("term"), stretch.alias("_s"))
    wanted = wanted.withColumn("stretch", F.explode(F.sequence(F.col("_s") - 1, F.col("_s") + 1)))
    placed = postings.withColumn("stretch", F.floor(F.col("position") / distance))
    close = placed.join(_stored(wanted, "near-lookups"), ["term", "row", "stretch"]).where(F.abs(F.col("position") - F.col("at")) <= distance)
    found = close.groupBy("row", "item", "at", "n").agg(F.count_distinct("term").alias("found")).where("found = n")
    return found.select("row", "item", F.col("at").alias("position")).unionByName(alone)


def contamination(
    documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, id_column: str = "doc_id", item_id: str = "item_id"
) -> DataFrame:
    """One row per document: its words, how many lie in passages of ``items``, and the items found.

    Returns ``id_column, n_words, n_hit, n_items, item_ids`` (sorted as texts),
    ``hit_share`` and ``contaminated``. A passage is a run of ``window`` words of an
    item, or a shorter item as a whole. Texts without words have no hits; items
    without an id count as hits, but are not listed.
    """
    spark, path = documents.sparkSession, workspace(documents.sparkSession, "text-index")
    listed = item_words(items)
    write_index(documents, path, listed.select(F.explode("words").alias("term")), id_column=id_column)
    runs = find_phrases(spark, path, listed, window).join(listed.select("item", F.col(item_id).cast("string").alias("_item")), "item")
    found = runs.groupBy("row", "position", "length").agg(F.collect_set("_item").alias("_items"))
    # Passages may overlap; each adds the words beyond the farthest end before it.
    before = Window.partitionBy("row").orderBy("position", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("position") + F.col("length")
    reached = F.coalesce(F.max(end).over(before), F.lit(0))
    new_words = found.withColumn("_new", F.greatest(end - F.greatest("position", reached), F.lit(0)))
    hits = new_words.groupBy("row").agg(
        F.sum("_new").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("_items")))).alias("item_ids")
    )
    none = F.array().cast("array<string>")
    counted = indexed_rows(spark, path).join(hits, "row", "left").select(
        F.col("id").alias(id_column), F.col("n_words").cast("bigint").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"),
    )
    return counted.withColumns({
        "n_items": F.size("item_ids").cast("bigint"), "hit_share": share(F.col("n_hit"), F.col("n_words")),
        "contaminated": F.col("n_hit") > 0,
    })


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    found = contamination(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
    listed = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", listed.alias("items_sha256"), "contaminated")
