"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables
from tripflow.llm.tokens import encoder


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text column, without added special tokens; NULL counts as empty.

    Only the lengths travel back from the Python workers. Inside an Arrow
    batch, texts are encoded in runs of equal size, and long texts are cut at
    places that no token crosses.
    """

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = encoder(tokenizer_path).lengths
        for texts in batches:
            yield pa.array(lengths(x.as_py() for x in texts), pa.int64())

    return count(F.coalesce(text, F.lit("")))


def count_tokens(
    documents: DataFrame, tokenizer_path: str, limit: int = 512, text: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """Per row: its id, UTF-8 size, token count and whether the count exceeds ``limit``.

    One narrow stage, so a retried task recounts only its own rows. A NULL or
    empty text has 0 bytes and 0 tokens. Every input row gives one row, repeated
    ids included; other columns are ignored.
    """
    return documents.select(
        F.col(id_column),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(F.col(text), tokenizer_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, to see which exceed a 512-token window."""
    return count_tokens(tables.read(spark, data_dir, "documents"), tables.tokenizer_file())
