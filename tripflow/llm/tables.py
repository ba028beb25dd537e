"""Readers of the text tables and the default tokenizer file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripflow.sources.tables import table_path

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
