"""Token ids of a corpus as wavelet matrices, one compressed file per shard.

A wavelet matrix stores a sequence of ids as one bit plane per binary digit.
With the number of ones before each block of 512 bits it answers, without
unpacking the sequence: which token stands at a position (``access``), how
often a token occurs before a position (``rank``) and where its k-th occurrence
is (``select``). Each shard is one row of a Parquet file of its own, so Spark
writes and reads it in any store, compressed, and commits it as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm import tables
from tripflow.llm.tokens import encoder
from tripflow.sources.storage import workspace

BLOCK_BITS = 512
SHARD_TOKENS = 1 << 21

SHARD_DDL = (
    "part int, first_token bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "zeros array<bigint>, planes array<binary>, ranks array<binary>"
)


class WaveletMatrix:
    """Bit planes of a sequence of unsigned ids, the highest digit first."""

    def __init__(self, length: int, zeros: list[int], planes: list[bytes], ranks: list[bytes]):
        self.length, self.zeros, self.planes, self.ranks = length, zeros, planes, ranks

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        """Stable partition of the ids by each digit in turn; ``ids`` may be empty."""
        digits = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        zeros, planes, ranks = [], [], []
        for digit in range(digits - 1, -1, -1):
            ones = (ids & ids.dtype.type(1 << digit)) != 0
            plane = np.packbits(ones)
            padded = np.pad(plane, (0, -len(plane) % (BLOCK_BITS // 8)))
            per_block = np.bitwise_count(padded).reshape(-1, BLOCK_BITS // 8).sum(axis=1, dtype=np.uint64)
            low = ids.compress(~ones)
            zeros.append(len(low))
            planes.append(plane.tobytes())
            ranks.append((np.cumsum(per_block) - per_block).astype("<u4").tobytes())
            ids = np.concatenate([low, ids.compress(ones)])
        return cls(len(ids), zeros, planes, ranks)

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane: its block's sample and the rest of that block."""
        block, rest = divmod(end, BLOCK_BITS)
        start = block * BLOCK_BITS // 8
        bits = int.from_bytes(self.planes[level][start : start + (rest + 7) // 8], "big") >> (-rest % 8)
        before = np.frombuffer(self.ranks[level], "<u4")
        return (int(before[block]) if block < len(before) else self._total(level)) + bits.bit_count()

    def _total(self, level: int) -> int:
        return self.length - self.zeros[level]

    def access(self, position: int) -> int:
        """The id at ``position``."""
        value = 0
        for level in range(len(self.planes)):
            bit = self.planes[level][position >> 3] >> (7 - position % 8) & 1
            ones = self._ones(level, position)
            position = self.zeros[level] + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` stand after the last partition."""
        if token >> len(self.planes):
            return 0, 0
        start = 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def rank(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end`` (by default in the whole shard)."""
        first, last = self._range(token, self.length if end is None else end)
        return last - first

    def select(self, token: int, k: int) -> int:
        """Position of the ``k``-th occurrence of ``token``, counted from 0."""
        first, last = self._range(token, self.length)
        if not 0 <= k < last - first:
            raise IndexError(f"token {token} occurs {last - first} times")
        position = first + k
        for level in range(len(self.planes) - 1, -1, -1):
            one = position >= self.zeros[level]
            wanted = position - self.zeros[level] if one else position
            low, high = 0, self.length - 1  # the last bit position with `wanted` equal bits before it
            while low < high:
                middle = (low + high + 1) // 2
                ones = self._ones(level, middle)
                if (ones if one else middle - ones) <= wanted:
                    low = middle
                else:
                    high = middle - 1
            position = low
        return position

    def decode(self) -> np.ndarray:
        """The whole sequence, by undoing the partitions from the last to the first."""
        ids = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            ones = np.unpackbits(np.frombuffer(plane, np.uint8), count=self.length).view(bool)
            before = np.empty_like(ids)
            before[np.flatnonzero(~ones)] = ids[:zeros]
            before[np.flatnonzero(ones)] = ids[zeros:] | ids.dtype.type(1 << digit)
            ids = before
        return ids


def _shard(part: int, first: int, doc_ids: list, lengths: list[int], chunks: list[bytes]) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(np.frombuffer(b"".join(chunks), "<u4"))
    row = {
        "part": part, "first_token": first, "n_tokens": matrix.length, "doc_ids": doc_ids, "doc_tokens": lengths,
        "zeros": matrix.zeros, "planes": matrix.planes, "ranks": matrix.ranks,
    }
    schema = pa.schema(
        [("part", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64())]
        + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "doc_tokens", "zeros")]
        + [(name, pa.list_(pa.binary())) for name in ("planes", "ranks")]
    )
    return pa.RecordBatch.from_pylist([row], schema)


def write_token_shards(
    documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, shard_tokens: int = SHARD_TOKENS,
    text: str = "text", id_column: str = "doc_id",
) -> None:
    """Encode every text, append ``end_id`` to each and write all ids in ascending id order.

    Rows are dealt by ranges of the integer id and sorted in each range, so no
    task holds more than one shard of ids besides its longest document. A shard
    closes once it holds ``shard_tokens`` ids; documents are never split. A NULL
    text counts as empty and leaves the end id alone. Rows with equal ids all
    stay, in the order of their texts; a NULL id comes first.
    """

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, size = TaskContext.get().partitionId(), 0, 0
        end = np.array([end_id], "<u4").tobytes()
        doc_ids, lengths, chunks = [], [], []
        for batch in batches:
            names = batch.column(0).to_pylist()
            for doc_id, ids in zip(names, encoder(tokenizer_path).ids(x.as_py() for x in batch.column(1))):
                doc_ids.append(doc_id)
                lengths.append(len(ids) // 4 + 1)
                chunks += (ids, end)
                size += lengths[-1]
                if size >= shard_tokens:
                    yield _shard(part, first, doc_ids, lengths, chunks)
                    first, size = first + size, 0
                    doc_ids, lengths, chunks = [], [], []
        if doc_ids:
            yield _shard(part, first, doc_ids, lengths, chunks)

    ordered = (
        documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    ordered.mapInArrow(build, SHARD_DDL).write.option("maxRecordsPerFile", 1).parquet(path)


def read_token_documents(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Each document of written shards: its id, ``start`` (all ids before it), ``n_tokens`` and its ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. Shards are decoded in
    parallel. Positions are kept per range of ids; what precedes each range is
    summed over one row per range, a number that the writing job's partitions bound.
    """
    shards = spark.read.schema(SHARD_DDL).parquet(path)
    sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    in_order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("size").over(in_order), F.lit(0)).alias("base"))

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ranks"]).decode().astype("<u4")
                lengths = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([row["part"]] * len(lengths), pa.int32()),
                        "id": pa.array(row["doc_ids"], pa.int64()),
                        "offset": pa.array(row["first_token"] + ends - lengths, pa.int64()),
                        "n_tokens": pa.array(lengths, pa.int64()),
                        "ids": pa.array([ids[e - n : e].tobytes() for e, n in zip(ends, lengths)], pa.binary()),
                    }
                )

    documents = shards.mapInArrow(unpack, "part int, id bigint, offset bigint, n_tokens bigint, ids binary")
    return documents.join(F.broadcast(bases), "part").select(
        F.col("id").alias(id_column), (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )


def token_occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """How often ``token`` occurs in each shard, counted on the bit planes without decoding them."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            found = [WaveletMatrix(r["n_tokens"], r["zeros"], r["planes"], r["ranks"]).rank(token) for r in rows]
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([r["part"] for r in rows], pa.int32()),
                    "first_token": pa.array([r["first_token"] for r in rows], pa.int64()),
                    "n": pa.array(found, pa.int64()),
                }
            )

    shards = spark.read.schema(SHARD_DDL).parquet(path)
    narrow = shards.select("part", "first_token", "n_tokens", "zeros", "planes", "ranks")
    return narrow.mapInArrow(count, "part int, first_token bigint, n bigint")


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids as wavelet shards and check them as read back: position, length and checksum."""
    path = workspace(spark, "token-shards")
    write_token_shards(tables.read(spark, data_dir, "documents"), path, tables.tokenizer_file())
    return read_token_documents(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
