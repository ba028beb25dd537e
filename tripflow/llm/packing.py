"""Packing tokenized documents into training sequences of a fixed length.

Every input partition keeps a fixed number of open windows. A document's last,
incomplete part goes to the open window that it fills best; if none has room,
the fullest window is emitted and a new one opened. What is still open when a
partition ends is merged with the leftovers of its neighbours.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables
from tripflow.llm.tokens import encoder
from tripflow.sources.storage import workspace

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("ids", pa.binary()),
        ("part", pa.int32()),
        ("leftover", pa.bool_()),
    ]
)
PIECES_DDL = (
    "doc_id bigint, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary, "
    "part int, leftover boolean"
)
WIDTH = 4  # bytes of an id
MERGED = 1 << 31  # marks the sequence numbers of merged leftovers


class OpenWindows:
    """A fixed number of unfinished windows; a piece is ``(doc_id, start, doc_tokens, ids)``."""

    def __init__(self, length: int, n_open: int, max_gap: int):
        self.length, self.n_open, self.max_gap = length, n_open, max_gap
        self.windows: list[tuple[int, int, list]] = []  # (room, age, pieces), the fullest first
        self.opened = 0

    def place(self, piece: tuple) -> Iterator[list]:
        """Put a piece into the window that it fills best; yield a window that had to be closed."""
        size = len(piece[3]) // WIDTH
        at = bisect.bisect_left(self.windows, (size,))
        if at == len(self.windows) and at >= self.n_open:
            room, _, pieces = self.windows.pop(0)
            if room > self.max_gap:
                doc_id, start, total, ids = piece
                pieces.append((doc_id, start, total, ids[: room * WIDTH]))
                piece = (doc_id, start + room, total, ids[room * WIDTH :])
                size -= room
            yield pieces
            at = bisect.bisect_left(self.windows, (size,))
        if at < len(self.windows):
            room, age, pieces = self.windows.pop(at)
        else:
            room, age, pieces = self.length, self.opened, []
            self.opened += 1
        pieces.append(piece)
        if room > size:
            bisect.insort(self.windows, (room - size, age, pieces))
        else:
            yield pieces


def _rows(pieces: list, sequence_id: int, part: int, leftover: bool) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, total, ids in pieces:
        yield doc_id, start, total, sequence_id, offset, ids, part, leftover
        offset += len(ids) // WIDTH


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(PIECES)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)


def pack_documents(
    documents: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 0, n_open: int = 32,
    max_gap: int = 8, merged_parts: int = 64, text: str = "text", id_column: str = "doc_id",
) -> DataFrame:
    """Pack all texts into sequences of at most ``length`` ids; one row per piece of a document.

    Columns: ``doc_id``, ``start`` (the document's ids before the piece),
    ``doc_tokens``, ``sequence_id``, ``offset`` (the piece's place in its
    sequence) and ``ids`` (little-endian unsigned 32-bit integers). Each
    document ends with ``end_id``; a NULL or empty text is that id alone. Rows
    with equal ids are packed as documents of their own.

    Full stretches of ``length`` ids form sequences at once. If no open window
    has room for the rest and the fullest lacks more than ``max_gap`` ids, the
    rest is cut to fill it, so at most ``max_gap`` ids of a sequence are padding.
    A partition holds ``n_open`` windows in memory whatever its size. Its
    leftovers, at most ``n_open * length`` ids, are joined in groups of
    ``merged_parts`` partitions and cut anew, which leaves one sequence a group
    that may be shorter.

    The pieces are written once to the shared checkpoint folder: a lost executor
    repeats single tasks, and no text is encoded twice.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        windows, done, rows = OpenWindows(length, n_open, max_gap), 0, []
        end = end_id.to_bytes(WIDTH, "little")
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for doc_id, ids in zip(doc_ids, encoder(tokenizer_path).ids(x.as_py() for x in batch.column(1))):
                ids += end
                total = len(ids) // WIDTH
                full = total - total % length
                closed = [[(doc_id, s, total, ids[s * WIDTH : (s + length) * WIDTH])] for s in range(0, full, length)]
                if full < total:
                    closed += windows.place((doc_id, full, total, ids[full * WIDTH :]))
                for pieces in closed:
                    rows += _rows(pieces, (part << 32) + done, part, False)
                    done += 1
                if len(rows) >= 5000:
                    yield _batch(rows)
                    rows = []
        for _, _, pieces in windows.windows:
            rows += _rows(pieces, (part << 32) + done, part, True)
            done += 1
        yield _batch(rows)

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        """Join leftovers in a fixed order and cut them at every ``length`` ids."""
        group = group.sort_values(["sequence_id", "offset"])
        first, used, rows = (int(group["sequence_id"].iloc[0]) >> 32 << 32) + MERGED, 0, []
        for piece in group.itertuples():
            start, ids = piece.start, piece.ids
            while ids:
                sequence, offset = divmod(used, length)
                head = ids[: (length - offset) * WIDTH]
                rows.append((piece.doc_id, start, piece.doc_tokens, first + sequence, offset, head))
                ids = ids[len(head) :]
                start += len(head) // WIDTH
                used += len(head) // WIDTH
        merged = pd.DataFrame(rows, columns=PIECES.names[:6])
        return merged.astype({"doc_id": "Int64"})

    spark = documents.sparkSession
    path = workspace(spark, "packed")
    source = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    source.mapInArrow(pack, PIECES_DDL).write.partitionBy("leftover").parquet(path)
    pieces = spark.read.schema(PIECES_DDL).parquet(path)
    columns = PIECES.names[:6]
    leftovers = pieces.where("leftover").withColumn("_group", F.floor(F.col("part") / merged_parts))
    merged = leftovers.groupBy("_group").applyInPandas(merge, PIECES_DDL.split(", part")[0])
    packed = pieces.where("not leftover").select(columns).unionByName(merged)
    return packed.withColumnRenamed("doc_id", id_column)


def packed_pieces(packed: DataFrame) -> DataFrame:
    """The pieces with each one's length and the checksum of its ids in place of the ids."""
    return packed.select(
        "doc_id", "start", (F.octet_length("ids") / WIDTH).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packed_pieces(pack_documents(tables.read(spark, data_dir, "documents"), tables.tokenizer_file()))
