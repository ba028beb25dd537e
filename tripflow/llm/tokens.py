"""Token ids of whole texts, encoded chunk by chunk.

A tokenizer that splits at white space gives the same ids for a text as for
its chunks, if the text is cut only where a non-space character is followed by
a space: no token crosses such a place. Words repeat, so each distinct chunk is
encoded once per worker and then looked up, which is several times faster than
encoding every text from scratch and never holds one text's full encoding
state, however long the text is.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from sys import getsizeof

# A chunk: the spaces before a word and the word itself, or spaces at the end. Common punctuation after
# a letter or digit starts a chunk too, as it starts a token; so "word," and "word." share their word.
_CHUNKS = re.compile(
    r"[ \t\n\r]*+(?:[^\W_]++(?![^ \t\n\r.,;:!?])|[^ \t\n\r]+)|[ \t\n\r]+"
).findall
# SentencePiece marks a word's start by its space; spaces at the end stay with the last word.
_SPACED = re.compile(r" *[^ ]+(?: +\Z)?| +").findall
# Other white space may belong to a run that must not be cut; such texts are cut more carefully.
_OTHER_SPACE = re.compile(r"[^\S \t\n\r]").search
_OTHER_ASCII_SPACE = "\x0b\x0c\x1c\x1d\x1e\x1f"
_CAREFUL = re.compile(r"(?<=\S)(?=[ \t\n\r])").split

BLOCK_CHARS = 1_000_000
# The worker's cache of chunks is emptied beyond this size, and longer chunks are never kept.
CACHE_BYTES = 128 << 20
LONGEST_KEPT = 200
ENTRY_BYTES = 100  # of the table itself, for each chunk


class _ChunkIds(dict):
    """Ids of chunks as little-endian unsigned 32-bit integers; unknown chunks are encoded when asked for."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode
        self._held = 0

    def learn(self, chunks: list[str]) -> None:
        for chunk, ids in zip(chunks, self._encode(chunks)):
            self._keep(chunk, array("I", ids).tobytes())

    def _keep(self, chunk: str, ids: bytes) -> None:
        if len(chunk) > LONGEST_KEPT:
            return
        if self._held > CACHE_BYTES:
            self.clear()
            self._held = 0
        self[chunk] = ids
        self._held += getsizeof(chunk) + getsizeof(ids) + ENTRY_BYTES

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I", self._encode([chunk])[0]).tobytes()
        self._keep(chunk, ids)
        return ids


def _has_other_space(text: str) -> bool:
    """Whether white space besides blanks, tabs and line ends occurs; plain ASCII is searched much faster."""
    if text.isascii():
        return any(map(text.__contains__, _OTHER_ASCII_SPACE))
    return _OTHER_SPACE(text) is not None


def _json_chunks(text: str) -> list[str]:
    return _CAREFUL(text) if _has_other_space(text) else _CHUNKS(text)


def _piece_chunks(text: str) -> list[str]:
    if _has_other_space(text) or "\u2581" in text:  # the library writes a space as U+2581
        return [text]
    first, *rest = _SPACED(text) or [""]
    return [first, *(chunk[1:] for chunk in rest)]


class TextEncoder:
    """Encodes texts with the ``tokenizers`` (.json) or ``sentencepiece`` (.model) library.

    No begin, end or other special token is added; special strings inside a
    text are handled as the library does by default. Nothing is cut off or padded.
    """

    def __init__(self, path: str):
        if path.endswith(".model"):
            import sentencepiece

            processor = sentencepiece.SentencePieceProcessor(model_file=path)
            encode = lambda chunks: processor.encode(chunks, num_threads=1)
            self._split = _piece_chunks
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            encode = lambda chunks: [e.ids for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
            self._split = _json_chunks
        self._known = _ChunkIds(encode)

    def ids(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; None counts as empty."""
        for text in texts:
            yield b"".join(map(self._known.__getitem__, self._split(text or "")))

    def lengths(self, texts: Iterable[str | None]) -> Iterator[int]:
        """Each text's number of ids; the new chunks of a block of texts are encoded in one call."""
        for block in _blocks(texts):
            split = [self._split(text) for text in block]
            new = set().union(*split) - self._known.keys()
            self._known.learn([chunk for chunk in new if len(chunk) <= LONGEST_KEPT])
            for chunks in split:
                yield sum(map(len, map(self._known.__getitem__, chunks))) // 4


def _blocks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Runs of texts of about equal size, whatever their number."""
    block: list[str] = []
    size = 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for ``path``; its cache lasts over batches and tasks."""
    return TextEncoder(path)
