"""Token ids, counts, shards and packed sequences against the tokenizer libraries (made-up texts)."""

import os
import random
import zlib

import numpy as np
import pytest

from tripflow.llm import packing, token_counts, tokens, wavelet
from tripflow.llm.tokens import TextEncoder

SCHEMA = "doc_id bigint, text string, part int, ids string, n_tokens string"
PIECES = ["a", "B", " ", "  ", "\n", "\t", "é", "<|endoftext|>", "'s", "!", "\x0b", "\x1c", "　", "漢", "1", " don't", ".", "👍", "▁", "a,b"]


def path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(texts, name="byte_bpe_50k.json"):
    if name.endswith(".model"):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_file=path(name)).encode(texts, num_threads=1)
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(path(name)).encode_batch(texts, add_special_tokens=False)]


def odd_documents(spark):
    """Rows with clashing extra columns, a NULL, an empty, a repeated and a long text."""
    texts = [None, "", "one two, three.", "one two, three.", "word " * 9000, "last\n\nline  "]
    ids = [7, 3, 5, 5, 2, 11]
    return spark.createDataFrame([(i, t, 1, "x", "y") for i, t in zip(ids, texts)], SCHEMA)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_chunks_give_the_library_ids(name):
    choose = random.Random(5)
    texts = ["".join(choose.choices(PIECES, k=choose.randint(0, 15))) for _ in range(5000)] + ["", " ", "a "]
    encoder, expected = TextEncoder(path(name)), library_ids(texts, name)
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder.ids(texts)] == expected
    assert list(TextEncoder(path(name)).lengths(texts)) == [len(ids) for ids in expected]


def test_counts(spark):
    rows = token_counts.count_tokens(odd_documents(spark), path()).collect()
    got = sorted((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in rows)
    expected = [
        (r.doc_id, len((r.text or "").encode()), n := len(library_ids([r.text or ""])[0]), n > 512)
        for r in odd_documents(spark).collect()
    ]
    assert got == sorted(expected)
    assert token_counts.count_tokens(odd_documents(spark).limit(0), path()).count() == 0


@pytest.mark.parametrize("size,highest", [(0, 0), (1, 0), (511, 3), (512, 50_000), (5_000, 70_000)])
def test_wavelet_matrix_answers_as_the_sequence_does(size, highest):
    ids = np.random.default_rng(1).integers(0, highest + 1, size).astype(np.uint32)
    matrix = wavelet.WaveletMatrix.build(ids)
    assert matrix.decode().tolist() == ids.tolist()
    for position in range(0, size, 97):
        token = int(ids[position])
        assert matrix.access(position) == token
        assert matrix.rank(token, position) == (ids[:position] == token).sum()
        places = np.flatnonzero(ids == token)
        assert [matrix.select(token, k) for k in range(min(3, len(places)))] == places[:3].tolist()
    assert matrix.rank(highest + 200_000) == 0
    with pytest.raises(IndexError):
        matrix.select(highest + 1, 0)


def test_shards_return_every_document(spark, scratch):
    folder = os.path.join(scratch, "shards")
    wavelet.write_token_shards(odd_documents(spark), folder, path(), shard_tokens=6)
    start = 0
    rows = sorted(wavelet.read_token_documents(spark, folder).collect(), key=lambda r: r.start)
    expected = sorted(((r.doc_id, r.text or "") for r in odd_documents(spark).collect()))
    assert [r.doc_id for r in rows] == [i for i, _ in expected]
    for row, (_, text) in zip(rows, expected):
        ids = [*library_ids([text])[0], 0]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    counted = wavelet.token_occurrences(spark, folder, 0).groupBy().sum("n").first()[0]
    assert counted == 6 + sum(library_ids([t])[0].count(0) for _, t in expected)


def test_no_documents_give_no_shards(spark, scratch):
    folder = os.path.join(scratch, "shards")
    wavelet.write_token_shards(odd_documents(spark).limit(0), folder, path())
    assert wavelet.read_token_documents(spark, folder).count() == 0


def test_packing_places_each_id_once(spark):
    choose = random.Random(7)
    texts = [None, "", "word " * 5000, *(" ".join(choose.choices(["ab", "cde", "fgh,"], k=choose.randint(1, 400))) for _ in range(300))]
    documents = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    packed = packing.pack_documents(documents, path(), length=128, n_open=4, max_gap=2)
    rows = packed.collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = b"".join(r.ids for r in pieces)
        assert np.frombuffer(ids, "<u4").tolist() == [*library_ids([text or ""])[0], 0]
        lengths = [len(r.ids) // 4 for r in pieces]
        assert [r.start for r in pieces] == [sum(lengths[:k]) for k in range(len(lengths))]
        assert {r.doc_tokens for r in pieces} == {sum(lengths)}
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    fill = []
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        fill.append(sum(n for _, n in pieces))
    assert max(fill) <= 128 and sum(n < 126 for n in fill) <= 1
    digest = {(r.doc_id, r.start): r.ids_crc32 for r in packing.packed_pieces(packed).collect()}
    assert all(digest[r.doc_id, r.start] == zlib.crc32(r.ids) for r in rows)


def test_packing_nothing(spark):
    assert packing.pack_documents(odd_documents(spark).limit(0), path()).count() == 0


def test_texts_without_spaces_leave_the_cache_small():
    """Made-up texts of one long chunk each, and more short chunks than the cache may hold."""
    encoder = TextEncoder(path())
    long = ["".join(chr(0x4E00 + (i * 7 + k) % 20_000) for k in range(3_000)) for i in range(60)]
    sizes = [len(ids) // 4 for ids in encoder.ids(long)]
    assert list(encoder.lengths(long)) == sizes and min(sizes) >= 3_000
    assert len(encoder._known) == 0
    encoder._known._held = tokens.CACHE_BYTES + 1
    assert list(encoder.lengths(["one two"])) == [2] and len(encoder._known) == 2
