"""Packing and token files against whole-text encodings laid out in plain Python."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from meteoframe.llm import id_coder, packing, token_files, tokens
from meteoframe.session import run_dir

SCHEMA = "doc_id long, text string, before string, place int"
TEXTS = [None, "", "   ", "One fish, two fish!", "One fish, two fish!", "it's ###\nRÉSUMÉ\tcafé x",
         "long " * 700, "a\u0000b ¿ 数学 ΟΔΟΣ", "<|endoftext|> plain", "DENİZLİ, TÜRKİYE İ!"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(TEXTS)}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(TEXTS)], SCHEMA).repartition(3)


def test_texts_encoded_by_words_get_the_ids_of_the_whole_text(tokenizer_path, monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_BYTES", 20_000)
    encoder, draw = tokens.TextEncoder(tokens.read_tokenizer(tokenizer_path)), random.Random(3)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for _ in range(3000):
        text = "".join(draw.choices("İIıabcDEZß.,!-'\" \n\té漢ǅŉΐ\u03071٣", k=draw.randrange(1, 30)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def ids_of(row):
    return np.frombuffer(bytes(row.ids), "<u4").tolist()


def test_pieces_cover_every_id_once(docs, expected, tokenizer_path):
    rows = packing.pack_documents(docs, tokenizer_path, length=64, end_id=1).collect()
    by_sequence = {}
    for doc_id, ids in expected.items():
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert sum((ids_of(r) for r in pieces), []) == [*ids, 1]
        assert [r.start for r in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
        assert {r.doc_tokens for r in pieces} == {len(ids) + 1}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for number, parts in by_sequence.items():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) == 64 or number == len(by_sequence) - 1


def test_sequences_hold_their_pieces_in_order(docs, tokenizer_path):
    pieces = packing.pack_documents(docs, tokenizer_path, length=64)
    whole = {r.sequence_id: r for r in packing.sequences(pieces).collect()}
    for piece in pieces.collect():
        assert ids_of(whole[piece.sequence_id])[piece.offset:piece.offset + piece.length] == ids_of(piece)


def test_copies_of_a_document_are_packed_apart(spark, tokenizer_path):
    texts = [(i, f"number {i} " * 12) for i in range(60) for _ in range(1 + i % 4)] + [(None, "no id")] * 2
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    rows = packing.pack_documents(docs, tokenizer_path, length=128, spread_copies=True).collect()
    whole = packing.pack_documents(docs, tokenizer_path, length=128).collect()
    assert sum(r.length for r in rows) == sum(r.length for r in whole)
    sequences = {}
    for r in rows:
        sequences.setdefault((r.doc_id, r["pass"]), set()).add(r.sequence_id)
    assert len(sequences) == len(texts)
    for i in range(60):
        used = [n for (doc_id, _), numbers in sequences.items() if doc_id == i for n in numbers]
        assert len(used) == len(set(used))


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1).max() == 1


def test_token_files_give_back_all_ids(spark, docs, expected, tokenizer_path):
    path = run_dir(spark, "test_tokens")
    token_files.write_token_files(docs, path, tokenizer_path, end_id=2)
    start = 0
    for row in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        ids = [*expected[row.doc_id], 2]
        assert (ids_of(row), row.start, row.n_tokens) == (ids, start, len(ids))
        start += len(ids)
    assert row.doc_id == len(TEXTS) - 1


def test_no_documents(spark, docs, tokenizer_path):
    none = docs.limit(0)
    assert packing.pack_documents(none, tokenizer_path).count() == 0
    path = run_dir(spark, "test_no_tokens")
    token_files.write_token_files(none, path, tokenizer_path, end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 999, 1000, 1001, 7300])
@pytest.mark.parametrize("distinct", [1, 2, 300, 1 << 29])
def test_coder_round_trip(size, distinct):
    ids = np.random.default_rng(size).integers(0, distinct, size).astype("<u4")
    assert id_coder.decode_frame(id_coder.encode_frame(ids, block_ids=1000)).tolist() == ids.tolist()


def test_coder_uses_what_repeats():
    ids = np.tile(np.random.default_rng(1).integers(0, 40_000, 50), 100).astype("<u4")
    assert len(id_coder.encode_frame(ids)) < 2 * len(zlib.compress(ids.tobytes())) < ids.nbytes / 10


def test_damaged_blocks_are_found():
    ids = np.random.default_rng(2).integers(0, 500, 3000).astype("<u4")
    frame = bytearray(id_coder.encode_frame(ids, block_ids=1000))
    frame[-100] ^= 4  # corrupted on purpose
    with pytest.raises(ValueError, match="damaged"):
        id_coder.decode_frame(bytes(frame))
