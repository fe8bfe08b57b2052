"""Token ids, packing and token files: exact round trips on odd texts."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from watchpost.llm import huffman, packing
from watchpost.llm.tokens import ChunkEncoder, token_ids

TEXTS = ["a<|endoftext|>b  c", "x ., y.z !? 'tis don't", "é. x\ty\n\n z \t\t q\r\n", "日本。語 テスト", "\x01 a\x01b", "  lead",
         "trail  \n", "ΑΣ. Σ", "", None, " x²5", "cafe\u0301 café Été", "a'sx 'S b's", " Йод ёж Ð µ ÿŸ", "don\u2019t ab\xa0c", "word " * 5000]
FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.mark.parametrize("name", FILES)
def test_chunks_give_the_ids_of_the_whole_text(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole, encoder = Tokenizer.from_file(path), ChunkEncoder(path)
    for text in TEXTS + TEXTS:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


def test_forgotten_chunks_are_encoded_again():
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    whole, encoder = Tokenizer.from_file(path), ChunkEncoder(path, cache_chars=20)
    for text in TEXTS + TEXTS:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids
    assert sum(map(len, encoder)) < 100


def test_packed_pieces_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    docs = spark.createDataFrame([(i % 9, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    rows = packing.pack_documents(docs, path).toPandas()
    assert (rows.payload.map(len) == 4 * rows.length).all() and (rows.length[rows.piece > 0] == 2048).all()
    encoder = ChunkEncoder(path)
    assert rows.length.sum() == sum(len(encoder.encode(t)) // 4 + 1 for t in TEXTS)
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 2048
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_code_lengths_are_optimal_within_their_limit():
    assert sorted(huffman.code_lengths(np.array([1, 1, 2, 4, 8]), 20)) == [1, 2, 3, 4, 4]
    limited = huffman.code_lengths(np.array([1, 1, 2, 4, 8]), 3)
    assert limited.max() == 3 and (0.5 ** limited).sum() == 1


@pytest.mark.parametrize("id_type", ["<u4", "<u2"])
def test_token_file_round_trip(spark, tmp_path, id_type):
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[1])
    docs = spark.createDataFrame([(50 - i, t) for i, t in enumerate(TEXTS)] + [(None, "no id")], "id long, text string")
    encoded = docs.select("id", token_ids(docs.text, path, 2).alias("ids"))
    narrow = docs.select("id", token_ids(docs.text, path, 2, id_type).alias("ids"))
    huffman.write_token_file(narrow, str(tmp_path / "file"), id_type=id_type)
    want = sorted(((r.id or 0, bytes(r.ids)) for r in encoded.collect()), key=lambda r: r[0])
    got = sorted(huffman.read_token_file(spark, str(tmp_path / "file")).collect(), key=lambda r: r.start)
    assert [(r.id or 0, zlib.crc32(r.ids)) for r in got] == [(i, zlib.crc32(b)) for i, b in want]
    assert [r.start for r in got] == np.cumsum([0, *(len(b) // 4 for _, b in want)])[:-1].tolist()
    huffman.write_token_file(encoded.limit(0), str(tmp_path / "empty"))
    assert huffman.read_token_file(spark, str(tmp_path / "empty")).count() == 0


def test_large_ids_stay_exact_beside_a_missing_one(spark, tmp_path):
    ids = [2**60 + 1, None, 2**62 + 3, -5]
    tokens = spark.createDataFrame([(i, bytearray(b"\1\0\0\0")) for i in ids], "id long, ids binary").coalesce(1)
    huffman.write_token_file(tokens, str(tmp_path / "file"))
    got = huffman.read_token_file(spark, str(tmp_path / "file")).orderBy("start").collect()
    assert [r.id for r in got] == [None, -5, 2**60 + 1, 2**62 + 3]
