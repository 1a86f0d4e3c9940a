"""Token ids, packed id files and sequence packing against the tokenizer library and plain loops."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from wordloom.llm import packing, token_files
from wordloom.llm.tokenizing import TextEncoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Made-up texts with odd white space, control characters, special token strings and long words.
TEXTS = ["", None, "   \t\n", "It's 42, isn't IT?", "word " * 9000, "x" * 5000, "é É ǅ ß Σας", "a\x1cb\x1f!", "\x01 a \x01",
         "<|endoftext|> is text", "漢字 かな 한국어", "e\u0301 \u0301", "a\u2003b\u00a0c", "same text", "same text"]


@pytest.fixture(scope="module")
def library():
    library = Tokenizer.from_file(VOCABULARY)
    library.encode_special_tokens = True
    return library


def expected_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids + [1]


def table(spark):
    rows = [(i * 3, t, "extra", i) for i, t in enumerate(TEXTS)] + [(None, "no id", "extra", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string, start int").repartition(4)


def test_encoder_equals_library(library):
    draw = random.Random(4)
    alphabet = " \t\n\x85\xa0\u2003\u3000\x1c\x01'sStTlLrReEaéÉǄßΣςİı12!.,-_<|>漢가\u0301\ufb01²½"
    encoder = TextEncoder(VOCABULARY, max_words=50)
    for _ in range(3000):
        text = "".join(draw.choices(alphabet, k=draw.randint(0, 25)))
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == expected_ids(library, text)[:-1]


def test_encoder_with_a_vocabulary_that_keeps_white_space():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    ids = np.frombuffer(TextEncoder(path).encode(["two  words\n"])[0], "<u4").tolist()
    assert ids == library.encode("two  words\n", add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.RandomState(1).randint(0, 2**bits, 1001, np.int64).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    for start, stop in ((0, 1001), (0, 0), (5, 6), (317, 900), (1000, 1001)):
        assert token_files.unpack(packed, bits, start, stop).tolist() == ids[start:stop].tolist()


def test_token_files(spark, library, tmp_path):
    path = str(tmp_path / "ids")
    token_files.write_token_files(table(spark), path, VOCABULARY, 1)
    rows = sorted(token_files.read_token_files(spark, path).collect())
    at = 0
    assert [r.doc_id for r in rows] == [i * 3 for i in range(len(TEXTS))]
    for row, text in zip(rows, TEXTS):
        ids = np.asarray(expected_ids(library, text), "<u4")
        assert (row.start, row.n_tokens, bytes(row.ids)) == (at, len(ids), ids.tobytes())
        assert row.ids_crc32 == zlib.crc32(ids.tobytes())
        at += len(ids)


def test_no_documents(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(empty, str(tmp_path / "ids"), VOCABULARY, 1)
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0
    assert packing.pack_documents(empty, VOCABULARY).count() == 0


def test_packed_documents(spark, library):
    rows = packing.pack_documents(table(spark), VOCABULARY, end_id=1, capacity=100).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    assert len(pieces) == len(rows)
    for i, text in enumerate(TEXTS):
        ids = np.asarray(expected_ids(library, text), "<u4")
        for number, at in enumerate(range(0, len(ids), 100)):
            row = pieces.pop((i * 3, number))
            assert (row.start, row.length, row.ids_crc32) == (at, len(ids[at:at + 100]), zlib.crc32(ids[at:at + 100].tobytes()))
    assert not pieces
    check_sequences(rows, 100)


def check_sequences(rows, capacity):
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@pytest.mark.parametrize("lengths", [
    [7] * 500 + [3] * 400, [1] * 1000, [100] * 20, [51] * 9,
    np.random.RandomState(2).randint(1, 101, 3000).tolist(), np.random.RandomState(3).geometric(0.05, 3000).clip(1, 100).tolist(),
])
def test_few_sequences(spark, lengths, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_GROUP", 70)
    pieces = spark.createDataFrame([(i, 0, int(n)) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    used = check_sequences(packing.pack_pieces(pieces, 100).collect(), 100)
    # No sequence holds two pieces of more than half its length.
    assert used <= 1.02 * max(-(-sum(lengths) // 100), sum(n > 50 for n in lengths)) + 1
