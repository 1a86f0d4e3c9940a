"""Byte-level ids against the library that encodes whole texts."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.errors import PythonException

from wordloom.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_ids_equal_library_and_decode_to_the_text(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "BLOCK_BYTES", 2_000)
    library = tiktoken.Encoding("texts", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    draw = random.Random(4)
    alphabet = list(" \t\n\r\x0b\x1c\x85\xa0 'sStTlLdreéÉß漢가12²½!.,-_<|>́\U0001f600") + ["  ", "'re", " the", "\n\n"]
    texts = [None, "", " ", "word " * 5000, "x" * 3000, "<|endoftext|>"]  # made up, like the random ones
    texts += ["".join(draw.choices(alphabet, k=draw.randint(0, 60))) for _ in range(1500)]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id")], "doc_id long, text string").repartition(3, "doc_id")
    rows = sorted(byte_bpe.encode_documents(docs, RANKS).collect())
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for row, text in zip(rows, texts):
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert row.decoded.decode() == (text or "")
    assert byte_bpe.encode_documents(docs.where("false"), RANKS).count() == 0


def test_rows_in_another_order_are_noticed(spark):
    """The made-up input deals its rows in a new order whenever it is read."""
    docs = spark.createDataFrame([(i, f"text {i} of {i * i}") for i in range(200)], "doc_id long, text string").repartition(1)
    moving = docs.mapInPandas(lambda parts: (p.sample(frac=1, random_state=random.SystemRandom().randrange(2**31)) for p in parts), docs.schema)
    with pytest.raises(PythonException, match="another order"):
        byte_bpe.encode_documents(moving, RANKS).collect()
