"""Removing passages of words that an earlier document already holds."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.common import slices
from wordloom.llm.repeats import by_document, covered, hashed_documents, repeated_runs, window_digests, word_units

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def drop_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of words that also begins in a document with a smaller id.

    Words are runs of anything but space and tab to carriage return. Windows are judged on the input,
    overlapping ones merge into maximal intervals. Texts shorter than ``window`` words keep all of
    them; a null text has none. Rows that share an id count as one document in the comparison, but
    each loses only its own repeated passages. Output: ``doc_id, n_words, n_removed, kept``, the
    kept words joined by single spaces.

    Rabin-Karp hashes of the windows are counted in Spark. Windows that cannot repeat, or that
    repeat together with all their neighbours, are settled in whole runs before.
    """
    texts = hashed_documents(docs, id_col, text_col)
    runs = repeated_runs(texts, word_units, window, gram=window // 3 or 1)
    earlier = runs.where("doc_id > first.doc_id").select(
        "doc_id", "text_hash", F.struct("start", (F.col("start") + F.col("windows") + (window - 1)).alias("stop")).alias("span"))
    open_runs = runs.where("doc_id = first.doc_id and forms > 1")
    windows = window_digests(texts, open_runs, word_units, window)
    least = windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    found = windows.join(least, ["h1", "h2"]).where("doc_id > first").select(
        "doc_id", "text_hash", F.struct("start", (F.col("start") + window).alias("stop")).alias("span"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for doc, text, spans in zip(*(part[c].to_pylist() for c in ("doc_id", "text", "span"))):
                words = WORD.findall(text)
                kept = words
                if spans:
                    gone = covered([s for s in spans if s["stop"] <= len(words)], len(words))
                    kept = [words[i] for i in np.flatnonzero(~gone).tolist()]
                rows.append((doc, len(words), len(words) - len(kept), " ".join(kept)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                ["doc_id", "n_words", "n_removed", "kept"])

    return by_document(texts, earlier.unionByName(found), "span").select("doc_id", "text", "span").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")
