"""Removing byte strings that occur more than once, wherever they stand, with suffix arrays.

Runs of windows that share an anchor but not their text (see ``repeats``) are cut out of the documents and
meet by anchor. There, eight neighbouring windows at a time share a long core. Where a core occurs
twice, the text around it is written as seven bytes, one symbol for the core, and seven bytes: a
window is then any eight symbols that hold the core. A suffix array over these short texts puts equal
windows side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.common import slices
from wordloom.llm.hashing import BYTE_VALUES, Stretches, mixed
from wordloom.llm.repeats import SLICE_BYTES, by_document, byte_units, covered, hashed_documents, repeated_runs, window_digests
from wordloom.llm.suffix_array import suffix_array

#: Windows that share a core, and the symbols of a core with its surroundings and an end mark.
NEAR = 8
ROW = 2 * NEAR
END = 1
#: An anchor with more different texts around it than this is settled by counting its windows in Spark.
MOST_FORMS = 10_000
#: Symbols sorted at once; whole cores stay together.
SORTED_SYMBOLS = 100_000


def repeated_starts(texts: list[bytes], keys: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, start)`` of the windows that occur more than once in texts that share their anchor.

    Each text is a run of windows whose common anchor has the hash ``keys[i]``. Only windows of
    texts with the same key are compared.
    """
    lengths = np.array([len(t) for t in texts])
    begin = np.cumsum(lengths) - lengths
    buffer = np.frombuffer(b"".join(texts), np.uint8)
    stretches = Stretches(BYTE_VALUES[buffer])
    grams = stretches.every(gram)
    owner = np.repeat(np.arange(len(texts)), lengths)
    hits = np.flatnonzero(grams == keys[owner[:len(grams)]])
    anchor = hits[np.searchsorted(hits, begin)]  # the first in each text
    # Groups of NEAR windows at the same distance from the anchor.
    low = (begin - anchor) // NEAR
    count = (begin + lengths - window - anchor) // NEAR - low + 1
    text = np.repeat(np.arange(len(texts)), count)
    group = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[text]
    at = anchor[text] + NEAR * group
    core = mixed(stretches.of(at + NEAR - 1, at + window) + keys[text])
    _, symbol, times = np.unique(core, return_inverse=True, return_counts=True)
    shared = times[symbol] > 1
    text, at, symbol = text[shared], at[shared], symbol[shared]

    rows = np.full((len(text), ROW), END, np.int64)
    for column in range(NEAR - 1):
        for place, offset in ((column, column), (NEAR + column, window + column)):
            byte = at + offset
            inside = (byte >= begin[text]) & (byte < (begin + lengths)[text])
            rows[inside, place] = buffer[byte[inside]].astype(np.int64) + 2
    rows[:, NEAR - 1] = symbol + 258
    packed = np.ascontiguousarray(rows[:, [NEAR - 1, *range(NEAR - 1), *range(NEAR, ROW)]].astype(">i4")).view(f"S{4 * ROW}").ravel()
    _, one, same, times = np.unique(packed, return_index=True, return_inverse=True, return_counts=True)
    distinct = rows[one]  # in order of their cores
    repeats = np.repeat(times > 1, ROW)
    cores = np.flatnonzero(np.append(True, distinct[1:, NEAR - 1] != distinct[:-1, NEAR - 1])) if len(distinct) else []
    start = 0
    for stop in [*cores[1:], len(distinct)]:
        if stop < len(distinct) and (stop - start) * ROW < SORTED_SYMBOLS or stop == start:
            continue
        symbols = distinct[start:stop].ravel()
        _, ranks = np.unique(symbols, return_inverse=True)
        order = np.asarray(suffix_array((ranks + 1).tolist()))
        padded = np.append(symbols, np.zeros(NEAR, np.int64))
        equal = np.ones(len(order) - 1, bool)
        for ahead in range(NEAR):
            equal &= padded[order[1:] + ahead] == padded[order[:-1] + ahead]
        repeats[start * ROW + order[1:][equal]] = True
        repeats[start * ROW + order[:-1][equal]] = True
        start = stop
    found = repeats.reshape(-1, ROW)[same, :NEAR]
    row, step = np.nonzero(found)
    text, place = text[row], at[row] + step
    valid = (place >= begin[text]) & (place + window <= (begin + lengths)[text])
    return text[valid], (place - begin[text])[valid]


def _cut_runs(docs: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """The bytes of runs (``doc_id, text_hash, start, windows, key, copies``), taken from their documents."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for doc, text_hash, text, wanted in zip(*(part[c].to_pylist() for c in ("doc_id", "text_hash", "text", "run"))):
                raw = text.encode()
                rows += [(r["key"], doc, text_hash, r["start"], r["copies"] == 1, raw[r["start"]:r["start"] + r["windows"] + window - 1])
                         for r in wanted]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["key", "doc_id", "text_hash", "start", "single", "run"])

    asked = by_document(docs, runs.select("doc_id", "text_hash", F.struct("start", "windows", "key", "copies").alias("run")), "run")
    return asked.where("run is not null").select("doc_id", "text_hash", "text", "run").mapInArrow(
        cut, "key long, doc_id long, text_hash long, start int, single boolean, run binary")


def _compare_runs(runs: DataFrame, window: int, gram: int) -> DataFrame:
    """``doc_id, text_hash, span`` for the repeated windows of runs that meet by anchor."""
    def compare(rows: pa.Table) -> pa.RecordBatch:
        text, start = repeated_starts(rows["run"].to_pylist(), rows["key"].to_numpy().view(np.uint64), window, gram)
        single = rows["single"].to_numpy()[text]  # the others are removed as a whole
        order = np.lexsort((start[single], text[single]))
        text, start = text[single][order], start[single][order]
        opens = np.append(len(text) > 0, (text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1))
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(text))[:len(first)] - 1
        base = rows["start"].to_numpy()[text[first]]
        span = pa.StructArray.from_arrays([pa.array((base + start[first]).astype(np.int32)),
                                           pa.array((base + start[last] + window).astype(np.int32))], ["start", "stop"])
        owner = [pa.array(rows[c].to_numpy()[text[first]]) for c in ("doc_id", "text_hash")]
        return pa.RecordBatch.from_arrays([*owner, span], ["doc_id", "text_hash", "span"])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in slices(batches, SLICE_BYTES):
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            key = rows["key"].to_numpy()
            closed = np.flatnonzero(key != key[-1])
            last = int(closed[-1]) + 1 if len(closed) else 0
            if last:
                yield compare(rows.slice(0, last))
            rest = rows.slice(last)
        if rest is not None:
            yield compare(rest)

    return runs.repartition("key").sortWithinPartitions("key").mapInArrow(
        stream, "doc_id long, text_hash long, span struct<start:int,stop:int>")


def drop_repeated_text(docs: DataFrame, window: int = 200, id_col: str = "doc_id", text_col: str = "text",
                       as_text: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``window`` bytes that also starts somewhere else.

    Texts are read as UTF-8 bytes, null as empty; matches lie within one document each, but may lie
    in the same one and overlap. All strings are judged on the input, so every copy goes. Rows that
    share an id are judged one by one. Output: ``doc_id, n_bytes,
    n_removed, n_spans`` (maximal removed stretches) and ``kept``, the remaining bytes; a cut may fall
    within a character. With ``as_text``, ``kept`` is a string without what is left of such characters, and
    ``text_hash`` (XXH64 of the text given) tells rows that share an id apart.
    """
    texts = hashed_documents(docs, id_col, text_col)
    gram = max(1, window // 3)
    runs = repeated_runs(texts, byte_units, window, gram)
    span = F.struct("start", (F.col("start") + F.col("windows") + (window - 1)).alias("stop")).alias("span")
    whole = runs.where("copies > 1").select("doc_id", "text_hash", span)
    one_each = runs.where("forms > 1 and doc_id = first.doc_id and text_hash = first.text_hash and start = first.start")
    compared = _compare_runs(_cut_runs(texts, one_each.where(F.col("forms") <= MOST_FORMS), window), window, gram)
    windows = window_digests(texts, one_each.where(F.col("forms") > MOST_FORMS), byte_units, window)
    often = windows.groupBy("h1", "h2").agg(F.count("*").alias("n")).where("n > 1")
    counted = windows.join(often, ["h1", "h2"]).select(
        "doc_id", "text_hash", F.struct("start", (F.col("start") + window).alias("stop")).alias("span"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for doc, text, spans in zip(*(part[c].to_pylist() for c in ("doc_id", "text", "span"))):
                raw, removed, pieces = text.encode(), 0, 0
                kept = raw
                if spans:
                    gone = covered([s for s in spans if s["stop"] <= len(raw)], len(raw))
                    removed, pieces = int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum())
                    kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                rows.append((doc, len(raw), removed, pieces, kept.decode(errors="ignore") if as_text else kept))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string() if as_text else pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(columns + [part["text_hash"]] * as_text,
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"] + ["text_hash"] * as_text)

    every = whole.unionByName(compared).unionByName(counted)
    schema = f"doc_id long, n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}"
    return by_document(texts, every, "span").select("doc_id", "text_hash", "text", "span").mapInArrow(
        cut, schema + ", text_hash long" * as_text)
