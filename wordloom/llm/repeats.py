"""Finding where texts repeat: the search that repeated passages of bytes and of words share.

A text is a row of units (bytes or words) and a window is ``window`` of them in a row. Equal windows must
meet to be found, but shipping every window would move each text many times over. So each window is
represented by its anchor, the group of ``gram`` units with the smallest hash inside it: equal windows
have equal anchors, and neighbouring windows mostly share theirs. A run is a stretch of neighbouring
windows with one anchor, and a run whose anchor occurs nowhere else holds no repeated window. Runs
with equal text are settled together; only those that share an anchor but differ are looked at again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.common import documents, slices
from wordloom.llm.hashing import BASES, BYTE_VALUES, Stretches, joined, word_places
from wordloom.sources.sinks import materialize

#: Every byte but space and tab to carriage return belongs to a word.
WORD_BYTES = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
HALF = np.uint64(32)
LOW = np.uint64(0xFFFFFFFF)
#: Text hashed at once; the hashes take about 80 times as much memory.
SLICE_BYTES = 500_000
#: Units hashed at once: a longer text is hashed in parts that overlap by a window.
PART_UNITS = 1_000_000

Units = Callable[[list[str], int], tuple[np.ndarray, np.ndarray]]


def byte_units(texts: list[str], base: int = BASES[0]) -> tuple[np.ndarray, np.ndarray]:
    """A number per byte of all texts (one more ends each text), and where each text begins."""
    buffer, starts = joined([t.encode() for t in texts])
    return BYTE_VALUES[buffer], starts


def word_units(texts: list[str], base: int = BASES[0]) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of all texts (0 ends each text), and where each text begins."""
    buffer, ends = joined([t.encode() for t in texts])
    begin, end = word_places(buffer, WORD_BYTES)
    before = np.searchsorted(begin, ends)
    words, first = np.empty(len(begin), np.uint64), 0
    while first < len(begin):
        low = begin[first]
        last = max(first + 1, int(np.searchsorted(end, low + PART_UNITS)))
        words[first:last] = Stretches(BYTE_VALUES[buffer[low:end[last - 1]]], base).of(begin[first:last] - low, end[first:last] - low)
        first = last
    return np.insert(words, before[1:], 0), before + np.arange(len(ends))


def window_runs(values: np.ndarray, starts: np.ndarray, window: int, gram: int, part: int = PART_UNITS) -> tuple[np.ndarray, ...]:
    """``(text, start, windows, key, digest, digest2)`` of all runs of windows with one anchor.

    ``start`` is the first window's place in its text, ``key`` the anchor's hash; the digests are two independent hashes of
    all units the run covers. Of equal hashes the first in the window counts. Runs end after ``part`` units
    at the latest; where one is cut makes no difference to which windows are found to repeat.
    """
    found = [_part_runs(values[low:low + part + window - 1], starts - low, window, gram) for low in range(0, max(len(values), 1), part)]
    return found[0] if len(found) == 1 else tuple(np.concatenate(c) for c in zip(*found))


def _part_runs(values: np.ndarray, starts: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """The runs of ``window_runs`` within ``values``; texts may begin before them and end after them."""
    stretches = Stretches(values)
    grams = stretches.every(gram)
    span, n = window - gram + 1, len(values) - window + 1
    if n <= 0:
        return tuple(np.empty(0, np.int64) for _ in range(3)) + (np.empty(0, np.uint64),) * 3
    ranked = np.full(-(-len(grams) // span) * span, ~np.uint64(0))
    ranked[:len(grams)] = (grams >> HALF << HALF) | np.arange(len(grams), dtype=np.uint64)
    ranked = ranked.reshape(-1, span)
    ahead = np.minimum.accumulate(ranked[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(ranked, axis=1).ravel()
    anchor = (np.minimum(ahead[:n], behind[span - 1:span - 1 + n]) & LOW).astype(np.int64)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(np.clip(starts, 0, len(values))))[:n]
    inside = np.arange(n) + window < starts[text + 1]  # the last unit only ends the text
    opens = inside & np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]))
    closes = np.flatnonzero(opens | ~inside)
    first = np.flatnonzero(opens)
    after = np.append(closes, n)[np.searchsorted(closes, first, side="right")]
    return (text[first], first - starts[text[first]], after - first, grams[anchor[first]],
            stretches.of(first, after + window - 1), Stretches(values, BASES[1]).of(first, after + window - 1))


def digests_at(values: np.ndarray, at: np.ndarray, window: int, base: int, part: int = PART_UNITS) -> np.ndarray:
    """The hashes of the windows that begin at the places ``at``."""
    found = np.empty(len(at), np.uint64)
    for low in range(0, len(values), part):
        here = np.flatnonzero((at >= low) & (at < low + part))
        if len(here):
            found[here] = Stretches(values[low:low + part + window - 1], base).every(window)[at[here] - low]
    return found


def hashed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text, text_hash``: places in a text are tied to its id and its hash, as rows may share an id."""
    return documents(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))


def runs_of_batches(batches: Iterator[pa.RecordBatch], units: Units, window: int, gram: int) -> Iterator[pa.RecordBatch]:
    """All runs of the texts in ``batches`` (``doc_id, text, text_hash``), with memory for a small part of the texts at a time."""
    for part in slices(batches, SLICE_BYTES):
        text, start, windows, key, *digests = window_runs(*units(part["text"].to_pylist(), BASES[0]), window, gram)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(h.view(np.int64)) for h in (key, *digests)), part["doc_id"].take(pa.array(text)),
             part["text_hash"].take(pa.array(text)), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))],
            ["key", "digest", "digest2", "doc_id", "text_hash", "start", "windows"])


def repeated_runs(docs: DataFrame, units: Units, window: int, gram: int) -> DataFrame:
    """The runs whose anchor occurs more than once, stored as a table.

    ``docs``: as from ``hashed_documents``. ``key, digest, digest2, doc_id, text_hash, start, windows`` name the run;
    ``copies`` counts the runs with the same text, ``first`` is the least ``(doc_id, text_hash, start)`` among them, and ``forms`` counts the different
    texts around the anchor. Counting is done on partial sums, so a passage that half of the corpus
    shares never meets in one task.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return runs_of_batches(batches, units, window, gram)

    runs = docs.mapInArrow(find, "key long, digest long, digest2 long, doc_id long, text_hash long, start int, windows int")
    # Each total is stored before it is joined back: Spark can then split a join at a frequent anchor.
    shared = materialize(runs.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "shared_anchors")
    found = materialize(runs.join(shared, "key"), "anchored_runs")
    texts = materialize(found.groupBy("key", "digest", "digest2").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_hash", "start")).alias("first")), "run_texts")
    forms = materialize(texts.groupBy("key").agg(F.count("*").alias("forms")), "anchor_forms")
    settled = materialize(texts.join(forms, "key"), "settled_texts")
    return materialize(found.join(settled, ["key", "digest", "digest2"]), "repeated_runs")


def by_document(docs: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """``docs`` with all structs in ``column`` that ``rows`` hold for a document's text (null if none).

    The texts are partitioned by id and hash in the same way each time, so that within one query
    Spark shuffles them once and reuses the exchange.
    """
    lists = rows.groupBy("doc_id", "text_hash").agg(F.collect_list(column).alias(column))
    return docs.repartition("doc_id", "text_hash").join(lists, ["doc_id", "text_hash"], "left")


def window_digests(docs: DataFrame, runs: DataFrame, units: Units, window: int) -> DataFrame:
    """``doc_id, text_hash, start, h1, h2`` of every window in the given runs (``doc_id, text_hash, start, windows``)."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE_BYTES):
            texts = part["text"].to_pylist()
            lists = part["run"]
            flat = lists.flatten()
            text = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            begin, count = (flat.field(c).to_numpy().astype(np.int64) for c in ("start", "windows"))
            place = np.repeat(begin - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
            text = np.repeat(text, count)
            hashes = []
            for base in BASES:
                values, starts = units(texts, base)
                hashes.append(digests_at(values, starts[text] + place, window, base))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(text)), part["text_hash"].take(pa.array(text)), pa.array(place.astype(np.int32)),
                 *(pa.array(h.view(np.int64)) for h in hashes)], ["doc_id", "text_hash", "start", "h1", "h2"])

    asked = by_document(docs, runs.select("doc_id", "text_hash", F.struct("start", "windows").alias("run")), "run")
    return asked.where("run is not null").select("doc_id", "text_hash", "text", "run").mapInArrow(
        digests, "doc_id long, text_hash long, start int, h1 long, h2 long")


def covered(spans: list[dict], length: int) -> np.ndarray:
    """Which of ``length`` units lie in any of the spans (``start, stop``)."""
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, [s["start"] for s in spans], 1)
    np.add.at(steps, [s["stop"] for s in spans], -1)
    return np.cumsum(steps[:-1]) > 0
