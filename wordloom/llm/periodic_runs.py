"""Finding text that repeats itself over and over: runs of words with a fixed period.

A run is a stretch of words in which every word equals the one ``period`` words before it. Short periods are
found by comparing the words with themselves at each lag. For longer ones that would cost too much,
so for each scale (periods up to 32, 64, 128 words and so on) the text is thinned out: of all groups of neighbouring
words, only the one with the least hash in each window counts. Inside a run these minima come back after
exactly one period. Two equal minima in a row at such a distance are therefore a seed, around which the words
are compared at that lag.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.common import documents, slices
from wordloom.llm.hashing import Stretches, mixed

#: Periods up to this one are looked for directly.
SHORT_PERIOD = 16
SLICE_BYTES = 2_000_000

RUNS = "array<struct<start:long,length:long,period:long>>"


def equal_stretches(values: np.ndarray, lag: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of at least ``least`` values that equal those ``lag`` later begin and end."""
    equal = np.flatnonzero(values[:-lag] == values[lag:])
    if len(equal) < least:
        return (np.empty(0, np.int64),) * 2
    breaks = np.flatnonzero(np.diff(equal) > 1)
    begin, end = equal[np.append(0, breaks + 1)], equal[np.append(breaks, len(equal) - 1)] + 1
    long = end - begin >= least
    return begin[long], end[long]


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """The places that hold the least hash of any ``width`` neighbours, the first of equal ones; ascending."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    ranked = np.full(-(-len(hashes) // width) * width, ~np.uint64(0))
    ranked[:len(hashes)] = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    ranked = ranked.reshape(-1, width)
    ahead = np.minimum.accumulate(ranked[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(ranked, axis=1).ravel()
    least = (np.minimum(ahead[:n], behind[width - 1:width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return least[np.append(True, least[1:] != least[:-1])]


def seeded_stretches(values: np.ndarray, longest: int, repeats: int) -> Iterator[tuple[int, int, int]]:
    """``(begin, end, lag)`` as ``equal_stretches`` finds them, for all lags over half of ``longest`` up to it.

    Groups of ``longest`` words are unique within a period, and a window with its copy one period later fits
    into any run of four periods. So every such run has seeds, none farther from the next than a window.
    """
    width = longest // 2
    groups = Stretches(mixed(values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))).every(longest)
    places = window_minima(groups, width)
    order = places[np.argsort(groups[places], kind="stable")]
    lags = np.diff(order)
    seeds = (groups[order[1:]] == groups[order[:-1]]) & (lags > width) & (lags <= longest)
    at, lags = order[:-1][seeds], lags[seeds]
    order = np.lexsort((at, lags))
    at, lags = at[order], lags[order]
    apart = np.flatnonzero((np.diff(lags) != 0) | (np.diff(at) > longest + 2 * width))
    for first, last in zip(np.append(0, apart + 1)[:len(at)].tolist(), np.append(apart, len(at) - 1)[:len(at)].tolist()):
        lag, low = int(lags[first]), max(0, int(at[first]) - width)
        begin, end = equal_stretches(values[low:int(at[last]) + longest + width + 1 + lag], lag, (repeats - 1) * lag)
        yield from ((low + b, low + e, lag) for b, e in zip(begin.tolist(), end.tolist()))


def prime_factors(n: int) -> list[int]:
    found, factor = [], 2
    while factor * factor <= n:
        if n % factor == 0:
            found.append(factor)
            while n % factor == 0:
                n //= factor
        factor += 1
    return found + [n] * (n > 1)


def find_runs(values: np.ndarray, lengths: np.ndarray, min_length: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in texts that lie one after the other, by start and then period.

    ``values`` are numbers of words; one more value, which occurs nowhere else, ends each text.
    ``lengths`` counts them without it.
    """
    found = [(b, e, lag) for lag in range(1, min(SHORT_PERIOD, int(lengths.max(initial=0))) + 1)
             for b, e in zip(*(x.tolist() for x in equal_stretches(values, lag, max(min_length, repeats * lag) - lag)))]
    owner, longest = np.repeat(np.arange(len(lengths)), lengths + 1), 2 * SHORT_PERIOD
    while (enough := lengths > repeats * (longest // 2)).any():
        places = np.flatnonzero(enough[owner])
        found += [(int(places[b]), int(places[b]) + e - b, lag) for b, e, lag in seeded_stretches(values[places], longest, repeats)
                  if e - b + lag >= min_length]
        longest *= 2
    runs = set()
    for begin, end, lag in found:
        shorter = (lag // factor for factor in prime_factors(lag))
        if not any(np.array_equal(values[begin:end + lag - s], values[begin + s:end + lag]) for s in shorter):
            runs.add((begin, end - begin + lag, lag))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def periodic_runs(docs: DataFrame, min_length: int = 6, repeats: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every text, and the text with each run cut down to its first period.

    Words are runs of anything but space and tab to carriage return. A run is a stretch of words with smallest period
    ``period`` that is at least ``min_length`` words and ``repeats`` (4 or more) periods long and that no neighbouring word extends.

    Output: ``doc_id, n_words``; ``runs`` as structs of ``start`` (word number from 0), ``length`` and ``period``, by start, then
    period; ``strongest``, the run with the most periods (of equal ones the first, then the shorter period; null if there is
    none); and ``kept``, the words that no run holds after its first period, joined by single spaces. A null
    text has no words. Whole texts are compared, each within one task, which takes some twenty times a text's size.
    """
    if repeats < 4:
        raise ValueError("seeds are only certain for runs of four periods or more")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        struct = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
        for part in slices(batches, SLICE_BYTES):
            texts = [t.encode().split() for t in part["text"].to_pylist()]
            numbers = {w: i for i, w in enumerate(set().union(*texts))}
            lengths = np.array([len(t) for t in texts], np.int64)
            ends = np.cumsum(lengths + 1) - 1
            values = np.empty(int(ends[-1]) + 1, np.int64)
            inside = np.ones(len(values), bool)
            inside[ends] = False
            values[ends] = -1 - np.arange(len(ends))
            values[inside] = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(lengths.sum()))
            runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            starts = ends - lengths
            for start, length, period in find_runs(values, lengths, min_length, repeats):
                owner = int(np.searchsorted(ends, start))
                runs[owner].append((start - int(starts[owner]), length, period))
            strongest, kept = [], []
            for words, found in zip(texts, runs):
                strongest.append(max(found, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None))
                if found:
                    steps = np.zeros(len(words) + 1, np.int64)
                    for start, length, period in found:
                        steps[start + period] += 1
                        steps[start + length] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]
                kept.append(b" ".join(words).decode())

            def structs(rows: list) -> list:
                return [r and dict(zip(("start", "length", "period"), r)) for r in rows]

            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(lengths), pa.array([structs(r) for r in runs], pa.list_(struct)),
                 pa.array(structs(strongest), struct), pa.array(kept, pa.string())], ["doc_id", "n_words", "runs", "strongest", "kept"])

    return documents(docs, id_col, text_col).mapInArrow(
        find, f"doc_id long, n_words long, runs {RUNS}, strongest struct<start:long,length:long,period:long>, kept string")


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its strongest run and digests of all runs and of the text without repeats.

    ``exponent_milli`` is the strongest run's length in thousandths of its period, rounded down. ``runs_sha256`` covers a line
    ``start,length,period`` per run.
    """
    line = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(line, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("collapsed_sha256"))
