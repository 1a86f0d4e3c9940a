"""Packing token sequences: exact complements first, best fit for the rest.

How many pieces there are of each length is all that decides which lengths share a sequence, and that
table has at most ``capacity`` rows for any corpus. So the driver plans over the counts, in
patterns ("a piece of 4000 with one of 96, 812 times"), and the pieces take their places in Spark.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.common import documents, slices
from wordloom.llm.tokenizing import encoder
from wordloom.sources.sinks import materialize

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Rows of one length that are numbered in one task.
ROWS_PER_GROUP = 200_000


class LengthSums:
    """Finds one, two or three available lengths with a given sum.

    Counts only ever fall, so a sum's search never has to look again at a length it has passed: each
    sum of two or three lengths keeps a pointer to its largest part still in question.
    """

    def __init__(self, counts: np.ndarray):
        self.left = counts.tolist()
        top = len(self.left)
        self.pair_part = [s // 2 for s in range(top)]
        self.triple_part = [s - 2 for s in range(top)]

    def pair(self, total: int) -> tuple[int, ...] | None:
        left, a = self.left, self.pair_part[total]
        while a > 0:
            b = total - a
            if left[a] > (a == b) and left[b]:
                self.pair_part[total] = a
                return b, a
            a -= 1
        self.pair_part[total] = 0
        return None

    def find(self, total: int) -> tuple[int, ...] | None:
        left = self.left
        if left[total]:
            return (total,)
        if found := self.pair(total):
            return found
        a = self.triple_part[total]
        passed = True
        while a > 0:
            if left[a]:
                if rest := self.pair(total - a):
                    if left[a] > rest.count(a):
                        if passed:
                            self.triple_part[total] = a
                        return a, *rest
                    passed = False  # the parts clash now, another pair may not
            a -= 1
            if passed:
                self.triple_part[total] = a
        return None


def plan_patterns(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Which lengths share a sequence: ``(copies, {length: pieces in each copy})`` per pattern.

    Each sequence begins with the longest piece left. Its gap is filled exactly by one, two or three
    lengths if any such sum is available; otherwise the longest piece that fits goes in, and the
    smaller gap is tried again. A pattern is repeated as often as the counts allow.
    """
    table = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        table[length] = n
    sums = LengthSums(table)
    left = sums.left
    patterns = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            used = {longest: 1}
            left[longest] -= 1
            gap, fit = capacity - longest, longest
            while gap:
                if parts := sums.find(gap):
                    gap = 0
                else:
                    fit = min(fit, gap)
                    while fit and not left[fit]:
                        fit -= 1
                    if not fit:
                        break
                    parts = (fit,)
                    gap -= fit
                for part in parts:
                    used[part] = used.get(part, 0) + 1
                    left[part] -= 1
            more = min(left[length] // n for length, n in used.items())
            for length, n in used.items():
                left[length] -= more * n
            patterns.append((more + 1, used))
    return patterns


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and cut documents longer than ``capacity``.

    ``piece`` counts from 0, ``start`` is the number of the document's ids before the piece and
    ``ids_crc32`` the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    end = np.asarray([end_id], "<u4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = encoder(vocabulary)
        for part in slices(batches):
            out = []
            for doc, ids in zip(part["doc_id"].to_pylist(), tok.encode(part["text"].to_pylist())):
                ids += end
                for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at:at + 4 * capacity]
                    out.append((doc, number, at // 4, len(piece) // 4, zlib.crc32(piece)))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents(docs, id_col, text_col).mapInArrow(rows, PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` there.

    ``pieces``: ``doc_id, piece, length`` and any other columns, lengths from 1 to ``capacity``.
    Pieces of one length are interchangeable: they are numbered, and a pattern takes the next
    numbers. The numbering runs in groups of bounded size, so a length that holds most of the
    corpus is spread over many tasks. The plan sent to the tasks has a few rows per length.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    keys, rows, first = [], [], 0
    taken = dict.fromkeys(counts, 0)
    for copies, used in plan_patterns(counts, capacity):
        offset = 0
        for length, n in sorted(used.items(), reverse=True):
            keys.append((length << 44) + taken[length])
            rows.append((first, offset, n))
            taken[length] += copies * n
            offset += length * n
        first += copies
    order = np.argsort(np.asarray(keys, np.int64), kind="stable")
    keys = np.asarray(keys, np.int64)[order]
    rows = np.asarray(rows, np.int64).reshape(-1, 3)[order]

    groups = max(1, -(-max(counts.values(), default=0) // ROWS_PER_GROUP))
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n")).select(
        "length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = grouped.withColumn("_row", F.row_number().over(within) - 1).join(starts, ["length", "_group"]).select(
        *pieces.columns, (F.col("_row") + F.col("_before")).alias("_number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["_number"].to_numpy()
            at = np.searchsorted(keys, (length << 44) + number, side="right") - 1
            first_id, offset, per_copy = rows[at].T
            copy, place_in_copy = np.divmod(number - (keys[at] - (length << 44)), per_copy)
            kept = batch.select([c for c in batch.schema.names if c != "_number"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(first_id + copy), pa.array(offset + place_in_copy * length)],
                [*kept.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 1, capacity: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all texts into sequences of at most ``capacity`` tokens, one row per piece.

    An empty or null text is the end token alone. The pieces are stored once, as the plan and the
    placement both read them. Output: the columns of ``token_pieces`` with ``sequence_id, offset``.
    """
    pieces = materialize(token_pieces(docs, vocabulary, end_id, capacity, id_col, text_col), "token_pieces")
    return pack_pieces(pieces, capacity)
