"""A toxicity score learned online: FTRL-proximal logistic regression over hashed word features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.common import documents, hand_back_memory, share_package, slices
from wordloom.llm.hashing import BYTE_VALUES, Stretches, joined, mixed, word_places

COLUMN_BITS = 24
#: Letters, digits and all bytes of other characters; A-Z are lower-cased before.
WORD_BYTES = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Most labelled rows that a model is fitted on.
SAMPLE_ROWS = 12_000
#: Text turned into features at once.
SLICE_BYTES = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """The features that count, in ascending order, and their weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """``(row, feature)`` for all words, pairs of neighbours and pairs one word apart of each text."""
    buffer, starts = joined([t.encode().translate(LOWER) for t in texts])
    begin, end = word_places(buffer, WORD_BYTES)
    words = Stretches(BYTE_VALUES[buffer]).of(begin, end)
    row = np.searchsorted(starts, begin, side="right") - 1
    rows, columns = [row], [words]
    for gap, factor in ((1, 0x9E6C63D0876A9A63), (2, 0xC2B2AE3D27D4EB4F)):
        same = row[gap:] == row[:-gap]
        rows.append(row[gap:][same])
        columns.append(mixed(words[:-gap] * np.uint64(factor) + words[gap:])[same])
    return np.concatenate(rows), (np.concatenate(columns) >> np.uint64(64 - COLUMN_BITS)).astype(np.int64)


def fit_ftrl(examples: list[tuple[np.ndarray, int]], alpha: float = 6.0, beta: float = 1.0, l1: float = 8.0,
             l2: float = 0.1, epochs: int = 3, positive_weight: float = 2.0) -> ToxicityModel:
    """Fit on ``(distinct features, label)`` in the given order.

    Every feature has its own learning rate, which falls with the gradients it has seen, and a
    weight of exactly 0 until its evidence exceeds ``l1``, so few features stay. Errors on label 1
    weigh ``positive_weight`` times as much, as it is the rarer one. No examples, or only
    one kind of label, give a model that scores every text by its bias.
    """
    # Only features that occur get a place; place 0 is the bias.
    place = np.zeros(1 << COLUMN_BITS, np.int32)
    for found, _ in examples:
        place[found] = 1
    known = np.flatnonzero(place)
    place[known] = np.arange(1, len(known) + 1, dtype=np.int32)
    z, n = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for _ in range(epochs):
        for found, label in examples:
            at = np.append(place[found], 0)
            zi, ni = z[at], n[at]
            root = np.sqrt(ni)
            free = np.append(np.full(len(found), l1), 0.0)
            w = np.where(np.abs(zi) > free, (np.sign(zi) * free - zi) / ((beta + root) / alpha + l2), 0.0)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            error *= positive_weight if label else 1.0
            z[at] = zi + error - (np.sqrt(ni + error * error) - root) / alpha * w
            n[at] = ni + error * error
    kept = np.append(0, np.flatnonzero(np.abs(z[1:]) > l1) + 1)
    free = np.append(0.0, np.full(len(kept) - 1, l1))
    w = (np.sign(z[kept]) * free - z[kept]) / ((beta + np.sqrt(n[kept])) / alpha + l2)
    return ToxicityModel(known[kept[1:] - 1], w[1:], float(w[0]))


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit a model on at most ``sample_rows`` labelled documents, drawn by a hash of their ids.

    Labels other than 0 and 1 are ignored. The texts of the sample become features in Spark, one task
    then fits the model and returns the few weights that are not 0.
    """
    drawn = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "id is not null and label in (0, 1)").orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    texts = documents(docs, id_col, text_col).join(F.broadcast(drawn), F.col("doc_id") == F.col("id"))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE_BYTES):
            row, column = features(part["text"].to_pylist())
            pairs = np.unique((row << COLUMN_BITS) + column)
            cuts = np.searchsorted(pairs >> COLUMN_BITS, np.arange(part.num_rows + 1))
            found = (pairs & ((1 << COLUMN_BITS) - 1)).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["label"], pa.array([found[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())],
                ["doc_id", "label", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.frombuffer(x.as_buffer(), "<u4"), y) for b in batches for x, y in zip(b["features"], b["label"].to_pylist())]
        model = fit_ftrl(rows)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(model.features, -1)), pa.array(np.append(model.weights, model.bias))],
                                         ["feature", "weight"])

    sample = texts.select("doc_id", "text", "label").mapInArrow(prepare, "doc_id long, label int, features binary")
    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    found = sorted((r["feature"], r["weight"]) for r in ordered.mapInArrow(fit, "feature long, weight double").collect())
    return ToxicityModel(np.array([f for f, _ in found[1:]], np.int64), np.array([w for _, w in found[1:]]),
                         found[0][1] if found else 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``out_col``; null texts score as empty ones."""
    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = np.zeros(1 << COLUMN_BITS, bool)
        known[model.features] = True
        for texts in parts:
            sums = np.full(len(texts), model.bias)
            start = 0
            while start < len(texts):
                stop, size = start, 0
                while stop < len(texts) and (stop == start or size < SLICE_BYTES):
                    size += len(texts.iloc[stop])
                    stop += 1
                row, column = features(texts.iloc[start:stop].tolist())
                hit = known[column]
                pairs = np.unique((row[hit] << COLUMN_BITS) + column[hit])
                weights = model.weights[np.searchsorted(model.features, pairs & ((1 << COLUMN_BITS) - 1))]
                sums[start:stop] += np.bincount(pairs >> COLUMN_BITS, weights, stop - start)
                start = stop
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))))
        hand_back_memory()

    return share_package(docs).withColumn(out_col, score(F.coalesce(F.col(text_col), F.lit(""))))
