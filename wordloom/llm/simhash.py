"""Near copies by SimHash: fingerprints that differ in a few bits, found by covering masks."""

from __future__ import annotations

import itertools
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.common import documents, slices
from wordloom.operators.graph import connected_components
from wordloom.sources.sinks import materialize

BITS = 64
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Buckets up to this size are compared row against row, larger ones by looking up every near value.
COMPARED = 4_000


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, as an unsigned 64-bit number.

    A-Z are lower-cased; words are runs of anything but space and tab to carriage return. Each
    shingle, repeats included, is joined by single spaces and hashed by XXH64. A bit is set if it
    is set in more than half of the hashes. Shorter texts have one shingle, a text without words has
    fingerprint 0.
    """
    words = WORD.findall(text.encode().translate(LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts, n = [0, *ends], max(1, len(words) - shingle_words + 1)
    hash64, view = xxhash.xxh64_intdigest, memoryview(joined)
    hashes = np.fromiter((hash64(view[a:b - 1], seed) for a, b in zip(starts[:n], ends[-n:])), "<u8", n)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):
        planes = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        counts += planes.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = np.asarray([fingerprint(t, shingle_words) for t in part["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return documents(docs, id_col, text_col).mapInArrow(rows, "doc_id long, fingerprint long")


def covering_masks(radius: int, seed: int = 5) -> list[int]:
    """Masks of which at least one misses any ``radius`` chosen bits.

    Every bit gets a random vector of ``radius + 1`` bits, and each non-zero vector ``v`` of that
    length gives the mask of the bits whose vector has an odd product with ``v``. Any ``radius``
    vectors leave some ``v`` with even products throughout, so two fingerprints that differ in these
    bits agree under its mask: no pair within the radius is missed.
    """
    draw = random.Random(seed)
    vectors = [draw.randrange(1, 2 ** (radius + 1)) for _ in range(BITS)]
    return [sum(1 << bit for bit, vector in enumerate(vectors) if (vector & v).bit_count() % 2)
            for v in range(1, 2 ** (radius + 1))]


def near_pairs(values: np.ndarray, mask: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of links that connect all of ``values`` within ``radius`` bits of each other.

    ``values`` are distinct and agree under ``mask``. Each value is linked with all near ones that
    come after it; large buckets look up every value that differs in few of the free bits, so the
    work grows with the bucket and not with its square.
    """
    if len(values) <= COMPARED:
        start, rows = 0, 16
        while start < len(values) - 1:
            a, b = np.nonzero(np.bitwise_count(values[start:start + rows, None] ^ values[start + 1:]) <= radius)
            later = b >= a
            yield a[later] + start, b[later] + start + 1
            start, rows = start + rows, min(2 * rows, 1_000)
        return
    order = np.argsort(values)
    ordered = values[order]
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    for size in range(1, radius + 1):
        for bits in itertools.combinations(free, size):
            other = ordered ^ np.uint64(sum(1 << b for b in bits))
            at = np.minimum(np.searchsorted(ordered, other), len(ordered) - 1)
            found = np.flatnonzero((ordered[at] == other) & (other > ordered))
            yield order[found], order[at[found]]


def _forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """Of all pairs, those that connect something new: fewer than ``n``."""
    root, kept = np.arange(n), []
    for a, b in pairs:
        while (root[root] != root).any():
            root = root[root]
        new = root[a] != root[b]
        for x, y in zip(a[new].tolist(), b[new].tolist()):
            i, j = x, y
            while root[i] != i:
                i = root[i]
            while root[j] != j:
                j = root[j]
            if i != j:
                root[max(i, j)] = min(i, j)
                kept.append((x, y))
    return kept


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links ``a, b`` that connect distinct fingerprints within ``radius`` bits.

    ``prints``: ``node, fingerprint``, both distinct. Rows with the same masked bits meet in one
    bucket per mask; a bucket gives fewer links than it has rows, and all that it connects.
    """
    masks = covering_masks(radius)

    def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for number, mask in enumerate(masks):
                key = values & np.uint64(mask).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(values), number, np.int32)), pa.array(key), batch["node"], batch["fingerprint"]],
                    ["mask", "key", "node", "fingerprint"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            if rows.num_rows:
                mask, key = rows["mask"].to_numpy(), rows["key"].to_numpy()
                closed = np.flatnonzero((mask != mask[-1]) | (key != key[-1]))
                last = int(closed[-1]) + 1 if len(closed) else 0
                yield _bucket_links(rows.slice(0, last), masks, radius)
                rest = rows.slice(last)
        if rest is not None and rest.num_rows:
            yield _bucket_links(rest, masks, radius)

    return (prints.mapInArrow(tables, "mask int, key long, node long, fingerprint long")
            .repartition("mask", "key").sortWithinPartitions("mask", "key")
            .mapInArrow(links, "a long, b long"))


def _bucket_links(rows: pa.Table, masks: list[int], radius: int) -> pa.RecordBatch:
    """The links of whole buckets, which lie one after the other."""
    mask, key, node, value = (rows[c].to_numpy() for c in ("mask", "key", "node", "fingerprint"))
    starts = np.flatnonzero(np.append(len(mask) > 0, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])))
    ends = np.append(starts[1:], len(mask))
    found = [np.empty((0, 2), np.int64)]
    for start, end in zip(*(x[ends - starts > 1].tolist() for x in (starts, ends))):
        near = _forest(end - start, near_pairs(value[start:end].view(np.uint64), masks[mask[start]], radius))
        if near:
            found.append(node[start:end][np.asarray(near)])
    a, b = np.concatenate(found).T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_copies(docs: DataFrame, shingle_words: int = 3, radius: int = 3,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Output: ``doc_id, fingerprint`` (16 hex digits), ``component_id``, the smallest id of the group.
    Documents with the same fingerprint are one node of the search, so copies cost nothing there.
    Texts without words share fingerprint 0 and are linked like any other.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprint_nodes")
    groups = connected_components(materialize(fingerprint_links(nodes, radius), "fingerprint_links"))
    labels = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
