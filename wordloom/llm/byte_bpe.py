"""Byte-level BPE over a corpus: each distinct word is encoded once, wherever it stands.

Texts are split by the vocabulary's pattern in blocks, and a block keeps its words as numbers in a dictionary of
its own. The dictionaries are dealt out by word, so that all blocks' copies of a word reach one task, which
encodes it once. The ids go back to their block, and the block's numbers put them in the order
of the text. Decoding looks the ids up in the table of token bytes.
"""

from __future__ import annotations

import base64
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wordloom.llm.common import documents, slices

#: The split pattern of the vocabulary files: contractions, then words, numbers and signs with the space before them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 32_000_000
#: Words that an encoding task remembers; beyond it forgets them all and goes on.
KNOWN_WORDS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (base64 token and rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def token_bytes(path: str) -> dict[int, bytes]:
    """The bytes of each rank; a worker reads the file once."""
    return {rank: token for token, rank in read_ranks(path).items()}


def splitter(pattern: str):
    """Cuts a text into the matches of ``pattern``, with white space as Unicode defines it."""
    return regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall


def pack_lists(lists: list[bytes]) -> bytes:
    """Byte strings in one compressed value."""
    sizes = np.fromiter(map(len, lists), "<u4", len(lists))
    return zstandard.compress(np.asarray([len(lists)], "<u4").tobytes() + sizes.tobytes() + b"".join(lists), 3)


def unpack_lists(packed: bytes) -> list[bytes]:
    raw = zstandard.decompress(packed)
    n = int(np.frombuffer(raw, "<u4", 1)[0])
    ends = np.cumsum(np.frombuffer(raw, "<u4", n, 4), dtype=np.int64) + 4 + 4 * n
    starts = [4 + 4 * n, *ends.tolist()]
    return [raw[a:b] for a, b in zip(starts, starts[1:])]


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compressed numbers, all lowest bytes first, as the high ones are mostly 0."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 3)


def unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def words_checksum(words: Iterable[str]) -> int:
    """A checksum that depends on the words and on their order."""
    return xxhash.xxh64_intdigest("\x00".join(words).encode()) >> 1


def _blocks(batches: Iterator[pa.RecordBatch], pattern: str) -> Iterator[tuple[int, dict[str, int], list[tuple[int, np.ndarray]]]]:
    """``(block, word numbers, [(doc_id, numbers of its words)])`` for about ``BLOCK_BYTES`` of text at a time."""
    split, size, number = splitter(pattern), 0, 0
    words: dict[str, int] = defaultdict()
    words.default_factory = words.__len__
    docs = []
    for part in slices(batches):
        for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
            pieces = split(text)
            docs.append((doc, np.fromiter(map(words.__getitem__, pieces), "<u4", len(pieces))))
        size += part.nbytes
        if size > BLOCK_BYTES:
            yield (TaskContext.get().partitionId() << 32) + number, words, docs
            words = defaultdict()
            words.default_factory = words.__len__
            docs, size, number = [], 0, number + 1
    if docs:
        yield (TaskContext.get().partitionId() << 32) + number, words, docs


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = PATTERN,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, decoded`` of every document, without special tokens.

    ``ids`` are little-endian unsigned 32-bit integers and ``decoded`` the bytes they stand for. An empty
    or null text has no ids. Blocks follow the partitions of ``docs``, which are read twice, so
    these must come from files or another source that gives the same rows in the same order again. Both readings
    take a checksum of each block's words in order of their numbers, and blocks that differ raise an error.
    """
    texts = documents(docs, id_col, text_col)
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dictionaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words, _ in _blocks(batches, pattern):
            raw, checksum = [w.encode() for w in words], words_checksum(words)
            bucket = np.fromiter(map(zlib.crc32, raw), np.int64, len(raw)) % buckets
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(cuts)).tolist():
                numbers = order[cuts[b]:cuts[b + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b], pa.int32()), pa.array([block]), pa.array([checksum]), pa.array([pack_numbers(numbers)]),
                     pa.array([pack_lists([raw[i] for i in numbers.tolist()])])], ["bucket", "block", "checksum", "numbers", "words"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every word is one match of the pattern already, so this encoding takes it whole.
        library = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=read_ranks(ranks_path), special_tokens={})
        known: dict[bytes, bytes] = {}
        for batch in batches:
            for block, checksum, numbers, words in zip(*(batch[c].to_pylist() for c in ("block", "checksum", "numbers", "words"))):
                ids = []
                for word in unpack_lists(words):
                    if (found := known.get(word)) is None:
                        found = known[word] = np.asarray(library.encode_ordinary(word.decode()), "<u4").tobytes()
                    ids.append(found)
                if len(known) > KNOWN_WORDS:
                    known.clear()
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([checksum]), pa.array([numbers]), pa.array([pack_lists(ids)])],
                                                 ["block", "checksum", "numbers", "ids"])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words, rows in _blocks(batches, pattern):
            checksum = words_checksum(words)
            for start in range(0, len(rows), 1000):
                part = rows[start:start + 1000]
                counts = np.asarray([len(n) for _, n in part], "<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([checksum]), pa.array([len(words)]), pa.array([[d for d, _ in part]], pa.list_(pa.int64())),
                     pa.array([counts.tobytes()]), pa.array([pack_numbers(np.concatenate([n for _, n in part]))])],
                    ["block", "checksum", "n_words", "doc_ids", "counts", "places"])

    def reassemble(places: pa.Table, encoded: pa.Table) -> pa.Table:
        found: dict[int, bytes] = {}
        for numbers, ids in zip(encoded["numbers"].to_pylist(), encoded["ids"].to_pylist()):
            found.update(zip(unpack_numbers(numbers).tolist(), unpack_lists(ids)))
        checksums = {*places["checksum"].to_pylist(), *encoded["checksum"].to_pylist()}
        if len(checksums) > 1 or not places.num_rows or places["n_words"][0].as_py() != len(found):
            raise ValueError("the documents came in another order or partitioning when read again")
        tokens = token_bytes(ranks_path)
        rows = []
        for row in places.to_pylist():
            numbers, at = unpack_numbers(row["places"]).tolist(), 0
            for doc, count in zip(row["doc_ids"], np.frombuffer(row["counts"], "<u4").tolist()):
                ids = b"".join(map(found.__getitem__, numbers[at:at + count]))
                at += count
                rows.append((doc, ids, b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))))
        columns = list(zip(*rows)) or [[]] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()))],
                        names=["doc_id", "ids", "decoded"])

    words = texts.mapInArrow(dictionaries, "bucket int, block long, checksum long, numbers binary, words binary")
    encoded = words.repartition(buckets, "bucket").mapInArrow(encode, "block long, checksum long, numbers binary, ids binary")
    places = texts.mapInArrow(numbered, "block long, checksum long, n_words long, doc_ids array<long>, counts binary, places binary")
    return places.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(
        reassemble, "doc_id long, ids binary, decoded binary")
