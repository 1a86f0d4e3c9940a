"""The jobs over a data folder against plain Python, on a small made-up folder."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from wordloom.llm import byte_bpe, queries

WORDS = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def tables():
    """Made-up documents with copies, shared passages and toxic words; vectors with ties; page addresses."""
    draw = random.Random(3)
    words = [a + b for a in "bdfgklmnprst" for b in ("an", "or", "ilé", "Ut", "em", "osh,", "a.")]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 300))) for _ in range(90)]
    passage = " ".join(draw.choices(words, k=70))
    texts += [f"{t} {passage} {u}" for t, u in zip(texts[:4], texts[4:8])] + [texts[0], texts[1].replace(" ", "\t\n"), texts[2] + " more", None, "", "  "]
    texts += [" ".join(draw.choices(words, k=9000))]
    texts = [f"{t} vile nasty" if i % 3 == 0 and t else t for i, t in enumerate(texts)]
    vectors = np.random.RandomState(5).standard_normal((400, 6)).round(1)
    return {
        "documents": ([(i, t, "xx", "made", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i % 3 == 0)) for i in range(90)], "doc_id long, quality int, toxic int"),
        "embeddings": ([(i, v, i % 2) for i, v in enumerate(vectors.tolist())] + [(500, None, 1), (600, [0.0] * 6, 0)],
                       "vec_id long, embedding array<float>, label int"),
        "pages": ([(1, "http://A.example.net/en/x?y", ""), (2, "http://a.net/", ""), (3, None, ""), (4, "https://b.org/fr", "")],
                  "page_id long, url string, html string"),
    }


@pytest.fixture(scope="module")
def folder(spark, tables, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(2).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def texts(tables):
    return {r[0]: r[1] or "" for r in tables["documents"][0]}


@pytest.fixture(scope="module")
def ids(texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return {i: [*library.encode(t, add_special_tokens=False).ids, 1] for i, t in texts.items()}


def checksum(numbers):
    return zlib.crc32(np.array(numbers, "<u4").tobytes())


def test_packed_documents(spark, folder, ids):
    rows = queries.packed_documents(spark, folder).collect()
    expected = {(i, n // 4096): (n, len(x[n:n + 4096]), checksum(x[n:n + 4096])) for i, x in ids.items() for n in range(0, len(x), 4096)}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected and len(rows) == len(expected)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 4096 and len(sequences) == -(-sum(map(len, ids.values())) // 4096)


def test_document_token_ids(spark, folder, ids):
    expected, start = [], 0
    for i, x in sorted(ids.items()):
        expected.append((i, start, len(x), checksum(x)))
        start += len(x)
    assert sorted(map(tuple, queries.document_token_ids(spark, folder).collect())) == expected


def test_equal_documents(spark, folder, texts):
    plain = {i: re.sub("[\x20\x09-\x0d]+", " ", t) for i, t in texts.items()}
    same = {i: [j for j in plain if plain[j] == plain[i]] for i in plain}
    assert sorted(map(tuple, queries.equal_documents(spark, folder).collect())) == [
        (i, same[i][0], len(same[i]), same[i][0] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in plain.items()]


def test_near_copy_groups(spark, folder, texts):
    prints = {}
    for i, text in texts.items():
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[j:j + 3]).encode(), 42) for j in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
    group = {i: i for i in prints}
    for _ in range(5):
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert sorted(map(tuple, queries.near_copy_groups(spark, folder).collect())) == [(i, f"{p:016x}", group[i]) for i, p in prints.items()]


def test_judged_pages(spark, folder):
    assert sorted(map(tuple, queries.judged_pages(spark, folder).collect())) == [
        (1, "a.example.net", "/en/x", "example.net/en/", "allow"), (2, "a.net", "/", "net/", "block"), (3, "", "", None, "allow"),
        (4, "b.org", "/fr", None, "allow")]


def test_document_toxicity(spark, folder, texts):
    rows = queries.document_toxicity(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in rows)


def test_documents_without_repeated_passages(spark, folder, texts):
    first, expected = {}, []
    for i, text in texts.items():
        words = WORDS.findall(text)
        gone = set()
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at:at + 50]), i) < i:
                gone.update(range(at, at + 50))
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        expected.append((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert sorted(map(tuple, queries.documents_without_repeated_passages(spark, folder).collect())) == expected
    assert sum(e[2] for e in expected) > 200


def test_documents_without_repeated_text(spark, folder, texts):
    raw, times = {i: t.encode() for i, t in texts.items()}, {}
    for text in raw.values():
        for at in range(len(text) - 199):
            times[text[at:at + 200]] = times.get(text[at:at + 200], 0) + 1
    expected = []
    for i, text in raw.items():
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - 199):
            if times[text[at:at + 200]] > 1:
                gone[at:at + 200] = True
        spans = int((gone[:-1] & ~np.append(False, gone[:-2])[:len(text)]).sum())
        expected.append((i, len(text), int(gone.sum()), spans, hashlib.sha256(bytes(b for b, g in zip(text, gone) if not g)).hexdigest()))
    assert sorted(map(tuple, queries.documents_without_repeated_text(spark, folder).collect())) == expected


def test_byte_bpe_round_trip(spark, folder, texts):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("texts", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for i, text in texts.items():
        found = library.encode_ordinary(text)
        expected.append((i, len(found), *(hashlib.sha256(b).hexdigest() for b in (np.array(found, "<u4").tobytes(), text.encode()))))
    assert sorted(map(tuple, queries.byte_bpe_round_trip(spark, folder).collect())) == expected


def usable(tables):
    return [(i, np.array(v, np.float32).astype(float), label) for i, v, label in tables["embeddings"][0] if v is not None and any(v)]


def test_nearest_vectors(spark, folder, tables):
    vectors, expected = usable(tables), []
    for i, v, _ in vectors:
        if i % 100 == 0:
            near = sorted((float(np.sqrt(((v - w) ** 2).sum())), j) for j, w, _ in vectors if j != i)[:10]
            expected += [(i, rank, j, score) for rank, (score, j) in enumerate(near, 1)]
    rows = sorted(map(tuple, queries.nearest_vectors(spark, folder).collect()))
    assert [r[:2] for r in rows] == [e[:2] for e in expected]
    assert len({(r[0], r[2]) for r in rows} & {(e[0], e[2]) for e in expected}) >= 0.9 * len(expected)


def test_linked_vectors(spark, folder, tables):
    vectors = usable(tables)
    links = {i: [j for j, w, other in vectors if j != i and other == label and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.98] for i, v, label in vectors}
    rows = queries.linked_vectors(spark, folder).collect()
    assert {r.vec_id: r.n_links for r in rows} == {500: 0, 600: 0} | {i: len(x) for i, x in links.items()}
    assert all(r.component_id <= min([r.vec_id, *links.get(r.vec_id, [])]) and r.kept == (r.vec_id == r.component_id) for r in rows)
