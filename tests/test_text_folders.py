"""Jobs on folders of plain text files."""

import math
import os

import pytest

from wordloom.plans import corpus, reports
from wordloom.sources.corpus import store_text_folder


@pytest.fixture
def folder(tmp_path):
    # Made-up texts: one below another folder, two with the same last name, one empty.
    for name, text in {"a b.txt": "x y x\n\nz\n", "more/a b.txt": "x z\n", "50%+é.txt": "x", "empty.txt": ""}.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    return str(tmp_path / "in")


def test_tfidf_report_of_a_folder(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    rows = {(r.word, r.file_name): r for r in reports.text_folder_tfidf_report(spark, folder, out).collect()}
    assert set(rows) == {("x", "a b.txt"), ("y", "a b.txt"), ("z", "a b.txt"), ("x", "more/a b.txt"),
                         ("z", "more/a b.txt"), ("x", "50%+é.txt")}
    assert rows["x", "a b.txt"].tfidf == pytest.approx(0.5 * math.log10(4 / 3))
    assert rows["z", "more/a b.txt"].line == "z@more/a b.txt\t[2/4 , 1/2 , 0.150515]"
    written = [ln for f in os.listdir(out) if f.startswith("part-") for ln in open(f"{out}/{f}", encoding="utf-8").read().splitlines()]
    assert sorted(written) == sorted(r.line for r in rows.values())
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        reports.text_folder_tfidf_report(spark, folder, out)


def test_stored_folder_keeps_empty_files(spark, folder, tmp_path):
    tables = str(tmp_path / "tables")
    store_text_folder(spark, folder, tables)
    stats = {r.file_name: r.n_tokens for r in corpus.file_stats(spark, tables).collect()}
    assert stats == {"a b.txt": 4, "more/a b.txt": 2, "50%+é.txt": 1, "empty.txt": 0}


def test_search_ignores_word_order_and_repeats(spark, folder, tmp_path):
    tables = str(tmp_path / "tables")
    store_text_folder(spark, folder, tables)
    searches = spark.createDataFrame([("z y",), ("y z y",), ("nowhere",), ("z y",)], "search string")
    found = {}
    for r in corpus.search_files(spark, tables, searches).collect():
        found.setdefault(r.search, []).append((r.rank, r.file_name, r.n_matched, round(r.score, 12)))
    assert set(found) == {"z y", "y z y"}
    assert sorted(found["z y"]) == sorted(found["y z y"])
    assert [f[:3] for f in sorted(found["z y"])] == [(1, "a b.txt", 2), (2, "more/a b.txt", 1)]
