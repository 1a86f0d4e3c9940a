"""The stages of the corpus pipeline on a small table built for the test."""

import os
import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: clean ones, toxic ones, copies, near copies and a passage that two share."""
    draw = random.Random(5)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("an", "or", "il", "ut", "em", "osh")]
    clean = [" ".join(draw.choices(words, k=150)) for _ in range(400)]
    toxic = [t + " vile nasty" for t in (" ".join(draw.choices(words, k=40)) for _ in range(100))]
    passage = " ".join(draw.choices(words, k=90))
    texts = clean + toxic + [clean[3], clean[3].replace(" ", "  ", 5), clean[4] + " added",
                             f"{clean[5][:300]} {passage} tail", f"other {passage} {clean[6][-300:]}", None, ""]
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, None, "made", None, "kept") for i, t in enumerate(texts)] + [(None, "no id", "en", None, 5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i >= 400)) for i in range(500)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        rows = docs.collect()
        kept[name] = {r.doc_id: r for r in rows}
        docs = spark.createDataFrame(rows, docs.schema)
    assert kept["toxicity"].keys() == {*range(400), *range(500, 507), None}
    assert kept["exact dedup"].keys() == {*range(400), *range(502, 506)}
    assert kept["repeated text"].keys() == kept["near copies"].keys() >= {*range(3), *range(7, 400), 503, 504, 505}
    assert kept["repeated text"][0].text == kept["toxicity"][0].text
    assert kept["repeated text"][504].text.startswith("other") and len(kept["repeated text"][504].text) < 20
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == kept["near copies"].keys()


def test_run_gives_the_packed_documents(spark, folder):
    assert {r.offset for r in corpus_pipeline.run(spark, folder).collect()} >= {0}


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_one_row_of_each_text_stays_whole(spark):
    """Made-up rows: one occurs three times, and three more share its id but not its text."""
    draw = random.Random(7)
    first, second, third = (" ".join(str(draw.randrange(10**6)) for _ in range(80)) for _ in range(3))
    rows = [(5, first, "a")] * 3 + [(5, second, "b"), (5, third, "c"), (5, third + " ", "c"), (3, second, "d"), (8, first, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    whole = [(3, second, "d"), (5, first, "a"), (5, third, "c")]
    near = (5, third + " ", "c")  # a space at the end makes another text, but a near copy
    for stage, extra in ((corpus_pipeline.drop_equal, [near]), (corpus_pipeline.drop_near_copies, []), (corpus_pipeline.drop_repeated_text, [])):
        found = stage(spark, docs, "").collect()
        assert sorted((r.doc_id, r.text if extra else r.text.strip(), r.lang) for r in found) == sorted(whole + extra)
        docs = spark.createDataFrame(found, docs.schema)
