"""Finding people who are recorded twice. All names are made up for the test."""

import random

import pytest

from wordloom.operators import people as matching
from wordloom.operators.people import duplicate_people, each_person_once

SCHEMA = "file_name string, line_no long, last_name string, first_name string, age int, zip int, note string"


def pairs_of(frame):
    return {((r.file_a, r.line_a), (r.file_b, r.line_b)) for r in frame.collect()}


@pytest.fixture(scope="module")
def strangers():
    rng = random.Random(5)
    name = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(8))
    return [("others", i, name(), name(), rng.randrange(90), rng.randrange(50), None) for i in range(2000)]


def test_each_difference_is_found(spark, strangers):
    people = [
        ("a", 0, "Zelnik", "Orla", 40, 7, "x"), ("b", 0, "Zelni", "Orla", 40, 7, "y"),
        ("a", 1, "Quist", "Bo", 30, 7, "x"), ("b", 1, "Quist", "Bo", 29, 7, "y"),
        ("a", 2, "Varga", "Ilse", 50, 8, "x"), ("b", 2, "Ilse", "Varga", 50, 8, "y"),
        ("a", 3, "André", "Uwe", 60, 9, "x"), ("b", 3, " ANDRÉ ", "uwe", 60, 9, "y"),
        # Not the same: other zip, two differences, no age, no zip.
        ("c", 0, "Zelnik", "Orla", 40, 6, None), ("c", 1, "Quis", "Bo", 29, 9, None), ("c", 2, "Varg", "Ilse", 51, 8, None),
        ("c", 3, "Varga", "Ilse", None, 8, None), ("c", 4, "Varga", "Ilse", 50, None, None), ("c", 5, None, None, 3, 3, None),
    ]
    table = spark.createDataFrame(people + strangers, SCHEMA)
    found = duplicate_people(table)
    assert pairs_of(found) == {(("a", i), ("b", i)) for i in range(4)}
    once = each_person_once(table, found)
    assert once.columns == table.columns
    assert {(r.file_name, r.line_no) for r in once.collect()} == {r[:2] for r in people + strangers} - {("b", i) for i in range(4)}


def test_common_names_in_a_large_zip_stay_apart(spark, strangers):
    crowd = [("crowd", i, "Li", "An", 30 + i % 2, 1, None) for i in range(3000)]
    assert pairs_of(duplicate_people(spark.createDataFrame(crowd + strangers, SCHEMA))) == set()


def test_meeting_keys_are_not_sent_to_every_task(spark, strangers, monkeypatch):
    plans, store = {}, matching.materialize

    def noted(frame, purpose):
        plans[purpose] = frame._jdf.queryExecution().executedPlan().toString()
        return store(frame, purpose)

    monkeypatch.setattr(matching, "materialize", noted)
    duplicate_people(spark.createDataFrame(strangers, SCHEMA))
    assert "Generate explode" in plans["similar_people"] and "Broadcast" not in plans["similar_people"]


def test_no_people(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert duplicate_people(empty).collect() == []
    assert each_person_once(empty, duplicate_people(empty)).collect() == []
