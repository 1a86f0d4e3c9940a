"""Hand-worked cases on small tables built here, including odd rows."""

from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from wordloom.functions.numbers import decimal8, java_double
from wordloom.operators import cooccurrence as co
from wordloom.operators import counts, groups, tfidf, tokens
from wordloom.sources import records as rec


def lines_df(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id long, line string")


def as_dict(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols) if len(key_cols) > 1 else r[key_cols[0]]: r[value_col] for r in df.collect()}


F1 = ["a b a c", "b a", "solo", ""]


def test_word_count(spark):
    assert as_dict(counts.word_count(lines_df(spark, F1)), ["word"], "n") == {"a": 3, "b": 2, "c": 1, "solo": 1}


def test_line_term_counts(spark):
    got = as_dict(counts.line_term_counts(lines_df(spark, F1)), ["line_id", "word"], "n")
    assert got == {(0, "a"): 2, (0, "b"): 1, (0, "c"): 1, (1, "a"): 1, (1, "b"): 1, (2, "solo"): 1}


def test_bigram_count_never_crosses_lines(spark):
    got = as_dict(counts.bigram_count(lines_df(spark, F1)), ["word", "next_word"], "n")
    assert got == {("a", "b"): 1, ("a", "c"): 1, ("b", "a"): 2}


def test_cooccurrence_and_totals(spark):
    df = lines_df(spark, F1)
    assert as_dict(co.cooccurrence_count(df), ["word", "neighbor"], "n") == {
        ("a", "a"): 2, ("a", "b"): 3, ("a", "c"): 1, ("b", "a"): 3, ("b", "c"): 1, ("c", "a"): 1, ("c", "b"): 1}
    assert as_dict(co.context_totals(df), ["word"], "total") == {"a": 6, "b": 4, "c": 2}
    rf = as_dict(co.relative_frequency(df), ["word", "neighbor"], "rel_freq")
    assert rf[("a", "a")] == pytest.approx(1 / 3) and rf[("a", "c")] == pytest.approx(1 / 6)
    assert rf[("b", "a")] == pytest.approx(3 / 4)


def test_stripes_and_merge(spark):
    df = lines_df(spark, F1)
    stripes = {r.word: dict(r.stripe) for r in co.cooccurrence_stripes(df).collect()}
    assert stripes == {"a": {"a": 2, "b": 3, "c": 1}, "b": {"a": 3, "c": 1}, "c": {"a": 1, "b": 1}}
    halves = co.cooccurrence_stripes(lines_df(spark, F1[:1])).unionByName(co.cooccurrence_stripes(lines_df(spark, F1[1:])))
    merged = {r.word: dict(r.stripe) for r in co.merge_stripes(halves).collect()}
    assert merged == stripes


@pytest.mark.parametrize("line,expected", [
    ("x -- y", {("x", ""): 0.5, ("x", "y"): 0.5, ("y", ""): 0.5, ("y", "x"): 0.5}),
    (" p", {("p", ""): 1.0}),
    ("q ", {}),
    ("café don't", {("caf", "dont"): 1.0, ("dont", "caf"): 1.0}),
    ("A_1 *", {("A_1", ""): 1.0}),
    ("m\x0bn", {("m", "n"): 1.0, ("n", "m"): 1.0}),
])
def test_relative_frequency_edge_lines(spark, line, expected):
    got = as_dict(co.relative_frequency(lines_df(spark, [line])), ["word", "neighbor"], "rel_freq")
    assert got == pytest.approx(expected)


def test_tokenizers(spark):
    df = lines_df(spark, ["a b  a\tc", "m\x0bn", "  lead\r", "x y"])
    got = [(r.line_id, r.pos, r.word) for r in tokens.tokenize(df).orderBy("line_id", "pos").collect()]
    assert got == [(0, 0, "a"), (0, 1, "b"), (0, 2, "a"), (0, 3, "c"), (1, 0, "m\x0bn"), (2, 0, "lead"),
                   (3, 0, "x y")]
    slots = [(r.line_id, r.pos, r.word) for r in tokens.clean_tokens(df).orderBy("line_id", "pos").collect()]
    assert slots == [(0, 0, "a"), (0, 1, "b"), (0, 2, "a"), (0, 3, "c"), (1, 0, "m"), (1, 1, "n"), (2, 0, ""),
                     (2, 1, "lead")]


def test_context_pairs_radius(spark):
    df = lines_df(spark, ["a b c d"])
    assert tokens.context_pairs(df, 0).count() == 0
    assert tokens.context_pairs(df, 1).count() == 6
    assert tokens.context_pairs(df, 5).count() == 12


def test_tf_idf_keeps_tf_for_words_in_every_document(spark):
    docs = spark.createDataFrame([("d1", "a b a c"), ("d2", "b a"), ("d3", "a")], "file_name string, line string")
    dtc = tfidf.doc_term_counts(docs)
    scores = as_dict(tfidf.tf_idf(dtc, F.lit(3)), ["word", "file_name"], "tfidf")
    assert scores[("a", "d1")] == pytest.approx(0.5)
    assert scores[("a", "d3")] == pytest.approx(1.0)
    assert scores[("b", "d1")] == pytest.approx(0.25 * 0.17609125905568124)
    assert scores[("c", "d1")] == pytest.approx(0.25 * 0.47712125471966244)


HOUSES = ["1,x,y,02134,100", "2,x,y,02134,201", "3,x,y,02134,400", "4,x,y,2134,50", "5,x,y,99999,-3",
          "6,x,y,99999,-4", "7,x,y,10001,2000000000", "8,x,y,10001,2000000000"]
BAD_HOUSES = ["id,a,b,zip,value", "1,x,y,02134", "1,x,y,02134,1.5", "1,x,y,02134, 12", "",
              "1,x,y,02134,2147483648", "1,x,y,02134,,,"]


def csv_df(spark, rows, name="batch-0"):
    return spark.createDataFrame([(name, i, r) for i, r in enumerate(rows)], "file_name string, line_no long, line string")


def test_group_mean_truncates(spark):
    houses = rec.read_house_records(csv_df(spark, HOUSES))
    got = as_dict(groups.group_mean(houses, ["zip"], "value"), ["zip"], "mean")
    assert got == {"02134": 233.0, "2134": 50.0, "99999": -3.0, "10001": 2000000000.0}
    states = groups.mean_states(houses, ["zip"], "value")
    assert as_dict(states, ["zip"], "total")["10001"] == 4000000000


def test_merge_mean_states_equals_one_pass(spark):
    a = rec.read_house_records(csv_df(spark, HOUSES[:2], "a"))
    b = rec.read_house_records(csv_df(spark, HOUSES[2:], "b"))
    states = groups.mean_states(a, ["zip"], "value").unionByName(groups.mean_states(b, ["zip"], "value"))
    assert as_dict(groups.merge_mean_states(states, ["zip"]), ["zip"], "mean")["02134"] == 233.0


def test_bad_house_lines_are_rejected(spark):
    df = csv_df(spark, BAD_HOUSES)
    assert rec.read_house_records(df).count() == 0
    reasons = as_dict(rec.quarantine_house_records(df), ["line_no"], "reason")
    assert reasons == {0: "bad_value", 1: "too_few_fields", 2: "bad_value", 3: "bad_value", 4: "too_few_fields",
                       5: "bad_value", 6: "too_few_fields"}
    with pytest.raises(Exception):
        rec.read_house_records(df, strict=True).collect()


def test_repeated_lines_count_once(spark):
    rows = [("b", 0, "1,x,y,02134,100"), ("b", 0, "1,x,y,02134,100"), ("b", 1, "2,x,y,02134,201")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    assert as_dict(groups.group_mean(rec.read_house_records(df), ["zip"], "value"), ["zip"], "n") == {"02134": 2}


PEOPLE = ["1,Young,Ann,30,10001", "2,Adams,Bob,30,10001", "3,Baker,Ann,30,10001", "4,Cole,Dee,33,10001",
          "5,Diaz,Eve,32,02134", "6,Diaz,Eve,32,2134", "7,Bad,Age,4O,1", "8,Bad,Zip,3,03230-0000"]


def test_name_lists(spark):
    people = rec.read_people_records(csv_df(spark, PEOPLE))
    first_last = F.concat("first_name", F.lit(" "), "last_name")
    last_first = F.concat("last_name", F.lit(" "), "first_name")
    plain = as_dict(groups.group_concat(people, ["zip", "age"], first_last), ["zip", "age"], "names")
    assert plain == {(2134, 32): "Eve Diaz Eve Diaz", (10001, 30): "Ann Baker Ann Young Bob Adams",
                     (10001, 33): "Dee Cole"}
    ordered = as_dict(groups.ordered_group_concat(people, ["zip", "age"], last_first, ["first_name", "last_name"]),
                      ["zip", "age"], "names")
    assert ordered[(10001, 30)] == "Baker Ann Young Ann Adams Bob"
    running = groups.running_group_concat(groups.group_concat(people, ["zip", "age"], first_last), ["zip"], ["age"])
    assert as_dict(running, ["zip", "age"], "names")[(10001, 33)] == "Ann Baker Ann Young Bob Adams Dee Cole"
    reasons = as_dict(rec.quarantine_people_records(csv_df(spark, PEOPLE)), ["line_no"], "reason")
    assert reasons == {6: "bad_age", 7: "bad_zip"}


def test_term_count_records(spark):
    recs = ["a@d1\t2/4", "a@d1\t2/4", "me@example.org@d1\t1/4", "b@d2\t1/2", "b@d2\t2/2", "bad line",
            "x@d3 1/2", "y@d3\t1/0", "z@d3\t-1/2", ""]
    df = spark.createDataFrame([("f", i, r) for i, r in enumerate(recs)], "file_name string, line_no long, record string")
    good = {(r.word, r.doc_id): (r.n, r.doc_len) for r in rec.read_term_counts(df).collect()}
    assert good == {("a", "d1"): (2, 4), ("me@example.org", "d1"): (1, 4)}
    reasons = as_dict(rec.quarantine_term_count_records(df), ["line_no"], "reason")
    assert reasons == {3: "conflict", 4: "conflict", 5: "malformed", 6: "malformed", 7: "malformed",
                       8: "malformed", 9: "malformed"}


def test_number_rendering(spark):
    values = [0.0005, 2e9, 0.25, 1.0, 1e7, 9999999.0, 2 / 3, 1 / 512, 0.1 + 0.2, 0.04402281476392031]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(java_double(F.col("x")).alias("j"), decimal8(F.col("x")).alias("d")).collect()
    assert [r.j for r in got][:6] == ["5.0E-4", "2.0E9", "0.25", "1.0", "1.0E7", "9999999.0"]
    for v, r in zip(values, got):
        expected = Decimal(v).quantize(Decimal("1e-8"), rounding=ROUND_HALF_EVEN).normalize()
        text = format(expected, "f")
        assert r.d == text, (v, r.d, text)
