"""Finding records of one person under slightly different names or ages.

Two records may be one person if they agree in zip and differ in one way at most: one edited character in a name, exchanged
names, or an age one year off. Whether they are depends on how likely a stranger agrees as well: two rare names in a village
hardly meet by chance, two common ones in a large zip do.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.operators.graph import connected_components
from wordloom.operators.spelling import shortened
from wordloom.sources.sinks import materialize

#: Steps of the strangers' decimal logarithm in which pairs are counted to learn how common repeats are.
LOG_STEPS = 20
ROUNDS = 200


def _plain(name: Column) -> Column:
    """``name`` in lower case and composed form, without outer white space; null as empty."""
    def plain(names: pd.Series) -> pd.Series:
        return names.str.strip().str.normalize("NFC").str.lower()

    return F.pandas_udf(plain, "string")(F.coalesce(name, F.lit("")))


def _meeting_keys() -> Column:
    """Hashes by which records that differ in one way at most meet."""
    def spelled(name: str, other: str) -> Column:
        # Names one edit apart share what is left of them without a character.
        return F.transform(shortened(F.col(name), 1), lambda rest: F.xxhash64(F.lit(name), "zip", "age", other, rest))

    exchanged = F.xxhash64(F.lit("both"), "zip", "age", F.least("first", "last"), F.greatest("first", "last"))
    aged = [F.xxhash64(F.lit("age"), "zip", F.col("age") + years, "first", "last") for years in (0, 1)]
    return F.array_distinct(F.concat(spelled("last", "first"), spelled("first", "last"), F.array(exchanged, *aged)))


def _difference() -> Column:
    """In which way the records ``a`` and ``b`` differ; null if in more than one."""
    first, last = F.col("a.first") == F.col("b.first"), F.col("a.last") == F.col("b.last")
    age = F.abs(F.col("a.age") - F.col("b.age"))
    edited = (first & (F.levenshtein("a.last", "b.last", 1) == 1)) | (last & (F.levenshtein("a.first", "b.first", 1) == 1))
    return (F.when(first & last & (age == 0), "none").when(first & last & (age == 1), "age").when(age != 0, None)
            .when((F.col("a.first") == F.col("b.last")) & (F.col("a.last") == F.col("b.first")), "exchanged").when(edited, "spelling"))


def _repeats_per_record(pairs: DataFrame, records: int) -> dict[str, float]:
    """How many repeats a record has on average for each kind of difference, learned by expectation maximisation.

    Pairs are counted by kind and by the number of strangers expected, so only a few hundred counts reach the driver.
    """
    step = F.round(F.log10("strangers") * LOG_STEPS)
    counted = pairs.groupBy("difference", step.alias("step")).agg(F.count("*").alias("n")).collect()
    share = {r.difference: 0.1 for r in counted}
    for _ in range(ROUNDS):
        found = dict.fromkeys(share, 0.0)
        for r in counted:
            common = share[r.difference]
            found[r.difference] += 2 * r.n * common / (common + 10 ** (r.step / LOG_STEPS))
        share = {kind: min(max(n / records, 1e-12), 1.0) for kind, n in found.items()}
    return share


def duplicate_people(people: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Pairs of records that are probably one person: ``file_a, line_a, file_b, line_b, probability``.

    ``people``: ``file_name, line_no`` (together unique), ``first_name, last_name, age, zip``; other columns are not looked at. Case,
    outer white space and the form of accents make no difference. Null names count as empty; records without age or zip are in no
    pair. ``a`` comes before ``b``.

    For each record, the number of strangers expected to agree with it by chance follows from the size of its zip and
    the frequencies of its names and age. A pair's probability weighs the average number of repeats against it. Where more than one such
    stranger is expected, no pair can reach one half, as people have one repeat of a kind at most on average; these records are
    not compared, so very common names in a large zip don't give rise to all their pairs.
    """
    records = materialize(people.where("age IS NOT NULL AND zip IS NOT NULL").select(
        F.struct("file_name", "line_no").alias("id"), _plain(F.col("first_name")).alias("first"), _plain(F.col("last_name")).alias("last"),
        F.col("age").cast("long").alias("age"), "zip"), "people_records")
    total = records.count()
    rated = records
    for column in ("first", "last", "age", "zip"):
        rated = rated.join(records.groupBy(column).agg(F.count("*").alias(f"n_{column}")), column)
    strangers = F.col("n_zip") * (F.col("n_first") / total) * (F.col("n_last") / total) * (F.col("n_age") / total)
    most = 1.0 / min_probability - 1.0
    rated = materialize(rated.withColumn("strangers", strangers).where(F.col("strangers") <= most).select(
        F.monotonically_increasing_id().alias("record"), "id", "first", "last", "age", "zip", "strangers"), "rated_people")
    # Each record has many keys, so only its number travels with them. Spark judges them by the size of the few stored
    # records and would send them all to every task; the hints have both sides sorted instead.
    keys = rated.select("record", F.explode(_meeting_keys()).alias("key"))
    met = keys.select("key", F.col("record").alias("record_a")).join(
        keys.select("key", F.col("record").alias("record_b")).hint("merge"), "key").where("record_a != record_b").select("record_a", "record_b").distinct()
    for side in "ab":
        met = met.join(rated.select(F.col("record").alias(f"record_{side}"), F.struct("*").alias(side)).hint("merge"), f"record_{side}")
    pairs = met.where("a.id < b.id AND a.zip = b.zip").select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b"), _difference().alias("difference"),
        F.greatest("a.strangers", "b.strangers").alias("strangers")).where("difference IS NOT NULL")
    pairs = materialize(pairs.distinct(), "similar_people")
    share = _repeats_per_record(pairs, total)
    common = F.coalesce(*[F.when(F.col("difference") == kind, F.lit(value)) for kind, value in share.items()], F.lit(0.0))
    return pairs.withColumn("probability", common / (common + F.col("strangers"))).where(F.col("probability") >= min_probability).select(
        F.col("a.file_name").alias("file_a"), F.col("a.line_no").alias("line_a"),
        F.col("b.file_name").alias("file_b"), F.col("b.line_no").alias("line_b"), "probability")


def each_person_once(people: DataFrame, pairs: DataFrame) -> DataFrame:
    """``people`` without those that repeat an earlier record, directly or through others, by ``pairs`` of ``duplicate_people``."""
    links = pairs.select(F.struct(F.col("file_a").alias("file_name"), F.col("line_a").alias("line_no")).alias("a"),
                         F.struct(F.col("file_b").alias("file_name"), F.col("line_b").alias("line_no")).alias("b"))
    repeats = connected_components(links).where("node != component").select("node.file_name", "node.line_no")
    return people.join(repeats, ["file_name", "line_no"], "left_anti")
