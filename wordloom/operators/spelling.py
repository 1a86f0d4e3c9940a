"""Words that look like misspellings of more frequent ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.sources.sinks import materialize

#: Longest words that are looked up by what is left of them without a few characters.
SHORT_WORD = 20


def shortened(word: Column, most: int) -> Column:
    """``word`` and all that is left of it without up to ``most`` of its characters."""
    left = F.array(word)
    for _ in range(most):
        fewer = F.transform(left, lambda w: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))), lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w)))))
        left = F.array_distinct(F.concat(left, F.flatten(fewer)))
    return left


def _parts(word: Column, length: Column, parts: int, shifts: range) -> Column:
    """Keys of ``word`` where a word of ``length`` characters is cut into ``parts``, with each part moved by ``shifts``."""
    def key(i: int, shift: int) -> Column:
        start, stop = F.floor(length * i / parts), F.floor(length * (i + 1) / parts)
        text = F.substring(word, (start + 1 + shift).cast("int"), (stop - start).cast("int"))
        return F.when(start + shift >= 0, F.concat_ws(" ", length, F.lit(i), text))

    return F.array(*[key(i, s) for i in range(parts) for s in shifts])


def spelling_variants(counts: DataFrame, min_length: int = 5, max_distance: int = 2, min_ratio: float = 10) -> DataFrame:
    """For each rare word, the similar and far more frequent one: ``word, n, suggestion, n_suggestion, distance``.

    ``counts``: ``word, n``. The distance is the least number of inserted, deleted and replaced characters. Of the words within
    ``max_distance`` that occur at least ``min_ratio`` times as often, the nearest is suggested, then the most frequent,
    then the first in byte order. Words of under ``min_length`` characters take no part.

    Words are not compared all with all. Two short words within the distance have something in common once up to
    ``max_distance`` characters are taken out of each. Longer words share one of ``max_distance + 1`` parts unchanged,
    at most ``max_distance`` places away. Only words that share such a key are compared.
    """
    words = materialize(counts.where(F.length("word") >= min_length).select("word", "n"), "spelling_words")
    most = words.agg(F.max("n")).scalar()
    size, reach = F.length("word"), range(-max_distance, max_distance + 1)
    # A pair with one word up to SHORT_WORD has both up to SHORT_WORD + max_distance.
    short, long = size <= SHORT_WORD + max_distance, size > SHORT_WORD
    nothing = F.array().cast("array<string>")

    def keyed(rows: DataFrame, parts: Column) -> DataFrame:
        keys = F.concat(F.when(short, shortened(F.col("word"), max_distance)).otherwise(nothing), F.when(long, parts).otherwise(nothing))
        return rows.select("word", "n", F.explode(F.array_distinct(keys)).alias("key")).where("key is not null")

    rare = keyed(words.where(F.col("n") * min_ratio <= most), F.flatten(F.array(*[
        _parts(F.col("word"), size + other, max_distance + 1, reach) for other in reach])))
    frequent = keyed(words.where(F.col("n") >= min_ratio), _parts(F.col("word"), size, max_distance + 1, range(1)))
    pairs = rare.join(frequent.select("key", F.col("word").alias("suggestion"), F.col("n").alias("n_suggestion")), "key").where(
        F.col("n_suggestion") >= F.col("n") * min_ratio).select("word", "n", "suggestion", "n_suggestion").distinct()
    near = pairs.where("word <> suggestion").withColumn("distance", F.levenshtein("word", "suggestion", max_distance)).where("distance >= 0")
    best = near.groupBy("word", "n").agg(F.min(F.struct("distance", (-F.col("n_suggestion")).alias("_often"), "suggestion")).alias("_best"))
    return best.select("word", "n", "_best.suggestion", (-F.col("_best._often")).alias("n_suggestion"), "_best.distance")
