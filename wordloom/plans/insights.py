"""Jobs that measure how well learned models predict, and that find what is new in the corpus.

A job with ``out_dir`` stores its tables below that folder, which must not exist yet, and returns
the most detailed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.operators import counts, ml, tokens
from wordloom.plans import corpus
from wordloom.session import new_work_dir
from wordloom.sources.sinks import materialize
from wordloom.sources.tables import read_table


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def naive_bayes_cross_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 folds: int = 5) -> DataFrame:
    """Collection of every labelled file as predicted by a naive Bayes model that never saw the file.

    A file's fold is the second of its last change modulo ``folds``; each fold is scored by a model of the
    other folds' labelled files, and has null predictions if there are none. Tables: ``predictions``
    (returned), ``confusion`` (files per label and prediction) and ``accuracy`` (share predicted right).
    """
    out = out_dir or new_work_dir(spark, "naive_bayes_cross_validation")
    second = F.floor(F.unix_micros("modified_at") / F.lit(1_000_000))
    labelled = materialize(corpus.catalogue(spark, data_dir).where(F.col("collection").isNotNull()).select(
        "file_name", "collection", F.pmod(second, F.lit(folds)).cast("int").alias("fold")), "labelled_files")
    words = materialize(corpus.file_word_counts(spark, data_dir).join(labelled, "file_name"), "labelled_file_words")
    summed = materialize(words.groupBy("collection", "fold", "word").agg(F.sum("n").alias("n")), "labelled_word_counts")
    predicted = None
    for fold in range(folds):
        model = materialize(ml.naive_bayes_model(labelled.where(F.col("fold") != fold), summed.where(F.col("fold") != fold)),
                            "fold_model")
        part = ml.naive_bayes_predict(model, labelled.where(F.col("fold") == fold), words.where(F.col("fold") == fold))
        predicted = part if predicted is None else predicted.unionByName(part)
    result = _store(labelled.join(predicted, "file_name", "left").select(
        "file_name", "fold", "collection", "predicted", "score"), f"{out}/predictions")
    _store(result.groupBy("collection", "predicted").agg(F.count("*").alias("files")), f"{out}/confusion")
    right = F.coalesce(F.col("collection") == F.col("predicted"), F.lit(False))
    _store(result.agg(F.count("*").alias("files"), F.avg(right.cast("int")).alias("share_right")), f"{out}/accuracy")
    return result


def next_word_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5,
                       test_hours: int = 168) -> DataFrame:
    """How often the ``k`` usual next words of older lines were right in the newest ``test_hours``.

    Per word that is followed by another in the newest lines: its pairs there (``n``) and in older lines
    (``n_train``), and how many of the former the first or any suggestion foretold. Tables: ``suggestions``,
    ``words`` (returned) and ``hit_rate`` (shares over all newest pairs).
    """
    out = out_dir or new_work_dir(spark, "next_word_backtest")
    newest = read_table(spark, data_dir, "text_lines").agg(F.max("written_at")).scalar()
    is_test = F.col("written_at") > newest - F.make_dt_interval(hours=F.lit(test_hours))
    lines = corpus.lines(spark, data_dir, "line", "written_at").withColumn("is_test", is_test)
    pairs = materialize(
        tokens.bigrams(lines, ids=("is_test",)).groupBy("word", "next_word").agg(
            F.count_if("is_test").alias("n_test"), F.count_if(~F.col("is_test")).alias("n_train")), "dated_bigrams")
    best = counts.top_k_per_group(pairs.where("n_train > 0"), ["word"], [F.col("n_train").desc(), F.col("next_word").asc()], k)
    suggestions = _store(best.select("word", F.col("rank").cast("int"), "next_word", F.col("n_train").alias("n")),
                         f"{out}/suggestions")
    hits = pairs.join(suggestions.select("word", "next_word", "rank"), ["word", "next_word"], "left")
    words = hits.groupBy("word").agg(
        F.sum("n_test").alias("n"), F.sum("n_train").alias("n_train"),
        F.sum(F.when(F.col("rank") == 1, F.col("n_test")).otherwise(0)).alias("hits_1"),
        F.sum(F.when(F.col("rank").isNotNull(), F.col("n_test")).otherwise(0)).alias(f"hits_{k}")).where("n > 0")
    result = _store(words, f"{out}/words")
    _store(result.agg(F.sum("n").alias("n"), (F.sum("hits_1") / F.sum("n")).alias("share_1"),
                      (F.sum(f"hits_{k}") / F.sum("n")).alias(f"share_{k}")), f"{out}/hit_rate")
    return result


def trending_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per week (from Monday, UTC), the ``k`` words whose share rose most clearly above all earlier weeks.

    ``score`` is the log-likelihood ratio of the word's two shares. The first week has no rows.
    """
    dated = corpus.lines(spark, data_dir, "line", "written_at").select(
        F.trunc(corpus.utc_day(F.col("written_at")), "week").alias("week_start"), "line")
    weekly = materialize(tokens.words(dated, keep=("week_start",)).groupBy("week_start", "word").agg(
        F.count("*").alias("n")), "weekly_word_counts")

    def before(value: str, *group: str):
        past = Window.partitionBy(*group).orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(past), F.lit(0))

    # A word has one row per week, and the totals are one row per week in all.
    totals = weekly.groupBy("week_start").agg(F.sum("n").alias("total")).withColumn("total_before", before("total"))
    a, b, all_a, all_b = (F.col(c).cast("double") for c in ("n", "n_before", "total", "total_before"))
    share = (a + b) / (all_a + all_b)
    earlier = F.when(b > 0, b * F.log(b / (all_b * share))).otherwise(0.0)
    rising = (weekly.withColumn("n_before", before("n", "word"))
              .join(totals.where("total_before > 0"), "week_start").where(a / all_a > b / all_b)
              .withColumn("score", 2 * (a * F.log(a / (all_a * share)) + earlier)))
    top = counts.top_k_per_group(rising, ["week_start"], [F.col("score").desc(), F.col("word").asc()], k)
    return top.select("week_start", F.col("rank").cast("int"), "word", "n", "n_before", "score")
