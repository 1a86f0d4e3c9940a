"""Corpus jobs over a data folder holding ``text_lines`` and ``text_files``.

Each job reads the delivered lines, keeps each ``line_id`` once (re-deliveries are exact
copies), and composes the operators. Functions take the session and the data folder and
return a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import plain_tokens
from wordloom.operators import cooccurrence as co
from wordloom.operators import approx, counts, graph, ml, phrases, spelling, tfidf, tokens
from wordloom.session import new_work_dir
from wordloom.sources.sinks import materialize
from wordloom.sources.corpus import attach_collection, distinct_lines, distinct_lines_by_file
from wordloom.sources.corpus import read_corpus_lines as _read_corpus_lines
from wordloom.sources.tables import read_table


def lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct delivered lines with ``line_id`` and ``columns`` (default: ``line``)."""
    return distinct_lines(read_table(spark, data_dir, "text_lines"), columns or ("line",))


def file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file_name, block, line`` of the distinct lines, neighbouring ones together, for jobs that count per file."""
    return distinct_lines_by_file(read_table(spark, data_dir, "text_lines"))


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files")


def read_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_corpus_lines(read_table(spark, data_dir, "text_lines"), catalogue(spark, data_dir))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens.tokenize(lines(spark, data_dir))


def clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens.clean_tokens(lines(spark, data_dir))


def line_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens.bigrams(lines(spark, data_dir))


def context_pairs(spark: SparkSession, data_dir: str, neighbors: int = 2) -> DataFrame:
    return tokens.context_pairs(lines(spark, data_dir), neighbors)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.word_count(lines(spark, data_dir))


def line_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.line_term_counts(lines(spark, data_dir))


def bigram_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.bigram_count(lines(spark, data_dir))


def sorted_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.sorted_word_counts(lines(spark, data_dir))


def bigram_relative_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.bigram_relative_frequency(lines(spark, data_dir))


def bigram_pmi(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    return counts.bigram_pmi(lines(spark, data_dir), min_count)


def cooccurrence_count(spark: SparkSession, data_dir: str, neighbors: int = 2) -> DataFrame:
    return co.cooccurrence_count(lines(spark, data_dir), neighbors)


def context_totals(spark: SparkSession, data_dir: str, neighbors: int = 2) -> DataFrame:
    return co.context_totals(lines(spark, data_dir), neighbors)


def relative_frequency(spark: SparkSession, data_dir: str, neighbors: int = 2) -> DataFrame:
    return co.relative_frequency(lines(spark, data_dir), neighbors)


def cooccurrence_stripes(spark: SparkSession, data_dir: str, neighbors: int = 2) -> DataFrame:
    return co.cooccurrence_stripes(lines(spark, data_dir), neighbors)


def relative_frequency_stripes(spark: SparkSession, data_dir: str, neighbors: int = 2) -> DataFrame:
    return co.relative_frequency_stripes(lines(spark, data_dir), neighbors)


def top_neighbors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return co.top_neighbors(lines(spark, data_dir), k)


def phrase_search(spark: SparkSession, data_dir: str, searched: DataFrame) -> DataFrame:
    """Every place in the corpus where a phrase of ``searched`` (column ``phrase``) occurs word for word, with its line."""
    found = phrases.find_phrases(lines(spark, data_dir, "file_name", "line_no", "line"), searched)
    return found.select("phrase", "line_id", "pos", "file_name", "line_no", "line")


def frequent_phrases(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """The corpus's set phrases: token sequences of any length that keep coming back, without fragments of longer ones."""
    return phrases.frequent_phrases(lines(spark, data_dir, "file_name", "line"), min_count)


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cleaned word that looks like a misspelling, the similar and far more frequent word; A-Z count as a-z."""
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = tokens.clean_tokens(lines(spark, data_dir), ids=()).where("word <> ''").groupBy(lower.alias("word")).agg(F.count("*").alias("n"))
    return spelling.spelling_variants(words)


def labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines with their file's collection (null when unlabelled or uncatalogued)."""
    return attach_collection(lines(spark, data_dir, "file_name", "line"), catalogue(spark, data_dir))


def word_count_by_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per collection; lines of unlabelled or uncatalogued files form ``null``."""
    toks = tokens.words(labelled_lines(spark, data_dir), keep=("collection",))
    return toks.groupBy("collection", "word").agg(F.count("*").alias("n"))


def top_words_per_collection(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    by_coll = word_count_by_collection(spark, data_dir)
    top = counts.top_k_per_group(by_coll, ["collection"], [F.col("n").desc(), F.col("word").asc()], k)
    return top.select("collection", F.col("rank").cast("int"), "word", "n")


def orphan_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files with lines but no catalogue entry: ``file_name, n_lines, first_written, last_written``."""
    per_file = lines(spark, data_dir, "file_name", "written_at").groupBy("file_name").agg(
        F.count("*").alias("n_lines"), F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"))
    return per_file.join(catalogue(spark, data_dir).select("file_name"), "file_name", "left_anti")


def file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file profile over the union of catalogued files and files that have lines.

    Each block of a file's neighbouring lines is summed up by itself and keeps its distinct words in one list. Only
    words of files with several blocks are compared with each other, so no task holds the words of many files at once.
    """
    rows = distinct_lines_by_file(read_table(spark, data_dir, "text_lines"), ("line", "written_at")).select(
        "file_name", "block", "written_at", plain_tokens(F.col("line")).alias("tokens"))
    blocks = materialize(rows.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.sum(F.size("tokens")).alias("n"), F.array_distinct(F.flatten(F.collect_list("tokens"))).alias("words"),
        F.min("written_at").alias("first"), F.max("written_at").alias("last")), "file_blocks")
    large = blocks.where(~F.col("block").eqNullSafe(0)).select(F.col("file_name").alias("_large")).distinct()
    several = blocks.join(large, F.col("file_name").eqNullSafe(F.col("_large")), "left_semi").select(
        F.col("file_name").alias("_large"), F.explode("words").alias("word")).distinct().groupBy("_large").agg(F.count("*").alias("_words"))
    per_file = blocks.groupBy("file_name").agg(
        F.sum("lines").alias("n_lines"), F.sum("n").alias("n_tokens"), F.max(F.size("words")).alias("_most"),
        F.min("first").alias("first_written"), F.max("last").alias("last_written"))
    per_file = per_file.join(several, F.col("file_name").eqNullSafe(F.col("_large")), "left").withColumn("n_words", F.coalesce("_words", "_most"))
    cat = catalogue(spark, data_dir).select("file_name", "collection", F.lit(True).alias("_in"))
    joined = per_file.join(cat, "file_name", "full_outer")
    return joined.select(
        "file_name",
        F.coalesce("_in", F.lit(False)).alias("in_catalog"),
        "collection",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
        "first_written", "last_written",
    )


# ----------------------------------------------------------------------------------------
# Documents are files: TF-IDF and what builds on it.
# ----------------------------------------------------------------------------------------

def file_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_term_counts(spark, data_dir).select("file_name", "word", "n")


def doc_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and lengths of files; the counts are stored, so that the text is split only once."""
    return tfidf.term_counts_by_block(file_lines(spark, data_dir))


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents are the distinct file names of the catalogue and of the line table."""
    return tfidf.corpus_size(catalogue(spark, data_dir), read_table(spark, data_dir, "text_lines"))


def n_docs(spark: SparkSession, data_dir: str):
    """D as a scalar subquery column, evaluated once per query."""
    return corpus_size(spark, data_dir).scalar()


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.document_frequency(file_word_counts(spark, data_dir), n_docs(spark, data_dir))


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.tf_idf(doc_term_counts(spark, data_dir), n_docs(spark, data_dir))


def tfidf_top_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return tfidf.top_terms(tf_idf(spark, data_dir), k)


def search_files(spark: SparkSession, data_dir: str, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` files that match each text of ``searches`` (column ``search``) best by TF-IDF."""
    return tfidf.search(tf_idf(spark, data_dir), searches, k)


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.inverted_index(file_word_counts(spark, data_dir))


def file_similarity(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    return tfidf.cosine_pairs(tf_idf(spark, data_dir), threshold)


def term_count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, file_name, record``: the term-count line ``word@doc<TAB>n/N`` of every (word, file)."""
    dtc = doc_term_counts(spark, data_dir)
    record = F.concat(F.col("word"), F.lit("@"), F.col("file_name"), F.lit("\t"),
                      F.col("n").cast("string"), F.lit("/"), F.col("doc_len").cast("string"))
    return dtc.select("word", "file_name", record.alias("record"))



# ----------------------------------------------------------------------------------------
# Counts merged from stored partial tables
# ----------------------------------------------------------------------------------------

def utc_day(ts):
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def write_by_batch(table: DataFrame, batch: str, path: str) -> None:
    """Store ``table`` (with a column ``word``) in a folder per value of ``batch``.

    The rows are dealt by ranges of batch and word: a task writes few batches and a large batch is spread over
    several tasks, so the number of files follows the data and not the number of tasks times batches.
    """
    table.repartitionByRange(batch, "word").sortWithinPartitions(batch).write.partitionBy(batch).parquet(path)


def merge_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts kept as one stored table per arrival day, then merged by summing per word.

    The per-day tables are the folders of one table partitioned by ``day``; a day can be
    rewritten or added alone, and the merge reads whatever days are stored.
    """
    by_day = tokens.words(lines(spark, data_dir, "arrived_at", "line").withColumn("day", utc_day(F.col("arrived_at"))), keep=("day",))
    path = new_work_dir(spark, "daily_word_counts")
    write_by_batch(by_day.groupBy("day", "word").agg(F.count("*").alias("n")), "day", path)
    return counts.merge_counts(spark.read.parquet(path).select("word", "n"), ["word"])


def merge_stripes(spark: SparkSession, data_dir: str, neighbors: int = 2) -> DataFrame:
    """Co-occurrence stripes stored per collection (unlabelled files form one more batch), merged."""
    labelled = labelled_lines(spark, data_dir)
    pairs = tokens.context_pairs(labelled, neighbors, ids=("collection",))
    per_batch = co.build_stripes(pairs.select(F.col("collection").alias("batch"), "word", "neighbor")
                                 .withColumn("_key", F.struct("batch", "word")), "_key", "neighbor")
    path = new_work_dir(spark, "collection_stripes")
    write_by_batch(per_batch.select("_key.batch", "_key.word", "stripe"), "batch", path)
    return co.merge_stripes(spark.read.parquet(path).select("word", "stripe"))


# ----------------------------------------------------------------------------------------
# Approximate summaries
# ----------------------------------------------------------------------------------------

def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct(tokens.words(lines(spark, data_dir)), "word").withColumnRenamed("est", "est_words")


def approx_frequent_words(spark: SparkSession, data_dir: str, support: float = 0.001,
                          error: float = 0.0001) -> DataFrame:
    return approx.frequent_items(tokens.words(lines(spark, data_dir)), "word", support, error)


def approx_word_counts(spark: SparkSession, data_dir: str, epsilon: float = 0.0001) -> DataFrame:
    return approx.count_min_estimates(tokens.words(lines(spark, data_dir)), "word", epsilon)


def near_duplicate_files(spark: SparkSession, data_dir: str, min_jaccard: float = 0.8) -> DataFrame:
    """Pairs of files whose token sets nearly coincide (MinHash LSH, exact Jaccard reported)."""
    members = tokens.words(file_lines(spark, data_dir), keep=("file_name",))
    pairs = approx.similar_sets(members, "file_name", "word", min_jaccard)
    return pairs.select(F.col("set_a").alias("file_a"), F.col("set_b").alias("file_b"), "jaccard")


# ----------------------------------------------------------------------------------------
# Graphs over word statistics
# ----------------------------------------------------------------------------------------

def cooccurrence_word_rank(spark: SparkSession, data_dir: str, neighbors: int = 2) -> DataFrame:
    """PageRank of cleaned words over the co-occurrence graph (self and empty neighbours dropped)."""
    cooc = materialize(co.cooccurrence_count(lines(spark, data_dir), neighbors), "word_rank_counts")
    edges = cooc.where((F.col("neighbor") != "") & (F.col("neighbor") != F.col("word"))).select(
        F.col("word").alias("src"), F.col("neighbor").alias("dst"), F.col("n").cast("double").alias("weight"))
    nodes = cooc.select(F.col("word").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    return graph.pagerank(nodes, edges).select(F.col("node").alias("word"), "rank")


def bigram_word_components(spark: SparkSession, data_dir: str, min_count: int = 2) -> DataFrame:
    """Components of the graph linking tokens whose adjacent pairs occur ``min_count`` times."""
    bc = counts.bigram_count(lines(spark, data_dir)).where(F.col("word") != F.col("next_word"))
    undirected = bc.select(F.least("word", "next_word").alias("a"), F.greatest("word", "next_word").alias("b"), "n")
    edges = undirected.groupBy("a", "b").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select("a", "b")
    labels = graph.connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("word"), "component", "size")


# ----------------------------------------------------------------------------------------
# Learned models
# ----------------------------------------------------------------------------------------

def file_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence: ``file_name, word``."""
    return tokens.words(lines(spark, data_dir, "file_name", "line"), keep=("file_name",))


def naive_bayes_collection_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Naive Bayes model of a file's collection from its token counts, stored as a table.

    Scoring jobs read it from ``model_dir``, which must not exist yet.
    """
    path = model_dir or new_work_dir(spark, "naive_bayes_collection_model")
    ml.naive_bayes_model(catalogue(spark, data_dir), file_tokens(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def naive_bayes_collection_predict(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predicted collection of every catalogued file, labelled or not.

    Uses the model stored in ``model_dir``, or trains one on the catalogue's labels.
    """
    cat = catalogue(spark, data_dir)
    model = spark.read.parquet(model_dir) if model_dir else naive_bayes_collection_model(spark, data_dir)
    predicted = ml.naive_bayes_predict(model, cat, file_tokens(spark, data_dir))
    return cat.select("file_name", "collection").join(predicted, "file_name").select(
        "file_name", "collection", "predicted", "score")


def tfidf_file_kmeans(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Clusters of corpus files by cosine similarity of their TF-IDF vectors."""
    return ml.spherical_kmeans(tf_idf(spark, data_dir), k)


def cooccurrence_word_vectors(spark: SparkSession, data_dir: str, dim: int = 64) -> DataFrame:
    """Dense unit vectors of cleaned words from their positive PMI with non-empty neighbours."""
    cooc = co.cooccurrence_count(lines(spark, data_dir)).where(F.col("neighbor") != "")
    return ml.word_vectors(ml.ppmi(cooc), dim)


def word_vector_neighbors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest words of every cleaned word by cosine of their co-occurrence vectors."""
    return ml.nearest_neighbors(cooccurrence_word_vectors(spark, data_dir), k)


def file_topics(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Topic mixture of every file with tokens, from LDA over its word counts."""
    dtc = file_word_counts(spark, data_dir)
    return ml.lda_topics(dtc, k)


def topic_top_words(spark: SparkSession, data_dir: str, k: int = 8, top: int = 10) -> DataFrame:
    """The ``top`` heaviest words of each of the ``k`` topics learned from the files."""
    dtc = materialize(file_word_counts(spark, data_dir), "file_word_counts")
    return ml.topic_words(dtc, ml.lda_topics(dtc, k), top, topics=k)


def bigram_count_by_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent-pair counts per collection; lines of unlabelled or uncatalogued files form ``null``."""
    pairs = tokens.bigrams(labelled_lines(spark, data_dir), ids=("collection",))
    return pairs.groupBy("collection", "word", "next_word").agg(F.count("*").alias("n"))


def file_cluster_profile(spark: SparkSession, data_dir: str, k: int = 8, top: int = 10) -> DataFrame:
    """What each k-means cluster of files holds: size, collection mix and heaviest words.

    ``collections`` maps each collection label (``"(none)"`` for unlabelled or uncatalogued
    files) to its number of files in the cluster; ``top_words`` lists the cluster's ``top``
    words by the summed unit TF-IDF weight of its files, heaviest first.
    """
    scores = materialize(tf_idf(spark, data_dir).select("file_name", "word", "tfidf"), "cluster_profile_scores")
    clusters = materialize(ml.spherical_kmeans(scores, k), "cluster_profile_assignment")
    norms = scores.groupBy("file_name").agg(F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("_norm"))
    weights = (scores.join(norms, "file_name").join(clusters.select("file_name", "cluster"), "file_name")
               .groupBy("cluster", "word").agg(F.sum(F.col("tfidf") / F.col("_norm")).alias("weight")))
    best = counts.top_k_per_group(weights, ["cluster"], [F.col("weight").desc(), F.col("word").asc()], top)
    words = best.groupBy("cluster").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda e: e["word"]).alias("top_words"))
    labelled = clusters.join(catalogue(spark, data_dir).select("file_name", "collection"), "file_name", "left")
    mix = (labelled.groupBy("cluster", F.coalesce("collection", F.lit("(none)")).alias("label"))
           .agg(F.count("*").alias("files"))
           .groupBy("cluster").agg(F.sum("files").alias("n_files"),
                                   F.map_from_entries(F.collect_list(F.struct("label", "files"))).alias("collections")))
    return mix.join(words, "cluster", "left").select("cluster", "n_files", "collections", "top_words")
