"""Term weighting over documents: term counts, document frequency, TF-IDF and what builds on it.

TF-IDF follows this rule: ``tfidf = tf * log10(D / df)``, except that a word
found in every document keeps its term frequency (``tfidf = tf``) instead of scoring 0.
There is no smoothing or normalisation, so MLlib's IDF is not a substitute.

Per-document and per-word totals are computed as small aggregates and joined back rather
than taken as windows: a document or word holding a large share of the rows then lands in a
sort-merge join whose skewed partitions AQE splits, or in a broadcast join when the
aggregate turns out small at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.text import plain_tokens
from wordloom.operators.counts import top_k_per_group
from wordloom.sources.sinks import materialize
from wordloom.operators.tokens import words


def doc_term_counts(lines: DataFrame, doc_col: str = "file_name", line_col: str = "line") -> DataFrame:
    """``doc, word, n, doc_len``: each document's token counts and its length in tokens."""
    return with_lengths(word_counts_by_document(lines, doc_col, line_col), doc_col)


def word_counts_by_document(lines: DataFrame, doc_col: str = "file_name", line_col: str = "line") -> DataFrame:
    """``doc, word, n``: each document's token counts."""
    return words(lines, keep=(doc_col,), line_col=line_col).groupBy(doc_col, "word").agg(F.count("*").alias("n"))


def with_lengths(counts: DataFrame, doc_col: str = "file_name") -> DataFrame:
    """Add ``doc_len``, the document's tokens; ``counts`` are read twice, so store them if they are costly.

    Rows without a document are left out. The lengths are joined from the left, so Spark skips the join where they aren't used.
    """
    lengths = counts.groupBy(doc_col).agg(F.sum("n").cast("long").alias("doc_len"))
    return counts.where(F.col(doc_col).isNotNull()).join(lengths, doc_col, "left").select(doc_col, "word", "n", "doc_len")


def term_counts_by_block(lines: DataFrame, doc_col: str = "file_name") -> DataFrame:
    """``doc, word, n, doc_len`` of lines that come in blocks of neighbouring ones, each in one task (``doc, block, line``).

    A block's tokens are sorted and counted by themselves and stored in one row with their number. Blocks are numbered
    from 0, so most documents have just that one and are complete; only the others' counts are added up across tasks.
    """
    t = F.col("_t")
    tokens = lines.where(F.col(doc_col).isNotNull()).groupBy(doc_col, "block").agg(
        F.array_sort(F.flatten(F.collect_list(plain_tokens(F.col("line"))))).alias("_t")).where(F.size("_t") > 0)
    first = F.filter(F.sequence(F.lit(0), F.size(t) - 1), lambda i: (i == 0) | (F.get(t, i) != F.get(t, i - 1)))
    spans = F.zip_with(first, F.slice(F.concat(first, F.array(F.size(t))), 2, F.size(t)), lambda at, end: F.when(
        at.isNotNull(), F.struct(F.get(t, at).alias("word"), (end - at).cast("long").alias("n"))))
    blocks = materialize(tokens.select(doc_col, "block", F.size(t).cast("long").alias("_len"), spans.alias("_bag")), "block_word_counts")
    several = blocks.where(~F.col("block").eqNullSafe(0)).select(doc_col).distinct()
    whole = blocks.join(several, doc_col, "left_anti").select(doc_col, F.inline("_bag"), F.col("_len").alias("doc_len"))
    parts = blocks.join(several, doc_col, "left_semi")
    lengths = parts.groupBy(doc_col).agg(F.sum("_len").alias("doc_len"))
    added = parts.select(doc_col, F.inline("_bag")).groupBy(doc_col, "word").agg(F.sum("n").alias("n")).join(lengths, doc_col)
    return whole.select(doc_col, "word", "n", "doc_len").unionByName(added)


def corpus_size(*doc_sources: DataFrame, doc_col: str = "file_name") -> DataFrame:
    """``n_docs``: distinct document ids over all sources (catalogue and line tables)."""
    ids = None
    for src in doc_sources:
        part = src.select(F.col(doc_col).alias("doc"))
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct().agg(F.count("*").alias("n_docs"))


def idf(df: Column, n_docs: Column) -> Column:
    return F.log10(n_docs.cast("double") / df)


def document_frequency(term_counts: DataFrame, n_docs: Column, doc_col: str = "file_name") -> DataFrame:
    """``word, df, idf``; ``n_docs`` is a column expression such as a scalar subquery."""
    per_word = term_counts.groupBy("word").agg(F.count("*").alias("df"))
    return per_word.select("word", "df", idf(F.col("df"), n_docs).alias("idf"))


def score(tf: Column, df: Column, n_docs: Column) -> Column:
    """TF-IDF with the every-document rule: words in all documents keep their tf."""
    return F.when(df == n_docs, tf).otherwise(tf * idf(df, n_docs))


def tf_idf(term_counts: DataFrame, n_docs: Column, doc_col: str = "file_name") -> DataFrame:
    """``word, doc, n, doc_len, df, n_docs, tf, tfidf`` for every (word, doc) with n > 0."""
    per_word = term_counts.groupBy("word").agg(F.count("*").alias("df"))
    tf = F.col("n") / F.col("doc_len")
    return (
        term_counts.join(per_word, "word")
        .withColumn("n_docs", n_docs.cast("long"))
        .select("word", doc_col, "n", "doc_len", "df", "n_docs", tf.alias("tf"),
                score(tf, F.col("df"), F.col("n_docs")).alias("tfidf"))
    )


def top_terms(scores: DataFrame, k: int = 10, doc_col: str = "file_name") -> DataFrame:
    """Each document's ``k`` best words by tfidf, ties by word: ``doc, rank, word, tfidf``."""
    top = top_k_per_group(scores, [doc_col], [F.col("tfidf").desc(), F.col("word").asc()], k)
    return top.select(doc_col, F.col("rank").cast("int"), "word", "tfidf")


def search(scores: DataFrame, searches: DataFrame, k: int = 10, doc_col: str = "file_name") -> DataFrame:
    """The ``k`` documents that match each search best: ``search, rank, doc, n_matched, score``.

    ``searches`` has a text column ``search``; equal ones count once. A document scores the sum of its
    tfidf over the distinct words of the search that it holds; ties go to the smaller document.
    """
    wanted = materialize(searches.select("search").distinct().select(
        F.monotonically_increasing_id().alias("_id"), "search", F.array_distinct(plain_tokens(F.col("search"))).alias("_words")), "searches")
    words = wanted.select("_id", F.size("_words").alias("_size"), F.explode("_words").alias("word"))
    found = materialize(scores.select("word", doc_col, "tfidf").join(words.select("word").distinct(), "word", "left_semi"), "searched_words")
    # The k best documents of any one word of a search already score ``_least``, so every document among the search's best
    # has a word that scores at least an equal share of it. Only such documents are scored, which keeps most of those that
    # hold just a common word out.
    best = top_k_per_group(found, ["word"], [F.col("tfidf").desc()], k).where(F.col("rank") == k).select("word", F.col("tfidf").alias("_least"))
    least = words.join(best, "word").groupBy("_id").agg(F.max("_least").alias("_least"))
    shares = materialize(words.join(least, "_id", "left").select(
        "_id", "word", (F.coalesce("_least", F.lit(0.0)) / F.col("_size") * (1 - 1e-9)).alias("_share")), "search_shares")
    likely = found.join(shares, "word").where(F.col("tfidf") >= F.col("_share")).select("_id", doc_col).distinct()
    matched = likely.join(words.select("_id", "word"), "_id").join(found, ["word", doc_col]).groupBy("_id", doc_col).agg(
        F.count("*").alias("n_matched"), F.sum("tfidf").alias("score"))
    top = top_k_per_group(matched, ["_id"], [F.col("score").desc(), F.col(doc_col).asc()], k)
    return top.join(wanted, "_id").select("search", F.col("rank").cast("int"), doc_col, "n_matched", "score")


def inverted_index(term_counts: DataFrame, doc_col: str = "file_name") -> DataFrame:
    """``word, df, postings``: the sorted list of (document, count) for every word."""
    return term_counts.groupBy("word").agg(
        F.count("*").alias("df"),
        F.array_sort(F.collect_list(F.struct(F.col(doc_col).alias(doc_col), F.col("n").alias("n")))).alias(
            "postings"),
    )


def cosine_pairs(vectors: DataFrame, threshold: float = 0.8, doc_col: str = "file_name",
                 dim_col: str = "word", weight_col: str = "tfidf") -> DataFrame:
    """All pairs of documents whose cosine similarity is at least ``threshold``, exactly.

    Vectors are normalised and their dimensions put in one global order, rarest first. From any place in that order
    on, two vectors add at most the product of the norms of what is left of them to their dot product. So only common
    dimensions where that product still reaches ``0.9 * threshold`` are looked at first, and only pairs for which they
    sum up to the missing tenth are compared whole. Words common to many documents mostly stay out of the
    first join, and unlike documents that share a few rare words out of the second. Documents and dimensions are
    replaced by numeric ids first so that the large joins compare longs, not strings.

    Output: ``file_a, file_b, cosine`` with ``file_a < file_b``.
    """
    v = materialize(vectors.select(F.col(doc_col).alias("doc"), F.col(dim_col).alias("dim"),
                                   F.col(weight_col).cast("double").alias("w")).where(F.col("w") != 0),
                    "cosine_vectors")
    docs = materialize(
        v.groupBy("doc").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_norm"))
        .withColumn("doc_id", F.monotonically_increasing_id()), "cosine_docs")
    dims = materialize(v.groupBy("dim").agg(F.count("*").alias("_dim_df"))
                       .withColumn("dim_id", F.monotonically_increasing_id()), "cosine_dims")
    unit = (
        v.join(docs, "doc").join(dims, "dim")
        .select("doc_id", "dim_id", (F.col("w") / F.col("_norm")).alias("u"), "_dim_df")
    )
    # Running sum of squares from the end of the global order: the squared norm of what is left from each entry on.
    order = Window.partitionBy("doc_id").orderBy(F.col("_dim_df").desc(), F.col("dim_id").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    entries = materialize(unit.withColumn("_suffix_sq", F.sum(F.col("u") * F.col("u")).over(order)),
                          "cosine_entries")
    left = 0.9 * threshold
    early = entries.where((F.col("_suffix_sq") >= left * left - 1e-12) & (F.col("_dim_df") > 1))
    a, b = (early.select(F.col("doc_id").alias(side), "dim_id", F.col("u").alias(f"u_{side}"), F.col("_suffix_sq").alias(f"left_{side}")) for side in "ab")
    shared = a.join(b, "dim_id").where((F.col("a") < F.col("b")) & (F.col("left_a") * F.col("left_b") >= left * left - 1e-12))
    candidates = materialize(shared.groupBy("a", "b").agg(F.sum(F.col("u_a") * F.col("u_b")).alias("_dot")).where(
        F.col("_dot") >= threshold - left - 1e-9).select("a", "b"), "cosine_candidates")
    sides = {side: entries.select(F.col("doc_id").alias(side), "dim_id", F.col("u").alias(f"u_{side}")) for side in "ab"}
    matched = candidates.join(sides["a"], "a").join(sides["b"].join(candidates.select("b"), "b", "left_semi"), ["b", "dim_id"])
    dots = matched.groupBy("a", "b").agg(F.sum(F.col("u_a") * F.col("u_b")).alias("cosine")).where(
        F.col("cosine") >= threshold)
    names = docs.select("doc_id", "doc")
    named = (dots.join(names.withColumnRenamed("doc_id", "a").withColumnRenamed("doc", "name_a"), "a")
             .join(names.withColumnRenamed("doc_id", "b").withColumnRenamed("doc", "name_b"), "b"))
    return named.select(
        F.least("name_a", "name_b").alias("file_a"), F.greatest("name_a", "name_b").alias("file_b"), "cosine")
