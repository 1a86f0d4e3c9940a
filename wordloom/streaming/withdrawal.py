"""A stored corpus with its word statistics, from which files can be withdrawn.

The store is a folder of versions. A version holds four tables: ``lines``, ``files`` (every document's name),
``file_words`` (token counts of each file) and ``word_stats`` (occurrences and files of each token). Each is written to
a new folder and becomes current with one row in the table ``current``, so a run that stops on the way changes nothing and
is simply repeated.
"""

from __future__ import annotations

import uuid
import warnings

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import tfidf
from wordloom.session import new_work_dir
from wordloom.sources.corpus import distinct_lines, distinct_lines_by_file
from wordloom.sources.tables import read_table


class StoredCorpus:
    """The corpus stored under ``path``.

    A withdrawal writes what remains as a new version. The one before still holds the withdrawn files: it is deleted if this
    object wrote it. Versions of earlier runs are left to their owner; ``outdated`` lists them and a warning names them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: set[str] = set()

    def _current(self) -> tuple[int, str | None]:
        """Number and folder name of the current version; -1 and None before the first."""
        try:
            stored = self.spark.read.schema("version long, folder string").parquet(f"{self.path}/current")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1, None
        newest = stored.agg(F.max(F.struct("version", "folder")).alias("v")).first().v
        return (newest.version, newest.folder) if newest else (-1, None)

    def exists(self) -> bool:
        return self._current()[1] is not None

    def table(self, name: str) -> DataFrame:
        """Table ``lines``, ``files``, ``file_words`` or ``word_stats`` of the current version."""
        return self.spark.read.parquet(f"{self.path}/{self._current()[1]}/{name}")

    def _folder(self):
        """The store's file system and a function that makes its paths."""
        context = self.spark.sparkContext
        make = context._jvm.org.apache.hadoop.fs.Path
        return make(self.path).getFileSystem(context._jsc.hadoopConfiguration()), make

    def outdated(self) -> list[str]:
        """Folders of versions that are not current, those of stopped runs included."""
        files, make = self._folder()
        names = [f.getPath().getName() for f in files.listStatus(make(self.path))]
        return [f"{self.path}/{n}" for n in sorted(names) if n.startswith("version-") and n != self._current()[1]]

    def _new_version(self) -> str:
        folder = f"version-{uuid.uuid4().hex}"
        self._written.add(f"{self.path}/{folder}")
        return folder

    def _commit(self, folder: str) -> None:
        version = self._current()[0] + 1
        self.spark.createDataFrame([(version, folder)], "version long, folder string").coalesce(1).write.mode("append").parquet(
            f"{self.path}/current")

    def _clean(self) -> None:
        files, make = self._folder()
        for folder in self.outdated():
            if folder in self._written:
                files.delete(make(folder), True)
        left = self.outdated()
        if left:
            warnings.warn(f"These folders of earlier runs may hold withdrawn files and can be deleted: {', '.join(left)}", stacklevel=3)

    def store(self, text_lines: DataFrame, text_files: DataFrame) -> None:
        """Store the corpus as the first version: each ``line_id`` once, and the statistics of all its words."""
        folder = self._new_version()
        root = f"{self.path}/{folder}"
        distinct_lines(text_lines).write.parquet(f"{root}/lines")
        lines = self.spark.read.parquet(f"{root}/lines")
        text_files.select("file_name").union(lines.select("file_name")).distinct().write.parquet(f"{root}/files")
        # Without line numbers, neighbouring lines can't be counted together.
        words = tfidf.term_counts_by_block(distinct_lines_by_file(lines)) if "line_no" in lines.columns else tfidf.word_counts_by_document(lines)
        words.select("file_name", "word", "n").write.parquet(f"{root}/file_words")
        self.spark.read.parquet(f"{root}/file_words").groupBy("word").agg(
            F.sum("n").alias("n"), F.count("*").alias("df")).write.parquet(f"{root}/word_stats")
        self._commit(folder)

    def withdraw(self, files: DataFrame) -> None:
        """Take the files named in ``files`` (column ``file_name``) out of every stored table.

        Names compare exactly; repeated, null and unknown ones change nothing. What remains is copied without a shuffle of
        its own where the names are few; only the withdrawn files' words are counted again, and subtracted.
        """
        names = files.select("file_name").distinct()
        if not self.table("files").join(names, "file_name", "left_semi").isEmpty():
            folder = self._new_version()
            for name in ("lines", "files", "file_words"):
                self.table(name).join(names, "file_name", "left_anti").write.parquet(f"{self.path}/{folder}/{name}")
            gone = self.table("file_words").join(names, "file_name", "left_semi").groupBy("word").agg(
                F.sum("n").alias("gone_n"), F.count("*").alias("gone_df"))
            self.table("word_stats").join(gone, "word", "left").select(
                "word", (F.col("n") - F.coalesce("gone_n", F.lit(0))).alias("n"),
                (F.col("df") - F.coalesce("gone_df", F.lit(0))).alias("df"),
            ).where("df > 0").write.parquet(f"{self.path}/{folder}/word_stats")
            self._commit(folder)
        self._clean()

    def word_statistics(self) -> DataFrame:
        """``word, n, df, idf`` over the stored files; empty ones count as documents."""
        documents = self.table("files").agg(F.count("*")).scalar()
        return self.table("word_stats").select("word", "n", "df", tfidf.idf(F.col("df"), documents).alias("idf"))


def withdraw_files(spark: SparkSession, data_dir: str, withdrawn: DataFrame, state_dir: str | None = None) -> DataFrame:
    """The stored word statistics after the files in ``withdrawn`` (column ``file_name``) are gone from the stored corpus.

    The corpus is stored first if ``state_dir`` holds none yet.
    """
    corpus = StoredCorpus(spark, state_dir or new_work_dir(spark, "stored_corpus"))
    if not corpus.exists():
        corpus.store(read_table(spark, data_dir, "text_lines"), read_table(spark, data_dir, "text_files"))
    corpus.withdraw(withdrawn)
    return corpus.word_statistics()
