"""Row generators over lines: plain tokens, cleaned slots, bigrams and context pairs.

All of them take a DataFrame with a ``line`` column and pass the caller's id columns
through, so they can be fed delivered lines, document lines or streams alike. Every pair is
generated from the line's own array: no self-join, and the fan-out is bounded by the
radius.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import clean_slots, plain_tokens


def tokenize(lines: DataFrame, ids: Sequence[str] = ("line_id",), line_col: str = "line") -> DataFrame:
    """One row per plain token: ``*ids, pos, word`` with 0-based positions."""
    return lines.select(*ids, F.posexplode(plain_tokens(F.col(line_col))).alias("pos", "word"))


def words(lines: DataFrame, keep: Sequence[str] = (), line_col: str = "line") -> DataFrame:
    """Plain tokens without positions: ``*keep, word``; the cheapest input of counting jobs."""
    return lines.select(*keep, F.explode(plain_tokens(F.col(line_col))).alias("word"))


def clean_tokens(lines: DataFrame, ids: Sequence[str] = ("line_id",), line_col: str = "line") -> DataFrame:
    """One row per cleaned slot, emptied slots included: ``*ids, pos, word``.

    Lines with fewer than two slots give no rows.
    """
    return lines.select(*ids, F.posexplode(clean_slots(F.col(line_col))).alias("pos", "word"))


def bigrams(lines: DataFrame, ids: Sequence[str] = ("line_id",), line_col: str = "line") -> DataFrame:
    """Ordered adjacent token pairs within a line: ``*ids, pos, word, next_word``."""
    toks = lines.select(*ids, plain_tokens(F.col(line_col)).alias("_t"))
    return (
        toks.where(F.size("_t") > 1)
        .select(*ids, "_t", F.posexplode(F.slice("_t", 1, F.size("_t") - 1)).alias("pos", "word"))
        .select(*ids, "pos", "word", F.get("_t", F.col("pos") + 1).alias("next_word"))
    )


def context_pairs(lines: DataFrame, neighbors: int = 2, ids: Sequence[str] = ("line_id",),
                  line_col: str = "line") -> DataFrame:
    """Pairs of each non-empty cleaned word with every other slot within ``neighbors``.

    Columns ``*ids, pos, word, neighbor_pos, neighbor``. Windows are clipped to the line; an
    empty slot is never a centre but is a neighbour. ``neighbors <= 0`` gives no rows.
    """
    offsets = [d for d in range(-neighbors, neighbors + 1) if d != 0]
    slots_df = lines.select(*ids, clean_slots(F.col(line_col)).alias("_t"))
    if not offsets:
        return slots_df.where(F.lit(False)).select(
            *ids, F.lit(0).alias("pos"), F.lit("").alias("word"),
            F.lit(0).alias("neighbor_pos"), F.lit("").alias("neighbor"))
    centres = slots_df.select(*ids, "_t", F.posexplode("_t").alias("pos", "word")).where(F.col("word") != "")
    return (
        centres.select(*ids, "_t", "pos", "word",
                       F.explode(F.array(*[F.lit(d) for d in offsets])).alias("_d"))
        .withColumn("neighbor_pos", F.col("pos") + F.col("_d"))
        .where((F.col("neighbor_pos") >= 0) & (F.col("neighbor_pos") < F.size("_t")))
        .select(*ids, "pos", "word", "neighbor_pos", F.get("_t", F.col("neighbor_pos")).alias("neighbor"))
    )


def slot_pairs(lines: DataFrame, neighbors: int = 2, ids: Sequence[str] = (), line_col: str = "line") -> DataFrame:
    """Each two slots of a line within ``neighbors`` once, whatever their order: ``*ids, least, greatest``.

    ``least`` may be empty; two empty slots give no row.
    """
    slots_df = lines.select(*ids, clean_slots(F.col(line_col)).alias("_t"))
    offsets = F.array(*[F.lit(d) for d in range(1, neighbors + 1)]).cast("array<int>")
    pairs = slots_df.select(*ids, "_t", F.posexplode("_t").alias("_pos", "_a")).select(*ids, "_t", "_pos", "_a", F.explode(offsets).alias("_d"))
    pairs = pairs.where(F.col("_pos") + F.col("_d") < F.size("_t")).select(*ids, "_a", F.get("_t", F.col("_pos") + F.col("_d")).alias("_b"))
    return pairs.select(*ids, F.least("_a", "_b").alias("least"), F.greatest("_a", "_b").alias("greatest")).where("greatest <> ''")


def context_sizes(lines: DataFrame, neighbors: int = 2, line_col: str = "line") -> DataFrame:
    """Per non-empty cleaned word occurrence, the number of neighbour slots it sees.

    Summing ``slots`` per word gives the co-occurrence marginal without generating pairs.
    """
    slots_df = lines.select(clean_slots(F.col(line_col)).alias("_t"))
    centres = slots_df.select(F.size("_t").alias("_len"), F.posexplode("_t").alias("pos", "word")).where(
        F.col("word") != "")
    width = (F.least(F.col("pos") + neighbors, F.col("_len") - 1)
             - F.greatest(F.col("pos") - neighbors, F.lit(0)))
    return centres.select("word", (width if neighbors > 0 else F.lit(0)).cast("long").alias("slots"))
