"""Readers of headerless comma records and of term-count records, with their reject tables.

Comma records are split at every comma with no quoting or trimming; trailing empty fields
are dropped, as Java's ``String.split`` does. Fields are picked by 0-based position. A line
is valid when enough fields remain and every integer field is an optional sign followed by
ASCII digits within 32 bits. Each reader has a default mode that returns valid rows only and
a strict mode that fails the job on the first invalid line; the matching ``quarantine_*``
function lists every rejected line with its reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.numbers import parse_int32, parse_uint64


@dataclass(frozen=True)
class Field:
    name: str
    position: int
    kind: str = "text"  # "text" or "int"


@dataclass(frozen=True)
class Layout:
    """Positions and types of the fields of one record layout."""
    fields: tuple[Field, ...]
    min_fields: int

    @property
    def int_fields(self) -> tuple[Field, ...]:
        return tuple(f for f in self.fields if f.kind == "int")


# Houses: id, street, city, zip (text), value (int); street and city are not returned.
HOUSE_LAYOUT = Layout(
    fields=(Field("house_id", 0), Field("zip", 3), Field("value", 4, "int")),
    min_fields=5,
)

# People: id, last name, first name, age (int), zip (int).
PEOPLE_LAYOUT = Layout(
    fields=(Field("person_id", 0), Field("last_name", 1), Field("first_name", 2),
            Field("age", 3, "int"), Field("zip", 4, "int")),
    min_fields=5,
)


def split_fields(line: Column) -> Column:
    """Comma fields of a line with trailing empty fields dropped."""
    return F.split(F.regexp_replace(line, ",+\\z", ""), ",")


def _reject_reason(fields: Column, layout: Layout) -> Column:
    reason = F.when(F.size(fields) < layout.min_fields, F.lit("too_few_fields"))
    for f in layout.int_fields:
        reason = reason.when(parse_int32(F.get(fields, f.position)).isNull(), F.lit(f"bad_{f.name}"))
    return reason


def parse_delimited(lines: DataFrame, layout: Layout, keys: tuple[str, ...] = ("file_name", "line_no"),
                    dedupe: bool = True) -> DataFrame:
    """Parse each distinct line: key columns, ``line``, the typed fields and ``reason``.

    ``reason`` is null for valid lines. Rows repeated under the same key are copies of one
    delivered line and are read once (pass ``dedupe=False`` when the caller already did).
    """
    if keys and dedupe:
        # Rows repeated under a key are whole copies, so any copy's line will do. Copies are
        # rare, so the lines are hash-partitioned on the keys and grouped after the exchange
        # instead of being combined (and sorted) before it.
        distinct = lines.select(*keys, "line").repartition(*keys).groupBy(*keys).agg(
            F.any_value("line").alias("line"))
    else:
        distinct = lines
    fields = F.col("_fields")
    typed = []
    for f in layout.fields:
        raw = F.get(fields, f.position)
        value = parse_int32(raw) if f.kind == "int" else raw
        typed.append(F.when(F.col("reason").isNull(), value).alias(f.name))
    return (
        distinct.withColumn("_fields", split_fields(F.col("line")))
        .withColumn("reason", _reject_reason(fields, layout))
        .select(*keys, "line", *typed, "reason")
    )


def valid_records(parsed: DataFrame, layout: Layout, keys: tuple[str, ...] = ("file_name", "line_no"),
                  strict: bool = False) -> DataFrame:
    """Valid rows of a parsed table; with ``strict`` the job fails on the first invalid line."""
    if strict:
        failing = F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("invalid record ("), F.col("reason"), F.lit("): "), F.col("line"))),
        )
        checked = parsed.withColumn("_check", failing)
        return checked.where(F.col("_check").isNull()).select(*keys, *[f.name for f in layout.fields])
    return parsed.where(F.col("reason").isNull()).select(*keys, *[f.name for f in layout.fields])


def rejected_records(parsed: DataFrame, keys: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Invalid rows of a parsed table with the line as delivered and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*keys, "line", "reason")


def read_house_records(house_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed houses ``file_name, line_no, house_id, zip, value``; zip stays text."""
    return valid_records(parse_delimited(house_lines, HOUSE_LAYOUT), HOUSE_LAYOUT, strict=strict)


def quarantine_house_records(house_lines: DataFrame) -> DataFrame:
    """Rejected house lines: ``too_few_fields`` or ``bad_value``."""
    return rejected_records(parse_delimited(house_lines, HOUSE_LAYOUT))


def read_people_records(people_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed people ``file_name, line_no, person_id, last_name, first_name, age, zip``."""
    return valid_records(parse_delimited(people_lines, PEOPLE_LAYOUT), PEOPLE_LAYOUT, strict=strict)


def quarantine_people_records(people_lines: DataFrame) -> DataFrame:
    """Rejected person lines: ``too_few_fields``, ``bad_age`` or ``bad_zip``."""
    return rejected_records(parse_delimited(people_lines, PEOPLE_LAYOUT))


def read_delimited(lines: DataFrame, fields: list[tuple[str, int, str]], min_fields: int | None = None,
                   keys: tuple[str, ...] = ("file_name", "line_no"), strict: bool = False) -> DataFrame:
    """Generic positional reader: ``fields`` lists (name, 0-based position, "text" or "int")."""
    layout = Layout(tuple(Field(n, p, k) for n, p, k in fields),
                    min_fields if min_fields is not None else max(p for _, p, _ in fields) + 1)
    return valid_records(parse_delimited(lines, layout, keys), layout, keys, strict)


# ---------------------------------------------------------------------------------------
# Term-count records: word@doc<TAB>n/N
# ---------------------------------------------------------------------------------------

# word (may hold '@'), '@', doc (no '@' or TAB), TAB, n digits, '/', N digits.
TERM_COUNT_PATTERN = "(?s)^(.+)@([^@\\t]+)\\t([0-9]+)/([0-9]+)\\z"


def parse_term_count_lines(term_count_lines: DataFrame) -> DataFrame:
    """Parse every record: word, doc_id, n, doc_len and their digit texts; null fields if malformed."""
    rec = F.col("record")
    ok = rec.rlike(TERM_COUNT_PATTERN)
    n_text = F.regexp_extract(rec, TERM_COUNT_PATTERN, 3)
    len_text = F.regexp_extract(rec, TERM_COUNT_PATTERN, 4)
    n = parse_uint64(n_text)
    doc_len = parse_uint64(len_text)
    valid = ok & n.isNotNull() & doc_len.isNotNull() & (doc_len > 0)
    return term_count_lines.select(
        "file_name", "line_no", "record",
        F.when(valid, F.regexp_extract(rec, TERM_COUNT_PATTERN, 1)).alias("word"),
        F.when(valid, F.regexp_extract(rec, TERM_COUNT_PATTERN, 2)).alias("doc_id"),
        F.when(valid, n).alias("n"),
        F.when(valid, doc_len).alias("doc_len"),
        F.when(valid, n_text).alias("n_text"),
        F.when(valid, len_text).alias("doc_len_text"),
    )


def term_count_records(term_count_lines: DataFrame) -> DataFrame:
    """One row per (word, doc_id) of valid records whose numbers all agree.

    Identical records count once; a (word, doc) seen with two different (n, N) is dropped.
    A single aggregation decides both, so the conflict check needs no join.
    """
    parsed = parse_term_count_lines(term_count_lines).where(F.col("word").isNotNull())
    agg = parsed.groupBy("word", "doc_id").agg(
        F.min("n").alias("n"), F.max("n").alias("_max_n"),
        F.min("doc_len").alias("doc_len"), F.max("doc_len").alias("_max_len"),
        F.min("n_text").alias("n_text"), F.min("doc_len_text").alias("doc_len_text"),
    )
    return agg.where((F.col("n") == F.col("_max_n")) & (F.col("doc_len") == F.col("_max_len"))).drop(
        "_max_n", "_max_len")


def read_term_counts(term_count_lines: DataFrame) -> DataFrame:
    """Typed term counts ``word, doc_id, n, doc_len`` from valid, non-conflicting records."""
    return term_count_records(term_count_lines).select("word", "doc_id", "n", "doc_len")


def quarantine_term_count_records(term_count_lines: DataFrame) -> DataFrame:
    """Unusable term-count lines: ``malformed`` records, then ``conflict`` records.

    A record conflicts when its (word, doc) also occurs in a valid record with different
    numbers; the check is a window over the (word, doc) key of valid records, whose groups
    are tiny. Malformed lines are kept out of that window so they never pile up under one
    null key.
    """
    parsed = parse_term_count_lines(term_count_lines)
    malformed = parsed.where(F.col("word").isNull()).select(
        "file_name", "line_no", "record", F.lit("malformed").alias("reason"))
    key = Window.partitionBy("word", "doc_id")
    conflicts = (
        parsed.where(F.col("word").isNotNull())
        .withColumn("_conflict", (F.min("n").over(key) != F.max("n").over(key))
                    | (F.min("doc_len").over(key) != F.max("doc_len").over(key)))
        .where(F.col("_conflict"))
        .select("file_name", "line_no", "record", F.lit("conflict").alias("reason"))
    )
    return malformed.unionByName(conflicts)
