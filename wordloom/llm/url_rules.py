"""Allow and block rules for web addresses, looked up in a cascade of Bloom filters.

A rule is a host and the beginning of a path; it holds for the host and its subdomains, and the longest
rule that fits an address decides. The names under which an address could be listed (its host and
parent domains, each with the path beginnings of the lengths that rules have) are its keys. All keys
of the corpus are known, so the rule list can be held exactly without carrying its texts to every
task: the first filter encodes the listed keys, the second the unlisted keys that the first lets
through, the third the listed keys that the second catches, and so on until nothing is left over.
For any key of the corpus the depth it reaches tells whether it is listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.common import share_package
from wordloom.sources.sinks import materialize

HASHES = 4
#: Bits per key: the first filter lets few keys of a far larger corpus through, the later ones half at most.
FIRST_BITS, LATER_BITS = 32, 8
#: The cascade is sent to every task, so a list that would need more is refused.
MAX_FILTER_BYTES = 512_000_000


def address_parts(url_col: str = "url") -> tuple:
    """The host (A-Z lower-cased) and path of an address; both empty when null or without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower.alias("host"), path.alias("path")


def _bits(first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
    """The ``HASHES`` places of each key in a filter of ``size`` bits, one row per key."""
    with np.errstate(over="ignore"):
        mixed = [first + np.uint64(i) * (second | np.uint64(1)) for i in range(HASHES)]
    return np.stack([(m ^ (m >> np.uint64(29))) % np.uint64(size) for m in mixed], axis=1)


def _passes(level: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    places = _bits(first, second, 8 * len(level))
    return ((level[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def _build_level(keys: DataFrame, n: int, bits_per_key: int) -> np.ndarray:
    """One filter over ``keys`` (``first, second``); tasks send the bytes they set, not the keys."""
    size = 8 * max(8, -(-n * bits_per_key // 8))
    if size // 8 > MAX_FILTER_BYTES:
        raise ValueError(f"{n} listed addresses need a filter of {size // 8} bytes")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _bits(*(batch[c].to_numpy().view(np.uint64) for c in ("first", "second")), size).ravel()
            yield pa.RecordBatch.from_arrays([pa.array((found >> np.uint64(3)).astype(np.int64)),
                                              pa.array(1 << (found & np.uint64(7)).astype(np.int32), pa.int32())],
                                             ["place", "value"])

    level = np.zeros(size // 8, np.uint8)
    for row in keys.mapInArrow(places, "place long, value int").groupBy("place").agg(
            F.bit_or("value").alias("value")).toLocalIterator():
        level[row["place"]] = row["value"]
    return level


def build_cascade(listed: DataFrame, unlisted: DataFrame) -> list[np.ndarray]:
    """Filters that together tell ``listed`` from ``unlisted``, both ``first, second`` key hashes.

    The two tables must not overlap. An empty ``listed`` gives no filter.
    """
    levels: list[np.ndarray] = []
    inside, outside = listed, unlisted
    while n := inside.count():
        level = _build_level(inside, n, LATER_BITS if levels else FIRST_BITS)
        levels.append(level)
        if len(levels) > 60:
            raise RuntimeError("listed and unlisted addresses share their hashes")

        def through(batches: Iterator[pa.RecordBatch], level=level) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = _passes(level, *(batch[c].to_numpy().view(np.uint64) for c in ("first", "second")))
                yield batch.filter(pa.array(keep))

        caught = materialize(outside.mapInArrow(through, "first long, second long"), "filter_level")
        inside, outside = caught, inside
    return levels


def is_listed(levels: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether keys are listed: a key that stops at an even depth is not, at an odd one it is."""
    depth = np.zeros(len(first), np.int64)
    going = np.arange(len(first))
    for level in levels:
        going = going[_passes(level, first[going], second[going])]
        depth[going] += 1
    return depth % 2 == 1


def _hashes(key) -> tuple:
    return F.xxhash64(key).alias("first"), F.xxhash64(F.lit("second"), key).alias("second")


def judge_addresses(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page with an id.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``, for example ``{"example.com/ads/": "block"}``.
    The longest rule that fits decides; where none does, the address is not on the list and allowed.
    A rule's path always begins with ``/``, so an address without a path has no rule.
    """
    lengths = sorted({len(r) - r.index("/") for r in rules})
    labels = sorted({r[:r.index("/")].count(".") + 1 for r in rules})
    parts = share_package(pages).select(F.col(id_col).cast("long").alias("page_id"), *address_parts(url_col)).where("page_id is not null")
    # Only the last labels of a host and the first characters of a path can be in a rule.
    domains = F.array(*[F.when(F.size(F.split("host", r"\.")) >= n, F.substring_index("host", ".", -n)) for n in labels])
    starts = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths])
    keys = F.array_compact(F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p)))))
    if not rules:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    universe = materialize(parts.select(F.explode(keys).alias("key")).distinct().select(*_hashes(F.col("key"))), "address_keys")
    cascades = {}
    for verdict in ("allow", "block"):
        names = [r for r, v in rules.items() if v == verdict]
        listed = pages.sparkSession.createDataFrame([(r,) for r in names], "key string").select(*_hashes(F.col("key")))
        cascades[verdict] = build_cascade(listed, universe.join(F.broadcast(listed), ["first", "second"], "left_anti"))

    @F.pandas_udf("string")
    def listed_as(first: pd.Series, second: pd.Series) -> pd.Series:
        hashes = [s.to_numpy(np.int64).view(np.uint64) for s in (first, second)]
        verdicts = np.full(len(first), None, object)
        for verdict, levels in cascades.items():
            verdicts[is_listed(levels, *hashes)] = verdict
        return pd.Series(verdicts)

    # Keys from long to short: the first listed one is the longest rule that fits.
    by_length = F.reverse(F.array_sort(F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), k.alias("key")))))
    rows = parts.withColumn("keys", by_length)
    most = [F.try_element_at("keys", F.lit(i + 1))["key"] for i in range(len(labels) * len(lengths))]
    judged = rows.select("page_id", "host", "path", F.array(*[
        F.struct(key.alias("rule"), listed_as(*_hashes(key)).alias("verdict")) for key in most]).alias("keys"))
    found = F.try_element_at(F.filter("keys", lambda k: k["rule"].isNotNull() & k["verdict"].isNotNull()), F.lit(1))
    return judged.select("page_id", "host", "path", found["rule"].alias("rule"),
                         F.coalesce(found["verdict"], F.lit("allow")).alias("verdict"))
