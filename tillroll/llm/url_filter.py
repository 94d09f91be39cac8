"""URL rules and block lists behind a cascade of Bloom filters.

The first filter holds the listed keys, the second the corpus's other keys
that the first lets through by chance, the third the listed keys that the
second lets through, and so on until none is left.  Each level places keys by
hashes of its own, so keys that agree at one level part at the next.  Over the
keys that the cascade was built for, membership is exact, and a lookup needs no
join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import staged
from tillroll.llm.shingles import mix

PASS_RATE = 0.02
# Largest filter that is sent to every task.
MOST_BITS = 1 << 31


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits in 64-bit words, and the number of positions of a key."""
    words: np.ndarray
    hashes: int


def _size(keys: int) -> tuple[int, int]:
    bits = int(-keys * np.log(PASS_RATE) / np.log(2) ** 2) + 64
    return -(-bits // 64), max(1, round(-np.log2(PASS_RATE)))


def _places(number: int, hashes: int, words: int, one: np.ndarray, two: np.ndarray) -> Iterator[np.ndarray]:
    """Bit positions of keys in level ``number``."""
    own = np.uint64(2 * number + 1) * np.uint64(0x9E3779B97F4A7C15 >> 8)
    first, step = mix(one ^ own), mix(two + own) | np.uint64(1)
    for k in range(hashes):
        yield (first + np.uint64(k) * step) % np.uint64(64 * words)


def _passes(number: int, level: Level, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    found = np.ones(len(one), bool)
    for place in _places(number, level.hashes, len(level.words), one, two):
        found &= (level.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found


def reach(levels: list[Level], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Number of levels each key passes in a row; an odd number means that it is listed."""
    depth, going = np.zeros(len(one), np.int64), np.ones(len(one), bool)
    for number, level in enumerate(levels):
        going[going] = _passes(number, level, one[going], two[going])
        depth += going
    return depth


def key_hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("one"), F.xxhash64(key, F.lit("step")).alias("two")]


def build_cascade(keys: DataFrame) -> list[Level]:
    """Levels for ``keys``: distinct rows ``one``, ``two`` (hashes) and ``listed``.

    Each level is filled by a grouped aggregate; only its words, of checked
    size, reach the driver.
    """
    def remaining(levels: list[Level]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                one, two = (batch.column(k).to_numpy().view(np.uint64) for k in range(2))
                yield batch.filter(pa.array(reach(levels, one, two) == len(levels)))
        return keys.mapInArrow(run, "one long, two long, listed boolean") if levels else keys

    levels: list[Level] = []
    while True:
        # Even levels so far: the next one holds listed keys; odd: the others.
        wanted = remaining(levels).where(F.col("listed") == F.lit(len(levels) % 2 == 0)).select("one", "two")
        n = wanted.count()
        if not n:
            return levels
        words, hashes = _size(n)
        if 64 * words > MOST_BITS:
            raise ValueError(f"{n} keys need a larger filter than tasks may hold; split the list by host")

        def place(batches: Iterator[pa.RecordBatch], shape: tuple = (len(levels), hashes, words)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                one, two = (batch.column(k).to_numpy().view(np.uint64) for k in range(2))
                places = np.concatenate(list(_places(*shape, one, two)))
                yield pa.record_batch([pa.array((places >> np.uint64(6)).astype(np.int64)),
                                       pa.array((np.uint64(1) << (places & np.uint64(63))).view(np.int64))], ["word", "bit"])

        filled = wanted.mapInArrow(place, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits"))
        table = filled.toArrow()
        out = np.zeros(words, np.uint64)
        out[table.column("word").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
        levels.append(Level(out, hashes))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)\z", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def _candidates(host: Column, path: Column, hosts: int, paths: int) -> Column:
    """Host suffixes of up to ``hosts`` labels, each with every part of the path of up to ``paths`` names that ends in ``/``."""
    labels, parts = F.split(host, r"\."), F.split(path, "/", paths + 1)
    first = F.greatest(F.lit(1), F.size(labels) - hosts + 1)
    suffixes = F.transform(F.sequence(first, F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    starts = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda k: F.concat(F.array_join(F.slice(parts, F.lit(1), k), "/"), F.lit("/")))
    every = F.flatten(F.transform(suffixes, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    return F.when(F.size(parts) > 1, every).otherwise(F.array().cast("array<string>"))


def judge(pages: DataFrame, rules: dict[str, str], blocked_hosts: DataFrame, id_col: str = "page_id",
          url_col: str = "url") -> DataFrame:
    """Allow or block each url.

    ``rules`` maps keys such as ``example.net/en/`` to ``allow`` or ``block``.
    A key fits its host and all subdomains when the url's path starts with the
    key's, which ends in ``/``; the longest key wins.  Without a fitting rule,
    a url is blocked if its host, or a domain above it, is in the only column
    of ``blocked_hosts``, and allowed otherwise.  Returns one row per page:
    ``id_col``, ``host``, ``path``, ``rule`` and ``verdict``.  A null url, or
    one without ``://``, has an empty host and path and is allowed.  An empty
    table gives an empty result; other columns are not read.
    """
    if bad := [key for key, verdict in rules.items() if not key.endswith("/") or verdict not in ("allow", "block")]:
        raise ValueError(f"rules need a path that ends in / and the verdict allow or block: {bad[:5]}")
    host, path = url_parts(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    listed = blocked_hosts.toDF("host").where("host <> ''").select(F.concat(F.lit("list:"), "host", F.lit("/")).alias("key"))
    if rules:
        listed = listed.unionByName(pages.sparkSession.createDataFrame([(f"rule:{key}",) for key in rules], "key string"))
    # No longer key than the longest listed one can fit.
    most = [max((part.count(mark) for part in parts), default=0) + 1 for mark, parts in (
        (".", [key.split("/", 1)[0] for key in rules]), ("/", [key.split("/", 1)[1] for key in rules]))]
    labels = blocked_hosts.toDF("host").agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    rule_keys = F.transform(_candidates(F.col("host"), F.col("path"), *most), lambda key: F.concat(F.lit("rule:"), key))
    list_keys = F.transform(_candidates(F.col("host"), F.lit("/"), labels, 1), lambda key: F.concat(F.lit("list:"), key))
    keys = parsed.select("id", "host", "path", F.concat(rule_keys, list_keys).alias("keys"))

    # The key universe: hosts and paths repeat, so they are reduced first.
    universe = keys.select("keys").distinct().select(F.explode("keys").alias("key")).distinct()
    hashed = universe.select(*key_hashes(F.col("key")), F.lit(False).alias("listed")).unionByName(
        listed.select(*key_hashes(F.col("key")), F.lit(True).alias("listed")))
    levels = build_cascade(staged(hashed.groupBy("one", "two").agg(F.bool_or("listed").alias("listed")), "keys"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, one, two = batch.column("keys"), batch.column("one"), batch.column("two")
            hit = reach(levels, one.flatten().to_numpy().view(np.uint64), two.flatten().to_numpy().view(np.uint64)) % 2 == 1
            ends = np.concatenate([np.zeros(1, np.int32), np.cumsum(hit, dtype=np.int32)])
            sizes = pc.list_value_length(lists).to_numpy()
            bounds = ends[np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])]
            found = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), lists.flatten().filter(pa.array(hit)))
            yield pa.record_batch([*batch.columns[:3], found], ["id", "host", "path", "found"])

    kind = parsed.schema["id"].dataType.simpleString()
    looked_up = keys.select(
        "id", "host", "path", "keys", F.transform("keys", lambda key: F.xxhash64(key)).alias("one"),
        F.transform("keys", lambda key: F.xxhash64(key, F.lit("step"))).alias("two"),
    ).mapInArrow(members, f"id {kind}, host string, path string, found array<string>")
    fitting = F.filter("found", lambda key: key.startswith("rule:"))
    longest = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("size"), F.substr(key, F.lit(6)).alias("key"))))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map().cast("map<string,string>")
    by_list = F.when(F.size("found") > F.size(fitting), "block").otherwise("allow")
    return looked_up.select("*", longest["key"].alias("rule")).select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.coalesce(F.element_at(verdicts, F.col("rule")), by_list).alias("verdict"))
