"""Phrases whose words occur together far more often than apart, mined with weighted automata.

An automaton stores counted word sequences as a tree: each state adds a word to
the sequence of the state before it, and its weight is the sequence's count.
Every slice of text gives automata, cut by a range of prefixes; those of a range
are united, their weights added up; and the parts of a phrase are looked up in
the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrow_text import slices, text_bytes
from tillroll.llm.common import MARK_POSITIONS, marks, staged
from tillroll.llm.shingles import mix, word_hashes

SLICE_BYTES = 8 << 20
# Text whose automata one task unites.
RANGE_BYTES = 16 << 20
# Parts of a language whose phrases are ranked apart before the last ranking.
SHARDS = 64
AUTOMATON = "range long, lang string, total long, automaton binary"
PHRASES = "lang string, size int, phrase string, n long, mark long"

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[list(b".,;:!?\n\v\f\r")] = True
_ENDS_WORD = _ENDS_PIECE.copy()
_ENDS_WORD[list(b" \t")] = True


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words in ascending order, the words of all texts in a row as places among them, and their pieces."""
    line = pa.scalar("\n", pa.large_string())
    data, _ = text_bytes(pc.binary_join_element_wise(pc.ascii_lower(texts), pa.scalar("", pa.large_string()), line))
    inside = np.concatenate([[False], ~_ENDS_WORD[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts))
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside[1:-1]])])
    words = words.dictionary_encode()
    order = pc.sort_indices(words.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return words.dictionary.take(pa.array(order)), rank[words.indices.to_numpy()], np.searchsorted(np.flatnonzero(_ENDS_PIECE[data]), starts)


def _counted(paths: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ``paths`` in ascending order, with their counts added up."""
    order = np.lexsort(paths.T[::-1])
    paths = paths[order]
    new = np.append(True, (paths[1:] != paths[:-1]).any(1))[: len(paths)]
    return paths[new], np.add.reduceat(counts[order], np.flatnonzero(new)) if len(paths) else counts


def _states(paths: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, depth, label and weight of each state for sorted distinct sequences, which end in -1.

    A sequence adds a state for each word after the prefix that it shares with
    the one before it.
    """
    new = np.ones(paths.shape, bool)
    new[1:] = np.logical_or.accumulate(paths[1:] != paths[:-1], 1)
    row, depth = np.nonzero(new & (paths >= 0))
    final = depth + 1 == (paths >= 0).sum(1)[row]
    return row, depth.astype(np.int8), paths[row, depth], np.where(final, counts[row], 0)


def _sequences(depth: np.ndarray, label: np.ndarray, weight: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The counted sequences of one or more automata in a row."""
    paths = np.full((len(depth), width), -1, np.int64)
    for level in range(width):
        last = np.maximum.accumulate(np.where(depth == level, np.arange(len(depth)), 0))
        paths[:, level] = np.where(depth >= level, label[last], -1)
    return paths[weight > 0], weight[weight > 0]


def _place(hashes: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """A hash of each word sequence."""
    out = np.zeros(len(paths), np.uint64)
    for label in paths.T:
        out = mix(out + np.where(label >= 0, hashes[label], np.uint64(1)))
    return out


def _lists(values: pa.Array, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def _automata(lang: str, words: pa.Array, paths: np.ndarray, counts: np.ndarray, total: int, ranges: int) -> pa.RecordBatch:
    """One automaton for each range of prefixes, the first two words; the first also has the number of all words."""
    hashes = word_hashes(*text_bytes(words))[0]
    part = (_place(hashes, paths[:, :2]) % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part, paths, counts = part[order], paths[order], counts[order]
    row, depth, label, weight = _states(np.column_stack([part, paths]), counts)
    keep = depth > 0
    row, depth, label, weight = part[row[keep]], depth[keep] - 1, label[keep], weight[keep]
    # Each automaton has its own alphabet.
    letters, label = np.unique(row * len(words) + label, return_inverse=True)
    used = np.unique(part)
    states, alphabet = (np.append(np.searchsorted(x, used), len(x)) for x in (row, letters // max(len(words), 1)))
    label = label - alphabet[np.searchsorted(used, row)]
    table = pa.record_batch([
        _lists(words.take(pa.array(letters % max(len(words), 1))), alphabet), _lists(pa.array(depth, pa.int8()), states),
        _lists(pa.array(label, pa.int32()), states), _lists(pa.array(weight, pa.int64()), states)], ["words", "depth", "label", "weight"])
    totals = np.where(np.arange(len(used)) == 0, total, 0)
    return pa.record_batch([pa.array(used), pa.array([lang] * len(used), pa.string()), pa.array(totals), pa.array(
        [_packed(table.slice(k, 1)) for k in range(len(used))], pa.binary())], ["range", "lang", "total", "automaton"])


def _packed(automaton: pa.RecordBatch) -> bytes:
    """An automaton in compressed form: sorted words and labels need a fraction of their size."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, automaton.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(automaton)
    return sink.getvalue().to_pybytes()


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """Texts of one language each, in slices."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            texts = batch.column("text").filter(pc.equal(langs.indices, k)).cast(pa.large_string())
            for lo, hi in slices(text_bytes(texts)[1], SLICE_BYTES):
                yield lang, texts[lo:hi]


def _short_sequences(ranges: int):
    """Automata of words and word pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            words, index, pieces = _words(texts)
            follows = pieces[1:] == pieces[:-1]
            singles = np.column_stack([index, np.full(len(index), -1)])
            pairs = np.column_stack([index[:-1], index[1:]])[follows]
            paths = np.concatenate([singles, pairs])
            yield _automata(lang, words, *_counted(paths, np.ones(len(paths), np.int64)), len(index), ranges)
    return run


def _long_sequences(ranges: int, frequent: np.ndarray):
    """Automata of three words, both of whose pairs may be frequent: no other can be."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            words, index, pieces = _words(texts)
            hashes = word_hashes(*text_bytes(words))[0]
            pairs = np.column_stack([index[:-1], index[1:]])
            place = _place(hashes, pairs) % np.uint64(MARK_POSITIONS)
            marked = (frequent[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool) & (pieces[1:] == pieces[:-1])
            both = np.flatnonzero(marked[:-1] & marked[1:])
            paths = np.column_stack([index[both + k] for k in range(3)])
            yield _automata(lang, words, *_counted(paths, np.ones(len(paths), np.int64)), 0, ranges)
    return run


def _united(least: int, width: int):
    """Unite the automata of a range; returns sequences that occur ``least`` times, and the number of words (size 0)."""
    def run(table: pa.Table) -> pa.Table:
        out = []
        for lang in pc.unique(table.column("lang")).to_pylist():
            own = table.filter(pc.equal(table.column("lang"), lang))
            automata = pa.concat_tables(pa.ipc.open_stream(x.as_buffer()).read_all() for x in own.column("automaton")).combine_chunks()
            lists = {name: automata.column(name).combine_chunks() for name in automata.column_names}
            letters = lists["words"].flatten().dictionary_encode()
            order = pc.sort_indices(letters.dictionary).to_numpy()
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            first = lists["words"].offsets.to_numpy()[:-1] - lists["words"].offsets.to_numpy()[0]
            states = pc.list_value_length(lists["label"]).to_numpy()
            label = rank[letters.indices.to_numpy()][lists["label"].flatten().to_numpy() + np.repeat(first, states)]
            paths, n = _counted(*_sequences(lists["depth"].flatten().to_numpy(), label, lists["weight"].flatten().to_numpy(), width))
            paths, n = paths[n >= least], n[n >= least]
            words = letters.dictionary.take(pa.array(order)).cast(pa.string())
            place = _place(word_hashes(*text_bytes(words))[0], paths) % np.uint64(MARK_POSITIONS)
            parts = [words.take(pa.array(np.where(label < 0, 0, label), mask=label < 0)) for label in paths.T]
            phrase = pc.binary_join_element_wise(*parts, " ", null_handling="skip") if len(paths) else pa.array([], pa.string())
            total = pc.sum(own.column("total")).as_py()
            out.append(pa.table({
                "lang": pa.array([lang] * (len(n) + 1), pa.string()), "size": pa.array(np.append((paths >= 0).sum(1), 0), pa.int32()),
                "phrase": pa.concat_arrays([phrase, pa.array([""])]), "n": np.append(n, total), "mark": np.append(place.astype(np.int64), 0)}))
        return pa.concat_tables(out)
    return run


def _frequent_sequences(docs: DataFrame, least: int) -> DataFrame:
    """Counts of all sequences of one to three words that occur ``least`` times in a language; size 0 has all words."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ranges = size // RANGE_BYTES + 1

    def united(sequences, width: int) -> DataFrame:
        return staged(docs.mapInArrow(sequences, AUTOMATON).groupBy("range").applyInArrow(_united(least, width), PHRASES), "phrases")

    short = united(_short_sequences(ranges), 2)
    packed = marks(short.where("size = 2").select("mark")).toArrow()
    frequent = np.zeros(MARK_POSITIONS // 64, np.uint64)
    frequent[packed.column(0).to_numpy()] = packed.column(1).to_numpy().view(np.uint64)
    return short.unionByName(united(_long_sequences(ranges, frequent), 3).where("size > 0")).drop("mark")


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10, cover: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words in each language.

    Words are runs of characters other than space and tab, with A-Z
    lower-cased, in pieces that end at ``.,;:!?`` and line ends.  A phrase
    occurs ``a`` times, at least ``least``.  Cut in two parts that occur ``l``
    and ``r`` times, it scores ``1000000 * a * a / (l * r)``, rounded down; the
    lowest-scoring cut counts, the first of equal ones.  A phrase is dropped if
    a longer one that holds it occurs at least ``cover`` percent as often.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language) and ``score``, the highest score first, then the
    highest ``a``, then in the order of the phrases' bytes.  A null text is
    empty, a null language ``und``.  Texts without phrases and an empty table
    give no rows; other columns are not read, and repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    every = _frequent_sequences(texts, least)
    totals = every.where("size = 0").groupBy("lang").agg(F.sum("n").alias("total"))
    every = every.where("size > 0")
    phrases = every.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    def words(first: Column, count: Column) -> Column:
        return F.array_join(F.slice("words", first, count), " ")

    def part(name: str) -> DataFrame:
        return every.select("lang", F.col("phrase").alias(f"part_{name}"), F.col("n").alias(name))

    k = F.col("k")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", words(F.lit(1), k).alias("part_l"), words(k + 1, F.col("size") - k).alias("part_r"))
    scored = cuts.join(part("l"), ["lang", "part_l"]).join(part("r"), ["lang", "part_r"]).withColumn("score", F.expr(
        "(1000000 * cast(a as decimal(20)) * cast(a as decimal(12))) div (cast(l as decimal(19)) * cast(r as decimal(19)))"))
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").select("lang", "a", F.explode(F.array(words(F.lit(1), F.lit(2)), words(F.lit(2), F.lit(2)))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = best.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < cover * F.col("cut.a"), F.lit(True)))

    # The best of each shard, then the best of these.
    order = [F.desc("cut.score"), F.desc("cut.a"), "phrase"]
    shard = F.pmod(F.xxhash64("phrase"), F.lit(SHARDS))
    near = kept.withColumn("shard", shard).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "shard").orderBy(*order))).where(F.col("rank") <= top)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", "rank", "phrase", "cut.a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
