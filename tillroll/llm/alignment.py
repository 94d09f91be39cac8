"""Compare two tokenizers: align their tokens by bytes and count which ids stand for the same text.

Each distinct text is tokenised and aligned once, and its counts are weighted
by the number of its copies.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow_text import gathered, released, slices, text_bytes
from tillroll.llm.common import join_groups, staged

SLICE_BYTES = 4 << 20
SPACE = "▁"
MEASURES = "n_a long, n_b long, n_groups long, groups_sha256 string, links binary"


def byte_vocabulary(path: str | None = None) -> str:
    """A byte-level tokenizer file's content; by default ``byte_bpe_50k.json`` of the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def piece_vocabulary(path: str | None = None) -> bytes:
    """A sentence-piece model's content; by default ``piece_bpe_32k.model`` of the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class _Spelling:
    """The bytes of each id of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spelled(self, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each text of ``data``, whether its ids spell it; ``counts`` has the number of ids of each."""
        sizes, lengths = self.sizes[ids], np.diff(ends)
        total = np.diff(np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))])
        same = total == lengths
        found = gathered(self.data, self.sizes, ids[np.repeat(same, counts)])
        wrong = np.append(0, np.cumsum(found != data[np.repeat(same, lengths)]))
        same[same] = np.diff(wrong[np.append(0, np.cumsum(lengths[same]))]) == 0
        return same


@lru_cache(maxsize=1)
def _byte_level(definition: str):
    """The byte-level tokenizer and the bytes of its ids."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    # Printable bytes stand for themselves, the others for characters from 256 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in set(plain))}
    vocabulary = json.loads(definition)["model"]["vocab"]
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    return tokenizer, _Spelling(tokens)


@lru_cache(maxsize=1)
def _pieces(model: bytes):
    """The sentence-piece processor, the bytes of its ids, and the id of a single space."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("words can't be encoded one by one: a piece holds a space after another character")
    tokens = [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
    return processor, _Spelling(tokens), processor.piece_to_id(SPACE)


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words with the spaces before them, of a space and each text, and the offsets of each text's words.

    Neither tokenizer has a token that goes from another character to a space.
    The byte-level one treats white space in a run as a whole, so a word starts
    only at a space after a character that surely is none: printable ASCII, or
    one of two bytes but for those that start with C2.
    """
    spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
    data, offsets = text_bytes(spaced)
    before, lead = np.roll(data, 1), np.roll(data, 2)
    first = (data == 32) & ((before > 32) & (before < 127) | (before > 127) & (lead > 0xC2) & (lead < 0xE0))
    first[offsets[:-1]] = True
    starts = np.flatnonzero(first)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)])
    return words.dictionary_encode(), np.searchsorted(starts, offsets)


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(counts.sum())), counts


def _joined(values: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """Runs of strings, each joined by ``separator``; ``ends`` starts with 0."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), values), pa.scalar(separator, values.type))


def _aligned(words: pa.Array, definition: str, model: bytes) -> tuple[np.ndarray, ...]:
    """For each word: whether both tokenizers spell it, its numbers of tokens, links and groups as text; and all links."""
    tokenizer, spelling_a = _byte_level(definition)
    processor, spelling_b, space = _pieces(model)
    texts = words.to_pylist()
    a, count_a = _flat([x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
    # The model puts a space before each text, but not before an empty one.
    b, count_b = _flat([ids or [space] for ids in processor.encode([text[1:] for text in texts], num_threads=1)])
    data, ends = text_bytes(words)
    good = spelling_a.spelled(a, count_a, data, ends) & spelling_b.spelled(b, count_b, data, ends)

    a, b = a[np.repeat(good, count_a)], b[np.repeat(good, count_b)]
    ends_a, ends_b = np.cumsum(spelling_a.sizes[a]), np.cumsum(spelling_b.sizes[b])
    common, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
    links = a[last_a] * len(spelling_b.sizes) + b[last_b]
    word_ends = np.cumsum(np.where(good, np.diff(ends), 0))
    edges = np.append(0, np.searchsorted(common, word_ends, "right"))
    ids_a, ids_b = (pa.array(x).cast(pa.large_string()) for x in (a, b))
    groups = pc.binary_join_element_wise(_joined(ids_a, np.append(0, last_a + 1), ","), _joined(ids_b, np.append(0, last_b + 1), ","), pa.scalar("|", pa.large_string()))
    return good, count_a, count_b, np.diff(edges), _joined(groups, edges, ";"), links


def _measures(definition: str, model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text").cast(pa.large_string())
            for lo, hi in slices(text_bytes(column)[1], SLICE_BYTES):
                words, bounds = _words(column[lo:hi])
                good, count_a, count_b, count, groups, links = _aligned(words.dictionary, definition, model)
                index = words.indices.to_numpy()
                whole = np.diff(np.append(0, np.cumsum(~good[index]))[bounds]) == 0

                def total(each: np.ndarray) -> np.ndarray:
                    return np.where(whole, np.diff(np.append(0, np.cumsum(each[index]))[bounds]), 0)

                kept = index[np.repeat(whole, np.diff(bounds))]
                n_links = total(count)
                flat = gathered(links, count, kept).astype(np.int64)
                written = _joined(groups.take(pa.array(index)), bounds, ";")
                digests = [hashlib.sha256(text.as_buffer()).hexdigest() if ok else "" for text, ok in zip(written, whole)]
                packed = pa.Array.from_buffers(pa.large_binary(), hi - lo, [
                    None, pa.py_buffer(np.append(0, np.cumsum(8 * n_links))), pa.py_buffer(flat)])
                yield pa.record_batch(
                    [*(batch.column(name)[lo:hi] for name in ("key", "copies")), pa.array(total(count_a)), pa.array(total(count_b)),
                     pa.array(n_links), pa.array(digests, pa.string()), packed.cast(pa.binary())],
                    ["key", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "links"])
    return run


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All links of a batch in a row, and the number of links of each text."""
    data, ends = text_bytes(batch.column("links"))
    return data.view(np.int64), np.diff(ends) // 8


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links, counts = _links(batch)
        found, place = np.unique(links, return_inverse=True)
        n = np.zeros(len(found), np.int64)
        np.add.at(n, place, np.repeat(batch.column("copies").to_numpy(), counts))
        yield pa.record_batch([pa.array(found), pa.array(n)], ["link", "n"])


def _scored(links: np.ndarray, counts: np.ndarray, best: np.ndarray):
    """Add ``n_best`` and ``count_sum`` to each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, each = _links(batch)
            place, ends = np.searchsorted(links, own), np.append(0, np.cumsum(each))
            sums = [np.diff(np.append(0, np.cumsum(x[place]))[ends]) for x in (best.astype(np.int64), counts)]
            rest = batch.drop_columns(["links"])
            yield pa.record_batch([*rest.columns, *map(pa.array, sums)], [*rest.schema.names, "n_best", "count_sum"])
    return run


def align_tokenizers(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align a byte-level tokenizer (A) and a sentence-piece model (B) on every text.

    A reads a space and the text, B the text, before which it puts a space
    itself.  Byte offsets where tokens of both end cut a text into groups; the
    last tokens of a group are linked.  A pair's count is the number of such
    links in all texts.  Returns one row per document: ``id_col``, ``n_a``,
    ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair has the
    highest count of its B id, ties included), ``count_sum`` (over links) and
    ``groups_sha256`` (of all groups, as ``a1,a2|b1;a3|b2``).

    Texts that are null, empty, or not spelled by both tokenizers have zeros
    and no digest.  Ids are distinct; other columns are not read.

    Tokens have at least one byte, so each group gives one link.  Of two linked
    tokens, one ends in the bytes of the other: the number of different pairs
    is bounded by the bytes of both vocabularies, whatever the corpus, and
    their counts are sent to every task.
    """
    digest = F.sha2(F.col(text_col), 256)
    texts = docs.where(F.col(text_col) != "").groupBy(F.col(text_col).alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    measured = staged(texts.select(F.sha2("text", 256).alias("key"), "copies", "text").mapInArrow(
        released(_measures(definition, model)), f"key string, copies long, {MEASURES}"), "aligned")
    pairs = measured.select("copies", "links").mapInArrow(_count_links, "link long, n long").groupBy("link").agg(
        F.sum("n").alias("n")).toArrow().sort_by("link")
    links, counts = (pairs.column(k).to_numpy() for k in range(2))
    b = links % len(_pieces(model)[1].sizes)
    highest = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, b, counts)
    scored = staged(measured.mapInArrow(
        _scored(links, counts, counts == highest[b]),
        "key string, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, n_best long, count_sum long"), "scored")
    rows = docs.select(F.col(id_col).alias("id"), F.when(F.col(text_col) != "", digest).alias("key"))

    def number(name: str):
        return F.coalesce(name, F.lit(0).cast("long"))

    return join_groups(rows, scored, "key", "copies", F.col("id")).select(
        F.col("id").alias(id_col), number("n_a").alias("n_a"), number("n_b").alias("n_b"), number("n_groups").alias("n_groups"),
        number("n_groups").alias("n_links"), number("n_best").alias("n_best"), number("count_sum").alias("count_sum"),
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
