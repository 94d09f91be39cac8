"""Token ids of whole texts for a tokenizer that drops white space."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow_text import gathered, released, slices, text_bytes

SLICE_BYTES = 5 << 20
# Word pieces that are encoded as one text, with a bar between them.
JOINED = 256
# Such texts that are encoded in one call: a tokenizer's results take far more memory than their ids.
ENCODED = 16
BAR = "|"
# Bytes of word pieces whose ids a worker remembers from one slice to the next.
KNOWN_BYTES = 16 << 20
# An ASCII punctuation end after a letter or digit, where the tokenizer starts
# anew.  After a mark or symbol it does not, nor after the letters left out
# here, which its normalization ends with a mark.
MARKED = r"\x{130}\x{958}-\x{95F}\x{9DC}-\x{9DF}\x{A33}-\x{A5E}\x{B5C}\x{B5D}\x{F43}-\x{F69}\x{FB1D}-\x{FB4E}"
ENDED = rf"(?:[^\P{{L}}{MARKED}]|\p{{N}})[!-/:-@\[-`{{-~]+$"


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; by default ``word_bpe_49k.json`` of the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def _encoded(texts: pa.Array, definition: str, bar: int) -> np.ndarray:
    """Ids of all texts in a row, with ``bar`` after each text."""
    found = [np.empty(0, np.uint32)]
    for k in range(0, len(texts), ENCODED):
        part = _tokenizer(definition).encode_batch_fast(texts[k:k + ENCODED].to_pylist(), add_special_tokens=False)
        found += [np.array([*x.ids, bar], np.uint32) for x in part]
    return np.concatenate(found)


def _piece_ids(pieces: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of distinct word pieces in a row, the number of ids of each, and the place of each piece among them.

    Many pieces are encoded as one text, which costs half as much as one call
    for each.  The bar's own id marks where they end; pieces that hold a bar
    are encoded alone.
    """
    bar, = _tokenizer(definition).encode(BAR, add_special_tokens=False).ids
    barred = pc.match_substring(pieces, BAR)
    plain = pieces.filter(pc.invert(barred))
    starts = pa.array([*range(0, len(plain), JOINED), len(plain)], pa.int32())
    joined = pc.binary_join(pa.ListArray.from_arrays(starts, plain), pa.scalar(f" {BAR} ", plain.type))
    ids = _encoded(joined, definition, bar)
    ends = np.flatnonzero(ids == bar)
    flat, sizes = [ids[ids != bar]], [np.diff(ends, prepend=-1) - 1]
    for piece in pieces.filter(barred):
        own = _encoded(pa.array([piece.as_py()]), definition, bar)[:-1]
        flat.append(own)
        sizes.append([len(own)])
    place = np.empty(len(pieces), np.int64)
    place[np.argsort(barred.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(pieces))
    return np.concatenate(flat), np.concatenate(sizes).astype(np.int64), place


class _KnownPieces:
    """Word pieces that this worker has encoded, with their ids.

    Most words of a text occur in the texts before it as well, so a slice
    leaves only its new pieces to encode.  Beyond ``KNOWN_BYTES`` the memory
    starts anew.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.clear()

    def clear(self) -> None:
        self.pieces = pa.array([], pa.large_string())
        self.flat, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64)

    def ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all known pieces in a row, the number of ids of each, and the place of each of ``pieces`` among them."""
        if self.pieces.nbytes > KNOWN_BYTES:
            self.clear()
        found = pc.index_in(pieces, self.pieces)
        new = pieces.filter(found.is_null())
        flat, sizes, place = _piece_ids(new, self.definition)
        places = found.fill_null(-1).to_numpy().astype(np.int64)
        places[places < 0] = len(self.sizes) + place
        self.pieces = pa.concat_arrays([self.pieces, new.take(pa.array(np.argsort(place)))])
        self.flat, self.sizes = np.concatenate([self.flat, flat]), np.concatenate([self.sizes, sizes])
        return self.flat, self.sizes, places


@lru_cache(maxsize=2)
def _known_pieces(definition: str) -> _KnownPieces:
    return _KnownPieces(definition)


def _word_ids(words: pa.Array, definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each word, joined, and the number of ids of each word.

    The tokenizer lower-cases, and starts anew at punctuation after a letter
    or digit, so a word and such an ASCII punctuation end are encoded apart;
    that leaves fewer different pieces.  All other words stay whole, as do
    those that may hold a special token.
    """
    plain = pc.invert(pc.match_substring(words, "<|"))
    low = pc.if_else(plain, pc.ascii_lower(words), words)
    ended = pc.and_(plain, pc.match_substring_regex(low, ENDED))
    core = pc.if_else(ended, pc.ascii_rtrim(low, characters=string.punctuation), low)
    ends = pc.replace_substring_regex(low.filter(ended), r"^(?s:.*?)([!-/:-@\[-`{-~]*)$", r"\1")
    tail = pc.replace_with_mask(pa.repeat(pa.scalar("", low.type), len(low)), ended, ends)
    pieces = pa.concat_arrays([core, tail]).dictionary_encode()
    flat, sizes, place = _known_pieces(definition).ids(pieces.dictionary)
    order = place[pieces.indices.to_numpy()].reshape(2, -1).T.reshape(-1)
    return gathered(flat, sizes, order), sizes[order].reshape(-1, 2).sum(1)


def _slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Words of the texts, a slice of rows at a time: offsets of each text's words, and words as a dictionary."""
    column = column.cast(pa.large_string()).fill_null("")
    for lo, hi in slices(text_bytes(column)[1], size):
        lists = pc.ascii_split_whitespace(column[lo:hi])
        bounds = lists.offsets.to_numpy()
        yield bounds - bounds[0], lists.flatten().dictionary_encode()


def token_ids(column: pa.Array, definition: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of the texts of ``column``, a slice of rows at a time, with the offsets of each text.

    The tokenizer splits at white space and drops it, so a text's ids are the
    ids of its words in a row: each distinct word of a slice is encoded once.
    """
    for bounds, words in _slices(column):
        flat, sizes = _word_ids(words.dictionary, definition)
        index = words.indices.to_numpy()
        yield gathered(flat, sizes, index), np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes[index])])[bounds]


def token_counts(column: pa.Array, definition: str, size: int = SLICE_BYTES // 2) -> np.ndarray:
    """Number of ids of each text of ``column``; the texts' ids are not put together."""
    counts = [np.empty(0, np.int64)]
    for bounds, words in _slices(column, size):
        sizes = _word_ids(words.dictionary, definition)[1]
        counts.append(np.diff(np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes[words.indices.to_numpy()])])[bounds]))
    return np.concatenate(counts)


def with_token_counts(docs: DataFrame, id_col: str, text_col: str, definition: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """``id_col``, the ``extra`` columns and ``n_tokens`` of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns[1:], pa.array(token_counts(batch.column(0), definition))], names)

    rows = docs.select(F.col(text_col).alias("_text"), id_col, *extra)
    names = [id_col, *extra, "n_tokens"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(released(run), f"{fields}, n_tokens long")
