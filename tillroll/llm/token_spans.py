"""Token counts of sections, from one encoding of the whole document."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow_text import text_bytes

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("start", "end", "largest")


def rank_file(path: str | None = None) -> bytes:
    """Content of a byte-level rank file; by default ``byte_bpe_50k.tiktoken`` of the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}), sizes


def allocate(tokens: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """Number of tokens of each section.

    ``tokens`` and ``sections`` hold ascending byte bounds, each range ending
    where the next starts, and both cover the same bytes.  A token across a
    boundary goes to the section of its first byte (``start``), of its last
    byte (``end``), or to the one it overlaps most, the earlier on a tie
    (``largest``).
    """
    first = np.searchsorted(sections, tokens[:-1], "right") - 1
    last = np.searchsorted(sections, tokens[1:] - 1, "right") - 1
    home = last if rule == "end" else first
    if rule == "largest":
        for k in np.flatnonzero(first != last):
            bounds = np.clip(sections[first[k]: last[k] + 2], tokens[k], tokens[k + 1])
            home[k] = first[k] + np.diff(bounds).argmax()
    return np.bincount(home, minlength=len(sections) - 1)


def section_tokens(docs: DataFrame, ranks: bytes, rule: str = "largest", id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Tokens of each paragraph of each document, without encoding any part twice.

    A paragraph ends with its line break.  Returns ``id_col``, ``section``
    (from 0), ``start_char`` and ``end_char`` (code points) and ``n_tokens``;
    a document's counts add up to those of its whole text.  A null or empty
    text has one empty section.  An empty table gives an empty result; other
    columns are not read.

    Byte-level tokens follow each other without gaps, so their byte lengths
    give their offsets, and spans are joined by binary search in each document.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoding(ranks)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            chars = np.concatenate([np.zeros(1, np.int64), np.cumsum((data & 0xC0) != 0x80)])
            breaks = np.flatnonzero(data == 10) + 1
            sections, counts, starts, ends = [], [], [], []
            for text, lo, hi in zip(batch.column(1).to_pylist(), offsets[:-1], offsets[1:]):
                inner = breaks[np.searchsorted(breaks, lo, "right"): np.searchsorted(breaks, hi)]
                bounds = np.concatenate([[lo], inner, [hi]])
                if hi > lo:
                    ids = np.array(encoding.encode_ordinary(text), np.int64)
                    counts.append(allocate(np.concatenate([[lo], lo + np.cumsum(sizes[ids])]), bounds, rule))
                else:
                    counts.append(np.zeros(1, np.int64))
                sections.append(np.arange(len(bounds) - 1))
                starts.append(chars[bounds[:-1]] - chars[lo])
                ends.append(chars[bounds[1:]] - chars[lo])
            owner = np.repeat(np.arange(batch.num_rows), [len(x) for x in counts])
            empty = np.empty(0, np.int64)
            yield pa.record_batch(
                [batch.column(0).take(pa.array(owner)), *(pa.array(np.concatenate([empty, *x])) for x in (sections, starts, ends, counts))],
                [id_col, "section", "start_char", "end_char", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        run, f"`{id_col}` {kind}, section long, start_char long, end_char long, n_tokens long")
