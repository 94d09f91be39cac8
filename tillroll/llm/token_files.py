"""Token files: frequency-ranked ids in a byte-aligned variable-length code.

Each id is replaced by its rank among all ids, the most frequent first, and
written in one to four bytes.  The byte counts of four ids share one control
byte; control and data bytes lie in separate columns, so numpy decodes whole
documents by table lookup.  A token folder holds ``ids`` (the id of each rank)
and ``documents`` (in ascending id order), both Parquet.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrow_text import released, text_bytes
from tillroll.llm.common import staged
from tillroll.llm.tokens import token_ids

DOCUMENTS = "doc_id long, n_tokens long, control binary, data binary"

# For each control byte: the byte counts of its four values, and for each of
# their 16 bytes the place among the group's data bytes, or 16 for a zero byte.
_COUNTS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_WITHIN = np.arange(4) < _COUNTS[:, :, None]
_PLACES = np.where(_WITHIN, (np.cumsum(_COUNTS, 1) - _COUNTS)[:, :, None] + np.arange(4), 16).reshape(256, 16)
_GROUP = _COUNTS.sum(1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Control bytes, data bytes and byte count of each value; the number of values divides by four."""
    values = np.ascontiguousarray(values, "<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    control = extra.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control, data, extra + 1


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The values, four for each control byte."""
    padded = np.concatenate([data, np.zeros(1, np.uint8)])
    first = np.cumsum(_GROUP[control]) - _GROUP[control]
    places = _PLACES[control]
    return padded[np.where(places < 16, places + first[:, None], len(data))].reshape(-1).view("<u4")


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values that lie one after the other in ``data``; ``ends`` starts with 0."""
    offsets = pa.py_buffer(np.ascontiguousarray(ends, np.int64))
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, offsets, pa.py_buffer(data)]).cast(pa.binary())


def _ends(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def _ids(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for ids, offsets in token_ids(batch.column(1), definition):
                rows, size = len(offsets) - 1, np.uint16 if ids.max(initial=end_id) < 1 << 16 else np.uint32
                closed = np.insert(ids, offsets[1:], end_id).astype(size)
                ends = offsets + np.arange(rows + 1)
                yield pa.record_batch([
                    batch.column(0)[done: done + rows], pa.array(np.diff(ends)), _binary(closed, ends * closed.itemsize),
                ], ["doc_id", "n_tokens", "ids"])
                done += rows
    return run


def _stored_ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The ids of each document, stored in two or four bytes each."""
    for n, ids in zip(batch.column("n_tokens").to_pylist(), batch.column("ids")):
        yield np.frombuffer(ids.as_buffer(), np.uint16 if ids.as_buffer().size == 2 * n else np.uint32)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(np.concatenate([np.empty(0, np.uint16), *_stored_ids(batch)]), minlength=len(total))
        found[: len(total)] += total
        total = found
    used = np.flatnonzero(total)
    yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "n"])


def _encoded(ranks: np.ndarray):
    """Code all documents of a batch at once; each starts a group of four values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column("n_tokens").to_numpy()
            groups = _ends((counts + 3) // 4)
            values = np.zeros(4 * int(groups[-1]), np.uint32)
            values[_places_of(counts, groups)] = ranks[np.concatenate([np.empty(0, np.uint16), *_stored_ids(batch)])]
            control, data, _ = encode(values)
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("n_tokens"), _binary(control, groups), _binary(data, _ends(_GROUP[control])[groups]),
            ], ["doc_id", "n_tokens", "control", "data"])
    return run


def _places_of(counts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Places of all documents' values, of which each document's first group is given."""
    first = 4 * groups[:-1] - _ends(counts)[:-1]
    return np.arange(int(counts.sum())) + np.repeat(first, counts)


def _with_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the partition's number and the ids before each document in it."""
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        ends = _ends(batch.column("n_tokens").to_numpy()) + before
        before = int(ends[-1])
        yield pa.record_batch(
            [pa.array(np.full(batch.num_rows, part, np.int32)), pa.array(ends[:-1]), *batch.columns],
            ["part", "start", *batch.schema.names])


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode every text, append ``end_id``, and write a new token folder at ``path``.

    A null or empty text gives the end id alone.  Ids of documents are unique
    longs.  An empty table gives a folder without documents.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    plain = staged(texts.mapInArrow(released(_ids(definition, end_id)), "doc_id long, n_tokens long, ids binary"), "ids")
    counts = plain.select("n_tokens", "ids").mapInArrow(_count_ids, "id long, n long")
    # At most one row for each id of the vocabulary.
    used = {r.id: r.n for r in counts.groupBy("id").agg(F.sum("n").alias("n")).collect()} or {end_id: 0}
    order = sorted(used, key=lambda i: (-used[i], i))
    ranks = np.zeros(max(order) + 1, np.uint32)
    ranks[order] = np.arange(len(order))
    table = docs.sparkSession.createDataFrame(list(enumerate(order)), "rank long, id long")
    table.coalesce(1).write.parquet(os.path.join(path, "ids"))
    # Ordering samples its input, so the stored ids are ordered first and coded after that.
    ordered = plain.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(_encoded(ranks), DOCUMENTS)
    ordered.mapInArrow(_with_starts, f"part int, start long, {DOCUMENTS}").write.parquet(os.path.join(path, "documents"))


def _decoded(id_of_rank: np.ndarray, before: dict[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").to_numpy()
            first = np.array([before[p] for p in parts.tolist()], np.int64)
            counts = batch.column("n_tokens").to_numpy()
            (control, groups), (data, _) = (text_bytes(batch.column(name)) for name in ("control", "data"))
            joined = id_of_rank[decode(control, data)[_places_of(counts, groups)]]
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(batch.column("start").to_numpy() + first), batch.column("n_tokens"),
                _binary(joined, 4 * _ends(counts)),
            ], ["doc_id", "start", "n_tokens", "ids"])
    return run


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian, 32 bits each)."""
    # Bounded by the vocabulary, and by the number of written partitions.
    ids = [r.id for r in spark.read.parquet(os.path.join(path, "ids")).orderBy("rank").collect()]
    stored = spark.read.schema(f"part int, start long, {DOCUMENTS}").parquet(os.path.join(path, "documents"))
    before, total = {}, 0
    for r in stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect():
        before[r.part], total = total, total + r.n
    return stored.mapInArrow(
        _decoded(np.array(ids, "<u4"), before), "doc_id long, start long, n_tokens long, ids binary")
