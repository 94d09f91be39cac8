"""Near duplicates from bottom-k sketches of word shingles.

One hash function orders all shingles; a document's sketch is its ``SKETCH``
smallest hashes.  Documents that are similar share many of these, so inverted
lists of retained values propose pairs, the sketch of a pair's union estimates
their similarity, and the full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow_text import released
from tillroll.llm.common import rows_with_keys, rows_without_keys, staged
from tillroll.llm.components import components
from tillroll.llm.shingles import mix, shingle_sets

SKETCH = 64
# A pair at the similarity bound shares about four fifths of its retained
# values.  It shares half of them, and so meets in one of the rarest half, but
# for a chance of about two in a hundred million.
SHARED = 0.5
# Members of a list that are all compared with each other.  A longer list is
# first cut into cells of about PROBE members, by those members for which it is
# one of their LISTS longest; rows of each side in a block when the rest of it
# is compared.
CELL = 8
PROBE = 3
LISTS = 8
BLOCK = 512


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, one, two, kept = [], [], [], []
            for own in shingle_sets(batch.column(1), width):
                n.append(len(own))
                one.append(own.sum(dtype=np.uint64))
                two.append(mix(own).sum(dtype=np.uint64))
                kept.append((own[:SKETCH] >> np.uint64(1)).view(np.int64))
            ends = np.cumsum([0, *map(len, kept)])
            flat = np.concatenate([np.empty(0, np.int64), *kept])
            yield pa.record_batch([
                batch.column(0), pa.array(n, pa.int64()),
                pa.array(np.array(one, np.uint64).view(np.int64)), pa.array(np.array(two, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
            ], ["id", "n", "set_1", "set_2", "sketch"])
    return run


def _packed_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [own.tobytes() for own in shingle_sets(batch.column(1), width)]
            yield pa.record_batch([batch.column(0), pa.array(sets, pa.binary())], ["id", "words"])
    return run


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64)
                common = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _confirmed(texts: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the bound; only texts in a pair are shuffled."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = staged(rows_with_keys(texts, ids, "id").mapInArrow(released(_packed_sets(width)), "id long, words binary"), "sets")
    both = (
        pairs.select("a", "b").join(sets.toDF("a", "words_a"), "a").join(sets.toDF("b", "words_b"), "b")
        .select("a", "b", "words_a", "words_b")
    )
    return staged(both.mapInArrow(released(_similar(percent)), "a long, b long"), "links")


def _plausible(x: str, y: str, percent: int):
    """Sizes allow the bound, and the sketch of the union does not rule it out."""
    one, two = F.col(f"{x}.sketch"), F.col(f"{y}.sketch")
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    union = F.slice(F.array_sort(F.array_union(one, two)), 1, SKETCH)
    common = F.array_intersect(one, two)
    return (
        (100 * F.least(n, m) >= percent * F.greatest(n, m))
        & (F.size(common) >= SHARED * F.least(F.size(one), F.size(two)))
        & (F.size(F.array_intersect(union, common)) >= SHARED * F.size(union))
    )


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle similarity of ``percent`` or more.

    Returns one row per document: ``id_col``, ``n_shingles`` (distinct
    shingles of ``width`` words), ``component_id`` (the smallest id reachable
    over links, itself included) and ``kept`` (the document is its group's
    smallest id).  Ids are unique longs.  A null, empty or blank text has no
    shingles and is linked with nothing.  Equal sets are linked.  An empty
    table gives an empty result; other columns are not read.

    Equal shingle sets are one node.  Values are indexed from the rarest on,
    and only as many as a similar pair must meet in, so passages that many
    documents share rarely form a list.  A long list is cut into cells, whose
    members are compared first; documents that are then still apart from the
    list's main group are compared with the whole list, in blocks that give
    links only.  A large group of copies is thus joined without listing all
    its pairs, and no link between groups is missed.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sketches = staged(texts.mapInArrow(
        released(_sketches(width)), "id long, n long, set_1 long, set_2 long, sketch array<long>"), "sketches")

    key = ["n", "set_1", "set_2"]
    own = sketches.withColumn("set_1", F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("set_1")))
    first = own.groupBy(*key).agg(F.min("id").alias("node"))
    nodes = own.join(first, key).select("id", "n", "node")
    distinct = sketches.join(first.where("n > 0").select(F.col("node").alias("id")), "id", "left_semi")

    # Values that occur in one sketch only propose nothing, but count as rarest.
    values = distinct.select("id", F.explode("sketch").alias("value"))
    lists = values.groupBy("value").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    shared = values.join(lists, "value").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("length", "value"))).alias("shared"))
    rare = F.greatest(F.lit(0), F.size("shared") - F.ceil(F.size("sketch") * SHARED).cast("int") + 1)
    postings = staged(
        distinct.join(shared, "id").select("id", "n", "sketch", rare.alias("rare"), F.posexplode(F.slice("shared", F.lit(1), rare)).alias("place", "_"))
        .select("id", "n", "sketch", "_.length", "_.value", (F.col("place") >= F.col("rare") - LISTS).alias("probed")), "postings")

    parts = F.when(F.col("length") <= CELL, 1).otherwise(F.ceil(F.col("length") / PROBE))
    cells = postings.where((F.col("length") <= CELL) | F.col("probed")).withColumn("cell", F.pmod(F.xxhash64("id", "value"), parts))
    pairs = staged(
        cells.alias("x").join(cells.alias("y"), (F.col("x.value") == F.col("y.value")) & (F.col("x.cell") == F.col("y.cell"))
                              & (F.col("x.id") < F.col("y.id")) & _plausible("x", "y", percent))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), "pairs")

    # Two partners of each document join most of a group; then what is still apart.
    few = pairs.groupBy("b").agg(F.array_distinct(F.array(
        F.min("a"), F.min_by("a", F.xxhash64("a", "b")), F.max_by("a", F.xxhash64("a", "b")))).alias("a"))
    links = _confirmed(texts, few.select(F.explode("a").alias("a"), "b"), width, percent)
    groups = staged(components(links), "groups")
    groups = staged(_joined(groups, _confirmed(texts, _apart(pairs, groups), width, percent)), "groups")
    long = postings.where(F.col("length") > CELL)
    groups = _joined(groups, _links_outside(texts, long, groups, width, percent))

    component = F.coalesce("component", "node")
    return nodes.join(groups.withColumnRenamed("id", "node"), "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        (component == F.col("id")).alias("kept"))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after more links.  Each group counts as a star, so few passes are left."""
    return components(groups.select(F.col("component").alias("a"), F.col("id").alias("b")).unionByName(links))


def _links_outside(texts: DataFrame, postings: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the groups that meet in a list.

    Every member outside a list's main group is compared with the members of
    the other groups, on full sets, in blocks of bounded size.
    """
    members = postings.select("id", "value").join(groups, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    lists = (
        members.groupBy("value", "component").count()
        .groupBy("value").agg(F.max_by("component", F.struct("count", "component")).alias("main"),
                              F.sum("count").alias("all"), (F.sum("count") - F.max("count")).alias("outside"))
        .where("outside > 0")
    )
    members = staged(members.join(lists, "value"), "members")
    ids = members.select("id").distinct()
    sets = staged(rows_with_keys(texts, ids, "id").mapInArrow(released(_packed_sets(width)), "id long, words binary"), "sets")

    def block(rows: str):
        return F.ceil(F.col(rows) / BLOCK)

    def dealt(rows: DataFrame, own: str, other: str, outside: bool) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), block("outside" if outside else "all"))
        every = F.explode(F.sequence(F.lit(0).cast("long"), block("all" if outside else "outside") - 1))
        return rows.select("value", "id", "component", F.lit(outside).alias("outer"), place.alias(own), every.alias(other))

    rows = dealt(members.where("component <> main"), "i", "j", True).unionByName(dealt(members, "j", "i", False))
    return staged(
        rows.join(sets, "id").select("value", "i", "j", "id", "component", "outer", "words")
        .groupBy("value", "i", "j").applyInArrow(_block_links(percent), "a long, b long"), "links")


def _block_links(percent: int):
    """For each outer row, one link to each other group of the block that it has links to."""
    def run(block: pa.Table) -> pa.Table:
        outer = block.column("outer").to_numpy()
        ids, group = block.column("id").to_numpy(), block.column("component").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block.column("words")]
        rows = np.flatnonzero(~outer)
        a, b = [], []
        if len(rows):
            sizes = np.array([len(sets[k]) for k in rows])
            joined, starts = np.concatenate([sets[k] for k in rows]), np.cumsum(sizes) - sizes
            for k in np.flatnonzero(outer):
                own = sets[k]
                found = own[np.minimum(np.searchsorted(own, joined), len(own) - 1)] == joined
                common = np.add.reduceat(found, starts, dtype=np.int64)
                near = (100 * common >= percent * (sizes + len(own) - common)) & (group[rows] != group[k])
                linked = rows[near]
                linked = linked[np.unique(group[linked], return_index=True)[1]]
                a.append(np.full(len(linked), ids[k]))
                b.append(ids[linked])
        empty = np.empty(0, np.int64)
        return pa.table({"a": np.concatenate([empty, *a]), "b": np.concatenate([empty, *b])})
    return run


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs whose ends are not yet in one group."""
    return (
        pairs.join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
        .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                     percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns kept."""
    dropped = near_groups(docs, id_col, text_col, width, percent).where(~F.col("kept")).select(id_col)
    return rows_without_keys(docs, dropped, id_col)
