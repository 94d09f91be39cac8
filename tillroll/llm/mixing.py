"""Interleave sources to target weights by proportionate-fair scheduling."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import shard_of, staged, with_rank


def schedule(shares: dict[str, int]) -> dict[str, list[int]]:
    """Slots of each source's blocks in one period of ``sum(shares)`` slots.

    Block ``j`` of a source with ``w`` of ``q`` shares is released at slot
    ``floor(j*q/w)`` and due by ``ceil((j+1)*q/w)``.  Serving the earliest
    deadline first meets every deadline, so after any number of slots each
    source is less than one block away from its share.
    """
    if not shares or any(w < 1 for w in shares.values()):
        raise ValueError("every source needs a positive whole share")
    period = sum(shares.values())
    slots: dict[str, list[int]] = {name: [] for name in shares}
    waiting = [(0, name) for name in sorted(shares)]
    ready: list[tuple[int, str]] = []
    heapq.heapify(waiting)
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            name = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(len(slots[name]) + 1) * period // shares[name]), name))
        name = heapq.heappop(ready)[1]
        slots[name].append(slot)
        if len(slots[name]) < shares[name]:
            heapq.heappush(waiting, (len(slots[name]) * period // shares[name], name))
    return slots


def tempered_shares(counts: dict[str, int], exponent: float = 0.5, period: int = 1000) -> dict[str, int]:
    """Whole shares, about ``period`` in total, in proportion to a power of each source's rows."""
    total = sum(n ** exponent for n in counts.values())
    return {name: max(1, round(period * n ** exponent / total)) for name, n in counts.items()}


def mix(docs: DataFrame, shares: dict[str, int] | None = None, block: int = 16, id_col: str = "doc_id",
        source_col: str = "source") -> DataFrame:
    """Place every document in a sequence that follows the target shares.

    Returns one row per document: ``id_col``, ``source``, ``slot`` (of the
    schedule) and ``offset`` (within the slot's block of ``block`` documents);
    (slot, offset) is the order of the mixture.  Each document appears once.
    When a source ends, its slots stay empty and the others keep their
    proportions.  A null source counts as one of its own, named ''.  Sources
    missing from ``shares`` are an error; by default shares follow the square
    root of the sources' sizes.  An empty table gives an empty result.

    The schedule repeats after one period, so only one period, of the size of
    ``shares``, is computed on the driver.
    """
    rows = staged(docs.select(F.col(id_col).alias("_id"), F.coalesce(source_col, F.lit("")).alias("source")), "sources")
    # One row for each configured source.
    counts = {r["source"]: r["count"] for r in rows.groupBy("source").count().collect()}
    shares = shares or tempered_shares(counts)
    if missing := sorted(set(counts) - set(shares)):
        raise ValueError(f"no share for sources {missing[:5]}")
    table = [(name, shares[name], k, slot) for name, own in schedule(shares).items() for k, slot in enumerate(own)] \
        if shares else []
    period = docs.sparkSession.createDataFrame(table, "source string, share long, k long, first long")
    ranked = with_rank(rows.withColumn("_shard", shard_of("_id", sum(counts.values()))), "source", "_shard", "_id")
    number = F.floor(F.col("rank") / block)
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]) if shares else F.create_map()
    placed = ranked.select(
        "_id", "source", number.alias("number"), (F.col("rank") % block).alias("offset"),
        F.element_at(share, F.col("source")).cast("long").alias("w")).withColumn("k", F.col("number") % F.col("w"))
    # The period's table has one row for each share: bounded by the configuration.
    return placed.join(F.broadcast(period), ["source", "k"]).select(
        F.col("_id").alias(id_col), "source",
        (F.floor(F.col("number") / F.col("share")) * sum(shares.values()) + F.col("first")).alias("slot"), "offset")


def in_mixed_order(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """All rows and columns of ``docs``, sorted in the order of the mixture."""
    place = mix(docs, id_col=id_col, source_col=source_col).select(F.col(id_col).alias("_mixed"), "slot", "offset")
    names = [F.col(f"d.{c}") for c in docs.columns]
    return docs.alias("d").join(place, F.col(f"d.{id_col}") == F.col("_mixed")).orderBy("slot", "offset").select(*names)
