"""Length buckets that minimise padding, and token-budget batches inside them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import shard_of, staged, with_rank
from tillroll.llm.tokens import with_token_counts

# Lengths up to this count one by one, longer ones in steps of one part in
# half as many: the histogram stays below 60,000 cells for any input.
FINE = 1024


def _cell(length: Column) -> Column:
    """Upper end of the histogram cell of a length."""
    step = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)))) - 9))
    return F.when(length <= FINE, length).otherwise((F.ceil(length / step) * step).cast("long"))


def bucket_lengths(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` buckets with the least padding, by dynamic programming."""
    order = np.argsort(lengths)
    upper = np.array(lengths, float)[order]
    rows = np.concatenate([[0.0], np.cumsum(np.array(counts, float)[order])])
    n = len(upper)
    best, cuts = np.concatenate([[0.0], np.full(n, np.inf)]), []
    for _ in range(min(buckets, n)):
        # The last bucket covers cells i..j-1, each row padded to the upper end of cell j-1.
        new, cut = best.copy(), np.arange(n + 1)
        for j in range(1, n + 1):
            cost = best[:j] + upper[j - 1] * (rows[j] - rows[:j])
            i = int(cost.argmin())
            if cost[i] < new[j]:
                new[j], cut[j] = cost[i], i
        best = new
        cuts.append(cut)
    ends, j = [], n
    for cut in reversed(cuts):
        if cut[j] != j:
            ends.append(int(upper[j - 1]))
            j = int(cut[j])
    return ends[::-1]


def pack(docs: DataFrame, definition: str, buckets: int = 16, budget: int = 65_536, id_col: str = "doc_id",
         text_col: str = "text", place: tuple[str, str] | None = None) -> DataFrame:
    """Batches of documents of similar token length.

    Returns one row per document: ``id_col``, ``n_tokens``, ``bucket_tokens``
    (the length its batch is padded to), ``batch`` (number within the bucket)
    and ``slot`` (place in the batch).  Batches take as many documents as
    ``budget`` padded tokens allow, at least one.  ``place`` names two columns,
    a file-sized part and a position in it, that give the order in which
    batches fill; by default a hash of the id does.  A null or empty text has
    no tokens and goes to the shortest bucket.  An empty table gives an empty
    result; other columns are not read.

    Only the histogram, of bounded size, reaches the driver.
    """
    lengths = staged(with_token_counts(docs, id_col, text_col, definition, place or ()), "lengths")
    cells = lengths.groupBy(_cell(F.col("n_tokens")).alias("cell")).count().collect()
    ends = bucket_lengths([r["cell"] for r in cells], [r["count"] for r in cells], buckets) or [0]
    bounds = F.array(*[F.lit(e).cast("long") for e in ends])
    bucket = F.array_min(F.filter(bounds, lambda end: end >= F.col("n_tokens")))
    shard, order = place or ("_shard", id_col)
    rows = lengths.withColumn("bucket_tokens", bucket)
    if not place:
        rows = rows.withColumn("_shard", shard_of(id_col, sum(r["count"] for r in cells)))
    capacity = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest("bucket_tokens", F.lit(1))))
    return with_rank(rows, "bucket_tokens", shard, order).select(
        id_col, "n_tokens", "bucket_tokens", F.floor(F.col("rank") / capacity).alias("batch"),
        (F.col("rank") % capacity).alias("slot"))
