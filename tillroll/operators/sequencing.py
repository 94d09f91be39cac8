"""Global positions and runs over a total order, without a single-task window.

A plain ``row_number()`` or ``lead()`` over the whole table sends every row
to one task.  Here the rows are range-partitioned and sorted by the full
(unique) ordering key, which balances partitions even when one invoice or
day is hot.  The sorted rows are checkpointed so that their partition
layout is fixed, each partition is numbered locally, and a table with one
row per partition (bounded by the partition count, not by the data)
supplies the offsets and the neighbouring values across partition edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import reliable_checkpoint


def sequence_runs(df: DataFrame, order_cols: list, run_col: str) -> DataFrame:
    """Attach global ``position`` and run information in the order of ``order_cols``.

    ``order_cols`` must be a total order (the last column unique) and
    ``run_col`` must never be null.  A run is a maximal block of consecutive
    positions with equal ``run_col``.  Adds:

    - ``position``: 1-based rank in the order;
    - ``run_index``: 1-based index of the row's run among all runs;
    - ``is_run_end``: true on the last row of each run, the last row included.
    """
    ordered = df.orderBy(*order_cols)
    tagged = reliable_checkpoint(
        ordered.select("*", F.spark_partition_id().alias("_part"),
                       F.monotonically_increasing_id().alias("_row"))
    )
    within = Window.partitionBy("_part").orderBy("_row")
    prev = F.lag(run_col).over(within)
    local = tagged.select(
        "*",
        F.row_number().over(within).alias("_rn"),
        F.lead(run_col).over(within).alias("_next"),
        (prev.isNotNull() & (prev != F.col(run_col))).cast("long").alias("_start"),
    )
    running = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = local.withColumn("_starts", F.sum("_start").over(running)).persist()

    # One row per non-empty partition.
    parts = local.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(run_col, "_row").alias("_first"),
        F.max_by(run_col, "_row").alias("_last"),
        F.sum("_start").alias("_inner_starts"),
    )
    edges = Window.orderBy("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "*",
        F.lag("_last").over(edges).alias("_prev_last"),
        F.lead("_first").over(edges).alias("_next_first"),
    ).withColumn(
        "_first_starts", (F.col("_prev_last").isNull() | (F.col("_prev_last") != F.col("_first"))).cast("long")
    ).select(
        "_part", "_first_starts", "_next_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_pos_offset"),
        F.coalesce(F.sum(F.col("_inner_starts") + F.col("_first_starts")).over(before), F.lit(0)).alias("_run_offset"),
    )
    # ``parts`` has one row per partition of the sorted data: its size is bounded
    # by the partition count, so broadcasting it is safe at any data size.
    joined = local.join(F.broadcast(parts), "_part")
    next_value = F.coalesce(F.col("_next"), F.col("_next_first"))
    out = joined.select(
        *df.columns,
        (F.col("_pos_offset") + F.col("_rn")).alias("position"),
        (F.col("_run_offset") + F.col("_first_starts") + F.col("_starts")).alias("run_index"),
        (next_value.isNull() | (next_value != F.col(run_col))).alias("is_run_end"),
    )
    return out


def sequence(df: DataFrame, order_cols: list) -> DataFrame:
    """Attach a 1-based global ``position`` in the order of ``order_cols`` (a total order)."""
    ordered = df.orderBy(*order_cols)
    tagged = reliable_checkpoint(
        ordered.select("*", F.spark_partition_id().alias("_part"),
                       F.monotonically_increasing_id().alias("_row"))
    )
    parts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_min_row"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", "_min_row", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # Bounded by the partition count (see module docstring).
    joined = tagged.join(F.broadcast(parts), "_part")
    return joined.select(
        *df.columns, (F.col("_offset") + F.col("_row") - F.col("_min_row") + 1).alias("position")
    )
