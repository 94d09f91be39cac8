"""Helpers shared by the corpus operators: staging, and bounded marks that prune before a shuffle."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.config import fresh_dir

# Marks hold one bit for each of so many positions, packed into 64-bit words:
# at most 262,144 rows, however large the data.
MARK_POSITIONS = 1 << 24


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    This fixes the rows and cuts the lineage, so a lost executor costs a
    re-read instead of a recomputation.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mark_position(*cols: Column) -> Column:
    """Position of a key among the marks."""
    return F.pmod(F.xxhash64(*cols), F.lit(MARK_POSITIONS))


def marks(positions: DataFrame) -> DataFrame:
    """Pack the positions in the only column of ``positions`` into words of 64 bits."""
    position = F.col(positions.columns[0])
    return positions.groupBy(F.shiftright(position, 6).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int"))).alias("_bits")
    )


def with_mark(rows: DataFrame, packed: DataFrame, position: Column, name: str) -> DataFrame:
    """Add boolean ``name``: whether the row's position is marked.

    The marks are broadcast: their size is bounded by ``MARK_POSITIONS``.
    """
    hit = F.getbit(F.coalesce("_bits", F.lit(0).cast("long")), position.bitwiseAND(63).cast("int")) == 1
    return (
        rows.join(F.broadcast(packed), F.shiftright(position, 6) == F.col("_word"), "left")
        .withColumn(name, hit).drop("_word", "_bits")
    )


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``rows`` whose ``key`` occurs in ``keys``, without shuffling all the others.

    Marks leave the wanted rows and a few others; the semi-join is exact.
    """
    packed = marks(keys.select(mark_position(F.col(key)).alias("_position")))
    near = with_mark(rows, packed, mark_position(F.col(key)), "_near").where("_near").drop("_near")
    return near.join(keys.select(key), key, "left_semi").select(*rows.columns)


def rows_without_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``rows`` whose ``key`` does not occur in ``keys``; only rows that may occur are shuffled."""
    packed = marks(keys.select(mark_position(F.col(key)).alias("_position")))
    marked = with_mark(rows, packed, mark_position(F.col(key)), "_near")
    clear = marked.where(~F.col("_near")).select(*rows.columns)
    near = marked.where("_near").join(keys.select(key), key, "left_anti").select(*rows.columns)
    return clear.unionByName(near)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, own: Column) -> DataFrame:
    """Left join of ``rows`` with one row per group, though a group may hold most of the rows.

    ``key`` is a string and ``size`` the group's number of rows.  Groups with
    over a thousandth of all grouped rows, of which there are at most a
    thousand, are broadcast.  Their rows take no part in the shuffled join:
    there they get a key of their own, from the distinct column ``own``.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * 1000 > total
    values = [name for name in groups.columns if name != key]

    def side(kept: Column, name: str) -> DataFrame:
        return groups.where(kept).select(F.col(key).alias(f"_{name}_key"), F.struct(*values).alias(f"_{name}"))

    found = rows.join(F.broadcast(side(large, "large")), F.col(key) == F.col("_large_key"), "left")
    rest = F.when(F.col("_large_key").isNull() & F.col(key).isNotNull(), F.col(key)).otherwise(F.concat(F.lit("own "), own.cast("string")))
    joined = found.withColumn("_rest", rest).join(side(~large, "small"), F.col("_rest") == F.col("_small_key"), "left")
    return joined.select(*[F.col(name) for name in rows.columns],
                         *[F.coalesce(f"_large.{name}", f"_small.{name}").alias(name) for name in values])


def with_rank(rows: DataFrame, group: str, shard: str, order: str) -> DataFrame:
    """Add ``rank``, from 0, of each row in its group in the order of ``shard``, then ``order``.

    Rows are numbered within (group, shard), so a hot group is spread over
    tasks; a count for each shard gives the offsets.
    """
    counts = rows.groupBy(group, shard).count()
    earlier = Window.partitionBy(group).orderBy(shard).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, shard, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(group, shard).orderBy(order)) - 1
    return rows.withColumn("_own", own).join(offsets, [group, shard]).select(
        *rows.columns, (F.col("_before") + F.col("_own")).alias("rank"))


def shard_of(column: str, rows: int, size: int = 50_000) -> Column:
    """A shard number by hash, for shards of about ``size`` of the given number of rows."""
    return F.pmod(F.xxhash64(column), F.lit(rows // size + 1))
