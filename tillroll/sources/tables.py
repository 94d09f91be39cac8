"""Stored tables: read with a declared schema, write whole or by partition."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillroll.config import reliable_checkpoint
from tillroll.schemas import TABLE_SCHEMAS


# Rows of a partition that one task writes in short time.  Tables whose partitions are all that small
# take longest to create their files, so all cores share them.
SMALL_PARTITION = 500_000


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet") if not name.endswith(".parquet") else os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table of a folder, with its declared schema and column order."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(table_path(root, name))
    return df if schema is None else df.select(*schema.fieldNames())


def clustered(df: DataFrame, part: str) -> DataFrame:
    """Bring the rows of a partition value together; large ones are split over tasks by their size."""
    return df.hint("rebalance", F.col(part))


def indexed(writer: DataFrameWriter, df: DataFrame) -> DataFrameWriter:
    """Store a Bloom filter of ``invoice_no``, sized by its values, with each row group.

    Row groups whose values fit a dictionary have none; there the dictionary
    itself tells whether an invoice occurs.
    """
    if "invoice_no" not in df.columns:
        return writer
    return writer.options(**{"parquet.bloom.filter.enabled#invoice_no": "true", "parquet.bloom.filter.adaptive.enabled": "true"})


def replace_partitions(df: DataFrame, path: str, partition_col: str, touched: DataFrame, table: str | None = None) -> None:
    """Replace exactly the ``touched`` partitions of a table with the rows of ``df``.

    ``df`` holds the complete new content of the touched partitions.  It is
    materialised first, so it may be derived from the very partitions it
    replaces.  Partitions present in ``df`` are swapped by Spark's dynamic
    partition overwrite; touched partitions that end up with no rows are
    dropped from the catalog's ``table``.  Without one, they keep an empty file
    set.  Other partitions are not read or written.
    """
    staged = reliable_checkpoint(df)
    # At most one row for each partition.
    sizes = {row[0]: row[1] for row in staged.groupBy(partition_col).count().collect()}
    if max(sizes.values(), default=0) > SMALL_PARTITION:
        rows = clustered(staged, partition_col)
    else:
        rows = staged.repartition(df.sparkSession.sparkContext.defaultParallelism, partition_col)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    indexed(writer, staged).partitionBy(partition_col).parquet(path)
    emptied = [row[0] for row in touched.select(partition_col).distinct().collect() if row[0] not in sizes]
    if table is not None and emptied:
        drop_partitions(df.sparkSession, table, partition_col, emptied)
        return
    empty = staged.drop(partition_col).limit(0)
    for value in emptied:
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
        empty.write.mode("overwrite").parquet(os.path.join(path, f"{partition_col}={name}"))


def drop_partitions(spark: SparkSession, table: str, partition_col: str, values: list) -> None:
    """Drop partitions of a catalog table.  Files written past the catalog are registered first."""
    specs = [f"PARTITION ({partition_col} = {'NULL' if value is None else f"'{value}'"})" for value in values]
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs)}")
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs)}")
