"""A retail store folder: the raw, order, dimension and mart tables of one deployment.

Layout under ``root`` (Parquet):

- ``retail_events``: partitioned by ``invoice_date``;
- ``order_headers``: partitioned by ``invoice_date``;
- ``order_lines``: partitioned by ``invoice_date``, the date of the line's
  header, so replacing an invoice touches the partitions of its header;
- ``customer_dim``, ``product_dim``: whole tables;
- marts: partitioned by ``order_date``;
- Parquet files of the raw and order tables carry Bloom filters on
  ``invoice_no``, so that a lookup of one invoice skips other row groups;
- ``invoice_days``: the dates of each streamed invoice's raw rows, sorted by
  invoice, so that order completion reads only those days.

A partitioned table that the store creates is a managed table of the session
catalog, in a database at ``root``: partitions left empty are dropped there,
with their folders.  A table that another session wrote keeps such folders,
unless the catalog is shared.

Stream-ingested raw rows also carry their topic arrival
(``msg_timestamp``, ``msg_partition``, ``msg_offset``); readers project the
declared columns.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.config import reliable_checkpoint
from tillroll.llm.common import rows_with_keys
from tillroll.schemas import (
    CUSTOMER_COLUMNS,
    HEADER_COLUMNS,
    DAILY_ORDERS_COLUMNS,
    LINE_COLUMNS,
    PRODUCT_COLUMNS,
    RAW_COLUMNS,
    STORED_SCHEMAS,
    TABLE_SCHEMAS,
)
from tillroll.sources.tables import clustered, indexed, replace_partitions

ARRIVAL = ["msg_timestamp", "msg_partition", "msg_offset"]

PARTITION_OF = {
    "retail_events": "invoice_date",
    "order_headers": "invoice_date",
    "order_lines": "invoice_date",
    "mart_daily_orders": "order_date",
    "mart_product_sales": "order_date",
    "mart_customer_repeat": "order_date",
}

COLUMNS_OF = {
    "retail_events": RAW_COLUMNS,
    "order_headers": HEADER_COLUMNS,
    "order_lines": LINE_COLUMNS,
    "customer_dim": CUSTOMER_COLUMNS,
    "product_dim": PRODUCT_COLUMNS,
    "dead_letters": ["msg_partition", "msg_offset", "payload", "reason"],
}

# Mart column orders (the partition column is stored last by Parquet layout).
MART_COLUMNS = {
    "mart_daily_orders": DAILY_ORDERS_COLUMNS,
    "mart_product_sales": [
        "stock_code", "order_date", "category", "total_event_cnt", "order_cnt", "cancel_cnt",
        "order_sales_amount", "cancel_sales_amount", "order_rate", "cancel_rate",
    ],
    "mart_customer_repeat": ["order_date", "total_customer_cnt", "repeat_customer_cnt", "repeat_customer_rate"],
}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class RetailStore:
    """Named tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str, given: dict[str, DataFrame] | None = None):
        """``given`` holds tables that are read from elsewhere until the store has its own."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.given = given or {}

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def exists(self, name: str) -> bool:
        return name in self.given or _exists(self.spark, self.path(name))

    def stored(self, name: str) -> DataFrame:
        """A table with all stored columns (partition and arrival columns included)."""
        if name in self.given and not _exists(self.spark, self.path(name)):
            return self.given[name]
        return self.spark.read.schema(STORED_SCHEMAS[name]).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        """A table with its declared columns, in declared order."""
        df = self.stored(name)
        if name in MART_COLUMNS:
            return df.select(*MART_COLUMNS[name])
        cols = COLUMNS_OF.get(name)
        if cols is None:
            return df
        schema = TABLE_SCHEMAS.get(name) or STORED_SCHEMAS[name]
        return df.select(*[F.col(c).cast(schema[c].dataType).alias(c) for c in cols])

    @property
    def database(self) -> str:
        return f"store_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"

    def overwrite(self, name: str, df: DataFrame) -> int:
        """Replace a whole table; returns its number of rows."""
        return self._write(name, df, "overwrite")

    def append(self, name: str, df: DataFrame) -> int:
        """Add rows to a table; returns how many."""
        return self._write(name, df, "append")

    def _write(self, name: str, df: DataFrame, mode: str) -> int:
        part = PARTITION_OF.get(name)
        # Rows are counted in the tasks that write them, after the last shuffle:
        # there a task that runs again is counted once.
        written = Observation()
        rows = (df if part is None else clustered(df, part)).observe(written, F.count(F.lit(1)).alias("rows"))
        writer = indexed(rows.write.mode(mode), df)
        if part is None:
            writer.parquet(self.path(name))
        elif _exists(self.spark, self.path(name)):
            writer.partitionBy(part).parquet(self.path(name))
        else:
            location = self.root.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{location}'")
            writer.format("parquet").partitionBy(part).saveAsTable(f"{self.database}.{name}")
        return written.get.get("rows", 0)

    def replace(self, name: str, content: DataFrame, touched: DataFrame) -> None:
        """Replace the ``touched`` partitions of a table with ``content``."""
        part = PARTITION_OF[name]
        if not self.exists(name):
            self.append(name, content)
            return
        self._replace(name, content, touched)

    def _replace(self, name: str, content: DataFrame, touched: DataFrame) -> None:
        table = f"{self.database}.{name}"
        known = self.spark.catalog.tableExists(table)
        replace_partitions(content, self.path(name), PARTITION_OF[name], touched, table if known else None)

    def upsert(self, name: str, new_rows: DataFrame, key: str, keys: DataFrame, days: Sequence | None = None) -> None:
        """Replace every stored row whose ``key`` is in ``keys`` by ``new_rows``.

        Only partitions holding old or new rows of those keys are rewritten;
        rows of other keys in them are carried over unchanged.  ``days`` names
        the partitions that can hold such rows, where the caller knows them;
        exactly these are rewritten then, and no others are read.
        """
        keys = keys.select(key).distinct()
        if not self.exists(name):
            self.append(name, new_rows)
            return
        part = PARTITION_OF.get(name)
        existing = self.stored(name)
        if part is None:
            content = existing.join(keys, key, "left_anti").unionByName(new_rows)
            self.overwrite(name, reliable_checkpoint(content))
            return
        if days is not None:
            touched = self.spark.createDataFrame([(day,) for day in days], existing.select(part).schema)
            in_touched = existing.where(F.col(part).isin(list(days)))
        else:
            touched = reliable_checkpoint(
                rows_with_keys(existing.select(key, part), keys, key).select(part)
                .unionByName(new_rows.select(part)).distinct()
            )
            in_touched = existing.join(touched.withColumnRenamed(part, "_p"),
                                       existing[part].eqNullSafe(F.col("_p")), "left_semi")
        content = in_touched.join(keys, key, "left_anti").unionByName(new_rows.select(*existing.columns))
        self._replace(name, content, touched)


def stage_store(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> RetailStore:
    """Write given tables into a new store folder in the store's layout.

    Order lines are stored under the date of their invoice's header (the
    earliest, when a header is stored twice); lines without a header go to
    the null partition.
    """
    store = RetailStore(spark, root)
    for name, df in tables.items():
        if name == "order_lines" and "order_headers" in tables:
            dates = tables["order_headers"].groupBy("invoice_no").agg(F.min("invoice_date").alias("invoice_date"))
            df = df.join(dates, "invoice_no", "left").select(*LINE_COLUMNS, "invoice_date")
        store.overwrite(name, df)
    return store
