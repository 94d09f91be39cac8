"""Operators over the raw event table: building, deduplicating, filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import ORDER, TAG_LINE
from tillroll.functions import in_interval, nulls_last_key, time_text
from tillroll.schemas import RAW_COLUMNS


def raw_from_line_events(lines: DataFrame, run_id: str, ingested_at=None) -> DataFrame:
    """Raw event rows from line events, before deduplication."""
    clock = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    return lines.select(
        "event_id", "event_type", "invoice_no", "stock_code", "category",
        F.trim(F.col("description")).alias("description"),
        "quantity", "unit_price", "customer_id", "country",
        "invoice_timestamp",
        F.to_date("invoice_timestamp").alias("invoice_date"),
        time_text(F.col("invoice_timestamp")).alias("invoice_time"),
        F.col("original_invoice_timestamp").alias("org_invoice_timestamp"),
        clock.alias("ingested_at"),
        F.lit(run_id).alias("load_run_id"),
        F.lit(TAG_LINE).alias("tag"),
        "seq",
    )


def keep_first(df: DataFrame, key: str | list[str], order: F.Column, columns: list[str]) -> DataFrame:
    """One row per key: the row with the least ``order``.

    Runs as a hash aggregate with ``min_by`` on a struct of the row, so each
    map task pre-reduces its rows before the shuffle and a hot key never
    gathers all of its rows in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = F.struct(*[F.col(c) for c in columns])
    kept = df.groupBy(*keys).agg(F.min_by(payload, order).alias("_row"))
    return kept.select("_row.*")


def dedup_events(raw: DataFrame) -> DataFrame:
    """One stored raw row per event id: the first by time (nulls last), seq, ingest time."""
    order = nulls_last_key(F.col("invoice_timestamp"), F.col("seq"), F.col("ingested_at"))
    return keep_first(raw, "event_id", order, RAW_COLUMNS)


def interval_filter(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Raw rows with start <= invoice_timestamp < end; every row when a bound is unset.

    The predicate is on the time alone and is pushed to the Parquet scan as
    a row-group filter; stored dates are not assumed to agree with times.
    """
    if start is None or end is None:
        return raw
    return raw.where(in_interval(F.col("invoice_timestamp"), start, end))


def interval_count(raw: DataFrame, start, end) -> DataFrame:
    """Exactly one row: the interval and the number of raw rows in it."""
    inside = interval_filter(raw, start, end)
    return inside.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(start).cast("timestamp_ntz").alias("interval_start"),
        F.lit(end).cast("timestamp_ntz").alias("interval_end"),
        "row_count",
    )


def invoice_lookup(raw: DataFrame, invoice_no: str) -> DataFrame:
    """Every stored raw line of one invoice; the value is bound, never spliced into SQL."""
    return raw.where(F.col("invoice_no") == F.lit(invoice_no))


def purchase_filter(raw: DataFrame, key: str = "customer_id") -> DataFrame:
    """Order lines whose dimension key (customer_id or stock_code) is not null."""
    if key not in ("customer_id", "stock_code"):
        raise ValueError("key must be 'customer_id' or 'stock_code'")
    return raw.where((F.col("event_type") == ORDER) & F.col(key).isNotNull())


def event_id_collisions(raw: DataFrame) -> DataFrame:
    """Event ids stored twice or more, telling repeated storage from distinct lines."""
    return (
        raw.groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("row_cnt"), F.count_distinct("seq").alias("line_cnt"))
        .where(F.col("row_cnt") >= 2)
        .select("event_id", "row_cnt", "line_cnt", (F.col("line_cnt") >= 2).alias("is_collision"))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

DEDUP_EVENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id
                               ORDER BY invoice_timestamp NULLS LAST, seq, ingested_at) AS rn
  FROM retail_events) WHERE rn = 1
"""

INTERVAL_FILTER_SQL = """
SELECT * FROM retail_events
WHERE invoice_timestamp >= TIMESTAMP '2026-03-01 00:00:00' AND invoice_timestamp < TIMESTAMP '2026-03-08 00:00:00'
"""

INTERVAL_COUNT_SQL = """
SELECT TIMESTAMP '2026-03-01 00:00:00' AS interval_start, TIMESTAMP '2026-03-08 00:00:00' AS interval_end,
       count(*) AS row_count
FROM retail_events
WHERE invoice_timestamp >= TIMESTAMP '2026-03-01 00:00:00' AND invoice_timestamp < TIMESTAMP '2026-03-08 00:00:00'
"""

INVOICE_LOOKUP_SQL = "SELECT * FROM retail_events WHERE invoice_no = '700000'"

PURCHASE_FILTER_SQL = "SELECT * FROM retail_events WHERE event_type = 'order' AND customer_id IS NOT NULL"

EVENT_ID_COLLISIONS_SQL = """
SELECT event_id, count(*) AS row_cnt, count(DISTINCT seq) AS line_cnt, count(DISTINCT seq) >= 2 AS is_collision
FROM retail_events GROUP BY event_id HAVING count(*) >= 2
"""
