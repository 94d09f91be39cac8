"""Order header and line tables: assembly from raw lines and consistency reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import in_interval, line_amount, nulls_last_key
from tillroll.schemas import HEADER_COLUMNS, LINE_COLUMNS


def order_info(raw: DataFrame) -> DataFrame:
    """One header per invoice from its first raw line.

    Lines are ordered by time (nulls last), seq and ingest time.  Time, date,
    customer and country come from the first line even when null there; the
    event type is the first non-null one.  ``min_by`` aggregates combine map
    side, so a large invoice is reduced before the shuffle.
    """
    order = nulls_last_key(F.col("invoice_timestamp"), F.col("seq"), F.col("ingested_at"))
    first = F.struct("invoice_timestamp", "invoice_date", "invoice_time", "customer_id", "country")
    return (
        raw.where(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            F.min_by(F.col("event_type"), F.when(F.col("event_type").isNotNull(), order)).alias("event_type"),
            F.min_by(first, order).alias("_first"),
        )
        .select("invoice_no", "event_type", "_first.*")
        .select(*HEADER_COLUMNS)
    )


def completed_invoice_lines(raw: DataFrame, headers: DataFrame) -> DataFrame:
    """Raw rows of invoices that have at least one header (a semi join, never a loop)."""
    return raw.join(headers.select("invoice_no"), "invoice_no", "left_semi").select(*raw.columns)


def order_detail(raw: DataFrame, headers: DataFrame) -> DataFrame:
    """The eight order line columns of the raw rows of headed invoices."""
    return completed_invoice_lines(raw, headers).select(*LINE_COLUMNS)


def cascade_delete_details(lines: DataFrame, headers: DataFrame, start, end) -> DataFrame:
    """Order lines that remain after removing every line of invoices headed in the interval."""
    doomed = headers.where(in_interval(F.col("invoice_timestamp"), start, end)).select("invoice_no")
    return lines.join(doomed, "invoice_no", "left_anti").select(*LINE_COLUMNS)


def order_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per headed invoice: distinct lines, units and absolute amount."""
    invoices = headers.select("invoice_no").distinct()
    per_invoice = (
        lines.select(*LINE_COLUMNS).distinct()
        .groupBy("invoice_no")
        .agg(
            F.count(F.lit(1)).alias("line_cnt"),
            F.sum(F.coalesce(F.col("quantity"), F.lit(0)).cast("long")).alias("unit_sum"),
            F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).alias("amount"),
        )
    )
    return invoices.join(per_invoice, "invoice_no", "left").select(
        "invoice_no",
        F.coalesce("line_cnt", F.lit(0).cast("long")).alias("line_cnt"),
        F.coalesce("unit_sum", F.lit(0).cast("long")).alias("unit_sum"),
        F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(18,2)").alias("amount"),
    )


def orphan_order_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Order lines whose invoice has no header."""
    return lines.join(headers.select("invoice_no"), "invoice_no", "left_anti").select(*LINE_COLUMNS)


def duplicate_headers(headers: DataFrame) -> DataFrame:
    """Invoices with two or more stored headers, and how many distinct versions they hold."""
    row = F.struct(*[F.col(c) for c in HEADER_COLUMNS])
    return (
        headers.groupBy("invoice_no")
        .agg(F.count(F.lit(1)).alias("header_cnt"), F.count_distinct(row).alias("version_cnt"))
        .where(F.col("header_cnt") >= 2)
    )


def incomplete_invoices(raw: DataFrame, headers: DataFrame) -> DataFrame:
    """Raw invoices without any header: their row count and first time."""
    return (
        raw.where(F.col("invoice_no").isNotNull())
        .join(headers.select("invoice_no"), "invoice_no", "left_anti")
        .groupBy("invoice_no")
        .agg(F.count(F.lit(1)).alias("line_cnt"), F.min("invoice_timestamp").alias("first_at"))
    )


def late_lines(raw: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Raw rows of headed invoices that are missing from the stored order lines."""
    headed = raw.join(headers.select("invoice_no"), "invoice_no", "left_semi")
    stored = lines.select("invoice_no", "event_id")
    return headed.join(stored, ["invoice_no", "event_id"], "left_anti").select(
        "event_id", "invoice_no", "invoice_timestamp", "ingested_at", "seq"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

ORDER_INFO_SQL = """
SELECT invoice_no,
       first(event_type ORDER BY invoice_timestamp NULLS LAST, seq, ingested_at)
         FILTER (WHERE event_type IS NOT NULL) AS event_type,
       first(invoice_timestamp ORDER BY invoice_timestamp NULLS LAST, seq, ingested_at) AS invoice_timestamp,
       first(invoice_date ORDER BY invoice_timestamp NULLS LAST, seq, ingested_at) AS invoice_date,
       first(invoice_time ORDER BY invoice_timestamp NULLS LAST, seq, ingested_at) AS invoice_time,
       first(customer_id ORDER BY invoice_timestamp NULLS LAST, seq, ingested_at) AS customer_id,
       first(country ORDER BY invoice_timestamp NULLS LAST, seq, ingested_at) AS country
FROM retail_events WHERE invoice_no IS NOT NULL GROUP BY invoice_no
"""

COMPLETED_INVOICE_LINES_SQL = """
SELECT * FROM retail_events r WHERE r.invoice_no IN (SELECT invoice_no FROM order_headers)
"""

ORDER_DETAIL_SQL = """
SELECT event_id, event_type, invoice_no, stock_code, category, description, quantity, unit_price
FROM retail_events r WHERE r.invoice_no IN (SELECT invoice_no FROM order_headers)
"""

CASCADE_DELETE_DETAILS_SQL = """
SELECT * FROM order_lines WHERE invoice_no NOT IN (
  SELECT invoice_no FROM order_headers
  WHERE invoice_timestamp >= TIMESTAMP '2026-03-01 00:00:00' AND invoice_timestamp < TIMESTAMP '2026-03-08 00:00:00')
"""

ORDER_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT invoice_no, count(*) AS line_cnt, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS unit_sum,
             CAST(sum(round(abs(CAST(coalesce(quantity, 0) AS DECIMAL(10,0)) * coalesce(unit_price, 0)), 2))
                  AS DECIMAL(18,2)) AS amount
      FROM l GROUP BY invoice_no),
h AS (SELECT DISTINCT invoice_no FROM order_headers)
SELECT h.invoice_no, coalesce(g.line_cnt, 0) AS line_cnt, coalesce(g.unit_sum, 0) AS unit_sum,
       CAST(coalesce(g.amount, 0) AS DECIMAL(18,2)) AS amount
FROM h LEFT JOIN g ON h.invoice_no = g.invoice_no
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT * FROM order_lines WHERE invoice_no NOT IN (SELECT invoice_no FROM order_headers)
"""

DUPLICATE_HEADERS_SQL = """
SELECT invoice_no, count(*) AS header_cnt,
       count(DISTINCT (event_type, invoice_timestamp, invoice_date, invoice_time, customer_id, country)) AS version_cnt
FROM order_headers GROUP BY invoice_no HAVING count(*) >= 2
"""

INCOMPLETE_INVOICES_SQL = """
SELECT invoice_no, count(*) AS line_cnt, min(invoice_timestamp) AS first_at
FROM retail_events
WHERE invoice_no IS NOT NULL AND invoice_no NOT IN (SELECT invoice_no FROM order_headers)
GROUP BY invoice_no
"""

LATE_LINES_SQL = """
SELECT r.event_id, r.invoice_no, r.invoice_timestamp, r.ingested_at, r.seq
FROM retail_events r
WHERE r.invoice_no IN (SELECT invoice_no FROM order_headers)
  AND NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.invoice_no = r.invoice_no AND l.event_id = r.event_id)
"""

ORDER_TABLES_REBUILD_SQL = f"""
WITH first_headers AS ({ORDER_INFO_SQL}),
lines AS (SELECT DISTINCT ON (event_id) event_id, invoice_no FROM retail_events
          ORDER BY event_id, invoice_timestamp NULLS LAST, seq NULLS LAST, ingested_at NULLS LAST),
counts AS (SELECT invoice_no, count(*) AS line_cnt FROM lines GROUP BY invoice_no)
SELECT h.*, coalesce(line_cnt, 0) AS line_cnt
FROM first_headers h LEFT JOIN counts USING (invoice_no)
WHERE invoice_no IN (SELECT invoice_no FROM order_headers)
"""
