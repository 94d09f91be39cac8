"""Buyer reports: sales by country, monthly retention, and the orders behind cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import CANCEL, ORDER
from tillroll.functions import guarded_rate, line_amount
from tillroll.operators.raw import DEDUP_EVENTS_SQL, dedup_events
from tillroll.schemas import AMOUNT


def daily_country_sales(raw: DataFrame) -> DataFrame:
    """Per day and country (null countries together): order and cancel amounts, and distinct buyers."""
    is_order = F.col("event_type") == ORDER
    lines = raw.where(F.col("invoice_date").isNotNull() & F.col("event_type").isin(ORDER, CANCEL)).select(
        F.col("invoice_date").alias("order_date"), "country", "event_type", "customer_id",
        line_amount(F.col("quantity"), F.col("unit_price")).alias("amount"))

    def total(condition) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0)).cast(AMOUNT)

    return lines.groupBy("order_date", "country").agg(
        total(is_order).alias("order_sales_amount"),
        total(~is_order).alias("cancel_sales_amount"),
        F.count_distinct(F.when(is_order, F.col("customer_id"))).alias("buyer_cnt"),
    )


def customer_cohort_retention(base: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many order in each later month.

    A customer's months are gathered as a set, which the calendar bounds.
    """
    month = F.trunc("invoice_date", "month")
    customers = (
        base.where((F.col("event_type") == ORDER) & F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.min(month).alias("cohort_month"), F.collect_set(month).alias("months"))
    )
    active = (
        customers.select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_no"))
        .agg(F.count(F.lit(1)).alias("active_customer_cnt"))
    )
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("month_no") == 0, F.col("active_customer_cnt"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "month_no", "cohort_size", "active_customer_cnt",
        guarded_rate(F.col("active_customer_cnt"), F.col("cohort_size")).alias("retention_rate"))


def cancel_order_match(raw: DataFrame) -> DataFrame:
    """For each cancelled line, the customer's latest order line of the product up to that time.

    Orders and cancellations of one customer and product are read in one pass
    in the order of time, so no pairs are formed.  Lines without customer,
    code or time match nothing; they are spread by their id instead of
    meeting in one group.
    """
    is_order = F.col("event_type") == ORDER
    known = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("invoice_timestamp").isNotNull()
    order = F.struct("event_id", "invoice_no", "invoice_timestamp")
    seen = (
        Window.partitionBy("customer_id", "stock_code", F.when(~known, F.xxhash64("event_id")))
        .orderBy("invoice_timestamp", (~is_order).cast("int"), "seq", "ingested_at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lines = dedup_events(raw).where(F.col("event_type").isin(ORDER, CANCEL))
    matched = lines.withColumn("_order", F.last(F.when(is_order & known, order), ignorenulls=True).over(seen))
    return matched.where(~is_order).select(
        "event_id", F.col("invoice_timestamp").alias("cancelled_at"),
        F.when(known, F.col("_order.event_id")).alias("order_event_id"),
        F.when(known, F.col("_order.invoice_no")).alias("order_invoice_no"),
        F.when(known, F.col("_order.invoice_timestamp")).alias("ordered_at"))


_AMOUNT_SQL = "CAST(round(abs(CAST(coalesce(quantity, 0) AS DECIMAL(10,0)) * coalesce(unit_price, 0)), 2) AS DECIMAL(18,2))"

DAILY_COUNTRY_SALES_SQL = f"""
SELECT invoice_date AS order_date, country,
       CAST(coalesce(sum({_AMOUNT_SQL}) FILTER (WHERE event_type = 'order'), 0) AS DECIMAL(18,2)) AS order_sales_amount,
       CAST(coalesce(sum({_AMOUNT_SQL}) FILTER (WHERE event_type = 'cancel'), 0) AS DECIMAL(18,2)) AS cancel_sales_amount,
       count(DISTINCT customer_id) FILTER (WHERE event_type = 'order') AS buyer_cnt
FROM retail_events
WHERE invoice_date IS NOT NULL AND event_type IN ('order', 'cancel')
GROUP BY ALL
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', invoice_date) AS month
  FROM retail_events WHERE event_type = 'order' AND customer_id IS NOT NULL AND invoice_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT CAST(cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_no,
       cohort_size, count(*) AS active_customer_cnt,
       round(CAST(count(*) AS DOUBLE) / cohort_size * 100.0, 2) AS retention_rate
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""

CANCEL_ORDER_MATCH_SQL = f"""
WITH lines AS ({DEDUP_EVENTS_SQL}),
pairs AS (
  SELECT c.event_id, c.invoice_timestamp AS cancelled_at, o.event_id AS order_event_id,
         o.invoice_no AS order_invoice_no, o.invoice_timestamp AS ordered_at,
         row_number() OVER (PARTITION BY c.event_id
                            ORDER BY o.invoice_timestamp DESC NULLS LAST, o.seq DESC, o.ingested_at DESC) AS rn
  FROM lines c LEFT JOIN lines o
    ON o.event_type = 'order' AND o.customer_id = c.customer_id AND o.stock_code = c.stock_code
   AND o.invoice_timestamp <= c.invoice_timestamp
  WHERE c.event_type = 'cancel')
SELECT * EXCLUDE (rn) FROM pairs WHERE rn = 1
"""
