"""Daily marts: orders, product sales, customer repeat, and their companions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import CANCEL, ORDER
from tillroll.functions import guarded_rate, line_amount, repeat_flag
from tillroll.schemas import AMOUNT, DAILY_ORDERS_COLUMNS, MART_BASE_COLUMNS


def _zero() -> F.Column:
    return F.lit(0).cast(AMOUNT)


def mart_base(raw: DataFrame) -> DataFrame:
    """Dated order and cancel lines with their absolute line amount; repeats kept."""
    return raw.where(
        F.col("invoice_date").isNotNull() & F.col("event_type").isin(ORDER, CANCEL)
    ).select(
        "event_id", "event_type", "invoice_no", "stock_code", "customer_id", "invoice_timestamp",
        "invoice_date", "quantity", "unit_price",
        line_amount(F.col("quantity"), F.col("unit_price")).alias("sales_amount"),
    )


def product_categories(product_dim: DataFrame) -> DataFrame:
    """One row per stored code: its least non-null category (a code stored twice counts once)."""
    return product_dim.groupBy("stock_code").agg(F.min("category").alias("category"))


def _dealt_anew(dimension: DataFrame) -> DataFrame:
    """Undo the aggregate's partitioning of a dimension.

    The join with lines then shuffles both sides itself, and only then can
    Spark split the lines of a hot key over several tasks.
    """
    return dimension.hint("rebalance")


def customer_order_counts(customer_dim: DataFrame) -> DataFrame:
    """One row per stored customer: its greatest lifetime order count."""
    return customer_dim.groupBy("customer_id").agg(F.max("total_order_count").alias("total_order_count"))


def product_enrich(base: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Mart input lines with the dimension's category; unknown products keep a null."""
    return base.join(_dealt_anew(product_categories(product_dim)), "stock_code", "left").select(
        *MART_BASE_COLUMNS, "category"
    )


def customer_enrich(base: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Mart input lines of known customers with their lifetime order count."""
    return base.join(_dealt_anew(customer_order_counts(customer_dim)), "customer_id", "inner").select(
        *MART_BASE_COLUMNS, "total_order_count"
    )


def _is(kind: str) -> F.Column:
    return F.col("event_type") == kind


def mart_daily_orders(base: DataFrame) -> DataFrame:
    """Per day: line counts by type, amounts, net sales and the share of each type."""
    daily = base.groupBy(F.col("invoice_date").alias("order_date")).agg(
        F.count(F.lit(1)).alias("total_event_cnt"),
        F.count_if(_is(ORDER)).alias("order_cnt"),
        F.count_if(_is(CANCEL)).alias("cancel_cnt"),
        F.sum(F.when(_is(ORDER), F.col("sales_amount")).otherwise(_zero())).alias("order_sales_amount"),
        F.sum(F.when(_is(CANCEL), F.col("sales_amount")).otherwise(_zero())).alias("cancel_sales_amount"),
    )
    return daily.select(
        "order_date", "total_event_cnt", "order_cnt", "cancel_cnt",
        (F.col("order_sales_amount") - F.col("cancel_sales_amount")).cast(AMOUNT).alias("total_sales_amount"),
        F.col("order_sales_amount").cast(AMOUNT).alias("order_sales_amount"),
        F.col("cancel_sales_amount").cast(AMOUNT).alias("cancel_sales_amount"),
        guarded_rate(F.col("order_cnt"), F.col("total_event_cnt")).alias("order_rate"),
        guarded_rate(F.col("cancel_cnt"), F.col("total_event_cnt")).alias("cancel_rate"),
    ).select(*DAILY_ORDERS_COLUMNS)


def mart_product_sales(base: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Per product and day: signed units and amounts by type, with the dimension category.

    Lines are aggregated to (code, day) before the category join; the join
    side has one row per code, so it cannot multiply lines.
    """
    units = F.coalesce(F.col("quantity"), F.lit(0)).cast("long")
    per_day = base.groupBy("stock_code", F.col("invoice_date").alias("order_date")).agg(
        F.sum(units).alias("total_event_cnt"),
        F.sum(F.when(_is(ORDER), units).otherwise(F.lit(0).cast("long"))).alias("order_cnt"),
        F.sum(F.when(_is(CANCEL), units).otherwise(F.lit(0).cast("long"))).alias("cancel_cnt"),
        F.sum(F.when(_is(ORDER), F.col("sales_amount")).otherwise(_zero())).alias("order_sales_amount"),
        F.sum(F.when(_is(CANCEL), F.col("sales_amount")).otherwise(_zero())).alias("cancel_sales_amount"),
    )
    with_category = per_day.join(product_categories(product_dim), "stock_code", "left")
    return with_category.select(
        "stock_code", "order_date", "category", "total_event_cnt", "order_cnt", "cancel_cnt",
        F.col("order_sales_amount").cast(AMOUNT).alias("order_sales_amount"),
        F.col("cancel_sales_amount").cast(AMOUNT).alias("cancel_sales_amount"),
        guarded_rate(F.col("order_cnt"), F.col("total_event_cnt")).alias("order_rate"),
        guarded_rate(F.col("cancel_cnt"), F.col("total_event_cnt")).alias("cancel_rate"),
    )


def customer_days(base: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Distinct (day, known customer) pairs of order lines with a lifetime repeat flag."""
    orders = base.where(_is(ORDER) & F.col("customer_id").isNotNull()).select("invoice_date", "customer_id")
    pairs = orders.distinct()
    return pairs.join(customer_order_counts(customer_dim), "customer_id", "inner").select(
        F.col("invoice_date").alias("order_date"), "customer_id",
        repeat_flag(F.col("total_order_count")).alias("is_repeat"),
    )


def mart_customer_repeat(base: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Per day: buying customers, how many are lifetime repeat customers, and their share."""
    days = customer_days(base, customer_dim)
    return days.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("total_customer_cnt"),
        F.sum("is_repeat").cast("long").alias("repeat_customer_cnt"),
    ).select(
        "order_date", "total_customer_cnt", "repeat_customer_cnt",
        guarded_rate(F.col("repeat_customer_cnt"), F.col("total_customer_cnt")).alias("repeat_customer_rate"),
    )


def customer_repeat_cumulative(base: DataFrame) -> DataFrame:
    """Per day: customers who have bought by then, and those with two invoices by then.

    Each invoice counts from its earliest day.  A customer's first and second
    invoice days come from aggregates (no per-customer window, so a customer
    holding a large share of the rows is reduced map side), and the running
    totals run over one row per day.
    """
    orders = base.where(_is(ORDER) & F.col("customer_id").isNotNull())
    invoices = orders.groupBy("customer_id", "invoice_no").agg(F.min("invoice_date").alias("d"))
    first = invoices.groupBy("customer_id").agg(F.min("d").alias("d1"))
    ranked = invoices.join(first, "customer_id").groupBy("customer_id", "d1").agg(
        F.count_if(F.col("d") == F.col("d1")).alias("n_first"),
        F.min(F.when(F.col("d") > F.col("d1"), F.col("d"))).alias("d_next"),
    )
    per_customer = ranked.select(
        "d1", F.when(F.col("n_first") >= 2, F.col("d1")).otherwise(F.col("d_next")).alias("d2")
    )
    new_buyers = per_customer.groupBy(F.col("d1").alias("order_date")).agg(F.count(F.lit(1)).alias("new_total"))
    new_repeat = (
        per_customer.where(F.col("d2").isNotNull())
        .groupBy(F.col("d2").alias("order_date")).agg(F.count(F.lit(1)).alias("new_repeat"))
    )
    days = orders.select(F.col("invoice_date").alias("order_date")).distinct()
    daily = (
        days.join(new_buyers, "order_date", "left").join(new_repeat, "order_date", "left")
        .select("order_date", F.coalesce("new_total", F.lit(0)).alias("new_total"),
                F.coalesce("new_repeat", F.lit(0)).alias("new_repeat"))
    )
    # One row per calendar day: a single ordered window over a few thousand rows.
    running = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = daily.select(
        "order_date",
        F.sum("new_total").over(running).cast("long").alias("total_customer_cnt"),
        F.sum("new_repeat").over(running).cast("long").alias("repeat_customer_cnt"),
    )
    return out.select(
        "order_date", "total_customer_cnt", "repeat_customer_cnt",
        guarded_rate(F.col("repeat_customer_cnt"), F.col("total_customer_cnt")).alias("repeat_customer_rate"),
    )


def customer_product_repeat(base: DataFrame) -> DataFrame:
    """Whether each known customer ordered each product on two or more invoices."""
    orders = base.where(_is(ORDER) & F.col("customer_id").isNotNull())
    return orders.groupBy("customer_id", "stock_code").agg(
        F.count_distinct("invoice_no").alias("invoice_cnt")
    ).select("customer_id", "stock_code", "invoice_cnt", (F.col("invoice_cnt") >= 2).alias("is_repeat"))


def peak_hours(base: DataFrame) -> DataFrame:
    """Hours of the day ranked by order sales, with distinct invoices per hour."""
    orders = base.where(_is(ORDER) & F.col("invoice_timestamp").isNotNull())
    hourly = orders.groupBy(F.hour("invoice_timestamp").alias("order_hour")).agg(
        F.count_distinct("invoice_no").alias("invoice_cnt"),
        F.sum("sales_amount").cast(AMOUNT).alias("sales_amount"),
    )
    # At most 24 rows, so one ordered window is cheap.
    by_sales = Window.orderBy(F.col("sales_amount").desc())
    return hourly.select("order_hour", "invoice_cnt", "sales_amount",
                         F.rank().over(by_sales).alias("sales_rank"))


def mart_reconciliation(daily: DataFrame, product: DataFrame) -> DataFrame:
    """Per day: daily mart amounts against the sum of that day's product mart rows."""
    sums = product.groupBy("order_date").agg(
        F.sum("order_sales_amount").cast(AMOUNT).alias("product_order_amount"),
        F.sum("cancel_sales_amount").cast(AMOUNT).alias("product_cancel_amount"),
    )
    joined = daily.select(
        "order_date", F.col("order_sales_amount").alias("daily_order_amount"),
        F.col("cancel_sales_amount").alias("daily_cancel_amount"),
    ).join(sums, "order_date", "left")
    return joined.select(
        "order_date", "daily_order_amount", "product_order_amount", "daily_cancel_amount",
        "product_cancel_amount",
        (F.col("daily_order_amount").eqNullSafe(F.col("product_order_amount"))
         & F.col("daily_cancel_amount").eqNullSafe(F.col("product_cancel_amount"))).alias("balanced"),
    )


# Registers of the HyperLogLog sketches, as a power of two: about 0.8 % error.
# Small sets are kept as a list of long hashes, so their counts are exact.
APPROX_REGISTERS = 14


def approx_daily_buyers(base: DataFrame) -> DataFrame:
    """Approximate distinct known customers ordering on each day (HyperLogLog)."""
    orders = base.where(_is(ORDER) & F.col("customer_id").isNotNull())
    return orders.groupBy(F.col("invoice_date").alias("order_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", APPROX_REGISTERS)).cast("double").alias("approx_customer_cnt")
    )


def approx_country_buyers(purchases: DataFrame) -> DataFrame:
    """Approximate distinct ordering customers per country (HyperLogLog)."""
    return purchases.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", APPROX_REGISTERS)).cast("double").alias("approx_customer_cnt")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Tables are views under their stored names.  Used by the tests as an
# independent statement of each mart.

MART_BASE_SQL = """
SELECT event_id, event_type, invoice_no, stock_code, customer_id, invoice_timestamp, invoice_date,
       quantity, unit_price,
       CAST(round(abs(CAST(coalesce(quantity, 0) AS DECIMAL(10,0)) * coalesce(unit_price, 0)), 2)
            AS DECIMAL(18,2)) AS sales_amount
FROM retail_events
WHERE invoice_date IS NOT NULL AND event_type IN ('order', 'cancel')
"""

MART_DAILY_ORDERS_SQL = f"""
WITH base AS ({MART_BASE_SQL}),
d AS (
  SELECT invoice_date AS order_date, count(*) AS total_event_cnt,
         count(*) FILTER (WHERE event_type = 'order') AS order_cnt,
         count(*) FILTER (WHERE event_type = 'cancel') AS cancel_cnt,
         sum(CASE WHEN event_type = 'order' THEN sales_amount ELSE 0 END) AS o,
         sum(CASE WHEN event_type = 'cancel' THEN sales_amount ELSE 0 END) AS c
  FROM base GROUP BY invoice_date)
SELECT order_date, total_event_cnt, order_cnt, cancel_cnt,
       CAST(o - c AS DECIMAL(18,2)) AS total_sales_amount,
       CAST(o AS DECIMAL(18,2)) AS order_sales_amount,
       CAST(c AS DECIMAL(18,2)) AS cancel_sales_amount,
       CASE WHEN total_event_cnt > 0 THEN round(order_cnt::DOUBLE / total_event_cnt * 100, 2) ELSE 0.0 END AS order_rate,
       CASE WHEN total_event_cnt > 0 THEN round(cancel_cnt::DOUBLE / total_event_cnt * 100, 2) ELSE 0.0 END AS cancel_rate
FROM d
"""

PRODUCT_ENRICH_SQL = f"""
WITH base AS ({MART_BASE_SQL}),
cat AS (SELECT stock_code, min(category) AS category FROM product_dim GROUP BY stock_code)
SELECT base.*, cat.category FROM base LEFT JOIN cat ON base.stock_code = cat.stock_code
"""

MART_PRODUCT_SALES_SQL = f"""
WITH e AS ({PRODUCT_ENRICH_SQL}),
g AS (
  SELECT stock_code, invoice_date AS order_date, category,
         CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS total_event_cnt,
         CAST(sum(CASE WHEN event_type = 'order' THEN coalesce(quantity, 0) ELSE 0 END) AS BIGINT) AS order_cnt,
         CAST(sum(CASE WHEN event_type = 'cancel' THEN coalesce(quantity, 0) ELSE 0 END) AS BIGINT) AS cancel_cnt,
         CAST(sum(CASE WHEN event_type = 'order' THEN sales_amount ELSE 0 END) AS DECIMAL(18,2)) AS order_sales_amount,
         CAST(sum(CASE WHEN event_type = 'cancel' THEN sales_amount ELSE 0 END) AS DECIMAL(18,2)) AS cancel_sales_amount
  FROM e GROUP BY stock_code, invoice_date, category)
SELECT stock_code, order_date, category, total_event_cnt, order_cnt, cancel_cnt,
       order_sales_amount, cancel_sales_amount,
       CASE WHEN total_event_cnt > 0 THEN round(order_cnt::DOUBLE / total_event_cnt * 100, 2) ELSE 0.0 END AS order_rate,
       CASE WHEN total_event_cnt > 0 THEN round(cancel_cnt::DOUBLE / total_event_cnt * 100, 2) ELSE 0.0 END AS cancel_rate
FROM g
"""

CUSTOMER_ENRICH_SQL = f"""
WITH base AS ({MART_BASE_SQL}),
c AS (SELECT customer_id, max(total_order_count) AS total_order_count FROM customer_dim GROUP BY customer_id)
SELECT base.*, c.total_order_count FROM base JOIN c ON base.customer_id = c.customer_id
"""

CUSTOMER_DAYS_SQL = f"""
WITH e AS ({CUSTOMER_ENRICH_SQL})
SELECT DISTINCT invoice_date AS order_date, customer_id,
       CAST(CASE WHEN total_order_count >= 2 THEN 1 ELSE 0 END AS INTEGER) AS is_repeat
FROM e WHERE event_type = 'order'
"""

MART_CUSTOMER_REPEAT_SQL = f"""
WITH cd AS ({CUSTOMER_DAYS_SQL}),
g AS (SELECT order_date, count(*) AS total_customer_cnt, CAST(sum(is_repeat) AS BIGINT) AS repeat_customer_cnt
      FROM cd GROUP BY order_date)
SELECT order_date, total_customer_cnt, repeat_customer_cnt,
       CASE WHEN total_customer_cnt > 0 THEN round(repeat_customer_cnt::DOUBLE / total_customer_cnt * 100, 2)
            ELSE 0.0 END AS repeat_customer_rate
FROM g
"""

CUSTOMER_REPEAT_CUMULATIVE_SQL = f"""
WITH base AS ({MART_BASE_SQL}),
o AS (SELECT * FROM base WHERE event_type = 'order' AND customer_id IS NOT NULL),
inv AS (SELECT customer_id, invoice_no, min(invoice_date) AS d FROM o GROUP BY customer_id, invoice_no),
r AS (SELECT customer_id, d, row_number() OVER (PARTITION BY customer_id ORDER BY d, invoice_no) AS k FROM inv),
days AS (SELECT DISTINCT invoice_date AS order_date FROM o)
SELECT order_date, total_customer_cnt, repeat_customer_cnt,
       CASE WHEN total_customer_cnt > 0 THEN round(repeat_customer_cnt::DOUBLE / total_customer_cnt * 100, 2)
            ELSE 0.0 END AS repeat_customer_rate
FROM (SELECT days.order_date,
             (SELECT count(*) FROM r WHERE k = 1 AND r.d <= days.order_date) AS total_customer_cnt,
             (SELECT count(*) FROM r WHERE k = 2 AND r.d <= days.order_date) AS repeat_customer_cnt
      FROM days)
"""

CUSTOMER_PRODUCT_REPEAT_SQL = f"""
WITH base AS ({MART_BASE_SQL})
SELECT customer_id, stock_code, count(DISTINCT invoice_no) AS invoice_cnt, count(DISTINCT invoice_no) >= 2 AS is_repeat
FROM base WHERE event_type = 'order' AND customer_id IS NOT NULL GROUP BY customer_id, stock_code
"""

PEAK_HOURS_SQL = f"""
WITH base AS ({MART_BASE_SQL}),
h AS (SELECT CAST(hour(invoice_timestamp) AS INTEGER) AS order_hour, count(DISTINCT invoice_no) AS invoice_cnt,
             CAST(sum(sales_amount) AS DECIMAL(18,2)) AS sales_amount
      FROM base WHERE event_type = 'order' AND invoice_timestamp IS NOT NULL GROUP BY 1)
SELECT order_hour, invoice_cnt, sales_amount, CAST(rank() OVER (ORDER BY sales_amount DESC) AS INTEGER) AS sales_rank
FROM h
"""

MART_RECONCILIATION_SQL = f"""
WITH d AS ({MART_DAILY_ORDERS_SQL}), p AS ({MART_PRODUCT_SALES_SQL}),
ps AS (SELECT order_date, CAST(sum(order_sales_amount) AS DECIMAL(18,2)) AS po,
              CAST(sum(cancel_sales_amount) AS DECIMAL(18,2)) AS pc FROM p GROUP BY order_date)
SELECT d.order_date, d.order_sales_amount AS daily_order_amount, ps.po AS product_order_amount,
       d.cancel_sales_amount AS daily_cancel_amount, ps.pc AS product_cancel_amount,
       (d.order_sales_amount IS NOT DISTINCT FROM ps.po AND d.cancel_sales_amount IS NOT DISTINCT FROM ps.pc) AS balanced
FROM d LEFT JOIN ps ON d.order_date = ps.order_date
"""
