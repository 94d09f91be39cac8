"""Products that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import ORDER, reliable_checkpoint
from tillroll.operators.sequencing import sequence

MIN_INVOICES = 10


def product_pairs(base: DataFrame, min_invoices: int = MIN_INVOICES) -> DataFrame:
    """Pairs of products that share at least ``min_invoices`` baskets, with their lift.

    A basket is the set of products ordered on one invoice.  A product in
    fewer baskets than ``min_invoices`` is in no such pair, so its lines are
    dropped before baskets are joined.  The others are numbered in the order
    of their codes: pairs are joined, counted map side and shuffled as
    numbers, and only those that are kept get their codes back.
    """
    baskets = reliable_checkpoint(base.where(
        (F.col("event_type") == ORDER) & F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull()
    ).select("invoice_no", "stock_code").distinct())
    products = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_invoices)
    products = reliable_checkpoint(sequence(products, ["stock_code"]))
    lines = baskets.join(products, "stock_code").select("invoice_no", "position")
    one, two = lines.withColumnRenamed("position", "a"), lines.withColumnRenamed("position", "b")
    pairs = (
        one.join(two, "invoice_no").where(F.col("a") < F.col("b"))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("invoice_cnt"))
        .where(F.col("invoice_cnt") >= min_invoices)
    )
    for side in ("a", "b"):
        codes = products.select(F.col("position").alias(side), F.col("stock_code").alias(f"stock_code_{side}"), F.col("n").alias(f"n_{side}"))
        pairs = pairs.join(codes, side)
    total = baskets.select(F.count_distinct("invoice_no")).scalar()
    lift = F.col("invoice_cnt").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("stock_code_a", "stock_code_b", "invoice_cnt", lift.alias("lift"))


PRODUCT_PAIRS_SQL = f"""
WITH baskets AS (
  SELECT DISTINCT invoice_no, stock_code FROM retail_events
  WHERE event_type = 'order' AND invoice_date IS NOT NULL AND invoice_no IS NOT NULL AND stock_code IS NOT NULL),
sizes AS (SELECT stock_code, count(*) AS n FROM baskets GROUP BY stock_code)
SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS invoice_cnt,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT invoice_no) FROM baskets)
         / (any_value(s.n)::DOUBLE * any_value(t.n)) AS lift
FROM baskets a JOIN baskets b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
JOIN sizes s ON s.stock_code = a.stock_code JOIN sizes t ON t.stock_code = b.stock_code
GROUP BY a.stock_code, b.stock_code HAVING count(*) >= {MIN_INVOICES}
"""
