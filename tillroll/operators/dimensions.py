"""Customer and product dimensions, their variants, merges and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import nulls_last_key
from tillroll.operators.raw import purchase_filter
from tillroll.schemas import CUSTOMER_COLUMNS, PRODUCT_COLUMNS


def _first_non_null(col: str, order: F.Column) -> F.Column:
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), order))


def _dim_order() -> F.Column:
    return nulls_last_key(F.col("invoice_timestamp"), F.col("invoice_no"), F.col("seq"), F.col("ingested_at"))


def _customer_aggregate(raw: DataFrame) -> DataFrame:
    """Both country rules in one pass: first known country and greatest country."""
    return (
        purchase_filter(raw, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.min("invoice_timestamp").alias("first_purchase_at"),
            F.max("invoice_timestamp").alias("last_purchase_at"),
            F.count_distinct("invoice_no").alias("total_order_count"),
            _first_non_null("country", _dim_order()).alias("first_country"),
            F.max("country").alias("max_country"),
        )
    )


def dim_customer(raw: DataFrame) -> DataFrame:
    """Customer dimension over order lines of known customers.

    First and last purchase time, distinct order invoices, and the first
    non-null country in time order.
    """
    return _customer_aggregate(raw).select(
        "customer_id", "first_purchase_at", "last_purchase_at", "total_order_count",
        F.col("first_country").alias("country"),
    )


def dim_customer_max(raw: DataFrame) -> DataFrame:
    """Customer dimension whose country is the greatest name in code point order."""
    return _customer_aggregate(raw).select(
        "customer_id", "first_purchase_at", "last_purchase_at", "total_order_count",
        F.col("max_country").alias("country"),
    )


def customer_country_conflicts(raw: DataFrame) -> DataFrame:
    """Customers whose first known country differs from their greatest country."""
    agg = _customer_aggregate(raw)
    return agg.where(
        F.col("first_country").isNotNull() & F.col("max_country").isNotNull()
        & (F.col("first_country") != F.col("max_country"))
    ).select("customer_id", "first_country", "max_country")


def dim_product(raw: DataFrame) -> DataFrame:
    """Product dimension over order lines: first known description and category, highest price."""
    order = _dim_order()
    return (
        purchase_filter(raw, "stock_code")
        .groupBy("stock_code")
        .agg(
            _first_non_null("category", order).alias("category"),
            _first_non_null("description", order).alias("description"),
            F.max("unit_price").alias("latest_unit_price"),
        )
        .select("stock_code", "category", "description", F.col("description").alias("product_name"),
                "latest_unit_price")
    )


def dim_product_max(raw: DataFrame) -> DataFrame:
    """Greatest category, description and price per code, cancellations included."""
    return (
        raw.where(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(F.max("category").alias("category"), F.max("description").alias("description"),
             F.max("unit_price").alias("latest_unit_price"))
    )


def product_latest_price(raw: DataFrame) -> DataFrame:
    """The unit price on each product's most recent priced order line."""
    order = F.struct("invoice_timestamp", "invoice_no", "seq", "ingested_at")
    rows = purchase_filter(raw, "stock_code").where(
        F.col("unit_price").isNotNull() & F.col("invoice_timestamp").isNotNull()
    )
    return rows.groupBy("stock_code").agg(
        F.max("invoice_timestamp").alias("latest_at"),
        F.max_by("unit_price", order).alias("latest_unit_price"),
    )


def touched_keys(raw: DataFrame, key: str, run_id: str) -> DataFrame:
    """Dimension keys of one load run's order lines."""
    return purchase_filter(raw, key).where(F.col("load_run_id") == run_id).select(key).distinct()


def merge_dimension(stored: DataFrame, rebuilt_for_touched: DataFrame, touched: DataFrame,
                    key: str, columns: list[str]) -> DataFrame:
    """Untouched stored rows as they are, plus one rebuilt row per touched key."""
    kept = stored.join(touched, key, "left_anti").select(*columns)
    return kept.unionByName(rebuilt_for_touched.select(*columns))


def dim_incremental_merge(raw: DataFrame, stored: DataFrame, run_id: str) -> DataFrame:
    """Customer dimension updated for the customers one load run touched.

    Only the touched customers' raw rows are aggregated (a semi join first),
    so the cost follows the run, not the table.
    """
    touched = touched_keys(raw, "customer_id", run_id)
    scoped = raw.join(touched, "customer_id", "left_semi")
    return merge_dimension(stored, dim_customer(scoped), touched, "customer_id", CUSTOMER_COLUMNS)


def product_dim_merge(raw: DataFrame, stored: DataFrame, run_id: str) -> DataFrame:
    """Product dimension updated for the codes one load run touched."""
    touched = touched_keys(raw, "stock_code", run_id)
    scoped = raw.join(touched, "stock_code", "left_semi")
    return merge_dimension(stored, dim_product(scoped), touched, "stock_code", PRODUCT_COLUMNS)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DIM_ORDER = "invoice_timestamp NULLS LAST, invoice_no NULLS LAST, seq, ingested_at"

DIM_CUSTOMER_SQL = f"""
SELECT customer_id, min(invoice_timestamp) AS first_purchase_at, max(invoice_timestamp) AS last_purchase_at,
       count(DISTINCT invoice_no) AS total_order_count,
       first(country ORDER BY {_DIM_ORDER}) FILTER (WHERE country IS NOT NULL) AS country
FROM retail_events WHERE event_type = 'order' AND customer_id IS NOT NULL GROUP BY customer_id
"""

DIM_CUSTOMER_MAX_SQL = """
SELECT customer_id, min(invoice_timestamp) AS first_purchase_at, max(invoice_timestamp) AS last_purchase_at,
       count(DISTINCT invoice_no) AS total_order_count, max(country) AS country
FROM retail_events WHERE event_type = 'order' AND customer_id IS NOT NULL GROUP BY customer_id
"""

DIM_PRODUCT_SQL = f"""
WITH g AS (
  SELECT stock_code,
         first(category ORDER BY {_DIM_ORDER}) FILTER (WHERE category IS NOT NULL) AS category,
         first(description ORDER BY {_DIM_ORDER}) FILTER (WHERE description IS NOT NULL) AS description,
         max(unit_price) AS latest_unit_price
  FROM retail_events WHERE event_type = 'order' AND stock_code IS NOT NULL GROUP BY stock_code)
SELECT stock_code, category, description, description AS product_name, latest_unit_price FROM g
"""

DIM_PRODUCT_MAX_SQL = """
SELECT stock_code, max(category) AS category, max(description) AS description, max(unit_price) AS latest_unit_price
FROM retail_events WHERE stock_code IS NOT NULL GROUP BY stock_code
"""

CUSTOMER_COUNTRY_CONFLICTS_SQL = f"""
WITH a AS ({DIM_CUSTOMER_SQL}), b AS ({DIM_CUSTOMER_MAX_SQL})
SELECT a.customer_id, a.country AS first_country, b.country AS max_country
FROM a JOIN b ON a.customer_id = b.customer_id
WHERE a.country IS NOT NULL AND b.country IS NOT NULL AND a.country <> b.country
"""

PRODUCT_LATEST_PRICE_SQL = """
SELECT stock_code, max(invoice_timestamp) AS latest_at,
       first(unit_price ORDER BY invoice_timestamp DESC, invoice_no DESC NULLS LAST, seq DESC, ingested_at DESC)
         AS latest_unit_price
FROM retail_events
WHERE event_type = 'order' AND stock_code IS NOT NULL AND unit_price IS NOT NULL AND invoice_timestamp IS NOT NULL
GROUP BY stock_code
"""

DIM_INCREMENTAL_MERGE_SQL = f"""
WITH touched AS (SELECT DISTINCT customer_id FROM retail_events
                 WHERE event_type = 'order' AND customer_id IS NOT NULL AND load_run_id = 'rt-20260302'),
full_dim AS ({DIM_CUSTOMER_SQL})
SELECT * FROM customer_dim WHERE customer_id NOT IN (SELECT customer_id FROM touched)
UNION ALL
SELECT f.* FROM full_dim f JOIN touched t ON f.customer_id = t.customer_id
"""

PRODUCT_DIM_MERGE_SQL = f"""
WITH touched AS (SELECT DISTINCT stock_code FROM retail_events
                 WHERE event_type = 'order' AND stock_code IS NOT NULL AND load_run_id = 'rt-20260302'),
full_dim AS ({DIM_PRODUCT_SQL})
SELECT * FROM product_dim WHERE stock_code NOT IN (SELECT stock_code FROM touched)
UNION ALL
SELECT f.* FROM full_dim f JOIN touched t ON f.stock_code = t.stock_code
"""
