"""Landed invoice lines: date parsing, typing, code splitting and line events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_SOURCE_LABEL, METADATA_VERSION, SHIFT_YEARS
from tillroll.functions import (
    classify_event,
    coerce_customer_id,
    coerce_price,
    coerce_quantity,
    natural_event_id,
    parse_invoice_date,
    shift_years,
    split_category,
    split_code,
    time_text,
)

LINE_EVENT_COLUMNS = [
    "seq", "event_id", "event_type", "invoice_no", "stock_code", "category", "description",
    "quantity", "unit_price", "customer_id", "country", "original_invoice_timestamp",
    "invoice_timestamp", "target_date", "target_time", "metadata_source", "metadata_version",
]


def valid_invoice_dates(transactions: DataFrame) -> DataFrame:
    """Lines whose invoice date text parses, with the parsed zone-free time."""
    parsed = transactions.select("seq", parse_invoice_date(F.col("invoice_date")).alias("original_ts"))
    return parsed.where(F.col("original_ts").isNotNull())


def coerce_fields(transactions: DataFrame) -> DataFrame:
    """Typed quantity, price and customer id of every landed line."""
    return transactions.select(
        "seq",
        coerce_quantity(F.col("quantity")).alias("quantity"),
        coerce_price(F.col("unit_price")).alias("unit_price"),
        coerce_customer_id(F.col("customer_id")).alias("customer_id"),
        "description",
    )


def split_stock_code(transactions: DataFrame) -> DataFrame:
    """Product code and category of every line with a non-empty stock code."""
    code = F.col("stock_code")
    return transactions.where(code.isNotNull() & (code != "")).select(
        "seq", split_code(code).alias("stock_code"), split_category(code).alias("category")
    )


def _rejection_reason() -> F.Column:
    return (
        F.when(F.col("invoice_no").isNull(), F.lit("missing_invoice"))
        .when(F.col("stock_code").isNull() | (F.col("stock_code") == ""), F.lit("missing_code"))
        .when(parse_invoice_date(F.col("invoice_date")).isNull(), F.lit("bad_date"))
        .when(coerce_quantity(F.col("quantity")).isNull(), F.lit("bad_quantity"))
    )


def rejected_transactions(transactions: DataFrame) -> DataFrame:
    """Landed lines that cannot become line events, each with its first failing reason."""
    return (
        transactions.select("seq", _rejection_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def line_events(transactions: DataFrame, source_label: str = DEFAULT_SOURCE_LABEL,
                years: int = SHIFT_YEARS) -> DataFrame:
    """One typed order or cancel event per usable landed line.

    A line is usable when its date parses and it has an invoice number, a
    non-empty stock code and a readable quantity.  Times are kept twice: the
    original and the shifted one that all downstream tables use.
    """
    t = transactions.select(
        "*",
        parse_invoice_date(F.col("invoice_date")).alias("_ots"),
        coerce_quantity(F.col("quantity")).alias("_qty"),
    )
    t = t.where(
        F.col("_ots").isNotNull()
        & F.col("invoice_no").isNotNull()
        & F.col("stock_code").isNotNull() & (F.col("stock_code") != "")
        & F.col("_qty").isNotNull()
    )
    shifted = shift_years(F.col("_ots"), years)
    return t.select(
        "seq",
        natural_event_id(F.col("invoice_no"), F.col("stock_code")).alias("event_id"),
        classify_event(F.col("invoice_no")).alias("event_type"),
        "invoice_no",
        split_code(F.col("stock_code")).alias("stock_code"),
        split_category(F.col("stock_code")).alias("category"),
        "description",
        F.col("_qty").alias("quantity"),
        coerce_price(F.col("unit_price")).alias("unit_price"),
        coerce_customer_id(F.col("customer_id")).alias("customer_id"),
        "country",
        F.col("_ots").alias("original_invoice_timestamp"),
        shifted.alias("invoice_timestamp"),
        F.to_date(shifted).alias("target_date"),
        time_text(shifted).alias("target_time"),
        F.lit(source_label).alias("metadata_source"),
        F.lit(METADATA_VERSION).alias("metadata_version"),
    )


def stock_code_variants(transactions: DataFrame) -> DataFrame:
    """Product codes under which two or more distinct landed codes merge.

    The variant set of one code is bounded by the number of possible suffix
    characters, and ``collect_set`` combines partially before the shuffle.
    """
    code = F.col("stock_code")
    split = transactions.where(code.isNotNull() & (code != "")).select(
        split_code(code).alias("stock_code"), code.alias("landed")
    )
    grouped = split.groupBy("stock_code").agg(F.collect_set("landed").alias("variants"))
    return (
        grouped.select(
            "stock_code",
            F.size("variants").cast("long").alias("variant_cnt"),
            F.sort_array("variants").alias("variants"),
        )
        .where(F.col("variant_cnt") >= 2)
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_PARSED_DATE = r"""
coalesce(
  CASE WHEN regexp_matches(invoice_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$')
       THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END,
  CASE WHEN regexp_matches(invoice_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$')
       THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M:%S') END,
  CASE WHEN regexp_matches(invoice_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}$')
       THEN try_strptime(regexp_replace(invoice_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ', '\1/\2/20\3 '),
                         '%m/%d/%Y %H:%M') END,
  CASE WHEN regexp_matches(invoice_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
       THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') END)
"""

VALID_INVOICE_DATES_SQL = f"""
SELECT seq, original_ts FROM (SELECT seq, {_PARSED_DATE} AS original_ts FROM retail_transactions)
WHERE original_ts IS NOT NULL
"""

COERCE_FIELDS_SQL = r"""
SELECT seq,
       CASE WHEN regexp_matches(quantity, '^-?[0-9]+$') THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
       CASE WHEN regexp_matches(unit_price, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(unit_price AS DECIMAL(10,2)) END
         AS unit_price,
       CASE WHEN regexp_matches(customer_id, '^[0-9]+(\.0)?$')
            THEN regexp_replace(regexp_extract(customer_id, '^([0-9]+)', 1), '^0+([0-9])', '\1') END AS customer_id,
       description
FROM retail_transactions
"""

SPLIT_STOCK_CODE_SQL = """
SELECT seq,
       CASE WHEN regexp_matches(stock_code, '^[0-9]+$') THEN stock_code ELSE left(stock_code, length(stock_code) - 1) END
         AS stock_code,
       CASE WHEN regexp_matches(stock_code, '^[0-9]+$') THEN 'ETC' ELSE right(stock_code, 1) END AS category
FROM retail_transactions WHERE stock_code IS NOT NULL AND stock_code <> ''
"""

REJECTED_TRANSACTIONS_SQL = f"""
SELECT seq, reason FROM (
  SELECT seq, CASE WHEN invoice_no IS NULL THEN 'missing_invoice'
                   WHEN stock_code IS NULL OR stock_code = '' THEN 'missing_code'
                   WHEN {_PARSED_DATE} IS NULL THEN 'bad_date'
                   WHEN NOT coalesce(regexp_matches(quantity, '^-?[0-9]+$'), false)
                        OR TRY_CAST(quantity AS INTEGER) IS NULL THEN 'bad_quantity' END AS reason
  FROM retail_transactions) WHERE reason IS NOT NULL
"""

STOCK_CODE_VARIANTS_SQL = """
WITH s AS (
  SELECT CASE WHEN regexp_matches(stock_code, '^[0-9]+$') THEN stock_code
              ELSE left(stock_code, length(stock_code) - 1) END AS code, stock_code AS landed
  FROM retail_transactions WHERE stock_code IS NOT NULL AND stock_code <> '')
SELECT code AS stock_code, count(DISTINCT landed) AS variant_cnt, list_sort(list(DISTINCT landed)) AS variants
FROM s GROUP BY code HAVING count(DISTINCT landed) >= 2
"""
