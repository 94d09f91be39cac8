"""Declared schemas and column lists of every stored table."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(18, 2)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Landed invoice lines: a source position and eight text columns.
TRANSACTIONS = _struct(
    ("seq", LongType()),
    ("invoice_no", StringType()),
    ("stock_code", StringType()),
    ("description", StringType()),
    ("quantity", StringType()),
    ("invoice_date", StringType()),
    ("unit_price", StringType()),
    ("customer_id", StringType()),
    ("country", StringType()),
)

# Records of the keyed event topic, as consumed or exported.
TOPIC_RECORDS = _struct(
    ("msg_partition", IntegerType()),
    ("msg_offset", LongType()),
    ("msg_key", BinaryType()),
    ("msg_value", BinaryType()),
    ("msg_timestamp", TimestampType()),
)

RAW_EVENTS = _struct(
    ("event_id", StringType()),
    ("event_type", StringType()),
    ("invoice_no", StringType()),
    ("stock_code", StringType()),
    ("category", StringType()),
    ("description", StringType()),
    ("quantity", IntegerType()),
    ("unit_price", PRICE),
    ("customer_id", StringType()),
    ("country", StringType()),
    ("invoice_timestamp", TimestampNTZType()),
    ("invoice_date", DateType()),
    ("invoice_time", StringType()),
    ("org_invoice_timestamp", TimestampNTZType()),
    ("ingested_at", TimestampType()),
    ("load_run_id", StringType()),
    ("tag", StringType()),
    ("seq", LongType()),
)
RAW_COLUMNS = RAW_EVENTS.fieldNames()

ORDER_HEADERS = _struct(
    ("invoice_no", StringType()),
    ("event_type", StringType()),
    ("invoice_timestamp", TimestampNTZType()),
    ("invoice_date", DateType()),
    ("invoice_time", StringType()),
    ("customer_id", StringType()),
    ("country", StringType()),
)
HEADER_COLUMNS = ORDER_HEADERS.fieldNames()

ORDER_LINES = _struct(
    ("event_id", StringType()),
    ("event_type", StringType()),
    ("invoice_no", StringType()),
    ("stock_code", StringType()),
    ("category", StringType()),
    ("description", StringType()),
    ("quantity", IntegerType()),
    ("unit_price", PRICE),
)
LINE_COLUMNS = ORDER_LINES.fieldNames()

CUSTOMER_DIM = _struct(
    ("customer_id", StringType()),
    ("first_purchase_at", TimestampNTZType()),
    ("last_purchase_at", TimestampNTZType()),
    ("total_order_count", LongType()),
    ("country", StringType()),
)
CUSTOMER_COLUMNS = CUSTOMER_DIM.fieldNames()

PRODUCT_DIM = _struct(
    ("stock_code", StringType()),
    ("category", StringType()),
    ("description", StringType()),
    ("product_name", StringType()),
    ("latest_unit_price", PRICE),
)
PRODUCT_COLUMNS = PRODUCT_DIM.fieldNames()

MART_BASE_COLUMNS = [
    "event_id", "event_type", "invoice_no", "stock_code", "customer_id",
    "invoice_timestamp", "invoice_date", "quantity", "unit_price", "sales_amount",
]

DAILY_ORDERS_COLUMNS = [
    "order_date", "total_event_cnt", "order_cnt", "cancel_cnt", "total_sales_amount",
    "order_sales_amount", "cancel_sales_amount", "order_rate", "cancel_rate",
]

# Stored tables of a retail store folder and their schemas.
TABLE_SCHEMAS = {
    "retail_transactions": TRANSACTIONS,
    "event_messages": TOPIC_RECORDS,
    "retail_events": RAW_EVENTS,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "customer_dim": CUSTOMER_DIM,
    "product_dim": PRODUCT_DIM,
}

ARRIVAL_FIELDS = _struct(("msg_timestamp", TimestampType()), ("msg_partition", IntegerType()), ("msg_offset", LongType()))
_AMOUNTS = _struct(("order_sales_amount", AMOUNT), ("cancel_sales_amount", AMOUNT),
                   ("order_rate", DoubleType()), ("cancel_rate", DoubleType()))
_COUNTS = _struct(("total_event_cnt", LongType()), ("order_cnt", LongType()), ("cancel_cnt", LongType()))

# Tables as a store keeps them, with their partition and arrival columns.
# Declared, so that a table without rows, and so without files, can be read.
STORED_SCHEMAS = {
    "retail_events": StructType([*RAW_EVENTS, *ARRIVAL_FIELDS]),
    "order_headers": ORDER_HEADERS,
    "order_lines": StructType([*ORDER_LINES, StructField("invoice_date", DateType())]),
    "customer_dim": CUSTOMER_DIM,
    "product_dim": PRODUCT_DIM,
    "rejected_lines": _struct(("seq", LongType()), ("reason", StringType())),
    "markers": StructType([StructField("invoice_no", StringType()), *ARRIVAL_FIELDS]),
    "dead_letters": _struct(("msg_partition", IntegerType()), ("msg_offset", LongType()),
                            ("payload", StringType()), ("reason", StringType()), ("msg_timestamp", TimestampType())),
    "violations": _struct(("table_name", StringType()), ("column_name", StringType()), ("rule", StringType()), ("row", StringType())),
    "invoice_days": _struct(("invoice_no", StringType()), ("invoice_date", DateType())),
    "mart_daily_orders": StructType([StructField("order_date", DateType()), *_COUNTS,
                                     StructField("total_sales_amount", AMOUNT), *_AMOUNTS]),
    "mart_product_sales": StructType([StructField("stock_code", StringType()), StructField("order_date", DateType()),
                                      StructField("category", StringType()), *_COUNTS, *_AMOUNTS]),
    "mart_customer_repeat": _struct(("order_date", DateType()), ("total_customer_cnt", LongType()),
                                    ("repeat_customer_cnt", LongType()), ("repeat_customer_rate", DoubleType())),
}
