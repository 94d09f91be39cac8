"""An eleven-line landing that pins the odd cases of every stage end to end.

The invoice lines are made up for this test.
"""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import dimensions as D
from tillroll.operators import marts as M
from tillroll.operators import messages as Mg
from tillroll.operators import orders as O
from tillroll.operators import raw as R
from tillroll.operators import replay as P
from tillroll.operators import transactions as T
from tillroll.plans.jobs import ingest_candidates
from tillroll.schemas import TRANSACTIONS

LINES = [
    (1, "100001", "20001A", " RED MUG ", "6", "12/1/2010 8:26", "2.50", "30001.0", "France"),
    (2, "100001", "20002", "TEA TIN", "2", "12/1/2010 8:26", "4.00", "30001.0", "France"),
    (3, "100001", "20002", "TEA TIN", "3", "12/1/2010 8:26", "4.00", "30001.0", "France"),
    (4, "100002", "20001B", "BLUE MUG", "4", "12/1/2010 8:26", "3.00", "30002", "Germany"),
    (5, "100001", "POST", "POSTAGE", "1", "12/1/2010 8:27", "18.00", "30001", "France"),
    (6, "C100003", "20001A", "RED MUG", "-2", "12/1/2010 9:00", "2.50", "30001", "France"),
    (7, "100004", "20002", None, "-5", "12/1/2010 10:00", "1.00", None, "France"),
    (8, "100005", "20001A", "RED MUG", "1", "12/2/2010 0:00", "2.00", "30001", "Spain"),
    (9, "C100006", "M", "Manual", "-1", "12/2/2010 11:00", "7.00", "30003", "Spain"),
    (10, "100007", "20002", "TEA TIN", "1", "not a date", "4.00", "30002", "Germany"),
    (11, "100008", "20003", "PAD", "10", "2/29/2012 12:00", "0.001", "30004", "Italy"),
]


@pytest.fixture(scope="module")
def landed(spark):
    return spark.createDataFrame(LINES, TRANSACTIONS)


@pytest.fixture(scope="module")
def raw(spark, landed):
    return ingest_candidates(landed, "golden", ingested_at="2026-01-01 00:00:00").cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_line_events_and_raw(landed, raw):
    events = T.line_events(landed)
    assert events.count() == 10
    first = events.where("seq = 1").first()
    assert (first.stock_code, first.category, first.customer_id) == ("20001", "A", "30001")
    assert str(events.where("seq = 11").first().invoice_timestamp) == "2027-02-28 12:00:00"
    assert raw.count() == 9
    assert raw.where("seq = 3").count() == 0
    assert raw.where("seq = 1").first().description == "RED MUG"
    assert raw.where("seq = 9").first().stock_code == ""
    assert rows(T.rejected_transactions(landed), "seq", "reason") == [(10, "bad_date")]


def test_markers(landed):
    seq = P.replay_sequence(T.line_events(landed))
    markers = P.completion_markers(seq)
    assert sorted(r.last_seq for r in markers.collect()) == [3, 4, 5, 6, 7, 8, 9, 11]
    log = P.message_log(seq)
    assert log.count() == 18
    assert sorted(r.position for r in log.collect()) == list(range(1, 19))
    assert rows(markers.where("invoice_no = '100001'"), "run_no") == [(1,), (2,)]


def test_orders(raw):
    headers = O.order_info(raw)
    assert headers.count() == 7
    assert O.order_detail(raw, headers).count() == 9


def test_interval_count(raw):
    got = R.interval_count(raw, "2025-12-01 08:00:00", "2025-12-01 09:00:00").first()
    assert got.row_count == 4


def test_dim_customer(raw):
    got = rows(D.dim_customer(raw), "customer_id", "total_order_count", "country")
    assert got == [("30001", 2, "France"), ("30002", 1, "Germany"), ("30004", 1, "Italy")]
    assert rows(D.dim_customer_max(raw).where("customer_id = '30001'"), "country") == [("Spain",)]


def test_dim_product(raw):
    got = rows(D.dim_product(raw), "stock_code", "category", "description", "latest_unit_price")
    assert got == [
        ("20001", "A", "RED MUG", Decimal("3.00")),
        ("20002", "ETC", "TEA TIN", Decimal("4.00")),
        ("20003", "ETC", "PAD", Decimal("0.00")),
        ("POS", "T", "POSTAGE", Decimal("18.00")),
    ]
    got_max = rows(D.dim_product_max(raw), "stock_code", "category")
    assert got_max[0] == ("", "M") and ("20001", "B") in got_max


def test_daily_mart(raw):
    got = rows(M.mart_daily_orders(M.mart_base(raw)), "order_date", "total_event_cnt", "total_sales_amount",
               "order_rate", "cancel_rate")
    assert [(str(d), n, a, o, c) for d, n, a, o, c in got] == [
        ("2025-12-01", 6, Decimal("53.00"), 83.33, 16.67),
        ("2025-12-02", 2, Decimal("-5.00"), 50.0, 50.0),
        ("2027-02-28", 1, Decimal("0.00"), 100.0, 0.0),
    ]


def test_product_mart(raw):
    got = rows(M.mart_product_sales(M.mart_base(raw), D.dim_product(raw)).where(F.col("stock_code") == "20001"),
               "order_date", "total_event_cnt", "order_rate", "cancel_rate")
    assert [(str(d), n, o, c) for d, n, o, c in got] == [
        ("2025-12-01", 8, 125.0, -25.0), ("2025-12-02", 1, 100.0, 0.0)
    ]


def test_repeat_marts(raw):
    base = M.mart_base(raw)
    lifetime = rows(M.mart_customer_repeat(base, D.dim_customer(raw)), "order_date", "total_customer_cnt",
                    "repeat_customer_cnt", "repeat_customer_rate")
    assert [(str(a), b, c, d) for a, b, c, d in lifetime] == [
        ("2025-12-01", 2, 1, 50.0), ("2025-12-02", 1, 1, 100.0), ("2027-02-28", 1, 0, 0.0)
    ]
    cumulative = rows(M.customer_repeat_cumulative(base), "order_date", "total_customer_cnt",
                      "repeat_customer_cnt", "repeat_customer_rate")
    assert [(str(a), b, c, d) for a, b, c, d in cumulative] == [
        ("2025-12-01", 2, 0, 0.0), ("2025-12-02", 2, 1, 50.0), ("2027-02-28", 3, 1, 33.33)
    ]


def test_fallback_event_id(spark):
    # A made-up line record without an event id.
    value = ('{"tag": "in_process", "event_id": null, "event_type": "order", "invoice_no": "100001", '
             '"stock_code": "20001", "category": "A", "description": "RED MUG", "quantity": 6, '
             '"unit_price": 2.5, "customer_id": "30001", "country": "France", '
             '"original_invoice_timestamp": "2010-12-01T08:26:00", "invoice_timestamp": "2025-12-01T08:26:00"}')
    records = spark.createDataFrame(
        [(0, 0, bytearray(b"100001"), bytearray(value.encode()), None)],
        "msg_partition int, msg_offset bigint, msg_key binary, msg_value binary, msg_timestamp timestamp",
    )
    got = Mg.fallback_event_ids(records).first().event_id
    assert got == "559c737989f6c86da30fffa1af0500fd56cb3c9ec94d91b76c21c6f5ac3171bc"
