"""Recovery of dead letters, on broken messages made up for this test."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tillroll.plans.store import RetailStore
from tillroll.streaming.ingest import run_ingest
from tillroll.streaming.recovery import recover_dead_letters
from tillroll.streaming.topic import export_topic, read_export_stream


def _message(code, **changes):
    return {"tag": "in_process", "event_id": f"1-{code}", "event_type": "order", "invoice_no": "1", "stock_code": code, "category": "ETC",
            "description": " CUP ", "quantity": 2, "unit_price": 1.5, "customer_id": "7", "country": "France",
            "original_invoice_timestamp": "2011-03-01T08:00:00", "invoice_timestamp": "2026-03-01T08:00:00", "seq": 1} | changes


MESSAGES = [
    _message("A"), _message("B", invoice_timestamp="soon"), _message("B", invoice_timestamp="later", quantity=9),
    _message("C", quantity="5", unit_price="2.345"), _message("D", quantity="1 pcs"), _message("E", unit_price="2,24"),
    _message("F", invoice_timestamp=None, original_invoice_timestamp="?"), _message("A", quantity="3"),
    _message("G", event_id=None, invoice_timestamp="x", original_invoice_timestamp="2012-02-29T10:00:00"),
    _message("H", tag=None), _message("I", quantity="5", invoice_timestamp="x"), _message("J", quantity="4", unit_price="?"),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("recovery")
    rows = [(0, k, b"1", json.dumps(m).encode(), datetime(2026, 4, 1, 0, 0, k)) for k, m in enumerate(MESSAGES)]
    rows.append((0, len(rows), b"1", b'{"tag": "in_pro', datetime(2026, 4, 1, 1)))
    records = spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_key binary, msg_value binary, msg_timestamp timestamp")
    files = export_topic(records, str(folder / "topic"), 3)
    store = RetailStore(spark, str(folder / "store"))
    run_ingest(read_export_stream(spark, str(folder / "topic"), files), store, str(folder / "checkpoint"), "live")
    return store


def test_repaired_letters_move_to_raw_once(store):
    assert {r.msg_offset for r in store.read("dead_letters").collect()} == {*range(1, 13)}
    added = {r.stock_code: r for r in recover_dead_letters(store, "repair").collect()}
    assert set(added) == {"B", "C", "G", "I"}
    assert added["B"].quantity == 2 and added["B"].invoice_timestamp == datetime(2026, 3, 1, 8)
    assert (added["C"].quantity, str(added["C"].unit_price)) == (5, "2.35")
    assert added["G"].invoice_timestamp == datetime(2027, 2, 28, 10) and len(added["G"].event_id) == 64
    assert {r.load_run_id for r in added.values()} == {"repair"}

    left = {r.msg_offset: r.reason for r in store.read("dead_letters").collect()}
    assert left == {4: "bad_number", 5: "bad_number", 6: "bad_time", 9: "bad_tag", 11: "bad_number", 12: "bad_json"}
    raw = store.read("retail_events").agg(F.count("*"), F.countDistinct("event_id")).first()
    assert tuple(raw) == (5, 5)
    assert recover_dead_letters(store, "repair").isEmpty()
    assert store.read("retail_events").count() == 5 and store.read("dead_letters").count() == len(left)
