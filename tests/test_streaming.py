"""Streaming ingest over a small topic built from the golden landing.

The topic records are made up for this test: the golden lines are replayed
into messages, one line is resent and one record holds broken JSON.
"""

import os
import tempfile
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from tests.test_golden import LINES
from tillroll.config import together
from tillroll.operators import replay as P
from tillroll.operators import transactions as T
from tillroll.operators.messages import TEXT_FIELDS, decode_fields
from tillroll.operators.sequencing import sequence
from tillroll.plans.store import RetailStore
from tillroll.schemas import TRANSACTIONS
from tillroll.streaming import ingest as S
from tillroll.streaming import topic as topics
from tillroll.streaming.topic import export_topic, read_export_stream


@pytest.fixture(scope="module")
def topic(spark):
    landed = spark.createDataFrame(LINES, TRANSACTIONS)
    log = P.encode_messages(P.message_log(P.replay_sequence(T.line_events(landed)), with_payload=True))
    base = log.select(
        F.lit(0).alias("msg_partition"), F.col("position").alias("msg_offset"),
        F.col("msg_key").cast("binary").alias("msg_key"), F.col("msg_value").cast("binary").alias("msg_value"),
        (F.lit("2026-01-01 00:00:00").cast("timestamp") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                                              F.col("position"))).alias("msg_timestamp"),
    )
    resend = base.where("msg_offset = 2").select(
        "msg_partition", F.lit(100).cast("long").alias("msg_offset"), "msg_key", "msg_value",
        F.lit("2026-01-01 01:00:00").cast("timestamp").alias("msg_timestamp"))
    broken = base.where("msg_offset = 3").select(
        "msg_partition", F.lit(101).cast("long").alias("msg_offset"), "msg_key",
        F.lit(b'{"tag": "in_pro').alias("msg_value"),
        F.lit("2026-01-01 01:00:01").cast("timestamp").alias("msg_timestamp"))
    records = base.unionByName(resend).unionByName(broken)
    folder = tempfile.mkdtemp(prefix="topic-")
    export_topic(records, os.path.join(folder, "export"), batches=4)
    return os.path.join(folder, "export")


def _run(spark, topic, interrupted):
    root = tempfile.mkdtemp(prefix="store-")
    store = RetailStore(spark, os.path.join(root, "store"))
    ckpt = os.path.join(root, "ckpt")
    if interrupted:
        S.run_with_interruption(spark, lambda: read_export_stream(spark, topic), store, ckpt, "t",
                                stop_batch=2, stop_stage="raw_written")
    else:
        S.run_ingest(read_export_stream(spark, topic), store, ckpt, "t")
    return store


def _snapshot(store):
    raw = sorted((r.event_id, r.seq) for r in store.read("retail_events").collect())
    heads = sorted((r.invoice_no, str(r.invoice_timestamp), r.customer_id) for r in store.read("order_headers").collect())
    lines = sorted((r.invoice_no, r.event_id, r.quantity) for r in store.read("order_lines").collect())
    dead = sorted((r.msg_offset, r.reason) for r in store.stored("dead_letters").collect())
    return raw, heads, lines, dead


def test_stream_matches_batch(spark, topic):
    raw, heads, lines, dead = _snapshot(_run(spark, topic, interrupted=False))
    assert len(raw) == 9 and len({e for e, _ in raw}) == 9
    assert ("100001-20002", 2) in raw
    assert len(heads) == 7
    assert len(lines) == 9
    assert dead == [(101, "bad_json")]


def test_restart_after_crash_between_writes(spark, topic):
    assert _snapshot(_run(spark, topic, interrupted=True)) == _snapshot(_run(spark, topic, interrupted=False))


def test_a_batch_writes_a_day_once_and_is_decoded_by_several_tasks(spark, tmp_path):
    """Made-up lines of one day, more than one file of an exported topic holds."""
    line = F.to_json(F.struct(
        F.lit("in_process").alias("tag"), F.concat(F.lit("1-"), F.col("id")).alias("event_id"), F.lit("order").alias("event_type"),
        F.lit("1").alias("invoice_no"), F.lit("2026-03-01T08:00:00").alias("invoice_timestamp")))
    records = spark.range(60_000).select(
        F.lit(0).alias("msg_partition"), F.col("id").alias("msg_offset"), F.lit(b"1").alias("msg_key"),
        line.cast("binary").alias("msg_value"), F.timestamp_seconds(F.col("id")).alias("msg_timestamp"))
    export = str(tmp_path / "topic")
    files = export_topic(records, export, batches=1)
    assert files == 3 == len([name for name in os.listdir(export) if name.startswith("part-")])
    store = RetailStore(spark, str(tmp_path / "store"))
    S.run_ingest(read_export_stream(spark, export, files), store, str(tmp_path / "checkpoint"), "t")
    day = [name for name in os.listdir(os.path.join(store.path("retail_events"), "invoice_date=2026-03-01")) if name.startswith("part-")]
    assert store.read("retail_events").count() == 60_000 and len(day) == 1


def test_stream_equals_brute_force_on_tables(spark, sf_small):
    """Over a whole exported topic: first arrival per id, and orders from lines before the last marker."""
    from tillroll import catalog as C
    from tillroll.operators import messages as Mg
    from tillroll.operators import orders as O
    from tillroll.operators.raw import keep_first
    from tillroll.schemas import RAW_COLUMNS
    from tillroll.sources.tables import read_table

    records = read_table(spark, sf_small, "event_messages")
    classified = Mg.classify_records(records)
    arrival = F.struct("msg_timestamp", "msg_partition", "msg_offset")
    first = keep_first(Mg.raw_rows(classified, "x"), "event_id", arrival,
                       RAW_COLUMNS + ["msg_timestamp", "msg_partition", "msg_offset"])
    store = C._stream_store(spark, sf_small)
    got = {(r.event_id, r.msg_partition, r.msg_offset) for r in store.stored("retail_events").collect()}
    assert got == {(r.event_id, r.msg_partition, r.msg_offset) for r in first.collect()}
    last = Mg.marker_rows(classified).groupBy("invoice_no").agg(F.max(arrival).alias("_last"))
    lines = first.join(last, "invoice_no").where(arrival < F.col("_last")).select(*RAW_COLUMNS)
    assert {tuple(r) for r in store.read("order_headers").collect()} == {tuple(r) for r in O.order_info(lines).collect()}
    assert sorted(tuple(r) for r in store.read("order_lines").select("invoice_no", "event_id").collect()) == sorted(
        tuple(r) for r in lines.select("invoice_no", "event_id").collect())


def test_independent_steps_run_at_the_same_time(spark):
    meeting = Barrier(2, timeout=60)
    assert sorted(together(spark, meeting.wait, meeting.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        together(spark, lambda: 1 / 0, lambda: spark.range(3).count())


def test_a_topic_is_ordered_with_one_shuffle_and_keeps_each_record_once(spark, tmp_path, monkeypatch):
    """Made-up records, each stored twice."""
    plans = []
    monkeypatch.setattr(topics, "sequence", lambda df, order: plans.append(df._jdf.queryExecution().executedPlan().toString()) or sequence(df, order))
    records = spark.range(40).select(
        (F.col("id") % 2).cast("int").alias("msg_partition"), F.col("id").alias("msg_offset"), F.lit(b"1").alias("msg_key"),
        F.lit(b"{}").alias("msg_value"), F.timestamp_seconds(100 - F.col("id")).alias("msg_timestamp"))
    files = export_topic(records.unionByName(records), str(tmp_path), batches=2)
    assert files == 1 and plans[0].count("Exchange") == 1
    slices = spark.read.parquet(str(tmp_path)).groupBy(F.input_file_name()).agg(F.min("msg_offset"), F.max("msg_offset"), F.count("*"))
    assert sorted(row[1:] for row in slices.collect()) == [(0, 19, 20), (20, 39, 20)]


def test_all_cores_decode_a_batch_that_comes_in_one_piece(spark, topic):
    records = spark.read.parquet(topic).coalesce(1)
    plan = S.new_records(records)._jdf.queryExecution().executedPlan().toString()
    decoding = plan.index("parseJson")
    assert f"RoundRobinPartitioning({spark.sparkContext.defaultParallelism})" in plan[decoding:]


def test_the_fields_of_a_message_are_read_together(spark, topic):
    decoded = decode_fields(spark.read.parquet(topic))
    assert decoded._jdf.queryExecution().optimizedPlan().toString().count("variant_get") < len(TEXT_FIELDS)
