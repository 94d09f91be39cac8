"""Named jobs over a folder of stored tables.

Every function takes a session and the folder holding the Parquet tables
(``retail_transactions``, ``event_messages``, ``retail_events``,
``order_headers``, ``order_lines``, ``customer_dim``, ``product_dim``) and
returns a DataFrame.  Jobs that write do so in a fresh folder below the
session's shared folder (``spark.checkpoint.dir``), starting from a copy of
the given tables, and return what they stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import (
    DEFAULT_DAY,
    DEFAULT_END,
    DEFAULT_INVOICE,
    DEFAULT_RUN,
    DEFAULT_START,
    fresh_dir,
)
from tillroll.functions import in_interval
from tillroll.operators import baskets as K
from tillroll.operators import buyers as B
from tillroll.operators import dimensions as D
from tillroll.operators import marts as M
from tillroll.operators import messages as Mg
from tillroll.operators import orders as O
from tillroll.operators import raw as R
from tillroll.operators import replay as P
from tillroll.operators import transactions as T
from tillroll.plans import jobs as J
from tillroll.plans.store import RetailStore, stage_store
from tillroll.schemas import RAW_COLUMNS
from tillroll.sources.landed import read_transactions, write_transactions_csv
from tillroll.sources.tables import read_table
from tillroll.streaming import ingest as S
from tillroll.streaming.recovery import recover_dead_letters
from tillroll.streaming.topic import export_topic, read_export_stream, write_keyed_records

# Run id written by batch jobs started from this catalog.
BATCH_RUN_ID = "batch"
STREAM_RUN_ID = "stream"
RECOVERY_RUN_ID = "recovery"
# Micro-batches an exported topic is replayed in.
REPLAY_BATCHES = 4


def _t(spark, d, name) -> DataFrame:
    return read_table(spark, d, name)


def _transactions(spark, d) -> DataFrame:
    return read_transactions(spark, os.path.join(d, "retail_transactions.parquet"))


def _raw(spark, d) -> DataFrame:
    return _t(spark, d, "retail_events")


def _base(spark, d) -> DataFrame:
    return M.mart_base(_raw(spark, d))


# ---------------------------------------------------------------- landed lines

def valid_invoice_dates(spark: SparkSession, d: str) -> DataFrame:
    return T.valid_invoice_dates(_transactions(spark, d))


def coerce_fields(spark: SparkSession, d: str) -> DataFrame:
    return T.coerce_fields(_transactions(spark, d))


def split_stock_code(spark: SparkSession, d: str) -> DataFrame:
    return T.split_stock_code(_transactions(spark, d))


def line_events(spark: SparkSession, d: str) -> DataFrame:
    return T.line_events(_transactions(spark, d))


def rejected_transactions(spark: SparkSession, d: str) -> DataFrame:
    """Write the lines that cannot become events to a quarantine table, and return it."""
    store = RetailStore(spark, fresh_dir(spark, "rejected_transactions"))
    store.overwrite("rejected_lines", T.rejected_transactions(_transactions(spark, d)))
    return store.read("rejected_lines")


def stock_code_variants(spark: SparkSession, d: str) -> DataFrame:
    return T.stock_code_variants(_transactions(spark, d))


def csv_scan(spark: SparkSession, d: str) -> DataFrame:
    """Round trip of the landed lines through header CSV files in a fresh folder."""
    folder = fresh_dir(spark, "csv_scan")
    write_transactions_csv(_transactions(spark, d), folder)
    return read_transactions(spark, folder, fmt="csv")


# ---------------------------------------------------------------- replay log

def replay_order(spark: SparkSession, d: str) -> DataFrame:
    return P.replay_order(T.line_events(_transactions(spark, d)))


def completion_markers(spark: SparkSession, d: str) -> DataFrame:
    return P.completion_markers(P.replay_sequence(T.line_events(_transactions(spark, d))))


def message_log(spark: SparkSession, d: str) -> DataFrame:
    return P.message_log(P.replay_sequence(T.line_events(_transactions(spark, d))))


def encode_messages(spark: SparkSession, d: str) -> DataFrame:
    log = P.message_log(P.replay_sequence(T.line_events(_transactions(spark, d))), with_payload=True)
    return P.encode_messages(log).select("position", "msg_key", "msg_value")


def replay_messages(spark: SparkSession, d: str, start=None, end=None) -> DataFrame:
    """The keyed replay log, optionally of one shifted-time interval, written to a folder."""
    events = T.line_events(_transactions(spark, d))
    if start is not None and end is not None:
        events = events.where(in_interval(F.col("invoice_timestamp"), start, end))
    log = P.encode_messages(P.message_log(P.replay_sequence(events), with_payload=True))
    folder = fresh_dir(spark, "replay_messages")
    write_keyed_records(log, folder=folder, extra_columns=("seq",))
    back = spark.read.parquet(folder)
    return _decode_log(back).select("position", "msg_key", "tag", "event_id", "invoice_no", "seq")


def _decode_log(records: DataFrame) -> DataFrame:
    v = F.col("msg_value").cast("string")
    return records.select(
        "position", F.col("msg_key").cast("string").alias("msg_key"),
        F.get_json_object(v, "$.tag").alias("tag"),
        F.get_json_object(v, "$.invoice_no").alias("invoice_no"),
        F.get_json_object(v, "$.event_id").alias("event_id"),
        *(["seq"] if "seq" in records.columns else []),
    )


def keyed_event_sink(spark: SparkSession, d: str) -> DataFrame:
    """Publish the replay log keyed by invoice to a folder and read it back."""
    log = P.encode_messages(P.message_log(P.replay_sequence(T.line_events(_transactions(spark, d))),
                                          with_payload=True))
    folder = fresh_dir(spark, "keyed_event_sink")
    write_keyed_records(log, folder=folder)
    return _decode_log(spark.read.parquet(folder)).select("position", "msg_key", "tag", "invoice_no", "event_id")


# ---------------------------------------------------------------- topic records

def _records(spark, d) -> DataFrame:
    return _t(spark, d, "event_messages")


def decode_messages(spark: SparkSession, d: str) -> DataFrame:
    return Mg.decode_messages(_records(spark, d))


def rejected_records(spark: SparkSession, d: str) -> DataFrame:
    """Write the records that are neither lines nor markers to a dead-letter table, and return it."""
    store = RetailStore(spark, fresh_dir(spark, "rejected_records"))
    store.overwrite("dead_letters", Mg.rejected_records(_records(spark, d)))
    return store.read("dead_letters")


def raw_events(spark: SparkSession, d: str) -> DataFrame:
    return Mg.raw_events(_records(spark, d), STREAM_RUN_ID)


def fallback_event_id(spark: SparkSession, d: str) -> DataFrame:
    return Mg.fallback_event_ids(_records(spark, d))


def split_by_tag(spark: SparkSession, d: str) -> DataFrame:
    return Mg.split_by_tag(_records(spark, d))


def tag_counts(spark: SparkSession, d: str) -> DataFrame:
    return Mg.tag_counts(_records(spark, d))


def completed_invoices(spark: SparkSession, d: str) -> DataFrame:
    return Mg.completed_invoices(_records(spark, d))


def event_stream_source(spark: SparkSession, d: str) -> DataFrame:
    """Drain the exported topic as a stream from the earliest records into a table."""
    export = fresh_dir(spark, "topic_export")
    files = export_topic(_records(spark, d), export, REPLAY_BATCHES)
    out, ckpt = fresh_dir(spark, "event_stream_source"), fresh_dir(spark, "event_stream_source_ckpt")
    query = (read_export_stream(spark, export, files).writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out).dropDuplicates(["msg_partition", "msg_offset"])


# ---------------------------------------------------------------- streaming ingest

def _stream_store(spark, d, interrupted: bool = False) -> RetailStore:
    export = fresh_dir(spark, "topic_export")
    files = export_topic(_records(spark, d), export, REPLAY_BATCHES)
    store = RetailStore(spark, fresh_dir(spark, "stream_store"))
    ckpt = fresh_dir(spark, "stream_checkpoint")
    if interrupted:
        S.run_with_interruption(spark, lambda: read_export_stream(spark, export, files), store, ckpt,
                                STREAM_RUN_ID, stop_batch=REPLAY_BATCHES // 2, stop_stage="raw_written")
    else:
        S.run_ingest(read_export_stream(spark, export, files), store, ckpt, STREAM_RUN_ID)
    return store


def stream_ingest(spark: SparkSession, d: str) -> DataFrame:
    return _stream_store(spark, d).read("retail_events")


def stream_order_completion(spark: SparkSession, d: str) -> DataFrame:
    return _stream_store(spark, d).read("order_headers")


def stream_resume(spark: SparkSession, d: str) -> DataFrame:
    return _stream_store(spark, d, interrupted=True).read("retail_events")


def stream_dead_letters(spark: SparkSession, d: str) -> DataFrame:
    """The dead-letter table as the stream stored it."""
    return _stream_store(spark, d).read("dead_letters")


def dead_letter_recovery(spark: SparkSession, d: str) -> DataFrame:
    """Repair the dead letters that the ingest stream stored; returns the raw rows that this adds."""
    return recover_dead_letters(_stream_store(spark, d), RECOVERY_RUN_ID)


def stream_late_lines(spark: SparkSession, d: str) -> DataFrame:
    return S.stream_late_lines(_stream_store(spark, d))


# ---------------------------------------------------------------- raw table

def dedup_events(spark: SparkSession, d: str) -> DataFrame:
    return R.dedup_events(_raw(spark, d))


def interval_filter(spark: SparkSession, d: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return R.interval_filter(_raw(spark, d), start, end)


def interval_count(spark: SparkSession, d: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return R.interval_count(_raw(spark, d), start, end)


def invoice_lookup(spark: SparkSession, d: str, invoice_no: str = DEFAULT_INVOICE) -> DataFrame:
    return R.invoice_lookup(_raw(spark, d), invoice_no)


def purchase_filter(spark: SparkSession, d: str, key: str = "customer_id") -> DataFrame:
    return R.purchase_filter(_raw(spark, d), key)


def event_id_collisions(spark: SparkSession, d: str) -> DataFrame:
    return R.event_id_collisions(_raw(spark, d))


# ---------------------------------------------------------------- orders

def order_info(spark: SparkSession, d: str) -> DataFrame:
    return O.order_info(_raw(spark, d))


def completed_invoice_lines(spark: SparkSession, d: str) -> DataFrame:
    return O.completed_invoice_lines(_raw(spark, d), _t(spark, d, "order_headers"))


def order_detail(spark: SparkSession, d: str) -> DataFrame:
    return O.order_detail(_raw(spark, d), _t(spark, d, "order_headers"))


def cascade_delete_details(spark: SparkSession, d: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return O.cascade_delete_details(_t(spark, d, "order_lines"), _t(spark, d, "order_headers"), start, end)


def order_totals(spark: SparkSession, d: str) -> DataFrame:
    return O.order_totals(_t(spark, d, "order_headers"), _t(spark, d, "order_lines"))


def orphan_order_lines(spark: SparkSession, d: str) -> DataFrame:
    return O.orphan_order_lines(_t(spark, d, "order_lines"), _t(spark, d, "order_headers"))


def duplicate_headers(spark: SparkSession, d: str) -> DataFrame:
    return O.duplicate_headers(_t(spark, d, "order_headers"))


def incomplete_invoices(spark: SparkSession, d: str) -> DataFrame:
    return O.incomplete_invoices(_raw(spark, d), _t(spark, d, "order_headers"))


def late_lines(spark: SparkSession, d: str) -> DataFrame:
    return O.late_lines(_raw(spark, d), _t(spark, d, "order_headers"), _t(spark, d, "order_lines"))


# ---------------------------------------------------------------- dimensions

def dim_customer(spark: SparkSession, d: str) -> DataFrame:
    return D.dim_customer(_raw(spark, d))


def dim_product(spark: SparkSession, d: str) -> DataFrame:
    return D.dim_product(_raw(spark, d))


def dim_customer_max(spark: SparkSession, d: str) -> DataFrame:
    return D.dim_customer_max(_raw(spark, d))


def dim_product_max(spark: SparkSession, d: str) -> DataFrame:
    return D.dim_product_max(_raw(spark, d))


def customer_country_conflicts(spark: SparkSession, d: str) -> DataFrame:
    return D.customer_country_conflicts(_raw(spark, d))


def product_latest_price(spark: SparkSession, d: str) -> DataFrame:
    return D.product_latest_price(_raw(spark, d))


# ---------------------------------------------------------------- marts

def mart_base(spark: SparkSession, d: str) -> DataFrame:
    return _base(spark, d)


def product_enrich(spark: SparkSession, d: str) -> DataFrame:
    return M.product_enrich(_base(spark, d), _t(spark, d, "product_dim"))


def customer_enrich(spark: SparkSession, d: str) -> DataFrame:
    return M.customer_enrich(_base(spark, d), _t(spark, d, "customer_dim"))


def mart_daily_orders(spark: SparkSession, d: str) -> DataFrame:
    return M.mart_daily_orders(_base(spark, d))


def mart_product_sales(spark: SparkSession, d: str) -> DataFrame:
    return M.mart_product_sales(_base(spark, d), _t(spark, d, "product_dim"))


def customer_days(spark: SparkSession, d: str) -> DataFrame:
    return M.customer_days(_base(spark, d), _t(spark, d, "customer_dim"))


def mart_customer_repeat(spark: SparkSession, d: str) -> DataFrame:
    return M.mart_customer_repeat(_base(spark, d), _t(spark, d, "customer_dim"))


def customer_repeat_cumulative(spark: SparkSession, d: str) -> DataFrame:
    return M.customer_repeat_cumulative(_base(spark, d))


def customer_product_repeat(spark: SparkSession, d: str) -> DataFrame:
    return M.customer_product_repeat(_base(spark, d))


def peak_hours(spark: SparkSession, d: str) -> DataFrame:
    return M.peak_hours(_base(spark, d))


def mart_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    base = _base(spark, d)
    return M.mart_reconciliation(M.mart_daily_orders(base), M.mart_product_sales(base, _t(spark, d, "product_dim")))


def approx_daily_buyers(spark: SparkSession, d: str) -> DataFrame:
    return M.approx_daily_buyers(_base(spark, d))


def approx_country_buyers(spark: SparkSession, d: str) -> DataFrame:
    return M.approx_country_buyers(R.purchase_filter(_raw(spark, d), "customer_id"))


def daily_country_sales(spark: SparkSession, d: str) -> DataFrame:
    return B.daily_country_sales(_raw(spark, d))


def customer_cohort_retention(spark: SparkSession, d: str) -> DataFrame:
    return B.customer_cohort_retention(_base(spark, d))


def cancel_order_match(spark: SparkSession, d: str) -> DataFrame:
    return B.cancel_order_match(_raw(spark, d))


def product_pairs(spark: SparkSession, d: str) -> DataFrame:
    return K.product_pairs(_base(spark, d))


# ---------------------------------------------------------------- jobs that write

def _stage(spark, d, name, tables) -> RetailStore:
    return stage_store(spark, {t: _t(spark, d, t) for t in tables}, fresh_dir(spark, name))


def _over(spark, d, name, tables) -> RetailStore:
    """A new store that reads the given tables where they lie."""
    return RetailStore(spark, fresh_dir(spark, name), {t: _t(spark, d, t) for t in tables})


def batch_ingest_transactions(spark: SparkSession, d: str) -> DataFrame:
    store = RetailStore(spark, fresh_dir(spark, "batch_ingest"))
    return J.batch_ingest_transactions(store, _transactions(spark, d), BATCH_RUN_ID)


def initial_load(spark: SparkSession, d: str) -> DataFrame:
    return J.initial_load(RetailStore(spark, fresh_dir(spark, "initial_load")), _transactions(spark, d), BATCH_RUN_ID)


def order_tables_rebuild(spark: SparkSession, d: str) -> DataFrame:
    return J.order_tables_rebuild(_over(spark, d, "order_rebuild", ["retail_events", "order_headers"]))


def dim_full_refresh(spark: SparkSession, d: str) -> DataFrame:
    return J.dim_full_refresh(_over(spark, d, "dim_full_refresh", ["retail_events"]))


def mart_refresh(spark: SparkSession, d: str) -> DataFrame:
    return J.mart_refresh(_over(spark, d, "mart_refresh", ["retail_events"]))


def daily_refresh(spark: SparkSession, d: str, day=DEFAULT_DAY) -> DataFrame:
    return J.daily_refresh(_over(spark, d, "daily_refresh", ["retail_events"]), day)


def mart_day_replace(spark: SparkSession, d: str, first_day=DEFAULT_DAY, end_day="2026-03-03") -> DataFrame:
    return J.mart_day_replace(_over(spark, d, "mart_day_replace", ["retail_events"]), first_day, end_day)


def mart_touched_days_refresh(spark: SparkSession, d: str, run_id=DEFAULT_RUN) -> DataFrame:
    store = _over(spark, d, "mart_touched_days", ["retail_events", "customer_dim", "product_dim"])
    return J.mart_touched_days_refresh(store, run_id)


def dim_incremental_merge(spark: SparkSession, d: str, run_id=DEFAULT_RUN) -> DataFrame:
    return J.dim_incremental_merge(_stage(spark, d, "dim_merge", ["retail_events", "customer_dim"]), run_id)


def product_dim_merge(spark: SparkSession, d: str, run_id=DEFAULT_RUN) -> DataFrame:
    return J.product_dim_merge(_stage(spark, d, "product_merge", ["retail_events", "product_dim"]), run_id)


def order_tables_merge(spark: SparkSession, d: str, run_id=DEFAULT_RUN) -> DataFrame:
    store = _stage(spark, d, "order_merge", ["retail_events", "order_headers", "order_lines"])
    return J.order_tables_merge(store, run_id)


def interval_delete(spark: SparkSession, d: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    store = _stage(spark, d, "interval_delete", ["retail_events", "order_headers", "order_lines"])
    return J.interval_delete(store, start, end).select(*RAW_COLUMNS)


def interval_reload(spark: SparkSession, d: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    store = _stage(spark, d, "interval_reload", ["retail_events", "order_headers", "order_lines"])
    return J.interval_reload(store, _transactions(spark, d), start, end, BATCH_RUN_ID)


def product_description_parse(spark: SparkSession, d: str) -> DataFrame:
    from tillroll.operators.descriptions import parse_descriptions
    return parse_descriptions(_raw(spark, d))


def stored_tables_audit(spark: SparkSession, d: str) -> DataFrame:
    """Check the stored tables' keys and required columns, and quarantine the rows that break a constraint."""
    return J.stored_tables_audit(_over(spark, d, "audit", ["retail_events", "customer_dim", "product_dim"]))
