"""Streaming ingest: topic -> raw table, dead letters, markers and order tables.

Spark's state store remembers every topic position and event id seen, so a
micro-batch costs what its own records cost, however large the raw table is,
and no id is forgotten.  Each micro-batch then runs in ``foreachBatch``:

1. empty batches are skipped;
2. rejected records are appended to the dead-letter table, accepted markers
   to the marker table;
3. accepted lines with a new event id are reduced to the earliest arrival per
   id and appended to the raw table, their invoices' dates to an index;
4. for every invoice marked in the batch, the header and lines are rebuilt
   from its stored raw lines that arrived before its last marker, replacing
   (never appending) its order rows.  Only the invoice's own days are read.

A batch that is delivered again after a crash gives the same records.  Rows
that it stored before are found in the days, or among the topic positions, that
the batch itself covers.  Raw is written before the order tables, so such a
batch also repairs them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import reliable_checkpoint, together
from tillroll.operators import messages as Mg
from tillroll.operators.orders import order_info
from tillroll.operators.raw import keep_first
from tillroll.plans.store import ARRIVAL, RetailStore
from tillroll.schemas import LINE_COLUMNS, RAW_COLUMNS

STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
StageHook = Callable[[int, str], None]


def _arrival() -> F.Column:
    return F.struct(*[F.col(c) for c in ARRIVAL])


def new_records(records: DataFrame) -> DataFrame:
    """Records of a topic stream that are read for the first time, and event ids that occur for the first time.

    Each decoded record gives a row with ``record``; each accepted line also
    one with its ``stored_id`` alone.  Both are kept once over the stream's life.
    """
    # Decoding takes most of the time, and a batch often comes in fewer pieces than there are cores.
    spread = records.repartition(records.sparkSession.sparkContext.defaultParallelism)
    judged = Mg.stored_id(Mg.judged_records(spread))
    # Only rejected records are stored with their payload.
    judged = judged.withColumn("msg_value", F.when(F.col("reason").isNotNull(), F.col("msg_value")))
    record = F.struct(*[F.col(c) for c in judged.columns])
    place = F.concat_ws(":", F.lit("at"), "msg_partition", "msg_offset")
    rows = F.array(
        F.struct(place.alias("once"), record.alias("record"), F.lit(None).cast("string").alias("stored_id")),
        F.struct(F.concat(F.lit("id:"), "stored_id").alias("once"), F.lit(None).cast(judged.schema).alias("record"), F.col("stored_id")))
    return judged.select(F.explode(rows).alias("row")).select("row.*").where("once is not null").dropDuplicates(["once"])


def _append_new(store: RetailStore, name: str, rows: DataFrame, first: int, last: int) -> None:
    """Append records at topic offsets ``first`` to ``last`` that are not stored yet."""
    if store.exists(name):
        stored = store.stored(name).where(F.col("msg_offset").between(first, last)).select("msg_partition", "msg_offset")
        rows = rows.join(stored, ["msg_partition", "msg_offset"], "left_anti")
    store.append(name, rows)


def days_of(rows: DataFrame) -> list:
    """Distinct dates, as many as the calendar has at most."""
    return [row.invoice_date for row in rows.select("invoice_date").distinct().collect()]


def index_days(store: RetailStore, rows: DataFrame) -> None:
    """Note the dates of the invoices of raw rows, before ``add_lines`` stores the rows."""
    index = rows.where("invoice_no is not null").select("invoice_no", "invoice_date").distinct()
    store.append("invoice_days", index.repartitionByRange("invoice_no").sortWithinPartitions("invoice_no"))


def add_lines(store: RetailStore, fresh: DataFrame, days: list) -> None:
    """Append raw rows, all of the given days, whose ids no stored row of these days has."""
    if store.exists("retail_events"):
        stored = store.stored("retail_events").where(F.col("invoice_date").isin(days)).select("event_id")
        fresh = fresh.join(stored, "event_id", "left_anti")
    store.append("retail_events", fresh)


class IngestBatch:
    """The per-micro-batch writer handed to ``foreachBatch``."""

    def __init__(self, store: RetailStore, run_id: str, stage_hook: StageHook | None = None):
        self.store = store
        self.run_id = run_id
        self.stage_hook = stage_hook

    def _stage(self, batch_id: int, stage: str) -> None:
        if self.stage_hook is not None:
            self.stage_hook(batch_id, stage)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Writing the whole batch once completes its state.  Spark plans queries of the stream's
        # own session without adaptive execution, so the store's session reads the rows back:
        # there each day's rows come together before they are written.
        batch = reliable_checkpoint(batch, self.store.spark)
        records = batch.where("record is not null").select("record.*")
        if not records.isEmpty():
            self._store_batch(records, batch.where("record is null").select(F.col("stored_id").alias("event_id")), batch_id)

    def _store_batch(self, records: DataFrame, new_ids: DataFrame, batch_id: int) -> None:
        store = self.store
        rejected = records.where(F.col("reason").isNotNull()).select(
            "msg_partition", "msg_offset", F.col("msg_value").cast("string").alias("payload"), "reason", "msg_timestamp")
        rows, markers = Mg.raw_rows(records, self.run_id), Mg.marker_rows(records)
        offsets, invoices, days, _ = together(
            store.spark,
            lambda: records.agg(F.min("msg_offset"), F.max("msg_offset")).first(),
            lambda: markers.agg(F.min("invoice_no"), F.max("invoice_no")).first(),
            lambda: days_of(rows),
            lambda: index_days(store, rows))
        fresh = keep_first(rows.join(new_ids, "event_id", "left_semi"), "event_id", _arrival(), [*RAW_COLUMNS, *ARRIVAL])
        marked = markers.groupBy("invoice_no").agg(F.max(_arrival()).alias("_last"))
        _, _, marked_days = together(
            store.spark,
            lambda: _append_new(store, "dead_letters", rejected, *offsets),
            lambda: add_lines(store, fresh, days),
            lambda: self._days_of_invoices(marked, *invoices))
        self._stage(batch_id, "raw_written")

        together(store.spark, lambda: _append_new(store, "markers", markers, *offsets),
                 lambda: self._complete_orders(marked, marked_days))
        self._stage(batch_id, "orders_written")

    def _days_of_invoices(self, marked: DataFrame, first: str | None, last: str | None) -> list | None:
        """Dates of the ``marked`` invoices, whose numbers lie between ``first`` and ``last``; None if there are none."""
        if first is None:
            return None
        index = self.store.stored("invoice_days").where(F.col("invoice_no").between(first, last))
        return days_of(index.join(marked, "invoice_no", "left_semi"))

    def _complete_orders(self, marked: DataFrame, days: list | None) -> None:
        """Rebuild the order rows of the ``marked`` invoices, whose raw rows have the given dates."""
        if days is None:
            return
        store = self.store
        raw = store.stored("retail_events").where(F.col("invoice_date").isin(days))
        lines = reliable_checkpoint(raw.join(marked, "invoice_no").where(_arrival() < F.col("_last")).select(*RAW_COLUMNS))
        headers = reliable_checkpoint(order_info(lines))
        detail = lines.select(*LINE_COLUMNS).join(headers.select("invoice_no", "invoice_date"), "invoice_no")
        keys = headers.select("invoice_no")
        together(store.spark, lambda: store.upsert("order_lines", detail, "invoice_no", keys, days),
                 lambda: store.upsert("order_headers", headers, "invoice_no", keys, days))


def start_ingest(source: DataFrame, store: RetailStore, checkpoint: str, run_id: str,
                 stage_hook: StageHook | None = None, available_now: bool = True):
    """Start the ingest query; offsets and state are committed to ``checkpoint`` after each batch.

    The state is kept in RocksDB on the executors' disks; each batch adds its changes to the checkpoint.
    """
    spark = source.sparkSession
    # A task lists many days of a table; by default each day's folder has a task of its own.
    listing = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(spark.sparkContext.defaultParallelism)}
    for name, value in (STATE | listing).items():
        spark.conf.set(name, value)
    writer = new_records(source).writeStream.foreachBatch(IngestBatch(store, run_id, stage_hook)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_ingest(source: DataFrame, store: RetailStore, checkpoint: str, run_id: str,
               stage_hook: StageHook | None = None) -> None:
    """Drain everything available and stop."""
    query = start_ingest(source, store, checkpoint, run_id, stage_hook)
    query.awaitTermination()


class StopAt(Exception):
    """Raised by a stage hook to stop the ingest at a chosen point."""


def run_with_interruption(spark: SparkSession, make_source: Callable[[], DataFrame], store: RetailStore,
                          checkpoint: str, run_id: str, stop_batch: int, stop_stage: str) -> None:
    """Run the ingest, stop it at (batch, stage), then restart on the same checkpoint to the end.

    Models a crash, for instance between the raw write and the order
    writes of one micro-batch; the restart resumes from the committed
    offsets and redoes the unfinished batch.
    """
    def hook(batch_id: int, stage: str) -> None:
        if batch_id == stop_batch and stage == stop_stage:
            raise StopAt(f"stopped at batch {batch_id} after {stage}")

    try:
        run_ingest(make_source(), store, checkpoint, run_id, hook)
    except Exception as exc:  # the streaming query reports the hook's exception
        if "stopped at batch" not in str(exc):
            raise
    run_ingest(make_source(), store, checkpoint, run_id)


def stream_late_lines(store: RetailStore) -> DataFrame:
    """Raw lines that arrived after their invoice's last accepted marker."""
    last = store.stored("markers").groupBy("invoice_no").agg(
        F.max(_arrival()).alias("_last")
    )
    raw = store.stored("retail_events")
    late = raw.join(last, "invoice_no").where(_arrival() > F.col("_last"))
    return late.select("event_id", "invoice_no", "msg_partition", "msg_offset",
                       F.col("_last.msg_offset").alias("last_marker_offset"))
