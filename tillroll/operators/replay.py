"""Replay of landed lines as an ordered, keyed log of line events and markers.

Lines are replayed by original time, then invoice number, then source
position.  After each contiguous run of one invoice's lines comes an
end-of-invoice marker, so an invoice whose lines are interleaved with
another's gets several markers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import TAG_LINE, TAG_MARKER
from tillroll.operators.sequencing import sequence, sequence_runs
from tillroll.schemas import PRICE

REPLAY_ORDER = ["original_invoice_timestamp", "invoice_no", "seq"]


def replay_order(lines: DataFrame) -> DataFrame:
    """Line events numbered 1.. in replay order: seq, position, invoice_no."""
    positioned = sequence(lines.select(*REPLAY_ORDER), REPLAY_ORDER)
    return positioned.select("seq", "position", "invoice_no")


def replay_sequence(lines: DataFrame) -> DataFrame:
    """Line events with replay position, run index and run-end flag (one pass)."""
    return sequence_runs(lines, REPLAY_ORDER, "invoice_no")


def completion_markers(sequenced: DataFrame) -> DataFrame:
    """One marker per run: invoice, last seq and position of the run, and its run number.

    ``run_no`` numbers the runs of one invoice.  The window is keyed by
    invoice over marker rows only (one per run, not per line).
    """
    ends = sequenced.where("is_run_end").select(
        "invoice_no", F.col("seq").alias("last_seq"), F.col("position").alias("last_position")
    )
    per_invoice = Window.partitionBy("invoice_no").orderBy("last_position")
    return ends.select("*", F.row_number().over(per_invoice).cast("long").alias("run_no"))


def message_log(sequenced: DataFrame, with_payload: bool = False) -> DataFrame:
    """Lines and markers interleaved: each marker directly after the last line of its run.

    A line at replay position p in run r sits at p + r - 1 in the log; the
    marker of run r ending at p sits at p + r.
    """
    base = sequenced.select("*", F.struct(*sequenced.columns).alias("_line")) if with_payload else sequenced
    line_extra = [F.col("_line")] if with_payload else []
    marker_extra = [F.lit(None).cast(base.schema["_line"].dataType).alias("_line")] if with_payload else []
    line_msgs = base.select(
        (F.col("position") + F.col("run_index") - 1).alias("position"),
        F.lit(TAG_LINE).alias("tag"), "invoice_no", "seq", "event_id", *line_extra,
    )
    marker_msgs = base.where("is_run_end").select(
        (F.col("position") + F.col("run_index")).alias("position"),
        F.lit(TAG_MARKER).alias("tag"), "invoice_no", "seq", F.lit(None).cast("string").alias("event_id"),
        *marker_extra,
    )
    return line_msgs.unionByName(marker_msgs)


def _line_value() -> F.Column:
    line = F.col("_line")
    ts_fmt = "yyyy-MM-dd'T'HH:mm:ss"
    body = F.struct(
        F.lit(TAG_LINE).alias("tag"),
        line["event_id"].alias("event_id"),
        line["event_type"].alias("event_type"),
        line["invoice_no"].alias("invoice_no"),
        line["stock_code"].alias("stock_code"),
        line["category"].alias("category"),
        line["description"].alias("description"),
        line["quantity"].alias("quantity"),
        line["unit_price"].cast(PRICE).alias("unit_price"),
        line["customer_id"].alias("customer_id"),
        line["country"].alias("country"),
        F.date_format(line["original_invoice_timestamp"], ts_fmt).alias("original_invoice_timestamp"),
        F.date_format(line["invoice_timestamp"], ts_fmt).alias("invoice_timestamp"),
        F.date_format(line["target_date"], "yyyy-MM-dd").alias("target_date"),
        line["target_time"].alias("target_time"),
        F.struct(line["metadata_source"].alias("source"), line["metadata_version"].alias("version")).alias("metadata"),
        line["seq"].alias("seq"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def _marker_value() -> F.Column:
    return F.to_json(F.struct(F.lit(TAG_MARKER).alias("tag"), F.col("invoice_no").alias("invoice_no")))


def encode_messages(log_with_payload: DataFrame) -> DataFrame:
    """UTF-8 key and JSON value of each log entry, in the line or marker shape."""
    value = F.when(F.col("tag") == TAG_LINE, _line_value()).otherwise(_marker_value())
    return log_with_payload.select("position", F.col("invoice_no").alias("msg_key"), value.alias("msg_value"),
                                   "tag", "invoice_no", "seq", "event_id")
