"""Repair dead letters of the ingest stream and load them into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import reliable_checkpoint
from tillroll.functions import coerce_price, coerce_quantity, parse_iso_time, shift_years
from tillroll.operators import messages as Mg
from tillroll.operators.raw import keep_first
from tillroll.plans.store import ARRIVAL, RetailStore
from tillroll.schemas import RAW_COLUMNS
from tillroll.streaming.ingest import add_lines, days_of, index_days

REPAIRABLE = ["bad_time", "bad_number"]


def repaired_records(letters: DataFrame) -> DataFrame:
    """Dead letters decoded again, with their times and numbers repaired where that is possible.

    An unusable invoice time becomes the shifted original time.  A quantity or
    price that is JSON text is read like landed text.  ``reason`` is null for
    records that are usable now, and names what is still wrong with the others.
    """
    records = letters.select("msg_partition", "msg_offset", "msg_timestamp", F.lit(None).cast("binary").alias("msg_key"),
                             F.encode("payload", "UTF-8").alias("msg_value"))
    decoded = Mg.decode_fields(records)
    shifted = shift_years(parse_iso_time(F.col("original_invoice_timestamp")))
    usable = parse_iso_time(F.col("invoice_timestamp")).isNotNull()

    def read(field: str, kind: str, typed) -> dict:
        text = typed(F.get_json_object(F.col("msg_value").cast("string"), f"$.{field}"))
        repaired = (F.col(kind) == "STRING") & text.isNotNull()
        return {field: F.when(repaired, text).otherwise(F.col(field)), kind: F.when(~F.coalesce(repaired, F.lit(False)), F.col(kind))}

    repaired = decoded.withColumns({
        "invoice_timestamp": F.when(usable, F.col("invoice_timestamp")).otherwise(F.date_format(shifted, "yyyy-MM-dd'T'HH:mm:ss")),
        **read("quantity", "_quantity_kind", coerce_quantity), **read("unit_price", "_price_kind", coerce_price)})
    return repaired.withColumn("reason", Mg.rejection_reason())


def recover_dead_letters(store: RetailStore, run_id: str, ingested_at=None) -> DataFrame:
    """Move repaired dead letters to the raw table; returns the rows added to it.

    One row per event id is added, from the earliest record, and none whose id
    the raw table has.  Letters that can't be repaired stay in the dead-letter
    table.  Rows are added before their letters are removed, so a run that was
    interrupted can be repeated, and another run adds nothing.
    """
    letters = store.stored("dead_letters")
    place = ["msg_partition", "msg_offset"]
    usable = reliable_checkpoint(repaired_records(letters.where(F.col("reason").isin(REPAIRABLE))).where("reason is null"))
    rows = Mg.raw_rows(usable, run_id, ingested_at)
    first = keep_first(rows, "event_id", F.struct(*ARRIVAL), [*RAW_COLUMNS, *ARRIVAL])
    added = reliable_checkpoint(first.join(store.stored("retail_events").select("event_id"), "event_id", "left_anti"))
    index_days(store, added)
    add_lines(store, added, days_of(added))
    store.overwrite("dead_letters", reliable_checkpoint(letters.join(usable.select(*place), place, "left_anti").select(*letters.columns)))
    return added.select(*RAW_COLUMNS)
