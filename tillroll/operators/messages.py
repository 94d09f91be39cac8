"""Topic records: decoding, validation, routing and typed raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import TAG_MARKER
from tillroll.functions import fallback_event_id, parse_iso_time, time_text

# Text fields of a message value, read by name.
TEXT_FIELDS = [
    "tag", "event_id", "event_type", "invoice_no", "stock_code", "category", "description",
    "customer_id", "country", "original_invoice_timestamp", "invoice_timestamp",
    "target_date", "target_time",
]

DECODED_COLUMNS = [
    "msg_partition", "msg_offset", "message_key", "is_json", "tag", "event_id", "event_type",
    "invoice_no", "stock_code", "category", "description", "quantity", "unit_price",
    "customer_id", "country", "original_invoice_timestamp", "invoice_timestamp", "target_date",
    "target_time", "seq",
]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per topic position; whole copies of a record collapse to one."""
    return records.dropDuplicates(["msg_partition", "msg_offset"])


# JSON numbers are kept as they are, to be judged by their kind.  Of all JSON values only strings convert to bytes.
_FIELDS = ", ".join([f"{f}: binary" for f in TEXT_FIELDS] + [f"{f}: variant" for f in ("quantity", "unit_price", "seq")])


def decode_fields(records: DataFrame) -> DataFrame:
    """Typed message fields of every record, plus the JSON kinds needed for validation.

    The value is parsed once into a VARIANT and all fields are taken from it at
    once, in steps that Spark keeps apart because later ones use a result several
    times.  Each field is read by name and kept only when its JSON kind fits:
    text fields must be JSON strings, ``quantity`` and ``seq`` integers,
    ``unit_price`` any number (rounded half up from its decimal text).  A bad
    field nulls only itself.
    """
    text = F.col("msg_value").cast("string")
    # The parser ignores what follows a value, so the text is read inside
    # brackets; one that closes the bracket itself must also fit in braces.
    braced = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    parsed = records.select(
        "msg_partition", "msg_offset", "msg_timestamp", "msg_value",
        F.col("msg_key").cast("string").alias("message_key"),
        F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).alias("_listed"),
        F.when(text.rlike(r"\}\s*\]"), braced.isNotNull()).otherwise(True).alias("_closed"),
    )
    alone = F.col("_closed") & F.variant_get("_listed", "$[1]", "variant").isNull()
    # Null unless the value is a JSON object.
    fields = F.when(alone, F.try_variant_get("_listed", "$[0]", f"struct<{_FIELDS}>"))
    parsed = parsed.withColumn("_v", fields).drop("_listed", "_closed")
    parsed = parsed.select(
        "*", *[F.schema_of_variant(f"_v.{f}").alias(f"_{f}_kind") for f in ("quantity", "unit_price", "seq")])
    price_kind = F.col("_unit_price_kind")
    is_number = price_kind.isin("BIGINT", "DOUBLE", "FLOAT") | price_kind.startswith("DECIMAL")
    return parsed.select(
        "msg_partition", "msg_offset", "msg_timestamp", "msg_value", "message_key",
        F.col("_v").isNotNull().alias("is_json"),
        *[F.col(f"_v.{f}").cast("string").alias(f) for f in TEXT_FIELDS],
        F.when(F.col("_quantity_kind") == "BIGINT", F.try_variant_get("_v.quantity", "$", "int")).alias("quantity"),
        F.when(is_number, F.try_variant_get("_v.unit_price", "$", "decimal(10,2)")).alias("unit_price"),
        F.when(F.col("_seq_kind") == "BIGINT", F.try_variant_get("_v.seq", "$", "bigint")).alias("seq"),
        "_quantity_kind", price_kind.alias("_price_kind"),
    )


def decode_messages(records: DataFrame) -> DataFrame:
    """Decoded fields of every distinct record; unreadable values give is_json false."""
    return classify_records(records).select(*DECODED_COLUMNS)


def _present(kind: F.Column) -> F.Column:
    return kind.isNotNull() & (kind != "VOID")


def rejection_reason() -> F.Column:
    """First failing check of a decoded record, or null for a usable line or marker."""
    is_line = F.col("tag") != TAG_MARKER
    bad_number = (
        (_present(F.col("_quantity_kind")) & F.col("quantity").isNull())
        | (_present(F.col("_price_kind")) & F.col("unit_price").isNull())
    )
    return (
        F.when(~F.col("is_json"), F.lit("bad_json"))
        .when(F.col("tag").isNull(), F.lit("bad_tag"))
        .when(is_line & parse_iso_time(F.col("invoice_timestamp")).isNull(), F.lit("bad_time"))
        .when(is_line & bad_number, F.lit("bad_number"))
    )


def judged_records(records: DataFrame) -> DataFrame:
    """Decoded fields of every record, repeated ones included, with their rejection reason (null when accepted)."""
    return decode_fields(records).withColumn("reason", rejection_reason())


def classify_records(records: DataFrame) -> DataFrame:
    """Decoded distinct records with their rejection reason (null when accepted).

    Records are decoded and judged map side, then collapsed by topic
    position.  The aggregate also keeps later filters on decoded columns
    from being pushed into the decoding projection, where they would repeat
    the JSON parse for every reference.
    """
    return distinct_records(judged_records(records))


def rejected_records(records: DataFrame) -> DataFrame:
    """Dead-letter rows: payload text and the first reason of every rejected record."""
    return (
        classify_records(records).where(F.col("reason").isNotNull())
        .select("msg_partition", "msg_offset", F.col("msg_value").cast("string").alias("payload"), "reason")
    )


def split_by_tag(records: DataFrame) -> DataFrame:
    """Route each decoded record to 'marker' or 'line'; untagged records go nowhere."""
    decoded = decode_messages(records).where(F.col("tag").isNotNull())
    route = F.when(F.col("tag") == TAG_MARKER, F.lit("marker")).otherwise(F.lit("line"))
    return decoded.select("msg_partition", "msg_offset", route.alias("route"), "invoice_no")


def tag_counts(records: DataFrame) -> DataFrame:
    """Records per tag, unreadable and untagged records under a null tag."""
    return decode_messages(records).groupBy("tag").agg(F.count(F.lit(1)).alias("record_count"))


def completed_invoices(records: DataFrame) -> DataFrame:
    """Distinct invoice numbers that received at least one marker."""
    decoded = decode_messages(records)
    return decoded.where((F.col("tag") == TAG_MARKER) & F.col("invoice_no").isNotNull()).select(
        "invoice_no"
    ).distinct()


def stored_id(judged: DataFrame) -> DataFrame:
    """Add ``stored_id``: the event id under which an accepted line is stored, null for all other records."""
    line = F.col("reason").isNull() & (F.col("tag") != TAG_MARKER)
    return judged.withColumn("stored_id", F.when(line, F.coalesce("event_id", _fallback_id())))


def _fallback_id(parsed_ts: F.Column | None = None) -> F.Column:
    ts = parse_iso_time(F.col("invoice_timestamp")) if parsed_ts is None else parsed_ts
    return fallback_event_id(
        F.col("invoice_no"), F.col("stock_code"), F.col("category"), F.col("customer_id"), ts, F.col("event_type"),
    )


def fallback_event_ids(records: DataFrame) -> DataFrame:
    """Content ids for line records that arrive without an event id."""
    decoded = decode_messages(records)
    rows = decoded.where(
        F.col("tag").isNotNull() & (F.col("tag") != TAG_MARKER) & F.col("event_id").isNull()
    )
    return rows.select("msg_partition", "msg_offset", _fallback_id().alias("event_id"))


def raw_rows(classified: DataFrame, run_id: str, ingested_at=None) -> DataFrame:
    """Typed raw rows of accepted line records, keeping their topic position and time.

    Both times are parsed once in their own projection; the derived date,
    time text and fallback id refer to the parsed columns, which keeps the
    generated code small.
    """
    clock = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    lines = classified.where(
        F.col("reason").isNull() & (F.col("tag") != TAG_MARKER)
    ).select(
        "*",
        parse_iso_time(F.col("invoice_timestamp")).alias("_ts"),
        parse_iso_time(F.col("original_invoice_timestamp")).alias("_ots"),
    )
    ts = F.col("_ts")
    return lines.select(
        "msg_partition", "msg_offset", "msg_timestamp",
        F.coalesce(F.col("event_id"), _fallback_id(ts)).alias("event_id"),
        "event_type", "invoice_no", "stock_code", "category",
        F.trim(F.col("description")).alias("description"),
        "quantity", "unit_price", "customer_id", "country",
        ts.alias("invoice_timestamp"),
        F.to_date(ts).alias("invoice_date"),
        time_text(ts).alias("invoice_time"),
        F.col("_ots").alias("org_invoice_timestamp"),
        clock.alias("ingested_at"),
        F.lit(run_id).alias("load_run_id"),
        "tag",
        F.coalesce(F.col("seq"), F.col("msg_offset")).alias("seq"),
    )


def raw_events(records: DataFrame, run_id: str, ingested_at=None) -> DataFrame:
    """Accepted line records as typed raw rows, record by record, without deduplication."""
    return raw_rows(classify_records(records), run_id, ingested_at).drop("msg_timestamp")


def marker_rows(classified: DataFrame) -> DataFrame:
    """Accepted markers with their arrival (time, partition, offset)."""
    return classified.where(
        F.col("reason").isNull() & (F.col("tag") == TAG_MARKER) & F.col("invoice_no").isNotNull()
    ).select("invoice_no", "msg_timestamp", "msg_partition", "msg_offset")
