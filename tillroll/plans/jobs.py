"""Batch jobs over a retail store.

Each job reads the store's tables, computes with the operators, writes
through the store (whole tables, or only the partitions it touches) and
returns a small summary DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import DEFAULT_SOURCE_LABEL, reliable_checkpoint
from tillroll.functions import in_interval
from tillroll.llm.common import rows_with_keys
from tillroll.operators import dimensions as D
from tillroll.operators import marts as M
from tillroll.operators import orders as O
from tillroll.operators import raw as R
from tillroll.operators.audit import violation_counts, violations
from tillroll.operators.transactions import line_events, rejected_transactions
from tillroll.plans.store import RetailStore
from tillroll.schemas import LINE_COLUMNS, RAW_COLUMNS

MARTS = ["mart_daily_orders", "mart_product_sales", "mart_customer_repeat"]


def _counts(spark: SparkSession, pairs: list[tuple[str, int]], extra: str | None = None) -> DataFrame:
    schema = "table_name string, row_count bigint" + (f", {extra} bigint" if extra else "")
    return spark.createDataFrame(pairs, schema)


# ---------------------------------------------------------------- ingest

def ingest_candidates(transactions: DataFrame, run_id: str, source_label: str = DEFAULT_SOURCE_LABEL,
                      ingested_at=None, start=None, end=None) -> DataFrame:
    """Raw rows for landed lines (optionally of [start, end)), one per event id: the smallest (time, seq)."""
    events = line_events(transactions, source_label)
    if start is not None and end is not None:
        events = events.where(in_interval(F.col("invoice_timestamp"), start, end))
    raw = R.raw_from_line_events(events, run_id, ingested_at)
    order = F.struct(F.col("invoice_timestamp"), F.col("seq"))
    return R.keep_first(raw, "event_id", order, RAW_COLUMNS)


def batch_ingest_transactions(store: RetailStore, transactions: DataFrame, run_id: str,
                              ingested_at=None) -> DataFrame:
    """Load landed lines straight into the raw table, partitioned by invoice_date.

    Ids already stored win over new candidates, so a rerun adds nothing.
    """
    fresh = ingest_candidates(transactions, run_id, ingested_at=ingested_at)
    if store.exists("retail_events"):
        stored_ids = store.stored("retail_events").select("event_id")
        fresh = fresh.join(stored_ids, "event_id", "left_anti").select(*RAW_COLUMNS)
    store.append("retail_events", fresh)
    return store.read("retail_events")


def initial_load(store: RetailStore, transactions: DataFrame, run_id: str, ingested_at=None) -> DataFrame:
    """Fill all tables of a store from landed lines; whatever it held is replaced.

    Every invoice counts as completed.  Lines that cannot be loaded go to the
    quarantine table ``rejected_lines``.  Returns the daily totals of the marts.
    """
    store.overwrite("rejected_lines", rejected_transactions(transactions))
    store.overwrite("retail_events", ingest_candidates(transactions, run_id, ingested_at=ingested_at))
    headers, lines = _order_rows(store.read("retail_events").where(F.col("invoice_no").isNotNull()), dedup_lines=False)
    store.overwrite("order_lines", lines)
    store.overwrite("order_headers", headers)
    mart_refresh(store)
    repeat = store.read("mart_customer_repeat").select("order_date", "total_customer_cnt", "repeat_customer_cnt")
    return (
        store.read("mart_daily_orders").select("order_date", "order_cnt", "cancel_cnt", "total_sales_amount")
        .join(repeat, "order_date", "left").fillna(0, ["total_customer_cnt", "repeat_customer_cnt"])
    )


# ---------------------------------------------------------------- dimensions and marts

def dim_full_refresh(store: RetailStore) -> DataFrame:
    """Rebuild both dimensions from the whole raw table and overwrite them."""
    raw = store.read("retail_events")
    return _counts(store.spark, [
        ("customer_dim", store.overwrite("customer_dim", D.dim_customer(raw))),
        ("product_dim", store.overwrite("product_dim", D.dim_product(raw))),
    ])


def _build_marts(store: RetailStore) -> dict[str, DataFrame]:
    base = M.mart_base(store.read("retail_events"))
    customers, products = store.read("customer_dim"), store.read("product_dim")
    return {
        "mart_daily_orders": M.mart_daily_orders(base),
        "mart_product_sales": M.mart_product_sales(base, products),
        "mart_customer_repeat": M.mart_customer_repeat(base, customers),
    }


def mart_refresh(store: RetailStore) -> DataFrame:
    """Rebuild both dimensions, then overwrite all three marts in full."""
    dims = dim_full_refresh(store).collect()
    pairs = [(r.table_name, r.row_count) for r in dims]
    pairs += [(name, store.overwrite(name, df)) for name, df in _build_marts(store).items()]
    return _counts(store.spark, pairs)


def _replace_days(store: RetailStore, name: str, rebuilt: DataFrame, days: DataFrame) -> None:
    """Replace the given day partitions of a mart with its rebuild for those days."""
    days = days.select(F.col("order_date")).distinct()
    content = rebuilt.join(days, "order_date", "left_semi")
    store.replace(name, content, days)


def daily_refresh(store: RetailStore, day) -> DataFrame:
    """Daily run: dimensions, day ``day`` of the daily and product marts, repeat mart in full."""
    dim_full_refresh(store)
    raw = store.read("retail_events").where(F.col("invoice_date") == F.lit(day).cast("date"))
    base_day = M.mart_base(raw)
    days = store.spark.range(1).select(F.lit(day).cast("date").alias("order_date"))
    _replace_days(store, "mart_daily_orders", M.mart_daily_orders(base_day), days)
    _replace_days(store, "mart_product_sales", M.mart_product_sales(base_day, store.read("product_dim")), days)
    base = M.mart_base(store.read("retail_events"))
    store.overwrite("mart_customer_repeat", M.mart_customer_repeat(base, store.read("customer_dim")))
    pairs = [
        (name, store.read(name).where(F.col("order_date") == F.lit(day).cast("date")).count())
        for name in MARTS
    ]
    return _counts(store.spark, pairs)


def mart_day_replace(store: RetailStore, first_day, end_day) -> DataFrame:
    """Replace days [first_day, end_day) of the daily mart with a rebuild from raw."""
    lo, hi = F.lit(first_day).cast("date"), F.lit(end_day).cast("date")
    raw = store.read("retail_events").where((F.col("invoice_date") >= lo) & (F.col("invoice_date") < hi))
    rebuilt = M.mart_daily_orders(M.mart_base(raw))
    days = store.spark.range(1).select(F.sequence(lo, F.date_sub(hi, 1)).alias("d")).select(
        F.explode("d").alias("order_date")
    )
    _replace_days(store, "mart_daily_orders", rebuilt, days)
    return store.read("mart_daily_orders").where((F.col("order_date") >= lo) & (F.col("order_date") < hi))


def touched_days(raw: DataFrame, run_id: str) -> DataFrame:
    """Distinct non-null days of one load run's raw rows."""
    return (
        raw.where((F.col("load_run_id") == run_id) & F.col("invoice_date").isNotNull())
        .select(F.col("invoice_date").alias("order_date")).distinct()
    )


def mart_touched_days_refresh(store: RetailStore, run_id: str) -> DataFrame:
    """Rebuild the daily and product marts for the days one run touched; repeat mart in full."""
    raw = store.read("retail_events")
    days = reliable_checkpoint(touched_days(raw, run_id))
    day_rows = raw.join(days.withColumnRenamed("order_date", "invoice_date"), "invoice_date", "left_semi")
    base = M.mart_base(day_rows)
    _replace_days(store, "mart_daily_orders", M.mart_daily_orders(base), days)
    products = store.read("product_dim") if store.exists("product_dim") else D.dim_product(raw)
    _replace_days(store, "mart_product_sales", M.mart_product_sales(base, products), days)
    customers = store.read("customer_dim") if store.exists("customer_dim") else D.dim_customer(raw)
    store.overwrite("mart_customer_repeat", M.mart_customer_repeat(M.mart_base(raw), customers))
    return store.read("mart_daily_orders").join(days, "order_date", "left_semi")


def stored_tables_audit(store: RetailStore) -> DataFrame:
    """Write the rows that break a constraint to the quarantine table ``violations``; returns their numbers."""
    store.overwrite("violations", violations({name: store.read(name) for name in ("retail_events", "customer_dim", "product_dim")}))
    return violation_counts(store.read("violations"))


# ---------------------------------------------------------------- merges

def dim_incremental_merge(store: RetailStore, run_id: str) -> DataFrame:
    """Rewrite the stored customer dimension with fresh rows for one run's customers."""
    raw = store.read("retail_events")
    touched = reliable_checkpoint(D.touched_keys(raw, "customer_id", run_id))
    rebuilt = D.dim_customer(raw.join(touched, "customer_id", "left_semi"))
    store.upsert("customer_dim", rebuilt, "customer_id", touched)
    return store.read("customer_dim")


def product_dim_merge(store: RetailStore, run_id: str) -> DataFrame:
    """Rewrite the stored product dimension with fresh rows for one run's codes."""
    raw = store.read("retail_events")
    touched = reliable_checkpoint(D.touched_keys(raw, "stock_code", run_id))
    rebuilt = D.dim_product(raw.join(touched, "stock_code", "left_semi"))
    store.upsert("product_dim", rebuilt, "stock_code", touched)
    return store.read("product_dim")


def _order_rows(raw_of_invoices: DataFrame, dedup_lines: bool) -> tuple[DataFrame, DataFrame]:
    headers = O.order_info(raw_of_invoices)
    line_src = R.dedup_events(raw_of_invoices) if dedup_lines else raw_of_invoices
    dates = headers.select("invoice_no", "invoice_date")
    lines = line_src.select(*LINE_COLUMNS).join(dates, "invoice_no", "left")
    return headers, lines


def replace_orders(store: RetailStore, invoices: DataFrame, raw: DataFrame, dedup_lines: bool) -> None:
    """Replace the header and lines of the given invoices with a rebuild from raw."""
    invoices = reliable_checkpoint(invoices.select("invoice_no").distinct())
    scoped = rows_with_keys(raw, invoices, "invoice_no")
    headers, lines = _order_rows(scoped, dedup_lines)
    headers, lines = reliable_checkpoint(headers), reliable_checkpoint(lines)
    # Lines first, then headers, so that a failure in between leaves headers
    # that a rerun rebuilds together with their lines.
    store.upsert("order_lines", lines, "invoice_no", invoices)
    store.upsert("order_headers", headers, "invoice_no", invoices)


def order_tables_merge(store: RetailStore, run_id: str) -> DataFrame:
    """Upsert the order tables for the invoices one load run touched."""
    raw = store.read("retail_events")
    invoices = raw.where((F.col("load_run_id") == run_id) & F.col("invoice_no").isNotNull()).select("invoice_no")
    replace_orders(store, invoices, raw, dedup_lines=True)
    return store.read("order_headers")


def order_tables_rebuild(store: RetailStore) -> DataFrame:
    """Replace both order tables by a rebuild from raw for all invoices that have a header.

    Repeated headers and lines and lines without a header disappear; lines
    that came late are added.  Returns the new headers with their line counts.
    """
    raw = store.read("retail_events")
    invoices = reliable_checkpoint(store.read("order_headers").select("invoice_no").distinct())
    headers = reliable_checkpoint(O.order_info(raw.join(invoices, "invoice_no", "left_semi")))
    lines = R.dedup_events(raw).select(*LINE_COLUMNS).join(headers.select("invoice_no", "invoice_date"), "invoice_no")
    store.overwrite("order_lines", lines)
    store.overwrite("order_headers", headers)
    counts = store.read("order_lines").groupBy("invoice_no").agg(F.count(F.lit(1)).alias("line_cnt"))
    return store.read("order_headers").join(counts, "invoice_no", "left").fillna(0, ["line_cnt"])


# ---------------------------------------------------------------- interval maintenance

def _interval_days(raw: DataFrame, start, end) -> DataFrame:
    """Stored day partitions holding rows of the interval (two pruned columns are read)."""
    return raw.where(in_interval(F.col("invoice_timestamp"), start, end)).select("invoice_date").distinct()


def _on_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of the given ``invoice_date`` partitions, the null partition included."""
    return rows.join(days.withColumnRenamed("invoice_date", "_p"), rows["invoice_date"].eqNullSafe(F.col("_p")), "left_semi")


def _delete_interval(store: RetailStore, start, end, insert: DataFrame | None = None) -> None:
    """Delete order lines by header time, then headers and raw rows in [start, end)."""
    headers = store.stored("order_headers")
    doomed = reliable_checkpoint(
        headers.where(in_interval(F.col("invoice_timestamp"), start, end)).select("invoice_no").distinct()
    )
    lines = store.stored("order_lines")
    line_days = rows_with_keys(lines.select("invoice_no", "invoice_date"), doomed, "invoice_no").select("invoice_date").distinct()
    line_days = reliable_checkpoint(line_days)
    line_rows = _on_days(lines, line_days)
    store.replace("order_lines", line_rows.join(doomed, "invoice_no", "left_anti"), line_days)

    head_days = reliable_checkpoint(_interval_days(headers, start, end))
    head_rows = _on_days(headers, head_days)
    keep = ~F.coalesce(in_interval(F.col("invoice_timestamp"), start, end), F.lit(False))
    store.replace("order_headers", head_rows.where(keep), head_days)

    raw = store.stored("retail_events")
    raw_days = _interval_days(raw, start, end)
    if insert is not None:
        raw_days = raw_days.unionByName(insert.select("invoice_date")).distinct()
    raw_days = reliable_checkpoint(raw_days)
    raw_rows = _on_days(raw, raw_days).where(keep)
    if insert is not None:
        raw_rows = raw_rows.unionByName(insert.select(*raw.columns))
    store.replace("retail_events", raw_rows, raw_days)


def interval_delete(store: RetailStore, start, end) -> DataFrame:
    """Delete the interval's raw rows and order rows; return the remaining raw rows."""
    _delete_interval(store, start, end)
    return store.read("retail_events")


def interval_reload(store: RetailStore, transactions: DataFrame, start, end, run_id: str,
                    ingested_at=None) -> DataFrame:
    """Backfill [start, end): delete, reload from landed lines, rebuild orders, count.

    Rows of the whole tables are shuffled only where their invoice or event id
    may occur in the interval.
    """
    raw_before = store.stored("retail_events")
    keep = ~F.coalesce(in_interval(F.col("invoice_timestamp"), start, end), F.lit(False))
    fresh = reliable_checkpoint(ingest_candidates(transactions, run_id, ingested_at=ingested_at, start=start, end=end))
    survivors = rows_with_keys(raw_before.where(keep).select("event_id"), fresh, "event_id")
    fresh = reliable_checkpoint(fresh.join(survivors, "event_id", "left_anti"))
    for col in raw_before.columns:
        if col not in fresh.columns:
            fresh = fresh.withColumn(col, F.lit(None).cast(raw_before.schema[col].dataType))
    _delete_interval(store, start, end, insert=fresh)

    invoices = line_events(transactions).where(in_interval(F.col("invoice_timestamp"), start, end)).select(
        "invoice_no")
    raw = store.read("retail_events")
    replace_orders(store, invoices, raw, dedup_lines=False)

    raw = store.read("retail_events")
    headers, lines = store.read("order_headers"), store.read("order_lines")
    in_headers = headers.where(in_interval(F.col("invoice_timestamp"), start, end))
    lines_in = rows_with_keys(lines.select("invoice_no"), in_headers, "invoice_no")
    pairs = [
        ("retail_events", raw.count(), R.interval_filter(raw, start, end).count()),
        ("order_headers", headers.count(), in_headers.count()),
        ("order_lines", lines.count(), lines_in.count()),
    ]
    return _counts(store.spark, pairs, extra="interval_count")
