"""Jobs that rewrite stored partitions: nothing but their own rows may change."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tests.conftest import data_root
from tillroll import catalog as C
from tillroll.config import reliable_checkpoint
from tillroll.functions import coerce_quantity, parse_invoice_date, split_category
from tillroll.operators.descriptions import parse_descriptions
from tillroll.operators.dimensions import DIM_CUSTOMER_SQL, DIM_PRODUCT_SQL
from tillroll.operators.messages import decode_messages
from tillroll.operators.transactions import line_events
from tillroll.plans import jobs as J
from tillroll.plans.store import RetailStore, stage_store
from tillroll.sources.landed import read_transactions
from tillroll.sources.tables import read_table


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


def test_interval_delete_keeps_rows_without_a_time(spark, odd):
    left = C.interval_delete(spark, odd)
    sql = f"""SELECT {', '.join(left.columns)} FROM retail_events
              WHERE invoice_timestamp IS NULL OR invoice_timestamp < '{C.DEFAULT_START}'
                 OR invoice_timestamp >= '{C.DEFAULT_END}'"""
    assert_same(left, duck(odd), sql)


def test_emptied_partitions_lose_their_folders(spark, odd, tmp_path):
    given = {name: read_table(spark, odd, name) for name in ("retail_events", "order_headers", "order_lines")}
    store = stage_store(spark, given, str(tmp_path / "store"))
    before = set(os.listdir(store.path("retail_events")))
    left = J.interval_delete(store, "2000-01-01", "2100-01-01")
    kept = {str(r[0]) for r in left.select("invoice_date").distinct().collect()}
    after = {name.split("=")[1] for name in os.listdir(store.path("retail_events")) if "=" in name}
    assert after == {"__HIVE_DEFAULT_PARTITION__" if day == "None" else day for day in kept} and len(before) > len(after)
    assert left.count() == given["retail_events"].where("invoice_timestamp is null").count()


def test_interval_reload_repeats_and_matches_a_direct_count(spark, odd, tmp_path):
    names = ("retail_events", "order_headers", "order_lines")
    store = stage_store(spark, {name: read_table(spark, odd, name) for name in names}, str(tmp_path / "store"))
    landed = read_transactions(spark, os.path.join(odd, "retail_transactions.parquet"))
    start, end = C.DEFAULT_START, C.DEFAULT_END
    once = J.interval_reload(store, landed, start, end, "again").collect()
    content = {name: sorted(map(str, store.read(name).drop("ingested_at").collect())) for name in names}
    assert J.interval_reload(store, landed, start, end, "again").collect() == once
    assert {name: sorted(map(str, store.read(name).drop("ingested_at").collect())) for name in names} == content

    # Independently: surviving rows, and the first line of every new id in the interval.
    raw = read_table(spark, odd, "retail_events").toPandas()
    inside = (raw.invoice_timestamp >= start) & (raw.invoice_timestamp < end)
    ids = set(raw[~inside].event_id)
    lines = line_events(landed).where(F.col("invoice_timestamp").between(start, end) & (F.col("invoice_timestamp") < end)).toPandas()
    new = set(lines.event_id) - ids
    counts = {r.table_name: (r.row_count, r.interval_count) for r in once}
    assert counts["retail_events"] == (int((~inside).sum()) + len(new), len(new))


def test_order_merge_replaces_only_the_runs_invoices(spark, odd, tmp_path):
    names = ("retail_events", "order_headers", "order_lines")
    given = {name: read_table(spark, odd, name).toPandas() for name in names}
    store = stage_store(spark, {name: read_table(spark, odd, name) for name in names}, str(tmp_path / "store"))
    raw = given["retail_events"]
    touched = set(raw[raw.load_run_id == C.DEFAULT_RUN].invoice_no.dropna())
    merged = J.order_tables_merge(store, C.DEFAULT_RUN).toPandas()
    assert sorted(merged[merged.invoice_no.isin(touched)].invoice_no) == sorted(touched)
    others = given["order_headers"][~given["order_headers"].invoice_no.isin(touched)]
    assert sorted(merged[~merged.invoice_no.isin(touched)].invoice_no) == sorted(others.invoice_no)
    lines = store.read("order_lines").toPandas()
    assert set(lines[lines.invoice_no.isin(touched)].event_id) == set(raw[raw.invoice_no.isin(touched)].event_id)
    assert len(lines[lines.invoice_no.isin(touched)]) == raw[raw.invoice_no.isin(touched)].event_id.nunique()


def test_a_day_without_rows_gives_no_mart_row(spark, sf_small):
    assert C.mart_day_replace(spark, sf_small, "2001-01-01", "2001-01-03").count() == 0
    assert C.mart_touched_days_refresh(spark, sf_small, "no such run").count() == 0
    assert C.daily_refresh(spark, sf_small, "2001-01-01").count() == 3


def test_approximate_daily_buyers_stay_within_five_percent(spark, sf_mid):
    exact = C._base(spark, sf_mid).where("event_type = 'order' AND customer_id IS NOT NULL").groupBy(
        F.col("invoice_date").alias("order_date")).agg(F.countDistinct("customer_id").alias("n"))
    both = C.approx_daily_buyers(spark, sf_mid).join(exact, "order_date")
    assert both.where(F.abs(F.col("approx_customer_cnt") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_a_trailing_line_break_is_part_of_the_text(spark):
    row = spark.createDataFrame([("12345\n", "12/1/2010 8:26\n")], "a string, b string").select(
        coerce_quantity(F.col("a")).alias("quantity"), split_category(F.col("a")).alias("category"),
        parse_invoice_date(F.col("b")).alias("time")).first()
    assert (row.quantity, row.category, row.time) == (None, "\n", None)


def test_only_a_single_json_object_is_a_message(spark):
    # Deliberately broken message values, made up for this test.
    values = ['{"tag":"x"}', ' {"tag":"x"} ', '{"tag":"x"} junk', '{"tag":"x"}{"tag":"y"}', '{"tag":"x"},{"tag":"y"}',
              '{"tag":"x"}] junk', '[{"tag":"x"}]', "", None, '{"tag":[{}]}']
    rows = spark.createDataFrame([(0, k, None, None if v is None else v.encode(), None) for k, v in enumerate(values)],
                                 "msg_partition int, msg_offset long, msg_key binary, msg_value binary, msg_timestamp timestamp")
    good = {r.msg_offset for r in decode_messages(rows).where("is_json").collect()}
    assert good == {0, 1, 9}


def test_descriptions_with_accents_and_huge_numbers(spark):
    rows = spark.createDataFrame([("1", "SET OF 99999999999999999999 CAFÉ"), ("2", "pack of 6 red tins")],
                                 "stock_code string, description string")
    found = {r.stock_code: (r.pack_size, r.product_type) for r in parse_descriptions(rows).collect()}
    assert found == {"1": (1, "CAFÉ"), "2": (6, "TINS")}


def test_dimensions_are_rebuilt_from_raw_and_counted(spark, odd, tmp_path):
    store = RetailStore(spark, str(tmp_path / "store"), {"retail_events": read_table(spark, odd, "retail_events")})
    counts = {r.table_name: r.row_count for r in J.dim_full_refresh(store).collect()}
    assert_same(store.read("customer_dim"), duck(odd), DIM_CUSTOMER_SQL)
    assert_same(store.read("product_dim"), duck(odd), DIM_PRODUCT_SQL)
    assert counts == {name: store.read(name).count() for name in ("customer_dim", "product_dim")}


def test_refreshed_marts_are_counted_as_they_are_written(spark, odd, tmp_path):
    raw = read_table(spark, odd, "retail_events").where("day(invoice_date) = 5")
    store = RetailStore(spark, str(tmp_path / "store"), {"retail_events": raw})
    counts = {r.table_name: r.row_count for r in J.mart_refresh(store).collect()}
    assert counts == {name: store.read(name).count() for name in ("customer_dim", "product_dim", *J.MARTS)}


def test_a_table_without_rows_is_written_and_counted(spark, odd, tmp_path):
    store = RetailStore(spark, str(tmp_path / "store"))
    none = read_table(spark, odd, "retail_events").limit(0)
    assert store.overwrite("retail_events", none) == store.append("retail_events", none) == 0


def test_row_groups_without_an_invoice_are_skipped(spark, tmp_path):
    """Invoice numbers too many for a dictionary get a Bloom filter."""
    store = RetailStore(spark, str(tmp_path / "store"))
    number = F.concat(F.lit("invoice number "), (2 * F.col("id")).cast("string"))
    rows = spark.range(400_000).select(number.alias("invoice_no"), F.lit("2025-01-01").cast("date").alias("invoice_date"))
    assert store.overwrite("order_headers", rows.coalesce(1)) == 400_000
    files = f"{store.path('order_headers')}/*/*.parquet"
    probe = "SELECT bool_and(bloom_filter_excludes) FROM parquet_bloom_probe(?, 'invoice_no', ?)"
    assert duckdb.execute(probe, [files, "invoice number 8"]).fetchone() == (False,)
    missing = [duckdb.execute(probe, [files, f"invoice number {k}"]).fetchone()[0] for k in range(1, 101, 2)]
    assert sum(missing) > 40


def test_a_checkpoint_computes_its_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    kept = reliable_checkpoint(spark.range(1000).mapInArrow(counted, "id long"))
    assert kept.count() == 1000 and seen.value == 1000
