"""A full load of an empty store, and topic slices of several files."""

import duckdb
from pyspark.sql import functions as F

from tests.compare import assert_same, rows_of_spark
from tillroll import catalog as C
from tillroll.config import fresh_dir
from tillroll.operators.marts import MART_DAILY_ORDERS_SQL
from tillroll.operators.transactions import line_events
from tillroll.plans.jobs import initial_load
from tillroll.plans.store import RetailStore
from tillroll.sources.tables import read_table
from tillroll.streaming import topic


def test_initial_load_fills_all_tables_and_repeats(spark, sf_small):
    lines = read_table(spark, sf_small, "retail_transactions")
    store = RetailStore(spark, fresh_dir(spark, "load"))
    first = initial_load(store, lines, "one")
    columns = first.columns
    rows = rows_of_spark(first, columns)
    assert rows_of_spark(initial_load(store, lines, "two"), columns) == rows

    con = duckdb.connect()
    con.execute(f"""CREATE VIEW retail_events AS SELECT * FROM
                    read_parquet('{store.path("retail_events")}/*/*.parquet', hive_partitioning = true)""")
    assert_same(store.read("mart_daily_orders"), con, MART_DAILY_ORDERS_SQL)
    assert store.read("rejected_lines").count() + line_events(lines).count() == lines.count()
    assert store.read("order_lines").count() == store.read("retail_events").count()
    assert store.read("order_headers").count() == store.read("retail_events").select("invoice_no").distinct().count()


def test_topic_slices_of_several_files_keep_arrival_order(spark, sf_small, monkeypatch):
    monkeypatch.setattr(topic, "RECORDS_PER_FILE", 40)
    folder = fresh_dir(spark, "slices")
    records = read_table(spark, sf_small, "event_messages")
    files = topic.export_topic(records, folder, 3)
    written = spark.read.parquet(folder).select("*", F.input_file_name().alias("file"))
    assert files > 1 and written.select("file").distinct().count() == 3 * files
    assert written.count() == records.select("msg_partition", "msg_offset").distinct().count()
    spans = written.groupBy("file").agg(F.min(F.struct(*topic.ARRIVAL_ORDER)), F.max(F.struct(*topic.ARRIVAL_ORDER)))
    ordered = sorted(tuple(r)[1:] for r in spans.collect())
    assert all(a[1] < b[0] for a, b in zip(ordered, ordered[1:]))


def test_stream_stores_the_rejected_records(spark, sf_small):
    stored, direct = C.stream_dead_letters(spark, sf_small), C.rejected_records(spark, sf_small)
    assert rows_of_spark(stored, direct.columns) == rows_of_spark(direct, direct.columns)
