"""Round trips through CSV, the keyed record sink and the exported-topic stream."""

import os

from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tillroll import catalog as C
from tillroll.sources.landed import read_transactions
from tillroll.sources.tables import read_table, replace_partitions


def test_csv_round_trip_keeps_every_value(spark):
    from tests.conftest import data_root
    folder = os.path.join(data_root(), "odd")
    original = read_transactions(spark, os.path.join(folder, "retail_transactions.parquet"))
    back = C.csv_scan(spark, folder)
    assert rows_of_spark(back, back.columns) == rows_of_spark(original, back.columns)


def test_keyed_sink_keeps_order_within_key(spark, sf_small):
    back = C.keyed_event_sink(spark, sf_small)
    assert back.count() == C.message_log(spark, sf_small).count()
    files = back.select(F.input_file_name().alias("f"), "msg_key").distinct()
    assert files.groupBy("msg_key").count().where("count > 1").count() == 0


def test_stream_source_delivers_each_record_once(spark, sf_small):
    got = C.event_stream_source(spark, sf_small)
    want = read_table(spark, sf_small, "event_messages").dropDuplicates(["msg_partition", "msg_offset"])
    cols = ["msg_partition", "msg_offset", "msg_key", "msg_value"]
    assert rows_of_spark(got, cols) == rows_of_spark(want, cols)


def test_small_partitions_are_replaced_by_several_tasks(spark, tmp_path):
    """Creating the files of many small days takes longest, so one task must not create them all."""
    days = spark.range(64).select("id", F.date_add(F.lit("2026-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    path = str(tmp_path / "table")
    days.write.partitionBy("day").parquet(path)
    replace_partitions(days.where("id > 0").withColumn("id", -F.col("id")), path, "day", days.select("day"))
    files = [name for _, _, names in os.walk(path) for name in names if name.startswith("part-") and name.endswith("parquet")]
    assert len({name.split("-")[1] for name in files}) > 1
    assert spark.read.parquet(path).agg(F.count("*"), F.sum("id")).first()[:] == (63, -2016)
