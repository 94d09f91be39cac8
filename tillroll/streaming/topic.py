"""The keyed event topic as a stream source and as a sink.

With the Kafka connector on the classpath, the topic is read and written
through ``format("kafka")``.  Without it, an exported topic (one row per
record: partition, offset, key, value, broker time) is replayed from a
folder of Parquet files, one slice of the arrival order per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import reliable_checkpoint
from tillroll.operators.sequencing import sequence
from tillroll.schemas import TOPIC_RECORDS

ARRIVAL_ORDER = ["msg_timestamp", "msg_partition", "msg_offset"]

# Records that one task writes to one file of an exported topic.  A file is read, and its
# messages are decoded, by one task as well.
RECORDS_PER_FILE = 20_000


def read_kafka_stream(spark: SparkSession, options: dict) -> DataFrame:
    """Subscribe from the earliest offsets; columns renamed to the topic record schema."""
    opts = {"startingOffsets": "earliest", **options}
    stream = spark.readStream.format("kafka").options(**opts).load()
    return stream.select(
        F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_timestamp"),
    )


def read_export_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Replay an exported topic folder as a stream, oldest file first."""
    return (
        spark.readStream.schema(TOPIC_RECORDS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def export_topic(records: DataFrame, folder: str, batches: int) -> int:
    """Write topic records to ``folder`` as ``batches`` slices of the arrival order.

    Whole copies of a record (same partition and offset) are written once.
    Slices are written one after another, each by as many tasks as its size
    needs.  Returns the number of files of a slice; a stream that takes so
    many files per trigger reads one slice at a time.
    """
    # Copies of a record are next to each other in arrival order, so one shuffle brings them together and sorts them.
    ordered = records.repartitionByRange(*ARRIVAL_ORDER).sortWithinPartitions(*ARRIVAL_ORDER)
    positioned = reliable_checkpoint(sequence(ordered.dropDuplicates(ARRIVAL_ORDER), ARRIVAL_ORDER))
    total = positioned.count()
    per_slice = max(1, -(-total // max(1, batches)))
    files = -(-per_slice // RECORDS_PER_FILE)
    for first in range(0, total, per_slice):
        place = F.col("position") - 1 - first
        (
            positioned.where(place.between(0, per_slice - 1))
            .repartitionById(files, F.floor(place * files / per_slice).cast("int"))
            .sortWithinPartitions("position").drop("position")
            .write.mode("append").parquet(folder)
        )
    return files


def write_keyed_records(log: DataFrame, *, folder: str | None = None, kafka_options: dict | None = None,
                        partitions: int | None = None, extra_columns: tuple[str, ...] = ()) -> None:
    """Publish ``(position, msg_key, msg_value)`` records keyed by invoice.

    Records are hash-partitioned by key and sorted by position within each
    partition, so all records of one key come from one task in replay order.
    By default the session's shuffle settings give the number of tasks.
    For Kafka the default acknowledgement mode is ``all``; any ``kafka.*``
    option passes through.  A folder sink may also keep ``extra_columns``
    beside each record.
    """
    keyed = log.repartition(*([partitions] if partitions else []), "msg_key").sortWithinPartitions("position")
    if kafka_options is not None:
        opts = {"kafka.acks": "all", **kafka_options}
        (keyed.select(F.col("msg_key").cast("binary").alias("key"), F.col("msg_value").cast("binary").alias("value"))
         .write.format("kafka").options(**opts).save())
        return
    if folder is None:
        raise ValueError("give a folder or Kafka options")
    (keyed.select("position", F.col("msg_key").cast("binary").alias("msg_key"),
                  F.col("msg_value").cast("binary").alias("msg_value"), *extra_columns)
     .write.mode("overwrite").parquet(folder))
