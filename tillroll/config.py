"""Constants and session-level settings shared by all jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Years added to the original invoice time to obtain the shifted event time.
SHIFT_YEARS = 15

# Label written into metadata.source of every line event, and its version.
DEFAULT_SOURCE_LABEL = "store_csv_replay"
METADATA_VERSION = "v1"

# Message tags: a line event and an end-of-invoice marker.
TAG_LINE = "in_process"
TAG_MARKER = "complete"

# Event types.
ORDER = "order"
CANCEL = "cancel"

# Category given to an all-digit stock code.
PLAIN_CATEGORY = "ETC"

# Default half-open processing interval on shifted time, and default day and run.
DEFAULT_START = "2026-03-01 00:00:00"
DEFAULT_END = "2026-03-08 00:00:00"
DEFAULT_DAY = "2026-03-02"
DEFAULT_RUN = "rt-20260302"
DEFAULT_INVOICE = "700000"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Base folder for checkpoints and staged tables.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    Only a local session without that setting falls back to a fresh folder on
    this machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="tillroll-")
    spark.conf.set("spark.checkpoint.dir", base)
    return base


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "work", f"{name}-{uuid.uuid4().hex[:12]}")


def reliable_checkpoint(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan must see the same rows twice (positions, staged table
    rewrites); a lost executor then re-reads the files instead of recomputing
    a nondeterministic or self-overwriting lineage.  The rows are computed once
    and kept as compressed Parquet.  ``session`` reads them back; by default
    it is that of ``df``.
    """
    path = fresh_dir(df.sparkSession, "checkpoint")
    df.write.parquet(path)
    return (session or df.sparkSession).read.schema(df.schema).parquet(path)


def together(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps at the same time; returns their results when all have ended.

    Small jobs leave most of a cluster idle, so steps that don't read what
    another one writes need not wait for each other.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]
