"""From raw documents to training batches, one written stage after the other."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import rows_without_keys, staged, table
from tillroll.llm.exact_dedup import drop_exact_copies
from tillroll.llm.language import fit, identify
from tillroll.llm.mixing import in_mixed_order
from tillroll.llm.near_dedup import drop_near_copies
from tillroll.llm.packing import pack
from tillroll.llm.tokens import tokenizer_json


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text, or in no language that the labelled documents have."""
    verdicts = identify(docs, fit(docs), declared=F.col("lang"), host=F.col("source"))
    return rows_without_keys(docs, verdicts.where(~F.col("accepted")).select("doc_id"), "doc_id")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return drop_near_copies(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put all documents in the order of the source mixture; the written files keep it."""
    return in_mixed_order(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill token-budget batches inside length buckets, in the order of the mixture.

    The order is that of the files and rows that ``docs`` is read from; a table
    that is not read from files is packed in an order by hash.
    """
    try:
        placed = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return pack(docs, tokenizer_json())
    return pack(placed, tokenizer_json(), place=("_file", "_row"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("batches", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; each is written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
