"""Landed invoice lines: Parquet or header CSV, always with the declared all-text schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import TRANSACTIONS

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    # Empty text and null must stay apart: null is written as nothing, empty as "".
    "nullValue": None,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed lines with the declared schema; no type is inferred."""
    reader = spark.read.schema(TRANSACTIONS)
    if fmt == "csv":
        reader = reader.options(**_read_csv_options()).csv(path)
        return reader.select(*TRANSACTIONS.fieldNames())
    return reader.parquet(path).select(*TRANSACTIONS.fieldNames())


# Read side: an unquoted empty field is null and a quoted "" is empty text.
# The CSV parser hands back ``nullValue`` for an unquoted empty field, so a
# sentinel that differs from "" keeps the two apart.
_NULL_SENTINEL = "\u0000null\u0000"


def _read_csv_options() -> dict:
    opts = {k: v for k, v in _CSV_OPTIONS.items() if v is not None}
    opts["enforceSchema"] = "true"
    opts["mode"] = "FAILFAST"
    opts["emptyValue"] = ""
    opts["nullValue"] = _NULL_SENTINEL
    return opts


def write_transactions_csv(df: DataFrame, path: str) -> None:
    """Write landed lines as UTF-8 CSV files with a header row."""
    opts = {k: v for k, v in _CSV_OPTIONS.items() if v is not None and k != "multiLine"}
    opts["quoteAll"] = "false"
    df.select(*TRANSACTIONS.fieldNames()).write.mode("overwrite").options(**opts).csv(path)
