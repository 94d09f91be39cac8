"""Key and not-null constraints of the stored tables, and the rows that break them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONSTRAINTS = [
    ("retail_events", "event_id", "unique"), ("customer_dim", "customer_id", "unique"), ("product_dim", "stock_code", "unique"),
    *[("retail_events", column, "not_null") for column in ("event_type", "invoice_timestamp", "invoice_date", "ingested_at", "load_run_id")],
    ("customer_dim", "total_order_count", "not_null"),
]


def violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row that breaks a constraint, as JSON text, once for each constraint that it breaks.

    A repeated key is found by a count that is reduced map side, so copies of
    one key are not gathered.
    """
    def broken(table: str, column: str, rule: str) -> DataFrame:
        rows = tables[table]
        if rule == "unique":
            repeated = rows.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1")
            rows = rows.join(repeated, column, "left_semi")
        else:
            rows = rows.where(F.col(column).isNull())
        return rows.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                           F.to_json(F.struct(*rows.columns)).alias("row"))

    return reduce(DataFrame.unionByName, [broken(*constraint) for constraint in CONSTRAINTS])


def violation_counts(found: DataFrame) -> DataFrame:
    """One row per constraint with the number of rows that break it, 0 included."""
    names = ["table_name", "column_name", "rule"]
    every = found.sparkSession.createDataFrame(CONSTRAINTS, "table_name string, column_name string, rule string")
    counts = found.groupBy(*names).agg(F.count(F.lit(1)).alias("violation_cnt"))
    return every.join(counts, names, "left").fillna(0, ["violation_cnt"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

STORED_TABLES_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
    + (f"coalesce(sum(n), 0)::BIGINT AS violation_cnt FROM (SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}) WHERE n > 1"
       if rule == "unique" else f"count(*) AS violation_cnt FROM {table} WHERE {column} IS NULL")
    for table, column, rule in CONSTRAINTS)
