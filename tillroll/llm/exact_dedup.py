"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import MARK_POSITIONS, join_groups, mark_position, marks, rows_without_keys, staged, with_mark

PREFIX_CHARS = 128


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 prefix_chars: int = PREFIX_CHARS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Group equal texts; the row with the largest id of each group stays.

    Returns one row per input row: ``id_col``, ``keep_id`` (the row that
    stays), ``group_size``, ``kept`` and the ``carry`` columns.  Ids must be
    unique and not null.  A null text counts as empty, and empty texts are
    equal.  An empty table gives an empty result; other columns are not read.

    The first pass counts lengths, the second counts prefixes among repeated
    lengths, the third hashes the full text of rows whose length and prefix
    repeat.  Between passes only bounded marks travel, so no text is shuffled;
    a mark hit by chance costs one more full hash and changes no result.
    Groups are counted map side, so a hot text is reduced before the shuffle,
    and the few largest groups are broadcast to their rows.
    """
    clean = set(carry)
    if clean & {"keep_id", "group_size", "kept", id_col}:
        raise ValueError("carried columns clash with the result's columns")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), *[F.col(c).alias(f"_c_{c}") for c in carry])

    length = F.pmod(F.octet_length("_text").cast("long"), F.lit(MARK_POSITIONS))
    prefix = mark_position(F.octet_length("_text"), F.left("_text", F.lit(prefix_chars)))

    def repeated(source: DataFrame, position) -> DataFrame:
        return marks(source.groupBy(position.alias("_position")).count().where("count > 1").select("_position"))

    texts = rows.select("_text")
    by_length = repeated(texts, length)
    by_prefix = repeated(with_mark(texts, by_length, length, "_near").where("_near"), prefix)

    marked = with_mark(rows, by_prefix, prefix, "_near")
    digest = F.when(F.col("_near"), F.sha2("_text", 256))
    keyed = marked.select("_id", digest.alias("_key"), *[f"_c_{c}" for c in carry])
    groups = staged(
        keyed.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.max("_id").alias("_keep"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1"), "copies")
    keep = F.coalesce("_keep", "_id")
    return join_groups(keyed, groups, "_key", "_n", F.col("_id")).select(
        F.col("_id").alias(id_col), keep.alias("keep_id"), F.coalesce("_n", F.lit(1).cast("long")).alias("group_size"),
        (keep == F.col("_id")).alias("kept"), *[F.col(f"_c_{c}").alias(c) for c in carry],
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that repeat another row's text, all columns kept."""
    dropped = exact_groups(docs, id_col, text_col).where(~F.col("kept")).select(id_col)
    return rows_without_keys(docs, dropped, id_col)
