"""Document fingerprints: invertible Bloom lookup sketches of hashed paragraphs.

A sketch is a row of cells; each paragraph digest is added to three of them,
as a count, a xor of digests and a xor of check hashes.  The cells of two
versions subtract, and peeling single digests from the difference recovers
the paragraphs in which they differ.  All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import rows_with_keys

# A paragraph is a line, cut into pieces of so many code points.
PIECE = 192
ROWS, WIDTH = 3, 16
# Digests that differ, expected in one group of cells, and peeling passes.
LOAD = 10
PASSES = 6


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _long(n: int) -> Column:
    return F.lit(n).cast("long")


def digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(rf"[^\n]{{1,{PIECE}}}"), F.lit(0)), lambda p: F.xxhash64(p)))


def _cell(n: Column, digest: Column, check: Column) -> Column:
    return F.struct(n.cast("long").alias("n"), digest.alias("digest"), check.alias("check"))


def _place(digest: Column, row: int) -> Column:
    """The cell of a digest in one of the sketch's rows."""
    return F.shiftright(digest, 4 * row).bitwiseAND(_long(WIDTH - 1))


def _xor(items: Column, value) -> Column:
    return F.aggregate(items, _long(0), lambda total, item: total.bitwiseXOR(value(item)))


def sketch_row(items: Column, row: int) -> Column:
    """One row of cells of the digests."""
    def cell(place: Column) -> Column:
        return _let(F.filter(items, lambda d: _place(d, row) == place), lambda own: _cell(
            F.size(own), _xor(own, lambda d: d), _xor(own, lambda d: F.xxhash64(d))))
    return F.transform(F.sequence(_long(0), _long(WIDTH - 1)), cell)


def sketch(items: Column, groups: Column) -> Column:
    """Cells of the digests, for each of ``groups`` groups that split them by their upper bits."""
    return F.transform(F.sequence(_long(0), groups - 1), lambda number: _let(
        F.filter(items, lambda d: F.pmod(F.shiftrightunsigned(d, 24), groups) == number),
        lambda own: F.concat(*[sketch_row(own, row) for row in range(ROWS)])))


def subtract(one: Column, two: Column) -> Column:
    """The cells of one sketch less those of another with as many groups."""
    return F.zip_with(one, two, lambda x, y: F.zip_with(x, y, lambda a, b: _cell(
        a["n"] - b["n"], a["digest"].bitwiseXOR(b["digest"]), a["check"].bitwiseXOR(b["check"]))))


def _peel_group(cells: Column) -> Column:
    """Digests recovered from a group of cells; null if some remain."""
    def without(cells: Column, found: Column, row: int) -> Column:
        return F.transform(F.slice(cells, row * WIDTH + 1, WIDTH), lambda cell, place: _let(
            F.filter(found, lambda d: _place(d["digest"], row) == place), lambda own: F.when(F.size(own) == 0, cell).otherwise(_cell(
                cell["n"] - F.aggregate(own, _long(0), lambda total, d: total + d["n"]),
                cell["digest"].bitwiseXOR(_xor(own, lambda d: d["digest"])),
                cell["check"].bitwiseXOR(_xor(own, lambda d: F.xxhash64(d["digest"])))))))

    def step(state: Column, _: Column) -> Column:
        single = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["digest"]) == c["check"]))
        pure = F.array_distinct(F.transform(single, lambda c: F.struct(c["n"].alias("n"), c["digest"].alias("digest"))))
        return F.when(state["idle"], state).otherwise(_let(pure, lambda found: F.struct(
            F.when(F.size(found) == 0, state["cells"]).otherwise(
                F.concat(*[without(state["cells"], found, row) for row in range(ROWS)])).alias("cells"),
            F.concat(state["found"], F.transform(found, lambda d: d["digest"])).alias("found"),
            (F.size(found) == 0).alias("idle"))))

    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("found"), F.lit(False).alias("idle"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PASSES)), start, step, lambda s: F.when(
        F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["digest"] == 0)), s["found"]))


def peel(difference: Column) -> Column:
    """Digests in which two texts differ; null if a group of cells could not be emptied."""
    return _let(F.transform(difference, _peel_group), lambda groups: F.when(
        F.forall(groups, lambda g: g.isNotNull()), F.flatten(groups)))


def differing(one: Column, two: Column) -> Column:
    """Digests in one text but not the other.

    The first sketches have room for all digests of both texts; when peeling
    fails they are built again with four and sixteen times as many cells.
    After that, which a hash collision in all sketches would take, the digests
    themselves are compared.
    """
    first = F.greatest(_long(1), F.ceil((F.size(one) + F.size(two)) / LOAD))
    tries = [_let(first * grown, lambda groups: peel(subtract(sketch(one, groups), sketch(two, groups)))) for grown in (1, 4, 16)]
    return F.coalesce(*tries, F.concat(F.array_except(one, two), F.array_except(two, one)))


def likeness(one: Column, two: Column) -> Column:
    """Shared part of all paragraphs of two texts, from 0 to 1; two empty texts are alike."""
    total = F.size(one) + F.size(two)
    return _let(F.size(differing(one, two)), lambda apart: F.when(total == 0, 1.0).otherwise((total - apart) / (total + apart)))


def fingerprint(items: Column) -> Column:
    """Number of paragraphs, and the first row of a one-group sketch, in hexadecimal."""
    return F.concat(F.size(items).cast("string"), F.lit(":"), F.array_join(F.transform(sketch_row(items, 0), lambda c: F.lpad(F.hex(c["digest"]), 16, "0")), ""))


def _next_keys(keys: DataFrame) -> DataFrame:
    """``key`` and the ``next`` larger one, null for the last; keys are distinct longs.

    Keys are ordered within runs of 1,024 possible values; the first keys of
    the runs are linked in the same way, so no task sees more than a run.
    """
    ends = keys.agg(F.min("key"), F.max("key")).first()
    run = F.shiftright("key", 10)
    inside = keys.withColumn("next", F.lead("key").over(Window.partitionBy(run).orderBy("key")))
    if ends[0] is None or ends[0] >> 10 == ends[1] >> 10:
        return inside
    firsts = keys.groupBy(run.alias("run")).agg(F.min("key").alias("first"))
    runs = _next_keys(firsts.select(F.col("run").alias("key"))).toDF("run", "next_run").join(
        firsts.toDF("next_run", "after"), "next_run", "left")
    return inside.join(runs, run == F.col("run"), "left").select("key", F.coalesce("next", "after").alias("next"))


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text`` and ``next_text``: the text of the next larger id, of the smallest for the last."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    run = F.shiftright("id", 10)
    firsts = rows.groupBy(run.alias("run")).agg(F.min("id").alias("id"))
    smallest = F.lit(firsts.agg(F.min("run")).first()[0]).cast("long")
    after = _next_keys(firsts.select(F.col("run").alias("key"))).toDF("before", "run")
    after = after.select("before", F.coalesce("run", smallest).alias("run"))
    # The first row of each run also ends the run before it.
    guests = rows_with_keys(rows, firsts, "id").withColumn("run", run).join(after, "run").select(
        F.col("before").alias("run"), F.lit(True).alias("guest"), "id", "text")
    every = rows.select(run.alias("run"), F.lit(False).alias("guest"), "id", "text").unionByName(guests)
    following = F.lead("text").over(Window.partitionBy("run").orderBy("guest", "id"))
    return every.withColumn("next_text", following).where(~F.col("guest")).select("id", "text", "next_text")


def edited(text: Column, other: Column) -> Column:
    """``text`` with its last half replaced by the start of ``other``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.left(text, F.length(text) - half), F.left(other, half))


def compare_versions(versions: DataFrame, id_col: str = "id") -> DataFrame:
    """Fingerprints of ``text`` and ``edited_text``, and likeness of ``text`` to it and to ``next_text``.

    Null and empty texts have no paragraphs.  Equal texts have equal
    fingerprints.  Repeated paragraphs count once.
    """
    names = {"text": "items", "edited_text": "edited_items", "next_text": "next_items"}
    rows = versions.withColumns({new: digests(F.coalesce(old, F.lit(""))) for old, new in names.items()}).drop("next_text")
    return rows.select(
        id_col, F.length("text").cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprint(F.col("items")).alias("fingerprint"), fingerprint(F.col("edited_items")).alias("edited_fingerprint"),
        likeness(F.col("items"), F.col("edited_items")).alias("near_edited"),
        likeness(F.col("items"), F.col("next_items")).alias("near_next"))
