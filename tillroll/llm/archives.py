"""Web archives (WARC 1.1): write pages as records, and read archives of any size in parallel.

A record says how long its block is, so the next record's place is known only
from its header, while the magic that starts a record may also stand inside a
page.  The reader therefore cuts files at every magic, lets each piece name its
successor, and keeps the records that the chain from the file's start reaches.
"""

from __future__ import annotations

from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import join_groups, mark_position, marks, rows_with_keys, rows_without_keys, staged, with_mark

MAGIC = "WARC/1."
BLANK = "\r\n\r\n"
# Payloads of fewer bytes are always stored in full.
LEAST_REPEAT = 1000
RECORDS_PER_FILE = 100_000
# One task follows the chain over 2 ** SEGMENT_BITS bytes of a file.
SEGMENT_BITS = 24
LENGTH = r"(?im)^Content-Length:[ \t]*(\d{1,15})[ \t]*$"


def _header(name: str, value: Column | str) -> Column:
    """A header line, or nothing for a null value; line breaks in the value are escaped."""
    value = F.lit(value) if isinstance(value, str) else value.cast("string")
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def _name(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def _record(kind: str, html: Column, written: str) -> Column:
    """The text of a record up to the blank lines that end it."""
    repeat = kind == "revisit"
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), _header("Content-Length", F.col("size")), F.lit("\r\n"))
    header = F.concat(
        F.lit(f"{MAGIC}1\r\n"), _header("WARC-Type", kind), _header("WARC-Record-ID", _name(F.col("id"))),
        _header("WARC-Date", written), _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        *([_header("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
           _header("WARC-Refers-To", _name(F.col("original")))] if repeat else []),
        _header("Content-Type", "application/http; msgtype=response"),
        _header("Content-Length", F.octet_length(http) + F.octet_length(html)), F.lit("\r\n"))
    return F.concat(header, http, html)


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", least: int = LEAST_REPEAT) -> None:
    """Write one record per page to new archive files in the folder ``path``.

    The payload is the page's text in UTF-8; null counts as empty.  Of pages
    with equal payloads of at least ``least`` bytes, those with the largest id
    are ``response`` records; the others are ``revisit`` records that name that
    id and hold no payload.  A null id counts as smaller than all others, and a
    null url gives no target.  Other columns are not read.  An empty table
    gives an archive without records.

    Texts are shuffled only for payloads that repeat, one page for each.
    """
    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(html_col, F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"),
                        F.sha1(html).alias("digest"), F.octet_length(html).cast("long").alias("size"))
    rows = rows.withColumn("place", F.concat_ws(":", "digest", "id"))
    groups = staged(rows.where(F.col("size") >= least).groupBy("digest").agg(
        F.max("id").alias("original"), F.count(F.lit(1)).alias("copies")).where("copies > 1"), "payloads")

    position = mark_position(F.col("digest"))
    marked = with_mark(rows, marks(groups.select(position.alias("_position"))), position, "near")
    near = marked.where(F.col("near") & (F.col("size") >= least))
    judged = staged(join_groups(near.drop("html", "near"), groups, "digest", "copies", F.col("place")), "copies")
    repeats = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original"))
    full = marked.where(~F.col("near") | (F.col("size") < least)).drop("near").unionByName(
        rows_with_keys(near.drop("near"), judged.where(~repeats), "place"))
    records = full.select(_record("response", F.col("html"), written).alias("value")).unionByName(
        judged.where(repeats).select(_record("revisit", F.lit(""), written).alias("value")))
    records.write.option("lineSep", BLANK).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _field(header: str, name: str) -> Column:
    """The value of a header line; null if there is none."""
    return F.nullif(F.regexp_extract(header, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*$", 1), F.lit(""))


def _candidates(pieces: DataFrame) -> DataFrame:
    """Place of every piece in its file, and of the record that would follow if it were one.

    Files are read in blocks; lengths of earlier blocks and pieces add up to
    the place.  A piece that cannot start a record has no ``next``.
    """
    head = F.substring_index("value", BLANK, 1)
    size, head_size = F.octet_length("value").cast("long"), F.octet_length(head)
    length = F.regexp_extract(head, LENGTH, 1).try_cast("long")
    starts = head.rlike("^[01]\r\n") & (head_size < size)
    rows = staged(pieces.select("file", "block", "row", (size + len(MAGIC)).alias("size"),
                                F.when(starts, head_size + 2 * len(BLANK) + length).alias("reach")), "pieces")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("file", "block").agg(F.sum("size").alias("all")).select(
        "file", "block", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("before"))
    earlier = Window.partitionBy("file", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce("inside", F.lit(0))
    return rows.withColumn("inside", F.sum("size").over(earlier)).join(blocks, ["file", "block"]).select(
        "file", "row", (start - len(MAGIC)).alias("offset"), (start + F.col("size") - len(MAGIC)).alias("end"),
        (start + F.col("reach")).alias("next"))


def _jumps(offsets: np.ndarray, following: np.ndarray) -> np.ndarray:
    """For each place, in ascending order, that of its successor among them, or its own."""
    index = np.minimum(np.searchsorted(offsets, following), len(offsets) - 1)
    return np.where(offsets[index] == following, index, np.arange(len(offsets)))


def _columns(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    table = table.sort_by("offset")
    return table, table.column("offset").to_numpy(), table.column("next").to_numpy()


def _exits(segment: pa.Table) -> pa.Table:
    """Where the chain from each candidate leaves the segment."""
    table, offsets, following = _columns(segment)
    jump = _jumps(offsets, following)
    while not np.array_equal(jump, jump[jump]):
        jump = jump[jump]
    return pa.table({"file": table.column("file"), "offset": offsets, "next": following[jump]})


def _chain(segment: pa.Table) -> pa.Table:
    """The candidates that the chain from the segment's entry reaches."""
    table, offsets, following = _columns(segment)
    jump, reached = _jumps(offsets, following), offsets == table.column("entry").to_numpy()
    while True:
        more = reached.copy()
        more[jump[reached]] = True
        if np.array_equal(more, reached) and np.array_equal(jump, jump[jump]):
            return table.filter(pa.array(reached)).select(["file", "row", "offset", "end", "next"])
        reached, jump = more, jump[jump]


def _entries(jumps: DataFrame) -> DataFrame:
    """Places that the chains from the starts of files reach, by pointer jumping.

    ``jumps`` leads from a candidate to the segment after its own.  Each pass
    doubles the length of all jumps, so their number follows the logarithm of
    a file's segments.  Only places that some jump leads to can be entries.
    """
    ends = jumps.select("file", F.col("next").alias("offset")).distinct()
    jumps = staged(jumps.join(ends, ["file", "offset"], "left_semi").unionByName(jumps.where("offset = 0")), "jumps")
    places, reached, count = jumps.select("file", "offset"), jumps.where("offset = 0").select("file", "offset"), 0
    while True:
        reached = staged(reached, "reached")
        if (found := reached.count()) == count:
            return reached
        count = found
        further = reached.join(jumps, ["file", "offset"]).select("file", F.col("next").alias("offset"))
        reached = reached.unionByName(further.join(places, ["file", "offset"], "left_semi")).distinct()
        longer = jumps.toDF("file", "offset", "middle").join(jumps.toDF("file", "middle", "next"), ["file", "middle"])
        jumps = staged(longer.select("file", "offset", "next"), "jumps")


def _records(candidates: DataFrame) -> DataFrame:
    """The candidates that are records: ``file``, ``row``, ``offset``, ``end`` of the piece, ``next``."""
    segment = F.shiftright("offset", SEGMENT_BITS)
    named = candidates.where("next is not null").withColumn("segment", segment)
    jumps = named.select("file", "segment", "offset", "next").groupBy("file", "segment").applyInArrow(
        _exits, "file string, offset long, next long")
    entries = _entries(jumps).select("file", segment.alias("segment"), F.col("offset").alias("entry"))
    return named.join(entries, ["file", "segment"]).groupBy("file", "segment").applyInArrow(
        _chain, "file string, row long, offset long, end long, next long")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of all uncompressed archive files in a folder: ``file``, ``header`` and ``block`` (binary).

    Large files are split over tasks.  Where a header is damaged, or the file
    ends inside a block, the file's chain ends before that record.  An empty
    file or folder gives no records.
    """
    texts = spark.read.option("lineSep", MAGIC).text(path)
    pieces = staged(texts.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), "value"), "texts")
    candidates = staged(_candidates(pieces), "candidates")
    size = candidates.groupBy("file").agg(F.max("end").alias("bytes"))
    records = staged(_records(candidates).join(size, "file").where("next <= bytes"), "records")

    # Where a block holds the magic, its pieces are put together again.
    def segments(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(F.shiftright(first, SEGMENT_BITS), F.shiftright(last, SEGMENT_BITS))).alias("segment")

    cut = records.where("next > end").select(
        "file", F.col("row").alias("head"), F.col("offset").alias("from"), F.col("next").alias("to"), segments(F.col("offset"), F.col("next") - 1))
    placed = candidates.select("file", "row", "offset", segments(F.col("offset"), F.col("offset")))
    parts = staged(placed.join(cut, ["file", "segment"]).where("offset >= from and offset < to").select("row", "head", "offset"), "parts")
    joined = rows_with_keys(pieces, parts, "row").join(parts, "row").groupBy("file", "head").agg(
        F.sort_array(F.collect_list(F.struct("offset", "value"))).alias("parts"))
    others = candidates.select("row").join(records.where("next <= end").select("row"), "row", "left_anti")
    every = rows_without_keys(pieces, others, "row").select("file", "value").unionByName(
        joined.select("file", F.array_join("parts.value", MAGIC).alias("value")))
    header = F.substring_index("value", BLANK, 1)
    size = F.regexp_extract(header, LENGTH, 1).cast("int")
    block = F.substr(F.col("value").cast("binary"), F.octet_length(header) + len(BLANK) + 1, size)
    return every.select("file", header.alias("header"), block.alias("block"))


def archived_pages(records: DataFrame) -> DataFrame:
    """Pages of ``read_archive``'s records that ``write_archive`` wrote.

    Returns ``page_id``, ``url``, ``payload`` (binary; null for a revisit),
    ``payload_bytes``, ``payload_digest`` (SHA-1 in lower-case hexadecimal),
    ``record_type`` and ``refers_to``.  Size and digest are those of the full
    payload: measured where the record holds it, else as the record states.
    """
    text = F.col("block").cast("string")
    http = F.substring_index(text, BLANK, 1)
    full = _field("header", "WARC-Type") == "response"
    payload = F.when(full, F.substr("block", F.octet_length(http) + len(BLANK) + 1))

    def page(name: str) -> Column:
        return F.regexp_extract("header", rf"(?im)^{name}: <urn:page:(-?\d*)>", 1).try_cast("long")

    return records.withColumn("payload", payload).select(
        page("WARC-Record-ID").alias("page_id"), _field("header", "WARC-Target-URI").alias("url"), "payload",
        F.when(full, F.octet_length("payload")).otherwise(F.regexp_extract(http, LENGTH, 1).try_cast("long")).cast("long").alias("payload_bytes"),
        F.when(full, F.sha1("payload")).otherwise(F.regexp_extract("header", r"(?im)^WARC-Payload-Digest: sha1:(\w+)", 1)).alias("payload_digest"),
        _field("header", "WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"))
