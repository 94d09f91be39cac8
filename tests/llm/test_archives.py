"""Web archives: exact round trips of pages made up here, some of which hold archive records themselves."""

import hashlib

import pytest

from tillroll.config import fresh_dir
from tillroll.llm import archives

RECORD = ("WARC/1.1\r\nContent-Type: x\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
          "WARC/1.0\r\nContent-Length: 10\r\n\r\n")
BIG = "x" * 1500
PAGES = [
    (1, "http://a/", RECORD), (2, None, RECORD * 40), (3, "u\r\nX: y", None), (4, "u", ""), (5, "u", BIG), (6, "u", BIG), (7, "u", BIG),
    (7, "u", BIG), (None, "u", BIG), (8, "u", "WARC/1."), (9, "u", "é\r\n\r\nWARC/1.1\r\n"), (10, "u", RECORD * 40), (11, "u", "a" * 999),
    (12, "u", "a" * 999), (13, "u", "long " * 100_000),
]


def _expected():
    rows = []
    for page, _, html in PAGES:
        payload = (html or "").encode()
        top = max(p for p, _, other in PAGES if p is not None and other == html)
        repeat = len(payload) >= 1000 and page != top
        rows.append((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if repeat else "response", top if repeat else None))
    return sorted(rows, key=str)


@pytest.fixture
def pages(spark):
    return spark.createDataFrame([(*page, "other") for page in PAGES], "page_id long, url string, html string, digest string")


@pytest.mark.parametrize(("bits", "split"), [(24, "128m"), (9, "3000")])
def test_round_trip_in_few_and_many_splits(spark, monkeypatch, pages, bits, split):
    monkeypatch.setattr(archives, "SEGMENT_BITS", bits)
    path = fresh_dir(spark, "archive")
    archives.write_archive(pages.coalesce(2), path)
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        read = archives.archived_pages(archives.read_archive(spark, path))
        rows = read.collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((tuple(r[c] for c in ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")) for r in rows), key=str) == _expected()
    texts = {page: (html or "").encode() for page, _, html in PAGES}
    assert all(r.payload == texts[r.page_id] for r in rows if r.record_type == "response")


def test_a_file_cut_short_keeps_its_whole_records(spark):
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    path = fresh_dir(spark, "archive")
    spark.createDataFrame([(record * 2 + record[:-9],)], "value string").coalesce(1).write.option("lineSep", "!").text(path)
    blocks = [bytes(r.block) for r in archives.read_archive(spark, path).collect()]
    assert blocks == [b"hello", b"hello"]


def test_no_pages_give_no_records(spark, pages):
    path = fresh_dir(spark, "archive")
    archives.write_archive(pages.limit(0), path)
    assert archives.read_archive(spark, path).isEmpty()
