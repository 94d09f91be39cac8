"""Bloom cascades over random keys, and url rules against a direct search; all data is made up here."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.url_filter import build_cascade, judge, key_hashes, reach


@pytest.mark.parametrize("listed", [0, 4, 3000, 50_000])
def test_cascade_membership_is_exact(spark, listed):
    keys = spark.range(100_000).select(*key_hashes(F.concat(F.lit(f"{listed}:"), F.col("id").cast("string"))), (F.col("id") < listed).alias("listed"))
    levels = build_cascade(keys.cache())
    table = keys.toArrow()
    one, two = (table.column(k).to_numpy().view(np.uint64) for k in range(2))
    assert np.array_equal(reach(levels, one, two) % 2 == 1, table.column("listed").to_numpy())


def test_verdicts_equal_a_direct_search(spark):
    pick = random.Random(3)
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow", "a.org/fr/x/": "block"}
    blocked = ["bad.example.com", "org"]
    urls = ["".join(pick.choice(["http", "", "x"]) + "://" if k == 0 else pick.choice(
        ["example", "a", "bad", ".", ".", "net", "org", "com", "/", "/", "en", "de", "fr", "x", "?", "#", "://", "É"]) for k in range(pick.randint(1, 12)))
        for _ in range(3000)]
    urls += [None, "", "no host", "http://a.b" + "/x" * 5000, "http://" + "a." * 5000 + "net/", "http://bad.Example.com/", "HTTP://EXAMPLE.NET/en/\n"]

    def expected(url):
        rest = (url or "").partition("://")[2]
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", rest).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        labels = host.split(".")
        above = {".".join(labels[k:]) for k in range(len(labels))} if len(labels) < 100 else {"net"}
        fitting = [key for key in rules if key.split("/", 1)[0] in above and path.startswith("/" + key.split("/", 1)[1])]
        rule = max(fitting, key=len, default=None)
        return host, path, rule, rules[rule] if rule else "block" if above & set(blocked) else "allow"

    pages = spark.createDataFrame([(k, url, "other") for k, url in enumerate(urls)], "page_id long, url string, key string")
    found = judge(pages, rules, spark.createDataFrame([(b,) for b in blocked], "host string"))
    assert {r.page_id: tuple(r)[1:] for r in found.collect()} == {k: expected(url) for k, url in enumerate(urls)}
