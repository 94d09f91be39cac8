"""Corpus operators against brute-force versions, on small rows made up here."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm.exact_dedup import exact_groups
from tillroll.llm.fingerprint import compare_versions, edited, with_next_text
from tillroll.llm.language import fit, identify
from tillroll.llm.mixing import mix, schedule
from tillroll.llm.near_dedup import near_groups
from tillroll.llm.packing import bucket_lengths, pack
from tillroll.llm.shingles import shingle_sets
from tillroll.llm.surrogates import pseudonymise
from tillroll.llm.token_files import read_tokens, write_tokens
from tillroll.llm.token_spans import rank_file, section_tokens
from tillroll.llm.tokens import tokenizer_json
from tillroll.llm.url_filter import judge

SCHEMA = "doc_id long, text string, lang string, source string, keep_id string, value string"


def _texts():
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(300)]
    base = [pick.choice(words) for _ in range(120)]
    texts = [None, "", " \n", "one", "One", "two words", "café́ don't <|endoftext|> x_y 12:30!", "a " * 3000,
             "“word”, »word«, नमस्ते, 😀! 10€. 20°, wait…\" İ, क़, ... (a) é!"]
    for edits in [0, 0, 1, 2, 3, 4, 5, 6, 8, 10] * 3:
        own = list(base)
        for _ in range(edits):
            own[pick.randrange(len(own))] = pick.choice(words)
        texts.append(" ".join(own))
    texts += ["\n".join(" ".join(pick.choices(words, k=9)) for _ in range(pick.randint(1, 60))) for _ in range(25)]
    return texts


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * k * k, t, "en", "s" if k % 3 else None, "extra", "extra") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def plain():
    return {7 * k * k: t or "" for k, t in enumerate(TEXTS)}


def test_exact_groups(docs, plain):
    for r in exact_groups(docs).collect():
        same = [k for k, t in plain.items() if t == plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(same), len(same), r.doc_id == max(same))


def test_exact_groups_with_one_text_in_a_third_of_all_rows(spark):
    text = F.when(F.col("id") < 1500, "common").otherwise(F.floor(F.col("id") / 2).cast("string"))
    found = exact_groups(spark.range(4500).select(F.col("id").alias("doc_id"), text.alias("text"))).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == {
        (k, 1499, 1500) if k < 1500 else (k, k | 1, 2) for k in range(4500)} and len(found) == 4500


def test_near_groups(docs, plain):
    sets, group = {}, {k: k for k in plain}
    for k, text in plain.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[k] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    for _ in plain:
        for a in plain:
            for b in plain:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in plain):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_groups(docs, width=4).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in plain}


def test_near_groups_link_a_pair_whose_sketches_share_less_than_the_texts(spark):
    # Of 250 words, the shorter text has 200, but only 36 of the 64 that hash lowest.
    words = sorted((f"w{k}" for k in range(250)), key=lambda w: next(iter(shingle_sets(pa.array([w]), 1)))[0])
    pair = [(1, " ".join(words)), (2, " ".join(words[:36] + words[64:228]))]
    found = near_groups(spark.createDataFrame(pair, "doc_id long, text string"), width=1).collect()
    assert {r.component_id for r in found} == {1}


def test_token_files_round_trip(spark, docs, plain, tmp_path):
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_str(tokenizer_json()), 0
    write_tokens(docs, str(tmp_path / "tokens"), tokenizer_json(), 2)
    found = read_tokens(spark, str(tmp_path / "tokens")).withColumn("crc", F.crc32("ids")).orderBy("doc_id").collect()
    assert [r.doc_id for r in found] == sorted(plain)
    for r in found:
        ids = np.array([*tokenizer.encode(plain[r.doc_id], add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.crc) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_buckets_have_the_least_padding():
    from itertools import combinations

    lengths, counts = [1, 2, 5, 9, 10, 30], [4, 1, 7, 2, 2, 1]

    def padded(ends):
        return sum(n * min(e for e in ends if e >= x) for x, n in zip(lengths, counts))
    best = min(padded([*ends, 30]) for ends in combinations(lengths[:-1], 2))
    assert padded(bucket_lengths(lengths, counts, 3)) == best


def test_batches_stay_within_the_budget(docs, plain):
    rows = pack(docs, tokenizer_json(), buckets=4, budget=500).toPandas()
    assert sorted(rows.doc_id) == sorted(plain) and (rows.n_tokens <= rows.bucket_tokens).all()
    sizes = rows.groupby(["bucket_tokens", "batch"]).size().reset_index(name="n")
    assert ((sizes.n * sizes.bucket_tokens <= 500) | (sizes.n == 1)).all()


def test_every_source_stays_within_one_block_of_its_share(docs, plain):
    shares = {"a": 7, "b": 2, "c": 1, "d": 13}
    slots, total = schedule(shares), sum(shares.values())
    for t in range(total + 1):
        assert all(abs(sum(s < t for s in slots[k]) - w * t / total) < 1 for k, w in shares.items())
    mixed = mix(docs, block=2).toPandas()
    assert sorted(mixed.doc_id) == sorted(plain) and not mixed.duplicated(["slot", "offset"]).any()


def test_sections_add_up_to_the_whole_text(docs, plain):
    rows = section_tokens(docs, rank_file()).toPandas()
    for k, own in rows.sort_values("section").groupby("doc_id"):
        assert len(own) == len(re.findall(r"[^\n]*\n|[^\n]+$|^$", plain[k]))
        assert own.end_char.iloc[-1] == len(plain[k]) and own.start_char.iloc[0] == 0


def test_fingerprints(docs, plain):
    texts = with_next_text(docs).withColumn("edited_text", edited(F.col("text"), F.col("next_text")))
    found = {r.id: r for r in compare_versions(texts).collect()}
    order = sorted(plain)

    def parts(text):
        return set(re.findall(r"[^\n]{1,192}", text))
    for k, following in zip(order, [*order[1:], order[0]]):
        one, two = parts(plain[k]), parts(plain[following])
        assert found[k].n_chars == len(plain[k])
        assert found[k].near_next == pytest.approx(len(one & two) / len(one | two) if one | two else 1.0)


def test_languages_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = fit(docs.where("doc_id < 500"))
    found = identify(docs.where("doc_id >= 500"), model).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("language")).cast("double"))).first()[0] > 0.95


def test_other_evidence_decides_when_a_text_says_nothing(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    known = docs.where("doc_id < 500 and length(text) > 200").select("doc_id", "text", "lang", F.col("lang").alias("host"))
    # Texts and numbers made up for this test.
    rows = [("A.", "fr", None, "fr"), ("4550 997", "de", None, "de"), ("A.", None, "es", "es"), ("A.", None, None, "und"), ("A.", None, "new", "und"),
            (" ", "en", "en", "und"), (None, "en", "en", "und"), ("Ελληνικό κείμενο για τον καιρό", "en", "en", "und")]
    odd = spark.createDataFrame([(10_000 + k, *r[:3]) for k, r in enumerate(rows)], "doc_id long, text string, lang string, host string")
    found = identify(known.unionByName(odd), fit(known), declared=F.col("lang"), host=F.col("host")).where("doc_id >= 10000").orderBy("doc_id").collect()
    assert [(r.language, r.accepted) for r in found] == [(r[3], r[3] != "und") for r in rows]


def test_rare_languages_have_a_model(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("the cat and the dog").alias("text"), F.when(F.col("id") == 7, "fi").otherwise("en").alias("lang"))
    assert list(fit(rows, sample=10)) == ["en", "fi"]


def test_url_rules(spark):
    urls = {"http://A.Example.net/en/1?x": ("example.net/en/", "allow"), "http://example.net/en": ("net/", "block"),
            "https://x.org/fr/": ("org/fr/", "allow"), "https://x.org/": (None, "allow"), "http://bad.org/a": (None, "block"),
            "http://net": (None, "allow"), "no url": (None, "allow"), None: (None, "allow"), "http://xnet/": (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    found = judge(pages, rules, spark.createDataFrame([("bad.org",)], "host string")).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found] == list(urls.values())


def test_surrogates_are_consistent_and_distinct(spark):
    # Personal data made up for this test.
    texts = ["Mail an.na@mail.example.com or +1 (499) 555-6503.", "an.na@mail.example.com, Frau Meier, 10.1.2.3", None, "",
             "Card 4432507379035540", "Госпожа Иванова"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in pseudonymise(rows, "secret").orderBy("doc_id").collect()]
    assert found[2:4] == [None, ""]
    mails = [re.search(r"[a-z.]+@example.org", t)[0] for t in found[:2]]
    assert mails[0] == mails[1] and "an.na" not in found[0] and "6503" not in found[0]
    assert re.search(r"Frau [A-Z][a-z]+er,", found[1]) and "Meier" not in found[1] and "10.1.2.3" not in found[1]
    assert re.fullmatch(r"Card \d{16}", found[4]) and re.fullmatch(r"Госпожа [А-Я][а-я]+ова", found[5])


def test_parts_of_names_keep_their_surrogates(spark):
    # Names made up for this test.
    texts = ["Mr Adam Baker met Mr. Baker. Baker left; BAKER, Adam.", "Mr Baker", "Mr McDonald, Mr O'Brien, Mr J. Smith and Smith's dog",
             "Frau Müller-Schmidt und Schmidt", "Mr John Paul Smith", "Baker street", "Herr Dr. Ludwig van Berg", "Mr John.Smith@mail.example.com",
             "Госпожа Иванова и Господин Иванов"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in pseudonymise(rows, "secret").orderBy("doc_id").collect()]
    first, last = re.match(r"Mr (\w+) (\w+) met", found[0]).groups()
    assert found[:2] == [f"Mr {first} {last} met Mr. {last}. {last} left; {last.upper()}, {first}.", f"Mr {last}"]
    smith = re.fullmatch(r"Mr \w+, Mr \w+, Mr [A-Z]\. (\w+) and (\w+)'s dog", found[2])
    assert smith[1] == smith[2] == re.fullmatch(r"Mr \w+ \w+ (\w+)", found[4])[1]
    hyphened = re.fullmatch(r"Frau \w+-(\w+) und (\w+)", found[3])
    assert hyphened[1] == hyphened[2] and found[5] == texts[5]
    assert re.fullmatch(r"Herr Dr\. \w+ van \w+", found[6]) and found[7].endswith("@example.org")
    woman, man = re.fullmatch(r"Госпожа (\w+) и Господин (\w+)", found[8]).groups()
    assert woman == man + "а"
    for name in ["Adam", "Baker", "McDonald", "Brien", "Smith", "Müller", "Schmidt", "John", "Paul", "Ludwig", "Berg", "Иванов"]:
        assert name not in " ".join(found[:5] + found[6:])


def test_numbers_end_before_the_next_number(spark):
    # Numbers made up for this test.
    phones = ["+1 (826) 555-4081", "+33 1 23 45 67 89", "+49 30 1234567", "+44 20 7946 0958", "4432 5073 7903 5540", "4432507379035540"]
    rows = [f"{p}{after}" for p in phones for after in ("", " 190.137.223.204", " 24 hours")]
    found = [r.text for r in pseudonymise(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    for phone, alone, address, hours in zip(phones, found[::3], found[1::3], found[2::3]):
        assert alone != phone and hours == f"{alone} 24 hours"
        assert re.fullmatch(re.escape(alone) + r" \d+(\.\d+){3}", address) and "137.223" not in address


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    results = [exact_groups(none), near_groups(none), pack(none, tokenizer_json()), mix(none), section_tokens(none, rank_file()),
               compare_versions(with_next_text(none).withColumn("edited_text", F.col("text"))), identify(none, fit(none)),
               pseudonymise(none, "k"), judge(none.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url")), {}, none.select("text"))]
    assert [r.count() for r in results] == [0] * len(results)
