"""Surrogates in long and repetitive texts, and many distinct entities; all personal data is made up for the test."""

import random
import re
import time

from tillroll.llm.surrogates import pseudonymise


def _luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if k % 2 == 0 else d // 5 + 2 * d % 10 for k, d in enumerate(digits)) % 10 == 0


def test_long_runs_take_seconds(spark):
    texts = ["Mr " + "Aaron Baker " * 50_000, "m" * 1_000_000, "A" * 1_000_000, "A." * 300_000, "Ab." * 300_000, "x@" + "b." * 300_000,
             "Mr Ab" + "'Ab" * 200_000, "1 " * 300_000, "f" * 500_000 + "g", "Mr " + "de " * 200_000, "@" * 300_000, "A-" * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(len(texts))
    start = time.monotonic()
    found = {r.doc_id: r for r in pseudonymise(docs, "key").collect()}
    assert time.monotonic() - start < 60
    assert "Aaron" not in found[0].text and "Baker" not in found[0].text
    assert all(found[k].text == texts[k] for k in (1, 2, 3, 4, 8, 10, 11))


def test_many_entities_get_distinct_surrogates_of_their_type(spark):
    pick = random.Random(4)
    phones = [f"+{pick.choice(['1', '49', '351'])} {pick.randint(200, 999)}-555-{k:04}" for k in range(1500)]
    cards = []
    while len(cards) < 300:
        card = " ".join(f"{pick.randint(0, 9999):04}" for _ in range(4))
        if _luhn(card) and card not in cards:
            cards.append(card)
    mails = [f"user{k}@mail{k % 7}.org" for k in range(1500)]
    values = [*dict.fromkeys(phones), *cards, *mails]
    rows = [(k, f"see {value} and {value}") for k, value in enumerate(values)]
    found = {r.doc_id: r.text for r in pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    new = [re.fullmatch(r"see (.*) and \1", found[k])[1] for k in range(len(values))]
    assert len(set(new)) == len(values) and not set(new) & set(values)
    for old, own in zip(values, new):
        assert re.sub(r"\d", "0", own) == re.sub(r"\d", "0", old) or "@" in old
        assert not old.startswith("+") or own.split()[0] == old.split()[0]
        assert old not in cards or _luhn(own)
