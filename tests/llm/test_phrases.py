"""Phrase mining against a direct count, on rows made up here."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tillroll.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _rows():
    pick = random.Random(2)
    words = ["a", "B", "b", "the", "Ée", "x1", "-", "y z", "日本", "q"]
    gaps = [" ", " ", " ", "\t", "  ", ",", ". ", "\n", "\r"]
    rows = [(pick.choice(["en", "de", None, ""]), "".join(pick.choice(words) + pick.choice(gaps) for _ in range(pick.randint(0, 30))))
            for _ in range(500)]
    return [*rows, ("en", None), ("xx", ""), ("en", " . "), ("de", "a b " * 5000)]


def _expected(rows, least, cover, top):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(zip(*[words[k:] for k in range(size)]))
    out = []
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {part for p, a in found.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= cover * count[part]}
        best = []
        for p in found.keys() - inside:
            cuts = [(10**6 * found[p] ** 2 // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            best.append((-score, -found[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, n[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("least", "top"), [(10, 2000), (3, 7)])
def test_phrases_equal_a_direct_count(spark, monkeypatch, least, top):
    monkeypatch.setattr(phrases, "RANGE_BYTES", 4000)
    monkeypatch.setattr(phrases, "SLICE_BYTES", 2000)
    rows = _rows()
    docs = spark.createDataFrame([(*row, "other") for row in rows], "lang string, text string, phrase string").repartition(5)
    found = phrases.mine_phrases(docs, least=least, top=top).collect()
    assert sorted(map(tuple, found)) == _expected(rows, least, 50, top)


def test_no_documents_give_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).isEmpty()
