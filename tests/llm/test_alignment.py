"""Tokenizer alignment against whole-text encoding, one text at a time, on texts made up here."""

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillroll.llm.alignment import align_tokenizers, byte_vocabulary, piece_vocabulary

PARTS = ["a", "b", "the", "The", " ", "  ", "\n", "\n\n", " \n ", "\t", " ", " ", "　", "▁", "é", "ß", "Я", "日本", "😀", "'s",
         "'ll", "1", "23", ".", ",", "...", "<|endoftext|>", "<s>", "</s>", "\r\n", "\x00", "\x1f", "́", "-", "​", "\u0085", "ﬁ",
         "<0x0A>", "<unk>"]


def _texts():
    pick = random.Random(1)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(0, 14))) for _ in range(3000)]
    return [*texts, None, "", " ", "  ", "x x x ", "a", "a", "a", "one long word" * 2000, "many words " * 5000]


def _byte_tokens(tokenizer):
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    return lambda i: bytes(byte[c] for c in tokenizer.id_to_token(i))


def _aligned(text, a, b, spell_a, spell_b):
    """Numbers of tokens, groups as text and links of one text; None if a tokenizer does not spell it."""
    if not text:
        return None
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a, bytes_b = [spell_a(i) for i in ids_a], [spell_b(i) for i in ids_b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return None
    ends, at = {}, 0
    for k, own in enumerate(bytes_a):
        at += len(own)
        ends[at] = k
    groups, links, at, from_a, from_b = [], [], 0, 0, 0
    for k, own in enumerate(bytes_b):
        at += len(own)
        if at in ends:
            groups.append(",".join(map(str, ids_a[from_a: ends[at] + 1])) + "|" + ",".join(map(str, ids_b[from_b: k + 1])))
            links.append((ids_a[ends[at]], ids_b[k]))
            from_a, from_b = ends[at] + 1, k + 1
    return len(ids_a), len(ids_b), ";".join(groups), links


def test_alignment_equals_whole_text_encoding(spark):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    texts = _texts()

    def spell_b(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    found = [_aligned(text, a, b, _byte_tokens(a), spell_b) for text in texts]
    count = Counter(link for f in found if f for link in f[3])
    best = {}
    for (_, i), n in count.items():
        best[i] = max(best.get(i, 0), n)
    expected = [
        (k, f[0], f[1], len(f[3]), len(f[3]), sum(count[x] == best[x[1]] for x in f[3]), sum(count[x] for x in f[3]),
         hashlib.sha256(f[2].encode()).hexdigest()) if f else (k, 0, 0, 0, 0, 0, 0, "") for k, f in enumerate(found)]
    docs = spark.createDataFrame([(k, t, "other") for k, t in enumerate(texts)], "doc_id long, text string, key string").repartition(3)
    assert sorted(map(tuple, align_tokenizers(docs, byte_vocabulary(), piece_vocabulary()).collect())) == expected


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(docs, byte_vocabulary(), piece_vocabulary()).isEmpty()
