"""Token counts of whole texts, on words made up for the test."""

import numpy as np
import pyarrow as pa

from tillroll.llm import tokens as T


def test_counts_equal_ids_and_few_texts_are_encoded_at_once(monkeypatch):
    definition, most = T.tokenizer_json(), []
    real = T._tokenizer(definition)

    class Watched:
        encode = real.encode

        def encode_batch_fast(self, texts, **options):
            most.append(len(texts))
            return real.encode_batch_fast(texts, **options)

    monkeypatch.setattr(T, "_tokenizer", lambda _: Watched())
    texts = pa.array([None, "", "a|b, c!", *(f"word{k} Größe {k}." for k in range(20_000))])
    (_, offsets), = T.token_ids(texts, definition)
    assert T.token_counts(texts, definition, 100_000).tolist() == np.diff(offsets).tolist()
    assert len(most) > 10 and max(most) <= 16


def test_words_of_earlier_texts_are_not_encoded_again(monkeypatch):
    definition, encoded = T.tokenizer_json(), []
    real = T._encoded
    monkeypatch.setattr(T, "_encoded", lambda texts, *rest: encoded.extend(texts.to_pylist()) or real(texts, *rest))
    known = T._KnownPieces(definition)
    monkeypatch.setattr(T, "_known_pieces", lambda _: known)

    def ids(text):
        (found, _), = T.token_ids(pa.array([text]), definition)
        assert found.tolist() == T._tokenizer(definition).encode(text, add_special_tokens=False).ids

    ids("Zorbel a|b quindle, mevrok!")
    ids("quindle zorbel. Tarnips a|b")
    assert sum("zorbel" in text for text in encoded) == sum("a|b" in text for text in encoded) == 1
    assert any("tarnips" in text for text in encoded)
    monkeypatch.setattr(T, "KNOWN_BYTES", 10)
    ids("Mevrok; c|d")
    assert len(known.pieces) == 4  # the two words, the end of one, and no end
