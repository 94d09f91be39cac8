"""Language identification that fuses text, declared language, and host and suffix priors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow_text import released, slices, text_bytes
from tillroll.llm.common import staged

FEATURES = 1 << 16
UNKNOWN = "und"
# Neighbouring letter groups repeat each other's evidence.
TEMPER = 0.3
# Chance that a declared language is right, and the weight, in documents, of
# the wider prior when a narrower one is smoothed.
TRUST = 0.9
PRIOR_DOCUMENTS = 10.0
# Votes of documents without a language of their own: nothing is known of them,
# their host may decide, or their host or its suffix may.
NOTHING, BY_HOST, BY_SUFFIX = -3, -2, -1
# Numbers, keys and signs, which are of no language.
SIGNS = r"[\p{L}\p{M}]*\d[\p{L}\p{M}\d]*|[^\p{L}\p{M}]+"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def _features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed groups of three bytes, and the offsets of each text's groups."""
    data, offsets = text_bytes(column)
    for lo, hi in slices(offsets, 1 << 19):
        part = offsets[lo: hi + 1] - offsets[lo]
        low = _LOWER[data[offsets[lo]: offsets[hi]]]
        code = ((low[:-2] << 16 | low[1:-1] << 8 | low[2:]) * np.uint32(2654435761) >> np.uint32(16)) if len(low) > 2 \
            else np.empty(0, np.uint32)
        yield code, part


def fit(labelled: DataFrame, label_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
        sample: int = 5_000) -> dict[str, np.ndarray]:
    """Log likelihoods of letter groups for each language, from about ``sample`` rows of each.

    A label with fewer rows is read whole, so each label has a model however
    rare it is.  Rows are chosen by a hash of their id, so the choice does not
    depend on order or partitions.
    """
    rows = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(id_col, label_col, text_col)
    sizes = rows.groupBy(label_col).count()  # bounded by languages
    chosen = F.pmod(F.xxhash64(id_col), F.col("count")) < sample

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            labels, done = batch.column(0).to_pylist(), 0
            for code, part in _features(batch.column(1)):
                for k in range(len(part) - 1):
                    own = total.setdefault(labels[done + k], np.zeros(FEATURES, np.int64))
                    own += np.bincount(code[part[k]: max(part[k], part[k + 1] - 2)], minlength=FEATURES)
                done += len(part) - 1
        for label, own in total.items():
            used = np.flatnonzero(own)
            yield pa.record_batch([pa.array([label] * len(used), pa.string()), pa.array(used), pa.array(own[used])],
                                  ["label", "feature", "n"])

    counts = (
        rows.join(F.broadcast(sizes), label_col).where(chosen).select(label_col, text_col)
        .mapInArrow(released(count), "label string, feature long, n long").groupBy("label", "feature").agg(F.sum("n").alias("n"))
    )
    model: dict[str, np.ndarray] = {}
    for row in counts.collect():  # bounded by languages and features
        model.setdefault(row.label, np.full(FEATURES, 0.1))[row.feature] += row.n
    return {label: np.log(own / own.sum()).astype(np.float32) for label, own in sorted(model.items())}


def identify(docs: DataFrame, model: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text",
             declared: Column | None = None, host: Column | None = None, suffix: Column | None = None,
             least: float = 0.5) -> DataFrame:
    """Language of each document.

    Returns one row per document: ``id_col``, ``language``, ``probability``
    and ``accepted``.  Evidence that is null or not given counts as neutral.
    A text that no language explains better than chance is read again without
    numbers and signs.  If its letters then say nothing, declaration and host
    decide.  It is ``und`` if these are missing too, if its letters speak
    against every language, or if it is empty or null; it is rejected then, as
    is a best language with a probability below ``least``.  Ties go to the first language by name.  An
    empty table gives an empty result.

    A first verdict from text and declaration is counted for each suffix and
    host; a host's prior is smoothed by its suffix's, and that by the whole
    table's, without the document's own vote.
    """
    names = list(model)
    table = np.stack([model[name] for name in names], 1) + np.float32(np.log(FEATURES)) if names else np.zeros((FEATURES, 0))
    neutral = F.lit(None).cast("string")
    rows = docs.select(
        F.col(text_col).alias("text"), F.lower(declared if declared is not None else neutral).alias("declared"),
        F.col(id_col).alias("id"), F.coalesce(host if host is not None else neutral, F.lit("")).alias("host"),
        F.coalesce(suffix if suffix is not None else neutral, F.lit("")).alias("suffix"))
    kind = rows.schema["id"].dataType.simpleString()
    voted = staged(rows.mapInArrow(
        released(_evidence(table, names)), f"id {kind}, host string, suffix string, evidence array<double>, vote long"), "evidence")

    votes = F.array(*[F.count_if(F.col("vote") == k).cast("double") for k in range(len(names))]).cast("array<double>")
    by_host = voted.groupBy("suffix", "host").agg(votes.alias("by_host"))
    by_suffix = voted.groupBy("suffix").agg(votes.alias("by_suffix"))
    overall = np.array(voted.agg(votes).first()[0], float)
    joined = voted.join(by_suffix, "suffix").join(by_host, ["suffix", "host"])
    return joined.select("id", "evidence", "vote", "by_suffix", "by_host").mapInArrow(
        _fused(names, (overall + 1) / max(1.0, (overall + 1).sum()), least),
        f"id {kind}, language string, probability double, accepted boolean").withColumnRenamed("id", id_col)


def _evidence(table: np.ndarray, names: list[str]):
    """Log likelihoods from text and declaration, and the language they favour, or what else may decide."""
    place = {name: k for k, name in enumerate(names)}
    other = np.log((1 - TRUST) / max(1, len(names) - 1))

    def scores(texts: pa.Array) -> np.ndarray:
        sums = [np.zeros((0, len(names)))]
        for code, part in _features(texts):
            running = np.concatenate([np.zeros((1, len(names))), np.cumsum(table[code], 0, dtype=np.float64)])
            starts = np.minimum(part[:-1], len(code))
            sums.append(running[np.maximum(np.minimum(part[1:] - 2, len(code)), starts)] - running[starts])
        return np.concatenate(sums) * TEMPER

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = scores(batch.column(0))
            again = np.flatnonzero(~(score > 0).any(1))
            texts = pc.utf8_trim_whitespace(batch.column(0).take(pa.array(again)).fill_null(""))
            score[again] = scores(pc.utf8_trim_whitespace(pc.replace_substring_regex(texts, SIGNS, " ")))
            best = score.max(1, initial=-np.inf)
            # Letters speak against a language as strongly as a declaration speaks for it.
            silent = (best <= 0) & (best > np.log(1 - TRUST) - np.log(TRUST))
            silent[again] &= pc.not_equal(texts, "").to_numpy(zero_copy_only=False)
            score[silent] = 0
            said = np.array([place.get(x, -1) for x in batch.column(1).to_pylist()], np.int64)
            rows = np.flatnonzero(said >= 0)
            score[rows] += other
            score[rows, said[rows]] += np.log(TRUST) - other
            by_suffix, by_host = (pc.not_equal(batch.column(k), "").to_numpy(zero_copy_only=False) for k in (4, 3))
            other_vote = np.where(silent & by_suffix, BY_SUFFIX, np.where(silent & by_host, BY_HOST, NOTHING))
            vote = np.where((best > 0) | silent & (said >= 0), score.argmax(1) if names else NOTHING, other_vote)
            yield pa.record_batch([*batch.columns[2:], _lists(score), pa.array(vote)],
                                  [*batch.schema.names[2:], "evidence", "vote"])
    return run


def _lists(values: np.ndarray) -> pa.Array:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.reshape(-1)))


def _fused(names: list[str], overall: np.ndarray, least: float):
    """Posterior of each document from its evidence and its smoothed host prior."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score, by_suffix, by_host = (
                batch.column(k).flatten().to_numpy().reshape(batch.num_rows, len(names)) for k in (1, 3, 4))
            vote = batch.column(2).to_numpy()
            own = vote[:, None] == np.arange(len(names))
            prior = overall
            for counts in (by_suffix - own, by_host - own):
                prior = (counts + PRIOR_DOCUMENTS * prior) / (counts.sum(1, keepdims=True) + PRIOR_DOCUMENTS)
            total = score + np.log(prior)
            known = (vote >= 0) | (vote >= BY_HOST) & by_host.any(1) | (vote == BY_SUFFIX) & by_suffix.any(1)
            best = total.argmax(1) if names else vote
            sure = np.where(known, 1 / np.exp(total - total.max(1, initial=-np.inf, keepdims=True)).sum(1), 0.0) \
                if names else np.zeros(batch.num_rows)
            language = [names[k] if x else UNKNOWN for k, x in zip(best.tolist(), known.tolist())]
            yield pa.record_batch(
                [batch.column(0), pa.array(language, pa.string()), pa.array(sure), pa.array(known & (sure >= least))],
                ["id", "language", "probability", "accepted"])
    return run
