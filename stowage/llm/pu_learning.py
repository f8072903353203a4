"""Text classifiers learned from trusted positives and unlabelled text.

The loss is the non-negative unbiased risk: positives stand for themselves, and
the negatives' share of the risk is that of unlabelled text less what positives,
at their estimated share of it, account for.  That share of risk can't be below
zero; where it falls below, a step undoes it instead, which stops the model from
fitting noise.

Texts become shares of character classes, repetition measures and the presence of
words that set positives apart.  All are computed from whole texts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.words import BLOCK_BYTES, blocks, hashed_words

BUCKETS = 1 << 20
Features = list[tuple[np.ndarray, np.ndarray]]
# Byte classes: white space, line ends, lower and upper case, digits, marks one by one, the rest.
_MARKS = b".,!?|#$%&*<>'\"-:;()/@=_"
_CLASS = np.full(256, len(_MARKS) + 6, dtype=np.int64)
_CLASS[:128] = len(_MARKS) + 5
_CLASS[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = 0
_CLASS[0x0A] = 1
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 2, 3, 4
for _i, _b in enumerate(_MARKS):
    _CLASS[_b] = 5 + _i
N_CLASSES = len(_MARKS) + 7
N_MEASURES = N_CLASSES + 5


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, its measures and the sorted distinct buckets of its lower-cased words."""
    for _, data, bounds in blocks(texts):
        sizes = np.diff(bounds)
        if len(sizes) == 1:  # maybe a very long text
            per_byte = sum(np.bincount(data[k:k + BLOCK_BYTES], minlength=256) for k in range(0, max(1, len(data)), BLOCK_BYTES))
            shares = (per_byte @ (_CLASS[:, None] == np.arange(N_CLASSES)))[None]
        else:
            rows = np.repeat(np.arange(len(sizes)), sizes)
            shares = np.bincount(rows * N_CLASSES + _CLASS[data], minlength=len(sizes) * N_CLASSES).reshape(-1, N_CLASSES)
        shares = np.sqrt(shares / np.maximum(sizes, 1)[:, None])
        words, counts = hashed_words(data, bounds)
        buckets = (words % np.uint64(BUCKETS)).astype(np.int32)
        end = 0
        for share, size, n in zip(shares, sizes.tolist(), counts.tolist(), strict=True):
            own, end = buckets[end:end + n], end + n
            distinct = np.unique(own)
            again = float(np.mean(own[1:] == own[:-1])) if n > 1 else 0.0
            more = [np.log1p(n) / 10, size / (n + 1) / 20, len(distinct) / (n + 1), np.sqrt(again), float(n == 0)]
            yield np.concatenate([share, more]).astype(np.float32), distinct


class Model(NamedTuple):
    """A linear model over measures and chosen words."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    words: np.ndarray
    word_weights: np.ndarray
    bias: float

    def logits(self, features: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Log odds of the positive class for texts given by ``text_features``."""
        out = []
        for measures, words in features:
            z = self.bias + float((measures - self.centre) / self.scale @ self.weights)
            if len(words) and len(self.words):
                at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
                z += float(self.word_weights[at[self.words[at] == words]].sum())
            out.append(z)
        return np.array(out, dtype=np.float64)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of the positive class for each text; null and empty texts are scored too."""
        return 1 / (1 + np.exp(-np.clip(self.logits(text_features(texts)), -30, 30)))


def _telling_words(positive: list[np.ndarray], unlabelled: list[np.ndarray], most: int) -> np.ndarray:
    """Up to ``most`` words whose share of texts differs most, in standard errors, between the two."""
    p = np.bincount(np.concatenate(positive), minlength=BUCKETS)
    u = np.bincount(np.concatenate(unlabelled), minlength=BUCKETS)
    n, m = len(positive), len(unlabelled)
    both = (p + u) / (n + m)
    apart = np.abs(p / n - u / m) / np.sqrt(np.maximum(both * (1 - both), 1e-12) * (1 / n + 1 / m))
    apart[p + u < 5] = 0
    best = np.argsort(-apart, kind="stable")[:most]
    return np.sort(best[apart[best] > 4]).astype(np.int32)


def class_prior(positive: np.ndarray, negative: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among unlabelled texts, from scores by a model that has seen none of them.

    The part of unlabelled texts above a score mixes the parts of both classes above it, which
    gives the share; it is read where the classes differ most.  Without negatives, unlabelled
    texts still hold at least the positives' part times the share above any score.  That bound
    is taken where it is lowest once sampling errors are allowed for.
    """
    levels = np.unique(positive)
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), levels) / len(scores)
    p, u = above(positive), above(unlabelled)
    if len(negative):
        n = above(negative)
        best = int(np.argmax(p - n))
        share = (u[best] - n[best]) / max(p[best] - n[best], 1e-9)
    else:
        error = np.sqrt(np.log(40) / 2) * (len(positive) ** -0.5 + len(unlabelled) ** -0.5)
        best = int(np.argmin((u + error) / p))
        share = u[best] / p[best]
    return float(np.clip(share, 0.5 / len(unlabelled), 1 - 0.5 / len(unlabelled)))


def fit(positive: Features, negative: Features, unlabelled: Features, known_prior: float = 0.5) -> Model:
    """A model whose scores pass one half where the classes part among unlabelled texts.

    Only positives and unlabelled texts are learned from.  The class prior is estimated: a first
    model learns from every other text, and its scores of the rest and of the negatives tell
    how many positives the unlabelled texts hold.  With fewer than two positives or
    unlabelled texts, the model knows only ``known_prior``.
    """
    if min(len(positive), len(unlabelled)) < 2:
        zero = np.zeros(N_MEASURES, dtype=np.float32)
        return Model(zero, zero + 1, zero, np.zeros(0, dtype=np.int32), np.zeros(0), float(np.log(known_prior / (1 - known_prior))))
    first = minimise(positive[::2], unlabelled[::2], 0.5)
    return minimise(positive, unlabelled, class_prior(first.logits(positive[1::2]), first.logits(negative), first.logits(unlabelled[1::2])))


def minimise(positive: Features, unlabelled: Features, prior: float,
             most_words: int = 300, steps: int = 600, rate: float = 0.04, decay: float = 1e-3) -> Model:
    """Minimise the non-negative unbiased risk by gradient steps over all sampled texts."""
    words = _telling_words([w for _, w in positive], [w for _, w in unlabelled], most_words)
    measures = np.stack([m for m, _ in [*positive, *unlabelled]]).astype(np.float64)
    centre, scale = measures.mean(0), measures.std(0) + 1e-3
    present = np.stack([np.isin(words, w, assume_unique=True) for _, w in [*positive, *unlabelled]]) if len(words) else np.zeros((len(measures), 0))
    x = np.hstack([(measures - centre) / scale, present, np.ones((len(measures), 1))]).astype(np.float32)
    xp, xu = x[:len(positive)], x[len(positive):]
    w, mean, square = np.zeros(x.shape[1], dtype=np.float32), 0.0, 0.0
    w[-1] = np.log(prior / (1 - prior))
    for t in range(1, steps + 1):
        zp, zu = np.clip(xp @ w, -30, 30), np.clip(xu @ w, -30, 30)
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        negative_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        negative_step = xu.T @ su / len(xu) - prior * (xp.T @ sp) / len(xp)
        step = prior * (xp.T @ (sp - 1)) / len(xp) + negative_step if negative_risk >= 0 else -negative_step
        step = step + decay * w * (np.arange(len(w)) < len(w) - 1)
        mean, square = 0.9 * mean + 0.1 * step, 0.999 * square + 0.001 * step * step
        w = (w - rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-8)).astype(np.float32)
    k = N_MEASURES
    return Model(centre, scale, w[:k], words, w[k:-1], float(w[-1]) - _border(xu @ w, prior))


def _border(scores: np.ndarray, prior: float) -> float:
    """Middle of the widest gap between unlabelled scores near the place where the prior parts the classes.

    Labelled positives score higher than unlabelled ones, since only they are learned as such;
    left at zero, the border would reject many of the latter.
    """
    ordered = np.sort(scores)
    at, around = len(ordered) * (1 - prior), max(2.0, 0.15 * len(ordered) * min(prior, 1 - prior))
    near = ordered[int(np.clip(at - around, 0, len(ordered) - 2)):int(at + around) + 1]
    widest = int(np.argmax(np.diff(near)))
    return float(near[widest] + near[widest + 1]) / 2


def _features(rows: DataFrame) -> dict[int, Features]:
    """Features of texts ``text, label``, by label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (measures, words), label in zip(text_features(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array([measures.tobytes()]), pa.array([words.tobytes()]), pa.array([label], pa.int32())],
                                                 ["measures", "words", "label"])

    found: dict[int, Features] = {}
    for m, w, label in zip(*rows.select("text", F.col("label").cast("int")).mapInArrow(run, "measures binary, words binary, label int").toArrow().columns, strict=True):
        found.setdefault(label.as_py(), []).append((np.frombuffer(m.as_py(), np.float32), np.frombuffer(w.as_py(), np.int32)))
    return found


def _sampled(rows: DataFrame, n: int, size: int) -> DataFrame:
    """About ``size`` of ``n`` rows, chosen by a hash of their identifier; all if there are fewer."""
    share = int(size / max(n, size) * (1 << 62))
    return rows if n <= size else rows.where(F.pmod(F.xxhash64("id", F.lit(7)), F.lit(1 << 62)) < F.lit(share))


def learn(docs: DataFrame, labels: DataFrame, size: int = 6000) -> Model:
    """A model from texts ``id, text`` and labels ``id, label`` (1, 0 or null).

    It is fitted on a sample of about ``size`` rows labelled 1 and twice ``size`` unlabelled
    texts; about ``size`` rows labelled 0 only help to estimate the class prior.
    """
    labels = labels.where("label in (0, 1)").select("id", F.col("label").cast("int").alias("label")).distinct()
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    ones, zeros = counts.get(1, 0), counts.get(0, 0)
    chosen = _sampled(labels.where("label = 1"), ones, size).unionByName(_sampled(labels.where("label = 0"), zeros, size))
    labelled = _features(docs.join(F.broadcast(chosen), "id"))
    unlabelled = _features(_sampled(docs.select("id", "text"), docs.count(), 2 * size).withColumn("label", F.lit(-1)))
    return fit(labelled.get(1, []), labelled.get(0, []), unlabelled.get(-1, []), (ones + 0.5) / (ones + zeros + 1))


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` of every row's whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(batch.column(1)))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def keep_positive(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores 0.5 or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(text_col)) >= 0.5))

    return docs.mapInArrow(run, docs.schema)
