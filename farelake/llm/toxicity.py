"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its hashed byte n-grams.  Each n-gram's feature value is the
log ratio of its counts in toxic and clean training texts, and a logistic model
weighs these values.  Only n-grams whose ratio stands out from chance take part,
so long clean texts gather no noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.samples import labelled_texts
from farelake.llm.shingles import CODES, PLACES
from farelake.llm.storage import others
from farelake.llm.text_bytes import text_blocks

SIZES = (4, 5, 6)
BITS = 20


def ngrams(data: np.ndarray) -> Iterator[np.ndarray]:
    """Hashed n-grams starting at every byte, for each size; A-Z count as a-z."""
    codes = CODES[data]
    total = np.zeros(len(data), np.uint64)
    for k in range(max(SIZES)):
        if k >= len(data):
            return
        total = total[:len(data) - k] + codes[k:] * PLACES[k]
        if k + 1 in SIZES:
            yield ((total ^ (total >> np.uint64(29))) * PLACES[20] >> np.uint64(64 - BITS)).astype(np.int32)


def _features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text."""
    for _, data, bounds in text_blocks(texts):
        for a, b in zip(bounds[:-1], bounds[1:]):
            grams = list(ngrams(data[a:b]))
            yield np.unique(np.concatenate(grams)) if grams else np.zeros(0, np.int32)


def _counts(texts: pa.Array) -> np.ndarray:
    """How many texts hold each n-gram."""
    counts = np.zeros(1 << BITS)
    for grams in _features(texts):
        counts[grams] += 1
    return counts


@dataclass
class ToxicityModel:
    """A weight for each hashed n-gram (most are 0) and a bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Chance of the toxic label for each whole text."""
        sums = np.zeros(len(texts))
        for row, data, bounds in text_blocks(texts):
            seen = []
            for grams in ngrams(data):
                at = np.flatnonzero(self.weights[grams])
                text = np.searchsorted(bounds, at, "right") - 1
                width = len(data) - len(grams) + 1
                inside = at + width <= bounds[text + 1]
                seen.append((text[inside].astype(np.int64) << BITS) | grams[at[inside]])
            seen = np.unique(np.concatenate(seen)) if seen else np.zeros(0, np.int64)
            sums[row:row + len(bounds) - 1] = np.bincount(
                seen >> BITS, self.weights[seen & ((1 << BITS) - 1)], len(bounds) - 1)
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30)))


def fit_toxicity(clean: pa.Array, toxic: pa.Array, toxic_share: float | None = None,
                 least_z: float = 5.0, penalty: float = 1.0, steps: int = 150) -> ToxicityModel:
    """Fit on clean and toxic texts.

    ``least_z`` is how many standard errors an n-gram's shares of the toxic and the clean
    texts must lie apart.
    ``toxic_share`` is the share of toxic documents among all labelled ones, where the
    sample holds another.  Without examples of both kinds every score is 0.5 or less.
    """
    size = 1 << BITS
    if not len(clean) or not len(toxic):
        return ToxicityModel(np.zeros(size, np.float32), -1.0)
    n, m = len(clean), len(toxic)
    q, p = _counts(clean) + 0.5, _counts(toxic) + 0.5
    ratio = np.log(p / (m + 1)) - np.log(q / (n + 1))
    pooled = (p + q) / (n + m + 2)
    error = np.sqrt(pooled * (1 - pooled) * (1 / (n + 1) + 1 / (m + 1)))
    chosen = (np.abs(p / (m + 1) - q / (n + 1)) >= least_z * error) & (p + q >= 4)
    if not chosen.any():
        return ToxicityModel(np.zeros(size, np.float32), -1.0)

    index = np.cumsum(chosen) - 1
    known = [index[grams[chosen[grams]]] for texts in (clean, toxic) for grams in _features(texts)]
    grams, rows = np.concatenate(known), np.repeat(np.arange(n + m), [len(k) for k in known])
    scale = ratio[chosen]
    label = np.repeat([0.0, 1.0], [n, m])
    share = toxic_share or m / (n + m)
    weight = np.where(label, share / m, (1 - share) / n) * (n + m)

    w, bias = np.zeros(len(scale)), float(np.log(share / (1 - share)))
    values = scale[grams]
    probe = np.ones(len(scale))
    steepest = 1e-9  # greatest curvature of the loss, by power iteration
    for _ in range(20):
        reach = np.bincount(rows, probe[grams] * values, n + m)
        probe = np.bincount(grams, (weight * reach)[rows] * values, len(scale))
        steepest = max(float(np.sqrt((probe ** 2).sum())), 1e-9)
        probe /= steepest
    rate = 0.5 / (0.25 * steepest + penalty)
    momentum, previous = w.copy(), w.copy()
    for step in range(steps):
        margin = np.bincount(rows, momentum[grams] * values, n + m) + bias
        slope = weight * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label)
        w = momentum - rate * (np.bincount(grams, slope[rows] * values, len(scale)) + penalty * momentum)
        bias -= 2 * slope.sum() / weight.sum()
        momentum, previous = w + step / (step + 3) * (w - previous), w
    weights = np.zeros(size, np.float32)
    weights[chosen] = w * scale
    return ToxicityModel(weights, bias)


def toxicity_model(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> ToxicityModel:
    """Fit on up to ``per_class`` labelled documents of each kind.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other values are left out.
    """
    known = (labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    counts = dict(known.groupBy("toxic").count().collect())
    texts = labelled_texts(docs, "toxic", per_class, known)
    none = pa.array([], pa.string())
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit_toxicity(texts.get(0, none), texts.get(1, none), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the chance of the toxic label (0 to 1).

    Reads whole texts; null and empty ones get the score of a text without any known
    n-gram.  An input column named ``toxicity`` is replaced.  An empty table gives an
    empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def chance(texts):
        import pandas as pd
        return pd.Series(shared.value.score(pa.array(texts, pa.string(), from_pandas=True)))

    return docs.select(*[F.col(f"`{c}`") for c in others(docs, "toxicity")],
                       chance("text").alias("toxicity"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more; same columns."""
    scored = score_toxicity(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored.where(F.col("toxicity") < threshold).select("doc.*")
