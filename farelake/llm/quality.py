"""Quality scores learnt from preferences between pairs of documents.

In the Bradley-Terry model the better document of a pair wins with a chance that
depends on the difference of two scores.  A score is linear in measures of the whole
text, so its weights follow from a logistic loss on feature differences.  The cut
between good and poor is a quantile of the scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.shingles import BLANK, word_hashes
from farelake.llm.storage import others
from farelake.llm.text_bytes import text_blocks
from farelake.session import cut_lineage


def _kind(*chars: str) -> np.ndarray:
    table = np.zeros(256, np.float32)
    table[[ord(c) for c in "".join(chars)]] = 1
    return table


UPPER = _kind("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGIT = _kind("0123456789")
STOP = _kind(".,;:?'")
MARK = _kind("!\"#$%&()*+-/<=>@[\\]^_`{|}~")
FEATURES = ("upper", "digits", "stops", "marks", "doubled_marks", "blanks", "repeated_next",
            "repeated_words", "repeated_pairs", "word_length", "length")
LEAST_SCALE = 1e-3  # added to a measure's deviation
RIVALS, GROUP_TEXTS = 32, 2048
RANKS = 1_000_000  # the cut is exact up to so many documents, and within one part in so many beyond


def measures(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text; shares enter by their square roots."""
    out = np.zeros((len(texts), len(FEATURES)))
    for row, data, bounds in text_blocks(texts):
        n = len(bounds) - 1
        size = np.maximum(np.diff(bounds), 1)
        total = lambda values: np.diff(np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))[bounds])
        words, first = word_hashes(data, bounds)
        counts = np.maximum(np.diff(first), 1)
        text = np.repeat(np.arange(n), np.diff(first))

        def repeats(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
            """How many of a text's values occurred in it before."""
            order = np.lexsort((hashes, owner))
            same = (np.diff(hashes[order]) == 0) & (np.diff(owner[order]) == 0)
            return np.bincount(owner[order][1:][same], minlength=n)

        together = text[1:] == text[:-1]
        pairs = (words[1:] * np.uint64(3) + words[:-1])[together]
        marks = MARK[data]
        doubled = np.zeros(len(data), np.float32)
        doubled[1:] = marks[1:] * marks[:-1]
        next_same = np.bincount(text[1:][together & (words[1:] == words[:-1])], minlength=n)
        shares = np.column_stack([
            total(UPPER[data]) / size, total(DIGIT[data]) / size, total(STOP[data]) / size,
            total(marks) / size, total(doubled) / size, total(BLANK[data]) / size,
            next_same / counts, repeats(words, text) / counts,
            repeats(pairs, text[1:][together]) / counts])
        out[row:row + n, :-2] = np.sqrt(np.clip(shares, 0, None))
        out[row:row + n, -2] = np.log1p(size / counts)
        out[row:row + n, -1] = np.log1p(np.diff(bounds))
    return out


@dataclass
class QualityModel:
    """Weights over scaled measures, and where and how steeply scores are cut."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    slope: float

    def strength_of(self, measured: np.ndarray) -> np.ndarray:
        """Bradley-Terry scores by measures: a text with a higher one is preferred."""
        return _expanded((measured - self.centre) / self.scale) @ self.weights

    def score(self, texts: pa.Array, at_cut: float = 0.7) -> np.ndarray:
        """Scores from 0 to 1; a text at the cut gets ``at_cut``."""
        z = self.slope * (self.strength_of(measures(texts)) - self.cut) + np.log(at_cut / (1 - at_cut))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _expanded(x: np.ndarray) -> np.ndarray:
    """Measures, their squares, and their excess over one deviation."""
    x = np.clip(x, -8, 8)
    return np.column_stack([x, x ** 2 / 4, np.maximum(x - 1, 0)])


def _pair_sums(groups: Iterable[tuple[np.ndarray, np.ndarray]], w: np.ndarray) -> np.ndarray:
    """Loss, slope and curvature at weights ``w``, summed over every pair of a good and a
    poor text of each group, and the number of pairs."""
    out = np.zeros(2 + len(w) + len(w) ** 2)
    for a, b in groups:
        ahead = np.clip((a @ w)[:, None] - b @ w, -30, 30)
        lost = 1 / (1 + np.exp(ahead))
        bend = lost * (1 - lost)
        mixed = a.T @ bend @ b
        curve = a.T * bend.sum(1) @ a + b.T * bend.sum(0) @ b - mixed - mixed.T
        out += np.concatenate(([ahead.size, np.log1p(np.exp(-ahead)).sum()],
                               lost.sum(0) @ b - lost.sum(1) @ a, curve.ravel()))
    return out


def _fit_weights(sums: Callable[[np.ndarray], np.ndarray], penalty: float, most_steps: int = 50) -> np.ndarray:
    """Newton's method for the mean loss of all pairs; a step that makes it worse is halved."""
    width = 3 * len(FEATURES)
    w, step, least = np.zeros(width), np.zeros(width), np.inf
    for _ in range(most_steps):
        there = w + step
        pairs, *rest = sums(there)
        rest = np.array(rest) / pairs
        loss = rest[0] + penalty / 2 * there @ there
        if loss > least:
            step = step / 2
            continue
        w, least = there, loss
        slope = rest[1:1 + width] + penalty * w
        step = -np.linalg.solve(rest[1 + width:].reshape(width, width) + penalty * np.eye(width), slope)
        if -slope @ step < 1e-7:
            break
    return w


def _undecided() -> QualityModel:
    width = len(FEATURES)
    return QualityModel(np.zeros(width), np.ones(width), np.zeros(3 * width), 0.0, 1.0)


def fit_quality(good: pa.Array, poor: pa.Array, poor_share: float, penalty: float = 1e-4) -> QualityModel:
    """Fit on every pair of a good and a poor text, for a few texts at hand.

    The cut is the ``poor_share`` quantile of the scores, good and poor texts counted by
    their shares.  Without examples of both kinds every text scores at the cut.
    """
    if not len(good) or not len(poor):
        return _undecided()
    a, b = measures(good), measures(poor)
    centre, scale = a.mean(0), a.std(0) + LEAST_SCALE
    a, b = _expanded((a - centre) / scale), _expanded((b - centre) / scale)
    w = _fit_weights(lambda w: _pair_sums([(a, b)], w), penalty)
    scores = np.concatenate((a @ w, b @ w))
    order = np.argsort(scores)
    mass = np.repeat([(1 - poor_share) / len(a), poor_share / len(b)], [len(a), len(b)])[order]
    at = min(int(np.searchsorted(np.cumsum(mass), poor_share)), len(scores) - 2)
    return QualityModel(centre, scale, w, float(scores[order][at:at + 2].mean()), 1.0)


def _rival_groups(measured: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Deal all texts into groups by their ids, each with texts of both kinds.

    A group has about ``RIVALS`` texts of the rarer kind (all, if fewer) and at most about
    ``GROUP_TEXTS`` of the other; where that takes more groups, the rarer texts join several.
    """
    rare = min(counts, key=lambda kind: (counts[kind], kind))
    parts = max(1, counts[rare] // RIVALS)
    shares = -(-counts[1 - rare] // (parts * GROUP_TEXTS))
    own = F.array(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(shares)))
    every = F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))
    dealt = measured.select("quality", "measures", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"),
                            F.explode(F.when(F.col("quality") == rare, every).otherwise(own)).alias("share"))
    of_kind = lambda kind: F.flatten(F.collect_list(F.when(F.col("quality") == kind, F.col("measures"))))
    return dealt.groupBy("part", "share").agg(of_kind(1).alias("good"), of_kind(0).alias("poor")).drop("part", "share")


def quality_model(docs: DataFrame, labels: DataFrame, penalty: float = 1e-4) -> QualityModel:
    """Fit on every labelled document with a text.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); other values are left out.  Each
    document is compared with some of the other kind (see ``_rival_groups``).  The cut
    leaves as many of all these documents below it as are poor.  Without documents of both
    kinds every text scores at the cut.

    Texts are measured where they are read; only their measures are shuffled.
    """
    @F.pandas_udf("array<double>")
    def measured_text(texts):
        import pandas as pd
        return pd.Series(list(measures(pa.array(texts, pa.string()))))

    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    measured = cut_lineage(docs.where(F.col("text").isNotNull())
                           .select("doc_id", measured_text("text").alias("measures")).join(known, "doc_id"))
    each = [F.col("measures")[i] for i in range(len(FEATURES))]
    kinds = {r.quality: r for r in measured.groupBy("quality").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(x) for x in each]).alias("mean"),
        F.array(*[F.stddev_pop(x) for x in each]).alias("deviation")).collect()}
    if len(kinds) < 2:
        return _undecided()
    centre, scale = np.array(kinds[1].mean), np.array(kinds[1].deviation) + LEAST_SCALE
    groups = cut_lineage(_rival_groups(measured, {kind: r.n for kind, r in kinds.items()}))

    def sums(w: np.ndarray) -> np.ndarray:
        def of_task(batches):
            rows = lambda x: _expanded((np.asarray(x.values).reshape(-1, len(FEATURES)) - centre) / scale)
            total = _pair_sums(((rows(good), rows(poor)) for batch in batches
                                for good, poor in zip(batch.column("good"), batch.column("poor"))), w)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

        cells = groups.mapInArrow(of_task, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
        return np.array([r.value for r in sorted(cells.collect())])

    model = QualityModel(centre, scale, _fit_weights(sums, penalty), 0.0, 1.0)

    @F.pandas_udf("double")
    def strength(rows):
        import pandas as pd
        return pd.Series(model.strength_of(np.stack(rows)) if len(rows) else [], dtype="float64")

    n, poor = kinds[0].n + kinds[1].n, kinds[0].n
    ends = measured.select(strength("measures").alias("strength")).agg(F.percentile_approx(
        "strength", [(poor - 0.5) / n, (poor + 0.5) / n], RANKS)).first()[0]
    return replace(model, cut=float(np.mean(ends)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1; good from 0.7 on).

    Reads whole texts; a null text counts as an empty one.  An input column named
    ``quality_score`` is replaced.  An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def graded(texts):
        import pandas as pd
        return pd.Series(shared.value.score(pa.array(texts, pa.string(), from_pandas=True)))

    return docs.select(*[F.col(f"`{c}`") for c in others(docs, "quality_score")],
                       graded("text").alias("quality_score"))
