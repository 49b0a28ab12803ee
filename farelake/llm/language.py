"""Language identification by a convolutional network over bytes.

Texts are cut into windows of equal length.  Each byte becomes a short learnt
vector, filters of several widths slide over the window, each filter's largest
response is kept, and a softmax layer turns these into language chances.  A text's
chances are the means over all its windows, weighted by their bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.samples import labelled_texts
from farelake.llm.storage import others
from farelake.llm.text_bytes import text_blocks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
DEPTH = 4
BATCH = 256


def windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of each text, zero-filled at the end; their texts and sizes."""
    size = np.diff(bounds)
    count = -(-size // WINDOW)
    text = np.repeat(np.arange(len(size)), count)
    part = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    start = bounds[text] + part * WINDOW
    used = np.minimum(WINDOW, bounds[text + 1] - start)
    at = start[:, None] + np.arange(WINDOW)
    inside = np.arange(WINDOW) < used[:, None]
    return np.where(inside, np.append(data, 0)[np.minimum(at, len(data))], 0).astype(np.uint8), text, used


@dataclass
class LanguageModel:
    """The network's parameters and the languages it tells apart."""

    languages: list[str]
    parameters: dict[str, np.ndarray]

    def forward(self, batch: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """Language chances of each window."""
        p = self.parameters
        vectors = p["bytes"][batch]
        pooled = []
        for width in WIDTHS:
            seen = np.lib.stride_tricks.sliding_window_view(vectors, width, 1)
            seen = np.ascontiguousarray(seen).reshape(-1, DEPTH * width)
            response = (seen @ p[f"filters{width}"]).reshape(len(batch), -1, FILTERS)
            best = response.argmax(1) if trace is not None else None
            pooled.append(response.max(1))
            if trace is not None:
                trace[width] = seen.reshape(len(batch), -1, DEPTH * width), best
        hidden = np.maximum(np.concatenate(pooled, 1) + p["shift"], 0)
        if trace is not None:
            trace["hidden"] = hidden
        scores = hidden @ p["out"] + p["bias"]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Language chances of each whole text; rows of zeros for empty ones."""
        out = np.zeros((len(texts), len(self.languages)))
        for row, data, bounds in text_blocks(texts, 1 << 20):
            batch, text, used = windows(data, bounds)
            chances = [self.forward(batch[i:i + BATCH]) for i in range(0, len(batch), BATCH)]
            if chances:
                weighted = np.concatenate(chances) * used[:, None]
                for k in range(len(self.languages)):
                    out[row:row + len(bounds) - 1, k] = np.bincount(
                        text, weighted[:, k], len(bounds) - 1)
        return out / np.maximum(out.sum(1, keepdims=True), 1e-12)


def fit_language(samples: dict[str, pa.Array], steps: int = 700, rate: float = 0.01,
                 batch: int = 64) -> LanguageModel:
    """Train on windows of the sampled texts, each language drawn equally often."""
    names = sorted(samples)
    random = np.random.default_rng(11)
    pools = []
    for name in names:
        parts = [windows(data, bounds)[0] for _, data, bounds in text_blocks(samples[name])]
        pools.append(np.concatenate(parts) if parts else np.zeros((1, WINDOW), np.uint8))
    draw = lambda *shape: random.normal(0, 1, shape).astype(np.float32)
    p = {"bytes": draw(256, DEPTH) * 0.5, "shift": np.zeros(len(WIDTHS) * FILTERS, np.float32),
         "out": draw(len(WIDTHS) * FILTERS, len(names)) * 0.2,
         "bias": np.zeros(len(names), np.float32)}
    for width in WIDTHS:
        p[f"filters{width}"] = draw(DEPTH * width, FILTERS) / np.float32(np.sqrt(DEPTH * width))
    model = LanguageModel(names, p)
    mean = {k: np.zeros_like(v) for k, v in p.items()}
    square = {k: np.zeros_like(v) for k, v in p.items()}
    for step in range(1, steps + 1 if len(names) > 1 else 1):
        label = random.integers(0, len(names), batch)
        rows = np.stack([pools[k][random.integers(0, len(pools[k]))] for k in label])
        trace: dict = {}
        error = model.forward(rows, trace)
        error[np.arange(batch), label] -= 1
        error = (error / batch).astype(np.float32)
        grad = {"out": trace["hidden"].T @ error, "bias": error.sum(0), "bytes": np.zeros_like(p["bytes"])}
        back = (error @ p["out"].T) * (trace["hidden"] > 0)
        grad["shift"] = back.sum(0)
        for i, width in enumerate(WIDTHS):
            seen, best = trace[width]
            part = back[:, i * FILTERS:(i + 1) * FILTERS]
            chosen = np.take_along_axis(seen, best[:, :, None], 1)
            grad[f"filters{width}"] = np.einsum("nf,nfd->df", part, chosen)
            lower = np.einsum("nf,df->nfd", part, p[f"filters{width}"]).reshape(batch, FILTERS, DEPTH, width)
            at = best[:, :, None] + np.arange(width)
            np.add.at(grad["bytes"], np.take_along_axis(rows, at.reshape(batch, -1), 1)
                      .reshape(at.shape), lower.transpose(0, 1, 3, 2))
        for k, g in grad.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            p[k] -= np.float32(rate * (1 - step / (steps + 1)) / (1 - 0.9 ** step)) * mean[k] / (
                np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6).astype(np.float32)
    return model


def language_model(docs: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Fit on up to ``per_language`` whole texts of each value of ``lang``."""
    return fit_language(labelled_texts(docs, "lang", per_language))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and its chance ``lang_score`` (0 to 1).

    Every byte of a text counts.  A text that is null or has no letter is ``und`` with
    score 0, as is every text if the model knows no language.  Input columns with these
    names are replaced.  An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, lang_score double")
    def named(texts):
        import pandas as pd
        model = shared.value
        chances = model.predict(pa.array(texts, pa.string(), from_pandas=True))
        best = chances.argmax(1) if model.languages else np.zeros(len(texts), int)
        known = [*model.languages, "und"]
        return pd.DataFrame({"lang_pred": [known[k] for k in best],
                             "lang_score": chances.max(1) if model.languages else 0.0})

    letters = F.coalesce(F.col("text"), F.lit("")).rlike(r"\p{L}")
    return (docs.select(*[F.col(f"`{c}`") for c in others(docs, "lang_pred", "lang_score")],
                        named("text").alias("_named"), letters.alias("_letters"))
            .select(*[F.col(f"`{c}`") for c in others(docs, "lang_pred", "lang_score")],
                    F.when(F.col("_letters"), F.col("_named.lang_pred")).otherwise("und").alias("lang_pred"),
                    F.when(F.col("_letters"), F.col("_named.lang_score")).otherwise(0.0)
                    .alias("lang_score")))
