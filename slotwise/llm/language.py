"""Language identification with a small convolutional network on bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8
bytes; each filter keeps its largest response, and a softmax over those names
the language.  A filter on one-hot bytes is a sum of table rows, so no
multiplication is needed before the softmax.  The network is trained in numpy
on a bounded sample and applied to all windows of every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.training import is_held_out, with_ids_of, with_text_ids

WINDOW = 256
WIDTHS = (2, 3, 4)
BLOCK = 64  # windows per step: keeps the responses in the processor's cache
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    filters: list[np.ndarray]  # one table per width: (width, 256, filters)
    weights: np.ndarray
    bias: np.ndarray


def windows_of(text: str) -> np.ndarray:
    """All bytes of a text in rows of ``WINDOW``, the last one filled with zeros."""
    raw = text.lower().encode("utf-8", "replace")
    rows = -(-len(raw) // WINDOW)
    return np.frombuffer(raw.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


def pooled(x: np.ndarray, filters: list[np.ndarray], where: bool = False):
    """Each filter's largest response in each window, and where it was."""
    top, at = [], []
    for table in filters:
        width = len(table)
        length = x.shape[1] - width + 1
        out = table[0][x[:, :length]]
        for j in range(1, width):
            out += table[j][x[:, j:j + length]]
        if where:
            at.append(out.argmax(axis=1))
        top.append(out.max(axis=1))
    top = np.maximum(np.concatenate(top, axis=1), 0)
    return (top, np.concatenate(at, axis=1)) if where else top


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train_network(x: np.ndarray, y: np.ndarray, languages: list[str], filters: int = 16, epochs: int = 4,
                  rate: float = 0.02, batch: int = 64) -> LanguageModel:
    """Gradient descent (Adagrad) on windows ``x`` with class numbers ``y``."""
    rng = np.random.default_rng(7)
    tables = [rng.normal(0, 0.1, (w, 256, filters)).astype(np.float32) for w in WIDTHS]
    weights = rng.normal(0, 0.1, (filters * len(WIDTHS), len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    past = [np.full_like(t, 1e-3) for t in (*tables, weights, bias)]

    def step(value, grad, seen):
        seen += grad * grad
        value -= rate * grad / np.sqrt(seen)

    for _ in range(epochs):
        order = rng.permutation(len(x))
        for k in range(0, len(x), batch):
            xs, ys = x[order[k:k + batch]], y[order[k:k + batch]]
            top, at = pooled(xs, tables, where=True)
            error = softmax(top @ weights + bias)
            error[np.arange(len(ys)), ys] -= 1
            error /= len(ys)
            back = (error @ weights.T) * (top > 0)
            step(weights, top.T @ error, past[-2])
            step(bias, error.sum(axis=0), past[-1])
            rows, cols = np.arange(len(ys))[:, None], np.arange(filters)[None, :]
            for i, table in enumerate(tables):  # only the byte positions that won the pooling learn
                part = slice(i * filters, (i + 1) * filters)
                grad = np.zeros_like(table)
                for j in range(len(table)):
                    np.add.at(grad[j], (xs[rows, at[:, part] + j], cols), back[:, part])
                step(table, grad, past[i])
    return LanguageModel(languages, tables, weights, bias)


def fit_language(docs: DataFrame, per_language: int = 600, windows: int = 3, rows: int = 120_000) -> LanguageModel | None:
    """Learn every language from about ``per_language`` documents, or fewer if there
    are so many languages that this would be more than ``rows``; ``windows`` windows
    of each.  None if no document has a language."""
    known = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null").where(~is_held_out(F.col("doc_id")))
    counts = known.groupBy("lang").count().orderBy("lang").collect()
    if not counts:
        return None
    per_language = min(per_language, -(-rows // len(counts)))
    share = F.create_map(*[F.lit(v) for r in counts for v in (r["lang"], min(1.0, per_language / r["count"]))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) / 1e6
    drawn = known.where(draw < F.element_at(share, F.col("lang")))
    languages = sorted(r["lang"] for r in counts)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, lang in zip(batch["text"], batch["lang"]):
                if LETTER.search(text):
                    all_windows = windows_of(text)
                    for k in np.linspace(0, len(all_windows) - 1, min(windows, len(all_windows))).astype(int):
                        out.append((lang, all_windows[k].tobytes()))
            yield pd.DataFrame(out, columns=["lang", "bytes"])

    sample = drawn.mapInPandas(cut, "lang string, bytes binary").toPandas().sort_values(["lang", "bytes"])
    if sample.empty:
        return None
    x = np.frombuffer(b"".join(sample["bytes"]), np.uint8).reshape(-1, WINDOW)
    return train_network(x, np.searchsorted(languages, sample["lang"].to_numpy(str)), languages)


def identify(texts: list[str | None], model: LanguageModel) -> list[tuple[str, float]]:
    """The language of each text and its probability, averaged over all of the
    text's windows, weighted by their filled bytes."""
    out, parts, owners = [(UNKNOWN, 0.0)] * len(texts), [], []
    for i, text in enumerate(texts):
        if text is not None and LETTER.search(text):
            parts.append(windows_of(text))
            owners.append(np.full(len(parts[-1]), i))
    if not parts:
        return out
    x, owner = np.concatenate(parts), np.concatenate(owners)
    chance = np.concatenate([softmax(pooled(x[k:k + BLOCK], model.filters) @ model.weights + model.bias)
                             for k in range(0, len(x), BLOCK)])
    filled = np.count_nonzero(x, axis=1)[:, None] + 1
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    mean = np.add.reduceat(chance * filled, starts) / np.add.reduceat(filled, starts)
    for i, k, p in zip(owner[starts], mean.argmax(axis=1), mean.max(axis=1)):
        out[i] = (model.languages[k], float(min(1.0, p)))
    return out


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``.  Texts that are
    null or have no letter, and all texts if there is no model, are ``und``
    with score 0."""
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.iloc[k:k + 500]
                found = identify(list(part["text"]), model) if model else [(UNKNOWN, 0.0)] * len(part)
                yield part[["doc_id"]].assign(lang_pred=[f[0] for f in found], score=[f[1] for f in found])

    rows = with_text_ids(docs.select("doc_id", "text"))
    return with_ids_of(rows.mapInPandas(apply, "doc_id string, lang_pred string, score double"), docs)
