"""Quality classification by voting among labelled neighbours.

A text becomes a row of term counts, where the terms describe how it is
written: pairs of neighbouring character kinds, and repeated words and lines.
Latent semantic analysis of a bounded labelled sample turns such rows into
short vectors.  Each text's nearest labelled vectors by cosine vote with their
labels, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.training import labelled_sample, with_ids_of, with_text_ids

# Kinds of bytes: each mark and white space byte is its own kind; letters fall
# into vowels and consonants of either case, digits and bytes beyond ASCII.
KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate([b"\x00", b"aeiou", b"bcdfghjklmnpqrstvwxyz", b"AEIOU", b"BCDFGHJKLMNPQRSTVWXYZ", b"0123456789",
                                bytes(range(128, 256)), *(bytes([c]) for c in b" \n\t.,;:!?'\"-()[]{}<>/\\|#*%&$@+=_~^`")]):
    KINDS[list(_bytes)] = _kind
N_KINDS = int(KINDS.max()) + 1
REPEATED_WORD, REPEATED_LINE, TERMS = N_KINDS**2, N_KINDS**2 + 1, N_KINDS**2 + 2
BLOCK = 512


@dataclass(frozen=True)
class QualityModel:
    weight: np.ndarray  # of each term
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # of the labelled texts, unit length
    labels: np.ndarray
    prior: float


def term_counts(texts: list[str | None]) -> np.ndarray:
    """Relative frequencies of all terms, a row for each text."""
    out = np.zeros((len(texts), TERMS), np.float32)
    for row, text in zip(out, texts):
        if not text:
            continue
        kinds = KINDS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
        row[:N_KINDS**2] = np.bincount(kinds[:-1] * N_KINDS + kinds[1:], minlength=N_KINDS**2)
        row /= max(1, len(kinds) - 1)
        words, lines = text.split(), text.split("\n")
        row[REPEATED_WORD] = sum(map(str.__eq__, words, words[1:])) / max(1, len(words))
        row[REPEATED_LINE] = 1 - len(set(lines)) / len(lines)
    return out


def project(counts: np.ndarray, weight: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Unit vectors in the latent space; a text without terms has a zero vector."""
    v = (np.sqrt(counts) * weight) @ axes
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 4000, dimensions: int = 48) -> QualityModel | None:
    """Latent vectors of at most ``rows`` labelled documents, which bounds what
    is sent to the workers.  None if there is no labelled document."""
    sample = labelled_sample(docs, labels, "quality", rows)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", "label"]].assign(terms=[c.tobytes() for c in term_counts(list(batch["text"]))])

    kind = sample.schema["doc_id"].dataType.simpleString()
    known = sample.mapInPandas(count, f"doc_id {kind}, label double, terms binary").toPandas().sort_values("doc_id")
    if known.empty:
        return None
    counts = np.frombuffer(b"".join(known["terms"]), np.float32).reshape(-1, TERMS)
    weight = (np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))) + 1).astype(np.float32)
    scaled = np.sqrt(counts) * weight
    values, axes = np.linalg.eigh((scaled.T @ scaled).astype(np.float64))  # the right singular vectors
    axes = axes[:, np.argsort(values)[::-1][:dimensions]].astype(np.float32)
    labels = known["label"].to_numpy(np.float32)
    return QualityModel(weight, axes, project(counts, weight, axes), labels, float(labels.mean()))


def vote(vectors: np.ndarray, model: QualityModel, neighbours: int, sharpness: float) -> np.ndarray:
    """Share of label 1 among the nearest labelled vectors, by exact cosine."""
    out = np.empty(len(vectors))
    k = min(neighbours, len(model.labels))
    for at in range(0, len(vectors), BLOCK):
        near = vectors[at:at + BLOCK] @ model.vectors.T
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6) ** sharpness
        out[at:at + BLOCK] = (weight * model.labels[best]).sum(axis=1) / weight.sum(axis=1)
    return np.clip(out, 0, 1)


def score_quality(docs: DataFrame, model: QualityModel | None, neighbours: int = 15, sharpness: float = 8.0) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``, from its whole text.
    Empty and null texts have no neighbours and get the labels' mean; without
    a model every score is 0."""
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at:at + BLOCK]
                if model is None:
                    yield part[["doc_id"]].assign(score=0.0)
                    continue
                counts = term_counts(list(part["text"]))
                scores = vote(project(counts, model.weight, model.axes), model, neighbours, sharpness)
                yield part[["doc_id"]].assign(score=np.where(counts.any(axis=1), scores, model.prior))

    rows = with_text_ids(docs.select("doc_id", "text"))
    return with_ids_of(rows.mapInPandas(apply, "doc_id string, score double"), docs)
