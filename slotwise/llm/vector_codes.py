"""Product codes for embeddings: each part of a vector becomes the number of
its nearest codebook entry.

The codebooks are fitted by rounds of assignment and averaging in integers.
Between rounds every part keeps its few closest entries, a lower bound of the
distance to each of them, and one outer bound for all the others.  Entries move
little from round to round, so most parts keep their entry without a single
distance to another one; only parts whose bounds don't settle it are compared
again, exactly.  How many entries are kept adapts to how many were needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.session import materialize

LARGEST = 2 ** 22  # integer components are held to this size, so that squared distances fit 64 bits
CHUNK = 1000  # vectors compared at once
FAR = np.iinfo(np.uint16).max


def usable(vector: Column) -> Column:
    """The vector is there, and all of its components are finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, bad), F.lit(False))


def column_bytes(rows: np.ndarray) -> pa.Array:
    """A binary column with the bytes of each row of a matrix."""
    rows = np.ascontiguousarray(rows).reshape(len(rows), -1)
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(rows)])


def matrix(column: pa.Array, kind: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def integers(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """vectors x parts x width: floor(scale * component)."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat * scale), -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), parts, -1)


def keyed(values: np.ndarray, entries: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Squared distances with the entry's index in the low byte, so that the
    smallest key is the nearest entry, and the first one of several."""
    total = np.zeros(np.broadcast_shapes(values.shape[:-1], entries.shape[:-1]), np.int64)
    for w in range(values.shape[-1]):
        total += (values[..., w] - entries[..., w]) ** 2
    return total << 8 | index


def root(keys: np.ndarray) -> np.ndarray:
    """Distances rounded down to 16 bits: a lower bound that stays one."""
    return np.minimum(np.floor(np.sqrt(keys >> 8)), FAR).astype(np.int64)


class Nearest:
    """The nearest entry of every part, with the bounds of the others:
    ``near`` (vectors x parts x b) holds entries, the nearest first, and
    ``bounds`` (b + 1 a part) their bounds and the outer one."""

    def __init__(self, near: np.ndarray, bounds: np.ndarray, squared: np.ndarray):
        self.near, self.bounds, self.squared = near, bounds, squared

    @classmethod
    def search(cls, values: np.ndarray, books: np.ndarray, b: int) -> Nearest:
        """Compares ``values`` (vectors x parts x width) with every entry of
        ``books`` (parts x entries x width)."""
        keys = keyed(values[:, :, None], books[None], np.arange(books.shape[1]))
        b = min(b, keys.shape[2])
        if b < keys.shape[2]:
            keys = np.partition(keys, b, axis=2)[:, :, :b + 1]
            outer = root(keys.max(axis=2))
        else:
            outer = np.full(keys.shape[:2], FAR)
        keys = np.sort(keys, axis=2)[:, :, :b]
        return cls(keys & 255, np.concatenate([root(keys), outer[:, :, None]], axis=2), keys[:, :, 0] >> 8)

    def moved(self, values: np.ndarray, books: np.ndarray, steps: np.ndarray) -> Nearest:
        """The same after the entries moved by at most ``steps`` (parts x entries)."""
        part, b = np.arange(books.shape[0])[None, :], self.near.shape[2]
        bounds = self.bounds.copy()
        bounds[:, :, :b] -= steps[part[:, :, None], self.near]
        bounds[:, :, b] -= steps.max(axis=1)
        bounds = np.maximum(bounds, 0)
        near, first = self.near.copy(), self.near[:, :, 0]
        squared = keyed(values, books[part, first], first) >> 8
        bounds[:, :, 0] = root(squared << 8)
        open_ = bounds ** 2 <= squared[:, :, None]  # may be as near as the entry of the last round
        open_[:, :, 0] = False
        some = open_[:, :, :b].any(axis=2) & ~open_[:, :, b]
        if some.any():
            at, p = np.nonzero(some)
            keys = np.sort(keyed(values[at, p][:, None], books[p[:, None], near[at, p]], near[at, p]), axis=1)
            near[at, p], bounds[at, p, :b], squared[at, p] = keys & 255, root(keys), keys[:, 0] >> 8
        everything = open_[:, :, b]
        for p in np.flatnonzero(everything.any(axis=0)):
            at = np.flatnonzero(everything[:, p])
            found = Nearest.search(values[at, p][:, None], books[p][None], b)
            near[at, p], bounds[at, p], squared[at, p] = found.near[:, 0], found.bounds[:, 0], found.squared[:, 0]
        needed = 1 + int(open_[:, :, :b].sum(axis=2).max(initial=0))
        return Nearest(near, bounds, squared).narrowed(max(needed, books.shape[1] // 16, 1))

    def narrowed(self, b: int) -> Nearest:
        """With ``b`` kept entries at most; the outer bound takes in the others."""
        if b >= self.near.shape[2]:
            return self
        outer = self.bounds[:, :, b:].min(axis=2, keepdims=True)
        return Nearest(self.near[:, :, :b], np.concatenate([self.bounds[:, :, :b], outer], axis=2), self.squared)


STATE = "near binary, bounds binary, error long"


def state(found: Nearest) -> list[pa.Array]:
    return [column_bytes(found.near.astype(np.uint8)), column_bytes(found.bounds.astype(np.uint16)), pa.array(found.squared.sum(axis=1))]


def first_round(rows: DataFrame, books: np.ndarray, scale: int, keep: int) -> DataFrame:
    """``(row, parts, near, bounds, error)`` of ``(row, vector)``: the integers
    of each vector as bytes and the state of its parts."""
    names = ["row", "parts", "near", "bounds", "error"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.slice(at, CHUNK)
                values = integers(part["vector"], len(books), scale)
                yield pa.RecordBatch.from_arrays([part["row"], column_bytes(values.astype(np.int32)),
                                                  *state(Nearest.search(values, books, keep))], names)

    return rows.mapInArrow(apply, f"row {rows.schema['row'].dataType.simpleString()}, parts binary, {STATE}")


def next_round(found: DataFrame, before: np.ndarray, books: np.ndarray) -> DataFrame:
    """The same rows after the codebooks changed from ``before``."""
    parts, names = len(books), ["row", "parts", "near", "bounds", "error"]
    steps = np.ceil(np.sqrt(((books - before) ** 2).sum(axis=2)) + 1e-6).astype(np.int64)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["near"])
            for size in pc.unique(sizes).to_pylist():  # different tasks may keep different numbers of entries
                same = batch.filter(pc.equal(sizes, size))
                for at in range(0, len(same), CHUNK):
                    part = same.slice(at, CHUNK)
                    values = matrix(part["parts"], np.int32, parts, books.shape[2]).astype(np.int64)
                    old = Nearest(matrix(part["near"], np.uint8, parts, size // parts).astype(np.int64),
                                  matrix(part["bounds"], np.uint16, parts, size // parts + 1).astype(np.int64), None)
                    yield pa.RecordBatch.from_arrays([part["row"], part["parts"], *state(old.moved(values, books, steps))], names)

    return found.mapInArrow(apply, f"row {found.schema['row'].dataType.simpleString()}, parts binary, {STATE}")


def averages(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every used entry replaced by the mean of its parts,
    rounded down.  Tasks send sums; their number depends on the codebooks only."""
    parts, entries, width = books.shape

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            values = matrix(batch["parts"], np.int32, parts, width)
            first = np.array([list(n[::len(n) // parts]) for n in batch["near"].to_pylist()], np.int64).reshape(-1, parts)
            at = (first + np.arange(parts) * entries).ravel()
            np.add.at(sums, at, values.reshape(-1, width))
            counts += np.bincount(at, minlength=len(counts))
        used = np.flatnonzero(counts)
        place = (used[:, None] * width + np.arange(width)).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], width))], ["place", "total", "n"])

    found = (rows.select("parts", "near").mapInArrow(apply, "place long, total long, n long")
             .groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas())
    new = books.ravel().copy()
    new[found["place"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64) // found["n"].to_numpy(np.int64)
    return new.reshape(books.shape)


def compress_vectors(rows: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = 16, entries: int = 64,
                     rounds: int = 2, scale: int = 256, keep: int = 8) -> tuple[DataFrame, np.ndarray]:
    """Returns ``rows`` with ``code`` (a byte for each part) and ``error`` (the
    squared distance to the entries, in units of 1/``scale``) in place of the
    vector, and the codebooks (parts x entries x width).

    Codebooks start as the parts of the ``entries`` (at most 256) vectors with the
    smallest keys.  Rows whose vector is null, empty, or holds nulls or numbers
    that aren't finite are left out, as are vectors of another length than the
    first one's; repeated rows all stay.  With fewer vectors than ``entries`` the
    codebooks are smaller.  ``parts`` must divide the length.  ``keep`` is how
    many close entries a part remembers at first."""
    others = [c for c in rows.columns if c not in (vector, "code", "error")]
    good = rows.where(usable(F.col(vector))).select(F.struct(*others).alias("row"), F.col(vector).alias("vector"))
    starts = good.orderBy(F.col(f"row.{key}").asc_nulls_last(), "vector").limit(min(entries, 256)).select("vector").collect()
    first = [r.vector for r in starts if len(r.vector) == len(starts[0].vector)]
    if not first:
        return good.select("row.*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {parts} equal parts")
    books = integers(pa.array(first, pa.list_(pa.float64())), parts, scale).transpose(1, 0, 2).copy()
    found = materialize(first_round(good.where(F.size("vector") == len(first[0])), books, scale, keep), "vector-codes")
    for left in range(rounds, 0, -1):
        before, books = books, averages(found, books)
        found = next_round(found, before, books)
        if left > 1:
            found = materialize(found, "vector-codes")
    step = (F.length("near") / parts).cast("int")  # the nearest entry comes first among the kept ones of its part
    code = F.unhex(F.array_join(F.transform(F.sequence(F.lit(0), F.lit(parts - 1)),
                                            lambda i: F.substr(F.hex("near"), i * step * 2 + 1, F.lit(2))), ""))
    return found.select("row", code.alias("code"), "error").select("row.*", "code", "error"), books
