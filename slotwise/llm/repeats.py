"""Passages that repeat across documents, removed byte by byte.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id.  Sorting every suffix would shuffle many times the
input, so, as with a difference cover, only a sample of places is sorted, chosen
so that equal strings hold equal sample places:

1. Every string is represented by the part of ``PART`` bytes in it with the
   smallest hash.  Neighbouring strings mostly share that part and form a run,
   about one for ten bytes.
2. Parts are sorted bucket by bucket.  If all runs with the same part are equal,
   the smallest id among them settles all their strings at once; this holds
   inside of any copied passage.
3. Where runs with the same part differ, which is at the edges of copied
   passages, their strings are sorted one by one in the same way.

Texts are handled in blocks of some MB.  A block sends each part or string once,
with its smallest id, so one that is in every document is no hot key.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.session import materialize, shuffle_partitions

LENGTH, PART = 50, 32
BLOCK_BYTES = 2_000_000
TILE = 1 << 17  # places hashed at a time: keeps the arrays in the processor's cache
LAST = 2**63 - 1  # stands for a null id: such documents come last
BASE = 0x9E3779B97F4A7C15
SYMBOLS = np.random.default_rng(50).integers(0, 2**64, (2, 256), dtype=np.uint64)  # two hash functions
LOW = np.uint64(2**32 - 1)


def check_of(h: np.ndarray) -> np.ndarray:
    """The upper half of a hash, never 0."""
    return (h >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base % 2**64, np.uint64)])


class Hasher:
    """64-bit hashes of any strings of a tile, from sums over its beginnings."""

    def __init__(self):
        self.weights, self.inverse = powers(BASE, TILE + 2 * LENGTH), powers(pow(BASE, -1, 2**64), TILE + 2 * LENGTH)

    def sums(self, tile: np.ndarray, function: int) -> np.ndarray:
        return np.r_[np.uint64(0), np.cumsum(SYMBOLS[function][tile] * self.weights[:len(tile)])]

    def finish(self, difference: np.ndarray, start: np.ndarray | slice) -> np.ndarray:
        h = difference * self.inverse[start]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))

    def strings(self, tile: np.ndarray, function: int, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        total = self.sums(tile, function)
        return self.finish(total[stop] - total[start], start)


@dataclass
class Runs:
    """Runs of neighbouring strings of a block: where the first and the last of
    them start, a name to sort by, a check that tells different runs with the
    same name apart, and the document's id."""

    first: np.ndarray
    last: np.ndarray
    name: np.ndarray
    check: np.ndarray
    owner: np.ndarray

    def distinct(self) -> Distinct:
        return Distinct(self.name, self.check, self.owner)


class Distinct:
    """The distinct names in order: the smallest owner of each, its check (0 if
    there are several), and the ``number`` of the name of each row."""

    def __init__(self, name: np.ndarray, check: np.ndarray, owner: np.ndarray):
        order = np.argsort(name)
        ordered = name[order]
        starts = np.flatnonzero(np.r_[len(name) > 0, ordered[1:] != ordered[:-1]][:len(name)])
        self.number = np.empty(len(name), np.int64)
        self.number[order] = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(name)]))
        self.name = ordered[starts]
        if not len(starts):
            self.owner, self.check = owner, check
            return
        self.owner, check = np.minimum.reduceat(owner[order], starts), check[order]
        least = np.minimum.reduceat(check, starts)
        self.check = np.where(least == np.maximum.reduceat(check, starts), least, np.uint32(0))


def runs_of(data: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> Runs:
    """All strings of a block, in runs that share a part.  Strings don't cross
    documents.  A run that is cut by the edge of a tile is only a shorter run."""
    hasher, found = Hasher(), []
    inside = np.ones(max(0, len(data) - LENGTH + 1), bool)
    for end in ends[:-1]:
        inside[max(0, end - LENGTH + 1):end] = False
    for at in range(0, len(inside), TILE):
        tile = data[at:at + TILE + LENGTH - 1]
        total = hasher.sums(tile, 0)
        parts = hasher.finish(total[PART:] - total[:-PART], slice(0, len(tile) - PART + 1))
        best, size = (parts & ~LOW) | np.arange(len(parts), dtype=np.uint64), 1
        while size < LENGTH - PART + 1:  # the smallest of the parts in each string, the leftmost if equal
            step = min(size, LENGTH - PART + 1 - size)
            best, size = np.minimum(best[:-step], best[step:]), size + step
        strings = np.flatnonzero(inside[at:at + TILE])
        if not len(strings):
            continue
        chosen = (best & LOW).astype(np.int64)[strings]
        starts = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (np.diff(strings) > 1)])
        first, last = strings[starts], strings[np.r_[starts[1:] - 1, len(strings) - 1]]
        found.append((at + first, at + last, parts[chosen[starts]], check_of(hasher.strings(tile, 1, first, last + LENGTH))))
    first, last, name, check = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, t) for t in (int, int, np.uint64, np.uint32))
    return Runs(first, last, name, check, ids[np.searchsorted(ends, first, side="right")])


def single_strings(data: np.ndarray, runs: Runs, chosen: np.ndarray) -> Runs:
    """The strings of the ``chosen`` runs, one by one."""
    first, size = runs.first[chosen], (runs.last - runs.first)[chosen] + 1
    at = np.repeat(first - np.r_[0, np.cumsum(size)[:-1]], size) + np.arange(size.sum()) if len(first) else first
    hasher, found = Hasher(), [np.zeros((2, 0), np.uint64)]
    for tile in range(0, len(data), TILE):
        start = at[slice(*np.searchsorted(at, (tile, tile + TILE)))] - tile
        if len(start):
            part = data[tile:tile + TILE + LENGTH - 1]
            found.append(np.stack([hasher.strings(part, k, start, start + LENGTH) for k in (0, 1)]))
    name, check = np.concatenate(found, axis=1)
    return Runs(at, at, name, check_of(check), np.repeat(runs.owner[chosen], size))


def settle(runs: Runs, earlier: bytes | None, differing: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Which runs a smaller document has too, and which are still open, given
    the numbers of names that ``compared`` found."""
    names = runs.distinct()
    before, is_open = np.zeros((2, len(names.name)), bool)
    before[np.frombuffer(earlier or b"", np.uint32)] = True
    is_open[np.frombuffer(differing or b"", np.uint32)] = True
    is_open = is_open[names.number]
    return ~is_open & (before[names.number] | (runs.owner > names.owner[names.number])), is_open


def pack(docs: DataFrame) -> DataFrame:
    """``(block, ids, ends, data)``: texts joined to blocks of some MB, compressed."""
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, size = [], [], 0

        def block() -> pd.DataFrame:
            data = b"".join(texts)
            key = hashlib.blake2b(data + repr(ids).encode(), digest_size=8).digest()
            return pd.DataFrame({"block": [int.from_bytes(key, "little", signed=True)], "ids": [ids], "ends": [np.cumsum([len(t) for t in texts])], "data": [zlib.compress(data, 1)]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id), texts.append(text.encode("utf-8", "replace"))
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    ids, texts, size = [], [], 0
        if ids:
            yield block()

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(apply, "block long, ids array<long>, ends array<long>, data binary")


def sorted_names(blocks: DataFrame, singly: bool) -> DataFrame:
    """``compared`` before numbers are gathered by block: a row for each block and bucket."""
    buckets = 4 * shuffle_partitions(blocks.sparkSession)  # small groups, as a worker holds one at a time

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                data = np.frombuffer(zlib.decompress(row.data), np.uint8)
                runs = runs_of(data, row.ids, row.ends)
                if singly:
                    runs = single_strings(data, runs, settle(runs, row.earlier, row.differing)[1])
                names = runs.distinct()
                cuts = np.searchsorted(names.name >> np.uint64(32), [(k << 32) // buckets for k in range(buckets + 1)])
                parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
                base = names.owner.min(initial=LAST)
                owner = names.owner - base  # small numbers, as ids of a block are mostly close to each other
                owner = owner.astype(np.min_scalar_type(owner.max(initial=0)))
                yield pd.DataFrame({"bucket": range(buckets), "block": row.block, "first": cuts[:-1], "names": [names.name[p].tobytes() for p in parts],
                                    "checks": [names.check[p].tobytes() for p in parts], "owners": [owner[p].tobytes() for p in parts],
                                    "base": base, "width": owner.itemsize})

    def sort(group: pd.DataFrame) -> pd.DataFrame:
        name, check = (np.frombuffer(b"".join(group[c]), t) for c, t in (("names", np.uint64), ("checks", np.uint32)))
        owner = np.concatenate([np.frombuffer(x, f"u{w}").astype(np.int64) + b for x, w, b in zip(group["owners"], group["width"], group["base"])])
        names = Distinct(name, check, owner)
        differing = (names.check == 0)[names.number]
        earlier = ~differing & (owner > names.owner[names.number])
        out, at = [], 0
        for block, first, size in zip(group["block"], group["first"], group["names"].map(len) // 8):
            found = [(np.flatnonzero(x[at:at + size]) + first).astype(np.uint32).tobytes() for x in (earlier, differing)]
            at += size
            if any(found):
                out.append((block, *found))
        return pd.DataFrame(out, columns=["block", "earlier", "differing"])

    dealt = blocks.mapInPandas(deal, "bucket int, block long, first long, names binary, checks binary, owners binary, base long, width int")
    return dealt.groupBy("bucket").applyInPandas(sort, "block long, earlier binary, differing binary")


def compared(blocks: DataFrame, singly: bool) -> DataFrame:
    """``(block, earlier, differing)``: numbers of the block's names that a
    smaller document of another block has too, and of those that stand for
    different runs.  Names are those of runs or, if ``singly``, of the strings
    of runs that were left open."""
    found = materialize(sorted_names(blocks, singly), "repeated-places")
    joined = lambda c: F.unhex(F.array_join(F.transform(F.collect_list(c), F.hex), "")).alias(c)
    return found.groupBy("block").agg(joined("earlier"), joined("differing"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of
    ``docs``: ``kept`` are the bytes that no smaller document has in a string
    of ``LENGTH`` bytes, ``n_spans`` counts the removed runs.

    Null texts count as empty; repeated ids don't remove from each other.
    Strings are told apart by 96 bits of hashes."""
    blocks = materialize(pack(docs), "text-blocks")
    by_run = blocks.join(compared(blocks, singly=False), "block", "left")
    by_string = compared(by_run, singly=True).select("block", F.col("earlier").alias("earlier_strings"), F.col("differing").alias("differing_strings"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                data = np.frombuffer(zlib.decompress(row.data), np.uint8)
                runs = runs_of(data, row.ids, row.ends)
                repeated, is_open = settle(runs, row.earlier, row.differing)
                strings = single_strings(data, runs, is_open)
                change = np.zeros(len(data) + 1, np.int32)
                for found, chosen in ((runs, repeated), (strings, settle(strings, row.earlier_strings, row.differing_strings)[0])):
                    change[found.first[chosen]] += 1
                    change[found.last[chosen] + LENGTH] -= 1
                gone, out = np.cumsum(change[:-1]) > 0, []
                for doc_id, a, b in zip(row.ids, np.r_[0, row.ends[:-1]], row.ends):
                    g = gone[a:b]
                    out.append((doc_id, b - a, int(g.sum()), int(np.count_nonzero(g[1:] & ~g[:-1]) + g[:1].sum()), data[a:b][~g].tobytes()))
                yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (by_run.join(by_string, "block", "left").mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(LAST))))
