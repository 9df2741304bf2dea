"""Fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph is hashed to a wide vector, and a text's fingerprint is their
sum modulo powers of two.  So the order of paragraphs doesn't matter, and a
paragraph is inserted or deleted by adding or subtracting its vector.  A
vector has two parts: 16 lanes of 32 bits from a cryptographic digest of the
paragraph, which tell texts apart, and 256 lanes of 32 bits that sum +1 and -1
for each phrase of the paragraph, whose products estimate how many phrases two
texts share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.training import with_ids_of, with_text_ids
from slotwise.session import shuffle_partitions

DIGEST, SKETCH = 16, 256
PHRASE = 6  # words in a phrase, on average
SEEDS = (np.arange(1, SKETCH // 64 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def mix(h: np.ndarray) -> np.ndarray:
    """A finalizer that spreads every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Fingerprint:
    """The sum of a multiset of paragraphs."""

    __slots__ = ("digest", "sketch")

    def __init__(self, digest: np.ndarray, sketch: np.ndarray):
        self.digest, self.sketch = digest, sketch

    @classmethod
    def of(cls, text: str) -> Fingerprint:
        """Paragraphs are the lines of ``text`` that aren't blank."""
        digest, sketch = np.zeros(DIGEST, np.uint32), np.zeros(SKETCH, np.int32)
        lines = [p for p in text.split("\n") if p and not p.isspace()]
        for p in lines:
            digest += np.frombuffer(hashlib.blake2b(p.encode("utf-8", "replace")).digest(), np.uint32)
        words = [p.encode("utf-8", "replace").split() or [p.encode("utf-8", "replace")] for p in lines]
        if words:
            n = [len(w) for w in words]
            h = np.fromiter((xxhash.xxh3_64_intdigest(w) for p in words for w in p), np.uint64, sum(n))
            # a phrase ends with its paragraph, or after a word whose hash says so: an edit changes the phrases around it only
            first = np.r_[True, mix(h[:-1]) % np.uint64(PHRASE) == 0]
            first[np.cumsum(n)[:-1]] = True
            starts = np.flatnonzero(first)
            place = (np.arange(len(h)) - np.repeat(starts, np.diff(np.r_[starts, len(h)]))).astype(np.uint64)
            phrases = np.add.reduceat(h * (2 * mix(place) + np.uint64(1)), starts)
            for at in range(0, len(phrases), 4096):
                bits = np.unpackbits(mix(phrases[at:at + 4096, None] + SEEDS[None, :]).view(np.uint8), axis=1)
                sketch += (2 * bits.sum(axis=0, dtype=np.int64) - len(bits)).astype(np.int32)
        return cls(digest, sketch)

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.digest + other.digest, self.sketch + other.sketch)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.digest - other.digest, self.sketch - other.sketch)

    def likeness(self, other: Fingerprint) -> float:
        """1 for equal fingerprints, else an estimate of the shared part of
        both texts' phrases, from 0 to 1."""
        if np.array_equal(self.digest, other.digest) and np.array_equal(self.sketch, other.sketch):
            return 1.0
        a, b = self.sketch.astype(np.float64), other.sketch.astype(np.float64)
        return float(np.clip(2 * (a @ b) / max(a @ a + b @ b, 1.0), 0, 1))

    def __str__(self) -> str:
        return base64.b64encode(self.digest.tobytes() + self.sketch.tobytes()).decode()


def with_next_text(docs: DataFrame) -> tuple[DataFrame, int]:
    """``(part, extra, doc_id, text)``: documents dealt out by ranges of ids.
    The first document of each range is also given to the range before, as
    ``extra``, and the very first one to the last range.  Only the ranges'
    borders pass through the driver."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    ids = docs.select(key.alias("k"))
    parts = shuffle_partitions(docs.sparkSession)
    ranges = 4 * parts  # several to a task, which evens out their sizes
    low, cuts = ids.agg(F.min("k"), F.percentile_approx("k", [i / ranges for i in range(1, ranges)], 10_000)).first()
    # the estimates are rounded, so the smallest id behind each becomes the border
    rough = F.array(*[F.lit(b) for b in sorted({low, *(cuts or [])} - {None})] or [F.lit(0)])
    firsts = ids.groupBy(F.size(F.filter(rough, lambda b: b <= F.col("k")))).agg(F.min("k").alias("k")).collect()
    borders = sorted(r["k"] for r in firsts)
    last = len(borders) - 1
    starts = F.array(*[F.lit(b) for b in borders]) if borders else F.array(F.lit(0))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    rows = rows.withColumn("part", F.size(F.filter(starts, lambda b: b <= F.col("key"))) - 1)
    before = F.when(F.col("part") > 0, F.col("part") - 1).otherwise(last)
    own = F.struct(F.col("part").alias("part"), F.lit(False).alias("extra"))
    copies = (F.when(F.array_contains(starts, F.col("key")), F.array(own, F.struct(before.alias("part"), F.lit(True).alias("extra"))))
              .otherwise(F.array(own)))
    return rows.select(F.inline(copies), "doc_id", "key", "text"), parts


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """For every document its fingerprint, and that of an edited copy whose
    last half is replaced by the beginning of the next document in order of
    ids (the first one after the last).  The edited fingerprint is updated, not
    built anew: paragraphs behind the edit are subtracted, new ones added.

    Returns ``(doc_id, n_chars, edited, fingerprint, edited_fingerprint,
    near_edited, near_next)``.  Null texts count as empty; documents with equal
    ids are ordered by text; null ids come first."""
    rows, parts = with_next_text(docs)
    dealt = rows.repartition(parts, "part").sortWithinPartitions("part", "extra", "key", "text")

    def compare(row, following, whole: Fingerprint, next_whole: Fingerprint):
        text, n = row[1], len(row[1])
        cut = n - n // 2
        edited = text[:cut] + following[1][:n // 2]
        kept = text.rfind("\n", 0, cut) + 1  # the paragraphs before are untouched
        new = whole - Fingerprint.of(text[kept:]) + Fingerprint.of(edited[kept:])
        return row[0], n, edited, str(whole), str(new), whole.likeness(new), whole.likeness(next_whole)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # part, extra, (doc_id, text), fingerprint
        for batch in batches:
            out = []
            for part, extra, doc_id, text in zip(batch["part"], batch["extra"], batch["doc_id"], batch["text"]):
                if extra and last and last[1] and last[0] == part:
                    continue  # more documents with the id of the next range's first one
                now = (part, extra, (doc_id, text), Fingerprint.of(text))
                if last and last[0] == part and not last[1]:
                    out.append(compare(last[2], now[2], last[3], now[3]))
                last = now
            yield pd.DataFrame(out, columns=COLUMNS)

    return with_ids_of(with_text_ids(dealt.select("part", "extra", "doc_id", "text")).mapInPandas(walk, EDITS), docs)


COLUMNS = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
EDITS = ("doc_id string, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
         "near_edited double, near_next double")
