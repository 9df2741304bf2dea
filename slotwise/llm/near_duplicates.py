"""Near-duplicate documents by word shingles, banded MinHash and sequential
Bayesian verification.

1. Every text becomes its set of hashed word shingles, a MinHash signature and
   a digest of the whole set.  Equal sets are one node from here on.
2. Nodes that agree in a band of the signature fall into one candidate
   cluster.  Only a star of links per band value is made, never all pairs.
3. Inside a cluster, blocks of at most ``BLOCK`` nodes are compared in pairs of
   blocks: signatures a batch at a time, dropping a pair once its posterior
   chance of reaching the threshold is below ``MISS``.  Survivors are checked
   on the full sets, and a pair that is already linked through others is
   skipped, so a block returns a spanning forest instead of all links.
4. Connected components of the confirmed links are the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.graph import components
from slotwise.llm.training import with_ids_of, with_text_ids
from slotwise.session import materialize

BANDS, ROWS = 40, 6  # a pair at similarity 0.8 misses every band with a chance of 5 in a million
BATCH = 24  # signature values compared at a time
MISS = 1e-4
BLOCK = 400
MULTIPLIERS, OFFSETS = (np.random.default_rng(11).integers(0, 2**32, (2, BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1))
SIGNED = "doc_id {id}, text_key long, n_shingles long, set_key binary, bands array<long>, signature binary"


def mix(h: np.ndarray) -> np.ndarray:
    """A finalizer that spreads every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words.  Words are split
    at ASCII white space and A-Z lower-cased; a text of fewer words is one
    shingle, one without words has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(h))
    out = np.zeros(len(h) - size + 1, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(3) + h[k:k + len(out)])
    return np.unique(out)


def signature_of(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = [(low[None, k:k + 1024] * MULTIPLIERS + OFFSETS).min(axis=1) for k in range(0, len(low), 1024)]
    return np.minimum.reduce(least)


def short_signature(values: np.ndarray) -> np.ndarray:
    """The lowest byte of each value.  The high ones are nearly always 0 in the
    smallest values of a large set, so unrelated texts would agree in them."""
    return values.astype(np.uint8)


def sign(docs: DataFrame, size: int) -> DataFrame:
    """A row of ``SIGNED`` for each document; sets without shingles have null keys."""
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n, keys, bands, signatures = [], [], [], []
            for text in batch["text"]:
                s = shingle_set(text, size)
                n.append(len(s))
                if not len(s):
                    keys.append(None), bands.append(None), signatures.append(None)
                    continue
                values = signature_of(s)
                keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                bands.append([xxhash.xxh3_64_intdigest(b.tobytes(), seed=k) - 2**63 for k, b in enumerate(values.reshape(BANDS, ROWS))])
                signatures.append(short_signature(values).tobytes())
            yield batch[["doc_id", "text_key"]].assign(n_shingles=n, set_key=keys, bands=bands, signature=signatures)

    rows = with_text_ids(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text"))
    return with_ids_of(rows.mapInPandas(apply, SIGNED.format(id="string")), docs)


def least_matches(compared: int, threshold: float) -> int:
    """Fewer equal values than this among ``compared`` leave a chance below
    ``MISS`` that the similarity reaches the threshold, given a uniform prior."""
    s = (np.arange(1000) + 0.5) / 1000
    p = s + (1 - s) / 256  # one byte of each value is kept, which may agree by chance
    m = np.arange(compared + 1)[:, None]
    log = m * np.log(p) + (compared - m) * np.log1p(-p)
    chance = np.exp(log - log.max(axis=1, keepdims=True))
    return int(np.argmax(chance[:, s >= threshold].sum(axis=1) >= MISS * chance.sum(axis=1)))


def verify(signatures: np.ndarray, sets: list[np.ndarray], left: int, threshold: float, least: list[int]) -> list[tuple[int, int]]:
    """A spanning forest of the links between the first ``left`` nodes and the
    others, or among all of them if ``left`` is their number.  ``least`` tells
    how many equal values a pair needs after each batch."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    one, two = np.triu_indices(n, 1) if left == n else (a.ravel() for a in np.meshgrid(np.arange(left), np.arange(left, n), indexing="ij"))
    fits = np.minimum(sizes[one], sizes[two]) >= threshold * np.maximum(sizes[one], sizes[two]) - 1e-9
    one, two = one[fits], two[fits]
    matches = np.zeros(len(one), np.int32)
    for k, needed in zip(range(0, signatures.shape[1], BATCH), least):
        for at in range(0, len(one), 100_000):
            part = slice(at, at + 100_000)
            matches[part] += (signatures[one[part], k:k + BATCH] == signatures[two[part], k:k + BATCH]).sum(axis=1, dtype=np.int32)
        alive = matches >= needed
        one, two, matches = one[alive], two[alive], matches[alive]
    group, links = np.arange(n), []
    for i in np.argsort(-matches, kind="stable"):  # the likeliest first: they make most of the others needless
        a, b = one[i], two[i]
        if group[a] == group[b]:
            continue
        shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
        if shared >= threshold * (sizes[a] + sizes[b] - shared) - 1e-9:
            links.append((a, b))
            group[group == group[b]] = group[a]
    return links


def confirmed_links(docs: DataFrame, nodes: DataFrame, size: int, threshold: float) -> DataFrame:
    """``(a, b)``: links between set keys that connect all similar nodes."""
    stars = nodes.select("set_key", F.explode("bands").alias("band"))
    centres = stars.groupBy("band").agg(F.min("set_key").alias("centre"), F.max("set_key").alias("other")).where("centre < other")
    near = stars.join(centres.select("band", "centre"), "band").where("set_key > centre").select(F.col("set_key").alias("a"), F.col("centre").alias("b")).distinct()
    clusters = components(near)
    members = (clusters.join(nodes.select("set_key", "rep", "signature"), clusters["node"] == nodes["set_key"])
               .select("set_key", "root", "signature", F.col("rep.doc_id").alias("rep_id"), F.col("rep.text_key").alias("rep_text")))
    sizes = members.groupBy("root").agg(F.count("*").alias("members"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    members = (members.join(sizes, "root").withColumn("blocks", blocks)
               .withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")))
    texts = (docs.select(F.col("doc_id").alias("rep_id"), F.xxhash64("text").alias("rep_text"), "text")
             .join(members, ["rep_text", "rep_id"]))
    # each pair of blocks meets in one group
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = texts.select("root", "set_key", "signature", "text", "block", other).select(
        "root", "set_key", "signature", "text", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    least = [least_matches(k, threshold) for k in range(BATCH, BANDS * ROWS + 1, BATCH)]

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_key").sort_values(["block", "set_key"])
        left = int((group["block"] == group["low"]).sum())
        signatures = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(len(group), -1)
        sets, keys = [shingle_set(t, size) for t in group["text"]], group["set_key"].to_numpy()
        found = verify(signatures, sets, left, threshold, least)
        return pd.DataFrame([(keys[a], keys[b]) for a, b in found], columns=["a", "b"])

    return dealt.groupBy("root", "low", "high").applyInPandas(compare, "a binary, b binary")


def near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked if their sets of ``size``-word shingles have a Jaccard
    similarity of ``threshold`` or more; ``component_id`` is the smallest id
    that links lead to, and ``kept`` marks the document with that id.  Texts
    without words (null ones too) are linked with nothing.  Rows without an id
    belong to groups too, and are kept only if no member has an id."""
    signed = materialize(sign(docs, size), "signatures")
    nodes = materialize(signed.where("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "text_key", "bands", "signature")).alias("least"))
        .select("set_key", "least.bands", "least.signature", F.struct("least.doc_id", "least.text_key").alias("rep")), "shingle-sets")
    links = materialize(confirmed_links(docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(2**63 - 1))), nodes, size, threshold), "links")
    groups = (components(links).join(nodes.select(F.col("set_key").alias("node"), F.col("rep.doc_id").alias("id")), "node"))
    firsts = groups.groupBy("root").agg(F.min("id").alias("first_id"))
    first_of = nodes.select("set_key", F.col("rep.doc_id").alias("own_first")).join(
        groups.join(firsts, "root").select(F.col("node").alias("set_key"), "first_id"), "set_key", "left")
    first_of = first_of.select("set_key", F.nullif(F.coalesce("first_id", "own_first"), F.lit(2**63 - 1)).alias("component_id"))
    return (signed.select("doc_id", "n_shingles", "set_key").join(first_of, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
