"""A tree of the turns that conversations begin with in common.

Every turn becomes an id of 128 bits, and conversations are dealt out by ranges
of their id sequences.  In each shard the sequences are sorted as padded
matrices of ids; where a row differs from the one before, in a column or any
column left of it, a node starts, and each depth is summed up between those
starts.  Nodes that reach over a shard's border are put together from its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.session import materialize, shuffle_partitions

WIDTH = 16  # turns in a padded matrix
SHARD_TURNS = 1_000_000
LOWEST = np.iinfo(np.int64).min  # pads shorter sequences; no id has this value
NO_MEMBERS = hashlib.sha256(b"").hexdigest()
NODES = pa.schema([
    ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved", pa.int64()), ("first_end", pa.int64()), ("ends_sha256", pa.string()),
    ("chars", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary()), ("opens", pa.bool_()), ("closes", pa.bool_()), ("last", pa.bool_())])
NODE_FIELDS = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, first_end long, "
               "ends_sha256 string, chars long, key binary, parent_key binary, opens boolean, closes boolean, last boolean")


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, ids, chars)``: two numbers for each turn, and the code points
    of its text.  Conversations of which only the id is known have no turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", F.struct(
        F.col("turn").isNotNull().alias("known"), "turn", role.alias("role"),
        F.greatest(F.xxhash64(role, text), F.lit(LOWEST + 1)).alias("a"),
        F.greatest(F.xxhash64(F.lit(1), text, role), F.lit(LOWEST + 1)).alias("b"), F.length(text).cast("long").alias("chars")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where(F.col("conv_id").isNotNull()).select("conv_id"), allowMissingColumns=True)
    sorted_ = F.sort_array(F.collect_list("t"))
    return rows.groupBy("conv_id").agg(sorted_.alias("t")).select(
        F.col("conv_id").cast("long"), F.flatten(F.transform("t", lambda t: F.array(t["a"], t["b"]))).alias("ids"), F.col("t.chars").alias("chars"))


def turn_order(ids: np.ndarray, first: np.ndarray, size: np.ndarray, conv: np.ndarray) -> np.ndarray:
    """The order of sequences by their ids, shorter ones first, then by
    conversation.  ``ids`` (turns x 2) holds them one after another.  Columns are
    only compared for rows that are still tied, so one very long conversation
    doesn't widen the matrix of the others."""
    rank, tied, at = np.zeros(len(size), np.int64), np.flatnonzero(size >= 0), 0
    while len(tied):
        column = at + np.arange(WIDTH)
        inside = column < size[tied, None]
        padded = np.full((len(tied), WIDTH, 2), LOWEST)
        padded[inside] = ids[(first[tied, None] + column)[inside]]
        padded = padded.reshape(len(tied), -1)
        order = np.lexsort([*padded.T[::-1], rank[tied]])
        tied, padded, old = tied[order], padded[order], rank[tied[order]]
        group = np.r_[True, old[1:] != old[:-1]]
        start = group | np.r_[True, (padded[1:] != padded[:-1]).any(axis=1)]
        place = np.arange(len(tied))
        rank[tied] = old + np.maximum.accumulate(np.where(start, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        starts, at = np.flatnonzero(start), at + WIDTH
        counts = np.diff(np.r_[starts, len(tied)])
        tied = tied[np.repeat((counts > 1) & (np.maximum.reduceat(size[tied], starts) > at), counts)]
    return np.lexsort((conv, rank))


def shared_turns(ids: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How many turns each row begins with that the row before begins with too; -1 for the first row."""
    shared, same, at = np.zeros(len(size), np.int64), np.arange(1, len(size)), 0
    shared[0] = -1
    while len(same):
        same = same[np.minimum(size[same], size[same - 1]) > at]
        same = same[(ids[first[same] + at] == ids[first[same - 1] + at]).all(axis=1)]
        shared[same] += 1
        at += 1
    return shared


def path_keys(ids: np.ndarray) -> list[bytes]:
    """A key for every prefix of one sequence, the empty one included."""
    state = xxhash.xxh3_128()
    keys = [state.digest()]
    for turn in ids:
        state.update(turn.tobytes())
        keys.append(state.digest())
    return keys


def shard_nodes(conv: np.ndarray, ids: np.ndarray, chars: np.ndarray, size: np.ndarray) -> Iterator[dict]:
    """The nodes of one shard, a depth at a time, as columns of ``NODES``."""
    first = np.cumsum(size) - size
    order = turn_order(ids, first, size, conv)
    first, size, conv = first[order], size[order], conv[order]
    shared, before = shared_turns(ids, first, size), np.r_[0, np.cumsum(chars)]
    leaf = np.r_[shared[1:] < size[:-1], True]  # the next row doesn't go on from this one
    edge = [path_keys(ids[first[i]:first[i] + size[i]]) for i in (0, -1)]
    rows, parents = np.arange(len(size)), None
    for depth in range(int(size.max()) + 1):
        rows = rows[size[rows] >= depth]
        at = np.flatnonzero(shared[rows] < depth)
        starts, total = rows[at], lambda values: np.add.reduceat(values.astype(np.int64), at)
        known = shared[rows] >= max(depth, 1)
        saved = np.where(known, before[first[rows] + np.maximum(shared[rows], 0)] - before[np.minimum(first[rows] + max(depth, 1) - 1, len(chars))], 0)
        n, ends = np.diff(np.r_[at, len(rows)]), total(size[rows] == depth)
        digests = [hashlib.sha256(",".join(map(str, conv[s:s + e].tolist())).encode()).hexdigest() if e else None
                   for s, e in zip(starts.tolist(), ends.tolist())]
        smallest, last = np.minimum.reduceat(conv[rows], at), len(starts) - 1
        keys, parent_keys = [None] * len(starts), [None] * len(starts)
        opens, closes = np.zeros((2, len(starts)), bool)
        opens[0], closes[last] = size[0] >= depth, size[-1] >= depth
        for i, there, path in ((0, opens[0], edge[0]), (last, closes[last], edge[1])):
            keys[i] = path[depth] if there else keys[i]
        parent_ids = np.ma.masked_all(len(starts), np.int64)
        if parents:
            up = np.searchsorted(parents[0], starts, "right") - 1
            parent_ids, parent_keys = parents[1][up], [parents[2][u] for u in up.tolist()]
        yield {"depth": np.full(len(starts), depth), "conv_id": smallest, "parent_conv_id": parent_ids, "n_convs": n,
               "n_children": total((shared[rows] <= depth) & (size[rows] > depth)), "n_leaves": total(leaf[rows]), "saved": total(saved),
               "first_end": np.ma.array(conv[starts], mask=ends == 0), "ends_sha256": digests,
               "chars": chars[first[starts] + depth - 1] if depth else np.zeros(1, np.int64), "key": keys, "parent_key": parent_keys,
               "opens": opens, "closes": closes, "last": closes & (size[-1] == depth)}
        parents = starts, smallest, keys


def sharded_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = [b for b in batches if len(b)]
    if not shard:
        return
    joined = lambda name: np.concatenate([b[name].flatten().to_numpy(zero_copy_only=False).astype(np.int64) for b in shard])
    conv = np.concatenate([b["conv_id"].to_numpy() for b in shard])
    size = np.concatenate([b["chars"].value_lengths().to_numpy() for b in shard]).astype(np.int64)
    waiting, n = [], 0
    for nodes in shard_nodes(conv, joined("ids").reshape(-1, 2), joined("chars"), size):
        waiting.append(pa.RecordBatch.from_arrays([pa.array(nodes[f.name], f.type) for f in NODES], schema=NODES))
        n += len(waiting[-1])
        if n >= 10_000:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches(50_000)
            waiting, n = [], 0
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches(50_000)


def digests_of_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(key, digest)`` of rows ``(key, conv_id)`` in that order.  Ids pass
    through one after another, so a node may have any number of them."""
    key, state = None, None
    for batch in batches:
        done = []
        for k, conv in zip(batch["key"].to_pylist(), batch["conv_id"].to_pylist()):
            if k != key:
                if state:
                    done.append((key, state.hexdigest()))
                key, state = k, hashlib.sha256(str(conv).encode())
            else:
                state.update(b",%d" % conv)
        yield pa.RecordBatch.from_pydict({"key": pa.array([k for k, _ in done], pa.binary()), "digest": pa.array([d for _, d in done], pa.string())})
    if state:
        yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "digest": [state.hexdigest()]})


def border_changes(edges: DataFrame) -> DataFrame:
    """What the sums of nodes on a border gain or lose because the shard behind
    it counted them as new: ``(key, n_children, n_leaves, saved)``."""
    shards = edges.where("depth = 0").select("shard")  # one row a shard
    before = shards.select("shard", F.lag("shard").over(Window.orderBy("shard")).alias("previous"))
    shared = (edges.where("opens").select("shard", "key", "depth", "chars").join(before, "shard")
              .join(edges.where("closes").select(F.col("shard").alias("previous"), "key", "last"), ["previous", "key"]))
    border, deeper = Window.partitionBy("shard"), Window.partitionBy("shard").orderBy(F.desc("depth"))
    return shared.select("key", (-(F.col("depth") < F.max("depth").over(border)).cast("long")).alias("n_children"),
                         (-F.max("last").over(border).cast("long")).alias("n_leaves"), F.sum("chars").over(deeper).alias("saved"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of conversations, the empty one
    (depth 0) included: ``conv_id`` (the smallest of its members), ``depth`` in
    turns, ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``
    (of the subtree), ``saved`` (code points that needn't be stored or read again
    if members share the subtree's turns) and ``ends_sha256`` of the sorted ids of
    members that end here.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts
    are empty, null turns come first, and ties are ordered by role, then by a hash of
    the text.  Rows without ``conv_id`` are left out.  ``conversations`` may name
    further ones, without turns.  No conversations give no nodes.  A task holds the
    ids of a shard's turns, never their texts."""
    rows = materialize(sequences(turns, conversations), "turn-ids")
    total = rows.agg(F.sum(F.size("chars"))).first()[0] or 0
    shards = max(shuffle_partitions(rows.sparkSession), -(-total // SHARD_TURNS))
    found = materialize(rows.repartitionByRange(shards, "ids", "conv_id").mapInArrow(sharded_nodes, NODE_FIELDS)
                        .withColumn("shard", F.spark_partition_id()), "turn-nodes")
    edges = found.where("key is not null")
    sums = ["n_convs", "n_children", "n_leaves", "saved"]
    joined = materialize(edges.unionByName(border_changes(edges), allowMissingColumns=True).groupBy("key").agg(
        *[F.min(c).alias(c) for c in ("depth", "conv_id", "parent_key", "first_end", "ends_sha256")],
        *[F.sum(c).alias(c) for c in sums], F.count("ends_sha256").alias("parts")), "turn-nodes")
    # members that end at one node but lie in several shards
    same = rows.select("conv_id", "ids").join(joined.where("parts > 1").select("key", F.col("first_end").alias("conv_id")), "conv_id").select("key", "ids")
    spread = rows.select("conv_id", "ids").join(same, "ids").select("key", "conv_id")
    digests = spread.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(digests_of_ends, "key binary, digest string")
    edge_nodes = joined.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("digest", "ends_sha256"))
    names = ["conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"]
    inner = found.where("key is null")
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = inner.where("parent_key is not null").drop("parent_conv_id").unionByName(edge_nodes, allowMissingColumns=True)
    nodes = inner.where("parent_key is null").select(names).unionByName(below.join(parents, "parent_key", "left").select(names))
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_MEMBERS)))
