"""SentencePiece encoding and decoding with a byte-pair vocabulary.

Words are encoded many at a time.  Ordinary ones are the rows of a table of
characters, and each round merges the best pair of every row.  In long ones a
round merges all occurrences of the best pair and closes the gaps; they are cut
beforehand where no piece of the vocabulary has the two neighbouring characters
side by side: no merge can cross such a place, and a very long word without
spaces needs few rounds.  Encodings of words are kept for later texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
NONE = np.iinfo(np.int32).max
GONE = np.iinfo(np.int32).min  # stands where a table of characters has no symbol
ORDINARY = 24  # characters of a word that is encoded as a row
CHUNK = 100  # texts encoded together


@dataclass(frozen=True)
class Vocabulary:
    """What encoding and decoding need of a model file; some MB at most."""
    pieces: list[bytes]  # the text of each id
    char_ids: np.ndarray  # by code point; -1 if the vocabulary lacks it
    byte_ids: np.ndarray
    pair_keys: np.ndarray  # left id << 32 | right id, sorted
    pair_ids: np.ndarray
    ranks: np.ndarray  # by id: 0 is merged first
    alone: np.ndarray  # by id: whether a larger piece may come before a second merge into this one
    neighbours: np.ndarray  # left code point << 32 | right code point of characters side by side in a piece, sorted

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """From a byte-pair model with byte fallback, a leading space added to
        texts and no normalization.  ``path`` defaults to the 32k model in the
        folder that TOKENIZER_DIR names."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in range(size)]
        ids = {p: i for i, p in enumerate(names) if not special[i]}
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        char_ids = np.full(0x110000, -1, np.int32)
        for p, i in ids.items():
            if len(p) == 1:
                char_ids[ord(p)] = i
        pairs = sorted((ids[p[:k]] << 32 | ids[p[k:]], i) for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        scores = np.array([model.get_score(i) for i in range(size)])
        text = [b"" if model.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        for b, i in enumerate(byte_ids):
            text[i] = bytes([b])
        keys, merged = np.array([k for k, _ in pairs], np.int64), np.array([i for _, i in pairs], np.int32)
        ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        alone = np.zeros(size, bool)
        for part in (keys >> 32, keys & 0xFFFFFFFF):
            alone[part[ranks[merged] <= ranks[part]]] = True
        neighbours = np.array(sorted({ord(a) << 32 | ord(b) for p in ids for a, b in zip(p, p[1:])} or {-1}), np.int64)
        return cls(text, char_ids, byte_ids, keys, merged, ranks, alone, neighbours)

    def apart(self, points: np.ndarray) -> np.ndarray:
        """Whether no piece has each code point next to the one before it; the first has none."""
        keys = points[:-1].astype(np.int64) << 32 | points[1:].astype(np.int64)
        at = np.minimum(np.searchsorted(self.neighbours, keys), len(self.neighbours) - 1)
        return np.r_[True, self.neighbours[at] != keys]

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id of each pair's merged piece, or -1."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ids[at], -1)


    def symbols(self, points: np.ndarray) -> np.ndarray:
        """The id of each character, or -1 - code point if it has to be spelled in bytes."""
        found = self.char_ids[points]
        return np.where(found < 0, -1 - points.astype(np.int32), found)

    def spelled(self, symbols: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """The ids of each word, as the bytes of an int32 array.  Word k has the symbols from ``ends[k]`` to ``ends[k + 1]``."""
        spell = symbols < 0
        if spell.any():
            ids = [self.byte_ids[list(chr(-1 - s).encode())] for s in symbols[spell].tolist()]
            sizes = np.ones(len(symbols), np.int64)
            sizes[spell] = [len(i) for i in ids]
            symbols, ends = np.repeat(symbols, sizes), np.r_[0, np.cumsum(sizes)][ends]
            symbols[symbols < 0] = np.concatenate(ids)
        raw, ends = symbols.astype(np.int32).tobytes(), (ends * 4).tolist()
        return [raw[a:b] for a, b in zip(ends, ends[1:])]


def encode_words(words: list[str], v: Vocabulary) -> list[bytes]:
    """The ids of each word, as the bytes of an int32 array."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    width = int(sizes.max(initial=0)) + 1  # a row ends with an empty place
    if width == 1:
        return [b""] * len(words)
    points = np.frombuffer("".join([w.ljust(width, "\0") for w in words]).encode("utf-32-le", "replace"), np.uint32)
    symbols = np.where((np.arange(width) < sizes[:, None]).ravel(), v.symbols(points), GONE)
    before = np.arange(-1, len(symbols) - 1)  # the first has the last before it, which is empty
    after = np.minimum(before + 2, len(symbols) - 1)
    piece = np.full(len(symbols), -1, np.int32)
    rank = np.full(len(symbols), NONE, np.int32)

    def pair(at: np.ndarray) -> None:
        """Looks up what the symbols at some places and the next ones merge into."""
        found = v.merged(symbols[at], symbols[after[at]])
        piece[at], rank[at] = found, np.where(found < 0, NONE, v.ranks[found])

    pair(np.flatnonzero((symbols[:-1] >= 0) & (symbols[1:] >= 0)))
    table, rows = rank.reshape(-1, width), np.arange(len(words))
    while len(rows):
        at = rows * width + table[rows].argmin(axis=1)  # the first of equal ones
        left = rank[at] < NONE
        rows, at = rows[left], at[left]
        gone = after[at]
        symbols[at], symbols[gone], rank[gone] = piece[at], GONE, NONE
        after[at] = after[gone]
        before[after[at]] = at
        pair(at)
        pair(before[at])
    kept = symbols != GONE
    return v.spelled(symbols[kept], np.r_[0, np.cumsum(kept.reshape(-1, width).sum(axis=1))])


def encode_long_words(words: list[str], v: Vocabulary) -> list[bytes]:
    """The same for words of any length."""
    points = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32)
    if not len(points):
        return [b""] * len(words)
    symbols = v.symbols(points)
    begins = np.cumsum([0, *map(len, words)])
    cut = v.apart(points)
    cut[begins[begins < len(points)]] = True
    owner = np.cumsum(cut, dtype=np.int32) - 1  # the part of a word that a symbol is in
    begins = np.r_[owner, owner[-1] + 1][begins]  # the first part of each word
    done: list[tuple[np.ndarray, np.ndarray]] = []

    def pairs(left, right):
        found = v.merged(left, right)
        return found, np.where(found < 0, NONE, v.ranks[found])

    same = np.r_[owner[1:] == owner[:-1], False]
    piece, rank = pairs(symbols, np.r_[symbols[1:], -1])
    piece, rank = np.where(same, piece, -1), np.where(same, rank, NONE)
    while len(symbols):
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        sizes = np.diff(np.r_[starts, len(owner)])
        best = np.minimum.reduceat(rank, starts)
        over = np.repeat(best == NONE, sizes)
        if over.any():  # no pair is left in these words
            done.append((owner[over], symbols[over]))
            owner, symbols, piece, rank = (a[~over] for a in (owner, symbols, piece, rank))
            continue
        best = np.repeat(best, sizes)
        chosen = rank == best
        run = np.arange(len(chosen)) - np.maximum.accumulate(np.where(chosen, -1, np.arange(len(chosen))))
        chosen &= run % 2 == 1  # of overlapping pairs, every other one from the left
        at = np.flatnonzero(chosen)
        wait = np.r_[False, owner[at[1:]] == owner[at[:-1]]] & v.alone[piece[at]]
        chosen[at[wait]] = False
        at = at[~wait]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, owner, piece, rank = np.where(chosen, piece, symbols)[keep], owner[keep], piece[keep], rank[keep]
        at = np.cumsum(keep)[at] - 1
        at = np.r_[at, at[at > 0] - 1]  # the pairs that a merged piece is part of
        right = np.minimum(at + 1, len(symbols) - 1)
        inside = (owner[at] == owner[right]) & (right > at)
        p, r = pairs(symbols[at], symbols[right])
        piece[at], rank[at] = np.where(inside, p, -1), np.where(inside, r, NONE)
    owner, symbols = np.concatenate([d[0] for d in done]), np.concatenate([d[1] for d in done])
    order = np.argsort(owner, kind="stable")
    owner, symbols = owner[order], symbols[order]
    return v.spelled(symbols, np.searchsorted(owner, begins))


class Encoder:
    """Encodes texts; keeps the encodings of about ``most`` words, and longest of those that recur."""

    def __init__(self, vocabulary: Vocabulary, most: int = 150_000):
        self.vocabulary, self.most, self.known, self.older = vocabulary, most, {}, {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > self.most // 2:
            self.known, self.older = {}, self.known
        new = set().union(*split) - self.known.keys()
        again = new & self.older.keys()
        self.known.update([(w, self.older[w]) for w in again])
        new -= again
        long = [w for w in new if len(w) > ORDINARY]
        ordinary = list(new.difference(long))
        self.known.update(zip(ordinary, encode_words(ordinary, self.vocabulary)))
        self.known.update(zip(long, encode_long_words(long, self.vocabulary)))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def decode(ids: list[int], pieces: list[bytes]) -> str:
    """The text of some ids, without the space that encoding puts first."""
    return b"".join(map(pieces.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs``; null and empty texts have no ids."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.slice(at, CHUNK)
                found = encoder.encode(part["text"].to_pylist())
                ends = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(doc_id, ids, text)``: the text that each row's ids stand for."""
    kind, pieces = encoded.schema["doc_id"].dataType.simpleString(), vocabulary.pieces

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.slice(at, CHUNK)
                texts = [decode(ids.tolist(), pieces) for ids in part["ids"].to_numpy(zero_copy_only=False)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(apply, f"doc_id {kind}, ids array<int>, text string")
