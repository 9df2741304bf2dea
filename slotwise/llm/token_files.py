"""Token ids on disk as wavelet matrices, which answer questions unopened.

A file holds the ids of many documents, bit by bit: one plane for each bit of an
id, the highest first, and behind each plane the ids are sorted by that bit.
With a count of ones for every 512 bits, a few small reads find the id at any
place, how often an id occurs in a range, and where.  An id takes as many bits
as the vocabulary needs, and a sixteenth more for the counts.

Layout, all numbers little-endian: eight 64-bit numbers (``MAGIC``, ids, bits,
bytes of the document table, four unused), then for each plane a 64-bit number of
zeros, then for each plane its counts (32 bits) and its bits, then the document
table (Arrow IPC: ``doc_id``, ``n_tokens``).
"""

from __future__ import annotations

import json
import os
import re
import string
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.session import materialize

MAGIC = 0x314E4B4F54565757  # "WWVTOKN1"
BLOCK = 512  # bits between two counts
HEAD = 64
FILE_TOKENS = 4_000_000
CHUNK = 200  # texts encoded together


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def narrow(bits: int) -> type:
    """The smallest type for ids of so many bits: passes over many ids take as long as their bytes."""
    return np.uint16 if bits <= 16 else np.uint32


def token_file(ids: np.ndarray, bits: int, documents: pa.RecordBatch) -> bytes:
    """The bytes of a file with these ids."""
    zeros, planes = [], []
    ids = ids.astype(narrow(bits))
    for bit in range(bits - 1, -1, -1):
        packed = np.packbits((ids & ids.dtype.type(1 << bit)).astype(bool), bitorder="little")
        behind, chosen = pa.array(ids), [pa.Array.from_buffers(pa.bool_(), len(ids), [None, pa.py_buffer(b)]) for b in (~packed, packed)]
        parts = [behind.filter(c).to_numpy() for c in chosen]
        ids = np.concatenate(parts)
        zeros.append(len(parts[0]))
        packed = np.r_[packed, np.zeros(-len(packed) % (BLOCK // 8), np.uint8)]
        counts = np.bitwise_count(packed.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1, dtype=np.uint32)
        planes += [np.r_[np.uint32(0), np.cumsum(counts, dtype=np.uint32)].astype("<u4").tobytes(), packed.tobytes()]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as table:
        table.write_batch(documents)
    table = sink.getvalue().to_pybytes()
    return b"".join([np.array([MAGIC, len(ids), bits, len(table), 0, 0, 0, 0], "<u8").tobytes(), np.array(zeros, "<u8").tobytes(), *planes, table])


class TokenFile:
    """Reads a file of token ids; only ``ids`` and ``documents`` read it whole."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        magic, self.size, self.bits, self.table = np.frombuffer(source.read_at(HEAD, 0), "<u8")[:4].tolist()
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        self.zeros = np.frombuffer(source.read_at(8 * self.bits, HEAD), "<u8").tolist()
        blocks = -(-self.size // BLOCK)
        self.counts, self.plane = 4 * (blocks + 1), 4 * (blocks + 1) + blocks * BLOCK // 8

    def __len__(self) -> int:
        return self.size

    def _at(self, level: int) -> int:
        return HEAD + 8 * self.bits + level * self.plane

    def _ones(self, level: int, end: int) -> tuple[int, int]:
        """The ones of a plane before a place, and the bit there."""
        block, place = divmod(end, BLOCK)
        before = int.from_bytes(self.source.read_at(4, self._at(level) + 4 * block), "little")
        if end == self.size and not place:
            return before, 0
        word = int.from_bytes(self.source.read_at(BLOCK // 8, self._at(level) + self.counts + block * BLOCK // 8), "little")
        return before + (word & (1 << place) - 1).bit_count(), word >> place & 1

    def token(self, place: int) -> int:
        """The id at a place."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        found = 0
        for level in range(self.bits):
            ones, bit = self._ones(level, place)
            place = self.zeros[level] + ones if bit else place - ones
            found = found << 1 | bit
        return found

    def _range(self, token: int, start: int, stop: int | None) -> tuple[int, int]:
        """Where the occurrences between two places lie behind the last plane."""
        stop = self.size if stop is None else min(stop, self.size)
        start = min(start, stop)
        for level in range(self.bits):
            ones = self._ones(level, start)[0], self._ones(level, stop)[0]
            if token >> self.bits - 1 - level & 1:
                start, stop = self.zeros[level] + ones[0], self.zeros[level] + ones[1]
            else:
                start, stop = start - ones[0], stop - ones[1]
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id occurs between two places."""
        if token >> self.bits:
            return 0
        first, last = self._range(token, start, stop)
        return last - first

    def _select(self, level: int, bit: int, nth: int) -> int:
        """The place of the nth (from 0) one or zero of a plane."""
        low, high = 0, self.counts // 4 - 1
        while high - low > 1:  # the last block with at most nth of them before it
            middle = (low + high) // 2
            ones = int.from_bytes(self.source.read_at(4, self._at(level) + 4 * middle), "little")
            low, high = (middle, high) if (ones if bit else middle * BLOCK - ones) <= nth else (low, middle)
        ones = int.from_bytes(self.source.read_at(4, self._at(level) + 4 * low), "little")
        block = np.frombuffer(self.source.read_at(BLOCK // 8, self._at(level) + self.counts + low * BLOCK // 8), np.uint8)
        return low * BLOCK + int(np.flatnonzero(np.unpackbits(block, bitorder="little") == bit)[nth - (ones if bit else low * BLOCK - ones)])

    def places(self, token: int, start: int = 0, stop: int | None = None) -> Iterator[int]:
        """The places of an id between two places, in order."""
        if token >> self.bits:
            return
        for place in range(*self._range(token, start, stop)):
            for level in range(self.bits - 1, -1, -1):
                bit = token >> self.bits - 1 - level & 1
                place = self._select(level, bit, place - self.zeros[level] * bit)
            yield place

    def ids(self) -> np.ndarray:
        """All ids in order."""
        kind = narrow(self.bits)
        found = np.zeros(self.size, kind)
        for level in range(self.bits - 1, -1, -1):
            plane = np.frombuffer(self.source.read_at(self.plane - self.counts, self._at(level) + self.counts), np.uint8)
            ones, zeros = (pa.Array.from_buffers(pa.bool_(), self.size, [None, pa.py_buffer(b)]) for b in (plane, ~plane))
            parts = pa.array(found[:self.zeros[level]]), pa.array(found[self.zeros[level]:] | kind(1 << self.bits - 1 - level))
            found = pc.replace_with_mask(pc.replace_with_mask(pa.array(found), zeros, parts[0]), ones, parts[1]).to_numpy()
        return found.astype(np.uint32)

    def documents(self) -> pa.Table:
        """``doc_id`` and ``n_tokens`` of the documents, in order."""
        return pa.ipc.open_stream(self.source.read_at(self.table, self._at(self.bits))).read_all()


class WordEncoder(dict):
    """Encodes texts with a tokenizer that never joins what blanks separate.
    Keeps the ids of about ``most`` words, and longest of those that recur, so a
    common word is encoded once."""

    def __init__(self, tokenizer: str, most: int = 500_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer, self.most, self.older = Tokenizer.from_str(tokenizer), most, {}
        self.model = self.tokenizer.model
        self.raw = [np.uint32(i).tobytes() for i in range(self.tokenizer.get_vocab_size())]
        self.letters = self.letters_alone()
        self.plain = re.compile(f"[{''.join(map(chr, self.letters))}]+" if self.letters else "(?!)").fullmatch

    def letters_alone(self) -> dict[int, str]:
        """What the vocabulary has for each Latin, Greek and Cyrillic letter, if the tokenizer
        prepares letters one by one; words of them need no more before pieces are merged."""
        cleaner, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if not cleaner or not splitter:
            return {}
        parts = lambda text: [part for part, _ in splitter.pre_tokenize_str(cleaner.normalize_str(text))]
        found = {c: parts(chr(c)) for c in range(0x530) if chr(c).isalpha()}
        found = {c: p[0] for c, p in found.items() if len(p) == 1}
        return found if parts("".join(map(chr, found))) == ["".join(found.values())] else {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            stem = word.rstrip(string.punctuation)  # marks behind letters have ids of their own
            if self.plain(stem):
                ids = b"".join([self.raw[piece.id] for piece in self.model.tokenize(stem.translate(self.letters))])
                if len(stem) < len(word):
                    ids += self[word[len(stem):]]
            else:
                ids = b"".join([self.raw[i] for i in self.tokenizer.encode(word, add_special_tokens=False).ids])
        self[word] = ids
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as 32-bit numbers."""
        found = []
        for text in texts:
            if len(self) > self.most // 2:
                self.older = dict(self)
                self.clear()
            found.append(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) if text else b"")
        return found


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of this Python process, which later tasks find with the words it knows."""
    return WordEncoder(tokenizer)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encodes the whole ``text`` of every row of ``docs``, appends ``end_id``, and
    writes the ids to files under ``folder`` in ascending order of ``doc_id``
    (null first; rows that repeat an id are ordered by text).  Null texts are empty.

    Returns the files in order: ``(file, n_docs, n_tokens, start)``, ``start`` being
    the ids in earlier files.  ``tokenizer`` is a path to a file of the tokenizers
    library with word ends.  A file takes documents until it has ``file_tokens``
    ids.  Only files that the result names count: a task that was lost may leave
    others behind.  ``folder`` must be shared by all executors."""
    with open(tokenizer) as file:
        model = file.read()
    bits = max(max(json.loads(model)["model"]["vocab"].values()), end_id, *(t["id"] for t in json.loads(model)["added_tokens"])).bit_length()
    end = np.uint32(end_id).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = word_encoder(model), TaskContext.get().partitionId(), 0
        ids, found, total, kind = [], [], 0, None

        def finish() -> pa.RecordBatch:
            documents = pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array([len(f) // 4 for f in found], pa.int64())], ["doc_id", "n_tokens"])
            target, root = open_folder(folder)
            target.create_dir(root, recursive=True)
            name = f"tokens-{part:06d}-{number:06d}-{uuid.uuid4().hex}.bin"
            with target.open_output_stream(f"{root}/{name}") as out:
                out.write(token_file(np.frombuffer(b"".join(found), np.uint32), bits, documents))
            return pa.RecordBatch.from_pydict({"part": [part], "number": [number], "file": [f"{folder}/{name}"], "n_docs": [len(ids)], "n_tokens": [total]})

        for batch in batches:
            kind = batch["doc_id"].type
            for at in range(0, len(batch), CHUNK):
                rows = batch.slice(at, CHUNK)
                for doc_id, tokens in zip(rows["doc_id"].to_pylist(), encoder.encode(rows["text"].to_pylist())):
                    ids.append(doc_id)
                    found.append(tokens + end)
                    total += len(found[-1]) // 4
                    if total >= file_tokens:
                        yield finish()
                        ids, found, total, number = [], [], 0, number + 1
        if ids:
            yield finish()

    dealt = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = materialize(dealt.mapInArrow(write, "part long, number long, file string, n_docs long, n_tokens long"), "token-files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return files.select("file", "n_docs", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame, kind: str = "bigint") -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the files that
    ``write_token_files`` returned: ``start`` counts the ids of all documents
    before it, and ``ids`` holds its own as little-endian 32-bit numbers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                source, name = open_folder(path)
                with source.open_input_file(name) as opened:
                    file = TokenFile(opened)
                    raw, documents = pa.py_buffer(file.ids().astype("<u4")), file.documents().combine_chunks()
                ends = np.r_[0, np.cumsum(documents["n_tokens"].to_numpy())]
                ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(documents), [None, pa.py_buffer(ends * 4), raw])
                table = pa.table({"doc_id": documents["doc_id"], "start": start + ends[:-1], "ids": ids})
                for rows in table.to_batches(1000):
                    yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["start"], rows["ids"].cast(pa.binary())], ["doc_id", "start", "ids"])

    count = files.count()
    return files.select("file", "start").repartitionByRange(max(count, 1), "start").mapInArrow(read, f"doc_id {kind}, start long, ids binary")
