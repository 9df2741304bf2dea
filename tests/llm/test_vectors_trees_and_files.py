"""Vector codes, conversation trees and token files against plain versions of
the same rules; all turns and texts here are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slotwise.llm import conversation_tree, token_files, vector_codes

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# ------------------------------------------------------------- vector codes

VECTORS = "vec_id BIGINT, embedding ARRAY<FLOAT>, code STRING, near STRING"  # the last two clash with names that the operator uses


def codes_by_hand(rows, parts, entries, rounds):
    values = np.floor(np.array([v for _, v in sorted(rows)]).astype(np.float32).astype(float) * 256).astype(int).reshape(len(rows), parts, -1)
    books = values[:entries].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        squared = ((values[:, :, None] - books[None]) ** 2).sum(axis=3)
        code = squared.argmin(axis=2)
        for p in range(parts if left else 0):
            for k in set(code[:, p]):
                books[p, k] = values[code[:, p] == k, p].sum(axis=0) // (code[:, p] == k).sum()
    return {i: (bytes(c.tolist()), int(e)) for (i, _), c, e in zip(sorted(rows), code, squared.min(axis=2).sum(axis=1))}, books


@pytest.mark.parametrize("rounds, spread, keep", [(0, 1.0, 8), (2, 1.0, 8), (6, 1.0, 2), (5, 0.01, 4)])
def test_codes_equal_full_comparisons(spark, rounds, spread, keep):
    r = np.random.default_rng(rounds)
    rows = [(i, (r.normal(size=8) * spread).tolist()) for i in range(700)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]  # one vector many times; small spreads give many ties
    found, books = vector_codes.compress_vectors(spark.createDataFrame([(*x, "a", "b") for x in rows], VECTORS), parts=4, entries=20, rounds=rounds, keep=keep)
    expected, expected_books = codes_by_hand(rows, 4, 20, rounds)
    assert {x.vec_id: (bytes(x.code), x.error) for x in found.collect()} == expected
    assert (books == expected_books).all()


def test_unusable_vectors_are_left_out_and_few_vectors_code_themselves(spark):
    good = [1.0, -2.0, 3.0, 1e30]
    rows = [(1, None), (2, []), (3, [1.0, None, 2.0, 3.0]), (4, [1.0, float("nan"), 2.0, 3.0]), (5, [float("-inf")] * 4), (6, good), (6, good), (None, good), (8, [1.0])]
    df = spark.createDataFrame([(*x, "a", "b") for x in rows], VECTORS)
    found, books = vector_codes.compress_vectors(df, parts=2)
    assert [(x.vec_id, bytes(x.code), x.error, x.near) for x in found.orderBy("vec_id").collect()] == [(None, b"\0\0", 0, "b"), (6, b"\0\0", 0, "b"), (6, b"\0\0", 0, "b")]
    assert books.shape == (2, 3, 2)
    assert vector_codes.compress_vectors(df.where("vec_id < 6"))[0].collect() == []


# ------------------------------------------------------- conversation trees

TURNS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, depth STRING"


def tree_by_hand(conversations):
    members, ends = {}, {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
        ends.setdefault(turns, []).append(conv)
    below = {path: [p for p in members if len(p) == len(path) + 1 and p[:-1] == path] for path in members}

    def subtree(path):
        leaves, saved = (1, 0) if not below[path] else map(sum, zip(*map(subtree, below[path])))
        return leaves, saved + ((len(members[path]) - 1) * len(path[-1][1]) if path else 0)

    digest = lambda path: hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest()
    return sorted((min(m), len(path), min(members[path[:-1]]) if path else -1, len(m), len(below[path]), *subtree(path), digest(path))
                  for path, m in members.items())


def nodes_of(df):
    return sorted((x.conv_id, x.depth, -1 if x.parent_conv_id is None else x.parent_conv_id, x.n_convs, x.n_children, x.n_leaves, x.saved, x.ends_sha256) for x in df.collect())


def test_tree_equals_one_built_by_hand(spark):
    r = random.Random(5)
    talks = {c: tuple((r.choice("ua"), r.choice(["", "é😀", "hello", "why"])) for _ in range(r.randint(0, 6))) for c in range(400)}
    talks |= {c: (("u", "same"), ("a", "copy")) for c in range(1000, 1300)}  # copies that fill several shards
    talks[5000] = (("u", "same"),) + (("a", "on and on"),) * 100  # longer than a padded matrix
    talks[5001] = talks[5000] + (("u", "end"),)
    rows = [(c, i, role or None, text or None, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    found = conversation_tree.prefix_tree(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in talks], "conv_id BIGINT"))
    assert nodes_of(found) == tree_by_hand(talks)


def test_odd_turns(spark):
    rows = [(1, 2, "u", "b", ""), (1, None, None, None, ""), (1, 2, "u", "b", ""), (None, 1, "u", "lost", ""), (2, 0, "", "", "")]
    df = spark.createDataFrame(rows, TURNS)
    assert nodes_of(conversation_tree.prefix_tree(df)) == tree_by_hand({1: (("", ""), ("u", "b"), ("u", "b")), 2: (("", ""),)})
    assert conversation_tree.prefix_tree(df.limit(0)).collect() == []


# -------------------------------------------------------------- token files

def test_a_token_file_answers_like_a_list():
    r = np.random.default_rng(1)
    for size, bits in ((0, 4), (1, 1), (512, 3), (5000, 16)):
        ids = r.integers(0, min(2 ** bits, 40), size, np.uint32)
        documents = pa.RecordBatch.from_pydict({"doc_id": [7], "n_tokens": [size]})
        file = token_files.TokenFile(pa.BufferReader(token_files.token_file(ids, bits, documents)))
        assert (file.ids() == ids).all() and len(file) == size and file.documents().to_pylist() == documents.to_pylist()
        assert [file.token(i) for i in range(0, size, 97)] == ids[::97].tolist()
        for token in (0, 3, 2 ** bits - 1, 2 ** bits):
            places = np.flatnonzero(ids == token)
            assert list(file.places(token)) == places.tolist() and file.count(token) == len(places)
            assert file.count(token, 100, 400) == ((places >= 100) & (places < 400)).sum()
    with pytest.raises(IndexError):
        file.token(5000)


def test_texts_come_back_as_the_tokenizer_encodes_them(spark, scratch_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = ["", None, " ", "\n\n", "Hello, World.", "it's we'll x's.", "İstanbul ΣΑΣ. e\u0301a\u0300 ,.", "<|endoftext|> a<|endoftext|>b.", "tab\tand\x1cmore\u00a0blanks\u2003.",
             "..", ".a,", "漢字かな。 한국어 ١٢٣ 12 3rd", "😀😀 \U0001f469\u200d\U0001f4bb", "x" * 5000, "word " * 3000, "ﬁ ǅ ß ẞ º"]
    rows = [(None if i == 4 else 100 - i, t, "x") for i, t in enumerate(texts)] + [(100, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, ids STRING")
    files = token_files.write_token_files(docs, f"{scratch_dir}/tokens", TOKENIZER, 2, file_tokens=50)
    assert files.count() > 3
    found = [(x.start, x.doc_id, np.frombuffer(bytes(x.ids), "<u4").tolist()) for x in token_files.read_token_files(files).collect()]
    start, expected = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((start, doc_id, ids))
        start += len(ids)
    assert sorted(found) == expected
    empty = token_files.write_token_files(docs.limit(0), f"{scratch_dir}/none", TOKENIZER, 2)
    assert token_files.read_token_files(empty).collect() == []


def test_recurring_words_stay_known():
    """Made-up words: one that every text has stays known while many others come and go."""
    with open(TOKENIZER) as file:
        encoder = token_files.WordEncoder(file.read(), most=20)
    known = encoder["common"]
    for k in range(50):
        assert encoder.encode([f"common rare{k} odd{k}"])[0].startswith(known)
        assert encoder["common"] is known
    assert len(encoder) + len(encoder.older) < 30


def test_tasks_of_a_process_share_an_encoder():
    with open(TOKENIZER) as file:
        model = file.read()
    assert token_files.word_encoder(model) is token_files.word_encoder(model)
