"""Small made-up texts against plain Python versions of the same rules; all
credentials, numbers and insults here are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotwise.llm import (decontamination, fingerprints, language, near_duplicates, pieces, pseudonyms, quality, repeats,
                          secrets, toxicity)

SCHEMA = "doc_id BIGINT, text STRING, score STRING, words STRING"  # the last two clash with names that operators use
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(WORDS) for _ in range(n))


def table(spark, texts, first=1):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts, first)], SCHEMA)


ODD = [None, "", " ", "\n\n", "a", "é😀", "x" * 3000, "a b " * 900]


def odd_rows(spark):
    """Odd texts, one of them twice, and a row without an id."""
    return table(spark, ODD).unionByName(table(spark, ["a"], 5)).unionByName(table(spark, ["no id"]).withColumn("doc_id", F.lit(None).cast("bigint")))


OPERATORS = {
    "secrets": secrets.find_secrets,
    "pseudonyms": lambda d: pseudonyms.pseudonymize(d, "key"),
    "near duplicates": near_duplicates.near_duplicates,
    "repeats": repeats.remove_repeats,
    "fingerprints": fingerprints.edit_fingerprints,
    "language": lambda d: language.identify_language(d, None),
    "quality": lambda d: quality.score_quality(d, None),
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.ToxicityModel({}, None, None, 0.1)),
    "contamination": lambda d: decontamination.contamination(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    "pieces": lambda d: pieces.decode_documents(pieces.encode_documents(d, pieces.Vocabulary.read()), pieces.Vocabulary.read()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables_give_a_row_each(spark, name):
    rows = odd_rows(spark)
    assert len(OPERATORS[name](rows).collect()) == len(ODD) + 2
    assert OPERATORS[name](rows.limit(0)).collect() == []


def test_known_secrets_and_random_strings_are_found(spark):
    r = random.Random(3)
    token = "".join(r.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40))
    text = f"é password = 'hunter2hunter2' AKIA{'Q7' * 8} {'0a' * 16} token: short then {token} and a-plain-path-2024-of-words-words-words"
    spans = secrets.find_secrets(table(spark, [text])).first().spans
    found = {secrets.KINDS[s.kind]: text[s.start:s.stop] for s in spans}
    assert found == {"assign": "password = 'hunter2hunter2", "access": "AKIA" + "Q7" * 8, "hex": "0a" * 16, "random": token}


IDENTIFIERS = """GoogleAnalytics4Setup ThinkPadX1CarbonGen9 Java8StreamGroupingBy Windows11UpdateGuide Python3AsyncGenerator
    Http2ConnectionHandler Sha256ChecksumVerifier Utf8StringDecoderTest Oauth2ClientRegistry Base64ImageConverter Samsung4kMonitorReview""".split()


def random_strings(seed: int, count: int, length: int = 24) -> list[str]:
    """Made-up credentials."""
    r = random.Random(seed)
    return ["".join(r.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(length)) for _ in range(count)]


def test_ordinary_names_are_no_random_strings(spark):
    assert [r.doc_id for r in secrets.find_secrets(table(spark, IDENTIFIERS)).collect() if r.spans] == []
    assert [r.doc_id for r in secrets.find_secrets(table(spark, IDENTIFIERS[:1])).collect() if r.spans] == []
    mixed = secrets.find_secrets(table(spark, IDENTIFIERS + random_strings(4, 200))).where(F.size("spans") > 0).collect()
    assert min(r.doc_id for r in mixed) > len(IDENTIFIERS) and len(mixed) > 180


def test_copies_of_one_string_do_not_hide_others(spark):
    strings = random_strings(4, 200)
    found = lambda texts: {r.doc_id for r in secrets.find_secrets(table(spark, texts)).where(F.size("spans") > 0).collect()}
    alone = found(strings)
    for copied in strings[:3]:
        assert {i for i in found(strings + [copied] * 2000) if i <= len(strings)} == alone


def test_the_corpus_keeps_documents_with_secrets_but_not_the_secrets(spark):
    import corpus_pipeline

    texts = ["\ufeffé😀 The secret: practising daily", f"a password = 'hunter2hunter2' b token=AKIA{'Q7' * 8}; {'0a' * 16}", "plain", None]
    rows = corpus_pipeline.without_secrets(spark, table(spark, texts), "")
    assert rows.columns == ["doc_id", "text", "score", "words"]
    assert [r.text for r in rows.orderBy("doc_id").collect()] == [
        "\ufeffé😀 The secret: <secret-assign> daily", "a password = '<secret-assign>' b token=<secret-assign>; <secret-hex>", "plain", None]


def test_pseudonyms_keep_format_and_links(spark):
    text = "4111 1111 1111 1111, +1 (212) 555-0100, 10.0.0.1, 078-05-1120, 1999-12-31, ann@mail.test; 1234567812345678 stays"
    one, two = (r.text for r in pseudonyms.pseudonymize(table(spark, [text, "again 10.0.0.1 and 1999-12-31"]), "key").orderBy("doc_id").collect())
    shape = lambda t: re.sub(r"\d", "0", t)
    card, phone, ip, ssn, day, mail = one.split("; ")[0].split(", ")
    assert shape(card) == "0000 0000 0000 0000" and phone.startswith("+1 (") and shape(ssn) == "000-00-0000" and "ann" not in mail
    digits = [int(c) for c in reversed(card.replace(" ", ""))]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert ip in two and day in two and one.endswith("1234567812345678 stays") and "10.0.0.1" not in two


def test_the_permutation_of_addresses_has_no_collision(spark):
    ips = [f"10.0.{a}.{b}" for a in range(8) for b in range(250)]
    out = pseudonyms.pseudonymize(table(spark, [" ".join(ips)]), "key").first().text.split()
    assert len(set(out)) == len(ips) and not set(out) & set(ips)


def test_near_duplicates_match_brute_force(spark):
    r, texts = random.Random(5), []
    for k in range(40):
        base = prose(k, 60).split()
        for edits in (0, 1, 2, 3, 4):
            copy = list(base)
            for _ in range(edits):
                copy[r.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 5 * len(a & b) >= 4 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {x.doc_id: x.component_id for x in near_duplicates.near_duplicates(table(spark, texts, 0)).collect()}
    assert found == dict(enumerate(group))


def test_signatures_of_unrelated_long_texts_differ():
    one, two = (near_duplicates.short_signature(near_duplicates.signature_of(near_duplicates.shingle_set(prose(k, 1000), 5))) for k in (1, 2))
    assert (one == two).mean() < 0.05


def test_benchmark_phrases_are_found_whole(spark):
    item, short = prose(1, 30), "Tiny item"
    texts = [prose(2, 50) + " " + " ".join(item.split()[5:20]) + " end", "a TINY, item!", " ".join(item.split()[:12]), prose(3, 40)]
    items = spark.createDataFrame([(7, item), (8, short), (9, None)], "item_id BIGINT, text STRING")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontamination.contamination(table(spark, texts), items).collect()}
    assert found == {1: (66, 15, ["7"], True), 2: (3, 2, ["8"], True), 3: (12, 0, [], False), 4: (40, 0, [], False)}


def test_benchmark_items_with_changed_words_are_near(spark):
    words = [f"word{i}" for i in range(20)]
    item, short = " ".join(words), "one two three four five six seven"
    changed = " ".join("new" if i == 10 else w for i, w in enumerate(words))
    # the second item's changed word occurs in another text
    texts = [changed, "one two three other five six seven", "four is elsewhere", "one two three " * 3]
    items = spark.createDataFrame([(7, item), (8, short)], "item_id BIGINT, text STRING")
    found = {r.doc_id: (r.n_hit, r.near_items) for r in decontamination.contamination(table(spark, texts), items).collect()}
    assert found == {1: (0, ["7"]), 2: (0, ["8"]), 3: (0, []), 4: (0, [])}


def test_repeats_match_brute_force(spark):
    shared = prose(9, 12)
    texts = [shared + prose(1, 9), prose(2, 9) + shared, "é" + shared[:49], shared * 2, "short"]
    first, expected = {}, {}
    for i, t in enumerate(texts):
        b = t.encode()
        gone = set()
        for p in range(len(b) - 49):
            if first.setdefault(b[p:p + 50], i) < i:
                gone |= set(range(p, p + 50))
        expected[i] = (len(gone), bytes(c for k, c in enumerate(b) if k not in gone))
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(table(spark, texts, 0)).collect()} == expected


def test_fingerprints_add_up():
    of, a, b, c = fingerprints.Fingerprint.of, prose(1, 80), prose(2, 80), prose(3, 80)
    assert str(of(f"{a}\n{b}")) == str(of(f"{b}\n{a}")) == str(of(f"{a}\n{b}\n{c}") - of(c)) != str(of(a))
    assert of(a).likeness(of(a)) == 1 and of(a).likeness(of(b)) < 0.3 < of(f"{a}\n{b}").likeness(of(f"{a}\n{c}")) < 0.7


def test_edited_text_takes_the_next_documents_beginning(spark):
    rows = {r.doc_id: r.edited for r in fingerprints.edit_fingerprints(table(spark, ["abcde", "123", "xyzw"])).collect()}
    assert rows == {1: "abc12", 2: "12x", 3: "xyab"}


def test_pieces_match_the_library(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    r = random.Random(1)
    texts = [t or "" for t in ODD] + ["".join(r.choice(s) for _ in range(40)) for s in ("the ers", "ab  a", " \t\n=-", "ing ñé😀▁") for _ in range(50)]
    encoder = pieces.Encoder(pieces.Vocabulary.read())
    for text, raw in zip(texts, encoder.encode(texts)):
        ids = [int.from_bytes(raw[k:k + 4], "little") for k in range(0, len(raw), 4)]
        assert ids == model.encode(text) and pieces.decode(ids, encoder.vocabulary.pieces) == model.decode(ids)


def test_very_long_words_match_the_library():
    """Made-up words of 200,000 characters without a space: random letters and digits, one repeated, and Chinese."""
    import sentencepiece

    draw = random.Random(5)
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder = pieces.Encoder(pieces.Vocabulary.read())
    alphabets = ["abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", "ACGT", "=", [chr(c) for c in range(0x4E00, 0x9000)]]
    for alphabet in alphabets:
        word = "".join(draw.choices(alphabet, k=200_000))
        assert np.frombuffer(encoder.encode([word])[0], np.int32).tolist() == model.encode(word)


def test_recurring_words_are_encoded_once(monkeypatch):
    """Made-up words: one that every text has stays known while many others come and go."""
    seen, encode_words = [], pieces.encode_words
    monkeypatch.setattr(pieces, "encode_words", lambda words, v: seen.extend(words) or encode_words(words, v))
    encoder = pieces.Encoder(pieces.Vocabulary.read(), most=20)
    for k in range(50):
        encoder.encode([f"common rare{k} odd{k}"])
    assert seen.count("▁common") == 1 and len(encoder.known) + len(encoder.older) < 30


def test_classifiers_on_held_out_documents(spark, sf001):
    from slotwise.llm import queries

    docs, labels = queries.table(spark, sf001, "documents"), queries.table(spark, sf001, "labels")
    right = lambda scores, label: scores.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right(queries.quality_scores(spark, sf001), "quality") > 0.95
    assert right(queries.toxicity_scores(spark, sf001), "toxic") > 0.85
    known = queries.document_languages(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert known.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


LARGE = [2**53 + 1, 2**62 + 3, -(2**60) - 1, None, 0, *(2**61 + 7 * i for i in range(400))]


@pytest.mark.parametrize("name", OPERATORS)
def test_large_ids_come_back_unchanged(spark, name):
    rows = spark.createDataFrame([(i, prose(k, 12), "x", "y") for k, i in enumerate(LARGE)], SCHEMA).coalesce(1)
    assert sorted(str(r.doc_id) for r in OPERATORS[name](rows).select("doc_id").collect()) == sorted(map(str, LARGE))


def test_many_languages_are_all_learned(spark):
    texts = [(i, " ".join([chr(0x4E00 + 40 * (i % 230) + k) for k in range(30)]), f"l{i % 230:03}") for i in range(1380)]
    model = language.fit_language(spark.createDataFrame(texts, "doc_id BIGINT, text STRING, lang STRING"), rows=460)
    assert len(model.languages) == 230


def test_long_repetitive_texts_keep_a_sensible_likeness():
    one, two = (fingerprints.Fingerprint.of("the same line of a log\n" * n) for n in (32_767, 32_768))
    assert one.likeness(two) > 0.99


def test_pipeline_judges_rows_without_ids_and_keeps_clean_ones(spark, scratch_dir):
    import corpus_pipeline

    item = prose(1, 40)  # made-up texts: a benchmark item, copies of one text, and clean ones
    texts = [(None, item), (7, item), (None, prose(2, 40)), (None, prose(2, 40)), (3, prose(2, 40)), (3, prose(4, 40)), (None, None), (5, "")]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in texts], "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id STRING, text STRING").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([(7, 0, 1), (3, 0, 1)], "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{scratch_dir}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert stages["toxicity"](spark, docs, scratch_dir).count() == len(texts)  # too few labels to drop anything
    assert sorted(r.text or "" for r in stages["near duplicates"](spark, docs, scratch_dir).collect()) == sorted(["", "", item, prose(2, 40), prose(4, 40)])
    assert stages["benchmark decontamination"](spark, docs, scratch_dir).where(F.col("text") == item).isEmpty()
    assert sorted(r.text for r in corpus_pipeline.run(spark, scratch_dir).collect()) == sorted(["", "", prose(2, 40), prose(4, 40)])


def test_documents_reach_python_in_small_batches(spark):
    """Each stage with Python functions bounds the rows of a batch, and keeps a smaller bound that is set already."""
    import corpus_pipeline

    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    docs = spark.range(1200).coalesce(1).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    largest = lambda: max(r.n for r in docs.mapInPandas(lambda batches: (b.head(1).assign(n=len(b))[["n"]] for b in batches), "n long").collect())
    try:
        for bound, expected in (("10000", 500), ("0", 500), ("100", 100)):
            spark.conf.set(name, bound)
            corpus_pipeline.without_near_duplicates(spark, docs.limit(3), "")
            assert largest() == expected
    finally:
        spark.conf.set(name, before)
