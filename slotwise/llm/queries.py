"""The operators applied to the tables of a folder, with digests of their
results that are easy to compare between runs."""

from __future__ import annotations

import hashlib
import os
import secrets as secrets_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import decontamination, fingerprints, language, near_duplicates, pieces, pseudonyms, quality, repeats, secrets, token_files, toxicity, vector_codes
from slotwise.llm.training import is_held_out
from slotwise.session import delete_at_exit, fresh_folder, materialize


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def with_prediction(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, and whether it counts as toxic."""
    docs = table(spark, root, "documents")
    return with_prediction(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, table(spark, root, "labels"))), 0.3)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, and whether it counts as good."""
    docs = table(spark, root, "documents")
    return with_prediction(quality.score_quality(docs, quality.fit_quality(docs, table(spark, root, "labels"))), 0.7)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document."""
    docs = table(spark, root, "documents")
    found = language.identify_language(docs, language.fit_language(docs))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles, and the
    document kept of each."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"), size=4)


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of documents and of edited copies, and how alike they are."""
    found = fingerprints.edit_fingerprints(table(spark, root, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                        "near_edited", "near_next")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of tokens, and digests of its token ids and of
    the text decoded from them."""
    vocabulary = pieces.Vocabulary.read()
    found = pieces.decode_documents(pieces.encode_documents(table(spark, root, "documents"), vocabulary), vocabulary)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets: counts of the known forms, a digest
    of their places, and all places as ``kind:start:end``."""
    found = secrets.find_secrets(table(spark, root, "documents"))
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, secrets.KINDS)), s["kind"] + 1), s["start"].cast("string"), s["stop"].cast("string"))), ",")
    return found.select(
        "doc_id", *[F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long").alias(f"n_{k}") for i, k in enumerate(secrets.KINDS[:3])],
        F.sha2(named(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), named(F.col("spans")).alias("spans"))


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text with personal data replaced, and counts by kind.
    ``spark.slotwise.pseudonymKey`` holds the secret key; a session without it gets a
    random one, so that its pseudonyms match no other session's."""
    if not spark.conf.get("spark.slotwise.pseudonymKey", ""):
        spark.conf.set("spark.slotwise.pseudonymKey", secrets_.token_hex(32))
    key = spark.conf.get("spark.slotwise.pseudonymKey")
    found = pseudonyms.pseudonymize(table(spark, root, "documents"), key)
    return found.select("doc_id", "text", *[F.col("found")[k].cast("long").alias(f"n_{k}") for k in pseudonyms.KINDS])


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of each."""
    found = decontamination.contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without passages of 50 bytes or more that
    earlier documents have."""
    found = repeats.remove_repeats(table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings as codes of 16 bytes, with the error of each and of all
    that share its label."""
    found, books = vector_codes.compress_vectors(table(spark, root, "embeddings").select("vec_id", "embedding", "label"))
    found = materialize(found, "vector-codes")
    label = F.struct(F.coalesce("label", F.lit(0)).alias("label"), F.col("label").isNull().alias("none"))
    sums = found.groupBy(label.alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return found.withColumn("same", label).join(sums, "same").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place and ids in files of tokens, read back from them."""
    folder = fresh_folder(spark, "token-files")
    files = token_files.write_token_files(table(spark, root, "documents"), folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    delete_at_exit(spark, folder)
    return token_files.read_token_files(files).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                                      F.crc32("ids").alias("ids_crc32"))
