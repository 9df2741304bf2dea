"""From raw documents to tokens: drop toxic documents, near-duplicates and
contaminated documents, hide secrets, then encode the texts.

Each stage takes ``(spark, docs, sf_dir)`` and works on what the one before
kept; its result is written and read again, so a lost executor never costs more
than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import decontamination, near_duplicates, pieces, secrets, toxicity
from slotwise.llm.queries import table
from slotwise.session import materialize, pass_few_rows


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_number``, a hash of each row's place in its file, which
    stays the same however often the files are read.  Rows that aren't in files yet
    are written first."""
    number = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row_number")
    try:
        return docs.select("*", number)
    except AnalysisException:
        return materialize(docs, "rows").select("*", number)


def judged(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``decide`` keeps.  It sees every row under an id of
    its own, so rows without an id, or with the id of another one, are judged too."""
    rows = numbered(docs)
    decisions = decide(rows.select(F.col("row_number").alias("doc_id"), "text"))
    dropped = decisions.where("not keep").select(F.col("doc_id").alias("row_number"))
    return rows.join(dropped, "row_number", "left_anti").select(docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.3; all of them if there are too few labels to learn from."""
    pass_few_rows(spark)
    model = toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels"))
    if model.trees is None:
        return docs
    return judged(docs, lambda rows: toxicity.score_toxicity(rows, model).select("doc_id", (F.col("score") < 0.3).alias("keep")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    pass_few_rows(spark)
    return judged(docs, lambda rows: near_duplicates.near_duplicates(rows).select("doc_id", F.col("kept").alias("keep")))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth are benchmark passages."""
    items = table(spark, sf_dir, "benchmark")
    return judged(docs, lambda rows: decontamination.contamination(rows, items).select("doc_id", (~F.col("contaminated")).alias("keep")))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with marks in the places of secrets."""
    return secrets.hide_secrets(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, ids, text)``: token ids and the text they decode to."""
    pass_few_rows(spark)
    vocabulary = pieces.Vocabulary.read()
    return pieces.decode_documents(pieces.encode_documents(docs, vocabulary), vocabulary)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
