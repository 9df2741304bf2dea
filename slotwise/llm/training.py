"""Training rows for the classifiers: which rows may teach, and a bounded,
repeatable sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by checksum of the id, is never learned
    from.  A null id counts as not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``(doc_id, text, label, fold)`` of at most ``rows`` labelled documents
    that are not held out: those whose ids have the smallest hashes, so the
    sample is the same in every run.  ``fold`` (0 to 7) splits it evenly.
    Null ids and labels are left out; of repeated ids one row is kept."""
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .where(~is_held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max(F.col(label)).cast("double").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # at most `rows` ids and labels, so the broadcast is bounded
    texts = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
             .groupBy("doc_id").agg(F.min("text").alias("text"), F.max("label").alias("label")))
    return texts.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label",
                        F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(8)).cast("int").alias("fold"))


def with_text_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``doc_id`` as text, for functions on pandas rows: there a null
    id would turn the others into floats, and large ones into their neighbours."""
    return docs.withColumn("doc_id", F.col("doc_id").cast("string"))


def with_ids_of(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` with ``doc_id`` of the type it has in ``docs`` again."""
    return rows.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
