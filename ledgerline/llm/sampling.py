"""A bounded, repeatable sample of labelled texts to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged


def fold(doc_id: Column | str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def labelled_sample(spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents as ``(doc_id, label, text)``, chosen by a hash of their id.

    A document labelled more than once counts once, with its largest label. The chosen ids are few enough to
    broadcast, so the corpus is scanned but not shuffled.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select("doc_id", "text").where("text is not null")
    return staged(spark, texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text"), "labelled")
