"""Bounded samples of labelled documents, from which the classifiers learn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.tables import stored


# Parts, by a hash of the id, in which each label's rows are ranked; Spark cuts rankings of up to 1000 rows early
PARTS = 16


def fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def sample_per_label(labelled: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` documents of each ``label``, the first by a hash of ``doc_id``: ``doc_id, label``.

    A document labelled more than once counts with its smallest label; null
    labels and ids are left out.  Every part of a label is cut to its share
    before the shuffle, so a common label is no hot key.
    """
    known = labelled.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(label).alias("label"))
    order = Window.partitionBy("label", "_part").orderBy(F.xxhash64("doc_id"), "doc_id")
    ranked = known.withColumn("_part", F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(PARTS))).withColumn("_rank", F.row_number().over(order))
    return ranked.where(F.col("_rank") <= max(1, rows // PARTS)).drop("_rank", "_part")


def with_texts(sample: DataFrame, documents: DataFrame, job: str) -> DataFrame:
    """The sample with its documents' texts (null is empty), stored; the sample is bounded, so it is broadcast."""
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return stored(texts.join(F.broadcast(sample), "doc_id").repartition(16), job)
