"""Exact token counts per document without building its token ids.

Texts are split into pre-tokens.  Each worker asks the tokenizer once for every
distinct pre-token; the pieces found are joined to the pre-tokens of each
document and summed.  The join stays inside the task: text is read once and
nothing is shuffled, so a document or a word that is very common costs no more
than any other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.wordpieces import piece_counts, tokenizer_path
from kerbside.sources.tables import read_table

CONTEXT = 2048


def count_tokens(texts: list[bytes], path: str) -> list[int]:
    """Tokens of each UTF-8 text: how often each pre-token occurs in it, times the pre-token's own tokens."""
    known = piece_counts(path)
    return [sum(times * known[pretoken] for pretoken, times in Counter(text.split()).items()) for text in texts]


def token_counts(documents: DataFrame, path: str | None = None, limit: int = CONTEXT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.

    Tokens are those of the tokenizer file ``path`` without added special
    tokens; special strings inside a text count as the tokenizer reads them.
    A null or empty text has 0 bytes and 0 tokens.  Repeated rows each give a
    row, and an empty table gives none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = tokenizer_path(path)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(count_tokens(texts, file), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    counted = documents.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every row of ``documents``, with those over 2048 tokens marked."""
    return token_counts(read_table(spark, folder, "documents"))
