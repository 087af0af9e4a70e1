"""Exact duplicates of documents by composable polynomial fingerprints.

A text's fingerprint is a polynomial in its bytes, modulo two primes.  Chunks
are hashed on their own and combined by shifting the left hash by the length
of the right chunk, so a huge document is hashed in pieces of fixed size and
pieces that lie apart can be joined later.  Documents whose fingerprints and
lengths agree are then compared byte by byte, chunk after chunk, with the first
document of their group; a text that differs after all forms a group of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.tables import given_ids, join_spread, spans_for, stored, unique_ids
from kerbside.sources.tables import read_table

# Space, tab, line feed, vertical tab, form feed and carriage return do not count
BLANK = b" \t\n\x0b\x0c\r"
PRIMES = (2_147_483_647, 2_147_483_629)
BASE = 1_000_003
CHUNK = 65_536
# Members of a group that one task compares with its first document
GROUP_SHARE = 500

Fingerprint = tuple[int, int, int]  # two hashes and the length in bytes


def _powers(prime: int) -> np.ndarray:
    """BASE to the powers CHUNK - 1 down to 0, by doubling."""
    powers = np.ones(1, np.uint64)
    while len(powers) < CHUNK:
        powers = np.concatenate([powers * np.uint64(pow(BASE, len(powers), prime)) % np.uint64(prime), powers])
    return powers


POWERS = tuple(map(_powers, PRIMES))


def chunk_fingerprint(chunk: bytes) -> Fingerprint:
    """Fingerprint of at most CHUNK bytes; products below 2**39 sum to less than 2**55."""
    values = np.frombuffer(chunk, np.uint8).astype(np.uint64) + np.uint64(1)
    first, second = (int(np.dot(values, powers[CHUNK - len(values):])) % prime for powers, prime in zip(POWERS, PRIMES))
    return first, second, len(chunk)


def combine(left: Fingerprint, right: Fingerprint) -> Fingerprint:
    """Fingerprint of two texts in a row, from theirs alone."""
    first, second = ((x * pow(BASE, right[2], prime) + y) % prime for x, y, prime in zip(left, right, PRIMES))
    return first, second, left[2] + right[2]


def fingerprint(text: bytes) -> Fingerprint:
    """Fingerprint of a text of any length, chunk by chunk."""
    return reduce(combine, (chunk_fingerprint(text[at:at + CHUNK]) for at in range(0, len(text), CHUNK)), (0, 0, 0))


def same_text(left: bytes, right: bytes) -> bool:
    """Compare two texts chunk by chunk, up to the first chunk that differs."""
    a, b = memoryview(left), memoryview(right)
    return len(a) == len(b) and all(a[at:at + CHUNK] == b[at:at + CHUNK] for at in range(0, len(a), CHUNK))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1).to_pylist():
            bare = text.translate(None, BLANK)
            first, second, length = fingerprint(bare)
            rows.append((first << 32 | second, length, hashlib.sha256(bare).hexdigest()))
        prints, lengths, digests = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(prints, pa.int64()), pa.array(lengths, pa.int64()), pa.array(digests, pa.string())],
            ["doc_id", "points", "print", "length", "text_sha256"])


def _differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose text is not that of the first row of their group; rows arrive group by group, first row first."""
    group, kept = None, b""
    for batch in batches:
        doc_ids = []
        columns = (batch.column(name).to_pylist() for name in ("print", "length", "share", "doc_id", "text"))
        for *key, doc_id, text in zip(*columns):
            bare = text.translate(None, BLANK)
            if key != group:
                group, kept = key, bare
            elif not same_text(kept, bare):
                doc_ids.append(doc_id)
        yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64())], ["doc_id"])


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they agree without white space.  The document with
    the most characters, then the smallest ``doc_id``, stays.  A null text is
    empty.  Rows that repeat a ``doc_id`` or have none are members like any
    other; where such a row stays, ``keep_id`` is a number above all ids.
    """
    rows, replaced = unique_ids(documents)
    return given_ids(_groups(rows), replaced)


def _groups(documents: DataFrame) -> DataFrame:
    """The duplicate groups of rows that each have their own ``doc_id``."""
    text = F.coalesce("text", F.lit(""))
    source = documents.select(F.col("doc_id").cast("long"), text.cast("binary").alias("text"), F.char_length(text).cast("long").alias("points"))
    measured = stored(source.mapInArrow(_measure, "doc_id long, points long, print long, length long, text_sha256 string"), "fingerprints")
    key, spans = ["print", "length"], spans_for(measured.count())
    first = F.min(F.struct((-F.col("points")).alias("points"), "doc_id"))
    groups = measured.groupBy(*key).agg(first["doc_id"].alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")

    shares = F.ceil(F.col("group_size") / GROUP_SHARE)
    members = join_spread(measured, groups, key, "doc_id", spans).select(
        "doc_id", *key, (F.col("doc_id") != F.col("keep_id")).alias("later"),
        F.explode(F.when(F.col("doc_id") == F.col("keep_id"), F.sequence(F.lit(0), shares - 1))
                  .otherwise(F.array(F.pmod(F.xxhash64("doc_id"), shares)))).alias("share"))
    texts = members.join(source.select("doc_id", "text"), "doc_id")
    differing = stored(
        texts.repartition(*key, "share").sortWithinPartitions(*key, "share", "later", "doc_id")
        .mapInArrow(_differing, "doc_id long").distinct(), "fingerprint-clashes")

    # a text that only shares its fingerprint is told apart by its digest
    clash = F.when(F.col("differs"), F.col("text_sha256")).otherwise("").alias("clash")
    told = measured.join(differing.withColumn("differs", F.lit(True)), "doc_id", "left").select(*measured.columns, clash)
    final = told.groupBy(*key, "clash").agg(first["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))
    return join_spread(told, final, [*key, "clash"], "doc_id", spans).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def without_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` without the rows that repeat another's text."""
    rows, replaced = unique_ids(documents)
    kept = _groups(rows).where("kept").select("doc_id")
    return given_ids(rows.join(kept, "doc_id", "left_semi").select(*documents.columns), replaced)


def find_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The duplicate group of every row of ``documents``."""
    return duplicate_groups(read_table(spark, folder, "documents"))
