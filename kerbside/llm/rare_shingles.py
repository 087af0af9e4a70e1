"""Exact search for similar sets by their rarest shingles.

Two sets that share most of their shingles also share one of their rarest, in
any order that is the same for all sets.  Each set is therefore listed under
its first few shingles in order of frequency, and only sets that meet in a list
are compared.  Sets with a long common passage and own remainders meet
nowhere, however many they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.shingles import Shingler
from kerbside.llm.tables import stored

# Shingles are counted by their first bits: enough to tell common ones from rare ones, and any order gives the same links
COUNT_BITS = 20
# Sets of one list, or partners of one set, that one task compares
SHARE = 1000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, shingler = np.zeros(1 << COUNT_BITS, np.int64), Shingler()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            np.add.at(counts, shingler.shingles(text) >> np.uint64(64 - COUNT_BITS), 1)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(counts[found])], ["bucket", "count"])


def rarest(shingles: np.ndarray, counts: np.ndarray, similarity: int) -> np.ndarray:
    """The shingles under which a set is listed, rarest first: one of them is in every set that is similar enough."""
    order = np.lexsort((shingles, counts[shingles >> np.uint64(64 - COUNT_BITS)]))
    return shingles[order[:len(shingles) + similarity * len(shingles) // -100 + 1]]


def _list(counts: np.ndarray, similarity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sets = [shingler.shingles(text) for text in batch.column(2).to_pylist()]
            first = [rarest(x, counts, similarity) for x in sets]
            if not first:
                continue
            lengths = [len(x) for x in first]
            each = [np.repeat(column, lengths) for column in (batch.column(0).to_numpy(), batch.column(1).to_numpy(), np.array([len(x) for x in sets]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(first).view(np.int64)), *map(pa.array, each), pa.array(np.concatenate([np.arange(x) for x in lengths]))],
                ["shingle", "doc_id", "component", "size", "place"])

    return rows


def _verify(similarity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links of the first set of each group with the others; rows arrive group by group, first set first."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, group, first = Shingler(), None, np.zeros(0, np.uint64)
        for batch in batches:
            links = []
            for a, share, b, text in zip(*(batch.column(name).to_pylist() for name in ("a", "share", "doc_id", "text"))):
                own = shingler.shingles(text)
                if (a, share) != group:
                    group, first = (a, share), own
                    continue
                shared = len(np.intersect1d(first, own, assume_unique=True))
                if 100 * shared >= similarity * (len(first) + len(own) - shared):
                    links.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return verify


def links_between(texts: DataFrame, similarity: int) -> DataFrame:
    """All links ``a, b`` between documents of different components.

    ``texts`` is a stored table of ``doc_id, component, text`` without empty
    texts.  A list that holds one component only is not compared, and a long
    one is dealt to several tasks that together compare all its pairs.
    """
    found = texts.select("text").mapInArrow(_count, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[found["bucket"].to_numpy()] = found["count"].to_numpy()
    rows = stored(texts.select("doc_id", "component", "text").mapInArrow(
        _list(counts, similarity), "shingle long, doc_id long, component long, size long, place long"), "rare-shingles")

    # the smaller of two similar sets has the shared shingle even earlier
    early = F.expr(f"place <= size - ceil({2 * similarity} * size / {100 + similarity})")
    lists = stored(
        rows.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("component").alias("least"), F.max("component").alias("most"), F.max(early).alias("early"))
        .where("least < most AND early").select("shingle", F.ceil(F.col("sets") / SHARE).alias("parts")), "shingle-lists")
    listed = rows.join(lists, "shingle")
    smaller = listed.where(early).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    larger = listed.withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
    # shingles before the shared one are not shared, so the places limit what two sets have in common
    pairs = stored(smaller.alias("x").join(larger.alias("y"), F.expr(f"""
        x.shingle = y.shingle AND x.part = y.part AND x.component != y.component
        AND (x.size < y.size OR x.size = y.size AND x.doc_id < y.doc_id) AND 100 * x.size >= {similarity} * y.size
        AND {100 + similarity} * least(x.size - x.place, y.size - y.place) >= {similarity} * (x.size + y.size)""")).select(
        F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct(), "shingle-pairs")

    shares = pairs.groupBy("a").agg(F.ceil(F.count("*") / SHARE).alias("shares"))
    dealt = pairs.join(shares, "a").select("a", F.pmod(F.xxhash64("b"), "shares").alias("share"), F.col("b").alias("doc_id"))
    members = dealt.withColumn("later", F.lit(True)).unionAll(
        dealt.select("a", "share", F.col("a").alias("doc_id"), F.lit(False).alias("later")).distinct())
    return members.join(texts.select("doc_id", "text"), "doc_id").repartition("a", "share").sortWithinPartitions("a", "share", "later").select(
        "a", "share", "doc_id", "text").mapInArrow(_verify(similarity), "a long, b long")
