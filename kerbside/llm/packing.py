"""Packing of tokenised documents into training sequences of fixed capacity.

Documents longer than a sequence are cut into pieces.  The pieces' length
histogram, which has at most one bin per length, is packed on its own: lengths
are placed longest first, each into the emptiest pack that holds it, and the
packs are kept as patterns with counts.  The patterns then go back to the
pieces by rank: the r-th piece of a length takes the r-th place of that length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.tables import spans_for, stored, with_running_total
from kerbside.llm.wordpieces import piece_table, tokenizer_path
from kerbside.sources.tables import read_table

CAPACITY = 2048
END_ID = 1
# Pieces that a task hands back at once
BATCH_PIECES = 1000


def token_pieces(documents: DataFrame, path: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The token ids of every document, cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    Every document ends with ``end_id``, so a null or empty text is one piece
    of length 1.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, end = piece_table(tokenizer_path(path)).__getitem__, end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = b"".join(map(pieces, text.split())) + end
                rows += [(doc_id, at // 4, len(ids) // 4, ids[at:at + 4 * capacity]) for at in range(0, len(ids), 4 * capacity)]
                if len(rows) >= BATCH_PIECES:
                    yield piece_batch(rows)
                    rows = []
            if rows:
                yield piece_batch(rows)

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return documents.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def piece_batch(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
    """Arrow batch of pieces given as ``(doc_id, start, doc_tokens, ids)``."""
    doc, start, total, ids = zip(*rows)
    long = pa.int64()
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, long), pa.array(start, long), pa.array([len(x) // 4 for x in ids], long), pa.array(total, long), pa.array(ids, pa.binary())],
        ["doc_id", "start", "length", "doc_tokens", "ids"])


class Place(NamedTuple):
    """Places of one length in one pattern: ranks ``first`` to ``last`` of that length, ``each`` to a sequence."""

    length: int
    first: int
    last: int
    sequence: int
    offset: int
    each: int


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[Place]:
    """Places for all lengths of ``histogram`` (length to count), shortest pack first."""
    packs: list[tuple[int, int, int, tuple]] = []  # (-room, number, count, ((length, each), ...)), emptiest first
    made = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if packs and -packs[0][0] >= length:
                room, number, count, parts = heapq.heappop(packs)
                used, each = min(count, left), 1
                if used < count:
                    heapq.heappush(packs, (room, number, count - used, parts))
            else:
                each = min(left, capacity // length)
                room, used, parts = -capacity, left // each, ()
            made += 1
            heapq.heappush(packs, (room + each * length, made, used, (*parts, (length, each))))
            left -= used * each
    return rank_places((count, parts) for _, _, count, parts in sorted(packs, key=lambda pack: pack[1]))


def rank_places(patterns: Iterable[tuple[int, tuple]]) -> list[Place]:
    """Places of all ``patterns``, given as ``(count, ((length, each), ...))``, numbered in their order."""
    taken: dict[int, int] = {}
    places, sequence = [], 0
    for count, parts in patterns:
        offset = 0
        for length, each in parts:
            first = taken.get(length, 0)
            taken[length] = first + count * each
            places.append(Place(length, first, taken[length] - 1, sequence, offset, each))
            offset += length * each
        sequence += count
    return places


def length_histogram(pieces: DataFrame) -> dict[int, int]:
    """Number of ``pieces`` of each ``length``."""
    return {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``capacity``);
    its other columns are kept.  It is read several times, so pass a stored
    table.  Only the histogram, at most ``capacity`` rows, reaches the driver.
    The table of places grows with the number of lengths, not of documents.
    An empty table gives no rows.
    """
    bins = length_histogram(pieces)
    return place_by_rank(pieces, pack_histogram(bins, capacity), sum(bins.values()))


def place_by_rank(pieces: DataFrame, patterns: list[Place], rows: int) -> DataFrame:
    """Give the r-th of the ``pieces`` of a length the r-th place of that length; ``rows`` is their number."""
    places = pieces.sparkSession.createDataFrame(
        patterns, "place_length long, first long, last long, sequence long, place_offset long, each long")
    one = pieces.withColumn("_at", F.struct("doc_id", "start")).withColumn("_one", F.lit(1))
    ranked = with_running_total(one, "length", "_at", "_one", "_rank", spans_for(rows))
    at = F.col("_rank") - F.col("first")
    return (
        ranked.join(F.broadcast(places), (F.col("length") == F.col("place_length")) & F.col("_rank").between(F.col("first"), F.col("last")))
        .withColumn("sequence_id", F.col("sequence") + F.floor(at / F.col("each")))
        .withColumn("offset", F.col("place_offset") + F.pmod(at, "each") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids: one row per ``sequence_id`` with ``ids`` in order of ``offset``, and its ``length``.

    ``packed`` is the result of ``pack`` on pieces that still carry ``ids``.
    A sequence gathers at most one capacity of tokens.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), ids.alias("ids"))


def packed_documents(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids.

    Repeated rows are packed once each; null and empty texts are one end
    token.  Columns: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``.
    """
    pieces = token_pieces(documents, path).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(stored(pieces, "token-pieces"))


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 2048 tokens."""
    return packed_documents(read_table(spark, folder, "documents"))
