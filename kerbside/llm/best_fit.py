"""Packing into as few sequences as possible, by a grouping genetic algorithm.

Documents of one length are interchangeable, so the algorithm works on the
length histogram: a solution is a set of patterns (lengths that share a
sequence) with counts.  A child takes whole well-filled patterns from one
parent, then the patterns of the other that still find their documents; the
documents displaced are put back by best fit.  Populations evolve on islands,
one Spark task each, and send their best solution to the next island between
epochs.  The best solution then goes to the documents by rank.
"""

from __future__ import annotations

import json
import math
import os
import random
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.bytepieces import byte_encoder
from kerbside.llm.packing import BATCH_PIECES, length_histogram, piece_batch, place_by_rank, rank_places
from kerbside.llm.tables import stored
from kerbside.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
TOKENIZER = "byte_bpe_50k.json"

ISLANDS = 4
EPOCHS = 2
POPULATION = 4
# Children born on each island in one epoch
CHILDREN = 12
SOLUTIONS = "island int, patterns string"

Pattern = tuple[tuple[int, int], ...]  # (length, how many of it) in one sequence, longest first
Solution = dict[Pattern, int]


def token_pieces(documents: DataFrame, path: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The token ids of every document with ``end_id`` after them; those over ``capacity`` are cut.

    The first piece of a cut document takes what is left over by the full
    ones.  Returns ``doc_id, start, length, doc_tokens, ids`` (little-endian
    unsigned 32-bit); a null or empty text is one piece of length 1.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)).encode
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text.decode("utf-8", "replace")) + end
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                rows += [(doc_id, start, total, ids[4 * start:4 * stop]) for start, stop in zip(cuts, cuts[1:])]
                if len(rows) >= BATCH_PIECES:
                    yield piece_batch(rows)
                    rows = []
            if rows:
                yield piece_batch(rows)

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return documents.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def room(pattern: Pattern, capacity: int) -> int:
    """Tokens left free in a sequence of this pattern."""
    return capacity - sum(length * each for length, each in pattern)


def best_fit(solution: Solution, loose: dict[int, int], capacity: int, order: list[int]) -> Solution:
    """Put the ``loose`` documents (length to count), in this ``order``, each into the fullest sequence with room for it."""
    by_room: dict[int, Solution] = {}
    rooms: list[int] = []

    def put(pattern: Pattern, count: int, free: int) -> None:
        if free not in by_room:
            by_room[free] = {}
            insort(rooms, free)
        by_room[free][pattern] = by_room[free].get(pattern, 0) + count

    for pattern, count in solution.items():
        put(pattern, count, room(pattern, capacity))
    for length in order:
        left = loose[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                free, pattern, count = capacity, (), left
            else:
                free = rooms[at]
                pattern, count = by_room[free].popitem()
            each = min(free // length, left)
            used = min(count, left // each)
            if pattern and used < count:
                by_room[free][pattern] = count - used
            elif pattern and not by_room[free]:
                del by_room[free], rooms[at]
            parts = dict(pattern)
            parts[length] = parts.get(length, 0) + each
            put(tuple(sorted(parts.items(), reverse=True)), used, free - each * length)
            left -= used * each
    return {pattern: count for patterns in by_room.values() for pattern, count in patterns.items()}


def crossover(giver: Solution, taker: Solution, histogram: dict[int, int], capacity: int, chance: random.Random) -> Solution:
    """A child with some full patterns of ``giver``, then the well-filled ones of ``taker`` whose documents are still free.

    A pattern that asks for documents already placed is dropped with all its
    other documents.  These, and those of the poorly filled sequences, are put
    back by best fit, and so is what would let patterns outgrow the lengths.
    """
    left = dict(histogram)
    child: Solution = {}

    def inject(patterns: list[Pattern], source: Solution, most: int) -> None:
        for pattern in patterns[:max(0, most - len(child))]:
            copies = min(source[pattern], *(left[length] // each for length, each in pattern))
            if copies:
                child[pattern] = child.get(pattern, 0) + copies
                for length, each in pattern:
                    left[length] -= copies * each

    def filled(source: Solution, free: int, share: float) -> list[Pattern]:
        found = [pattern for pattern in source if room(pattern, capacity) <= free]
        chance.shuffle(found)
        return found[:math.ceil(len(found) * share)]

    inject(filled(giver, 0, 0.25), giver, len(histogram) + 4)
    inject(filled(taker, chance.choice([0, 1, 2, 4]), 0.9), taker, 2 * len(histogram) + 8)
    loose = {length: count for length, count in left.items() if count}
    return best_fit(child, loose, capacity, sorted(loose, reverse=True))


def cost(solution: Solution, capacity: int) -> tuple[int, int]:
    """Number of sequences, then the free room spread thinly: solutions with a few near-empty sequences come first."""
    return sum(solution.values()), -sum(count * room(pattern, capacity) ** 2 for pattern, count in solution.items())


def first_solution(histogram: dict[int, int], capacity: int, chance: random.Random) -> Solution:
    """Best fit of all documents in a random order in which long ones tend to come early."""
    return best_fit({}, histogram, capacity, sorted(histogram, key=lambda length: -length * (1 + 3 * chance.random())))


def evolve(population: list[Solution], histogram: dict[int, int], capacity: int, chance: random.Random) -> list[Solution]:
    """The fittest ``POPULATION`` after ``CHILDREN`` crossovers, best first; stops where no sequence can be saved any more."""
    least = math.ceil(sum(length * count for length, count in histogram.items()) / capacity)
    ranked = sorted(population, key=lambda solution: cost(solution, capacity))
    for _ in range(CHILDREN):
        if sum(ranked[0].values()) == least:
            break
        giver, taker = chance.sample(ranked, 2)
        ranked = sorted([*ranked, crossover(giver, taker, histogram, capacity, chance)], key=lambda solution: cost(solution, capacity))[:POPULATION]
    return ranked


def fewest_sequences(spark: SparkSession, histogram: dict[int, int], capacity: int = CAPACITY) -> Solution:
    """The best packing of ``histogram`` (length to count) that the islands find; the same on every run."""

    def live(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        island = int(key[0])
        grown = [{tuple(map(tuple, parts)): count for parts, count in json.loads(patterns)} for patterns in group["patterns"].sort_values() if patterns]
        chance = random.Random(island * 1000 + len(grown))
        if not grown:
            grown = [first_solution(histogram, capacity, chance) for _ in range(POPULATION)]
        best = evolve(grown, histogram, capacity, chance)
        return pd.DataFrame({"island": island, "patterns": [json.dumps(list(solution.items())) for solution in best],
                             "sequences": [cost(solution, capacity)[0] for solution in best], "place": range(len(best))})

    islands = spark.range(ISLANDS).select(F.col("id").cast("int").alias("island"), F.lit("").alias("patterns"))
    for _ in range(EPOCHS):
        lived = stored(islands.repartition(ISLANDS, "island").groupBy("island").applyInPandas(live, SOLUTIONS + ", sequences long, place int"), "islands")
        elite = lived.where("place = 0").select(((F.col("island") + 1) % ISLANDS).alias("island"), "patterns")
        islands = lived.select("island", "patterns").unionAll(elite)
    winner = lived.orderBy("sequences", "place", "island").first()
    return {tuple(map(tuple, parts)): count for parts, count in json.loads(winner["patterns"])}


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which has ``doc_id``, ``start`` and ``length`` (1 to ``capacity``).

    Other columns are kept.  ``pieces`` is read several times, so pass a
    stored table; an empty one gives no rows.  Only the histogram and one
    solution, both bounded by the number of lengths, reach the driver.
    """
    histogram = length_histogram(pieces)
    solution = fewest_sequences(pieces.sparkSession, histogram, capacity) if histogram else {}
    return place_by_rank(pieces, rank_places((count, pattern) for pattern, count in solution.items()), sum(histogram.values()))


def packed_documents(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the sequences, with a checksum of its ids.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Documents of at most 2048 tokens stay whole.  Repeated rows are packed
    once each, a missing ``doc_id`` stays null, null and empty texts are one
    end token, and other columns of ``documents`` are ignored whatever their
    names.  An empty table gives no rows.
    """
    pieces = stored(token_pieces(documents, path).select(
        "doc_id", F.ceil(F.col("start") / CAPACITY).alias("piece"), "start", "length", F.crc32("ids").alias("ids_crc32")), "whole-pieces")
    return pack(pieces)


def pack_whole_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed whole, where they fit, into as few sequences of 2048 tokens as the search finds."""
    return packed_documents(read_table(spark, folder, "documents"))
