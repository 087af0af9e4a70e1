"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are grown on a bounded sample, and every vector is put into its leaf
of each tree.  A query walks all trees through one shared priority queue and
takes the best leaves until they hold a set share of the rows.  Queries meet
the rows of their leaves in the leaves' tasks, where exact distances rank them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.forest import grow, leaves, nearest_leaves
from kerbside.llm.tables import stored
from kerbside.sources.tables import read_table

NEIGHBOURS = 10
TREES = 4
# Vectors on which the trees are grown, and how many of them a leaf holds at least
SAMPLE_ROWS, LEAF_SAMPLE = 20_000, 40
# Leaves are searched until they hold this share of all rows, counted once for each tree.  Vectors without any
# structure need most of the rows for a recall over 0.9; clustered ones reach it with a small part of this.
SEARCH_SHARE = 1.5
# Rows whose distances to one leaf's queries are held at once
STEP = 256


def usable(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` (``vec_id``, ``embedding``) with an id and finite numbers that are not all zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _best(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, best: tuple[np.ndarray, np.ndarray], count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` nearest of the best so far and ``rows`` for each query, ties to the smaller id."""
    far, near = best
    for at in range(0, len(rows), STEP):
        part = rows[at:at + STEP].astype(np.float64)
        distance = np.stack([np.sqrt(((part - query) ** 2).sum(1)) for query in queries.astype(np.float64)])
        far = np.concatenate([far, distance], 1)
        near = np.concatenate([near, np.broadcast_to(ids[at:at + STEP], distance.shape)], 1)
        order = np.lexsort((near, far), axis=1)[:, :count]
        far, near = np.take_along_axis(far, order, 1), np.take_along_axis(near, order, 1)
    return far, near


def _search(count: int, kind: type):
    """Nearest rows of each leaf for its queries; a leaf's queries arrive before its rows."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf, queries, asked, best = None, [], [], None

        def found() -> Iterator[pa.RecordBatch]:
            if best is not None:
                far, near = best
                real = np.isfinite(far)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.concatenate(asked), far.shape[1])[real.ravel()]), pa.array(near[real]), pa.array(far[real])], ["asked", "vec_id", "score"])

        for batch in batches:
            places, is_row, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            vectors = np.frombuffer(b"".join(batch.column(3).to_pylist()), kind).reshape(len(ids), -1)
            cuts = np.flatnonzero(np.append(True, (places[1:] != places[:-1]) | (is_row[1:] != is_row[:-1])))
            for a, b in zip(cuts, np.append(cuts[1:], len(ids))):
                if places[a] != leaf:
                    yield from found()
                    leaf, queries, asked, best = places[a], [], [], None
                if not is_row[a]:
                    queries.append(vectors[a:b])
                    asked.append(ids[a:b])
                elif queries:
                    matrix = np.concatenate(queries)
                    best = best or (np.full((len(matrix), 0), np.inf), np.zeros((len(matrix), 0), np.int64))
                    best = _best(matrix, vectors[a:b], ids[a:b], best, count)
        yield from found()

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, trees: int = TREES,
                       share: float = SEARCH_SHARE) -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` found for each row of ``queries``: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``.  ``score`` is the Euclidean
    distance in double precision; ties go to the smaller ``vec_id``, and a
    query's own id is no candidate.  Vectors that are null, zero, not finite or
    of unusual length take no part.  Of equal vectors only as many as can
    appear in a result are indexed, and equal queries are searched once, so a
    very common vector is no burden.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    rows = stored(usable(vectors).withColumn("_copy", F.row_number().over(same)).where(F.col("_copy") <= count + 1).drop("_copy"), "vectors")
    wanted = usable(queries)
    kind = np.float64 if "double" in dict(rows.dtypes)["embedding"] else np.float32
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow().column(0).to_pylist()
    widths = [len(x) for x in sample]
    width = max(set(widths), key=lambda x: (widths.count(x), x)) if len(set(widths)) > 1 else max(widths, default=1)
    points = np.array([x for x in sample if len(x) == width], np.float32).reshape(-1, width)
    forest = grow(points, trees, max(0, int(np.log2(max(1, len(points) / LEAF_SAMPLE)))))
    asked = wanted.where(F.size("embedding") == width).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column(1), kind)
            where = leaves(forest, matrix)
            yield _rows(np.repeat(np.arange(len(matrix)), where.shape[1]), where.ravel(), True, batch.column(0).to_numpy(), matrix)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column(1), kind)
            where = [nearest_leaves(forest, x, share) for x in matrix]
            yield _rows(np.repeat(np.arange(len(matrix)), [len(x) for x in where]), np.array([y for x in where for y in x], np.int64), False, batch.column(0).to_numpy(), matrix)

    schema = "leaf long, is_row boolean, vec_id long, vector binary"
    meeting = (
        rows.where(F.size("embedding") == width).select("vec_id", "embedding").mapInArrow(place, schema)
        .unionAll(asked.select("vec_id", "embedding").mapInArrow(ask, schema))
        .repartition("leaf").sortWithinPartitions("leaf", "is_row")
    )
    seen = meeting.mapInArrow(_search(count + 1, kind), "asked long, vec_id long, score double").groupBy("asked", "vec_id").agg(F.min("score").alias("score"))
    best = Window.partitionBy("asked").orderBy("score", "vec_id")
    near = seen.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= count + 1).groupBy("asked").agg(
        F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
    answers = asked.withColumnRenamed("vec_id", "asked").join(near, "asked").drop("asked")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, count)
    return (
        wanted.withColumnRenamed("vec_id", "query_id").join(answers, "embedding")
        .select("query_id", F.posexplode(others).alias("at", "hit"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), F.col("hit.score").alias("score"))
    )


def _rows(index: np.ndarray, leaf: np.ndarray, is_row: bool, ids: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
    """One row per vector and leaf, with the vector as bytes."""
    raw = [x.tobytes() for x in matrix]
    return pa.RecordBatch.from_arrays(
        [pa.array(leaf), pa.array(np.full(len(leaf), is_row)), pa.array(ids[index]), pa.array([raw[i] for i in index], pa.binary())],
        ["leaf", "is_row", "vec_id", "vector"])


def search_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest ``embeddings`` of every one whose ``vec_id`` is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
