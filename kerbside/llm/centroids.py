"""Clustering of vectors around centroids in exact integers, inside Spark's own expressions.

Components become integers first, so distances, sums and centroids are exact
and every run gives the same clusters.  Each round reads the stored vectors
once: a row's distances to the centroids, which are literals of the plan, are
computed by array functions, and the sums that move the centroids are plain
column sums, combined before the shuffle.  Only the centroids, whose number is
fixed, reach the driver.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.tables import stored
from kerbside.sources.tables import read_table

CLUSTERS = 8
ROUNDS = 10
COMPONENTS = 64
SCALE = 1024
SEED = 3
# Scaled components stay within this, so that a squared distance fits into a long
LARGEST = 2 ** 27

Centroid = list[int]


def integer_vectors(embeddings: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Only vectors with exactly ``components`` components take part, none of
    them null, NaN or infinite.  Scaled components beyond ``LARGEST`` count as
    ``LARGEST``.
    """
    usable = (F.size("embedding") == components) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    return embeddings.where(F.coalesce(usable, F.lit(False))).select(F.col("vec_id").cast("long"), whole.alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[Centroid]:
    """The vectors whose id and ``seed`` have the smallest hashes, in that order; vectors without an id come last."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return [row["vector"] for row in vectors.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()]


def nearest(centroids: list[Centroid]) -> Column:
    """The nearest centroid of ``vector`` as ``(distance, cluster)``; of equally near ones, the first."""

    near = ", ".join(
        f"struct(aggregate(zip_with(vector, array({', '.join(f'{x}L' for x in centroid)}), (x, c) -> (x - c) * (x - c)), 0L, (sum, x) -> sum + x)"
        f" AS distance, {at} AS cluster)" for at, centroid in enumerate(centroids))
    return F.expr(f"array_min(array({near}))")


def moved(vectors: DataFrame, centroids: list[Centroid]) -> list[Centroid]:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays where it is."""
    sums = [F.expr(f"sum(vector[{at}]) AS sum_{at}") for at in range(len(centroids[0]))]
    found = {row["cluster"]: row for row in
             vectors.select("vector", nearest(centroids)["cluster"].alias("cluster")).groupBy("cluster").agg(F.count("*").alias("rows"), *sums).collect()}
    return [[found[at][f"sum_{x}"] // found[at]["rows"] for x in range(len(centroid))] if at in found else centroid
            for at, centroid in enumerate(centroids)]


def clustered(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
              components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """One row per vector that ``integer_vectors`` keeps, with its cluster after ``rounds`` rounds.

    Columns: ``vec_id, cluster, distance`` (squared, in scaled units),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all vectors) and ``centroid_sha256`` (hash of the centroid's
    components, joined by commas).  Repeated rows each count and each give a
    row, a missing ``vec_id`` stays null, and columns other than ``vec_id``
    and ``embedding`` are ignored.  With fewer vectors than ``clusters``,
    there are as many clusters as vectors; an empty table gives no rows.
    """
    spark = embeddings.sparkSession
    vectors = stored(integer_vectors(embeddings, components, scale), "integer-vectors")
    centroids = first_centroids(vectors, clusters, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved(vectors, centroids)
    near = nearest(centroids) if centroids else F.lit(None).cast("struct<distance: long, cluster: int>")
    assigned = stored(vectors.select("vec_id", near.alias("near")).select("vec_id", "near.cluster", "near.distance"), "assigned-vectors")
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    total = sum(inertia.values())
    summary = spark.createDataFrame(
        [(at, inertia[at], total, sha256(",".join(map(str, centroid)).encode()).hexdigest()) for at, centroid in enumerate(centroids) if at in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All ``embeddings`` of 64 components in 8 clusters."""
    return clustered(read_table(spark, folder, "embeddings"))
