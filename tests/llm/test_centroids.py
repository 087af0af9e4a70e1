"""Centroid clustering against a plain version in whole numbers, on made-up vectors."""

import math
import random
from hashlib import sha256

from kerbside.llm.centroids import LARGEST, clustered, integer_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, near int"


def made_up_vectors(count):
    chance = random.Random(5)
    rows = [(i, [float(chance.choice([-3, 0, 3]) + chance.randrange(-9, 9) / 16) for _ in range(4)]) for i in range(count)]
    rows += [(i, rows[0][1]) for i in range(count, count + 20)] + [rows[3]]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0]), (902, [math.nan] * 4), (903, [math.inf, 0.0, 0.0, 0.0]), (904, [1.0] * 3), (905, [])]
    return rows, odd


def plain(rows, clusters, rounds):
    vectors = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    centroids = [v for _, v in sorted(vectors, key=lambda r: (sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), at) for at, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in vectors:
            groups.setdefault(near(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[at]) for x in zip(*groups[at])] if at in groups else c for at, c in enumerate(centroids)]
    found = [(i, *near(v)) for i, v in vectors]
    inertia = {at: sum(d for _, d, k in found if k == at) for _, _, at in found}
    return sorted((i, at, d, inertia[at], sum(inertia.values()), sha256(",".join(map(str, centroids[at])).encode()).hexdigest()) for i, d, at in found)


def test_clusters_are_exact(spark):
    rows, odd = made_up_vectors(150)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA).repartition(5)
    got = clustered(table, clusters=5, rounds=4, components=4)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 4)


def test_few_vectors_huge_ones_and_none(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0], "x", 1), (None, [3e38, -3e38], "x", 1)], SCHEMA)
    assert [r.vector for r in integer_vectors(few, components=2).orderBy("vec_id").collect()] == [[LARGEST, -LARGEST], [1024, 0]]
    assert {(r.vec_id, r.cluster, r.distance) for r in clustered(few, components=2).collect()} == {(1, 0, 0), (None, 1, 0)}
    assert clustered(few.limit(0)).count() == 0
