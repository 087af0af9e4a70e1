"""Regions of sorted signature orders, on small made-up keys."""

import numpy as np
from pyspark.sql import functions as F

from kerbside.llm import signature_forest
from kerbside.llm.components import components
from kerbside.llm.shingles import signature


def rows(*keys):
    """Rows of one tree whose minima are the digits of ``keys``, in order."""
    out = np.zeros(len(keys), signature_forest.ROW)
    for i, key in enumerate(keys):
        out["key"][i, 1:] = [int(x) for x in key.ljust(9, "0")]
        out["doc_id"][i] = i
    return out


def found(parts, crowd):
    return [(r["doc_id"].tolist(), edge, cut) for r, edge, cut in signature_forest.regions(iter([*parts, None]), crowd)]


def test_regions_are_neighbours_with_a_common_prefix_however_rows_arrive():
    order = rows("1111", "2222", "22221", "3333", "44441", "44442", "5555")
    expected = [([0], True, False), ([1, 2], False, False), ([4, 5], False, False), ([6], True, False)]
    assert found([order], 10) == expected
    assert found([order[i:i + 1] for i in range(7)], 10) == expected
    assert found([], 10) == []


def test_crowded_regions_are_cut_where_neighbours_share_least():
    order = rows("0000", "11111", "111121", "111122", "11113", "11113", "11113", "2222")
    assert found([order], 4) == [([0], True, False), ([1, 2, 3], False, True), ([4, 5, 6], False, True), ([7], True, False)]


def test_similar_sets_meet_across_the_ranges_of_an_order(spark):
    random = np.random.default_rng(3)
    base = random.integers(1, 2 ** 63, 400, np.uint64)
    sets = [np.unique(np.concatenate([base[:390], random.integers(1, 2 ** 63, 10, np.uint64)])) for _ in range(40)]
    sets += [random.integers(1, 2 ** 63, 400, np.uint64) for _ in range(40)]
    documents = spark.createDataFrame([(i, len(x), bytearray(signature(x).tobytes())) for i, x in enumerate(sets)], "doc_id long, n_shingles long, minima binary")
    near = signature_forest.similar_neighbours(documents, 85, 100)
    links = near.select(F.col("doc_id").alias("a"), F.col("root").alias("b"))
    assert {(r.node, r.component) for r in components(links, "test-links").collect()} == {(i, 0) for i in range(1, 40)}
    assert near.where("cut OR doc_id >= 40").isEmpty()
    assert near.groupBy("tree", "doc_id").count().where(F.col("count") > 1).isEmpty()
