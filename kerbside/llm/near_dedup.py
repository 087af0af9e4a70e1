"""Near-duplicate documents by an LSH forest over MinHash signatures.

Each tree of the forest sorts the documents by its own part of their
signatures, and neighbours with a long common prefix are candidates.  Comparing
signature bits joins them to loose groups, and every group is then settled on
the full shingle sets.  Only links that connect something new are written down.
Documents from crowded regions and large groups did not all meet this way; an
exact search by rare shingles finds the links that are left between them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.components import components
from kerbside.llm.rare_shingles import links_between
from kerbside.llm.shingles import Shingler, set_print, signature
from kerbside.llm.signature_forest import similar_neighbours, spread, with_end
from kerbside.llm.tables import given_ids, join_spread, spans_for, stored, unique_ids
from kerbside.sources.tables import read_table

# Documents are linked when shared shingles are this share, in per cent, of all their shingles
SIMILARITY = 85
# Regions of a sorted order with more documents than this are cut
CROWD = 2048
# Loose groups with more shingles than this are settled region by region, then by rare shingles; no task holds many more
GROUP_SHINGLES = 4_000_000


def exact_links(ids: list[int], sets: list[np.ndarray], similarity: int = SIMILARITY) -> tuple[list[int], list[int]]:
    """Links that connect the documents of one group whose full shingle sets are similar enough."""
    order = np.argsort(ids, kind="stable")
    sets = [sets[i] for i in order]
    sizes = np.array([len(x) for x in sets])
    ends = np.cumsum(sizes)
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(names), bool)
    now = {"others": np.arange(len(sets)), "codes": codes}

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        if len(others) < len(now["others"]):  # forget the shingles of documents reached meanwhile
            keep = np.isin(now["others"], others, assume_unique=True)
            now["codes"] = now["codes"][np.repeat(keep, sizes[now["others"]])]
            now["others"] = others
        own = codes[ends[i] - sizes[i]:ends[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[now["codes"]], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        marked[own] = False
        return 100 * shared >= similarity * (sizes[others] + sizes[i] - shared)

    root = spread(len(sets), linked)
    return ([ids[order[i]] for i in range(len(root)) if root[i] != i], [ids[order[root[i]]] for i in range(len(root)) if root[i] != i])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    for batch in batches:
        sizes, prints, minima = [], [], []
        for text in batch.column(1).to_pylist():
            shingles = shingler.shingles(text)
            sizes.append(len(shingles))
            prints.append(set_print(shingles))
            minima.append(signature(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array([x for x, _ in prints], pa.int64()), pa.array([y for _, y in prints], pa.int64()), pa.array(minima, pa.binary())],
            ["doc_id", "n_shingles", "print_a", "print_b", "minima"])


def _settle(similarity: int, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Exact links within each group of texts; rows arrive group by group, and groups over ``most`` shingles are settled in parts."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, group, ids, sets, held = Shingler(), None, [], [], 0
        for batch in with_end(batches):
            rows = zip(*(batch.column(i).to_pylist() for i in range(3))) if batch is not None else [(None, 0, b"")]
            for key, doc_id, text in rows:
                if key != group or held > most and len(ids) > 1:
                    if len(ids) > 1:
                        yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in exact_links(ids, sets, similarity)], ["a", "b"])
                    group, ids, sets, held = key, [], [], 0
                ids.append(doc_id)
                sets.append(shingler.shingles(text))
                held += len(sets[-1])

    return settle


def near_duplicate_groups(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when the shingles they share are at least
    ``similarity`` per cent of the shingles they have together; ``component_id`` is the smallest ``doc_id``
    that links lead to, and that document is kept.  Null and empty texts have
    no shingles and are linked with nothing.  Documents with equal sets count
    as one during the search, so thousands of copies cost as much as one.  Rows
    that repeat a ``doc_id`` or have none are documents like any other; where
    such a row is kept, ``component_id`` is a number above all ids.
    """
    rows, replaced = unique_ids(documents)
    return given_ids(_groups(rows, similarity), replaced)


def _groups(documents: DataFrame, similarity: int) -> DataFrame:
    """The near-duplicate groups of rows that each have their own ``doc_id``."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    source = documents.select(F.col("doc_id").cast("long"), text.alias("text"))
    measured = stored(source.mapInArrow(_signatures, "doc_id long, n_shingles long, print_a long, print_b long, minima binary"), "signatures")
    key = ["print_a", "print_b", "n_shingles"]
    classes = stored(
        measured.where("n_shingles > 0").groupBy(*key).agg(F.min(F.struct("doc_id", "minima")).alias("first"))
        .select(*key, "first.doc_id", "first.minima"), "distinct-sets")

    near = similar_neighbours(classes, similarity, CROWD)
    loose = components(near.where("doc_id != root").select(F.col("doc_id").alias("a"), F.col("root").alias("b")), "loose-links")
    members = loose.unionAll(loose.select(F.col("component").alias("node"), "component").distinct())
    sized = members.join(classes.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    totals = sized.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    grouped = stored(sized.join(totals, "component").select(F.col("node").alias("doc_id"), "component", "total"), "loose-groups")
    small = grouped.where(F.col("total") <= GROUP_SHINGLES).select("doc_id", F.col("component").alias("group"))
    large = grouped.where(F.col("total") > GROUP_SHINGLES).select("doc_id", "component").join(near.select("doc_id", "tree", "root"), "doc_id").select(
        "doc_id", F.xxhash64("tree", "root").alias("group"))
    texts = small.unionAll(large).join(source, "doc_id").select("group", "doc_id", "text")
    linked = components(texts.repartition("group").sortWithinPartitions("group").mapInArrow(_settle(similarity, GROUP_SHINGLES), "a long, b long"), "links")

    unmet = stored(near.where("cut").select("doc_id").unionAll(grouped.where(F.col("total") > GROUP_SHINGLES).select("doc_id")).distinct(), "unmet")
    if not unmet.isEmpty():
        rest = stored(unmet.join(linked, F.col("doc_id") == F.col("node"), "left").select("doc_id", F.coalesce("component", "doc_id").alias("component"))
                      .join(source, "doc_id"), "unmet-texts")
        linked = components(linked.toDF("a", "b").unionAll(links_between(rest, similarity)), "all-links")

    named = classes.drop("minima").join(linked, F.col("doc_id") == F.col("node"), "left").select(*key, F.coalesce("component", "doc_id").alias("component_id"))
    shingled = join_spread(measured.where("n_shingles > 0"), named, key, "doc_id", spans_for(measured.count())).select("doc_id", "n_shingles", "component_id")
    alone = measured.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return shingled.unionAll(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def without_near_duplicates(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``documents`` with one document of each group of near duplicates."""
    rows, replaced = unique_ids(documents)
    kept = _groups(rows, similarity).where("kept").select("doc_id")
    return given_ids(rows.join(kept, "doc_id", "left_semi").select(*documents.columns), replaced)


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every row of ``documents``."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
