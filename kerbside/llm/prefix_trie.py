"""The trie of conversation prefixes: which openings conversations share, and what sharing them saves.

A node is a distinct sequence of first turns.  Its key is a sum of hashes of
its turns and their positions, so it is found by running sums, and its
parent's key by taking the last turn off again.

Subtree totals are rolled up in bands of fixed height.  Every node passes its
values to its ancestors inside its band alone.  The roots of the bands are a
trie of their own, a band's height less deep, which is rolled up the same way;
their finished totals then pass to the ancestors between them.  A node thus
meets a bounded number of ancestors, and rounds grow with the logarithm of
the depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.tables import in_order, join_spread, running_sums, spans_for, stored

WORD = r"[^\x20\x09-\x0D]+"
BAND_HEIGHT = 8
# A node's key is a pair of sums modulo this
KEY_RANGE = 2 ** 60
# Ids in one part of a node's member list: 2 to this power
PART_BITS = 8
TOTALS = ["n_leaves", "saved_tokens"]


def _key(a: Column | int, b: Column | int) -> Column:
    return F.struct(*[F.pmod(F.lit(x), F.lit(KEY_RANGE)).cast("long").alias(name) for name, x in (("a", a), ("b", b))])


def _terms(digest: Column) -> dict[str, Column]:
    """Two numbers below KEY_RANGE for a turn at its position, as decimals whose sums cannot overflow."""
    mixed = F.sha2(F.concat_ws(":", F.col("depth").cast("string"), digest).cast("binary"), 256)
    return {name: F.conv(F.substring(mixed, at, 15), 16, 10).cast("decimal(20,0)") for name, at in (("a", 1), ("b", 16))}


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Every prefix of every conversation, and the whole of each.

    The first table has ``conv_id, depth, node, parent, words`` (of the last
    turn), with the empty prefix at depth 0; the second ``conv_id`` and the
    ``node`` at which it ends.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digests = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256).alias("digest"))
    order = [F.col("turn").asc_nulls_first(), F.col("digest")]
    deep = running_sums(in_order(digests, "conv_id", order, "ordered-turns"), "conv_id", order, {"depth": F.lit(1)})
    terms = stored(deep.withColumns({f"term_{name}": term for name, term in _terms(F.col("digest")).items()}), "turn-terms")
    keyed = running_sums(terms, "conv_id", order, {"a": F.col("term_a"), "b": F.col("term_b")}).select(
        "conv_id", "depth", _key(F.col("a"), F.col("b")).alias("node"),
        _key(F.col("a") - F.col("term_a"), F.col("b") - F.col("term_b")).alias("parent"), "words")
    whole = terms.groupBy("conv_id").agg(_key(F.sum("term_a"), F.sum("term_b")).alias("node"))
    if conversations is not None:
        known = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
        whole = whole.unionAll(known.join(whole, "conv_id", "left_anti").select("conv_id", _key(0, 0).alias("node")))
    whole = stored(whole, "whole-conversations")
    empty = whole.select("conv_id", F.lit(0).cast("long").alias("depth"), _key(0, 0).alias("node"), F.lit(None).alias("parent"), F.lit(0).cast("long").alias("words"))
    return stored(keyed.unionAll(empty), "prefixes"), whole


def ancestors(paths: DataFrame, step: int, height: int) -> DataFrame:
    """For each node whose depth is a multiple of ``step``: the nodes ``above`` it in its band, from the band's root down.

    A band spans ``height`` steps.  A node on the border of two bands belongs
    to the upper one here (``last``) and is the root of the lower one.
    """
    place = F.col("depth") / step
    band = F.floor(place / height)
    bands = F.when((place % height == 0) & (place > 0), F.array(band - 1, band)).otherwise(F.array(band))
    runs = (
        paths.where(F.col("depth") % step == 0).select("conv_id", F.explode(bands).alias("band"), F.struct("depth", "node").alias("at"))
        .groupBy("conv_id", "band").agg(F.array_sort(F.collect_list("at")).alias("run"))
    )
    below = runs.select("run", F.posexplode("run")).where("pos > 0").select(
        "col.node", F.slice("run.node", F.lit(1), F.col("pos")).alias("above"), (F.col("pos") == height).alias("last"))
    return below.groupBy("node").agg(F.first("above").alias("above"), F.first("last").alias("last"))


def _passed_up(lines: DataFrame, totals: DataFrame, above: Column) -> DataFrame:
    """The ``totals`` of nodes summed over the ancestors named in ``above``."""
    return lines.join(totals, "node").select(F.explode(above).alias("node"), *TOTALS).groupBy("node").agg(*[F.sum(name).alias(f"_{name}") for name in TOTALS])


def _with(own: DataFrame, more: DataFrame) -> DataFrame:
    sums = [(F.col(name) + F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in TOTALS]
    return own.join(more, "node", "left").select("node", "depth", *sums)


def subtree_totals(own: DataFrame, paths: DataFrame, deepest: int, height: int = BAND_HEIGHT, step: int = 1) -> DataFrame:
    """``node, depth`` and each of ``TOTALS`` summed over the node's subtree.

    ``own`` holds each node's own values and ``paths`` the prefixes of all
    conversations.  ``step`` is the distance of the nodes at hand, which grows
    by a band's height from one level to the next.
    """
    lines = stored(ancestors(paths, step, height), "lines-of-ancestors")
    inside = stored(_with(own, _passed_up(lines.where("NOT last"), own, F.col("above"))), "band-totals")
    border = F.col("depth") % (step * height) == 0
    if deepest < step * height:
        return inside
    roots = subtree_totals(inside.where(border), paths, deepest, height, step * height)
    between = F.slice("above", 2, height)
    return stored(roots.unionAll(_with(inside.where(~border), _passed_up(lines.where("last"), roots, between))), "subtree-totals")


def member_hashes(whole: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: the hash of the ids that end at each node, ascending and joined by commas.

    Ids are joined in parts of bounded size on all executors; one task then
    streams the parts of a node, so no list of members is ever held whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(found: list[tuple]) -> pa.RecordBatch:
            a, b, hashes = zip(*found)
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(hashes)], ["a", "b", "ends_sha256"])

        node, state = None, None
        for batch in batches:
            found = []
            for a, b, ids in zip(*(batch.column(name).to_pylist() for name in ("a", "b", "ids"))):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                else:
                    if node:
                        found.append((*node, state.hexdigest()))
                    node, state = (a, b), sha256(ids.encode())
            if found:
                yield rows(found)
        if node:
            yield rows([(*node, state.hexdigest())])

    parts = whole.groupBy("node", F.shiftright("conv_id", PART_BITS).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    streamed = parts.select("node.a", "node.b", "part", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "part")
    return streamed.mapInArrow(digest, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = BAND_HEIGHT) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` may name further ``conv_id`` that have no turns.  Columns:

    - ``conv_id``: the smallest conversation that starts with the prefix; ``depth``: its number of turns
    - ``parent_conv_id``: ``conv_id`` of the prefix one turn shorter, null for the empty prefix
    - ``n_convs``: conversations that start with it; ``n_children``: distinct next turns
    - ``n_leaves``: prefixes below it, itself included, that nothing continues
    - ``saved_tokens``: words that need not be processed again below it if shared turns are handled once
    - ``ends_sha256``: hash of the conversations that end here

    A null turn number comes first; turns with the same number are ordered by
    a hash of their content, and repeated rows are turns of their own.  Null
    roles and texts are empty, rows without a ``conv_id`` take no part, and
    other columns are ignored whatever their names.  An empty table gives no
    rows.
    """
    paths, whole = prefixes(turns, conversations)
    nodes = stored(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("depth").alias("depth"), F.max("words").alias("words"),
        F.max("parent").alias("parent")), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-nodes")
    rows, deepest = nodes.agg(F.count("*"), F.max("depth")).first()
    own = nodes.select("node", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = subtree_totals(own, paths, deepest or 0, height).drop("depth")
    ids = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    top = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    below = join_spread(nodes.where("depth > 0"), ids, ["parent"], "node", spans_for(rows))
    return (
        below.unionByName(top).join(totals, "node").join(member_hashes(whole), "node", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *TOTALS,
                F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"))
    )
