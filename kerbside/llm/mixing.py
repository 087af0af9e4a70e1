"""A training mix of several sources at target weights, spread evenly over its length.

Each source's documents are put in a shuffled order and cut into blocks of
equal word count.  The mix is a schedule of slots, one block each: the bits of
a slot's number, reversed, give a van der Corput point, and the point's place
among the cumulative shares of the sources names the source.  Any stretch of
the schedule therefore holds every source close to its share.  The slots of a
source, ranked, are joined to its blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.tables import given_ids, in_order, running_sums, spans_for, stored, unique_ids, with_running_total
from kerbside.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Words in one slot of the schedule
BLOCK_WORDS = 2048
WEIGHTS = (3, 1, 2)
# The mix holds this share of all words, and no source more than this many times its own
MIX_SHARE = 1.5
MOST_REPEATS = 2
# Equal stretches of the schedule in which a slot looks for its source
CELLS = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE,
                   most: int = MOST_REPEATS) -> DataFrame:
    """Target words for every source of ``sizes`` (``source``, ``size``), one row each.

    Sources in code point order, null last, take ``weights`` in turn and split
    ``share`` of all words by weight.  A source stops at ``most`` times its own
    size and the others split the excess.  Adding sources in order of size per
    weight finds those that stop in one pass.  The windows hold one row per
    source.  Columns: ``source, source_no, source_size, target``.
    """
    order, before = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("_limit", "source_no")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    everyone = Window.partitionBy()
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    later = before.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(everyone) * F.lit(share)
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(order) - 1)
        .withColumn("_weight", weight)
        .withColumn("_limit", most * F.col("source_size") / F.col("_weight"))
        .withColumn("_level", (total - most * F.coalesce(F.sum("source_size").over(earlier), F.lit(0))) / F.sum("_weight").over(later))
        .withColumn("_open", F.max(F.when(F.col("_limit") > F.col("_level"), F.col("_level"))).over(everyone))
        .withColumn("target", F.least(F.lit(float(most)) * F.col("source_size"), F.coalesce("_open", "_limit") * F.col("_weight")))
        .select("source", "source_no", "source_size", "target")
    )


def _slots(sources: DataFrame, block: int) -> DataFrame:
    """The schedule: ``position``, ``source_no`` and the source's ``block`` with its ``words`` taken from ``first``.

    A source that repeats goes through its blocks again; its last slot is cut
    so that the slots add up to its target.
    """
    spark = sources.sparkSession
    goal, size = F.round("target").cast("long"), F.col("source_size")
    blocks = F.ceil(size / block)
    rest = F.when(size > 0, F.pmod("goal", size)).otherwise(0)
    passes = F.when(size > 0, F.floor(F.col("goal") / size)).otherwise(0)
    shares = (
        sources.withColumn("goal", goal)
        .select("source_no", "source_size", "goal", blocks.alias("blocks"), (passes * blocks + F.ceil(rest / block)).alias("slots"))
        .withColumn("upto", F.sum("slots").over(Window.orderBy("source_no")))
        .withColumn("since", F.col("upto") - F.col("slots"))
    )
    count = shares.agg(F.coalesce(F.max("upto"), F.lit(0))).first()[0]
    bits = max(int(count - 1).bit_length(), 10) if count else 10
    width = max(1, 2 ** bits // CELLS)
    reverse = F.conv(F.reverse(F.lpad(F.bin("position"), bits, "0")), 2, 10).cast("long")
    points = spark.range(2 ** bits).withColumnRenamed("id", "position").withColumn("point", reverse).where(F.col("point") < count)
    cells = shares.where("slots > 0").withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("since") / width), F.floor((F.col("upto") - 1) / width))))
    drawn = points.withColumn("cell", F.floor(F.col("point") / width)).join(cells, "cell").where("point >= since AND point < upto")
    # a source's slots take its blocks in the order of the schedule
    order = [F.col("position")]
    ranked = running_sums(in_order(drawn, "source_no", order, "mix-slots"), "source_no", order, {"rank": F.lit(1)})
    number = F.col("rank") - 1
    first = F.pmod(number, "blocks") * block
    done = F.floor(number / F.col("blocks")) * F.col("source_size")
    return ranked.select(
        "position", "source_no", F.pmod(number, "blocks").alias("block"), first.alias("first"),
        F.least(F.lit(block), F.col("source_size") - first, F.col("goal") - done - first).alias("words"))


def mix(documents: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The slices of documents that the mix takes, with every document at least once.

    Columns: ``doc_id, size, source_size, target, begin`` (its place in the
    source's order), ``position`` (of the slot), ``from_word`` and ``words``.
    A document that the mix leaves out has null ``position`` and 0 ``words``.
    The order depends only on ``doc_id``, so reruns agree.  A null text has no
    words; a null source is a source of its own.  Rows that repeat a ``doc_id``
    or have none are documents like any other.
    """
    rows, replaced = unique_ids(documents)
    return given_ids(_slices(rows, block), replaced)


def _slices(documents: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The mix of rows that each have their own ``doc_id``."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    measured = stored(documents.select(F.col("doc_id").cast("long"), "source", size.alias("size")), "mix-sizes")
    sources = stored(source_targets(measured), "mix-sources")
    placed = measured.alias("d").join(sources.alias("s"), F.expr("d.source <=> s.source")).select(
        "doc_id", "size", "source_no", "source_size", "target")
    streams = with_running_total(placed, "source_no", "doc_id", "size", "begin", spans_for(measured.count()))
    parts = streams.where("size > 0").withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("begin") + F.col("size") - 1) / block))))
    left, right = F.greatest("begin", "first"), F.least(F.col("begin") + F.col("size"), F.col("first") + F.col("words"))
    taken = F.when(F.col("position").isNull(), 0).otherwise(F.greatest(F.lit(0), right - left))
    columns = ["doc_id", "size", "source_size", "target", "begin"]
    slices = parts.join(_slots(sources, block), ["source_no", "block"], "left").select(
        *columns, "position", F.when(F.col("position").isNotNull(), left - F.col("begin")).alias("from_word"), taken.alias("words"))
    none = streams.where("size = 0").select(
        *columns, F.lit(None).cast("long").alias("position"), F.lit(None).cast("long").alias("from_word"), F.lit(0).cast("long").alias("words"))
    return slices.unionAll(none)


def mixed_words(documents: DataFrame) -> DataFrame:
    """Words the mix takes of every document, repeats counted, and where it first appears.

    Columns: ``doc_id, size, source_size, target, taken, first_slot`` (of the
    schedule; null for a document that the mix leaves out).
    """
    rows, replaced = unique_ids(documents)
    taken = _slices(rows).groupBy("doc_id", "size", "source_size", "target").agg(F.sum("words").alias("taken"), F.min("position").alias("first_slot"))
    return given_ids(taken, replaced)


def mixed_documents(documents: DataFrame) -> DataFrame:
    """Whole documents as often as the mix holds them: a repeated source gives some rows twice.

    A document counts in a pass over its source when the mix takes its first
    word there, so each source's words come within a document of its target.
    Documents without words are left out.
    """
    rows, replaced = unique_ids(documents)
    copies = _slices(rows).where("from_word = 0 AND words > 0").groupBy("doc_id").agg(F.count("*").cast("int").alias("copies"))
    repeated = rows.select("doc_id", F.struct("*").alias("row")).join(copies, "doc_id").select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row"))
    return given_ids(repeated.select("row.*"), replaced)


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of 150% of all words takes, by source weights 3, 1, 2 in turn."""
    return mixed_words(read_table(spark, folder, "documents"))
