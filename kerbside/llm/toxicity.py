"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

Features are words and word beginnings, so that inflected and compound forms
of an insult count as well.  Those that mark toxic documents are found by
counting over the labelled sample.  The model has one weight per feature,
shared by all severity grades, and a threshold between each two grades; the
result is the expected grade.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.labelled import sample_per_label, with_texts
from kerbside.llm.tables import given_ids, unique_ids
from kerbside.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6)
# Labelled documents of each class that the model learns from
SAMPLE_ROWS = 6000
# A feature marks toxic documents when it is in so many of them and this much likelier there
LEAST_DOCUMENTS = 4
LEAST_LIFT = 50.0
# Toxic documents with up to this many marked words are of grade 1, those with more of grades 2 and 3
GRADES = (2, 6)


class ToxicityModel(NamedTuple):
    weights: dict[str, float]
    thresholds: list[float]


def features(word: str) -> list[str]:
    """A word itself (led by ``=``) and its beginnings."""
    return [f"={word}", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def cumulative(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Per text and threshold, the probability of a grade above it."""
    return 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds, -30, 30)))


def fit(found: list[list[int]], names: int, grades: np.ndarray, steps: int = 400, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights (never negative, as every feature marks toxicity) and ordered thresholds by gradient ascent.

    ``found`` lists the features of each text, numbered below ``names``.
    """
    levels = int(grades.max()) if len(grades) else 0
    weights, thresholds = np.full(names, 1.5), np.arange(1.0, levels + 1)
    if not levels:
        return weights, thresholds
    above = grades[:, None] > np.arange(levels)
    text = np.repeat(np.arange(len(found)), [len(x) for x in found])
    feature = np.array([x for each in found for x in each], int)
    speed_w, speed_t = np.zeros_like(weights), np.zeros_like(thresholds)
    for _ in range(steps):
        error = above - cumulative(np.bincount(text, weights[feature], len(found)), thresholds)
        slope_w = np.bincount(feature, error.sum(1)[text], names) / len(found) - 1e-5 * weights
        slope_t = -error.mean(0)
        speed_w, speed_t = 0.95 * speed_w + 0.05 * slope_w ** 2, 0.95 * speed_t + 0.05 * slope_t ** 2
        weights = np.maximum(0, weights + rate * slope_w / (np.sqrt(speed_w) + 1e-6))
        thresholds = np.sort(thresholds + rate * slope_t / (np.sqrt(speed_t) + 1e-6))
    return weights, thresholds


def marking_features(sample: DataFrame) -> list[str]:
    """Features far likelier in toxic than in clean documents, the strongest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found[label].update({f for word in set(WORD.findall(text.lower())) for f in features(word)})
        keys = list(found[0] | found[1])
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), *(pa.array([found[k][x] for x in keys], pa.int64()) for k in (0, 1))], ["feature", "clean", "toxic"])

    sizes = dict(sample.groupBy("label").count().collect())
    lift = (F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1) / ((F.col("clean") + 0.5) / (sizes.get(0, 0) + 1))
    rows = (
        sample.select(F.col("label").cast("int"), "text").mapInArrow(count, "feature string, clean long, toxic long")
        .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= LEAST_DOCUMENTS) & (lift >= LEAST_LIFT))
        .orderBy(F.desc(lift), "feature").select("feature").collect()
    )
    return [row["feature"] for row in rows]


def marks(text: str, index: dict[str, int], words: dict[str, list[int]]) -> tuple[Counter, int]:
    """How often each feature of ``index`` occurs in ``text``, and how many words have one; ``words`` remembers words."""
    found, marked = Counter(), 0
    for word, times in Counter(WORD.findall(text.lower())).items():
        if (hits := words.get(word)) is None:
            if len(words) > 300_000:
                words.clear()
            hits = words[word] = [index[f] for f in features(word) if f in index]
        if hits:
            marked += times
            for feature in hits:
                found[feature] += times
    return found, marked


def train(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` documents of each label in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Labels say toxic or not; toxic documents are graded 1 to 3 by how many of
    their words are marked.
    """
    sample = with_texts(sample_per_label(labels, "toxic", rows), documents, "toxicity-sample")
    names = marking_features(sample)
    index = {name: i for i, name in enumerate(names)}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, list[int]] = {}
        for batch in batches:
            seen = [marks(text, index, words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([list(found) for found, _ in seen], pa.list_(pa.int32())), pa.array([n for _, n in seen], pa.int64())], ["label", "found", "marked"])

    seen = sample.select(F.col("label").cast("int"), "text").mapInArrow(measure, "label int, found array<int>, marked long").collect()
    grades = np.array([row["label"] * (1 + sum(row["marked"] > most for most in GRADES)) for row in seen], int)
    weights, thresholds = fit([row["found"] for row in seen], len(names), grades)
    return ToxicityModel({name: float(w) for name, w in zip(names, weights) if w > 0}, thresholds.tolist())


def rate(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``severity`` (the expected grade, from 0) and ``toxic`` (likelier than not above grade 0).

    Null and empty texts have no features and count as clean.  A feature
    counts once however long the text is, so length alone makes no text toxic.
    """
    names = list(model.weights)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights, thresholds = {name: i for i, name in enumerate(names)}, np.array(list(model.weights.values())), np.array(model.thresholds)
        words: dict[str, list[int]] = {}
        for batch in batches:
            score = np.array([weights[list(marks(text, index, words)[0])].sum() if names else 0.0 for text in batch.column(1).to_pylist()])
            above = cumulative(score, thresholds)
            toxic = above[:, 0] > 0.5 if len(thresholds) else np.zeros(len(score), bool)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(above.sum(1)), pa.array(toxic)], ["doc_id", "severity", "toxic"])

    return documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        predict, "doc_id long, severity double, toxic boolean")


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that the model, learnt from ``labels``, calls toxic."""
    rows, replaced = unique_ids(documents)
    toxic = rate(rows, train(documents, labels)).where("toxic").select("doc_id")
    return given_ids(rows.join(toxic, "doc_id", "left_anti").select(*documents.columns), replaced)


def rate_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity grade of every document, learnt from the labelled ones."""
    documents = read_table(spark, folder, "documents")
    return rate(documents, train(documents, read_table(spark, folder, "labels")))
