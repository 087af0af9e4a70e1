"""Text quality from how well a document compresses beside good and bad examples.

Two zstandard dictionaries are trained, one on documents labelled good and one
on documents labelled bad.  A text that resembles the good examples becomes
smaller with the good dictionary.  The difference of the two sizes, in
proportion to the text, is calibrated to a probability on labelled documents
that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.labelled import fold, sample_per_label, with_texts
from kerbside.sources.tables import read_table

# Labelled documents of each class that the model learns from; half train the dictionaries, half calibrate
SAMPLE_ROWS = 8000
# Texts are cut into examples of this many characters; so many of each class, drawn from all over the texts, train its dictionary
EXAMPLE_CHARS = 2000
EXAMPLES = 6000
# The dictionaries' size in bytes
DICTIONARY_BYTES = 110_000
LEVEL = 3
FOLDS = 5
THRESHOLD = 0.3


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    weights: list[float]


def train_dictionary(examples: list[bytes]) -> bytes:
    """A zstandard dictionary of ``examples``; their plain text where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, examples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(examples)[:DICTIONARY_BYTES] or b" " * 8


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, level=LEVEL, write_content_size=False, write_dict_id=False)


def features(texts: list[bytes], good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> np.ndarray:
    """Per text: size difference and compressed size, both per byte, their squares, and a constant."""
    sizes = np.array([(len(good.compress(x)), len(bad.compress(x)), len(x) + 16) for x in texts], float).reshape(-1, 3)
    gain, ratio = (sizes[:, 1] - sizes[:, 0]) / sizes[:, 2], sizes[:, 0] / sizes[:, 2]
    return np.stack([np.ones(len(sizes)), 10 * gain, ratio, 100 * gain * gain, ratio * ratio, 10 * gain * ratio], 1)


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def calibrate(x: np.ndarray, good: np.ndarray, share: float) -> np.ndarray:
    """Logistic weights by Newton's method, with the classes weighted to a ``share`` of good documents."""
    weights = np.zeros(x.shape[1])
    if 0 < good.sum() < len(good):
        each = np.where(good == 1, share / good.mean(), (1 - share) / (1 - good.mean()))
        for _ in range(30):
            p = probability(x, weights)
            slope = x.T @ (each * (good - p)) - 1e-3 * weights
            weights = weights + np.linalg.solve((x * (each * p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-3 * np.eye(len(weights)), slope)
    else:
        weights[0] = 4 * (share - 0.5)
    return weights


def train(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``rows`` documents of each label in ``labels`` (``doc_id``, ``quality`` 0 or 1)."""
    counts = dict(labels.where("quality IS NOT NULL").groupBy("quality").count().collect())
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    sample = with_texts(sample_per_label(labels, "quality", rows), documents, "quality-sample").withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)))
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.char_length("text"), F.lit(1)), F.lit(EXAMPLE_CHARS)))
    examples = sample.where("half = 0").select("label", "doc_id", "text", starts.alias("at")).select(
        "label", F.substring("text", F.col("at"), F.lit(EXAMPLE_CHARS)).alias("example"), F.xxhash64("doc_id", "at").alias("draw"))
    good, bad = (train_dictionary([r["example"].encode() for r in examples.where(F.col("label") == label).orderBy("draw", "example").limit(EXAMPLES).collect()])
                 for label in (1, 0))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _compressor(good), _compressor(bad)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(features(batch.column(1).to_pylist(), *pair)), pa.list_(pa.float64()))], ["label", "x"])

    seen = sample.where("half = 1").select(F.col("label").cast("int"), F.col("text").cast("binary")).mapInArrow(measure, "label int, x array<double>").collect()
    if not seen:  # nothing to calibrate on: every text gets about the share of good labels
        return QualityModel(good, bad, [4 * (share - 0.5)] + [0.0] * 5)
    return QualityModel(good, bad, calibrate(np.array([r["x"] for r in seen]), np.array([r["label"] for r in seen]), share).tolist())


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a document is good; a null text is empty."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, weights = (_compressor(model.good), _compressor(model.bad)), np.array(model.weights)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(probability(features(batch.column(1).to_pylist(), *pair), weights))], ["doc_id", "score"])

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return documents.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(rate, "doc_id long, score double")


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels: ``doc_id, held_out, score, predicted``."""
    documents = read_table(spark, folder, "documents")
    model = train(documents, read_table(spark, folder, "labels").where(fold(FOLDS) != 0))
    return score(documents, model).select(
        "doc_id", (fold(FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
