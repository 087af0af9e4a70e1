"""Language identification with hyperdimensional n-gram profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector binds the
vectors of its letters, permuted by their place, by multiplication.  A text's
profile bundles its trigrams by addition, a language's profile bundles those
of its documents, and a document takes the language with the nearest profile
by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.labelled import fold, sample_per_label, with_texts
from kerbside.sources.tables import read_table

DIMENSIONS = 512
# Letters up to this code have vectors of their own; later ones share the remaining slots
OWN_LETTERS, SLOTS = 0x250, 1024
# Documents of each language that its profile is learnt from
SAMPLE_ROWS = 1500
FOLDS, HELD_OUT = 4, 2
NO_LANGUAGE = "und"


@lru_cache(maxsize=1)
def letter_slots() -> np.ndarray:
    """Slot of every code point: 0 for all but letters, upper and lower case alike."""
    slots = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            slots[code] = low if low < OWN_LETTERS else OWN_LETTERS + low % (SLOTS - OWN_LETTERS)
    return slots


@lru_cache(maxsize=1)
def letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters' vectors for the first, second and third place of a trigram, each a rotation of the last."""
    last = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SLOTS, DIMENSIONS))
    return np.roll(last, 2, 1), np.roll(last, 1, 1), last


def profile(text: str) -> np.ndarray | None:
    """The bundled trigrams of ``text``, scaled to length 1; None where it has no letter."""
    slots = letter_slots()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
    slots = slots[np.append(True, (slots[1:] != 0) | (slots[:-1] != 0))]
    if len(slots) < 3:
        return None
    codes, counts = np.unique((slots[:-2] * SLOTS + slots[1:-1]) * SLOTS + slots[2:], return_counts=True)
    first, second, third = letter_vectors()
    bound = first[codes // SLOTS ** 2] * second[codes // SLOTS % SLOTS] * third[codes % SLOTS]
    bundle = counts.astype(np.float32) @ bound.astype(np.float32)
    return bundle / max(float(np.linalg.norm(bundle)), 1e-9)


def language_profiles(documents: DataFrame, rows: int = SAMPLE_ROWS) -> dict[str, list[float]]:
    """A profile for each ``lang`` of ``documents``, from at most ``rows`` of its documents.

    Tasks bundle what they read, so only one vector per task and language is
    gathered.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if (one := profile(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + one
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64()))], ["lang", "bundle"])

    sample = with_texts(sample_per_label(documents, "lang", rows), documents, "language-sample")
    profiles: dict[str, np.ndarray] = {}
    for row in sample.select("label", "text").mapInArrow(bundle, "lang string, bundle array<double>").toLocalIterator():
        profiles[row["lang"]] = profiles.get(row["lang"], 0) + np.array(row["bundle"])
    return {lang: (x / np.linalg.norm(x)).tolist() for lang, x in sorted(profiles.items())}


def identify(documents: DataFrame, profiles: dict[str, list[float]]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the cosine with that language's profile.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when there are no profiles.  Ties go to the first language in order.
    """
    langs = list(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.array(list(profiles.values()))
        for batch in batches:
            found, scores = [], []
            for text in batch.column(1).to_pylist():
                one = profile(text) if text and langs else None
                near = known @ one if one is not None else np.zeros(1)
                found.append(NO_LANGUAGE if one is None else langs[int(near.argmax())])
                scores.append(min(1.0, max(0.0, float(near.max()))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def identify_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them: ``doc_id, held_out, lang_pred, score``."""
    documents = read_table(spark, folder, "documents")
    profiles = language_profiles(documents.where(fold(FOLDS) != HELD_OUT))
    return identify(documents, profiles).select("doc_id", (fold(FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score")
