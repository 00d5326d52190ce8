"""Predict the language of texts with a string kernel.

The kernel of two texts is the number of byte n-grams both contain, for all
lengths up to ``LONGEST`` at once, divided by the root of the product of their own numbers.  Landmark
texts approximate it (Nyström), one ridge regression per language separates
that language from the rest, and texts are scored in batches by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from meteoframe.llm.tables import read
from meteoframe.llm.words import mix, runs

UNDETERMINED = "und"
LONGEST = 4
# n-grams are hashed to this many places.
PLACES = 2 ** 16
# Labelled texts to learn from, shared equally among languages, and how many of them are landmarks.
SAMPLE = 2000
LANDMARKS = 300
RIDGE = 0.1
TEXTS_AT_ONCE = 64


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # of each place and language
    intercept: np.ndarray


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: one in five, by its id; a null id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def presence(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """0-1 matrices of the n-grams each text contains, for a few texts at a time."""
    for first in range(0, len(bounds) - 1, TEXTS_AT_ONCE):
        part = slice(first, min(first + TEXTS_AT_ONCE, len(bounds) - 1))
        limits = bounds[part.start:part.stop + 1]
        text = data[limits[0]:limits[-1]].astype(np.uint64) + np.uint64(1)
        of = np.repeat(np.arange(part.stop - part.start), np.diff(limits))
        found = np.zeros((part.stop - part.start) * PLACES, np.float32)
        codes = np.zeros(len(text), np.uint64)
        for n in range(1, min(LONGEST, len(text)) + 1):
            codes = codes[:len(text) - n + 1] * np.uint64(257) + text[n - 1:]
            whole = of[:len(codes)] == of[n - 1:]
            found[of[:len(codes)][whole] * PLACES + (mix(codes[whole]) % np.uint64(PLACES)).astype(np.int64)] = 1
        yield part, found.reshape(-1, PLACES)


def with_text(docs: DataFrame, *columns: Column) -> DataFrame:
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(*columns, F.lower("text").alias("_lower"), letters.alias("_letters"))


def training_sample(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Up to ``sample`` labelled texts, the same number of each language, chosen by a hash of the id."""
    labelled = with_text(docs, F.col("lang"), F.xxhash64("doc_id", F.lit(1)).alias("place")).where("lang IS NOT NULL AND _letters")
    counts = dict(labelled.groupBy("lang").count().collect())  # one row per language
    if not counts:
        return labelled.limit(0)
    each = max(1, sample // len(counts))
    # About twice as many rows as needed pass, so that ranking them is a small job however large the table.
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, (2.0 * each + 20) / n))])
    ranked = Window.partitionBy("lang").orderBy("place")
    return (labelled.where(F.col("place") / F.lit(2.0 ** 64) + 0.5 <= share[F.col("lang")])
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= each).drop("rank"))


def learn(docs: DataFrame, sample: int = SAMPLE, landmarks: int = LANDMARKS) -> Model:
    """Fit the classifier on labelled rows of ``docs``; only their n-grams reach the driver, 8 kB a text."""
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in runs(batches, "_lower"):
            for part, found in presence(data, bounds):
                bits = np.packbits(found > 0, axis=1)
                yield pa.record_batch({"lang": rows.column("lang").slice(part.start, len(bits)),
                                       "place": rows.column("place").slice(part.start, len(bits)),
                                       "grams": pa.array([b.tobytes() for b in bits], pa.binary())})
    rows = sorted((r.place, r.lang, bytes(r.grams)) for r in training_sample(docs, sample).select("lang", "place", "_lower")
                  .mapInArrow(grams, "lang string, place long, grams binary").collect())
    languages = sorted({lang for _, lang, _ in rows})
    if not rows:
        return Model([], np.zeros((PLACES, 0), np.float32), np.zeros(0))

    def normalised(some: list) -> np.ndarray:
        found = np.unpackbits(np.frombuffer(b"".join(g for _, _, g in some), np.uint8).reshape(len(some), -1), axis=1)
        return found / np.sqrt(found.sum(axis=1, keepdims=True), dtype=np.float32)
    marks = normalised(rows[:landmarks])  # in hashed order, so of all languages
    kernel = np.vstack([normalised(rows[i:i + 200]) @ marks.T for i in range(0, len(rows), 200)]).astype(float)
    values, vectors = np.linalg.eigh(kernel[:len(marks)])
    values = np.maximum(values, 1e-6 * values[-1])
    whitened = vectors / np.sqrt(values)
    x = np.hstack([kernel @ whitened, np.ones((len(rows), 1))])
    y = np.array([[1.0 if lang == known else -1.0 for known in languages] for _, lang, _ in rows])
    fitted = np.linalg.solve(x.T @ x + RIDGE * np.eye(x.shape[1]), x.T @ y)
    return Model(languages, (marks.T @ (whitened @ fitted[:-1])).astype(np.float32), fitted[-1])


def predict_languages(docs: DataFrame, model: Model, columns: Sequence[str] = ("doc_id",),
                      names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Predict each text's language from the whole text: ``columns``, then lang_pred and score, from 0 to 1.

    ``names`` renames the two new columns where ``columns`` has them already.

    Null texts and texts without letters are ``und`` with score 0, as is
    everything when there was nothing to learn from.  One row per row of ``docs``.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array([*model.languages, UNDETERMINED], object)
        for rows, data, bounds in runs(batches, "_lower"):
            margins = np.full((rows.num_rows, len(languages)), -np.inf)
            for part, found in presence(data, bounds):
                size = np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))
                margins[part, :-1] = found @ model.weights / size + model.intercept
            silent = ~rows.column("_letters").to_numpy(zero_copy_only=False)
            margins[silent, :-1] = -np.inf
            margins[silent, -1] = -1
            best = margins.argmax(axis=1) if model.languages else np.zeros(rows.num_rows, int)
            score = np.clip((margins.max(axis=1) + 1) / 2, 0, 1)
            yield pa.record_batch([*rows.columns[:len(columns)], pa.array(languages[best], pa.string()), pa.array(score)],
                                  [*columns, *names])
    kept = docs.select(*columns)
    return with_text(docs, *[F.col(c) for c in columns]).mapInArrow(
        predict, StructType([*kept.schema.fields, StructField(names[0], StringType()), StructField(names[1], DoubleType())]))


def identified_documents(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose language can be told, learned from the labelled ones; a null ``lang`` is filled in.

    Without any labelled text there is no language to tell, so all texts with letters stay, and ``lang`` stays as it is.
    """
    model = learn(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_languages(docs, model, docs.columns, ("_language", "_score")).where(F.col("_language") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "_language")).select(*docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, having learned from four in five of them."""
    docs = read(spark, folder, "documents")
    return predict_languages(docs, learn(docs.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
