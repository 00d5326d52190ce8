"""Score documents by the probability a subword language model gives their text.

A word's probability is the sum over all its segmentations into pieces of an
existing vocabulary, with piece probabilities counted on the training
documents, so a score doesn't depend on one tokenizer's choice.  Each word of
the training documents is also a piece of its own: it has its relative frequency less a
discount, and what the discounts leave goes to the vocabulary's pieces.
Pieces never cross word ends, so each distinct word is scored once for the whole corpus.

Words are far likelier in texts of their own language.  So a text's
probability is the mean of what it has under the model of the whole corpus and
under one model for each language of the training documents.  A scored
document's own label plays no part.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.tables import read
from meteoframe.llm.words import runs, words_of
from meteoframe.session import written_table

VOCABULARY = "piece_bpe_32k.model"
# Added to every piece's count, so that each text has a probability.
SMOOTHING = 0.1
# Words that make up at least this share of the training words are sent to
# all tasks; there can't be more than its inverse.
FREQUENT_SHARE = 2e-6
# Languages with a model of their own; rarer ones and documents without a label share one more.
MAX_LANGUAGES = 15
# Words scored at a time.
WORDS_AT_ONCE = 4096
_BASE = 0x9E3779B97F4A7C15


def held_out(doc_id: str = "doc_id", modulus: int = 7, remainder: int = 2) -> Column:
    """Whether a document is kept from training; a null doc_id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def word_counts(docs: DataFrame, languages: int) -> DataFrame:
    """Every distinct word of the corpus: hash, word and its counts n0, n1, ... in training rows of each language.

    ``docs`` has a column ``language`` that numbers them from 0; other rows have ``languages`` there and count nowhere.
    """
    names = [f"n{k}" for k in range(languages)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, words, counts = [], [], []
            for rows, data, bounds in runs(iter([batch])):
                w = words_of(data, bounds)
                found, first, which = np.unique(w.hash, return_index=True, return_inverse=True)
                cell = which * (languages + 1) + rows.column("language").to_numpy()[w.text]
                hashes.append(found)
                counts.append(np.bincount(cell, minlength=len(found) * (languages + 1)).reshape(-1, languages + 1))
                text = w.data.tobytes()
                words += [text[a:b] for a, b in zip(w.start[first].tolist(), w.end[first].tolist())]
            if not words:
                continue
            every = np.concatenate(hashes)
            order = np.argsort(every, kind="stable")
            found, first = np.unique(every[order], return_index=True)
            sums = np.add.reduceat(np.concatenate(counts)[order], first, axis=0)
            yield pa.record_batch({"hash": pa.array(found.view(np.int64)),
                                   "word": pa.array([words[i] for i in order[first].tolist()], pa.binary()),
                                   **{name: pa.array(sums[:, k]) for k, name in enumerate(names)}})
    return (docs.select("text", "language")
            .mapInArrow(count, ", ".join(["hash long, word binary", *[f"{name} long" for name in names]]))
            .groupBy("hash").agg(F.first("word").alias("word"), *[F.sum(name).alias(name) for name in names])
            .withColumn("n", sum((F.col(name) for name in names), F.lit(0))))


def numbered_languages(docs: DataFrame, language: str | None) -> tuple[Column, int]:
    """A number from 0 for each training row's language, one more than the last for other rows, and how many there are."""
    found = []
    if language:
        found = [r[0] for r in docs.where(F.col("training") & F.col("language").isNotNull()).groupBy("language").count()
                 .orderBy(F.desc("count"), "language").limit(MAX_LANGUAGES).collect()]
    number = F.lit(len(found))
    for k, name in enumerate(found):
        number = F.when(F.col("language") == name, k).otherwise(number)
    return F.when(F.col("training"), number).otherwise(len(found) + 1).cast("int"), len(found) + 1


class Pieces:
    """Log10 probabilities of a vocabulary's pieces, for looking up many substrings at once."""

    def __init__(self, model: bytes, counts: dict[int, int]):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        found: dict[bytes, float] = {}
        for i in range(vocabulary.get_piece_size()):
            if vocabulary.is_control(i) or vocabulary.is_unknown(i):
                continue
            piece = vocabulary.id_to_piece(i)
            text = bytes([int(piece[3:5], 16)]) if vocabulary.is_byte(i) else piece.replace("▁", " ").encode()
            found[text] = found.get(text, SMOOTHING) + counts.get(i, 0)
        for byte in range(256):
            found.setdefault(bytes([byte]), SMOOTHING)
        total = sum(found.values())
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        for length in range(1, max(map(len, found)) + 1):
            texts = [t for t in found if len(t) == length]
            codes = np.zeros(len(texts), np.uint64)
            for k in range(length):
                codes = codes * np.uint64(_BASE) + np.array([t[k] + 1 for t in texts], np.uint64)
            order = np.argsort(codes)
            self.tables.append((codes[order], np.log10([found[texts[i]] / total for i in order])))

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log10 probability of each word, with the space before it, over all segmentations."""
        scores = np.zeros(len(words))
        lengths = np.array([len(w) + 1 for w in words])
        order = np.argsort(lengths, kind="stable")
        first = 0
        while first < len(words):
            # Words of about the same length together; fewer of them when they are long.
            longest = max(8, int(lengths[order[first]] * 1.25))
            last = min(int(np.searchsorted(lengths[order], longest, "right")), first + max(1, WORDS_AT_ONCE * 32 // longest))
            some = order[first:last]
            scores[some] = self._forward([words[i] for i in some], lengths[some])
            first = last
        return scores

    def _forward(self, words: list[bytes], lengths: np.ndarray) -> np.ndarray:
        """The forward recursion in log space: the mass of all ways to reach each position."""
        width = int(lengths.max())
        text = np.frombuffer(b"".join((b" " + w).ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        text = text.astype(np.uint64) + np.uint64(1)
        codes, steps = np.zeros_like(text), []
        for k, (table, weight) in enumerate(self.tables[:width]):
            codes = codes[:, :width - k] * np.uint64(_BASE) + text[:, k:]
            step = np.full(codes.shape, -np.inf)
            if len(table):
                at = np.minimum(np.searchsorted(table, codes), len(table) - 1)
                hit = table[at] == codes
                step[hit] = weight[at[hit]]
            steps.append(step)
        reached = np.full((len(words), width + 1), -np.inf)
        reached[:, 0] = 0
        for end in range(1, width + 1):
            ways = np.stack([reached[:, end - k - 1] + step[:, end - k - 1] for k, step in enumerate(steps[:end])])
            best = ways.max(axis=0)
            reached[:, end] = best + np.log10((10.0 ** (ways - best)).sum(axis=0))
        return reached[np.arange(len(words)), lengths]


def piece_counts(words: DataFrame, model: bytes) -> dict[int, int]:
    """In how many places of distinct training words each piece occurs: one number per piece of the vocabulary.

    Words count once each, because the pieces stand in for words not seen before.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        totals = np.zeros(vocabulary.get_piece_size(), np.int64)
        for batch in batches:
            texts = [w.decode("utf-8", "replace") for w in batch.column("word").to_pylist()]
            ids = vocabulary.encode(texts, num_threads=1)
            totals += np.bincount(np.fromiter((i for x in ids for i in x), np.int64), minlength=len(totals))
        used = np.flatnonzero(totals)
        yield pa.record_batch({"piece": pa.array(used), "n": pa.array(totals[used])})
    counted = words.where("n > 0").select("word").mapInArrow(count, "piece long, n long")
    return dict(counted.groupBy("piece").agg(F.sum("n")).collect())


def score_documents(docs: DataFrame, training: Column | None = None, vocabulary: str | None = None,
                    language: str | None = "lang") -> DataFrame:
    """Score whole texts with a model learned from the rows where ``training`` holds.

    Words are runs of anything but white space, with A-Z in lower case, and
    an end follows each text.  Returns one row per row of ``docs``:

    * doc_id, held_out (not trained on), n_tokens (words and the end);
    * n_known: tokens seen in training; train_tokens: all training tokens;
    * base_score: log10 probability under add-one smoothed word counts;
    * score: log10 probability under the subword model.

    Null and empty texts consist of the end alone.  Repeated rows are scored,
    and learned from, repeatedly.  ``vocabulary`` is the path of a
    sentencepiece model (default: in the folder TOKENIZER_DIR names).  ``language``
    is the column with the training rows' labels, which may be null; None stands for no labels.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        model = f.read()
    marked = docs.select("doc_id", "text", (F.col(language) if language else F.lit(None)).cast("string").alias("language"),
                         (~held_out() if training is None else F.coalesce(training, F.lit(False))).alias("training"))
    number, languages = numbered_languages(marked, language)
    marked = marked.withColumn("language", number)
    words = written_table(word_counts(marked, languages), "lm-words")
    ends = marked.agg(F.count_if("training")).first()[0]
    names = [f"n{k}" for k in range(languages)]
    n_words, distinct, once, twice, *of_each = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), *[F.count_if(c) for c in (F.col("n") > 0, F.col("n") == 1, F.col("n") == 2)],
        *[F.coalesce(F.sum(name), F.lit(0)) for name in names], *[F.count_if(F.col(name) > 0) for name in names]).first()
    total = n_words + ends
    pieces = Pieces(model, piece_counts(words, model))
    # The usual estimate of absolute discounting; without training words all mass is left to the pieces.
    discount = once / (once + 2 * twice) if once else 0.5
    sizes = np.array([n_words, *of_each[:languages]])
    left = np.where(sizes > 0, discount * np.array([distinct, *of_each[languages:]]) / np.maximum(sizes, 1), 1.0)
    end = (ends + 1) / (total + 2)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.column_stack([batch.column(name).to_numpy() for name in ["n", *names]])
            with np.errstate(divide="ignore"):
                seen, rest = np.log(np.maximum(n - discount, 0) / np.maximum(sizes, 1)), np.log(left)
            # What the corpus leaves goes to the pieces, and what a language leaves to the corpus.
            by_pieces = pieces.word_scores(batch.column("word").to_pylist()) * np.log(10)
            everywhere = np.logaddexp(seen[:, :1], by_pieces[:, None] + rest[0])
            scores = np.hstack([everywhere, np.logaddexp(seen[:, 1:], everywhere + rest[1:])]) / np.log(10) + np.log10(1 - end)
            yield pa.record_batch({"hash": batch.column("hash"), "n": batch.column("n"),
                                   **{f"s{k}": pa.array(scores[:, k]) for k in range(languages + 1)}})
    models = [f"s{k}" for k in range(languages + 1)]
    scored = written_table(words.mapInArrow(score, ", ".join(["hash long, n long", *[f"{m} double" for m in models]])),
                           "lm-word-scores")
    # At most 1 / FREQUENT_SHARE rows, however large the corpus.
    frequent = scored.where(F.col("n") >= max(1.0, FREQUENT_SHARE * n_words)).toPandas().sort_values("hash")
    sums = written_table(_document_sums(marked, frequent["hash"].to_numpy(), frequent["n"].to_numpy(),
                                        frequent[models].to_numpy()), "lm-documents")
    rare = (sums.select("row_id", F.explode(F.arrays_zip("rare", "times")).alias("w"))
            .select("row_id", F.col("w.rare").alias("hash"), F.col("w.times").alias("times"))
            .join(scored, "hash").groupBy("row_id")
            .agg(F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
                 F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs"),
                 *[F.sum(F.col("times") * F.col(m)).alias(f"rare_{m}") for m in models]))
    zero = lambda name: F.coalesce(name, F.lit(0))
    by_model = F.array(*[F.col("scores")[k] + zero(f"rare_{m}") for k, m in enumerate(models)])
    best = F.array_max("by_model")
    mean = best + F.log10(F.aggregate("by_model", F.lit(0.0), lambda mass, x: mass + F.pow(F.lit(10.0), x - best)) / len(models))
    return (sums.join(rare, "row_id", "left").withColumn("by_model", by_model).select(
        "doc_id", (~F.col("training")).alias("held_out"), (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("known") + zero("rare_known") + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + zero("rare_logs") + float(np.log10(ends + 1))
         - (F.col("n_words") + 1) * float(np.log10(total + distinct + (ends > 0) + 1))).alias("base_score"),
        (mean + float(np.log10(end))).alias("score")))


def _document_sums(docs: DataFrame, hashes: np.ndarray, counts: np.ndarray, scores: np.ndarray) -> DataFrame:
    """Sums over each document's frequent words, and its other words with their counts."""
    keys = np.append(hashes, np.int64(2 ** 63 - 1)).astype(np.int64)
    counts, scores = np.append(counts, 0).astype(np.int64), np.vstack([scores, np.zeros((1, scores.shape[1]))]).astype(float)
    logs = np.log10(counts + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for rows, data, bounds in runs(batches):
            w, n = words_of(data, bounds), rows.num_rows
            hashes = w.hash.view(np.int64)
            at = np.searchsorted(keys, hashes)
            hit = (keys[at] == hashes) & (at < len(keys) - 1)
            of, at = w.text[hit], at[hit]
            # A column per model; words come in the order of their texts.
            sums = np.zeros((n, scores.shape[1]))
            texts, start = np.unique(of, return_index=True)
            if len(of):
                sums[texts] = np.add.reduceat(scores[at], start, axis=0)
            order = np.lexsort((hashes[~hit], w.text[~hit]))
            text, rare = w.text[~hit][order], hashes[~hit][order]
            new = np.ones(len(rare), bool)
            new[1:] = (rare[1:] != rare[:-1]) | (text[1:] != text[:-1])
            first = np.flatnonzero(new)
            offsets = np.searchsorted(text[first], np.arange(n + 1)).astype(np.int32)
            times = np.diff(np.append(first, len(rare))).astype(np.int32)
            yield pa.record_batch({
                "row_id": pa.array(np.arange(row, row + n)), "doc_id": rows.column("doc_id"), "training": rows.column("training"),
                "n_words": pa.array(np.bincount(w.text, minlength=n)),
                "known": pa.array(np.bincount(of, counts[at] > 0, n).astype(np.int64)),
                "logs": pa.array(np.bincount(of, logs[at], n)),
                "scores": pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * sums.shape[1], pa.array(sums.ravel())),
                "rare": pa.ListArray.from_arrays(offsets, pa.array(rare[first])),
                "times": pa.ListArray.from_arrays(offsets, pa.array(times))})
            row += n
    return docs.mapInArrow(add, f"row_id long, doc_id {dict(docs.dtypes)['doc_id']}, training boolean, n_words long, "
                                "known long, logs double, scores array<double>, rare array<long>, times array<int>")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the ``documents`` table; one in seven documents is held out of training."""
    return score_documents(read(spark, folder, "documents"))
