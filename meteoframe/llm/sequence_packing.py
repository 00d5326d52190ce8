"""Pack documents into training windows that hold each source's share, by deficit round-robin."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.tables import read, running_totals
from meteoframe.llm.tokens import encoder_source, tokenized
from meteoframe.session import written_table

WINDOW = 1024
# Documents whose running total one task sums at a time.
ROWS_PER_BUCKET = 5_000
# Tokens that a task cuts at a time; a longer document is cut alone.
TOKENS_AT_ONCE = 2_000_000


class Queues(NamedTuple):
    """Deficit round-robin over source queues, in the order in which a round visits them.

    Each round adds a source's quantum to its deficit; the source sends as
    many whole tokens as that covers and carries the rest.  After ``r`` rounds
    a queue has therefore sent ``floor(r * quantum)`` tokens, or all it has,
    and every token's place in the stream follows from its place in its queue.
    """

    quantum: np.ndarray
    size: np.ndarray

    def sent(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        return np.minimum(np.floor(rounds * self.quantum[queue]).astype(np.int64), self.size[queue])

    def pieces(self, queue: np.ndarray, before: np.ndarray, n_tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """What each round sends of documents that have ``before`` tokens ahead of them in their queue.

        Returns the document's index, the piece's start in it, its length and its place in the stream.
        """
        # A quantum of less than a token sends single tokens, in some rounds only.
        step = np.maximum(self.quantum[queue], 1.0)
        low = np.floor(before / step).astype(np.int64)
        turns = np.ceil((before + n_tokens) / step).astype(np.int64) + 2 - low
        doc = np.repeat(np.arange(len(queue)), turns)
        turn = np.arange(len(doc)) - np.repeat(np.cumsum(turns) - turns, turns) + low[doc]
        of = queue[doc]
        rounds = np.where(self.quantum[of] < 1, np.ceil(turn / self.quantum[of]), turn).astype(np.int64)
        rounds += self.sent(of, rounds) < np.minimum(turn, self.size[of])  # where the division was rounded down
        ahead = self.sent(of, rounds - 1)
        first = np.maximum(ahead, before[doc])
        length = np.minimum(self.sent(of, rounds), (before + n_tokens)[doc]) - first
        some = length > 0
        doc, of, rounds, ahead, first, length = (x[some] for x in (doc, of, rounds, ahead, first, length))
        place = first - ahead
        for other in range(len(self.size)):
            place += self.sent(other, rounds - (other >= of))
        return doc, first - before[doc], length, place


def pack_documents(docs: DataFrame, vocabulary: str | None = None, window: int = WINDOW,
                   shares: Mapping[str, float] | None = None, seed: int = 0) -> DataFrame:
    """Pack every document into windows of ``window`` tokens, each near the target token shares.

    ``shares`` gives each source's target share (default: its share of all
    tokens; sources it doesn't name get the smallest given one).  Documents
    are cut into the pieces that the queues send in each round, and at window
    ends, so only the last window is short.  Deficits carry over windows and
    partitions, because the order is one for the whole table.

    Returns one row per piece: doc_id, source, start (ids of the document
    before it), length, doc_tokens, sequence_id, offset and ids, as
    little-endian unsigned 32-bit integers.  Every document ends with id 0,
    so null and empty texts make one piece of that id.  A null source is a
    source of its own; repeated rows are packed repeatedly.  The sizes of all
    sources, one number each, travel with the tasks.
    """
    encoder = encoder_source(vocabulary)
    tokens = written_table(tokenized(docs, encoder), "packing-tokens")
    kinds = dict(docs.dtypes)
    sources = (tokens.groupBy("source").agg(F.sum("n_tokens").alias("size"), F.count(F.lit(1)).alias("n_rows"))
               .orderBy("source").collect())
    least = min(shares.values()) if shares else 0.0
    weight = np.array([shares.get(s.source, least) if shares else s["size"] for s in sources], float)
    queues = Queues(weight * window / weight.sum(), np.array([s["size"] for s in sources], np.int64))
    numbered = docs.sparkSession.createDataFrame(
        [(s.source, i, -(-s.n_rows // ROWS_PER_BUCKET)) for i, s in enumerate(sources)], f"_source {kinds['source']}, queue int, parts long")
    queued = (tokens.select("row_id", "source", "n_tokens", F.xxhash64("doc_id", F.lit(seed)).alias("place"))
              .join(numbered, F.col("source").eqNullSafe(F.col("_source")))
              .select("row_id", "queue", "n_tokens", "place",
                      F.floor((F.col("place") / F.lit(2.0 ** 64) + 0.5) * F.col("parts")).alias("part")))
    placed = (running_totals(queued, ["queue"], "part", ["place", "row_id"], "n_tokens", "sent")
              .select("row_id", "queue", (F.col("sent") - F.col("n_tokens")).alias("before")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = encoder().dtype
        for batch in batches:
            pool = np.cumsum(batch.column("n_tokens").to_numpy()) // TOKENS_AT_ONCE
            edges = [*np.flatnonzero(np.diff(pool, prepend=-1)), batch.num_rows]
            for low, high in zip(edges, edges[1:]):
                yield _pieces(batch.slice(low, high - low), queues, dtype, window)
    return tokens.join(placed, "row_id").mapInArrow(
        cut, f"doc_id {kinds['doc_id']}, source {kinds['source']}, start long, length long, doc_tokens long, "
             "sequence_id long, offset long, ids binary")


def _pieces(rows: pa.RecordBatch, queues: Queues, dtype: np.dtype, window: int) -> pa.RecordBatch:
    """The pieces of some documents, also cut where a window ends."""
    n_tokens = rows.column("n_tokens").to_numpy()
    doc, start, length, place = queues.pieces(rows.column("queue").to_numpy(), rows.column("before").to_numpy(), n_tokens)
    windows = (place + length - 1) // window - place // window + 1
    piece = np.repeat(np.arange(len(doc)), windows)
    sequence = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows) + (place // window)[piece]
    first = np.maximum(place[piece], sequence * window)
    length = np.minimum((place + length)[piece], (sequence + 1) * window) - first
    doc, start = doc[piece], start[piece] + first - place[piece]
    # The pieces of a document follow each other, so all ids stay in their order.
    ids = np.frombuffer(b"".join(rows.column("ids").to_pylist()), dtype).astype("<u4")
    ends = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)
    columns = {"start": start, "length": length, "doc_tokens": n_tokens[doc], "sequence_id": sequence, "offset": first % window}
    return pa.record_batch({
        "doc_id": rows.column("doc_id").take(pa.array(doc)), "source": rows.column("source").take(pa.array(doc)),
        **{name: pa.array(values, pa.int64()) for name, values in columns.items()},
        "ids": pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)])})


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the ``documents`` table and describe each piece, with a checksum of its ids."""
    return pack_documents(read(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")
