"""Write token ids as fixed-length binary rows with little padding, by best-fit-decreasing packing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from meteoframe.llm.tables import read
from meteoframe.llm.tokens import Encoder, encoder_source, slices

LENGTH = 1024
# Tokens that are packed together: bounds a task's memory, and is far more than best fit needs.
POOL_TOKENS = 4_000_000


class CapacityTree:
    """A segment tree over free capacities: finds the open row with the least room that is enough."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, row: int) -> None:
        self._rows[room].append(row)
        self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the smallest room of at least ``need``, or None."""
        node = need + self._leaves
        if not self._open[node]:
            # Up to the first right sibling with an open row, then down to its leftmost one.
            while node > 1 and (node % 2 or not self._open[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node *= 2
                node += not self._open[node]
        room = node - self._leaves
        self._count(room, -1)
        return room, self._rows[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._open[node] += change
            node //= 2


def best_fit(lengths: list[int], length: int) -> list[list[int]]:
    """Rows of item indices: items in order of falling length, each to the fullest row that has room."""
    tree, rows = CapacityTree(length), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        if found is None:
            found = length, len(rows)
            rows.append([])
        room, row = found
        rows[row].append(i)
        if room > lengths[i]:
            tree.add(room - lengths[i], row)
    return rows


def pack_binary(docs: DataFrame, vocabulary: str | None = None, length: int = LENGTH) -> DataFrame:
    """Every document's ids in rows of ``length`` ids, with the boundaries training needs.

    Each task packs its documents as they come, a pool of some million
    tokens at a time, so nothing is shuffled.  A document longer than a row is
    split into full rows and a rest, which is packed like a short document.

    Returns one row per sequence:

    * sequence_id: unique, not gapless;
    * ids: ``length`` little-endian unsigned 16-bit ids (32-bit for larger
      vocabularies), zeros after ``n_tokens``; rows stack to an id matrix by ``numpy.frombuffer``;
    * cumulative_lengths: where segments start, and the end of the last;
    * doc_ids and positions: each segment's document, and the position in it
      where the segment starts, where position ids start again.

    Null and empty texts take one id, the end of document.  Repeated rows are
    packed repeatedly; an empty table gives no sequences.
    """
    encoder = encoder_source(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, next_id = encoder(), TaskContext.get().partitionId() << 40
        pool: list[tuple] = []
        size, doc_type = 0, pa.int64()
        for batch in batches:
            doc_type = batch.column("doc_id").type
            for part in slices(batch):
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = enc.encode(text)
                    pool.append((doc, ids))
                    size += len(ids) // enc.dtype.itemsize
                    if size >= POOL_TOKENS:
                        for out in _sequences(pool, enc, length, next_id, doc_type):
                            next_id += out.num_rows
                            yield out
                        pool, size = [], 0
        for out in _sequences(pool, enc, length, next_id, doc_type):
            yield out
    return docs.select("doc_id", "text").mapInArrow(
        pack, f"sequence_id long, n_tokens int, doc_ids array<{dict(docs.dtypes)['doc_id']}>, "
              "cumulative_lengths array<int>, positions array<long>, ids binary")


def _sequences(pool: list[tuple], enc: Encoder, length: int, next_id: int, doc_type: pa.DataType,
               rows_per_batch: int = 2000) -> Iterator[pa.RecordBatch]:
    width = enc.dtype.itemsize
    pieces = [(doc, at // width, ids[at:at + length * width])
              for doc, ids in pool for at in range(0, len(ids), length * width)]
    rows = best_fit([len(ids) // width for _, _, ids in pieces], length)
    for first in range(0, len(rows), rows_per_batch):
        chosen = [[pieces[i] for i in row] for row in rows[first:first + rows_per_batch]]
        ends = [np.cumsum([0] + [len(ids) // width for _, _, ids in row]).tolist() for row in chosen]
        yield pa.record_batch({
            "sequence_id": pa.array(range(next_id + first, next_id + first + len(chosen)), pa.int64()),
            "n_tokens": pa.array([x[-1] for x in ends], pa.int32()),
            "doc_ids": pa.array([[doc for doc, _, _ in row] for row in chosen], pa.list_(doc_type)),
            "cumulative_lengths": pa.array(ends, pa.list_(pa.int32())),
            "positions": pa.array([[at for _, at, _ in row] for row in chosen], pa.list_(pa.int64())),
            "ids": pa.array([b"".join(ids for _, _, ids in row).ljust(length * width, b"\0") for row in chosen],
                            pa.binary())})


def binary_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the ``documents`` table into binary rows of 1024 token ids."""
    return pack_binary(read(spark, folder, "documents"))
