"""Keep one of all documents with the same text, through an index of live text digests."""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.tables import read

SLOTS = 4
# Moves before an insertion counts as overflow.
MAX_MOVES = 200
EMPTY = -1


class CuckooIndex:
    """Digests in a cuckoo filter whose buckets also lead to the stored keys.

    A digest may lie in two buckets of four slots.  Its fingerprint finds it
    there, and the stored key confirms the hit, so answers are exact.  An
    insertion that finds no slot moves others to their second bucket; when
    that doesn't end, the table doubles and is filled again from the stored keys.
    """

    def __init__(self, buckets: int = 1024):
        self.keys: list[bytes | None] = []
        self.live = 0
        self._free: list[int] = []
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self._mask = buckets - 1  # buckets is a power of two
        self._prints = array("H", bytes(2 * SLOTS * buckets))
        self._entries = array("q", [EMPTY]) * (SLOTS * buckets)

    def _place(self, digest: bytes) -> tuple[int, int]:
        value = int.from_bytes(digest[:10], "little")
        return value >> 64, (value & 0xFFFFFFFFFFFFFFFF) & self._mask

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x5BD1E995 + 1)) & self._mask

    def _slot(self, digest: bytes) -> int:
        fingerprint, bucket = self._place(digest)
        for b in (bucket, self._other(bucket, fingerprint)):
            for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                entry = self._entries[slot]
                if entry != EMPTY and self._prints[slot] == fingerprint and self.keys[entry] == digest:
                    return slot
        return EMPTY

    def find(self, digest: bytes) -> int:
        """Number of the digest's entry, or -1."""
        slot = self._slot(digest)
        return EMPTY if slot == EMPTY else self._entries[slot]

    def insert(self, digest: bytes) -> int:
        """Add a digest that isn't in the index; return the number of its entry."""
        if self._free:
            entry = self._free.pop()
            self.keys[entry] = digest
        else:
            entry = len(self.keys)
            self.keys.append(digest)
        self.live += 1
        if not self._settle(entry):
            self._grow()
        return entry

    def delete(self, digest: bytes) -> bool:
        """Remove a digest; return whether it was there."""
        slot = self._slot(digest)
        if slot == EMPTY:
            return False
        entry = self._entries[slot]
        self._entries[slot] = EMPTY
        self.keys[entry] = None
        self._free.append(entry)
        self.live -= 1
        return True

    def _settle(self, entry: int) -> bool:
        fingerprint, bucket = self._place(self.keys[entry])
        for move in range(MAX_MOVES):
            for b in (bucket, self._other(bucket, fingerprint)):
                for slot in range(b * SLOTS, b * SLOTS + SLOTS):
                    if self._entries[slot] == EMPTY:
                        self._prints[slot], self._entries[slot] = fingerprint, entry
                        return True
            bucket = self._other(bucket, fingerprint) if move % 2 else bucket
            slot = bucket * SLOTS + move % SLOTS
            moved = self._prints[slot], self._entries[slot]
            self._prints[slot], self._entries[slot] = fingerprint, entry
            fingerprint, entry = moved
            bucket = self._other(bucket, fingerprint)
        return False

    def _grow(self) -> None:
        buckets = 2 * (self._mask + 1)
        while True:
            self._clear(buckets)
            if all(self._settle(i) for i, key in enumerate(self.keys) if key is not None):
                return
            buckets *= 2


def with_digests(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 digest of the text (null: empty)."""
    return docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))


def live_texts(docs: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """The index of live texts: text_sha256, keep_id (the largest doc_id) and group_size.

    Copies within an input partition are combined before the shuffle, so a text with very many copies
    reaches its index as a few rows.  Each partition of digests is one
    index.  Texts of ``withdrawn`` are deleted from it after all insertions.
    """
    kind = dict(docs.dtypes)["doc_id"]
    schema = f"text_sha256 binary, keep_id {kind}, group_size long, withdrawn boolean"

    def entries(rows: DataFrame, gone: bool) -> DataFrame:
        return with_digests(rows).select(F.unhex("text_sha256").alias("text_sha256"), F.col("doc_id").alias("keep_id"),
                                         F.lit(1).cast("long").alias("group_size"), F.lit(gone).alias("withdrawn"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        live, keep, size, ids = CuckooIndex(), [], [], None
        for batch in batches:
            ids = batch.column("keep_id").type
            for digest, doc, n, gone in zip(*(column.to_pylist() for column in batch.columns)):
                if gone:
                    live.delete(digest)
                    continue
                entry = live.find(digest)
                if entry == EMPTY:
                    entry = live.insert(digest)
                    if entry == len(keep):
                        keep.append(None)
                        size.append(0)
                    keep[entry], size[entry] = doc, n
                else:
                    size[entry] += n
                    if keep[entry] is None or doc is not None and doc > keep[entry]:
                        keep[entry] = doc
        there = [i for i, key in enumerate(live.keys) if key is not None]
        for first in range(0, len(there), 10_000):
            part = there[first:first + 10_000]
            yield pa.record_batch({
                "text_sha256": pa.array([live.keys[i] for i in part], pa.binary()),
                "keep_id": pa.array([keep[i] for i in part], ids),
                "group_size": pa.array([size[i] for i in part], pa.int64()),
                "withdrawn": pa.array([False] * len(part))})
    combined = entries(docs, False).mapInArrow(index, schema)
    if withdrawn is not None:
        combined = combined.unionByName(entries(withdrawn, True))
    return (combined.repartition("text_sha256").sortWithinPartitions("withdrawn").mapInArrow(index, schema)
            .select(F.lower(F.hex("text_sha256")).alias("text_sha256"), "keep_id", "group_size"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Decide for every document whether it stays: doc_id, keep_id, group_size, kept, text_sha256.

    Of documents whose texts are identical the one with the largest doc_id
    stays.  A null text equals an empty one.  A null doc_id stays only where
    no copy has a doc_id; repeated rows with the doc_id that stays are all marked kept.
    An empty table gives an empty result.
    """
    return (with_digests(docs).join(live_texts(docs), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates in the ``documents`` table."""
    return exact_duplicates(read(spark, folder, "documents"))
