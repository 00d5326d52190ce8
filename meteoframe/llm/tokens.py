"""Token ids of whole texts, with the rank file of a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

# How the vocabulary splits a text before merging bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
VOCABULARY = "byte_bpe_50k.tiktoken"
END_ID = 0
# Words whose ids a Python worker remembers (about 200 bytes each).
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64
# A space that white space or the end follows; splits fall before every other space.
INNER_SPACE = re.compile(r" (?:[^\S\x1c-\x1f]|$)")


class Encoder(dict):
    """Ids of a text as packed integers.

    A text is cut before its spaces, where the vocabulary always splits, and
    the ids of a space and the word after it are remembered: the values of this dict.
    """

    def __init__(self, ranks: bytes):
        super().__init__()
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.dtype = np.dtype("<u2" if max(merges.values()) < 2 ** 16 else "<u4")
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        packed = self._packed(" " + word)
        if len(word) <= LONGEST_REMEMBERED and len(self) < REMEMBERED:
            self[word] = packed
        return packed

    def _packed(self, text: str) -> bytes:
        ids = self._bpe.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}{'H' if self.dtype.itemsize == 2 else 'I'}", *ids)

    def encode(self, text: str | None) -> bytes:
        """Ids of the text and the end id after it; control strings count as ordinary text."""
        text, end = text or "", END_ID.to_bytes(self.dtype.itemsize, "little")
        if INNER_SPACE.search(text):
            return self._packed(text) + end
        first, *words = text.split(" ")
        return b"".join([self._packed(first), *map(self.__getitem__, words), end])


_encoders: dict[int, Encoder] = {}


def encoder_source(path: str | None = None) -> Callable[[], Encoder]:
    """A function that tasks call for their encoder.

    ``path`` names the rank file on the machine that submits the job (default:
    in the folder TOKENIZER_DIR names); its content, under 1 MB, travels with the tasks.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        ranks = f.read()

    def get() -> Encoder:
        key = hash(ranks)
        if key not in _encoders:
            _encoders[key] = Encoder(ranks)
        return _encoders[key]
    return get


def tokenized(docs: DataFrame, encoder: Callable[[], Encoder]) -> DataFrame:
    """One row per document: row_id, doc_id, source, n_tokens and ids, packed little-endian.

    ``row_id`` tells repeated rows apart; write the result before using it twice.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder()
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch):
                ids = [enc.encode(text) for text in part.column("text").to_pylist()]
                yield pa.record_batch({
                    "row_id": pa.array(range(row, row + len(ids)), pa.int64()),
                    "doc_id": part.column("doc_id"), "source": part.column("source"),
                    "n_tokens": pa.array([len(x) // enc.dtype.itemsize for x in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary())})
                row += len(ids)
    kinds = dict(docs.dtypes)
    return docs.select("doc_id", "source", "text").mapInArrow(
        encode, f"row_id long, doc_id {kinds['doc_id']}, source {kinds['source']}, n_tokens long, ids binary")


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
