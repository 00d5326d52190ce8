"""Cut passages that occur more than once anywhere in a corpus, to the byte, by refining buckets of short strings.

Two positions of the corpus lie in one bucket when the same ``GRAM`` bytes start there.  A string of the full length is
named by the bucket where it starts and the bucket at a later offset, and those buckets come about in the same way from shorter
strings.  So one pass over a text names all its strings, and buckets with one position need no refining.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.llm.tables import read
from meteoframe.llm.words import mix
from meteoframe.session import written_table

LENGTH = 200
# Strings that start here within one step of each other are compared together first.
STEP = 8
# Long texts are worked through in parts of this many bytes.
PART_BYTES = 4_000_000
_LATER = np.uint64(0x9E3779B97F4A7C15)


def buckets_of(data: np.ndarray, length: int) -> np.ndarray:
    """For each position the bucket of the ``length`` (8 or more) bytes from there, refined from 8 bytes on."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    buckets, size = mix(np.ndarray(len(data) - 7, "<u8", data.tobytes(), strides=(1,))), 8
    while size < length:
        later = min(size, length - size)
        buckets = mix(buckets[:-later] * _LATER + buckets[later:])
        size += later
    return buckets


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` neighbours."""
    size = 1
    while size < width:
        later = min(size, width - size)
        values = np.minimum(values[:-later], values[later:])
        size += later
    return values


def stretches(data: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Neighbouring strings of ``length`` bytes that have the same anchor, as one row.

    A string's anchor is the lowest of the buckets inside it, so equal strings have equal anchors at equal offsets.
    ``first`` and ``last`` are the first and last start of such strings, ``anchor`` is the anchor's position and
    ``bucket`` its bucket; ``whole`` names everything from the first string's start to the last one's end.
    """
    gram = length // 2
    buckets = buckets_of(data, gram)
    # The position in the low half takes the leftmost of equal buckets.
    ranked = (buckets >> np.uint64(32) << np.uint64(32)) | np.arange(len(buckets), dtype=np.uint64)
    anchor = (_lowest(ranked, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    last = np.append(first[1:], len(anchor)) - 1
    later = length - gram
    whole = mix(mix(buckets[first] * _LATER + buckets[first + later]) * _LATER
                + mix(buckets[last] * _LATER + buckets[last + later]) + (last - first).astype(np.uint64))
    return {"first": first, "last": last, "anchor": anchor[first], "bucket": buckets[anchor[first]].view(np.int64),
            "whole": whole.view(np.int64)}


def _all_stretches(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                for at in range(0, len(data) - length + 1, PART_BYTES):
                    rows = stretches(data[at:at + PART_BYTES + length - 1], length)
                    rows |= {k: rows[k] + at for k in ("first", "last", "anchor")}
                    yield pa.record_batch({"doc": np.full(len(rows["first"]), doc), **rows})
    return (docs.where(F.octet_length("text") >= length)
            .mapInArrow(find, "doc long, first long, last long, anchor long, bucket long, whole long"))


def _steps(docs: DataFrame, unclear: DataFrame, length: int) -> DataFrame:
    """The strings of unclear stretches, up to ``STEP`` neighbours in a row.

    ``common`` names the bytes that a row's strings share.  ``before`` and ``after`` are the bytes around them, and the
    string that starts at ``start`` + j, for j from ``low`` to ``high``, has the last STEP-1-j and the first j of them.
    """
    edge = STEP - 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, found in zip(batch.column("doc").to_pylist(), batch.column("text"), batch.column("found")):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                first, last, anchor = (found.values.field(k).to_numpy() for k in ("first", "last", "anchor"))
                nearest, farthest = (anchor - last) // STEP, (anchor - first) // STEP
                row = np.repeat(np.arange(len(first)), farthest - nearest + 1)
                nth = np.arange(len(row)) - np.searchsorted(row, row)
                start = anchor[row] - STEP * (nearest[row] + nth) - edge
                low, high = np.maximum(first[row] - start, 0), np.minimum(last[row] - start, edge)
                # One row of bytes for each step; bytes outside the text belong to none of its strings.
                for some in np.array_split(np.arange(len(start)), len(start) // 10_000 + 1):
                    at = start[some, None] + np.arange(length + edge)
                    around = np.where((at >= 0) & (at < len(data)), data[np.clip(at, 0, len(data) - 1)], 0)
                    common = np.ascontiguousarray(around[:, edge:length])
                    ids = buckets_of(common.ravel(), length // 2)
                    here = np.arange(len(some)) * common.shape[1]
                    named = mix(ids[here] * _LATER + ids[here + common.shape[1] - length // 2])
                    places = 256 ** np.arange(edge)
                    yield pa.record_batch({
                        "doc": np.full(len(some), doc), "start": start[some], "low": low[some], "high": high[some],
                        "common": named.view(np.int64), "before": around[:, :edge] @ places[::-1],
                        "after": around[:, length:] @ places})
    found = unclear.groupBy("doc").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("found"))
    return docs.join(found, "doc").select("doc", "text", "found").mapInArrow(
        cut, "doc long, start long, low long, high long, common long, before long, after long")


def _repeated(rows: DataFrame, *keys: str) -> DataFrame:
    """The keys that occur more than once, stored so that a join with them can split a frequent key over tasks."""
    return written_table(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("times")).where("times > 1").select(*keys), "repeated-keys")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Stretches of the texts of ``docs`` (doc, text) in which every string of ``length`` bytes occurs elsewhere too: doc, start, end.

    Stretches that repeat as a whole are settled by counting them.  Where others share an anchor with a
    different stretch, one of each kind is cut into steps, and steps that share their bytes into single strings.
    """
    found = _all_stretches(docs, length)
    # Most anchors occur once, and only their buckets travel to find that out.  Going through the texts
    # twice takes less room than storing all stretches.
    found = written_table(found.join(_repeated(found, "bucket"), "bucket", "left_semi"), "shared-stretches")
    kinds = written_table(
        found.groupBy("bucket", "whole").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("doc", "first", "last", "anchor")).alias("one")),
        "stretch-kinds")
    unclear = kinds.join(_repeated(kinds, "bucket"), "bucket", "left_semi").select("one.*")
    steps = written_table(_steps(docs, unclear, length), "text-steps")
    # The bytes around the common ones that belong to string j, with j above them.
    own = " ".join(f"WHEN {j} THEN (before & {256 ** (STEP - 1 - j) - 1}L) | shiftleft(after & {256 ** j - 1}L, {8 * (STEP - 1 - j)})"
                   for j in range(STEP))
    strings = (steps.join(_repeated(steps, "common"), "common", "left_semi").withColumn("j", F.explode(F.sequence("low", "high")))
               .select("doc", (F.col("start") + F.col("j")).alias("start"), "common",
                       F.expr(f"shiftleft(j, {8 * (STEP - 1)}) | CASE j {own} END").alias("around")))
    return (found.join(kinds.where("times > 1").select("bucket", "whole"), ["bucket", "whole"], "left_semi")
            .select("doc", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
            .unionByName(strings.join(_repeated(strings, "common", "around"), ["common", "around"], "left_semi")
                         .select("doc", "start", (F.col("start") + length).alias("end"))))


def without_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes with a second occurrence, in any text or the same one.

    All occurrences go, and overlapping ones count.  Returns one row per document: doc_id, n_bytes, ``removed``, the
    separate stretches cut as an array of (start, end) in bytes, and ``kept``, the bytes left.  These are binary because a cut
    may fall inside a character.  A null text counts as empty; texts shorter than ``length`` stay whole, repeated rows lose all they can.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("doc", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(texts.select("doc", "text"), length).groupBy("doc").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                data = text.as_buffer().to_pybytes()
                merged = _merged(spans.values) if spans.is_valid else []
                edges = [0, *(x for span in merged for x in span), len(data)]
                removed.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"),
                "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "kept": pa.array(kept, pa.binary())})
    return (texts.join(spans, "doc", "left").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text", "spans")
            .mapInArrow(cut, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"))


def _merged(spans: pa.StructArray) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    start, end = spans.field("start").to_numpy(), spans.field("end").to_numpy()
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
    return list(zip(start[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist()))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What cutting repeated passages of 200 bytes leaves of each of the ``documents``."""
    cut = without_repeated_passages(read(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
