"""Find documents whose sets of word n-grams are nearly equal, exactly, without comparing all pairs.

Sets of similar size share a scheme that deals all possible n-grams into
segments.  Two sets over the threshold differ in at most ``h`` n-grams, so of
``h + 1`` segments at least one is equal in both; a segment that may also
differ in one n-gram counts for two.  Signatures of segments therefore bring
every linked pair together, and the pairs brought together are verified.

Sets over the threshold usually agree in a third of their segments, so where
that takes fewer signatures, only some segments are signed: as many as leave a
linked pair apart with a chance of one in a billion.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.operators.components import connected_components
from meteoframe.operators.joins import likely_matches
from meteoframe.llm.tables import read
from meteoframe.llm.words import mix, runs, shingle_sets, words_of
from meteoframe.session import written_table

# Documents and n-grams that one comparison block holds.
BLOCK_DOCUMENTS = 1000
BLOCK_NGRAMS = 400_000
# Work of verifying a pair, in signatures written and sorted.
PAIR_COST = 50.0
# Chance that a pair just over the threshold shares no signature where only some segments are signed.
MISSED = 1e-9


class Scheme(NamedTuple):
    """Segments for sets of ``low`` to ``high - 1`` n-grams and their partners.

    The first ``loose`` segments also match when they differ in one n-gram.
    With ``some``, that many segments are signed, of several dealings if one
    has fewer, and those of a single n-gram or none are left out, because unrelated sets share them.
    """

    low: int
    high: int
    segments: int
    loose: int
    some: int = 0


def size_bands(largest: int, percent: int) -> list[tuple[int, int]]:
    """Size ranges such that a set's linked partners lie in its own range or a neighbouring one."""
    bands, low = [], 1
    while low <= largest:
        high = max(low + 1, math.ceil(low * 100 / percent))
        bands.append((low, high))
        low = high
    return bands


def allocate(low: int, high: int, n_sets: int, percent: int) -> Scheme:
    """Choose which segments are signed and how many are loose, by the number of sets the scheme serves.

    Loose segments let segments be larger, so unrelated sets match less often,
    but need a signature for every n-gram they hold.  Signing some segments
    takes as many signatures for long sets as for short ones.
    """
    size = high - 1
    differences = (size + size * 100 // percent) * (100 - percent) // (100 + percent)

    def cost(loose: int) -> float:
        segments = differences + 1 - loose
        held = low / segments
        unrelated = math.exp(-2 * held) * (segments - loose + loose * (1 + held) ** 2)
        return n_sets * (segments + loose * held) + PAIR_COST * n_sets ** 2 / 2 * unrelated
    loose = min(range((differences + 1) // 2 + 1), key=cost)
    segments = differences + 1
    common = low * percent / 100 / segments  # n-grams of a segment that both sets hold, at least
    agree = (1 - 1 / segments) ** differences * (1 - math.exp(-common) * (1 + common))
    some = math.ceil(math.log(MISSED) / math.log(1 - agree)) if differences > 1 else 0
    if some and n_sets * some < cost(loose):
        return Scheme(low, high, segments, 0, some)
    return Scheme(low, high, segments - loose, loose)


def ngram_sets(docs: DataFrame, n: int) -> DataFrame:
    """Each document's number of distinct n-grams, a key that equal sets share (null for no words) and one of its text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in runs(batches):
            text, shingle = shingle_sets(words_of(data, bounds), n)
            sizes = np.bincount(text, minlength=rows.num_rows)
            yield pa.record_batch({"doc_id": rows.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                                   "text_key": rows.column("text_key"),
                                   "set_key": pa.array(_keys(text, shingle, rows.num_rows), mask=sizes == 0)})
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        measure, f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, text_key long, set_key long")


def _keys(text: np.ndarray, shingle: np.ndarray, n_texts: int) -> np.ndarray:
    return mix(_sums(text, mix(shingle), n_texts)).view(np.int64)


def _sums(index: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums modulo 2**64 of the values of each index."""
    sums = np.zeros(n, np.uint64)
    np.add.at(sums, index, values)
    return sums


def signatures(docs: DataFrame, n: int, schemes: list[Scheme]) -> DataFrame:
    """Signatures of every document under its own size's scheme and, as a partner, the one below.

    The last bit of a signature tells whether it is a partner's.
    """
    lows = np.array([s.low for s in schemes])
    segments = np.array([s.segments for s in schemes])
    loose = np.array([s.loose for s in schemes])
    some = np.array([s.some for s in schemes])
    signed = np.where(some > 0, some, segments)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in runs(batches):
            text, shingle = shingle_sets(words_of(data, bounds), n)
            keys = _keys(text, shingle, rows.num_rows)
            sizes = np.bincount(text, minlength=rows.num_rows)
            own = np.searchsorted(lows, sizes, "right") - 1  # -1 for empty sets
            for partner in (0, 1):
                band = own - partner
                count = np.where(band >= 0, signed[band], 0)
                first = np.cumsum(count) - count
                slot, hashed = _dealt(text, shingle, band, segments, signed, first)
                sums = _sums(slot, hashed, int(count.sum()))
                owner = np.repeat(np.arange(len(count)), count)
                segment = np.arange(len(owner)) - first[owner]
                marks = mix((band[owner].astype(np.uint64) << np.uint64(32) | segment.astype(np.uint64)) + np.uint64(1))
                full = (some[band[owner]] == 0) | (np.bincount(slot, minlength=len(owner)) > 1)
                near = segment[slot] < loose[band[owner[slot]]]
                found = np.concatenate([mix(sums + marks)[full], mix(sums[slot[near]] - hashed[near] + marks[slot[near]])])
                who = np.concatenate([owner[full], owner[slot[near]]])
                yield pa.record_batch({
                    "signature": pa.array((found & ~np.uint64(1) | np.uint64(partner)).view(np.int64)),
                    "set_key": pa.array(keys[who])})
    return docs.select("text").mapInArrow(sign, "signature long, set_key long")


def _dealt(text: np.ndarray, shingle: np.ndarray, band: np.ndarray, segments: np.ndarray, signed: np.ndarray,
           first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signed segment of each n-gram, once for each dealing that has one, and the n-gram's hash."""
    slots, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    left = band[text] >= 0
    dealing = 0
    while left.any():
        text, shingle = text[left], shingle[left]
        n = segments[band[text]]
        hashed = mix(shingle + np.uint64(dealing))
        segment = ((hashed >> np.uint64(20)) % n.astype(np.uint64)).astype(np.int64) + dealing * n
        used = segment < signed[band[text]]
        slots.append(first[text[used]] + segment[used])
        hashes.append(hashed[used])
        dealing += 1
        left = dealing * n < signed[band[text]]
    return np.concatenate(slots), np.concatenate(hashes)


def candidate_groups(signed: DataFrame) -> DataFrame:
    """Sets that share a signature, as members of the group of its first set: (pivot, set_key)."""
    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, pivot = None, None  # the signature and first set that the batch before ended with
        for batch in batches:
            if not batch.num_rows:
                continue
            sig, key = (batch.column(i).to_numpy() for i in range(2))
            own, sig = sig & 1 == 0, sig >> 1
            new = np.ones(len(sig), bool)
            new[1:] = sig[1:] != sig[:-1]
            new[0] = sig[0] != last
            # A signature without a set of the scheme's own size links nothing: its sets meet in their own scheme.
            firsts = np.where(own[new], key[new], 0), own[new]
            run = np.cumsum(new)
            pivots = np.concatenate([[pivot[0] if pivot else 0], firsts[0]])[run]
            valid = np.concatenate([[pivot[1] if pivot else False], firsts[1]])[run]
            last, pivot = sig[-1], (pivots[-1], valid[-1])
            met = valid & (pivots != key)
            yield pa.record_batch({"pivot": pa.array(pivots[met]), "set_key": pa.array(key[met])})
    return (signed.repartition(F.shiftright("signature", 1)).sortWithinPartitions("signature", "set_key")
            .mapInArrow(group, "pivot long, set_key long").distinct())


def verified_links(members: DataFrame, sets: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the sets of each group which are similar enough.

    Large groups are compared block by block, and a block returns only the
    links that connect what it found connected, not all pairs.
    """
    groups = members.unionByName(members.select("pivot", F.col("pivot").alias("set_key")).distinct())
    first = sets.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n_shingles"))
    groups = written_table(groups.join(first, "set_key"), "ngram-groups")
    blocks = groups.groupBy("pivot").agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS),
                                                    F.ceil(F.sum("n_shingles") / BLOCK_NGRAMS)).alias("blocks"))
    wanted = groups.select("text_key").distinct()
    texts = written_table(likely_matches(docs.select(F.xxhash64("text").alias("text_key"), "text"), wanted, "text_key")
                          .join(wanted, "text_key").dropDuplicates(["text_key"]), "ngram-texts")
    mine = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    placed = (groups.join(blocks, "pivot")
              .select("pivot", "set_key", "text_key", mine.alias("mine"),
                      F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select("set_key", "text_key", F.xxhash64("pivot", F.least("mine", "other"), F.greatest("mine", "other")).alias("block"))
              .join(texts, "text_key").select("block", "set_key", "text"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # block, key and n-grams of the documents of the block that isn't complete yet
        for rows, data, bounds in runs(batches):
            text, shingle = shingle_sets(words_of(data, bounds), n)
            ends = np.searchsorted(text, np.arange(rows.num_rows + 1))
            links: list[tuple[int, int]] = []
            for i, (block, key) in enumerate(zip(rows.column("block").to_pylist(), rows.column("set_key").to_pylist())):
                if held and held[0][0] != block:
                    links += _connecting(held, percent)
                    held = []
                # A set that came twice counts once.
                if not (held and held[-1][1] == key):
                    held.append((block, key, shingle[ends[i]:ends[i + 1]]))
            yield _as_links(links)
        yield _as_links(_connecting(held, percent))
    return (placed.repartition("block").sortWithinPartitions("block", "set_key")
            .mapInArrow(verify, "a long, b long"))


def _as_links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch({"a": pa.array([a for a, _ in links], pa.int64()),
                            "b": pa.array([b for _, b in links], pa.int64())})


def _connecting(held: list[tuple], percent: int) -> list[tuple[int, int]]:
    """A spanning set of the links among a block's sets."""
    if len(held) < 2:
        return []
    keys, sets = [h[1] for h in held], [h[2] for h in held]
    sizes = np.array([len(s) for s in sets])
    common = _intersections(sets)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    label = np.arange(len(keys))
    while True:
        lowest = np.where(linked, label[None, :], len(keys)).min(axis=1)
        lowest = lowest[lowest]
        if (lowest == label).all():
            return [(keys[i], keys[k]) for i, k in enumerate(label.tolist()) if i != k]
        label = lowest


def _intersections(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of all intersections, as products of 0-1 matrices over shared n-grams."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    common = np.zeros((len(sets), len(sets)), np.int64)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(shared.sum()), columns):
        i, j = np.searchsorted(column, [low, low + columns])
        part = np.zeros((len(sets), columns), np.float32)
        part[owner[i:j], column[i:j] - low] = 1
        common += (part @ part.T).astype(np.int64)
    return common


def ngram_components(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """Group documents that chains of near-equal n-gram sets connect.

    Two documents link when their sets of distinct ``n``-word shingles have
    100 * intersection >= ``percent`` * union.  Returns one row per row of
    ``docs``: doc_id, n_shingles, component_id (the smallest doc_id it is
    connected to, itself included).

    A document of fewer than ``n`` words has its whole sequence as one
    shingle.  Null, empty and blank texts have no shingles, link with nothing
    and are their own component.  Equal sets are one node however many
    documents share it.  An empty table gives an empty result.
    """
    sets = written_table(ngram_sets(docs, n), "ngram-sets")
    classes = written_table(sets.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles")), "ngram-classes")
    largest = classes.agg(F.max("n_shingles")).first()[0] or 0
    bands = size_bands(largest, percent)
    # One count per size band: about seven bands for each doubling of the size.
    lows = F.array(*[F.lit(low) for low, _ in bands], F.lit(largest + 1))
    band = F.size(F.filter(lows, lambda low: low <= F.col("n_shingles"))) - 1
    counts = dict(classes.groupBy(band.alias("band")).count().collect())
    schemes = [allocate(low, high, counts.get(i, 0) + counts.get(i + 1, 0), percent) for i, (low, high) in enumerate(bands)]
    if schemes:
        members = written_table(candidate_groups(signatures(docs, n, schemes)), "ngram-candidates")
        components = connected_components(verified_links(members, sets, docs, n, percent))
        classes = classes.join(components, F.col("set_key") == F.col("node"), "left")
        root = F.coalesce("component", "set_key")
    else:
        root = F.col("set_key")
    classes = classes.select("set_key", "first_id", root.alias("root"))
    lowest = classes.groupBy("root").agg(F.min("first_id").alias("lowest"))
    named = classes.join(lowest, "root").select("set_key", "lowest")
    return (sets.join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id")))


def without_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each connected group, the one with the smallest doc_id; documents without a doc_id stay."""
    dropped = ngram_components(docs, n, percent).where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group the ``documents`` table by 3-word shingles at a Jaccard similarity of 0.9."""
    return ngram_components(read(spark, folder, "documents"))
