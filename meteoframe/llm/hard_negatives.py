"""Mine hard negatives: vectors with another label that score close below an anchor's positives.

Each positive sets a window of scores for its negatives.  The windows of an anchor overlap, so their upper limits cut
the scores into slots that don't: each block of vectors keeps the best of every slot, and the best of a window are the
first that its own slot and the ones below it hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.session import written_table

# Numbers in a block of vectors, and anchors that meet it at a time: together they bound a task's memory.
NUMBERS_PER_BLOCK = 1 << 21
ANCHORS_AT_ONCE = 256
ANCHORS_PER_BLOCK = 4096


class Mining(NamedTuple):
    """How many positives and negatives to take, and the window of a positive's score, in percent, that negatives lie in."""

    positives: int = 5
    negatives: int = 10
    low: int = 30
    high: int = 90
    # Components are rounded down to this many steps per unit, so that scores are whole numbers and reruns agree.
    steps: int = 256


def labelled(vectors: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector of finite numbers; of rows that share an id one counts."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
            .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(F.struct(F.col("label").cast("string").alias("label"), "embedding")).alias("row"))
            .select("vec_id", "row.label", "row.embedding", F.size("row.embedding").alias("dimensions")))


def _whole_steps(rows: pd.DataFrame, steps: int) -> np.ndarray:
    return np.nan_to_num(np.floor(np.stack(rows["embedding"].to_numpy()).astype(np.float64) * steps))


def _scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products, which double precision holds exactly up to 2**53; larger ones are worked out in whole numbers."""
    bound = np.abs(anchors).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, vectors.shape[1])
    if bound < 2.0 ** 53:
        return (anchors @ vectors.T).astype(np.int64)
    whole = np.array([[int(x) for x in row] for row in anchors], object), np.array([[int(x) for x in row] for row in vectors], object)
    limit = np.iinfo(np.int64).max
    return np.clip((whole[0] @ whole[1].T), -limit, limit).astype(np.int64)


def _first(score: np.ndarray, some: np.ndarray, k: int) -> np.ndarray:
    """Of the positions ``some``, which are in the order of their ids, the ``k`` with the highest scores."""
    if len(some) > k:
        least = np.partition(score[some], len(some) - k)[len(some) - k]
        some = some[score[some] >= least]
    return some[np.argsort(-score[some], kind="stable")[:k]]


def _meet(vectors: DataFrame, anchors: DataFrame, steps: int, choose: Callable) -> DataFrame:
    """Apply ``choose(anchor row, scores, labels, ids)`` to every anchor and block of vectors.

    ``choose`` yields slots and the positions chosen for them.  Every block of anchors meets every block of vectors in a task of its own.
    """
    size = anchors.agg(F.count(F.lit(1)), F.max("dimensions")).first()
    anchor_blocks = max(1, -(-size[0] // ANCHORS_PER_BLOCK))
    per_block = max(1, NUMBERS_PER_BLOCK // max(1, size[1] or 1))
    vector_blocks = max(1, -(-vectors.count() // per_block))
    left = (vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(vector_blocks)))
            .withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1)))))
    right = (anchors.select(*[F.col(c).alias(c) for c in anchors.columns])
             .withColumn("asked", F.pmod(F.xxhash64("vec_id"), F.lit(anchor_blocks)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(vector_blocks - 1).cast("long")))))

    def find(vectors: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(anchors):
            vectors = vectors.sort_values("vec_id")
            ids, labels, numbers = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy(), _whole_steps(vectors, steps)
            for at in range(0, len(anchors), ANCHORS_AT_ONCE):
                some = anchors.iloc[at:at + ANCHORS_AT_ONCE]
                for anchor, score in zip(some.itertuples(), _scores(_whole_steps(some, steps), numbers)):
                    found += [(anchor.vec_id, slot, i, s) for slot, chosen in choose(anchor, score, labels, ids)
                              for i, s in zip(ids[chosen].tolist(), score[chosen].tolist())]
        return pd.DataFrame(found, columns=["anchor_id", "slot", "vec_id", "score"], dtype="int64")
    keys = ["dimensions", "asked", "block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        find, "anchor_id long, slot long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The first ``k`` of every anchor's slot."""
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", rank).where(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: str, mining: Mining = Mining()) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring negatives in the positive's window.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id.  A score is the inner product
    of two vectors in whole steps, and ties go to the smaller vec_id.  An anchor's positives are its best-scoring other
    vectors of the same label.  Negatives have another label and between ``low`` and ``high`` percent of the positive's score.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.  Anchors without positives and
    positives without negatives have no rows.  Rows with a null id, label, vector or component, or one that isn't
    finite, take no part; vectors of different lengths never meet; scores beyond a long count as the largest or smallest one.
    """
    rows = written_table(labelled(vectors), "labelled-vectors")
    anchors = rows.where(is_anchor)

    def same_label(anchor, score, labels, ids) -> Iterator[tuple[int, np.ndarray]]:
        yield 0, _first(score, np.flatnonzero((labels == anchor.label) & (ids != anchor.vec_id)), mining.positives)

    positives = written_table(
        _best(_meet(rows, anchors, mining.steps, same_label), mining.positives)
        # Whole-number limits of the window; the highest score allowed names the slot.
        .withColumn("most", F.floor(F.col("score") * F.lit(mining.high).cast("decimal(3,0)") / 100).cast("long"))
        .withColumn("least", F.ceil(F.col("score") * F.lit(mining.low).cast("decimal(3,0)") / 100).cast("long"))
        .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "most", "least"), "positives")
    limits = (positives.where("least <= most").groupBy("anchor_id")
              .agg(F.sort_array(F.collect_set("most"), asc=False).alias("slots"), F.min("least").alias("least")))

    def by_slot(anchor, score, labels, ids) -> Iterator[tuple[int, np.ndarray]]:
        other = np.flatnonzero((labels != anchor.label) & (score <= anchor.slots[0]) & (score >= anchor.least))
        for slot, below in zip(anchor.slots, [*anchor.slots[1:], None]):
            inside = other if below is None else other[score[other] > below]
            other = other[:0] if below is None else other[score[other] <= below]
            if len(inside):
                yield slot, _first(score, inside, mining.negatives)

    asked = anchors.join(limits, anchors["vec_id"] == limits["anchor_id"]).drop("anchor_id")
    slots = (_best(_meet(rows, asked, mining.steps, by_slot), mining.negatives).groupBy("anchor_id")
             .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), F.col("vec_id").alias("negative_id"),
                                                       F.col("score").alias("negative_score")))).alias("negatives")))
    window = F.slice(F.filter("negatives", lambda n: (n["negative_score"] <= F.col("most")) & (n["negative_score"] >= F.col("least"))),
                     1, mining.negatives)
    return (positives.join(slots, "anchor_id")
            .select("anchor_id", "positive_id", "positive_score", F.posexplode(window).alias("at", "negative"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), "negative.negative_id", "positive_score",
                    "negative.negative_score"))
