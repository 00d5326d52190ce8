"""The plans that large corpora get, tried on small ones."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteoframe.llm.ngram_join import allocate, signatures, size_bands
from meteoframe.llm.sequence_packing import Queues, pack_documents
from meteoframe.operators.joins import likely_matches


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_signature_of_some_segments(spark, percent):
    rng = random.Random(percent)
    schemes = [allocate(low, high, 10 ** 8, percent) for low, high in size_bands(700, percent)]
    assert schemes[-1].some and not schemes[0].some
    rows = []
    for _ in range(300):
        size = rng.randint(20, 600)
        words = [f"w{rng.random()}" for _ in range(size)]
        # As many other words as still keep the pair over the threshold.
        new = size * (100 - percent) // (100 + percent)
        other = [f"v{rng.random()}" if i < new else w for i, w in enumerate(words)]
        rows += [(" ".join(words),), (" ".join(other),)]
    made = spark.createDataFrame(rows, "text string")
    signed = signatures(made, 1, schemes).withColumn("signature", F.shiftright("signature", 1))
    groups = signed.groupBy("signature").agg(F.collect_set("set_key").alias("sets")).where("size(sets) > 1").collect()
    found = {tuple(sorted(g.sets)) for g in groups}
    assert len(found) == 300


def test_rows_without_a_match_are_left_out_before_a_join(spark):
    rows = spark.range(100_000).select(F.xxhash64("id").alias("key"), F.col("id").alias("text"))
    found = [r.text for r in likely_matches(rows, rows.where("text % 100 = 0").select("key"), "key").collect()]
    assert len(found) == len(set(found)) and set(range(0, 100_000, 100)) <= set(found) and len(found) < 1100


def test_rare_sources_send_single_tokens():
    queues = Queues(np.array([63.5, 0.4, 0.1]), np.array([6350, 40, 10]))
    queue = np.array([0, 0, 1, 1, 2])
    before, n_tokens = np.array([0, 5000, 0, 15, 0]), np.array([5000, 1350, 15, 25, 10])
    doc, start, length, place = queues.pieces(queue, before, n_tokens)
    assert np.bincount(doc, length).tolist() == n_tokens.tolist()
    order = np.argsort(place)
    assert (place[order] == np.cumsum(length[order]) - length[order]).all() and length.sum() == 6400
    spread = place[doc == 4]
    assert (np.diff(spread) > 500).all() and (np.diff(spread) < 800).all()


def test_given_shares_hold_until_a_source_runs_out(spark):
    docs = spark.createDataFrame([(i, "some words " * 30, "ab"[i % 2]) for i in range(100)], "doc_id long, text string, source string")
    pieces = pack_documents(docs, window=100, shares={"a": 0.8, "b": 0.2}).toPandas()
    held = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    of_a = pieces[pieces.source == "a"].length.sum()
    assert (held.a[:of_a // 80 - 1].between(79, 81)).all() and held.a.sum() == of_a
    ends = pieces.sort_values(["sequence_id", "offset"])
    assert (ends.sequence_id * 100 + ends.offset == ends.length.cumsum() - ends.length).all()
