"""Hard negatives of small made-up vectors, compared with all pairs in plain Python."""

import math

import numpy as np
import pytest

from meteoframe.llm import hard_negatives as mining
from meteoframe.llm.hard_negatives import Mining, hard_negatives


def all_pairs(rows, rules):
    whole = {i: (label, [math.floor(x * rules.steps) for x in v]) for i, label, v in rows}
    found = []
    for anchor in (i for i in whole if i % 10 == 0):
        label, a = whole[anchor]
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, (other, v) in whole.items()
                        if i != anchor and len(v) == len(a))
        for p, positive, _ in [s for s in scored if s[2] == label][:rules.positives]:
            inside = [s for s in scored if s[2] != label and rules.low * -p <= 100 * -s[0] <= rules.high * -p][:rules.negatives]
            found += [(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("rules", [Mining(), Mining(positives=3, negatives=4, low=0, high=100), Mining(positives=30, negatives=2, low=50, high=60)])
def test_negatives_equal_all_pairs(spark, monkeypatch, rules):
    monkeypatch.setattr(mining, "NUMBERS_PER_BLOCK", 800)
    monkeypatch.setattr(mining, "ANCHORS_PER_BLOCK", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 8))
    rows = [(i, int(rng.integers(5)), (centres[i % 4] + rng.normal(size=8) * 0.4).tolist()) for i in range(400)]
    rows += [(400 + i, i % 3, rows[0][2]) for i in range(30)]  # ties with the first anchor
    rows += [(500, 1, [1.0, 2.0]), (501, 2, [1.0, 1.0]), (502, 1, [1.0, 1.0]), (510, 77, [1.0] * 8), (520, 1, [0.0] * 8)]
    odd = [(600, None, [1.0] * 8), (610, 1, None), (620, 1, [None] + [1.0] * 7), (630, 1, [math.nan] * 8), (640, 1, [math.inf] * 8),
           (None, 1, [1.0] * 8), rows[3]]
    table = spark.createDataFrame([(*r, "clash", 0) for r in rows + odd],
                                  "vec_id long, label int, embedding array<double>, slot string, score int").repartition(3)
    got = hard_negatives(table, "vec_id % 10 = 0", rules).collect()
    assert sorted(map(tuple, got)) == all_pairs(rows, rules)


def test_large_numbers_keep_exact_scores(spark):
    rows = [(0, 1, [2.0 ** 20, 1.0]), (1, 1, [2.0 ** 20, 1.0]), (2, 2, [2.0 ** 19, 3.0]), (3, 2, [2.0 ** 19, 2.0]), (4, 2, [2.0 ** 19, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    assert sorted(map(tuple, hard_negatives(table, "vec_id % 10 = 0").collect())) == all_pairs(rows, Mining())


def test_tables_without_pairs(spark):
    schema = "vec_id long, label int, embedding array<float>"
    for rows in ([], [(0, 1, [1.0])], [(0, 1, [1.0]), (1, 1, [1.0])], [(0, 1, []), (1, 1, []), (2, 2, [])]):
        got = hard_negatives(spark.createDataFrame(rows, schema), "vec_id % 10 = 0").collect()
        assert [r.negative_id for r in got] == ([2] if len(rows) == 3 else [])
