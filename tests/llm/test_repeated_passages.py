"""Repeated passages of small made-up texts, compared with a search of every string in plain Python."""

import random
from collections import Counter

import pytest

from meteoframe.llm.repeated_passages import without_repeated_passages


def brute(rows, length):
    data = [(i, (t or "").encode()) for i, t in rows]
    times = Counter(d[at:at + length] for _, d in data for at in range(len(d) - length + 1))
    found = []
    for i, d in data:
        gone = [False] * len(d)
        for at in range(len(d) - length + 1):
            if times[d[at:at + length]] > 1:
                gone[at:at + length] = [True] * length
        edges = [at for at in range(len(d) + 1) if (at < len(d) and gone[at]) != (at > 0 and gone[at - 1])]
        found.append((i, len(d), list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(d, gone) if not g)))
    return found


def made_up_texts(length):
    rng = random.Random(length)
    fresh = lambda n: "".join(rng.choice("abcdefgh éß") for _ in range(n))
    passages = [fresh(rng.randrange(length - 3, 3 * length)) for _ in range(12)]
    texts = []
    for _ in range(80):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage) // 3)
            parts += [fresh(rng.randrange(2 * length)), rng.choice([passage, passage[cut:], passage[:-cut - 1]])]
        texts.append("".join(parts))
    # Runs of one letter, periods, an exact copy, texts around the limit.
    texts += ["a" * (3 * length), "ab" * length, "xyz" * length + "!", texts[0], fresh(length), "q" * length, "q" * (length - 1), "q" * (length + 1),
              "", None]
    return list(enumerate(texts)) + [(3, texts[3]), (None, passages[0] * 2)]


@pytest.mark.parametrize("length", [17, 40, 200])
def test_cuts_equal_a_full_search(spark, length):
    rows = made_up_texts(length)
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, bucket string, start int").repartition(4)
    got = [(r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in without_repeated_passages(docs, length).collect()]
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(got, key=key) == sorted(brute(rows, length), key=key)


def test_table_without_rows(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id string, text string")).count() == 0


def test_parts_of_a_long_text_meet(spark, monkeypatch):
    from meteoframe.llm import repeated_passages
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 700)
    rows = made_up_texts(50)
    got = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), 50).collect()
    assert Counter(bytes(r.kept) for r in got) == Counter(r[3] for r in brute(rows, 50))
