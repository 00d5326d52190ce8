"""Merkle manifests of small made-up rows, compared with trees built in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from meteoframe.llm.merkle_manifest import _blocks, folded, manifest, proof

SCHEMA = "doc_id long, text string, lang string, root string, path int, hash string"
FIELDS = ["doc_id", "text", "lang"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree(leaves, fanout):
    """The root over ``leaves`` and for each of them its siblings, level by level."""
    nodes, proofs, under = list(leaves), [""] * len(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        above, members = [], []
        for at in range(0, len(nodes), fanout):
            run = nodes[at:at + fanout]
            for slot, below in enumerate(under[at:at + fanout]):
                for i in below:
                    proofs[i] += "".join(run[:slot] + run[slot + 1:])
            above.append(sha("".join(run)))
            members.append(sum(under[at:at + fanout], []))
        nodes, under = above, members
    return nodes[0], proofs


def expected(rows, fanout):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    built = {x: tree([leaf_of(r) for r in groups[x]], fanout) for x in langs}
    root, above = tree([built[x][0] for x in langs], fanout)
    return sorted((-1 if r[0] is None else r[0], leaf_of(r), built[x][0], root, p + above[k])
                  for k, x in enumerate(langs) for r, p in zip(groups[x], built[x][1]))


def odd_rows():
    rng = random.Random(8)
    rows = [(i, "x" * rng.randrange(9), rng.choice(["en", "de", "de", "de", None, "ß"]), "clash", 1, "clash") for i in range(0, 9000, 3)]
    return rows + [(1, "alone", "zz", None, None, None), (2, None, "", None, None, None), (4, "long " * 50_000, "de", None, None, None),
                   rows[7], rows[7], (None, "no id", "de", None, None, None)]


@pytest.mark.parametrize("fanout", [2, 3, 5])
def test_every_row_proves_its_place(spark, fanout):
    rows = odd_rows()
    made = manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), FIELDS, "lang", "doc_id", ["doc_id", "text"], fanout)
    assert made.columns == ["doc_id", "text", "leaf", "subroot", "root", "path"]
    got = made.select(F.coalesce("doc_id", F.lit(-1)), "leaf", "subroot", "root", proof(F.col("path")),
                      folded(F.col("leaf"), F.col("path")).alias("again")).collect()
    assert sorted(tuple(r)[:5] for r in got) == expected(rows, fanout)
    assert all(r.again == r.root for r in got)


@pytest.mark.parametrize("n", [0, 1, 2])
def test_tables_of_few_rows(spark, n):
    rows = [(i, "a", None, None, None, None) for i in range(n)]
    got = manifest(spark.createDataFrame(rows, SCHEMA), FIELDS, "lang", "doc_id", ["doc_id"]).collect()
    assert [r.doc_id for r in sorted(got)] == list(range(n))
    if n == 1:
        assert got[0].root == got[0].leaf == leaf_of(rows[0])


def test_leaves_are_stored_in_rows_of_their_own(spark):
    nodes = spark.range(3000).selectExpr("'en' AS tree", "id AS position", "3000L AS nodes", "sha2(string(id), 256) AS hash", "struct(id) AS row")
    made = _blocks(nodes, 2)
    assert made.count() == 3000 and made.where("first").count() == 3
    assert made.selectExpr("max(length(to_json(struct(*))))").first()[0] < 3000
