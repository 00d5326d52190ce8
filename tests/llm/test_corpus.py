"""Corpus operators on small made-up rows, compared with plain Python."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from meteoframe.llm import (binary_sequences, exact_dedup, language_id, lm_scoring, ngram_join,
                            sequence_packing, source_mixing, vector_search)
from meteoframe.llm.chat_format import chat_examples, example_digests

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def made_up_documents():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randrange(1, 9))) for _ in range(300)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 90))) for _ in range(60)]
    for _ in range(30):  # near copies and copies
        w = rng.choice(texts).split(" ")
        if rng.random() < 0.7:
            w[rng.randrange(len(w))] = "changed"
        texts.append(" ".join(w))
    texts += [None, "", " \n\t", "one", "One", "two words", "x" * 5000, "long " * 30000, "<|endoftext|> & <|end|>", "12 34"]
    rows = [(i, t, rng.choice(["a", "b", None]), rng.choice(["s", "s", "t", None]), None, "clash") for i, t in enumerate(texts)]
    return rows + [rows[0], (None, "no id here at all, none", None, None, None, None)]


ROWS = made_up_documents()


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()
    yield rows
    rows.unpersist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_reaches_targets(docs, empty):
    plan = source_mixing.mixing_plan(docs).toPandas()
    assert len(plan) == len(ROWS)
    assert sorted(plan["size"]) == sorted(len(WORD.findall(r[1] or "")) for r in ROWS)
    assert (plan.taken <= 2 * plan["size"]).all()
    by_source = plan.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "max"), taken=("taken", "sum"),
                                                         largest=("size", "max"))
    assert by_source.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    assert (by_source.target <= 2 * by_source["size"]).all()
    assert ((by_source.taken - by_source.target).abs() <= 2 * by_source.largest).all()
    assert source_mixing.mixed_documents(docs).columns == docs.columns
    assert source_mixing.mixing_plan(empty).count() == 0


def _ids(text):
    tokenizers = pytest.importorskip("tokenizers")
    t = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.encode_special_tokens = True
    return t.encode(text or "", add_special_tokens=False).ids + [0]


def test_packed_pieces_restore_every_document(docs, empty):
    pieces = sequence_packing.pack_documents(docs, window=64).toPandas()
    parts = {}
    for p in pieces.sort_values("start").itertuples():
        parts.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    for doc, text, *_ in ROWS[1:-2]:
        assert parts[doc] == _ids(text)
    fill = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id").length
    assert sorted(fill.sum())[1:] == [64] * (fill.ngroups - 1)
    assert sequence_packing.pack_documents(empty).count() == 0


def test_every_window_holds_each_sources_share(spark):
    rows = [(i, "some words " * (20 + i % 50), "aaaaabbbcc"[i % 10]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pieces = sequence_packing.pack_documents(docs, window=100).toPandas()
    share = pieces.groupby("source").length.sum() / pieces.length.sum()
    held = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)[:-1]
    assert len(held) > 50 and ((held - 100 * share).abs() <= 4).all(axis=None)


def test_binary_sequences_restore_every_document(docs, empty):
    parts = {}
    for s in binary_sequences.pack_binary(docs, length=64).collect():
        ids = np.frombuffer(s.ids, "<u2")
        assert len(ids) == 64 and not ids[s.n_tokens:].any()
        for doc, at, a, b in zip(s.doc_ids, s.positions, s.cumulative_lengths, s.cumulative_lengths[1:]):
            parts.setdefault(doc, {})[at] = ids[a:b].tolist()
    for doc, text, *_ in ROWS[1:-2]:
        assert [i for at in sorted(parts[doc]) for i in parts[doc][at]] == _ids(text)
    assert binary_sequences.pack_binary(empty).count() == 0


def test_best_fit_uses_the_fullest_row():
    assert binary_sequences.best_fit([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]


def _components(rows, n, percent):
    sets = [frozenset(tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))) if (w := words(r[1])) else frozenset() for r in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    lowest = {}
    for r, x in zip(rows, label):
        if r[0] is not None:
            lowest[x] = min(lowest.get(x, r[0]), r[0])
    return Counter((r[0], len(s), lowest.get(x)) for r, s, x in zip(rows, sets, label))


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80), (1, 60)])
def test_ngram_components_equal_all_pairs(docs, empty, n, percent):
    got = ngram_join.ngram_components(docs, n, percent).collect()
    assert Counter(map(tuple, got)) == _components(ROWS, n, percent)
    assert ngram_join.ngram_components(empty, n, percent).count() == 0


def test_exact_duplicates(docs, empty):
    groups = {}
    for r in ROWS:
        groups.setdefault(r[1] or "", []).append(r[0])
    for r in exact_dedup.exact_duplicates(docs).collect():
        text = next(t or "" for i, t, *_ in ROWS if i == r.doc_id)
        ids = [i for i in groups[text] if i is not None]
        assert (r.keep_id, r.group_size) == (max(ids, default=None), len(groups[text]))
        assert r.kept == (r.doc_id == r.keep_id) and r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    withdrawn = docs.where("text = 'one'")
    assert exact_dedup.live_texts(docs, withdrawn).count() == len(groups) - 1
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_digest_index_inserts_deletes_and_grows():
    index, there, rng = exact_dedup.CuckooIndex(2), set(), random.Random(1)
    for _ in range(8000):
        digest = hashlib.sha256(str(rng.randrange(3000)).encode()).digest()
        assert (index.find(digest) >= 0) == (digest in there)
        if rng.random() < 0.4:
            assert index.delete(digest) == (digest in there)
            there.discard(digest)
        elif digest not in there:
            index.insert(digest)
            there.add(digest)
    assert index.live == len(there)


def test_scores_follow_word_counts(docs, empty):
    tokens = {r[0]: words(r[1]) + ["\n"] for r in ROWS}
    training = [r for r in ROWS if r[0] is None or zlib.crc32(str(r[0]).encode()) % 7 != 2]
    counts = Counter(w for r in training for w in tokens[r[0]])
    total = sum(counts.values())
    got = lm_scoring.score_documents(docs).collect()
    assert len(got) == len(ROWS)
    for r in got:
        w = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(counts[x] > 0 for x in w), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w))
        assert r.score < 0
    assert lm_scoring.score_documents(empty).count() == 0


def test_text_is_likelier_with_a_model_for_its_language(spark):
    # Made-up languages that share no word; one row in eight has no label.
    rng = random.Random(3)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{rng.randrange(50)}" for _ in range(60)), None if i % 8 == 0 else "ab"[i % 2])
            for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labelled, plain = ({r.doc_id: r.score for r in lm_scoring.score_documents(docs, language=name).where("held_out").collect()}
                       for name in ("lang", None))
    assert labelled and all(labelled[i] > plain[i] + 5 for i in plain)


def test_word_score_sums_all_segmentations():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], lm_scoring.VOCABULARY), "rb") as f:
        pieces = lm_scoring.Pieces(f.read(), {i: i % 97 for i in range(5000)})
    weight = {}
    for length, (codes, logs) in enumerate(pieces.tables, 1):
        weight |= {(length, int(c)): 10 ** x for c, x in zip(codes, logs)}

    def brute(text):
        if not text:
            return 1.0
        total, code = 0.0, 0
        for k, byte in enumerate(text, 1):
            code = (code * 0x9E3779B97F4A7C15 + byte + 1) % 2 ** 64
            total += weight.get((k, code), 0) * brute(text[k:])
        return total
    some = [b"then", "é".encode(), b"a", b"station"]
    assert pieces.word_scores(some) == pytest.approx([np.log10(brute(b" " + w)) for w in some])


def test_language_of_held_out_texts(spark, empty):
    rng = random.Random(2)
    sounds = {"x": ["ka", "to", "mi"], "y": ["str", "ung", "ei"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[k], k=3)) for _ in range(20)), k, "s", None, None)
            for i in range(80) for k in [rng.choice("xy")]] + [(900, None, "x", None, None, None), (901, "12 !", "y", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language_id.learn(docs.where(~language_id.held_out()))
    got = {r.doc_id: r for r in language_id.predict_languages(docs, model).collect()}
    assert all(got[i].lang_pred == k and 0 <= got[i].score <= 1 for i, _, k, *_ in rows[:80])
    assert got[900].lang_pred == got[901].lang_pred == "und"
    assert language_id.identified_documents(docs).count() == 80
    assert language_id.predict_languages(docs, language_id.learn(empty)).where("lang_pred <> 'und'").count() == 0


def test_unlabelled_texts_stay(spark):
    rows = [(1, "first text", None), (2, "zweiter", None), (3, None, None), (4, "12 !", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, language_id.identified_documents(docs).collect())) == rows[:2]


def test_chat_examples_read_back(spark):
    # Made-up turns, some of which imitate the marks of the template.
    rows = [(1, 0, "user", "a<|end|>b"), (1, 1, "assistant", r"x<\|role|>y"), (1, 2, None, None), (1, 3, "assistant", "<|text|>"),
            (2, 0, "user", None), (None, None, "assistant", "alone")]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat_examples(conversations)
    assert examples.count() == 4
    got = {r.conv_id: r for r in example_digests(examples).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in (1, 2, None):
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert got[conv][1:5] == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)), len(loss), sha(loss))


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000 + i, vectors[0].tolist()) for i in range(40)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [None] + [1.0] * 15), (5003, [float("nan")] * 16), (5004, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vector_search.nearest(vector_search.build_index(table, 5, per_shard=700), table.where("vec_id % 50 = 0"), 5).collect()
    ids, unit = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = total = 0
    for query in [i for i in ids if i % 50 == 0]:
        near = np.round(unit @ unit[ids == query][0], 12)
        near[ids == query] = -9
        best = ids[np.lexsort((ids, -near))[:5]].tolist()
        found = [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == query]
        assert len(found) == 5
        hits, total = hits + len(set(best) & set(found)), total + 5
        if query == 0:
            assert found == best
    assert hits / total >= 0.9
    assert not {r.query_id for r in got} & {5000}


def test_smallest_ids_of_scaled_vectors_are_nearest(spark):
    vector = np.random.default_rng(4).normal(size=8)
    table = spark.createDataFrame([(i, (vector * 2.0 ** i).tolist()) for i in range(60)], "vec_id long, embedding array<double>")
    got = vector_search.nearest(vector_search.build_index(table, 5), table.where("vec_id = 30"), 5).collect()
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank)] == [0, 1, 2, 3, 4]


CLASHING = "doc long, removed string, times int, finish_time string, size int, target string, row int, given int, pos int, line string"


def test_the_mix_repeats_documents_as_planned(docs):
    sized = Counter((r[0], r[3], len(WORD.findall(r[1] or ""))) for r in ROWS)
    planned = Counter({(r.doc_id, r.source, r.size): r.times * sized[r.doc_id, r.source, r.size]
                       for r in source_mixing.mixing_plan(docs).where("times > 0").collect()})
    mixed = source_mixing.mixed_documents(docs).collect()
    assert Counter((r.doc_id, r.source, len(WORD.findall(r.text))) for r in mixed) == planned
    assert {(r.doc_id, r.text) for r in mixed} <= {r[:2] for r in ROWS}


def test_documents_may_have_text_ids(spark):
    docs = spark.createDataFrame([("a", "same"), ("b", "same"), ("c", None)], "doc_id string, text string")
    assert {(r.doc_id, r.keep_id) for r in exact_dedup.exact_duplicates(docs).collect()} == {("a", "b"), ("b", "b"), ("c", "c")}
    assert sorted(i for r in binary_sequences.pack_binary(docs).collect() for i in r.doc_ids) == ["a", "b", "c"]


@pytest.mark.parametrize("size", [1e200, 1e-170])
def test_scores_of_very_large_and_small_vectors(spark, size):
    table = spark.createDataFrame([(0, [size, 0.0]), (1, [3 * size, 4 * size]), (2, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    got = vector_search.nearest(vector_search.build_index(table, 2), table.where("vec_id = 0"), 2).orderBy("rank").collect()
    assert [(r.vec_id, round(r.score, 12)) for r in got] == [(1, 0.6), (2, -1.0)]
