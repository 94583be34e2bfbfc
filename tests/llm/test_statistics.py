"""Text scores, hard negatives and source divergence against brute force and reference SQL."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfmark.llm import divergence, language_model, negatives, queries

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(queries.source_divergence, divergence.SOURCE_DIVERGENCE_SQL), (queries.hard_negatives, negatives.HARD_NEGATIVES_SQL)])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    con = duckdb.connect()
    for table in ("documents", "embeddings"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{root}/{table}.parquet'")
    assert sorted(map(tuple, job(spark, root).collect())) == sorted(con.execute(sql).fetchall())


def test_words_are_counted_by_group_and_document(monkeypatch):
    monkeypatch.setattr(divergence, "SHARD_BYTES", 200)  # so that some texts are sorted in parts
    pick = random.Random(2)
    words = ["a", "Été", "exactly8", "exactly8more", "exactly8mort", "x" * 300, "straße", "1984", "it's"]
    made = ["", "...", "ends", "begins", *(" ".join(pick.choices(words, k=pick.randint(0, 50))) for _ in range(60))]
    rows = [(text, pick.choice(["en", "fr"]), pick.choice(["", "s", "t"])) for text in made]
    uses, docs = Counter(), Counter()
    for text, lang, source in rows:
        found = re.findall(TERM, lower(text))
        uses.update((lang, source, word) for word in found)
        docs.update((lang, source, word) for word in set(found))
    table = pa.table([pa.array(column) for column in zip(*rows)], ["text", "lang", "source"])
    n, n_docs = Counter(), Counter()
    for batch in divergence.shard_counts(iter(table.to_batches(7))):
        for lang, source, word, times, own in zip(*batch.to_pydict().values()):
            n[lang, source, word] += times
            n_docs[lang, source, word] += own
    assert (n, n_docs) == (uses, docs)


def test_divergence_of_odd_tables(spark):
    docs = spark.createDataFrame([("word", None, "s"), (None, None, None), ("", "en", "t")], "text string, lang string, source string")
    found = {tuple(r) for r in docs.transform(divergence.source_divergence).collect()}  # no word is common
    assert found == {("", "", "pair", "s", 0, 1), ("", "s", "pair", "", 0, 1)}
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_hard_negatives_with_ties_and_nulls(spark):
    pick = random.Random(4)
    made = [(i, pick.choice([0, 1, 2]), [pick.randint(-3, 9) for _ in range(3)]) for i in range(80)]
    made += [(200, 1, [1, 2]), (201, None, [1, 1, 1]), (None, 1, [9, 9, 9]), (203, 2, None), (204, 0, [])]
    vectors = spark.createDataFrame(made, "vec_id long, label int, weights array<long>")
    found = negatives.hard_negatives(vectors, vectors.filter("vec_id % 10 = 0"), positives=3, negatives=4)
    expected = []
    sound = [r for r in made if None not in r]
    for anchor, label, own in (r for r in sound if r[0] % 10 == 0):
        scored = [(-sum(a * b for a, b in zip(own, w)), i, k == label) for i, k, w in sound if i != anchor and len(w) == len(own)]
        for minus, positive, _ in sorted(s for s in scored if s[2])[:3]:
            fitting = [s for s in scored if not s[2] and 30 * -minus <= 100 * -s[0] <= 90 * -minus]
            expected += [(anchor, positive, rank, i, -minus, -s) for rank, (s, i, _) in enumerate(sorted(fitting)[:4], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert negatives.hard_negatives(vectors, vectors.limit(0)).count() == 0
    assert negatives.hard_negatives(vectors.limit(0), vectors).count() == 0


def test_slots_keep_what_overlapping_windows_need():
    pick = np.random.default_rng(3)
    score, limits = pick.integers(0, 40, 300), np.array([10, 11, 30])
    inside = score[score <= 30]
    kept = inside[negatives.best_in_slots(inside, limits, 5)]
    for limit in limits:
        assert np.sort(kept[kept <= limit])[::-1][:5].tolist() == np.sort(inside[inside <= limit])[::-1][:5].tolist()


@pytest.fixture(scope="module")
def chain(spark):
    """Made-up texts in which every word has its own followers, and some odd ones."""
    pick = random.Random(6)
    follow = defaultdict(lambda: pick.sample(range(60), 3))
    texts = []
    for _ in range(900):
        word, text = pick.randrange(60), []
        for _ in range(40):
            text.append(f"W{word}")
            word = pick.choice(follow[word])
        texts.append(" ".join(text))
    rows = [*enumerate([*texts, None, "", " \n", "unseen " + "y" * 100, "w1 " * 20_000]), (3, "w3"), (None, "w4")]
    return rows, spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")


def test_text_scores(chain):
    rows, docs = chain
    found = language_model.text_scores(docs, F.col("doc_id") % 5 == 2).collect()
    assert len(found) == len(rows)
    words = [(i, [*lower(t or "").split(), ""], i is not None and i % 5 == 2) for i, t in rows]
    uses = Counter(w for _, own, held_out in words if not held_out for w in own)
    total = sum(uses.values())
    expected = sorted(
        (str(i), held_out, len(own), sum(uses[w] > 0 for w in own), total, round(sum(math.log10((uses[w] + 1) / (total + len(uses) + 1)) for w in own), 4))
        for i, own, held_out in words
    )
    assert expected == sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found)
    held_out = [r for r in found if r.held_out and r.doc_id < 900]
    gain = sum(r.score - r.base_score for r in held_out) / sum(r.n_tokens for r in held_out)
    assert gain > 0.05  # log10 a word, after one pass over few texts
    assert language_model.text_scores(docs.limit(0), F.lit(False)).count() == 0


def test_training_approaches_the_true_probabilities():
    random = np.random.default_rng(5)
    follow = random.permuted(np.tile(np.arange(1, 41), (41, 1)), axis=1)[:, :3]  # each word has three followers
    words = np.zeros(40_000, np.int64)
    for i in range(1, len(words)):
        words[i] = follow[words[i - 1], random.integers(3)]
    one, two = language_model.contexts(words, np.arange(len(words)) == 0)
    share = np.bincount(words, minlength=41) / len(words)
    model = language_model.Model.untrained(share + 1e-6, 16)
    squares = np.ones_like(model.values)
    for _ in range(40):
        for at in range(0, 32_000, 2000):
            some = slice(at, at + 2000)
            language_model.learn(model, squares, share + 1e-6, words[some], one[some], two[some], random.choice(41, 16, p=share))
    near, far, normaliser = model.tables()
    test = slice(32_000, None)
    logs = near[one[test], words[test]] + far[two[test], words[test]] + model.bias[words[test]] - normaliser[one[test], two[test]]
    assert np.log(1 / 3) - 0.3 < logs.mean() <= np.log(1 / 3) + 0.02  # without the words before: log(1 / 40)


def test_probabilities_add_up_to_one():
    random = np.random.default_rng(2)
    model = language_model.Model.untrained(np.full(6, 1 / 6), 4)
    model.values[:] = random.normal(0, 1, len(model.values))
    near, far, normaliser = model.tables()
    assert np.allclose(np.exp(near[:, None] + far[None] + model.bias - normaliser[..., None]).sum(axis=2), 1, atol=1e-5)
    counts = np.array([1, 1, 1, 2, 2, 5, 0])  # the last: any unknown word
    totals = language_model.Totals(100, 20, 12, 6, 3, 2)
    assert np.isclose((10 ** totals.within_shared(counts, counts > 0)).sum(), 1)
