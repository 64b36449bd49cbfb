import math
import weakref
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from texts import documents, invented_texts, odd_texts, words

from kernelcluster.llm import katz, quality


def test_classifier_tells_unseen_documents_apart(spark):
    good = invented_texts(120, seed=3)
    bad = [" ".join(w + "!!" for w in t.upper().split()) for t in invented_texts(120, seed=4)]
    docs = documents(spark, good + bad, extra=True)
    labels = docs.select("doc_id", (F.col("doc_id") < len(good)).cast("int").alias("quality"))
    weights = quality.fit_quality(docs, labels, F.col("doc_id") % 2 == 0)
    rows = quality.score_quality(docs, weights).where("doc_id % 2 = 1").collect()
    right = sum((r["quality_score"] >= quality.ACCEPT) == (r["doc_id"] < len(good)) for r in rows)
    assert right >= 0.97 * len(rows)
    kept = quality.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.where(f"doc_id >= {len(good)}").count() <= 3
    scored = docs.selectExpr("*", "'mine' as Quality_Score")
    again = quality.keep_good_documents(scored, labels)
    assert again.columns == scored.columns and again.select("Quality_Score").distinct().collect() == [("mine",)]
    assert [r["quality_score"] for r in quality.score_quality(scored.limit(1), weights).collect()] != ["mine"]
    odd = quality.score_quality(documents(spark, odd_texts()), weights).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r["quality_score"] <= 1 for r in odd)


def test_without_labels_every_text_scores_a_half(spark):
    docs = documents(spark, ["a", None])
    labels = spark.createDataFrame([(0, None), (None, 1)], "doc_id long, quality int")
    assert [r["quality_score"] for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()] == [0.5, 0.5]


def discounted(counts):
    n = Counter(counts.values())
    kept = {}
    if n[1] and all(n[r] for r in range(1, 6)) and 6 * n[6] != n[1]:
        common = 6 * n[6] / n[1]
        kept = {r: ((r + 1) * n[r + 1] / n[r] - r * common) / (1 - common) for r in range(1, 6)}
    if not kept or not all(0 < kept[r] < r for r in kept):
        kept = {r: r - 0.5 for r in range(1, 6)}
    return lambda c: kept.get(c, c - 0.5)


class PlainKatz:
    """The model as its definition has it, on lists of tokens."""

    def __init__(self, texts, order, end):
        self.end, self.counts = end, [Counter() for _ in range(order + 1)]
        for tokens in texts:
            for i in range(len(tokens)):
                for n in range(1, min(order, i + 2) + 1):
                    self.counts[n][self.gram(tokens, i, n)] += 1
        self.less = [None, *map(discounted, self.counts[1:])]
        self.total = sum(self.counts[1].values())
        self.followers = defaultdict(list)
        for counts in self.counts[2:]:
            for gram in counts:
                self.followers[gram[:-1]].append(gram)

    def gram(self, tokens, i, n):
        return tuple(([self.end] + tokens)[i + 2 - n : i + 2])

    def p(self, gram):
        n = len(gram)
        count = self.counts[n][gram]
        if n == 1:
            return (self.less[1](count) if count else self.total - sum(map(self.less[1], self.counts[1].values()))) / self.total
        if count:
            return self.less[n](count) / self.counts[n - 1][gram[:-1]]
        seen = self.followers[gram[:-1]]
        return (1 - sum(map(self.p, seen))) / (1 - sum(self.p(g[1:]) for g in seen)) * self.p(gram[1:])


@pytest.mark.parametrize("order, block_tokens", [(3, 100), (3, 1 << 20), (2, 100), (4, 900)])
def test_scores_match_a_plain_katz_model(spark, order, block_tokens):
    texts = invented_texts(150, words=80) + odd_texts()
    texts += [" ".join(t.split()[:9]) for t in texts[:40] if t]
    tokens = [words(t) + ["</end>"] for t in texts]
    plain = PlainKatz([t for i, t in enumerate(tokens) if i % 4], order, "</end>")
    single = Counter({g[0]: c for g, c in plain.counts[1].items()})
    for history in [("</end>",), *list(plain.counts[order - 1])[:3]]:
        if order == 2 or history[-1] != "</end>":
            assert math.isclose(sum(plain.p((*history, w)) for w in [*single, None]), 1)
    docs = documents(spark, texts, extra=True).repartition(3)
    before = spark.catalog.listTables()
    rows = katz.score_texts(docs, F.col("doc_id") % 4 != 0, order=order, block_tokens=block_tokens, part_tokens=block_tokens).collect()
    assert len(rows) == len(texts) and spark.catalog.listTables() == before
    known = {}
    for r in rows:
        t = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (r["doc_id"] % 4 == 0, len(t), plain.total)
        assert r["n_known"] == sum(w in single for w in t)
        score = 0
        for i in range(len(t)):
            gram = plain.gram(t, i, min(order, i + 2))
            if gram not in known:
                known[gram] = math.log10(plain.p(gram))
            score += known[gram]
        assert math.isclose(r["score"], score, abs_tol=1e-6)
        base = sum(math.log10((single[w] + 0.1) / (plain.total + 0.1 * (len(single) + 1))) for w in t)
        assert math.isclose(r["base_score"], base, abs_tol=1e-6)


def test_numbers_follow_first_occurrence():
    numbers, distinct = katz._numbered(np.array([9, 3, 9, 5, 3], dtype=np.uint64))
    assert (numbers.tolist(), distinct.tolist()) == ([0, 1, 0, 2, 1], [9, 3, 5])
    numbers, distinct = katz._numbered(np.empty(0, dtype=np.uint64))
    assert (len(numbers), len(distinct)) == (0, 0)


def test_repeated_ids_are_scored_each_time(spark):
    texts = [(1, "a b c"), (1, "a b c"), (0, "a b"), (2, None), (2, "c b a")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = katz.score_texts(docs, F.col("doc_id") == 1).collect()
    found = sorted((r["doc_id"], r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) for r in rows)
    assert found == [(0, True, 3, 3, 8), (1, False, 4, 4, 8), (1, False, 4, 4, 8), (2, True, 1, 1, 8), (2, True, 4, 4, 8)]
    assert len({r["score"] for r in rows if r["doc_id"] == 1}) == 1 and all(r["score"] < 0 for r in rows)


@pytest.mark.parametrize("learn", [True, None])
def test_texts_may_all_be_for_training_or_all_held_out(spark, learn):
    docs = documents(spark, ["a b", None, "b a b"])
    rows = katz.score_texts(docs, F.lit(learn).cast("boolean")).orderBy("doc_id").collect()
    assert [(r["held_out"], r["n_tokens"], r["train_tokens"]) for r in rows] == [(not learn, n, 8 if learn else 0) for n in (3, 1, 4)]
    assert all(r["score"] < 0 if learn else r["score"] == 0 for r in rows)


def test_a_block_is_freed_before_the_next_one_is_built(monkeypatch):
    alive = []

    class Block:
        def __init__(self, row, order, bits):
            assert all(x() is None for x in alive)
            alive.append(weakref.ref(self))

    def work(block):
        yield block.__class__.__name__

    monkeypatch.setattr(katz, "Block", Block)
    batch = pa.RecordBatch.from_pydict({"block": [1, 2, 3]})
    assert list(katz._each(work, 3, 0)([batch, batch])) == ["Block"] * 6 and len(alive) == 6


def test_an_empty_table_has_no_scores(spark):
    assert katz.score_texts(documents(spark, []), F.lit(True)).count() == 0
