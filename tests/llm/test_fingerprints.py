from collections import Counter

import numpy as np
import pyarrow as pa
from texts import invented_texts, odd_texts

from kernelcluster.llm.fingerprints import changed_pieces, compare_texts, differences, fingerprints, likeness, piece_digests


def bags_of(texts):
    bags = piece_digests(pa.array(texts, pa.string()))
    return bags, [Counter(bags.digests[a:b].tolist()) for a, b in zip(bags.first[:-1], bags.first[1:])]


def test_peeling_recovers_every_difference():
    old = invented_texts(30, longest=400) + odd_texts()
    new = [t and t[: len(t) // 2] + " new end" for t in old[:20]] + old[20:25] + old[:5] + odd_texts()[::-1]
    new = (new + old)[: len(old)]
    (a, in_a), (b, in_b) = bags_of(old), bags_of(new)
    digests, pair, sign = differences(a, b)
    for i in range(len(old)):
        assert Counter(digests[(pair == i) & (sign > 0)].tolist()) == in_a[i] - in_b[i]
        assert Counter(digests[(pair == i) & (sign < 0)].tolist()) == in_b[i] - in_a[i]
    union = [sum((x | y).values()) for x, y in zip(in_a, in_b)]
    shared = [sum((x & y).values()) for x, y in zip(in_a, in_b)]
    assert np.allclose(likeness(a, b), [s / u if u else 1 for s, u in zip(shared, union)])


def test_equal_texts_have_equal_fingerprints():
    texts = invented_texts(20) + odd_texts()
    prints = fingerprints(bags_of(texts + texts[::-1])[0])
    assert prints[: len(texts)] == prints[len(texts) :][::-1]
    assert len(set(prints)) == len({t or "" for t in texts})


def test_versions_in_a_table(spark):
    rows = spark.createDataFrame([(1, "a\nb\nc", "a\nb\nd"), (2, None, ""), (3, None, "x")], "id long, old string, new string")
    near = compare_texts(rows, "old", {"near": "new"}, {"print": "old"}).orderBy("id").collect()
    assert [r["near"] for r in near] == [0.5, 1.0, 0.0] and near[1]["print"] == near[2]["print"]
    changes = changed_pieces(rows, "old", "new").orderBy("id").collect()
    assert [(len(r["removed"]), len(r["added"])) for r in changes] == [(1, 1), (0, 0), (0, 1)]
    clashing = rows.selectExpr("*", "'mine' as Near", "'mine' as removed")
    near = compare_texts(clashing, "old", {"near": "new"}, {"print": "old"}).orderBy("id").collect()
    assert [(r["near"], r["removed"]) for r in near] == [(0.5, "mine"), (1.0, "mine"), (0.0, "mine")]
    assert [len(r["removed"]) for r in changed_pieces(clashing, "old", "new").orderBy("id").collect()] == [1, 0, 0]
    assert compare_texts(rows.limit(0), "old", {"near": "new"}, {"print": "old"}).count() == 0
