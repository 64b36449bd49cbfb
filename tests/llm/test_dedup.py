import hashlib
import random

import pytest
from pyspark.sql import functions as F
from texts import documents, invented_texts, odd_texts, words

from kernelcluster.llm.components import connected_components
from kernelcluster.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from kernelcluster.llm.near_dedup import drop_near_duplicates, near_duplicates

SPACES = str.maketrans("", "", " \t\n\x0b\f\r")


def test_exact_duplicates_match_a_plain_grouping(spark):
    texts = invented_texts(60, words=6, longest=3) + odd_texts()
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault((t or "").translate(SPACES), []).append((-len(t or ""), i))
    for extra in (False, True):
        rows = exact_duplicates(documents(spark, texts, extra)).collect()
        assert len(rows) == len(texts)
        for r in rows:
            bare = (texts[r["doc_id"]] or "").translate(SPACES)
            assert r["keep_id"] == min(groups[bare])[1] and r["group_size"] == len(groups[bare])
            assert r["kept"] == (r["keep_id"] == r["doc_id"])
            assert r["text_sha256"] == hashlib.sha256(bare.encode()).hexdigest()


def test_one_of_several_equal_rows_stays(spark):
    docs = documents(spark, ["same text"]).union(documents(spark, ["same text", "sametext"]))
    assert exact_duplicates(docs).where("kept").count() == 1
    assert [r["doc_id"] for r in drop_exact_duplicates(docs).collect()] == [0]


def test_different_texts_under_one_id_all_stay(spark):
    texts = ["first text", "second text", "second  text", "third", "first text"]
    docs = documents(spark, texts).withColumn("doc_id", F.lit(5).cast("long"))
    assert sorted(r["text"] for r in drop_exact_duplicates(docs).collect()) == ["first text", "second  text", "third"]


def near_copies():
    rng = random.Random(1)
    base = invented_texts(12, seed=5, longest=200)
    out = base + odd_texts()
    for text in base:
        for _ in range(8):
            copy = text.split()
            for _ in range(rng.randint(1, 3)):
                copy[rng.randrange(len(copy))] = "changed"
            out.append(" ".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    return out


def plain_groups(texts):
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_duplicates_match_all_pairs(spark):
    texts = near_copies()
    rows = near_duplicates(documents(spark, texts, extra=True)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == plain_groups(texts)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_no_link_is_lost_in_a_crowded_family(spark):
    rng = random.Random(3)
    base = [f"word{i}" for i in range(200)]
    texts = []
    for _ in range(500):
        copy = list(base)
        for at in rng.sample(range(200), rng.randint(2, 9)):
            copy[at] = f"new{rng.random()}"
        texts.append(" ".join(copy))
    expected = plain_groups(texts)
    # Some copies stay alone, and some have very few similar ones.
    assert len({g for _, g in expected.values()}) > 1
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected


def test_one_document_of_each_group_stays_unchanged(spark):
    texts = near_copies()
    docs = documents(spark, texts)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {g for _, g in plain_groups(texts).values()}


@pytest.mark.parametrize("links", [[], [(1, 2)], [(i, i + 1) for i in range(50)], [(0, i) for i in range(1, 40)] + [(90, 91)],
                                   [(5, 5), (7, 6), (6, 7), (9, 6)]])
def test_components_reach_the_smallest_node(spark, links):
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    group = {x: x for link in links if link[0] != link[1] for x in link}
    for _ in group:
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    assert found == group
