import numpy as np
import pytest
from texts import WORD, documents, invented_texts, odd_texts

from kernelcluster.llm.mixing import mix_documents, mix_totals, permute, plan_mix, source_targets
from kernelcluster.llm.packing import best_fit, pack_documents, source_limits


def test_targets_stop_at_the_cap_and_reshare():
    assert source_targets([10, 10, 10], [1, 1, 1]) == [10, 10, 10]
    assert source_targets([2, 100], [5, 1]) == [6, 96]
    assert source_targets([0, 0], [5, 1]) == [0, 0]
    assert source_targets([], []) == []


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutations_are_complete_and_differ(size):
    orders = [permute(np.arange(size), np.full(size, size), np.full(size, k)).tolist() for k in (0, 1)]
    assert all(sorted(o) == list(range(size)) for o in orders)
    assert size < 64 or orders[0] != orders[1]


def test_every_source_comes_to_its_target(spark):
    texts = invented_texts(80, longest=300) + odd_texts()
    docs = documents(spark, texts, extra=True)
    rows = mix_totals(docs, block_words=50).collect()
    sources = {}
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r["doc_id"]] or "")) and 0 <= r["taken"] <= 3 * r["size"]
        source = None if r["doc_id"] % 5 == 4 else r["doc_id"] % 3
        size, taken, _, _ = sources.get(source, (0, 0, 0, 0))
        sources[source] = size + r["size"], taken + r["taken"], r["source_size"], r["target"]
    assert len(rows) == len(texts)
    for size, taken, source_size, target in sources.values():
        assert size == source_size and abs(taken - target) <= 1
    assert sorted(rows) == sorted(mix_totals(docs, block_words=50).collect())
    plan = plan_mix(docs, block_words=50)
    assert plan.selectExpr("sum(stop - start)").first()[0] == sum(r["taken"] for r in rows)


def test_rows_without_an_id_show_what_is_taken_from_them(spark):
    docs = spark.createDataFrame([(None, "a b c", "s"), (None, "d", "s"), (1, "e f", "s")], "doc_id long, text string, source string")
    assert sorted((r["size"], r["taken"]) for r in mix_totals(docs).collect()) == [(1, 4), (2, 2), (3, 4)]


def test_mixed_documents_hold_the_words_taken(spark):
    texts = invented_texts(40, longest=300) + odd_texts()
    docs = documents(spark, texts).selectExpr("*", "'a' as _spans", "1 as _Taken")
    mixed = mix_documents(docs, block_words=50)
    assert mixed.schema == docs.schema
    taken = {}
    for r in mixed.collect():
        taken[r["doc_id"]] = taken.get(r["doc_id"], 0) + len(WORD.findall(r["text"]))
        assert set(WORD.findall(r["text"])) <= set(WORD.findall(texts[r["doc_id"]])) and r["n_chars"] == len(r["text"])
    assert taken == {r["doc_id"]: r["taken"] for r in mix_totals(docs, block_words=50).collect() if r["taken"]}


def test_packing_keeps_all_words_and_all_conflicts_apart(spark):
    texts = invented_texts(120, longest=40) * 2 + ["copy of a text"] * 30 + odd_texts()
    rows = pack_documents(documents(spark, texts, extra=True), capacity=100, per_source=3).collect()
    whole, bins = {}, {}
    for r in sorted(rows, key=lambda r: r["first_word"]):
        found = WORD.findall(r["text"])
        assert len(found) == r["n_words"] <= 100 and (r["sequence"] is None) == (not found)
        whole.setdefault(r["doc_id"], []).extend(found)
        if found:
            bins.setdefault(r["sequence"], []).append(r)
    assert whole == {i: WORD.findall(t or "") for i, t in enumerate(texts)}
    for b in bins.values():
        b.sort(key=lambda r: r["place"])
        assert [r["start"] for r in b] == np.cumsum([0] + [r["n_words"] for r in b])[:-1].tolist()
        assert sum(r["n_words"] for r in b) <= 100
        keys = ["".join(whole[r["doc_id"]]).lower() for r in b]
        assert len(set(keys)) == len(keys)
        assert max([r["source"] for r in b].count(s) for s in {r["source"] for r in b}) <= 3


@pytest.mark.parametrize("seed", range(5))
def test_every_document_goes_to_the_tightest_bin_that_may_take_it(seed):
    rng = np.random.RandomState(seed)
    lengths, sources, clusters = (rng.randint(a, b, 300).tolist() for a, b in ((1, 60), (0, 3), (0, 90)))
    limits = source_limits(lengths, sources, 64, 2)
    plain, bins = [0] * 300, []
    for i in sorted(range(300), key=lambda i: (-lengths[i], i)):
        may = [(64 - sum(lengths[j] for j in held), b) for b, held in enumerate(bins)
               if clusters[i] not in [clusters[j] for j in held] and [sources[j] for j in held].count(sources[i]) < limits[sources[i]]]
        fits = min((m for m in may if m[0] >= lengths[i]), default=(0, len(bins)))[1]
        if fits == len(bins):
            bins.append([])
        bins[fits].append(i)
        plain[i] = fits
    assert best_fit(lengths, sources, clusters, 64, 2) == plain


def test_short_texts_of_one_source_fill_their_sequences(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "concat('w', id, repeat(' x', 20)) as text", "'s' as source")
    sizes = pack_documents(docs).groupBy("sequence").sum("n_words").collect()
    assert 4000 * 21 / len(sizes) > 0.9 * 2048
