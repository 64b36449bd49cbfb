import hashlib
import random

import pytest
from texts import WORD, documents, invented_texts, odd_texts

from kernelcluster.llm.periodic_runs import periodic_runs, run_digests


def plain_runs(words):
    """All runs of a word list by trying every period at every word."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            inner = any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in found)
            if length >= max(6, 4 * period) and not inner:
                found.append((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_texts(n):
    """Made-up texts of few words, in which short loops of all kinds meet, overlap and nest."""
    rng = random.Random(5)
    for _ in range(n):
        words = []
        while len(words) < rng.randint(1, 150):
            loop = [rng.choice("abcD") for _ in range(rng.randint(1, 6))]
            if rng.random() < 0.3:
                loop = loop * rng.randint(2, 5) + ["x"]
            words += (loop * rng.randint(1, 9))[: rng.randint(1, 60)]
        yield rng.choice([" ", "\n", " \t "]).join(words)


@pytest.mark.parametrize("texts", [[], odd_texts() + invented_texts(60, words=6), list(looping_texts(400))])
def test_runs_are_those_of_a_plain_search(spark, texts):
    found = {r["doc_id"]: r for r in periodic_runs(documents(spark, texts, extra=True)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = plain_runs(words)
        assert [tuple(r) for r in found[i]["runs"]] == runs, text
        repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert found[i]["n_words"] == len(words)
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in repeated)


def test_digests_name_the_run_with_the_most_repeats(spark):
    docs = documents(spark, ["a b " * 4 + "c " * 7 + "d " * 7, "a b c", None])
    rows = {r["doc_id"]: r for r in run_digests(periodic_runs(docs)).collect()}
    assert [rows[0][c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [3, 8, 7, 1, 7000]
    assert rows[0]["runs_sha256"] == hashlib.sha256(b"0,8,2\n8,7,1\n15,7,1\n").hexdigest()
    assert rows[1]["start"] is None and rows[1]["collapsed_sha256"] == hashlib.sha256(b"a b c").hexdigest()
    assert rows[2]["collapsed_sha256"] == rows[2]["runs_sha256"] == hashlib.sha256(b"").hexdigest()


def test_repeated_and_missing_keys_stay_rows_of_their_own(spark):
    docs = spark.createDataFrame([(None, "a " * 8), (1, "b"), (1, None)], "doc_id long, text string")
    assert sorted(len(r["runs"]) for r in periodic_runs(docs).collect()) == [0, 0, 1]
