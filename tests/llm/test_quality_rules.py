import pytest
from texts import WORD, documents, invented_texts, odd_texts

from kernelcluster.llm.quality_rules import RULES, judge_texts


def plain_measures(text):
    words, windows = WORD.findall(text), {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated), "n_lines": len(lines),
        "n_exclamations": text.count("!"),
    }


ODD = ["#a *b\n#a *b\n\n#a *b " * 9, "x y z x y z x y", "the end! " * 3 + "|<>$%&", "𝒳 é\x0b\x0c\r\nß " * 20]


@pytest.mark.parametrize("texts", [[], odd_texts() + ODD + invented_texts(40, words=8) + invented_texts(20, longest=200)])
def test_measures_are_those_of_a_plain_count(spark, texts):
    rows = {r["doc_id"]: r for r in judge_texts(documents(spark, texts, extra=True)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        plain = plain_measures(text or "")
        assert {k: rows[i][k] for k in plain} == plain, text
        n = plain["n_words"]
        assert rows[i]["base_failed"] == (n < 50 or 100 * plain["n_repeat_words"] > 50 * n)
        assert rows[i]["kept"] == (not rows[i]["base_failed"] and not rows[i]["failed_rules"])


def test_each_rule_rejects_what_it_is_for(spark):
    # Made-up prose without repeats, and the same with one fault each.
    words = [f"{w}{c}" for c in "abcdefghijklm" for w in ("house", "river", "stone", "field", "cloud")]
    good = " ".join(w if i % 5 else "the " + w for i, w in enumerate(words))
    lines = [good[i : i + 40] for i in range(0, len(good), 40)]
    texts = {
        None: good, "symbols": good.replace(" ", " * "), "exclamations": good.replace(" ", "! "), "capitals": good.upper(),
        "stop_words": " ".join(words), "cut_lines": "...\n".join(lines) + "...", "word_length": good.replace(" ", "x" * 20 + " "),
        "repeated_lines": good + "\nMenu" * 20,
    }
    assert {r.name for r in RULES} == set(texts) - {None}
    rows = {r["doc_id"]: r for r in judge_texts(documents(spark, list(texts.values()))).collect()}
    for i, fault in enumerate(texts):
        assert not rows[i]["base_failed"]
        assert rows[i]["failed_rules"] == [] if fault is None else fault in rows[i]["failed_rules"]


def test_repeated_and_missing_keys_are_judged(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "b"), (1, None)], "doc_id long, text string")
    assert judge_texts(docs).count() == 3


def test_the_plan_needs_no_python(spark):
    plan = judge_texts(documents(spark, ["a"]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
