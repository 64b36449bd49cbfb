import functools
import hashlib
import random

import pytest

from kernelcluster.llm import conversation_repair
from kernelcluster.llm.conversation_repair import conversation_digests, repair_conversations

SPACES = " \t\n\x0b\f\r"
SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """Cost, least string of edits and turns of one conversation, by trying every edit at every turn."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @functools.cache
    def best(i, last, inserted=0):
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def say(cost, edit, role, text, *then):
            if role[:1] and role[:1] in follows[last]:
                rest = best(*then)
                found.append((cost + rest[0], edit + rest[1], ((role, text), *rest[2])))

        # More than two inserted turns in one place are never the cheapest.
        for role in ("user", "assistant") if inserted < 2 else ():
            say(5, "I", role, "", i, role[0], inserted + 1)
        if i < len(rows):
            role, text, fault = rows[i]
            rest = best(i + 1, last)
            found.append((2 + rest[0], "D" + rest[1], rest[2]))
            if fault in (None, "truncated"):
                late = 5 * (fault == "truncated")
                say(late, "K", role, text, i + 1, role[:1])
                for other in ("user", "assistant"):
                    say(1 + late, "R", other, text, i + 1, other[0])
        return min(found, default=(10**9, "", ()))

    return best(0, "")


def plain_report(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).digest()))
    seen, judged = set(), []
    for _, role, text in rows:
        end = text.rstrip(SPACES)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"
        seen.add((role, text))
        judged.append((role, text, fault))
    turns = {t for t, _, _ in rows if t is not None}
    cost, audit, kept = cheapest(judged)
    faults = [sum(f == name for _, _, f in judged) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *faults, illegal, cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest())


def invented_turns(n, longest, roles=("system", "user", "assistant", "assistant", "user", "tool")):
    """Made-up conversations with missing, repeated, empty and unfinished turns."""
    rng = random.Random(7)
    for conv in range(n):
        turn = -1
        for k in range(rng.randint(1, longest)):
            turn += rng.choice([1, 1, 1, 2])
            role = rng.choice(roles) if rng.random() < 0.6 else ("user", "assistant")[k % 2]
            text = rng.choice([f"So {k}.", f"So {k}!", f"So {k}", "Yes.", " \n", f"So {k}? \t", ""])
            for _ in range(rng.choice([1, 1, 1, 1, 3])):
                yield conv, (None if turn == 1 and conv % 3 == 0 else turn), role, text


def check(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as id", "1 as position", "2 as chunk", "3 as said", "4 as edits")
    found = {r[0]: tuple(r)[1:] for r in conversation_digests(repair_conversations(docs)).collect()}
    plain = {}
    for conv, *row in rows:
        plain.setdefault(conv, []).append(row)
    assert found == {conv: plain_report(r) for conv, r in plain.items()}


def test_repairs_are_those_of_a_full_search(spark):
    check(spark, list(invented_turns(250, 9)))


@pytest.mark.parametrize("roles", [("user",), ("system", "user", "assistant", "tool")])
def test_chunks_of_a_long_conversation_agree(spark, monkeypatch, roles):
    monkeypatch.setattr(conversation_repair, "CHUNK_ROWS", 4)
    check(spark, list(invented_turns(4, 40, roles)))


def test_no_turns_and_no_conversation(spark):
    none = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert none.count() == conversation_digests(none).count() == 0
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (None, 2, "assistant", "Hi.")]
    (row,) = conversation_digests(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    assert (row["conv_id"], row["blank"], row["audit"]) == (None, 1, "DKK")
