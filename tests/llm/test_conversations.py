"""Conversation repairs against all possible edits. All turns are made up for the tests."""

import hashlib
import itertools
import random

from tablewright.llm import conversations


def every_repair(initials, faults):
    """(cost, edits) of all allowed repairs with at most three inserted turns."""
    n = len(initials)
    for kept in itertools.product("DKR", repeat=n):
        if any(f in "bd" and k != "D" for f, k in zip(faults, kept, strict=True)):
            continue
        for inserts in itertools.chain.from_iterable(itertools.combinations_with_replacement(range(n + 1), k) for k in range(4)):
            edits = "".join("I" * inserts.count(i) + k for i, k in enumerate([*kept, ""]))
            rows = iter(zip(initials, faults, strict=True))
            roles, cost = "", 0
            for edit in edits:
                if edit == "I":
                    roles, cost = roles + "?", cost + 3
                    continue
                role, fault = next(rows)
                if edit == "D":
                    cost += 4
                else:
                    roles += role if edit == "K" else "?"
                    cost += 3 * (edit == "R") + 3 * (fault == "t")
            rest = roles.removeprefix("s")
            if len(rest) % 2 == 0 and (rest or not roles) and all(r in ("?", "ua"[i % 2]) for i, r in enumerate(rest)):
                yield cost, edits


def test_repairs_are_the_cheapest_and_sort_first():
    rng = random.Random(9)
    cases = [("", "")] + [("".join(rng.choices("suax", (2, 5, 5, 1), k=n)), "".join(rng.choices("--tbd", k=n))) for n in (1, 2, 3, 4) for _ in range(40)]
    for initials, faults in cases:
        assert conversations.cheapest_repair(initials, faults) == min(every_repair(initials, faults)), (initials, faults)


def test_blocks_do_not_change_long_repairs(monkeypatch):
    rng = random.Random(10)
    cases = [("".join(rng.choices("sua", k=90)), "".join(rng.choices("---tbd", k=90))) for _ in range(12)]
    found = [conversations.cheapest_repair(*case) for case in cases]
    for size in (1, 7, 1000):
        monkeypatch.setattr(conversations, "BLOCK", size)
        assert [conversations.cheapest_repair(*case) for case in cases] == found


def report(spark, rows):
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, id int").repartition(3)
    return {r.conv_id: r.asDict() for r in conversations.repair_report(turns).collect()}


def sha(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repaired_turns(spark):
    found = report(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi!"),
        (2, 5, "user", "Is it"), (2, 6, "user", " \t\n"),
        (3, None, None, None),
        (None, 1, "assistant", "Fine. "),
    ])
    assert found[1] == {"conv_id": 1, "gaps": 2, "blank": 0, "duplicate": 1, "truncated": 0, "illegal": 1, "cost": 4, "audit": "KKDK",
                        "repaired_sha256": sha("system:Be kind.", "user:Hello?", "assistant:Hi!")}
    assert (found[2]["blank"], found[2]["truncated"], found[2]["cost"], found[2]["audit"]) == (1, 1, 8, "DD")
    assert found[3]["audit"] == "D" and found[3]["gaps"] == 0 and found[3]["repaired_sha256"] == sha()
    assert found[None]["audit"] == "IK" and found[None]["repaired_sha256"] == sha("user:", "assistant:Fine. ")
    assert report(spark, []) == {}


def test_a_long_conversation_beside_many_short_ones(spark):
    words = "x" * 2000 + "."
    long = [(0, i, "user" if i % 2 == 0 else "assistant", f"{i} {words}") for i in range(3000)]
    found = report(spark, long + [(i, 0, "user", "So?") for i in range(1, 1500)])
    assert found[0]["audit"] == "K" * 3000 and found[0]["repaired_sha256"] == sha(*(f"{r}:{t}" for _, _, r, t in long))
    assert len(found) == 1500 and {r["audit"] for i, r in found.items() if i} == {"KI"}
