"""Repair of conversations against an exhaustive search over short ones."""

import hashlib
import itertools
import random
import re

from mapwright.llm.conversation_repair import Grammar, conversation_digests, plan_repairs, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """All edits of ``turns`` (role initial, fault), tried one by one."""
    best = None
    gaps = list(itertools.product(["", "u", "a", "ua", "au"], repeat=len(turns) + 1))
    choices = [["D"] if fault in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for _, fault in turns]
    for edits in itertools.product(*choices):
        for inserted in gaps:
            roles, audit, cost = inserted[0], "I" * len(inserted[0]), 3 * len(inserted[0])
            for (role, fault), edit, more in zip(turns, edits, inserted[1:]):
                audit += edit[0] + "I" * len(more)
                roles += {"D": "", "K": role}.get(edit, edit[-1]) + more
                cost += {"D": 4, "K": 0}.get(edit, 3) + 3 * len(more) + 3 * (fault == "truncated" and edit != "D")
            if (best is None or (cost, audit) < best[:2]) and SOUND.fullmatch(roles):
                best = (cost, audit, roles)
    return best


def test_grammar_finds_the_cheapest_repair():
    draw = random.Random(3)
    plain, paired = Grammar(), Grammar(["ua", "sĀ", "aU", "DD", "au", "Xu"])
    names = dict(zip("suaxSUAXD", [(r, f) for f in ("", "truncated") for r in "suax"] + [("u", "blank")]))
    for n in (0, 1, 2, 3, 3, 3, 3) + (4,) * 12:
        sequence = "".join(draw.choice("suaxSUAXDuaua") for _ in range(n))
        expected = cheapest([names[s] for s in sequence])[:2]
        assert plain.repair(sequence) == expected and paired.repair(sequence) == expected
    for _ in range(300):
        sequence = "".join(draw.choice("suaxSUAXDuaua") for _ in range(40))
        assert plain.repair(sequence) == paired.repair(sequence)


# Made-up chat turns: (conversation, turn, role, text).
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
    (2, 5, "assistant", "Yes."), (2, 9, "user", "Why?"), (2, 9, "user", "Why?"), (2, None, "user", "First."),
    (3, 0, "user", " \t"), (3, 1, "user", None), (4, 0, None, "No role."), (4, 1, "user", "cut off"),
    (5, 0, "user", "A?"), (5, 0, "user", "B?"), (5, 1, "assistant", "Long. " * 20_000), (5, 2, "assistant", "Long. " * 20_000),
    (None, 0, "user", "No key?"), (None, 1, "assistant", "None."),
]


def expected_rows(turns):
    """The repair of one conversation, by exhaustive search."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    faults, seen = [], set()
    for _, role, text in turns:
        last = re.search(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z", text or "")
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last[1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [(role or "x")[:1] for _, role, _ in turns]
    numbers = {t[0] for t in turns} - {None}
    cost, audit, roles = cheapest(list(zip(initials, faults)))
    rows, left = [], list(turns)
    for letter in audit:
        turn, role, text = (None, None, "") if letter == "I" else left.pop(0)
        if letter != "D":
            full = {"u": "user", "a": "assistant"}.get(roles[len(rows)])
            rows.append((role if letter == "K" else full, text))
    lines = "\n".join(f"{r}:{t}" for r, t in rows)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256(lines.encode()).hexdigest() if rows else None)


def test_conversations_are_repaired(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, audit string")
    plans = plan_repairs(turns.repartition(3))
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired_turns(turns, plans)).collect()}
    found = {r.conv_id: (*r[1:], digests.get(r.conv_id)) for r in plans.collect()}
    assert found == {c: expected_rows([t[1:] for t in TURNS if t[0] == c]) for c in {t[0] for t in TURNS}}
    assert plan_repairs(turns.limit(0)).count() == 0
    assert repaired_turns(turns.limit(0), plans.limit(0)).count() == 0
