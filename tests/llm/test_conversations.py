"""Conversation repair against a search through all edits, on made-up turns."""

import hashlib
import itertools
import random
import re

from starmart.llm import conversations
from starmart.llm.conversations import repair_conversations

LEGAL = re.compile("(s?(ua)+)?")
COLUMNS = "conv_id long, turn long, role string, text string, cost int"


def _brute(turns):
    """Cheapest edits by trying all, with at most three new turns between two others."""
    seen, faults = set(), []
    for _, role, text in turns:
        said = text.strip(" \t\n\x0b\f\r")
        faults.append("B" if not said else "D" if (role, text) in seen else "T" if said[-1] not in ".!?" else "-")
        seen.add((role, text))
    new = [()] + [tuple(("I", r, "") for r in roles) for n in (1, 2) for roles in itertools.product(("user", "assistant"), repeat=n)]
    best = {"": (0, "", ())}
    for i in range(len(turns) + 1):
        grown = {}
        choices = [()] if i == len(turns) else None
        if choices is None:
            _, role, text = turns[i]
            kept = [(("K", role, text),), (("R", "user", text),), (("R", "assistant", text),)]
            choices = [(("D", None, None),)] + (kept if faults[i] not in "BD" else [])
        for (cost, audit, said), added, edit in itertools.product(best.values(), new, choices):
            more, letters, lines = cost, audit, list(said)
            for letter, role, text in (*added, *edit):
                more += {"K": 0, "R": 3, "D": 4, "I": 3}[letter] + 3 * (letter in "KR" and faults[i] == "T")
                letters += letter
                lines += [(role, text)] if letter != "D" else []
            initials = "".join(role[:1] if role[:1] in "sua" else "x" for role, _ in lines)
            # What may follow depends on whether anything was said, and on the last role alone.
            if LEGAL.fullmatch(initials) or LEGAL.fullmatch(initials + "a") or LEGAL.fullmatch(initials + "ua"):
                grown[initials[-1:]] = min(grown.get(initials[-1:], (10**9,)), (more, letters, tuple(lines)))
        best = grown
    cost, audit, lines = min(best[end] for end in ("", "a") if end in best)
    return faults, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()


def _made_up(chance, n):
    roles = ["user", "assistant", "assistant", "user", "system", "tool", " "]
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t\n", "More. ", "Done.\n", "x "]
    return [(i + chance.choice([0, 0, 3]) * 10, chance.choice(roles), chance.choice(texts) + chance.choice(["", f" {i}."])) for i in range(n)]


def _repaired(spark, held):
    rows = [(c, *turn, 9) for c, turns in held.items() for turn in turns]
    return {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, COLUMNS)).collect()}


def test_repairs_agree_with_brute_force(spark):
    chance = random.Random(3)
    held = {c: sorted(_made_up(chance, chance.randint(1, 7)), key=lambda t: t[0]) for c in range(150)}
    held = {c: [(i, role, text) for i, (_, role, text) in enumerate(turns)] for c, turns in held.items()}
    found = _repaired(spark, held)
    assert found.keys() == held.keys()
    for c, turns in held.items():
        faults, cost, audit, digest = _brute(turns)
        r = found[c]
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, "BDT")), turns
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, digest), turns


def test_stretches_solve_what_the_whole_does():
    chance = random.Random(4)
    for _ in range(60):
        turns = [(chance.choice("suax"), chance.choice("BDT----")) for _ in range(40)]
        parts = [conversations.turn_solutions(*t) for t in turns]
        cut = [conversations.combine(parts[i : i + 7]) for i in range(0, 40, 7)]
        assert conversations.cheapest_repair(cut) == conversations.cheapest_repair(parts)


def test_long_conversation_and_odd_rows(spark):
    long = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3001)]
    odd = [(None, "user", "Hm."), (4, None, None), (4, "user", "Hm."), (7, "assistant", "Ok.")]
    found = _repaired(spark, {1: long, None: odd})
    assert (found[1].cost, found[1].audit, found[1].gaps, found[1].illegal) == (3, "K" * 3001 + "I", 0, 0)
    text = "\n".join(f"{r}:{t}" for _, r, t in long) + "\nassistant:"
    assert found[1].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    r = found[None]
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (2, 1, 1, 0, 2, 8, "KDDK")
    assert repair_conversations(spark.createDataFrame([], COLUMNS)).isEmpty()
