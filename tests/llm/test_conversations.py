"""Conversation repair against a search over all edits.  All turns here are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from tessera.llm import conversations

NEXT = {"-": "su", "s": "u", "u": "a", "a": "u"}
TURNS = "conv_id long, turn long, role string, text string, audit string, step long"


def searched(turns):
    """Cheapest edits by uniform-cost search over (turn, place in the alternation)."""
    heap, done = [(0, "", 0, "-")], set()
    while heap:
        cost, edits, i, place = heapq.heappop(heap)
        if i == len(turns) and place in ("-", "a"):
            return cost, edits
        if (i, place) in done:
            continue
        done.add((i, place))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, place))
            for to in NEXT[place] if fault not in ("b", "d") else "":
                if role == to or to != "s":
                    step = 3 * (fault == "t") + 3 * (role != to)
                    heapq.heappush(heap, (cost + step, edits + ("K" if role == to else "R"), i + 1, to))
        for to in NEXT[place].replace("s", ""):
            heapq.heappush(heap, (cost + 3, edits + "I", i, to))


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(5)
    for length in [*range(10), 16, 17, 40] * 12:
        turns = [(rng.choice("suauax "), rng.choice("     bdt")) for _ in range(length)]
        assert conversations.best_edits("".join(map("".join, turns))) == searched(turns)


def expected(rows):
    """Report and digest of one conversation from its rows (turn, role, text)."""
    rows = sorted(((turn, role or " ", " " if text is None else text) for turn, role, text in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0))
    marks, seen = [], set()
    for _, role, text in rows:
        content = text.strip(" \t\n\v\f\r")
        fault = "b" if not content else "d" if (role, text) in seen else " " if content[-1] in ".!?" else "t"
        seen.add((role, text))
        marks.append((role[0], fault))
    cost, audit = searched(marks)
    length = len(audit) - audit.count("D")
    roles = iter((["s"] if length % 2 else []) + ["user", "assistant"] * (length // 2))
    left, lines = iter(rows), []
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (None, None, "")
        if edit != "D":
            to = next(roles)
            lines.append(f"{role if edit == 'K' else to}:{text}")
    numbers = {turn for turn, _, _ in rows if turn is not None}
    initials = [m[0] for m in marks]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "blank": sum(m[1] == "b" for m in marks), "duplicate": sum(m[1] == "d" for m in marks),
        "truncated": sum(m[1] == "t" for m in marks),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(8)
    found = {}
    for conv in range(60):
        count = 300 if conv == 0 else rng.randint(1, 9)
        rows = []
        for turn in range(count):
            role = rng.choice(["user", "assistant", "system", "tool", None]) if rng.random() < 0.2 else ("user", "assistant")[turn % 2]
            text = rng.choice(["Fine.", f"Number {turn}!", f"Cut {turn}", "", None, " \t\n", f"Ends {turn}. \n"]) if rng.random() < 0.4 else f"Turn {turn}."
            if rng.random() < 0.9:
                rows += [(turn, role, text)] * (1 + (rng.random() < 0.1))
        found[conv] = rows or [(None, None, None)]
    found[60] = [(None, "user", "No number."), (3, "assistant", "x" * 200_000 + "."), (2**40, "", "é?")]
    return found


def test_repair_equals_the_search(spark, made_up):
    rows = [(conv, *row, "kept aside", 7) for conv, turns in made_up.items() for row in turns]
    got = conversations.repair(spark.createDataFrame(rows, TURNS).repartition(5)).collect()
    assert len(got) == len(made_up)
    for row in got:
        row = row.asDict()
        assert row == {"conv_id": row["conv_id"], **expected(made_up[row["conv_id"]])}


def test_repaired_turns_alternate(spark, made_up):
    turns = spark.createDataFrame([(c, *row, "", 0) for c, rows in made_up.items() for row in rows], TURNS)
    fixed = conversations.repaired_turns(turns, conversations.audits(turns))
    roles = {}
    for row in fixed.orderBy("turn").collect():
        roles.setdefault(row.conv_id, []).append(row.role[0])
    for initials in roles.values():
        assert "".join(initials).lstrip("s") == "ua" * (len(initials) // 2)


def test_empty_table(spark):
    assert conversations.repair(spark.createDataFrame([], TURNS)).count() == 0
