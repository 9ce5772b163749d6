from __future__ import annotations

import hashlib
import random

from ledgerloom.llm.turns import cheapest_edits, conversation_edits, repair_report, repaired_turns

FOLLOWS = {0: 2, 1: 2, 2: 3, 3: 2}


def least_by_trying(roles: list[int], faults: list[int]) -> tuple[int, str]:
    """Cheapest edits by walking turn by turn with the best edits for every last role."""

    def with_inserts(best: dict) -> dict:
        for _ in range(4):
            for last, (cost, audit) in list(best.items()):
                new = (cost + 5, audit + "I")
                best[FOLLOWS[last]] = min(new, best.get(FOLLOWS[last], new))
        return best

    best = with_inserts({0: (0, "")})
    for role, fault in zip(roles, faults, strict=True):
        after: dict = {}
        for last, (cost, audit) in best.items():
            options = [(last, cost + 2, "D")]
            if fault != 1:
                extra = 5 * (fault == 2)
                options.append((FOLLOWS[last], cost + 1 + extra, "R"))
                if role == FOLLOWS[last] or (role == 1 and last == 0):
                    options.append((role, cost + extra, "K"))
            for state, total, letter in options:
                after[state] = min((total, audit + letter), after.get(state, (total, audit + letter)))
        best = with_inserts(after)
    return min(best[last] for last in (0, 3) if last in best)


def test_edits_are_the_cheapest_and_least():
    draw = random.Random(6)
    for _ in range(4000):
        size = draw.randint(0, 9)
        roles, faults = draw.choices([0, 1, 2, 3], k=size), draw.choices([0, 0, 0, 1, 2], k=size)
        assert cheapest_edits(roles, faults) == least_by_trying(roles, faults)


def test_long_conversation():
    cost, audit = cheapest_edits([2, 3] * 5000, [0] * 10_000)
    assert (cost, audit) == (0, "K" * 10_000)


# Chat turns made up for this test.
TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Why?"),
    (1, 2, "assistant", "Because."),
    (2, 0, "user", "One."),
    (2, 1, "user", "One."),
    (2, 3, "user", "Two."),
    (2, 4, None, None),
    (3, None, "assistant", "cut off"),
    (4, 0, "user", "Hello!"),
    (4, 1, "user", "Hello."),
    (4, 1, "user", "Hello."),
    (5, 0, "tool", " \t"),
    (None, 0, "user", "Nowhere."),
]


def test_report_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn int, role string, text string, audit string").repartition(3)
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(turns).collect()}

    def digest(*lines: str) -> str:
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Why?", "assistant:Because.")),
        2: (1, 1, 1, 0, 3, 5, "KDRD", digest("user:One.", "assistant:Two.")),
        3: (0, 0, 0, 1, 0, 2, "D", digest()),
        4: (0, 0, 1, 0, 2, 3, "KRD", digest("user:Hello!", "assistant:Hello.")),
        5: (0, 1, 0, 0, 0, 2, "D", digest()),
    }
    repaired = repaired_turns(turns, conversation_edits(turns)).where("conv_id = 2").orderBy("place").collect()
    assert [tuple(r) for r in repaired] == [(2, 0, "user", "One."), (2, 1, "assistant", "Two.")]


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], "conv_id string, turn int, role string, text string")).count() == 0
