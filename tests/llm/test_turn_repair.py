"""Conversation repair against a search over all edits. All turns here are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

from lineflow.llm import turn_repair


def least_edits(codes: str) -> tuple[int, str]:
    """Cost and audit of the cheapest, then first list of edits, by trying all in that order."""
    ahead, seen = [(0, "", 0, "")], set()
    while ahead:
        cost, audit, at, roles = heapq.heappop(ahead)
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        if at == len(codes) and re.fullmatch(r"(s?(ua)+)?", roles):
            return cost, audit
        steps = [(3, "I", 0, role) for role in "ua"]
        if at < len(codes):
            role, fault = turn_repair.coded(codes[at])
            extra = 3 if fault == 1 else 0
            steps.append((4, "D", 1, ""))
            if fault < 2:
                steps += [(extra, "K", 1, role), *[(3 + extra, "R", 1, role) for role in "ua"]]
        for price, name, taken, role in steps:
            if re.fullmatch(r"s?(ua)*u?", roles + role):
                heapq.heappush(ahead, (cost + price, audit + name, at + taken, roles + role))


def random_codes(draw: random.Random, n: int) -> str:
    return "".join(
        turn_repair.turn_code(draw.choice(["system", "user", "assistant", "tool", ""]), draw.choice(turn_repair.FAULTS))
        if draw.random() < 0.4
        else turn_repair.turn_code(draw.choice(["user", "assistant"]), "")
        for _ in range(n)
    )


def test_cheapest_edits_equal_trying_all():
    draw = random.Random(3)
    for _ in range(3000):
        codes = random_codes(draw, draw.randint(1, 14))
        repair = turn_repair.repair_of(codes)
        assert (repair.cost, repair.audit) == least_edits(codes)


def test_a_long_conversation_is_repaired_over_its_checkpoints():
    codes = random_codes(random.Random(4), 3000)
    repair = turn_repair.repair_of(codes)
    assert (repair.cost, repair.audit) == least_edits(codes)


def test_repaired_turns_are_sound(spark):
    long = [(4, t, "user" if t % 2 else "assistant", f"said {t}.") for t in range(500)]
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 1, "user", "Hello."), (1, 4, "assistant", "Hi"),
        (2, 0, "user", " \n"), (2, None, None, None),
        (3, None, "tool", "It rains."), (3, 5, "assistant", "So it does!"),
        (None, 0, "user", "Anyone?"),
        *long,
    ]
    turns = spark.createDataFrame([(*r, "more") for r in rows], "conv_id long, turn int, role string, text string, place string")
    found, repaired = turn_repair.repair_conversations(turns)
    by_id = {r.conv_id: r for r in found.collect()}
    said: dict = {}
    for r in repaired.orderBy("place", "step").collect():
        said.setdefault(r.conv_id, []).append((r.role, r.text))
    assert said[1] == [("system", "Be kind."), ("user", "Hello."), ("assistant", "Hi")]
    assert said[3] == [("user", "It rains."), ("assistant", "So it does!")]
    assert said[None] == [("user", "Anyone?"), ("assistant", "")]
    assert 2 not in said and by_id[2].audit == "DD" and by_id[2].blank == 2
    assert (by_id[1].gaps, by_id[1].duplicate, by_id[1].truncated, by_id[1].illegal, by_id[1].cost) == (2, 1, 1, 1, 7)
    assert by_id[1].audit == "KKDK" and by_id[3].audit == "RK"
    assert re.fullmatch("(ua)+", "".join(role[0] for role, _ in said[4])) and by_id[4].cost == least_edits(
        "".join(turn_repair.turn_code(r[2], "") for r in long)
    )[0]
    none = turn_repair.repair_conversations(turns.limit(0))
    assert [x.count() for x in none] == [0, 0]
