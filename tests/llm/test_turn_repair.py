"""Chat repair against a plain search over all edits; all chats are made up."""

import hashlib
import random
import re

import pytest

from tessera.llm import turn_repair

ROLES = {"s": "system", "u": "user", "a": "assistant"}


def plain_repair(rows):
    """Report of one chat from its ordered (turn, role, text) rows."""
    seen, faults = set(), []
    for _, role, text in rows:
        body = (text or "").strip(" \t\n\x0b\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
    initials = [(role or " ")[:1] for _, role, _ in rows]
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    def inserted(best):
        for _ in range(3):
            for state in list(best):
                cost, audit, out = best[state]
                for new in "ua":
                    if (state, new) in after:
                        way = (cost + 5, audit + "I", [*out, f"{ROLES[new]}:"])
                        best[new] = min(best.get(new, way), way)
        return best

    best = {"": (0, "", [])}
    for (_, role, text), initial, fault in zip(rows, initials, faults, strict=True):
        then = {}
        for state, (cost, audit, out) in inserted(best).items():
            ways = [(state, (cost + 2, audit + "D", out))]
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                if (state, initial) in after:
                    ways.append((initial, (cost + extra, audit + "K", [*out, f"{role}:{text}"])))
                ways += [(new, (cost + extra + 1, audit + "R", [*out, f"{ROLES[new]}:{text}"])) for new in "ua" if (state, new) in after]
            for new, way in ways:
                then[new] = min(then.get(new, way), way)
        best = then
    cost, audit, out = min(way for state, way in inserted(best).items() if state in ("", "a"))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.mark.parametrize("size", [7, 50_000])
def test_repairs_equal_a_plain_search(spark, monkeypatch, size):
    monkeypatch.setattr(turn_repair, "SEGMENT_ROWS", size)
    rng = random.Random(size)
    texts = ["Yes.", "No!", "cut of", " \t", "", None, "Why?\n", "é.", "x. "]
    roles = ["system", "user", "assistant", "user", "assistant", "user", "assistant", "tool", None]
    chats = {i: [(rng.choice([None, k, k, k, k + 2]), rng.choice(roles), rng.choice([*texts, *(f"{rng.random()}." for _ in range(9))])) for k in range(rng.randint(1, 12))] for i in range(40)}
    chats[50] = [(k, ("user", "assistant")[k % 2], f"line {k}.") for k in range(300)]  # far longer than a segment
    chats[51] = [(1, "user", "same.")] * 60
    chats[52] = [(k, rng.choice(roles), f"{k}" + rng.choice([".", ".", ""])) for k in range(200)]
    rows = [(i, *row, "clash") for i, chat in chats.items() for row in chat] + [(None, 0, "user", "lost.", "clash")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(3)
    ids = spark.createDataFrame([(i,) for i in [*chats, 99, 99, None]], "conv_id long")
    order = lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, row[1] or "", row[2] is not None, row[2] or "")
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(table, ids).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256").collect()}
    assert found.pop(99) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert set(found) == set(chats)
    for i in chats:
        assert found[i] == plain_repair(sorted(chats[i], key=order)), i


def test_repaired_chats_are_sound_and_empty_tables_stay_empty(spark):
    rows = [(1, 2, "assistant", "Hello."), (1, 1, "system", "Be kind."), (2, 0, "tool", "x."), (2, 1, "tool", "y.")]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    repaired, report = turn_repair.repair(table)
    chats = {}
    for r in repaired.orderBy("conv_id", "at", "place").collect():
        chats[r.conv_id] = chats.get(r.conv_id, "") + r.role[0]
    assert all(re.fullmatch("(s?(ua)+)?", c) for c in chats.values()) and chats[2] == "ua"
    assert {r.conv_id: r.audit for r in report.collect()} == {1: "RK", 2: "RR"}
    repaired, report = turn_repair.repair(table.limit(0))
    assert repaired.count() == report.count() == 0
