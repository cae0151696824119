"""Repair of conversations against a search of all edits."""

import hashlib
import heapq
import random
import re

import pytest

from fieldbook.llm import turn_repair


def search(turns):
    """Cost and first audit of the cheapest edits that lead to a well-formed conversation, and
    what they leave. ``turns`` are roles, texts and faults."""
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, audit, at, left = heapq.heappop(heap)
        roles = "".join(role[:1] for role, _ in left)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, left
        if (at, roles[-1:], cost, audit) in done:
            continue
        done.add((at, roles[-1:], cost, audit))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", at, (*left, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, left))
            if fault in ("none", "truncated"):
                extra = fault == "truncated"
                if role:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, (*left, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, (*left, (other, text))))
        # what can't begin a well-formed conversation is of no use
        heap = [entry for entry in heap if re.fullmatch("s?(ua)*u?", "".join(role[:1] for role, _ in entry[3]))]
        heapq.heapify(heap)


def judge(rows):
    """The whole report of one conversation from its (turn, role, text) rows."""
    rows = [(turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns, seen = [], set()
    for _, role, text in rows:
        said = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "none" if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    known = [turn for turn, _, _ in rows if turn is not None]
    initials = [role[:1] for role, _, _ in turns]
    cost, audit, left = search(turns)
    return {
        "gaps": max(known) - min(known) + 1 - len(set(known)) if known else 0,
        **{name: sum(fault == name for _, _, fault in turns) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest(),
    }


@pytest.mark.parametrize("piece_turns", [256, 2])
def test_repairs_equal_a_search_of_all_edits(spark, monkeypatch, piece_turns):
    monkeypatch.setattr(turn_repair, "PIECE_TURNS", piece_turns)
    rng = random.Random(6)
    # made-up turns for the test, most of them faulty
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why? ", "end. ", "été"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, "", "unit"]
    rows = []
    for conv_id in range(60):
        rows += [(conv_id, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 6))]
    rows += [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hi.")] + [(70, None, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS piece", "2 AS fault")
    found = {row.conv_id: row.asDict() for row in turn_repair.repair_digests(table).collect()}
    assert len(found) == len({row[0] for row in rows})
    for conv_id, report in found.items():
        assert report == {"conv_id": conv_id} | judge([row[1:] for row in rows if row[0] == conv_id])
    assert turn_repair.repair_digests(table.limit(0)).count() == 0


def test_long_conversations_are_repaired_in_pieces(spark):
    rows = [(1, turn, "user" if turn % 2 else "assistant", f"turn {turn}.") for turn in range(1, 1001)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report = turn_repair.repair_digests(table).first()
    assert (report.cost, report.audit, report.gaps) == (0, "K" * 1000, 0)
    lines = "\n".join(f"{role}:{text}" for _, _, role, text in rows)
    assert report.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    short = turn_repair.repair_digests(table.where("turn <> 500")).first()
    assert (short.cost, short.audit, short.gaps) == (2, "K" * 499 + "I" + "K" * 500, 1)
