"""Conversation repair against a search over all edits."""
import hashlib
import heapq
import random
import re

import pytest

from pairforge.llm import conversations

GOOD = re.compile(r"(s?(ua)+)?")


def cheapest(rows):
    """First cheapest (cost, edits) by exploring edits in order of cost."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if (at, roles[-1:], bool(roles)) in done:
            continue
        done.add((at, roles[-1:], bool(roles)))
        if at == len(rows) and GOOD.fullmatch(roles):
            return cost, audit
        for r in "ua":
            heapq.heappush(heap, (cost + 2, audit + "I", at, roles + r))
        if at < len(rows):
            initial, fault = conversations.INITIALS[rows[at] // 4], rows[at] % 4
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles))
            if fault in (0, 3):
                extra = fault == 3
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + initial))
                for r in "ua":
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, roles + r))
        heap = [x for x in heap if re.fullmatch(r"s?(ua)*u?", x[3])]
        heapq.heapify(heap)


def test_repair_equals_a_search_over_all_edits():
    rng = random.Random(4)
    for n in [*range(14)] * 60:
        rows = bytes(rng.choice([rng.randrange(16), 4, 8]) for _ in range(n))
        assert conversations.cheapest_repair(rows) == cheapest(rows), rows
    long = bytes(rng.randrange(16) for _ in range(conversations.REMEMBERED + 3))
    assert conversations.cheapest_repair(long) == cheapest(long)


# Turns made up for the test.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
    (2, 5, "user", "Why? "), (2, 7, "user", "Why? "), (2, None, "assistant", "So"), (2, 8, None, "x."), (2, 9, "user", None),
    (3, 0, "user", ""), (3, 0, "tool", " \n"), (4, 3, "", "Odd."), (None, None, None, None), (None, 1, "user", "Who?"),
]


def expected(turns):
    out = {}
    for conv in {t[0] for t in turns}:
        rows = sorted(((t[1], t[2] or " " * (t[2] is None), t[3] or " " * (t[3] is None)) for t in turns if t[0] == conv),
                      key=lambda r: (r[0] is not None, r[0] or 0))
        codes, seen = [], set()
        for _, role, text in rows:
            end = text.rstrip(" \t\n\v\f\r")
            fault = 1 if not end else 2 if (role, text) in seen else 3 if end[-1] not in ".!?" else 0
            seen.add((role, text))
            codes.append(4 * ("sua".find(role[0]) if role and role[0] in "sua" else 3) + fault)
        initials = ["sua?"[c // 4] for c in codes]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {r[0] for r in rows} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        faults = [sum(c % 4 == f for c in codes) for f in (1, 2, 3)]
        out[conv] = (gaps, *faults, illegal, *cheapest(bytes(codes)))
    return out


def test_examine_and_repair(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, id string")
    audits = conversations.examine(turns)
    assert {r[0]: tuple(r)[1:] for r in audits.collect()} == expected(TURNS)
    fixed = conversations.repaired(turns, audits)
    by_conv = {}
    for conv, turn, role, text in fixed.collect():
        assert turn == len(by_conv.setdefault(conv, []))
        by_conv[conv].append((role, text))
    assert by_conv[1] == [t[2:] for t in TURNS[:3]] and 3 not in by_conv
    assert all(GOOD.fullmatch("".join(r[0] for r, _ in rows)) for rows in by_conv.values())
    assert {r[0]: r[1] for r in conversations.digests(fixed).collect()} == {
        c: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in rows).encode()).hexdigest() for c, rows in by_conv.items()}


@pytest.mark.parametrize("kind", ["long", "string"])
def test_no_conversations(spark, kind):
    turns = spark.createDataFrame([], f"conv_id {kind}, turn long, role string, text string")
    audits = conversations.examine(turns)
    assert audits.count() == 0 and conversations.digests(conversations.repaired(turns, audits)).count() == 0
