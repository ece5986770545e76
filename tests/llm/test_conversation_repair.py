"""Repairs against a search through all of them."""

import hashlib
import heapq
import random
import re

from ledgerline.llm import conversation_repair as cr

SCHEMA = "role string, conv_id long, text string, turn int, audit string, at int"
SOUND = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(turns):
    found, seen = [], set()
    for role, text in turns:
        body = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def brute(turns):
    """The cheapest repair, the least audit first, by a search in order of cost and audit."""
    found, queue, done = faults(turns), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, lines = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, "\n".join(lines)
        if (at, last) in done:
            continue
        done.add((at, last))
        for name in ("user", "assistant"):
            if name[0] in SOUND[last]:
                heapq.heappush(queue, (cost + 2, audit + "I", at, name[0], (*lines, f"{name}:")))
        if at < len(turns):
            (role, text), fault = turns[at], found[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, last, lines))
            if fault in (None, "truncated"):
                more = cost + (fault == "truncated")
                if role[:1] and role[0] in SOUND[last]:
                    heapq.heappush(queue, (more, audit + "K", at + 1, role[0], (*lines, f"{role}:{text}")))
                for name in ("user", "assistant"):
                    if name[0] in SOUND[last]:
                        heapq.heappush(queue, (more + 2, audit + "R", at + 1, name[0], (*lines, f"{name}:{text}")))


def expected(turns):
    said = [(r, t) for _, r, t in turns]
    found = faults(said)
    numbers = [n for n, *_ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:], strict=False))
    cost, audit, text = brute(said)
    return gaps, *[found.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


def talks(seed, many, longest):
    # Made-up chat turns with all kinds of faults.
    rng, found = random.Random(seed), {}
    for c in range(many):
        turns = [(rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "user", "assistant", "system", "", "tool"]), rng.choice(["", " \n", "a.", "b! \t", "c", "é?", f"{rng.random()}.", f"{rng.random()}"])) for _ in range(rng.randrange(longest))]
        found[c - 5] = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    return found


def check(spark, found):
    rows = [(r or None, c, t or None, n, "x", 1) for c, turns in found.items() for n, r, t in turns]
    random.Random(2).shuffle(rows)
    got = cr.repair_conversations(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in found], "conv_id long")).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == {c: expected(turns) for c, turns in found.items()} and len(got) == len(found)


def test_matches_a_full_search(spark):
    check(spark, talks(1, 300, 9))


def test_long_conversations_in_small_parts(spark, monkeypatch):
    for name, value in (("TURNS_IN_BLOCK", 5), ("TEXTS_IN_PART", 3), ("TURNS_AT_ONCE", 40)):
        monkeypatch.setattr(cr, name, value)
    check(spark, talks(2, 30, 60))


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert cr.repair_conversations(empty).count() == 0
    assert tuple(cr.repair_conversations(empty, spark.createDataFrame([(3,)], "conv_id long")).first()) == (3, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
