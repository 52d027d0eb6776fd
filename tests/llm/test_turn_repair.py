"""Conversation repairs against a plain search over all edits. All conversations are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

from exposurelab.llm import turn_repair

SOUND = re.compile(r"(s?(ua)+)?")


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        last = text.strip(turn_repair.SPACE)[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """(cost, audit, repaired turns): edits are tried in order of cost and then of their initials."""
    found = faults(rows)
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, turns = heapq.heappop(queue)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, audit, turns
        # What may follow depends on the last role only, and on whether there is one.
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        grow = lambda price, edit, step, initial, turn: heapq.heappush(queue, (cost + price, audit + edit, at + step, roles + initial, (*turns, *turn)))
        legal = lambda initial: (roles[-1:] + initial) in ("s", "u", "su", "ua", "au")
        if at < len(rows):
            role, text = rows[at]
            grow(3, "D", 1, "", ())
            if found[at] not in ("blank", "duplicate"):
                extra = int(found[at] == "truncated")
                if role and legal(role[0]):
                    grow(extra, "K", 1, role[0], ((role, text),))
                for new in ("user", "assistant"):
                    if legal(new[0]):
                        grow(2 + extra, "R", 1, new[0], ((new, text),))
        for new in ("user", "assistant"):
            if legal(new[0]):
                grow(2, "I", 0, new[0], ((new, ""),))


def made_up(rng, length):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No", "Why?", " \n", "", "Go on! ", "One, two", "Fine.\t"]
    return [(rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"Text {rng.randint(0, 99)}.") for _ in range(length)]


def test_report_equals_search_over_all_edits(spark):
    rng = random.Random(2)
    conversations = {k: made_up(rng, rng.randint(1, 11)) for k in range(300)}
    conversations[300] = made_up(rng, 400)
    conversations[None] = made_up(rng, 5)
    # Some turns are missing, and the extra column bears a name that the operator uses itself.
    table = [(k, 2 * t if k == 7 else t, role or None, text or None, "x") for k, rows in conversations.items() for t, (role, text) in enumerate(rows)]
    rng.shuffle(table)
    got = turn_repair.repair_report(spark.createDataFrame(table, "conv_id long, turn long, role string, text string, place string").repartition(5)).collect()
    assert len(got) == len(conversations)
    for r in got:
        rows = conversations[r.conv_id]
        cost, audit, turns = cheapest(rows)
        assert (r.cost, r.audit) == (cost, audit)
        assert r.repaired_sha256 == sha256("\n".join(f"{a}:{b}" for a, b in turns).encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [faults(rows).count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        assert r.gaps == (len(rows) - 1 if r.conv_id == 7 else 0)


def test_every_block_length_gives_the_same_edits():
    rng = random.Random(3)
    strings = ["".join(rng.choices(turn_repair.SYMBOLS, k=rng.randint(0, 40))) for _ in range(200)]
    one, three, four = (turn_repair.BlockTables(n) for n in (1, 3, 4))
    for s in strings:
        assert one.repair(s) == three.repair(s) == four.repair(s)


def test_repeated_rows_unknown_turns_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, "user", "First."), (1, 5, "assistant", "Last."), (1, 5, "assistant", "Last."), (2, None, "user", None)]
    got = {r.conv_id: r for r in turn_repair.repair_report(spark.createDataFrame(rows, schema)).collect()}
    assert (got[1].audit, got[1].cost, got[1].gaps, got[1].duplicate) == ("KKD", 3, 0, 1)
    assert (got[2].audit, got[2].cost, got[2].gaps, got[2].repaired_sha256) == ("D", 3, 0, sha256(b"").hexdigest())
    assert turn_repair.repair_report(spark.createDataFrame([], schema)).count() == 0
