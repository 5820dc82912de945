"""Repairs against a search of all edits in order of cost and letters, on turns made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

from topiclake.llm.conversation_repair import BLANKS, Repair

NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Counts, cost, audit and repaired lines of one conversation of (turn, role, text), in order."""
    faults, seen = [], set()
    for _, role, text in turns:
        fault = "blank" if not text.strip(BLANKS) else "duplicate" if (role, text) in seen else "truncated" if text.rstrip(BLANKS)[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, lines = heapq.heappop(waiting)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            break
        due = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 5, audit + "I", at, due, (*lines, f"{NAMES[due]}:")))
        if at == len(turns):
            continue
        _, role, text = turns[at]
        heapq.heappush(waiting, (cost + 2, audit + "D", at + 1, last, lines))
        if faults[at] not in ("blank", "duplicate"):
            cost += 5 * (faults[at] == "truncated")
            heapq.heappush(waiting, (cost + 1, audit + "R", at + 1, due, (*lines, f"{NAMES[due]}:{text}")))
            if role[:1] == due or not last and role[:1] == "s":
                heapq.heappush(waiting, (cost, audit + "K", at + 1, role[0], (*lines, f"{role}:{text}")))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    known = [turn for turn, _, _ in turns if turn is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit), lines


def test_repairs_equal_a_search_of_all_edits(spark):
    chance = random.Random(3)
    talks = {}
    for talk in range(300):
        numbers = sorted(chance.sample(range(40), chance.choice([0, 1, 2, 5, 9, 14])))
        texts = ["Yes.", "No!", "Why?", "and then", " \t\n", "Fine.\n", "x.", "1!", "2!", "3!", "a\xa0"]
        turns = [(n, chance.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), chance.choice(texts)) for n in numbers]
        talks[talk] = ([(None, "system", "Be brief.")] if turns and talk % 5 == 0 else []) + turns
    talks[1000] = [(n, "user" if n % 3 else "assistant", f"{n}.") for n in range(500)]  # one long conversation
    rows = [(talk, *turn, "x", 0) for talk, turns in talks.items() for turn in turns]
    chance.shuffle(rows)
    repair = Repair(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, audit string, digest int"))

    want = {talk: cheapest(turns) for talk, turns in talks.items() if turns}
    assert {row[0]: tuple(row)[1:] for row in repair.plans.collect()} == {talk: counts for talk, (counts, _) in want.items()}
    lines = {}
    for row in sorted(repair.repaired().collect(), key=lambda row: (row.conv_id, row.place)):
        lines.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert lines == {talk: list(said) for talk, (_, said) in want.items() if said}
    digests = {talk: hashlib.sha256("\n".join(said).encode()).hexdigest() for talk, said in lines.items()}
    assert {row.conv_id: row.sha256 for row in repair.digests().collect()} == digests


def test_nulls_and_no_turns(spark):
    schema = "conv_id int, turn int, role string, text string"
    repair = Repair(spark.createDataFrame([(None, None, None, None), (None, 1, "user", "Hi!"), (None, 2, None, "Hello.")], schema))
    assert [tuple(row) for row in repair.plans.collect()] == [(None, 0, 1, 0, 0, 2, 3, "DKR")]
    assert repair.repaired().count() == 2
    empty = Repair(spark.createDataFrame([], schema))
    assert empty.plans.collect() == empty.repaired().collect() == empty.digests().collect() == []
