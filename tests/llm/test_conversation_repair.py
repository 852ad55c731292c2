"""Conversation repair on small conversations, made up for the test, against a search over all edits."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from tickerflow.llm import conversation_repair

TURNS = "conv_id long, turn long, role string, text string"


def plain_repair(turns):
    """The cheapest, then alphabetically first, edits of (role, text, fault): cost, audit and repaired turns."""
    heap, seen = [(0, "", 0, ())], set()
    while True:
        cost, audit, i, made = heapq.heappop(heap)
        last = made[-1][0][:1] if made else ""
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in made)):
            return cost, audit, made
        if (i, last) in seen:
            continue
        seen.add((i, last))
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        due = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 3, audit + "I", i, (*made, (due, ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, made))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + 3 + more, audit + "R", i + 1, (*made, (due, text))))
                if role[:1] and role[:1] in follows:
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, (*made, (role, text))))


def plain_report(rows):
    """The report on one conversation's turns (turn, role, text) in order."""
    turns, said = [], set()
    for _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]+", "", text)
        fault = "blank" if not words else "duplicate" if (role, text) in said else "truncated" if words[-1] not in ".!?" else None
        said.add((role, text))
        turns.append((role, text, fault))
    cost, audit, made = plain_repair(turns)
    numbers = {turn for turn, _, _ in rows if turn is not None}
    faults = [fault for _, _, fault in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(x) for x in ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False)),
        cost, audit, hashlib.sha256("\n".join(f"{role}:{text}" for role, text in made).encode()).hexdigest())


def check(spark, rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    frame = spark.createDataFrame([(*row, 7) for row in rows], f"{TURNS}, cost int")
    got = {r[0]: tuple(r[1:]) for r in conversation_repair.repair_report(frame).collect()}
    expected = {k: plain_report(sorted(v, key=lambda x: (x[0] is not None, x[0] or 0))) for k, v in conversations.items()}
    assert got == expected


def test_repairs_equal_a_search_over_all_edits(spark):
    dice = random.Random(4)
    rows = []
    for conv_id in range(600):
        number = dice.choice((0, -3, 10**9))
        for _ in range(dice.randint(1, 9)):
            number += dice.choice((1, 1, 1, 2, 5))
            rows.append((conv_id, number, dice.choice(("system", "user", "user", "assistant", "assistant", "User", None)), dice.choice(("One.", "Two!  \n", "Three", "", " \t", None, "Four?", "5. "))))
    check(spark, rows)


def test_repeated_turns_and_turns_without_numbers(spark):
    check(spark, [
        (1, None, "user", "Hello."), (1, 0, "assistant", "Hello."), (1, 0, "assistant", "Hello."), (1, 4, "user", "More?"),
        (2, None, "system", "Be brief."), (3, 5, "", ""), (None, 1, "user", "Nobody's."), (None, 2, "assistant", "Yes."), (4, 1, "assistant", "."),
    ])


def test_long_conversation_spans_many_batches(spark):
    dice = random.Random(5)
    roles = ("user", "assistant", "system")
    rows = [(conv_id, i, dice.choice(roles), f"{i} {dice.choice(('.', ''))}") for conv_id, n in ((1, 3), (2, 4000), (3, 2), (4, 130)) for i in range(n)]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        frame = spark.createDataFrame(rows, TURNS)
        edits = conversation_repair.repair_conversations(frame).collect()
        check(spark, [r for r in rows if r[0] != 2])
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    roles_left = "".join(e.role[0] for e in edits if e.conv_id == 2 and e.edit != "D")
    assert re.fullmatch("s?(ua)+", roles_left) and sum(e.edit != "I" for e in edits) == len(rows)
    assert [e.turn for e in edits if e.conv_id == 2 and e.edit != "I"] == list(range(4000))
    whole = {r.conv_id: r.audit for r in conversation_repair.repair_report(frame).collect()}
    assert whole[2] == "".join(e.edit for e in edits if e.conv_id == 2)


def test_edits_show_what_changed(spark):
    turns = spark.createDataFrame([(1, 1, "user", "Hi."), (1, 2, "user", "Still there?"), (1, 3, "assistant", ""), (1, 4, "assistant", "Yes.")], TURNS)
    got = [(r.turn, r.old_role, r.edit, r.fault, r.cost, r.role, r.text) for r in conversation_repair.repair_conversations(turns).collect()]
    assert got == [
        (1, "user", "K", None, 0, "user", "Hi."), (None, None, "I", None, 3, "assistant", ""), (2, "user", "K", None, 0, "user", "Still there?"),
        (3, "assistant", "D", "blank", 4, None, None), (4, "assistant", "K", None, 0, "assistant", "Yes.")]
    assert conversation_repair.repair_report(turns.limit(0)).collect() == []
