"""Repairing damaged conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. A turn can be kept, given another role or deleted, and an empty turn can be inserted
anywhere. Blank turns and those that say again what an earlier turn of that role said must be deleted; a
turn that breaks off costs extra unless it is deleted.

Each place between two turns, with the role that came last in the repaired part, is a node, and each edit an
arc to another node. A dynamic program from the end finds every node's lowest cost, which leaves the arcs
that lie on a cheapest repair. Of several cheapest repairs, the one whose audit comes first counts, the
audit being the edits' initials. It is found by prefix doubling: nodes are ranked by the first letter of
their audits, then by the first two, four, eight letters, as the ranks of a node and of the one that its
pointer leads to give its rank for twice the length. Doubled pointers then spell out the audits, once for
all conversations whose start has the same rank.

Turns are dealt out by conversation and stream through a worker twice: first without their text, to find the
repair, then with it, to carry the repair out. A worker keeps the texts of one batch and a few numbers for
each turn of the conversations that it is at, so one very long conversation does not fill its memory.

Turns come in the order of their numbers, those without one first; different turns with the same number
come in a fixed order. Null roles and texts are taken as empty. Roles are told by their first letter, case
sensitive. Repeated rows are repeated turns. Other columns are ignored, an empty table gives an empty one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
#: What may have come last in a repaired conversation: nothing, a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where inserting a turn, or giving a turn the role that is due, leads from each of these.
DUE = np.array([USER, USER, ASSISTANT, USER])
NOWHERE = -1
#: Where keeping a turn leads, by its role (system, user, assistant, other) and what came last.
KEPT = np.array([[SYSTEM, NOWHERE, NOWHERE, NOWHERE], [USER, USER, NOWHERE, USER], [NOWHERE, NOWHERE, ASSISTANT, NOWHERE], [NOWHERE] * 4])
RIGHT_END = [START, ASSISTANT]
DELETE, INSERT, KEEP, REROLE = b"DIKR"
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
LETTERS = np.array([DELETE, INSERT, KEEP, REROLE])
COST_OF = np.zeros(128, np.int64)
COST_OF[list(COSTS)] = list(COSTS.values())
NEVER = 1 << 40
ROLES = [None, "system", "user", "assistant"]
#: Initials of roles that may follow each other.
LEGAL = ("su", "ua", "au")
FAULTS = [None, "blank", "duplicate", "truncated"]
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
#: Stands for a missing conv_id, which is a conversation of its own.
NO_ID = -(1 << 63)


def cheapest_arcs(role: np.ndarray, gone: np.ndarray, extra: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node, the first letter among its cheapest edits (0 at an end) and the node it leads to.

    ``role``, ``gone`` (must be deleted) and ``extra`` (cost of not deleting) describe the turns, ``at``
    the conversations' offsets among them. Before turn i of conversation c lie nodes 4 * (i + c) to 4 * (i + c) + 3.
    """
    size = np.diff(at)
    places = at[-1] + len(size)
    letter, target = np.zeros((places, 4), np.uint8), np.arange(4 * places).reshape(-1, 4)
    order = np.argsort(-size, kind="stable")
    longest_first = -size[order]
    after = np.full((len(size), 4), NEVER)
    after[:, RIGHT_END] = 0
    for step in range(int(size.max(initial=0)) + 1):
        some = order[: np.searchsorted(longest_first, -step, "right")]  # conversations with a place so far from their end
        place = at[some + 1] - step + some
        after = after[: len(some)]
        costs = np.full((4, len(some), 4), NEVER)
        leads = np.zeros((4, len(some), 4), np.int64)
        if step:
            turn = at[some + 1] - step
            kept, base = KEPT[role[turn]], 4 * (place[:, None] + 1)
            rows = np.arange(len(some))[:, None]
            spared = np.where(gone[turn], NEVER, extra[turn])[:, None]
            costs[0], leads[0] = after + COSTS[DELETE], base + np.arange(4)
            costs[2], leads[2] = np.where(kept == NOWHERE, NEVER, after[rows, kept] + COSTS[KEEP] + spared), base + kept
            costs[3], leads[3] = after[:, DUE] + COSTS[REROLE] + spared, base + DUE
            best = costs.min(0)
        else:
            best = after
        for _ in range(2):  # a third insertion in a row would lead back to where the first one led
            best = np.minimum(best, best[:, DUE] + COSTS[INSERT])
        costs[1], leads[1] = best[:, DUE] + COSTS[INSERT], 4 * place[:, None] + DUE
        first = (costs == best).argmax(0)  # letters are in alphabetical order
        ends = (best == 0) & (step == 0)
        letter[place] = np.where(ends, 0, LETTERS[first])
        target[place] = np.where(ends, target[place], np.take_along_axis(leads, first[None], 0)[0])
        after = np.minimum(best, NEVER)
    return letter.ravel(), target.ravel()


def first_audits(letter: np.ndarray, target: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The audits that begin at some nodes, one after another, and their offsets."""
    rank, jumps = letter.astype(np.int64), [target]
    while letter[jumps[-1][starts]].any():
        pairs = rank * (rank.max() + 1) + rank[jumps[-1]]
        rank = np.unique(pairs, return_inverse=True)[1]
        jumps.append(jumps[-1][jumps[-1]])
    # Equal ranks mean equal audits, so each is spelled out once.
    _, one, same = np.unique(rank[starts], return_index=True, return_inverse=True)
    nodes, owner = starts[one], np.arange(len(one))
    for jump in reversed(jumps):
        nodes, owner = np.stack((nodes, jump[nodes]), 1).ravel(), np.repeat(owner, 2)
        nodes, owner = nodes[letter[nodes] > 0], owner[letter[nodes] > 0]
    at = np.searchsorted(owner, np.arange(len(one) + 1))
    size = np.diff(at)[same]
    ends = np.concatenate(([0], np.cumsum(size)))
    return letter[nodes][np.repeat(at[same] - ends[:-1], size) + np.arange(ends[-1])], ends


class Repairs:
    """Turns that came without their text, and then the edits for them, until the texts have come too."""

    def __init__(self) -> None:
        self.waiting = pa.table({name: pa.array([], pa.int64()) for name in ("conv_id", "role", "fault", "same")})
        self.edits = {name: np.zeros(0, np.int64) for name in ("turn", "edit", "due", "fault")}

    def plan(self, turns: pa.Table, last_is_whole: bool) -> None:
        """Works out the edits of the conversations that are complete; the last one may not be."""
        turns = pa.concat_tables([self.waiting, turns])
        conversation = turns.column("conv_id").to_numpy()
        whole = len(turns) if last_is_whole or not len(turns) else int(np.searchsorted(conversation, conversation[-1]))
        self.waiting = turns.slice(whole)
        if not whole:
            return
        at = np.concatenate(([0], np.flatnonzero(np.diff(conversation[:whole])) + 1, [whole]))
        own = np.arange(len(at) - 1)
        role, fault, same = (turns.column(c).to_numpy()[:whole] for c in ("role", "fault", "same"))
        owner = np.repeat(own, np.diff(at))
        order = np.lexsort((same, owner))  # stable, so the first of equal turns comes first
        repeats = np.zeros(whole, bool)
        repeats[order[1:]] = (np.diff(same[order]) == 0) & (np.diff(owner[order]) == 0)
        fault = np.where((fault != BLANK) & repeats, DUPLICATE, fault)
        letter, target = cheapest_arcs(role, (fault == BLANK) | (fault == DUPLICATE), np.where(fault == TRUNCATED, TRUNCATED_COST, 0), at)
        edit, ends = first_audits(letter, target, 4 * (at[:-1] + own))
        edit, whose = edit.astype(np.int64), np.repeat(own, np.diff(ends))
        # An inserted turn comes out with the turn after it, or with the last one of its conversation.
        turn = np.minimum(np.cumsum(edit != INSERT) - (edit != INSERT), at[whose + 1] - 1)
        # Roles alternate from the start on, or from a system turn on that was kept.
        stays = edit != DELETE
        place = np.cumsum(stays) - stays
        place -= place[ends[:-1]][whose]
        led = np.zeros(len(own), np.int64)
        led[whose[(edit == KEEP) & (role[turn] == 0)]] = 1
        due = np.where((place + led[whose]) % 2, ASSISTANT, USER)
        new = {"turn": turn + len(self.edits["fault"]), "edit": edit, "due": due, "fault": fault}
        self.edits = {name: np.concatenate((have, new[name])) for name, have in self.edits.items()}

    def carry_out(self, turns: pa.RecordBatch) -> pa.RecordBatch:
        """The edits that go with the next turns, which come with their text."""
        n = turns.num_rows
        high = int(np.searchsorted(self.edits["turn"], n))
        turn, edit, due = (self.edits[name][:high] for name in ("turn", "edit", "due"))
        fault = np.where(edit == INSERT, 0, self.edits["fault"][turn])
        self.edits = {
            "turn": self.edits["turn"][high:] - n, "edit": self.edits["edit"][high:], "due": self.edits["due"][high:], "fault": self.edits["fault"][n:]}
        cost = COST_OF[edit] + np.where((fault == TRUNCATED) & (edit != DELETE), TRUNCATED_COST, 0)
        old = pa.array(turn, mask=edit == INSERT)
        kept_role = turns.column("role").take(pa.array(turn, mask=edit != KEEP))
        due_role = pa.array(ROLES).take(pa.array(due, mask=(edit == KEEP) | (edit == DELETE)))
        kept_text = turns.column("text").take(pa.array(turn, mask=(edit == INSERT) | (edit == DELETE)))
        no_text = pa.array([""]).take(pa.array(np.zeros(high, np.int64), mask=edit != INSERT))
        return pa.RecordBatch.from_arrays(
            [turns.column("conv_id").take(pa.array(turn)), turns.column("turn").take(old), turns.column("role").take(old),
             pa.array(list("DIKR")).take(pa.array(np.searchsorted(LETTERS, edit))),
             pa.array(FAULTS).take(pa.array(fault, mask=fault == 0)), pa.array(cost), pc.coalesce(kept_role, due_role), pc.coalesce(kept_text, no_text)],
            ["conv_id", "turn", "old_role", "edit", "fault", "cost", "role", "text"])


def _repair(batches):
    repairs = Repairs()
    for batch in batches:
        whole = batch.column("whole")
        known = pc.fill_null(batch.column("conv_id"), NO_ID)
        bare = pa.table({"conv_id": known, **{name: batch.column(c).cast(pa.int64()) for name, c in (("role", "initial"), ("fault", "fault"), ("same", "same"))}})
        repairs.plan(bare.filter(pc.invert(whole)), bool(batch.num_rows) and whole[-1].as_py())
        yield repairs.carry_out(batch.filter(whole))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """All edits to conversations (conv_id, turn, role, text), in order within each conversation:
    (conv_id, turn, old_role, edit, fault, cost, role, text).

    edit is K, R, D or I for a turn kept, given another role, deleted or inserted; role and text are those
    after the edit and null where a turn was deleted. fault is blank, duplicate, truncated or null.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    said = F.rtrim("text", F.lit(SPACE))
    fault = F.when(said == "", BLANK).when(~F.substring(said, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(0)
    initial = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2).otherwise(3)
    rows = rows.select("*", fault.alias("fault"), initial.alias("initial"), F.xxhash64("role", "text").alias("same"))
    twice = rows.withColumn("whole", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn("text", F.when(F.col("whole"), F.col("text")))
    dealt = twice.repartition("conv_id").sortWithinPartitions("conv_id", "whole", F.col("turn").asc_nulls_first(), "same")
    return dealt.mapInArrow(_repair, "conv_id long, turn long, old_role string, edit string, fault string, cost long, role string, text string")


class Report:
    """What the edits of one conversation, read in order, add up to."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.audit, self.digest, self.cost, self.illegal = conv_id, bytearray(), hashlib.sha256(), 0, 0
        self.faults = dict.fromkeys(FAULTS[1:], 0)
        self.first_turn = self.last_turn = self.last_role = None
        self.turns, self.empty = 0, True

    def add(self, turn, old_role, edit, fault, cost, role, text) -> None:
        self.audit += edit.encode()
        self.cost += cost
        if edit != "I":
            if self.last_role is not None and self.last_role + old_role[:1] not in LEGAL:
                self.illegal += 1
            self.last_role = old_role[:1]
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn = turn
                self.turns += 1
        if fault:
            self.faults[fault] += 1
        if edit != "D":
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> dict:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost,
                "audit": self.audit.decode(), "repaired_sha256": self.digest.hexdigest()}


REPORT = pa.schema([
    ("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", *FAULTS[1:], "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _report(batches):
    current = None
    for batch in batches:
        done = []
        for conv_id, *edit in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    done.append(current.row())
                current = Report(conv_id)
            current.add(*edit)
        yield pa.RecordBatch.from_pylist(done, REPORT)
    if current is not None:
        yield pa.RecordBatch.from_pylist([current.row()], REPORT)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation (conv_id, turn, role, text): what was wrong with it, what its repair
    cost, and a digest of the repaired turns.

    gaps counts missing turn numbers, illegal the neighbours whose roles may not follow each other.
    """
    fields = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return repair_conversations(turns).mapInArrow(_report, fields)
