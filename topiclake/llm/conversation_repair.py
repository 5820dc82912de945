"""Repairs damaged conversations with the cheapest edits, and says which edits they were.

A repaired conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant; it may also be empty.  Each turn
is kept, given another role, or deleted, and empty turns may be inserted.  Blank
and repeated turns must go; keeping a truncated turn has its price.

The edits of a conversation are written as one letter each, its *audit*.  Costs
to the end are found by dynamic programming from the last turn back.  Edits that
cost no more than the cheapest are the arcs of a graph, and its nodes are ranked
by the first 1, 2, 4, 8, ... letters of the audits that begin there, each round
by two ranks of the round before.  The ranks decide between equal costs, and the
same doubled pointers mark the path from the start.

Audits are found from a few bytes a turn, so only those of one conversation have
to fit in a task.  Texts are streamed, one turn at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.llm.staging import Staging

BLANKS = " \t\n\x0b\x0c\r"

#: Edits in the order of their letters: Delete, Insert, Keep, Rerole.
LETTERS = np.frombuffer(b"DIKR", np.uint8)
DELETE, INSERT, KEEP, REROLE = range(4)
INSERT_COST, DELETE_COST, REROLE_COST, TRUNCATED_COST = 5, 2, 1, 5
NEVER = 1 << 40

# States: nothing yet, then after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that may follow each state, besides a system turn at the start.
EXPECTED = np.array([USER, USER, ASSISTANT, USER])
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
ROLE_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

PLAN = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _state_after(state: int, role: np.ndarray) -> np.ndarray:
    """Whether a turn of each role may follow the state."""
    return (role == EXPECTED[state]) | ((state == START) & (role == SYSTEM))


def _costs(role: np.ndarray, must_go: np.ndarray, truncated: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least cost to the end from every node, and cost and target of its four edits.

    A conversation of n turns has n + 1 columns of four nodes, one per state.
    All conversations advance together, from their last column to their first.
    """
    columns = int(sizes.sum()) + len(sizes)
    last = np.cumsum(sizes + 1) - 1
    row_of = np.arange(columns) - np.repeat(np.arange(len(sizes)), sizes + 1)
    cost = np.full((columns, 4), NEVER)
    via = np.full((columns, 4, 4), NEVER)
    target = np.zeros((columns, 4, 4), np.int64)
    target[:, :, INSERT] = np.arange(columns)[:, None] * 4 + EXPECTED
    longest_first = np.argsort(-sizes, kind="stable")
    lengths = -sizes[longest_first]
    for back in range(int(sizes.max()) + 1):
        at = last[longest_first[: np.searchsorted(lengths, -back, side="right")]] - back
        if back == 0:
            own = np.full((len(at), 4), NEVER)
            own[:, [START, ASSISTANT]] = 0
        else:
            row = row_of[at]
            after, extra = cost[at + 1], TRUNCATED_COST * truncated[row]
            for state in range(4):
                kept = _state_after(state, role[row]) & ~must_go[row]
                kept_to = np.where(kept, role[row], state)
                via[at, state, DELETE] = DELETE_COST + after[:, state]
                via[at, state, KEEP] = np.where(kept, extra + after[np.arange(len(at)), kept_to], NEVER)
                via[at, state, REROLE] = np.where(must_go[row], NEVER, REROLE_COST + extra + after[:, EXPECTED[state]])
                target[at, state, DELETE] = (at + 1) * 4 + state
                target[at, state, KEEP] = (at + 1) * 4 + kept_to
                target[at, state, REROLE] = (at + 1) * 4 + EXPECTED[state]
            own = via[at].min(axis=2)
        user = np.minimum(own[:, USER], INSERT_COST + own[:, ASSISTANT])
        assistant = np.minimum(own[:, ASSISTANT], INSERT_COST + own[:, USER])
        best = np.stack([np.minimum(own[:, START], INSERT_COST + user), np.minimum(own[:, SYSTEM], INSERT_COST + user), user, assistant], axis=1)
        cost[at] = best
        via[at, :, INSERT] = INSERT_COST + best[:, EXPECTED]
    return cost.ravel(), via.reshape(-1, 4), target.reshape(-1, 4)


def _audits(role: np.ndarray, must_go: np.ndarray, truncated: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Cost and least audit of every conversation."""
    cost, via, target = _costs(role, must_go, truncated, sizes)
    end = len(cost)
    optimal = (via == cost[:, None]) & (cost[:, None] < NEVER)
    # Where an audit begins is known by its first letter; the end ranks before all letters.
    first = np.where(optimal.any(axis=1), optimal.argmax(axis=1), -1)
    rank = np.append(first + 1, 0)
    pointer = np.append(np.where(first >= 0, target[np.arange(end), first], end), end)
    pointers = []
    while True:
        pointers.append(pointer)
        if (pointer == end).all():
            break
        _, rank = np.unique(rank * (end + 5) + rank[pointer], return_inverse=True)
        pointer = pointer[pointer]
    # Of a node's optimal edits, take the one whose letter and following audit rank least.
    order = np.where(optimal, np.arange(4) * (end + 5) + rank[np.where(optimal, target, end)], np.iinfo(np.int64).max)
    edit = order.argmin(axis=1)

    starts = (np.cumsum(sizes + 1) - sizes - 1) * 4 + START
    on_path = np.zeros(end + 1, bool)
    on_path[starts] = True
    for pointer in pointers:
        on_path[pointer[on_path]] = True
    nodes = np.flatnonzero(on_path[:end])
    nodes = nodes[optimal[nodes].any(axis=1)]
    nodes = nodes[np.lexsort((-cost[nodes], nodes // 4))]  # each insertion in a column lowers the cost to go
    letters = LETTERS[edit[nodes]].tobytes().decode()
    bounds = np.searchsorted(nodes // 4, np.append(starts // 4, end // 4))
    return cost[starts], [letters[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that end where the first column, the conversation, changes."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        ends = pc.run_end_encode(batch.column(0)).run_ends.to_pylist()
        if waiting and waiting[-1].column(0)[-1].as_py() != batch.column(0)[0].as_py():
            yield pa.Table.from_batches(waiting)
            waiting = []
        if len(ends) > 1:
            yield pa.Table.from_batches([*waiting, batch.slice(0, ends[-2])])
            waiting, batch = [], batch.slice(ends[-2])
        waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults, cost and audit of each conversation from (id, turn, initial, blank, cut, digest) in order."""
    for table in _whole_conversations(batches):
        table = table.combine_chunks()
        ends = np.array(pc.run_end_encode(table[0].combine_chunks()).run_ends)
        starts = np.concatenate([[0], ends[:-1]])
        talk = np.repeat(np.arange(len(ends)), ends - starts)
        per_talk = lambda marks: np.add.reduceat(marks.astype(np.int64), starts)
        role = np.array([ROLE_INITIALS.get(initial, -1) for initial in table["initial"].to_pylist()])
        blank = table["blank"].to_numpy()
        said = table["digest"].combine_chunks().dictionary_encode().indices.to_numpy()
        repeated = np.ones(len(role), bool)
        repeated[np.unique(talk * (len(role) + 1) + said, return_index=True)[1]] = False
        repeated &= ~blank
        truncated = table["cut"].to_numpy() & ~blank & ~repeated

        inside = talk[1:] == talk[:-1]
        before, after = role[:-1], role[1:]
        in_order = ((before == SYSTEM) | (before == ASSISTANT)) & (after == USER) | (before == USER) & (after == ASSISTANT)
        illegal = np.append(inside & ~in_order, False)

        known = table["turn"].is_valid().to_numpy()
        turn = table["turn"].fill_null(0).to_numpy()
        new_turn = known & np.append(True, ~(inside & known[:-1] & (turn[1:] == turn[:-1])))
        lowest = np.minimum.reduceat(np.where(known, turn, np.iinfo(np.int64).max), starts)
        highest = np.maximum.reduceat(np.where(known, turn, np.iinfo(np.int64).min), starts)
        gaps = np.where(per_talk(known) > 0, highest - lowest + 1 - per_talk(new_turn), 0)

        cost, audits = _audits(role, blank | repeated, truncated, ends - starts)
        counts = [gaps, *map(per_talk, (blank, repeated, truncated, illegal)), cost]
        ids = table[0].combine_chunks().take(pa.array(starts))
        yield pa.RecordBatch.from_arrays([ids, *map(pa.array, counts), pa.array(audits, pa.string())], ["id", *(c.split()[0] for c in PLAN.split(", "))])


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write the repaired turns; each conversation's audit comes before its turns."""
    audit, place, at, state = "", 0, 0, START
    for batch in batches:
        out: list[tuple] = []

        def write(talk: object, role: int, name: str, text: str, letter: str) -> None:
            nonlocal place, state
            out.append((talk, place, name, text, letter))
            place, state = place + 1, role

        def insert(talk: object) -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                role = int(EXPECTED[state])
                write(talk, role, ROLE_NAMES[role], "", "I")
                at += 1

        for talk, edits, name, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            if edits is not None:
                audit, place, at, state = edits, 0, 0, START
            else:
                letter, at = audit[at], at + 1
                if letter == "K":
                    write(talk, ROLE_INITIALS[name[0]], name, text, letter)
                elif letter == "R":
                    role = int(EXPECTED[state])
                    write(talk, role, ROLE_NAMES[role], text, letter)
            insert(talk)
        columns = list(zip(*out, strict=True)) if out else [[]] * 5
        types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["id", "place", "role", "text", "edit"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of ``role:text`` of each conversation's turns, joined by line feeds."""
    talk, digest = None, None
    for batch in batches:
        done = []
        for one, place, role, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            if place == 0:
                if digest:
                    done.append((talk, digest.hexdigest()))
                talk, digest = one, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield _digests(done, batch.schema.field(0).type)
        kind = batch.schema.field(0).type
    if digest:
        yield _digests([(talk, digest.hexdigest())], kind)


def _digests(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], ["id", "sha256"])


class Repair:
    """Plans the repair of all conversations in ``turns``.

    ``plans`` has one row per conversation: id, ``gaps`` (turn numbers missing
    between its first and last), the turns that are ``blank``, ``duplicate`` (role
    and text seen before) or ``truncated`` (not ending in ``.``, ``!`` or ``?``),
    each counted once by its first fault, ``illegal`` (neighbours whose roles may
    not follow each other), and ``cost`` and ``audit`` of the cheapest repair; of
    equally cheap ones, the audit that sorts first.

    Turns are taken in order of their number, nulls first, equal numbers by the
    role's first letter and then by a digest of role and text.  A null role or text is empty, and a
    null id is a conversation of its own.  Other columns are ignored.
    """

    def __init__(self, turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"):
        text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
        self.id_column, self.staging = id_column, Staging(turns.sparkSession, "conversation-repair")
        self.turns = turns.select(
            F.col(id_column).alias("id"), F.col(turn_column).cast("bigint").alias("turn"), text(role_column).alias("role"), text(text_column).alias("text")
        ).withColumn("digest", F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text").cast("binary"), 256))
        ending = F.rtrim(F.col("text"), F.lit(BLANKS))
        codes = self.turns.select(
            "id", "turn", F.substring("role", 1, 1).alias("initial"), (ending == "").alias("blank"), (~F.right(ending, F.lit(1)).isin(*".!?")).alias("cut"), "digest"
        )
        dealt = codes.repartition("id").sortWithinPartitions("id", "turn", "initial", "digest")
        self._id_type = turns.schema[id_column].dataType.simpleString()
        self._plans = self.staging.keep(dealt.mapInArrow(_plan, f"id {self._id_type}, {PLAN}"))
        self.plans = self._plans.withColumnRenamed("id", id_column)

    def _repaired(self) -> DataFrame:
        none = F.lit(None)
        heads = self._plans.select("id", "audit", none.cast("string").alias("role"), none.cast("string").alias("text"), none.cast("bigint").alias("turn"), F.lit("").alias("digest"))
        rows = self.turns.select("id", none.cast("string").alias("audit"), "role", "text", "turn", "digest")
        order = [F.col("id"), F.col("audit").isNull(), F.col("turn"), F.substring("role", 1, 1), F.col("digest")]
        dealt = heads.unionByName(rows).repartition("id").sortWithinPartitions(*order)
        return dealt.mapInArrow(_apply, f"id {self._id_type}, place bigint, role string, text string, edit string")

    def repaired(self) -> DataFrame:
        """The repaired turns: id, ``place`` (from 0), role, text, and ``edit``, the letter that made the turn."""
        return self._repaired().withColumnRenamed("id", self.id_column)

    def digests(self) -> DataFrame:
        """id and ``sha256`` of the repaired ``role:text`` lines of each conversation that still has turns."""
        return self._repaired().mapInArrow(_digest, f"id {self._id_type}, sha256 string").withColumnRenamed("id", self.id_column)
