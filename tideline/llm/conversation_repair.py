"""The cheapest edits that turn damaged conversations into proper ones.

A proper conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  Turns can be kept, given another role, deleted or inserted.  The cheapest
way is found from left to right (Viterbi): for each role that the repaired conversation can
end with so far, one survivor is kept, the cheapest list of edits leading there.

Survivors share their early edits, so these are held once, as a tree of steps that point back
and count what still points to them.  When a survivor dies its steps go, up to the next fork,
and as soon as all survivors come from one step, the edits up to it are final and leave
memory.  A task thus reads conversations as a stream, however long, and holds undecided turns only.

Of equally cheap lists the alphabetically first wins.  No list is the beginning of another with
as many turns behind it, so their order never changes once they differ; each survivor's rank
in that order stands for the comparison of their complete undecided lists.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tideline.llm.storage import stored
from tideline.llm.texts import ROWS_AT_ONCE

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SPACE = " \t\n\v\f\r"

EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = {EMPTY: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
ENDS_WITH = {"user": USER, "assistant": ASSISTANT}
# What going on from the first state costs more, at most, than going on from the second: turns
# to insert first, and a system turn to delete that only an empty conversation can keep.
MORE_FROM = {
    (EMPTY, SYSTEM): 0, (EMPTY, USER): INSERT, (EMPTY, ASSISTANT): 0,
    (SYSTEM, EMPTY): 2 * INSERT, (SYSTEM, USER): INSERT, (SYSTEM, ASSISTANT): 2 * INSERT,
    (USER, EMPTY): INSERT + DELETE, (USER, SYSTEM): INSERT, (USER, ASSISTANT): INSERT,
    (ASSISTANT, EMPTY): DELETE, (ASSISTANT, SYSTEM): 0, (ASSISTANT, USER): INSERT,
}


class Turn:
    """A turn as it came, and its first fault, if any."""

    __slots__ = ("fault", "number", "role", "text")

    def __init__(self, number: int | None, role: str, text: str, repeated: bool):
        self.number, self.role, self.text = number, role, text
        end = text.rstrip(SPACE)[-1:]
        self.fault = "blank" if not end else "duplicate" if repeated else None if end in ".!?" else "truncated"


class Step:
    """What was done up to and with one turn: roles inserted before it, then the edit of the turn."""

    __slots__ = ("before", "edit", "inserted", "later", "role", "surviving", "turn")

    def __init__(self, before: Step | None, inserted: tuple[str, ...], edit: str, role: str | None, turn: Turn | None):
        self.before, self.inserted, self.edit, self.role, self.turn = before, inserted, edit, role, turn
        self.later: list[Step] = []
        self.surviving = False
        if before:
            before.later.append(self)

    def release(self) -> None:
        """Drop a former survivor and all steps that only it needed."""
        self.surviving = False
        step = self
        while step.before and not step.later and not step.surviving:
            step.before.later.remove(step)
            step = step.before

    def edits(self) -> Iterator[tuple]:
        """(edit, cost, role now, turn) of this step."""
        for role in self.inserted:
            yield "insert", INSERT, role, None
        if self.turn:
            cost = {"keep": 0, "rerole": REROLE, "delete": DELETE}[self.edit]
            late = TRUNCATED if self.turn.fault == "truncated" and self.edit != "delete" else 0
            yield self.edit, cost + late, self.role, self.turn


def _inserted(state: int) -> Iterator[tuple[int, tuple[str, ...]]]:
    """The states reached by inserting no turn, one or two."""
    roles: tuple[str, ...] = ()
    yield state, roles
    for _ in range(2):
        roles += (NEXT_ROLE[state],)
        state = ENDS_WITH[roles[-1]]
        yield state, roles


INSERTIONS = {state: list(_inserted(state)) for state in range(4)}


def _choices(state: int, turn: Turn) -> Iterator[tuple[int, int, str, str | None]]:
    """(state after, cost, edit, role) of everything that can be done with a turn."""
    yield state, DELETE, "delete", None
    if turn.fault in ("blank", "duplicate"):
        return
    late, role = TRUNCATED * (turn.fault == "truncated"), NEXT_ROLE[state]
    yield ENDS_WITH[role], REROLE + late, "rerole", role
    if turn.role[:1] == role[0]:
        yield ENDS_WITH[role], late, "keep", turn.role
    elif turn.role[:1] == "s" and state == EMPTY:
        yield SYSTEM, late, "keep", turn.role


def repair(turns: Iterable[Turn]) -> Iterator[tuple]:
    """The edits of one conversation in order, each as soon as it is certain."""
    root = Step(None, (), "", None, None)
    root.surviving = True
    survivors = {EMPTY: (0, 0, root)}  # state: cost, rank, last step
    for turn in turns:
        best: dict[int, tuple] = {}
        for state, (cost, rank, step) in survivors.items():
            for reached, roles in INSERTIONS[state]:
                for after, more, edit, role in _choices(reached, turn):
                    found = (cost + INSERT * len(roles) + more, rank, "I" * len(roles) + edit[0].upper(), roles, edit, role, step)
                    if after not in best or found[:3] < best[after][:3]:
                        best[after] = found
        alive = [s for s in best if not any(
            t != s and best[t][0] + MORE_FROM[t, s] < best[s][0] for t in best)]
        alive.sort(key=lambda s: best[s][1:3])
        former = [step for _, _, step in survivors.values()]
        survivors = {}
        for rank, state in enumerate(alive):
            cost, _, _, roles, edit, role, before = best[state]
            survivors[state] = cost, rank, Step(before, roles, edit, role, turn)
            survivors[state][2].surviving = True
        for step in former:
            step.release()
        while len(root.later) == 1 and not root.surviving:
            root = root.later[0]
            root.before = None
            yield from root.edits()
    ends = [(cost + INSERT * len(roles), rank, roles, step) for state, (cost, rank, step) in survivors.items()
            for reached, roles in INSERTIONS[state] if reached in (EMPTY, ASSISTANT)]
    _, _, roles, step = min(ends, key=lambda e: e[:2])
    path = [Step(None, roles, "", None, None)]
    while step is not root:
        path.append(step)
        step = step.before
    for step in reversed(path):
        yield from step.edits()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, ROWS_AT_ONCE).columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _repair_all(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def turns(rows: Iterator[tuple]) -> Iterator[Turn]:
        last = None
        for _, number, role, text, repeated in rows:
            yield Turn(number, role, text, repeated or (number, role, text) == last)
            last = number, role, text

    def edits() -> Iterator[tuple]:
        for conversation, rows in groupby(_rows(batches), key=lambda r: r[0]):
            for n, (edit, cost, role, turn) in enumerate(repair(turns(rows))):
                yield (conversation, n, edit, cost, role, turn.text if turn else "",
                       *((turn.number, turn.role, turn.fault) if turn else (None, None, None)))

    return _batches(edits(), schema)


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The edits that repair each conversation, one row each; leave out `delete` for the result.

    Columns: the conversation, edit_no (from 0), edit (keep, rerole, delete or insert), cost,
    role (after the edit, null if deleted), text, and of the turn as it came turn, old_role and
    fault (blank, duplicate, truncated or null); these are null for inserted turns, whose text is empty.

    Turns are taken by number, nulls first, equal ones by role and text.  Null roles and texts are
    empty, a null conversation is one.  A turn is blank if it has only white space, duplicate if
    its role and text stood in an earlier turn, truncated if it doesn't end with . ! or ?.  A turn whose
    role doesn't start with s, u or a can't be kept as it is.  The rows
    of a conversation lie in one partition, in order.  An empty table gives no rows.
    """
    rows = turns.select(F.col(conversation).alias("_conversation"), F.col(turn).cast("bigint").alias("_turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("_role"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    # where the same words come first is counted over all tasks, so no task holds a conversation's texts
    at = F.coalesce("_turn", F.lit(-(1 << 63)))
    same = rows.groupBy("_conversation", "_role", F.sha2("_text", 256).alias("_digest")).agg(
        F.min(at).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    same = stored(same, "repeated-turns").select(*[F.col(c).alias(f"{c}_same") for c in same.columns])
    marked = rows.join(same, F.col("_conversation").eqNullSafe(F.col("_conversation_same")) &
                       (F.col("_role") == F.col("_role_same")) & (F.sha2("_text", 256) == F.col("_digest_same")), "left")
    ordered = marked.select("_conversation", "_turn", "_role", "_text", F.coalesce(at > F.col("_first_same"), F.lit(False)).alias("_repeated")) \
        .repartition("_conversation").sortWithinPartitions("_conversation", "_turn", "_role", "_text")
    kind = rows.schema["_conversation"].dataType.simpleString()
    empty = turns.sparkSession.createDataFrame([], f"""`{conversation}` {kind}, edit_no bigint, edit string, cost bigint,
        role string, text string, turn bigint, old_role string, fault string""")
    return ordered.mapInArrow(partial(_repair_all, schema=to_arrow_schema(empty.schema)), empty.schema)


def _report(edits: Iterator[tuple]) -> tuple:
    audit, spent, illegal, turns, lowest, highest = [], 0, 0, 0, None, None
    faults = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
    digest, joined, former = hashlib.sha256(), b"", None
    for _, _, edit, cost, role, text, turn, old_role, fault in edits:
        audit.append(edit[0].upper())
        spent += cost
        if edit != "insert":
            faults[fault] += 1
            if former is not None:
                illegal += former + old_role[:1] not in ("su", "ua", "au")
            former = old_role[:1]
            if turn is not None and turn != highest:
                turns, lowest, highest = turns + 1, turn if lowest is None else lowest, turn
        if edit != "delete":
            digest.update(joined + f"{role}:{text}".encode())
            joined = b"\n"
    gaps = 0 if lowest is None else highest - lowest + 1 - turns
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, spent, "".join(audit), digest.hexdigest()


def _report_all(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    return _batches(((conversation, *_report(edits)) for conversation, edits in
                     groupby(_rows(batches), key=lambda r: r[0])), schema)


def repair_reports(turns: DataFrame, conversation: str = "conv_id", **columns: str) -> DataFrame:
    """One row per conversation: its faults, the cost and first letters of its edits, and a checksum of the result.

    Columns: the conversation, gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated, illegal (neighbours whose roles can't follow each other), cost, audit
    and repaired_sha256 (of `role:text` of the repaired turns, one per line).  See repair_conversations.
    """
    edits = repair_conversations(turns, conversation, **columns)
    kind = edits.schema[conversation].dataType.simpleString()
    empty = turns.sparkSession.createDataFrame([], f"""`{conversation}` {kind}, gaps bigint, blank bigint, duplicate bigint,
        truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string""")
    return edits.mapInArrow(partial(_report_all, schema=to_arrow_schema(empty.schema)), empty.schema)
