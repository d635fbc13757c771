"""Repaired conversations against a search through all lists of edits."""

import hashlib
import heapq
import random
import re

from tideline.llm.conversation_repair import Turn, repair, repair_conversations, repair_reports

PROPER, BEGUN = re.compile(r"(s?(ua)+)?"), re.compile(r"(s?(ua)*u?)?")


def cheapest(turns):
    """(cost, first letters of the edits, roles) of the best edits, found by trying all in order of cost."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, audit, done, roles = heapq.heappop(waiting)
        if done == len(turns) and PROPER.fullmatch(roles):
            return cost, audit, roles
        more = [(cost + 5, audit + "I", done, roles + r) for r in "ua"]
        if done < len(turns):
            late = 5 * (turns[done].fault == "truncated")
            more.append((cost + 2, audit + "D", done + 1, roles))
            if turns[done].fault not in ("blank", "duplicate"):
                more += [(cost + late, audit + "K", done + 1, roles + turns[done].role[:1])]
                more += [(cost + late + 1, audit + "R", done + 1, roles + r) for r in "ua"]
        for edit in more:
            if BEGUN.fullmatch(edit[3]):
                heapq.heappush(waiting, edit)


def test_edits_are_the_cheapest():
    rng = random.Random(11)
    for _ in range(1500):
        turns = [Turn(n, rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["yes.", "no!", "well", " \n"]),
                      rng.random() < 0.1) for n in range(rng.randint(0, 6))]
        edits = list(repair(turns))
        assert cheapest(turns) == (sum(cost for _, cost, _, _ in edits), "".join(e[0].upper() for e, *_ in edits),
                                   "".join(role[0] for e, _, role, _ in edits if e != "delete"))


def test_edits_come_as_soon_as_they_are_certain():
    rng, read, done, behind = random.Random(4), 0, 0, 0

    def turns():
        nonlocal read
        for read in range(1, 20_001):
            yield Turn(read, rng.choice(["user", "assistant"]), "yes.", False)

    for edit, *_ in repair(turns()):
        done += edit != "insert"
        behind = max(behind, read - done)
    assert done == 20_000 and behind < 200


def rows(spark, turns):
    return spark.createDataFrame([(*t, "kept out", -1) for t in turns],
                                 "conv_id bigint, turn bigint, role string, text string, fault string, edit_no int")


# Made-up chats with every fault.
CHATS = [
    (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 3, "user", "Hi."), (1, 4, "assistant", "cut o"),
    (2, 0, "system", "Be kind."), (2, 1, "assistant", "Yes?"), (2, 1, "assistant", "Yes?"),
    (3, None, "user", "First."), (3, 5, None, None), (3, 7, "user", "Why?"), (3, 7, "assistant", "So."),
    (None, 0, "user", "x" * 200_000 + "."), (5, None, "", " "),
]


def test_conversations(spark):
    edits = {}
    for r in repair_conversations(rows(spark, CHATS)).orderBy("conv_id", "edit_no").collect():
        edits.setdefault(r.conv_id, []).append((r.edit, r.role, r.fault))
    assert edits[1] == [("keep", "user", None), ("keep", "assistant", None), ("delete", None, "duplicate"), ("delete", None, "truncated")]
    assert edits[2] == [("rerole", "user", None), ("keep", "assistant", None), ("delete", None, "duplicate")]
    assert [e for e, *_ in edits[3]] == ["keep", "delete", "keep", "delete"]
    assert edits[None] == [("delete", None, None)]
    assert edits[5] == [("delete", None, "blank")]


def test_reports(spark):
    reports = {r.conv_id: r for r in repair_reports(rows(spark, CHATS)).collect()}
    one = reports[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (1, 0, 1, 1, 0, 4, "KKDD")
    assert one.repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest()
    assert (reports[3].gaps, reports[3].blank, reports[3].illegal) == (1, 1, 2)
    assert (reports[5].gaps, reports[5].cost) == (0, 2)
    assert repair_reports(rows(spark, [])).collect() == []
