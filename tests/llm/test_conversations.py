"""Conversation repair against all edits tried in turn, on chats made up for the tests."""

from __future__ import annotations

import hashlib
import random

from wardflow.llm import conversations

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def every_edit(turns, text="", cost=0, last="", inserted=0):
    """All ways (cost, letters) to edit turns, given as (role initial, fault), into an allowed order."""
    if not turns and last in ("", "a"):
        yield cost, text
    if inserted < 2:
        for role in set("ua") & set(FOLLOWS[last]):
            yield from every_edit(turns, text + "I", cost + 5, role, inserted + 1)
    if turns:
        (role, fault), rest = turns[0], turns[1:]
        yield from every_edit(rest, text + "D", cost + 2, last)
        if fault not in (conversations.BLANK, conversations.DUPLICATE):
            cost += 5 * (fault == conversations.TRUNCATED)
            if role in FOLLOWS[last]:
                yield from every_edit(rest, text + "K", cost, role)
            for other in set("ua") & set(FOLLOWS[last]):
                yield from every_edit(rest, text + "R", cost + 1, other)


def test_cheapest_edits():
    draw = random.Random(2)
    for _ in range(300):
        turns = [(draw.choice("xsuaua"), draw.choice([0, 0, 0, 1, 2, 3])) for _ in range(draw.randint(0, 5))]
        coded = bytes(4 * conversations.ROLES.get(r, 0) + f for r, f in turns)
        assert conversations.cheapest_edits(coded) == min(every_edit(turns))


def test_long_conversation_in_pieces():
    turns = bytes([8, 12] * 5000)
    assert conversations.cheapest_edits(turns) == (0, "K" * 10000)
    assert conversations.cheapest_edits(turns + bytes([8])) == (2, "K" * 10000 + "D")


def test_report_and_edits(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Yes?"),
            (2, 0, "assistant", "Hello."), (2, None, "user", " \t"), (2, 1, "assistant", "Fine!"),
            (3, 5, None, None), (None, 0, "user", "Who?"), (None, 1, "tool", "Me.")]
    turns = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn long, role string, text string, place string")
    found = {r.conv_id: r for r in conversations.report(turns.repartition(4)).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found[1][1:] == (2, 0, 1, 0, 1, 2, "KKDK", digest("system:Be kind.", "user:Hi.", "assistant:Yes?"))
    assert found[2][1:] == (0, 1, 0, 0, 1, 3, "DRK", digest("user:Hello.", "assistant:Fine!"))
    assert found[3][1:] == (0, 1, 0, 0, 0, 2, "D", digest())
    assert found[None][1:] == (0, 0, 0, 0, 1, 1, "KR", digest("user:Who?", "assistant:Me."))
    edits = conversations.edits(turns).where("conv_id = 2").orderBy("place").collect()
    assert [(e.edit, e.role, e.text) for e in edits] == [("D", None, None), ("R", "user", "Hello."), ("K", "assistant", "Fine!")]
    assert conversations.report(turns.limit(0)).count() == 0


def test_conversation_over_many_batches(spark):
    lines = [(7, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(400)] + [(8, 0, "user", "Bye"), (9, 1, "user", "Left.")]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        found = {r.conv_id: r for r in conversations.report(spark.createDataFrame(lines, "conv_id long, turn long, role string, text string")).collect()}
    finally:
        spark.conf.set(size, before)
    text = "\n".join(f"{role}:{text}" for c, _, role, text in lines if c == 7)
    assert (found[7].audit, found[7].repaired_sha256) == ("K" * 400, hashlib.sha256(text.encode()).hexdigest())
    assert (found[8].truncated, found[8].audit, found[9].audit) == (1, "D", "D")
