"""The cheapest repair equals a plain search over all edits, however the conversation is cut."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from corpus_refinery.llm.conversation_repair import repair, repair_conversations


def plain(turns: str) -> tuple[int, str]:
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        steps = [(2, "I", at, "u"), (2, "I", at, "a")]
        if at < len(turns):
            steps.append((3, "D", at + 1, ""))
            if turns[at] not in "xy":
                cut = turns[at].isupper()
                steps += [(cut, "K", at + 1, turns[at].lower()), (2 + cut, "R", at + 1, "u"), (2 + cut, "R", at + 1, "a")]
        for price, letter, place, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + price, audit + letter, place, roles + role))


def test_repair_equals_plain_search():
    choice = random.Random(6)
    for _ in range(800):
        turns = "".join(choice.choices("suaaauuUAxyoO", k=choice.randint(0, 7)))
        assert {repair(turns, block) for block in (256, 1, 2, 3)} == {plain(turns)}


def test_long_conversations_do_not_depend_on_blocks():
    turns = "".join(random.Random(7).choices("uauauaUAsx", k=1500))
    assert repair(turns, 64) == repair(turns, 2000)


def test_odd_conversations(spark):
    # Turns made up for this test.
    rows = [
        (1, 0, "user", "Hi.", 1), (1, 1, "assistant", "Hello.", 1), (1, 4, "user", "Hi.", 1), (1, 5, "assistant", "cut", 1),
        (2, None, None, "x.", 1), (2, None, "user", None, 1),
        (None, 3, "user", "Why?", 1), (None, 3, "user", "Why?", 1), (None, 3, "user", "Why?", 1),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, copies int")
    found = {r["conv_id"]: r for r in repair_conversations(turns).collect()}
    one = found[1]
    assert (one["gaps"], one["duplicate"], one["truncated"], one["illegal"], one["cost"], one["audit"]) == (2, 1, 1, 0, 6, "KKDD")
    assert one["repaired_sha256"] == hashlib.sha256(b"user:Hi.\nassistant:Hello.").hexdigest()
    assert (found[2]["gaps"], found[2]["blank"], found[2]["illegal"], found[2]["audit"]) == (0, 1, 1, "DD")
    assert (found[None]["duplicate"], found[None]["illegal"], found[None]["audit"]) == (2, 2, plain("uyy")[1])
    assert repair_conversations(turns.limit(0)).collect() == []


def test_long_texts_and_many_turns_stream_through_one_task(spark):
    rows = spark.range(6000).selectExpr("1 conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(repeat('word ', 200), id, '.') text")
    found = repair_conversations(rows).first()
    text = "\n".join(f"{('user', 'assistant')[k % 2]}:{'word ' * 200}{k}." for k in range(6000))
    assert (found["cost"], found["audit"]) == (0, "K" * 6000)
    assert found["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
