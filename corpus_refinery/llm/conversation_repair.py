"""Repair of chat turns: the cheapest edits that give every conversation a legal order of roles.

A legal conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. The edits are: keep a turn (K), give it the role of a user or assistant (R), delete
it (D) and insert an empty turn of a user or assistant (I). Blank turns and repeats must go; every
cut-off turn that stays costs one more.

The edit lattice has a node for each number of turns read and each state of the role order. Two
Dijkstra searches, one from each end, meet in it; once no cheaper or equal crossing can come, the
least audit of all cheapest crossings wins. Long conversations are searched in blocks: costs to the end are
carried back from block to block first, and the searches then follow them forwards.

One hash covers a conversation's whole repaired text, so one task reads it, as a sorted stream. It
holds one letter for each turn, as the audit in the result does, but never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heappop, heappush
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_TURNS = 256
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
ENDS_SENTENCE = r"[.!?][\x20\x09-\x0D]*\z"

# States of the role order: nothing yet, after a system, a user and an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
CUT_OFF_COST = 1
# A turn's letter: initial of its role (o for any other), a capital if cut off; x if it has to go,
# and y if it has to go and equals the turn before it in every column.
INSERTS = [(state, "I", COSTS["I"], after) for state, after in FOLLOWING.items()]


@lru_cache(maxsize=None)
def edits(turn: str) -> list[tuple[int, str, int, int]]:
    """What can be done with a turn: (state before, letter, cost, state after)."""
    out = [(state, "D", COSTS["D"], state) for state in range(4)]
    if turn not in "xy":
        extra = CUT_OFF_COST * turn.isupper()
        keeps = {"s": [(EMPTY, SYSTEM)], "u": [(s, USER) for s in (EMPTY, SYSTEM, ASSISTANT)], "a": [(USER, ASSISTANT)]}
        out += [(a, "K", COSTS["K"] + extra, b) for a, b in keeps.get(turn.lower(), [])]
        out += [(a, "R", COSTS["R"] + extra, b) for a, b in FOLLOWING.items()]
    return out


class Search:
    """Dijkstra's search from one end of a block; ``labels`` has cost and least audit by node."""

    def __init__(self, turns: str, starts: dict[int, int], forward: bool, inserts_at_end: bool) -> None:
        self.turns, self.forward, self.inserts_at_end = turns, forward, inserts_at_end
        at = 0 if forward else len(turns)
        self.labels = {(at, state): (cost, "") for state, cost in starts.items()}
        self.heap: list[tuple[int, int, int]] = []
        for state, cost in starts.items():
            heappush(self.heap, (cost, 0, state))

    def settle(self) -> list[tuple[int, int]]:
        """Settle the nearest node; returns the nodes whose label changed.

        Of equal costs the node with fewer turns read comes first: only keeping a turn is free, so
        all labels that lead to a node at its own cost are final before it.
        """
        cost, read, state = heappop(self.heap)
        at = read if self.forward else len(self.turns) - read
        audit = self.labels[at, state][1]
        steps = [(0, x) for x in INSERTS] if at < len(self.turns) or self.inserts_at_end else []
        if read < len(self.turns):
            steps += [(1, x) for x in edits(self.turns[at if self.forward else at - 1])]
        changed = []
        for moved, (before, letter, price, after) in steps:
            source, target = (before, after) if self.forward else (after, before)
            if source != state:
                continue
            node = (at + moved if self.forward else at - moved, target)
            label = (cost + price, audit + letter if self.forward else letter + audit)
            old = self.labels.get(node)
            if old is None or label < old:
                self.labels[node] = label
                changed.append(node)
                if old is None or label[0] < old[0]:
                    heappush(self.heap, (label[0], read + moved, target))
        return changed

    def nearest(self) -> float:
        """Least cost of an unsettled node."""
        while self.heap:
            cost, read, state = self.heap[0]
            if self.labels[read if self.forward else len(self.turns) - read, state][0] == cost:
                return cost
            heappop(self.heap)
        return float("inf")


@lru_cache(maxsize=100_000)
def cheapest(turns: str, start: int, ends: tuple[tuple[int, int], ...], last: bool) -> tuple[int, str]:
    """Least cost, and its least audit, from ``start`` to any of ``ends`` (state, further cost)."""
    sides = Search(turns, {start: 0}, True, last), Search(turns, dict(ends), False, last)
    best = min((cost for state, cost in ends if not turns and state == start), default=float("inf"))
    while sides[0].nearest() + sides[1].nearest() <= best:
        near, far = sides if sides[0].nearest() <= sides[1].nearest() else sides[::-1]
        for node in near.settle():
            if node in far.labels:
                best = min(best, near.labels[node][0] + far.labels[node][0])
    there, back = sides[0].labels, sides[1].labels
    return best, min(there[x][1] + back[x][1] for x in there.keys() & back.keys() if there[x][0] + back[x][0] == best)


@lru_cache(maxsize=100_000)
def costs_to_end(turns: str, ends: tuple[tuple[int, int], ...], last: bool) -> tuple[tuple[int, int], ...]:
    """The cost from each state before a block to the end of the conversation."""
    search = Search(turns, dict(ends), False, last)
    while search.nearest() < float("inf"):
        search.settle()
    return tuple((state, search.labels[0, state][0]) for state in range(4) if (0, state) in search.labels)


def follow(turns: Iterator[str], audit: str, state: int) -> Iterator[tuple[str, int]]:
    """Each letter of an audit with the state behind it."""
    for letter in audit:
        turn = "" if letter == "I" else next(turns)
        state = next(after for before, edit, _, after in (edits(turn) if turn else INSERTS) if (before, edit) == (state, letter))
        yield letter, state


def repair(turns: str, block: int = BLOCK_TURNS) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation given by its turns' letters."""
    blocks = [turns[k : k + block] for k in range(0, len(turns), block)] or [""]
    ends = [((EMPTY, 0), (ASSISTANT, 0))]
    for k in range(len(blocks) - 1, 0, -1):
        ends.append(costs_to_end(blocks[k], ends[-1], k == len(blocks) - 1))
    cost, audits, state = None, [], EMPTY
    for k, part in enumerate(blocks):
        found, audit = cheapest(part, state, ends.pop(), k == len(blocks) - 1)
        cost = found if cost is None else cost
        audits.append(audit)
        for _, state in follow(iter(part), audit, state):
            pass
    return cost, "".join(audits)


class Conversation:
    """Facts and repaired text of one conversation, built up from its turns in order."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.letters: list[str] = []
        self.illegal = self.distinct_turns = 0
        self.initial = self.first_turn = self.last_turn = self.steps = self.key = None
        self.hash, self.separator = hashlib.sha256(), b""

    def add(self, row: dict) -> None:
        """Take in ``copies`` equal turns."""
        initial, fault = row["role"][:1], row["fault"]
        if self.initial is not None:
            self.illegal += self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.illegal += row["copies"] - 1
        if row["turn"] is not None and row["turn"] != self.last_turn:
            self.distinct_turns += 1
            self.first_turn = row["turn"] if self.first_turn is None else self.first_turn
            self.last_turn = row["turn"]
        if fault:
            self.faults[fault] += 1
        self.faults["blank" if fault == "blank" else "duplicate"] += row["copies"] - 1
        letter = initial if initial in ("s", "u", "a") else "o"
        self.letters.append("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
        self.letters.append("y" * (row["copies"] - 1))

    def solve(self) -> None:
        self.turns = "".join(self.letters)
        self.cost, self.audit = repair(self.turns)
        self.steps = follow(iter(self.turns), self.audit, EMPTY)
        self.place = count()

    def write(self, role: str, text: str) -> None:
        self.hash.update(self.separator + f"{role}:{text}".encode())
        self.separator = b"\n"

    def read(self, row: dict | None) -> None:
        """Take in the text of the next turn, or with None the end, and write what the audit makes of it."""
        key = row and (row["turn"], row["role"], row["digest"])
        if row and key == self.key:
            return  # a copy of the turn before
        self.key = key
        for letter, state in self.steps:
            if letter == "I":
                self.write(NAMES[state], "")
            elif self.turns[next(self.place)] != "y":
                if letter != "D":
                    self.write(row["role"] if letter == "K" else NAMES[state], row["text"])
                return

    def result(self, conv_id: object) -> dict:
        self.read(None)
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.distinct_turns
        return {"conv_id": conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost, "audit": self.audit, "repaired_sha256": self.hash.hexdigest()}


def _repaired(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Repair conversations whose rows follow each other: first the facts on every turn, then the texts."""
    current, known, out = None, None, []
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            for row in batch.slice(k, 256).to_pylist():
                if current is None or row["conv_id"] != known:
                    if current:
                        out.append(current.result(known))
                    current, known = Conversation(), row["conv_id"]
                if row["copies"]:
                    current.add(row)
                else:
                    if current.steps is None:
                        current.solve()
                    current.read(row)
            if len(out) >= 1000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
    if current:
        out.append(current.result(known))
    yield pa.RecordBatch.from_pylist(out, schema)


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation with its faults, its cheapest repair and the repaired text's SHA-256.

    Columns: conv_id, gaps (missing turn numbers), blank, duplicate and truncated turns (the first
    of these that fits counts), illegal (neighbours whose roles cannot follow each other), cost,
    audit (the edits' letters), repaired_sha256 (of the lines ``role:text``).

    Turns follow their number, NULL ones first; equal numbers follow role, then text. A NULL role or
    text reads as one space, so such a text is blank. Rows with a NULL conv_id form one conversation.
    Repeated rows are duplicates. Other columns are ignored. An empty table gives no rows.
    """
    read = turns.select(
        F.col(conv_id).alias("conv_id"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    ).withColumns({"head": F.left("text", F.lit(64)), "digest": F.unhex(F.md5(F.col("text").cast("binary")))})
    fault = F.when(~F.col("text").rlike(WORD_CHARACTER), "blank").when(~F.col("text").rlike(ENDS_SENTENCE), "truncated")
    facts = read.select("conv_id", "turn", "role", "head", "digest", fault.alias("fault")).groupBy("conv_id", "turn", "role", "head", "digest", "fault").agg(F.count("*").alias("copies"))
    # NULL turns come first, so a text's first turn is NULL if any is.
    order = F.struct(F.col("turn").isNotNull(), "turn")
    first = facts.groupBy(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("digest").alias("_digest")).agg(F.min(order).alias("_first"), F.count("*").alias("_turns"))
    again = first.where("_turns > 1")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    later = (F.coalesce("fault", F.lit("")) != "blank") & F.coalesce(order > F.col("_first"), F.lit(False))
    marked = facts.join(again, same, "left").withColumn("fault", F.when(later, "duplicate").otherwise(F.col("fault")))
    columns = ["conv_id", "turn", "role", "head", "digest", "fault", "copies", "text"]
    texts = read.withColumns({"fault": F.lit(None).cast("string"), "copies": F.lit(0).cast("long")}).select(columns)
    rows = marked.withColumn("text", F.lit(None).cast("string")).select(columns).unionAll(texts)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("copies") == 0, "turn", "role", "head", "digest")
    id_field = turns.select(F.col(conv_id).alias("conv_id")).schema.fields[0]
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = f"conv_id {id_field.dataType.simpleString()}, {', '.join(f'{x} long' for x in numbers)}, audit string, repaired_sha256 string"
    return ordered.drop("head").mapInArrow(partial(_repaired, schema=to_arrow_schema(StructType.fromDDL(schema))), schema)
