"""Repairing conversations whose messages are blank, repeated, cut off or out of turn.

A repaired conversation may open with a system message and then alternates between user and
assistant, ending with the assistant. Messages can be kept, given another role, deleted or inserted,
each at a cost. The cheapest repair is found as a lightest derivation: an item says what it costs to
finish a conversation from some message on, given whose turn it is, and every edit derives one item
from another. Items leave the agenda cheapest first; as no edit makes an item cheaper, the first
time an item leaves it is final.

Long conversations are repaired in segments, solved for every turn they may start and end with and
then joined. What all ways to go on agree on is given out at once, so memory stays bounded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SEGMENT = 200  # messages repaired together

# What came last: nothing, the system, the user, the assistant. A conversation ends in OPEN or ANSWERED.
OPEN, TOLD, ASKED, ANSWERED = range(4)
NEXT = {(OPEN, "s"): TOLD, (OPEN, "u"): ASKED, (TOLD, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
BEFORE = {now: [(last, initial) for (last, initial), after in NEXT.items() if after == now] for now in range(4)}
ROLES = {"u": "user", "a": "assistant"}

MESSAGE = pa.struct([(name, pa.string()) for name in ("edit", "role", "text")])
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT = pa.struct([*((name, pa.int64()) for name in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def lightest_edits(messages: list[tuple[str, str]], ends: tuple[int, ...], starts: tuple[int, ...]) -> dict[int, tuple[int, str]]:
    """For each start, the cost and the initials of the cheapest edits that lead to one of ``ends``.

    ``messages`` are pairs of a role's initial and a fault. Edits are Keep, Rerole, Delete and Insert;
    of equally cheap ones the first in ASCII order counts. Starts that lead nowhere are left out.
    """
    n = len(messages)
    # At equal cost, items with fewer messages done come first: all that could improve an item is final before it.
    agenda = [(0, 0, "", state) for state in ends]
    final, open_goals = {}, set(starts)
    while agenda and open_goals:
        cost, done, edits, state = heappop(agenda)
        if (done, state) in final:
            continue
        final[done, state] = (cost, edits)
        if done == n:
            open_goals.discard(state)
        else:
            role, fault = messages[n - done - 1]
            heappush(agenda, (cost + 3, done + 1, "D" + edits, state))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                for last, initial in BEFORE[state]:
                    if initial == role:
                        heappush(agenda, (cost + extra, done + 1, "K" + edits, last))
                    if initial in ROLES:
                        heappush(agenda, (cost + 2 + extra, done + 1, "R" + edits, last))
        for last, initial in BEFORE[state]:
            if initial in ROLES:
                heappush(agenda, (cost + 2, done, "I" + edits, last))
    return {state: final[n, state] for state in starts if (n, state) in final}


def apply_edits(messages: list[tuple[str, str]], edits: str, state: int) -> tuple[list[tuple[str, str, str]], int]:
    """The edit, role and text of every message left after ``edits``, and what came last in the end."""
    repaired, rest = [], iter(messages)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        initial = role[:1] if edit == "K" else "a" if state == ASKED else "u"
        state = NEXT[state, initial]
        repaired.append((edit, role if edit == "K" else ROLES[initial], text))
    return repaired, state


class _Repair:
    """One conversation, taken in message by message."""

    def __init__(self, key: object):
        self.key, self.part = key, 0
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first_turn = self.last_turn = None
        self.turns, self.last_role, self.waiting = 0, None, []
        # Per state: cost, edits, hash of the repaired text, and the messages not given out yet.
        self.ways = {OPEN: (0, "", hashlib.sha256(), [])}

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        bare = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if repeated else "truncated" if bare[-1] not in ".!?" else ""
        if fault:
            self.counts[fault] += 1
        if self.last_role is not None and self.last_role + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.last_role = role[:1]
        self.waiting.append((role, text, fault))

    def solve(self, last: bool) -> list[dict]:
        """Repairs the messages waiting; returns what is settled by now."""
        messages = [(role[:1], fault) for role, _, fault in self.waiting]
        texts = [(role, text) for role, text, _ in self.waiting]
        found, starts = {}, tuple(self.ways)
        for ends in [(OPEN, ANSWERED)] if last else [(state,) for state in range(4)]:
            edits = lightest_edits(messages, ends, starts)
            ways = [(self.ways[s][0] + cost, self.ways[s][1] + own, s, own) for s, (cost, own) in edits.items()]
            if ways:
                found[ends[-1]] = min(ways)
        if len({start for _, _, start, _ in found.values()}) == 1:  # all ways share what came before
            start = next(iter(found.values()))[2]
            settled = self.ways[start][3]
            self.ways = {start: (*self.ways[start][:3], [])}
        else:
            settled = []
        ways = {}
        for end, (cost, edits, start, own) in found.items():
            repaired, _ = apply_edits(texts, own, start)
            digest = self.ways[start][2].copy()
            written = "".join(f"\n{role}:{text}" for _, role, text in repaired)
            digest.update((written[1:] if start == OPEN else written).encode())
            ways[end] = (cost, edits, digest, self.ways[start][3] + repaired)
        self.ways, self.waiting = ways, []
        report = None
        if last:
            cost, edits, digest, rest = next(iter(ways.values()))
            settled = settled + rest
            gaps = 0 if self.last_turn is None else self.last_turn - self.first_turn + 1 - self.turns
            report = {"gaps": gaps, **self.counts, "cost": cost, "audit": edits, "repaired_sha256": digest.hexdigest()}
        if not settled and not last:
            return []
        self.part += 1
        messages = [dict(zip(("edit", "role", "text"), m)) for m in settled]
        return [{"conv_id": self.key, "part": self.part - 1, "messages": messages, "report": report}]

def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs conversations whose messages follow each other in ``batches``."""
    now, found, schema = None, [], None
    for batch in batches:
        schema = schema or pa.schema([("conv_id", batch.schema.field(0).type), ("part", pa.int64()), ("messages", pa.list_(MESSAGE)), ("report", REPORT)])
        for key, *message in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or key != now.key:
                found += now.solve(True) if now else []
                now = _Repair(key)
            elif len(now.waiting) == SEGMENT:
                found += now.solve(False)
            now.add(*message)
        if found:
            yield pa.RecordBatch.from_pylist(found, schema)
            found = []
    if now:
        yield pa.RecordBatch.from_pylist(now.solve(True), schema)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Repaired conversations as ``conv_id, part, messages, report``.

    Takes the columns ``conv_id, turn, role, text`` and ignores others. Messages are ordered by turn,
    those without turn first; within a turn by role and text. A message counts as blank (nothing but ASCII
    white space), else as duplicate (same role and text as an earlier one), else as truncated (does not
    end with ``.``, ``!`` or ``?``). Keeping a message is free, another role costs 2, deleting 3 and
    inserting an empty one 2; blank messages and duplicates must go, and truncated ones that stay cost 1.

    ``messages`` lists edit, role and text of what a conversation now holds, long ones in several parts.
    The last part has the ``report``: gaps between turns, faults found, neighbours of wrong roles, and
    the cost and initials of all edits, with a hash of the lines ``role:text``. Null roles and texts are
    empty, and an empty role can't be kept. Messages without ``conv_id`` form one conversation.
    """
    same = Window.partitionBy("conv_id", "hash", "role", "text").orderBy("turn")
    rows = (
        messages.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id")
        .withColumn("hash", F.xxhash64("role", "text"))
        .select("conv_id", "turn", "role", "text", (F.row_number().over(same) > 1).alias("repeated"))
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "repeated")
    )
    key = messages.schema["conv_id"].dataType.simpleString()
    message, report = (from_arrow_type(kind).simpleString() for kind in (MESSAGE, REPORT))
    return rows.mapInArrow(_repair, f"conv_id {key}, part long, messages array<{message}>, report {report}")
