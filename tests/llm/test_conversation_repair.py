"""Repairs of conversations against a search through all edits, over chat turns made up for these tests."""

import hashlib
import random
import re

import pytest

from quire.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, report string"
OPEN_ENDS = (repair.OPEN, repair.ANSWERED)


def cheapest(messages):
    """Tries every edit of every message, with up to two insertions in each gap."""
    best = [(99, "")]

    def go(i, roles, cost, edits, inserted):
        if cost > best[0][0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if i == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            best[0] = min(best[0], (cost, edits))
        if inserted < 2:
            for role in "ua":
                go(i, roles + role, cost + 2, edits + "I", inserted + 1)
        if i < len(messages):
            role, fault = messages[i]
            go(i + 1, roles, cost + 3, edits + "D", 0)
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role:
                    go(i + 1, roles + role, cost + extra, edits + "K", 0)
                for other in "ua":
                    go(i + 1, roles + other, cost + 2 + extra, edits + "R", 0)

    go(0, "", 0, "", 0)
    return best[0]


def chat(seed, length):
    rng = random.Random(seed)
    return [(rng.choice("suauax"), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(length)]


def test_cheapest_edits():
    for seed in range(300):
        messages = chat(seed, seed % 7)
        assert repair.lightest_edits(messages, OPEN_ENDS, (repair.OPEN,))[repair.OPEN] == cheapest(messages), messages


def rows_of(seed, length):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "", " \n", "And then", "Why?", "One. ", "Two.", None]
    return [(turn if rng.random() < 0.9 else None, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]), rng.choice(texts + [f"{turn}."] * 9)) for turn in range(length)]


@pytest.mark.parametrize("segment", [1, 3, 200])
def test_conversations(spark, monkeypatch, segment):
    monkeypatch.setattr(repair, "SEGMENT", segment)
    chats = {seed: rows_of(seed, seed % 8 if seed < 60 else 40) for seed in range(1, 64)} | {None: rows_of(99, 5)}
    chats = {key: rows + rows[:1] * (len(rows) % 3) for key, rows in chats.items() if rows}  # some rows repeat
    df = spark.createDataFrame([(key, *row, "x") for key, rows in chats.items() for row in rows], SCHEMA)
    parts = {}
    for r in sorted(repair.repair_conversations(df).collect(), key=lambda r: r["part"]):
        parts.setdefault(r["conv_id"], []).append(r)
    assert parts.keys() == chats.keys()
    for key, rows in chats.items():
        rows = sorted(((t is not None, t or 0, role or "", text or "") for t, role, text in rows))
        messages, seen = [], set()
        for *_, role, text in rows:
            bare = text.strip()
            fault = "blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated"
            seen.add((role, text))
            messages.append((role[:1], fault))
        report, left = parts[key][-1]["report"], [m for part in parts[key] for m in part["messages"]]
        assert [part["report"] is None for part in parts[key][:-1]] == [True] * (len(parts[key]) - 1)
        want = cheapest(messages) if len(rows) < 9 else repair.lightest_edits(messages, OPEN_ENDS, (repair.OPEN,))[repair.OPEN]
        assert (report["cost"], report["audit"]) == want
        for fault in ("blank", "duplicate", "truncated"):
            assert report[fault] == sum(f == fault for _, f in messages)
        turns = {t for known, t, *_ in rows if known}
        assert report["gaps"] == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert report["illegal"] == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
        assert re.fullmatch("(s?(ua)+)?", "".join(m["role"][0] for m in left))
        kept = [(role, text) for (*_, role, text), edit in zip(rows, report["audit"].replace("I", "")) if edit == "K"]
        assert [(m["role"], m["text"]) for m in left if m["edit"] == "K"] == kept
        lines = "\n".join(f"{m['role']}:{m['text']}" for m in left)
        assert report["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
    assert repair.repair_conversations(df.limit(0)).count() == 0
