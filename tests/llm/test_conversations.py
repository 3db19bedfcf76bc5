"""Conversation repair against all possible edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from sluice.llm import conversations, jobs
from sluice.llm.conversations import repair_conversations

ROLES = {"s": "system", "u": "user", "a": "assistant"}


def faults_of(rows):
    seen, out = set(), []
    for role, text in rows:
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest_audit(rows):
    """Tries all edits, with at most two turns inserted in one place."""
    faults, best = faults_of(rows), [(10**9, "")]

    def extend(i, initials, audit, cost, inserted):
        if cost > best[0][0] or not re.fullmatch("(s?(ua)*u?)?", initials):
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            best[0] = min(best[0], (cost, audit))
        if inserted < 2:
            for new in "ua":
                extend(i, initials + new, audit + "I", cost + 2, inserted + 1)
        if i < len(rows):
            extend(i + 1, initials, audit + "D", cost + 3, 0)
            if faults[i] not in ("blank", "duplicate"):
                broken = faults[i] == "truncated"
                extend(i + 1, initials + (rows[i][0][:1] or "-"), audit + "K", cost + broken, 0)
                for new in "ua":
                    extend(i + 1, initials + new, audit + "R", cost + broken + 2, 0)

    extend(0, "", "", 0, 0)
    return best[0]


def made_up_conversations():
    chance = random.Random(3)
    texts = ["Yes.", "No!", "so then", "", " \n", "Why? "]
    return {k: [(chance.choice(["system", "user", "assistant", "user", "assistant", "tool", " "]), chance.choice(texts) + str(chance.choice(["", "", "a.", "b."]))) for _ in range(chance.randrange(1, 7))] for k in range(120)}


@pytest.mark.parametrize("piece", [2, 4096])
def test_audits_are_the_cheapest_of_all(spark, piece, monkeypatch):
    chats = made_up_conversations()
    rows = [(k, i, role, text, "x") for k, chat in chats.items() for i, (role, text) in enumerate(chat)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string").repartition(5)
    solve = conversations._solve_pieces

    def with_short_pieces(batches):
        whole, conversations.PIECE = conversations.PIECE, piece
        try:
            yield from solve(batches)
        finally:
            conversations.PIECE = whole

    monkeypatch.setattr(conversations, "_solve_pieces", with_short_pieces)
    turns, summary = repair_conversations(df)
    found = {r.key: r for r in summary.collect()}
    repaired = {k: [] for k in chats}
    for r in turns.orderBy("place").collect():
        repaired[r.key].append(r)
    assert {k: (r.cost, r.audit) for k, r in found.items()} == {k: cheapest_audit(chat) for k, chat in chats.items()}
    for k, chat in chats.items():
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in repaired[k]))
        kept = [(r.turn, r.text) for r in repaired[k] if r.edit != "I"]
        assert kept == [(i, chat[i][1]) for i, _ in kept]
        assert [found[k].blank, found[k].duplicate, found[k].truncated] == [faults_of(chat).count(f) for f in ("blank", "duplicate", "truncated")]


def test_equal_hashes_are_compared_label_by_label(monkeypatch):
    monkeypatch.setattr(conversations, "_HASH", 1)
    chats = made_up_conversations()
    for chat in chats.values():
        ways = (conversations._WAYS[r[0] if r[0] in ROLES else "", f] for (r, _), f in zip(chat, faults_of(chat)))
        ends = conversations.cheapest_paths(ways, 0)
        audits = [(c + 2 * len(conversations._ENDING[s]), "".join(e for e, _ in p.labels()) + conversations._ENDING[s]) for s, (c, p) in ends.items()]
        assert min(audits) == cheapest_audit(chat)


def test_long_and_odd_conversations(spark):
    rows = [(None, None, None, None), (None, 4, "user", "Hi."), (None, 4, "user", "Hi."), (None, 9, "assistant", "Yes. " * 300_000)]
    rows += [(7, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(20_000)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(6)
    found = {r.conv_id: r for r in jobs.conversation_repairs(df).collect()}
    assert tuple(found[None])[1:8] == (4, 1, 1, 0, 2, 6, "DKDK")
    assert (found[7].cost, found[7].audit, found[7].gaps, found[7].illegal) == (0, "K" * 20_000, 0, 0)
    lines = "\n".join(f"{('user', 'assistant')[i % 2]}:{i}." for i in range(20_000))
    assert found[7].repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    turns, summary = repair_conversations(df.limit(0))
    assert turns.count() == summary.count() == 0
