"""Repairs against a search through all edits, piece by piece and at once."""

import hashlib
import heapq
import random
import re

import pytest

from partwise.llm import conversations

PROPER = re.compile(r"(s?(ua)+)?")
BEGINS = re.compile(r"(s?(ua)*u?)?")


def cheapest(rows):
    """Edits of (speaker, deleted at any rate, truncated) rows by cost, then letters, found by trying all of them."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, speakers = heapq.heappop(queue)
        if at == len(rows) and PROPER.fullmatch(speakers):
            return cost, audit, speakers
        options = [(2, "I", at, who) for who in "ua"]
        if at < len(rows):
            who, lost, cut = rows[at]
            options.append((3, "D", at + 1, ""))
            if not lost:
                options += [(cut, "K", at + 1, who), *((2 + cut, "R", at + 1, w) for w in "ua")]
        for more, letter, place, who in options:
            if BEGINS.fullmatch(speakers + who):
                heapq.heappush(queue, (cost + more, audit + letter, place, speakers + who))


def expected(rows):
    """Report and repaired lines of one conversation's (turn, role, text) rows."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        shown = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    cost, audit, speakers = cheapest([(r[1][0] if r[1] and r[1][0] in "sua" else "?", f in ("blank", "duplicate"), f == "truncated") for r, f in zip(rows, faults)])
    lines, left, names = [], iter(rows), {"u": "user", "a": "assistant"}
    said = iter(speakers)
    for letter in audit:
        _, role, text = (None, None, "") if letter == "I" else next(left)
        if letter != "D":
            who = next(said)
            lines.append(f"{role if letter == 'K' else names[who]}:{text}")
    turns = {r[0] for r in rows} - {None}
    initials = [r[1][:1] for r in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit), lines


@pytest.mark.parametrize("piece", [512, 2, 3])
def test_edits_are_the_cheapest(monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    conversations._edits.cache_clear()
    random.seed(piece)
    for _ in range(300):
        rows = [(random.randrange(4), random.choice([0, 0, 0, 1, 2, 3])) for _ in range(random.randint(1, 8))]
        found = list(conversations._solve(1, bytes(4 * f + w for w, f in rows), *conversations.np.zeros((2, len(rows)), int)))
        cost, audit, _ = cheapest([("sua?"[w], f in (1, 2), f == 3) for w, f in rows])
        assert (sum(r["cost"] for r in found), "".join(r["audit"] for r in found)) == (cost, audit), rows


def test_reports_and_repaired_turns(spark):
    random.seed(1)
    # made-up chats with gaps, repeats, odd roles and nulls
    texts = ["Yes.", "No", "Why?", " ", "", None, "Stop! ", "a.b", "\n.\t", "é", "long text. " * 2000]
    roles = ["user", "assistant", "system", "tool", None, "", "user", "assistant", "user", "assistant"]
    rows = [(c, random.choice([None, *range(9)]), random.choice(roles), random.choice(texts)) for c in range(150) for _ in range(random.randint(1, 7))]
    rows += [(900 + i % 2, i, ("user", "assistant")[i % 2 if i % 100 else 1], f"Turn {i}.") for i in range(3000)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn int, role string, text string, audit string, place int").repartition(4)
    report, repaired = conversations.repair_conversations(frame)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.conversation_digests(repaired).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv in range(150):
        facts, lines = expected([r[1:] for r in rows if r[0] == conv])
        assert found[conv] == facts
        assert digests.get(conv) == (hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
    assert all(len(found[c][-1]) >= 1500 for c in (900, 901))


def test_no_conversations(spark):
    report, repaired = conversations.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert not report.collect() and not conversations.conversation_digests(repaired).collect()
