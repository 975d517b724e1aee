"""Conversation repair against a search of all edits, on made-up conversations."""

import hashlib
import heapq
import re
from itertools import groupby

import numpy as np

from trailhead.llm.turnrepair import CLOSING, cheapest_chain, cheapest_edits, conversation_reports, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def all_edits(rows):
    """The least (cost, audit, repaired turns), found by trying every edit; ``rows`` are (role, text, fault)."""
    queue, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, at, kept = heapq.heappop(queue)
        roles = "".join(role[:1] or "-" for role, _ in kept)
        if at == len(rows) and SOUND.fullmatch(roles):
            return cost, audit, kept
        if (at, roles) in done or not any(SOUND.fullmatch(roles + end) for end in ("", "a", "ua")):
            continue
        done.add((at, roles))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, (*kept, (role, ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, kept))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, (*kept, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3 + extra, audit + "R", at + 1, (*kept, (other, text))))


def judged(turns):
    """One conversation's (turn, role, text) rows in order, and as (role, text, fault)."""
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns),
                   key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    rows, seen = [], set()
    for _, role, text in turns:
        end = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[0] not in ".!?" else ""
        seen.add((role, text))
        rows.append((role, text, fault))
    return turns, rows


def expected(turns):
    """The report on one conversation."""
    turns, rows = judged(turns)
    cost, audit, kept = all_edits(rows)
    numbers = {t for t, _, _ in turns if t is not None}
    faults = [fault for *_, fault in rows]
    pairs = [a[:1] + b[:1] for (a, *_), (b, *_) in zip(rows, rows[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest())


def test_branch_and_bound_finds_the_least_edits():
    random = np.random.default_rng(2)
    signs = {"s": ("s", ""), "u": ("u", ""), "a": ("a", ""), "o": ("o", ""), "U": ("u", "truncated"), "A": ("a", "truncated"),
             "O": ("o", "truncated"), "S": ("s", "truncated"), "x": ("u", "blank")}
    for _ in range(400):
        shape = "".join(random.choice(list(signs), int(random.integers(0, 8))))
        cost, audit, _ = all_edits([(signs[c][0], "", signs[c][1]) for c in shape])
        assert cheapest_edits(shape) == (cost, audit)


def test_chained_pieces_cost_as_much_as_the_whole():
    random = np.random.default_rng(4)
    for _ in range(150):
        shape = "".join(random.choice(list("suaoUAx"), int(random.integers(1, 60))))
        cuts = [0, *sorted(set(random.integers(1, len(shape) + 1, 4).tolist()) - {len(shape)}), len(shape)]
        pieces = [shape[i:j] for i, j in zip(cuts, cuts[1:])]
        path = cheapest_chain(pieces)
        ends = [((end, dict(CLOSING)[end] if i == len(pieces) - 1 else 0),) for i, (_, end) in enumerate(path)]
        found = [cheapest_edits(piece, state, end) for piece, (state, _), end in zip(pieces, path, ends)]
        assert (sum(cost for cost, _ in found), "".join(audit for _, audit in found)) == cheapest_edits(shape)


def test_reports_on_odd_conversations(spark):
    random = np.random.default_rng(6)
    # Made-up turns: blank, cut off, repeated, without number or role, and one conversation of 700 turns.
    said = ["Yes.", "No!", "why", " \t\n", "", "Well, then? ", " ", None]
    rows = [(int(c), None if random.random() < 0.1 else int(random.integers(0, 9)), random.choice(["system", "user", "assistant", "tool", ""]),
             said[random.integers(len(said))]) for c in range(40) for _ in range(random.integers(1, 7))]
    rows += [(None, 1, "user", "Hello."), (None, 2, None, "Hi."), (50, 1, "user", "Same."), (50, 1, "user", "Same.")]
    rows += [(60, i, "user" if i % 2 or i % 31 == 0 else "assistant", f"Turn {i // 3 if i % 50 == 0 else i}{'.' * (i % 17 > 0)}")
             for i in range(700)]
    turns = spark.createDataFrame([(*row, 1) for row in rows], "conv_id long, turn long, role string, text string, place int")
    repaired = repair_conversations(turns.repartition(5))
    found = {r.conv_id: tuple(r)[1:] for r in conversation_reports(repaired).collect()}
    def key(row):
        return row[0] is not None, row[0] or 0

    by_conversation = {c: [row[1:] for row in group] for (_, _), group in groupby(sorted(rows, key=key), key=key)
                       for group in [list(group)] for c in [group[0][0]]}
    assert found.keys() == by_conversation.keys()
    for conv_id, conversation in by_conversation.items():
        if conv_id != 60:
            assert found[conv_id] == expected(conversation), conv_id
    shape = "".join("x" if fault in ("blank", "duplicate") else role[0].upper() if fault else role[0]
                    for role, _, fault in judged(by_conversation[60])[1])
    assert found[60][5:7] == cheapest_edits(shape)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_reports(repair_conversations(none)).count() == 0
