"""Repair the structure of conversations with as few edits as possible.

A sound conversation is an optional system turn, then user and assistant turns
in alternation, ending with the assistant's.  Turns are kept (K), given the
role that fits (R) or deleted (D), and empty ones inserted (I).  The edits of
least total cost are found by depth-first branch and bound.

Spark sorts all turns, so that a conversation's turns follow each other and a
very long one spans several tasks.  Tasks cut it into pieces.  A piece that is
not a whole conversation is solved for every state it may begin and end in,
and the cheapest chain of such solutions is the conversation's.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.llm.arrow import batches
from trailhead.llm.links import broadcast_if_small
from trailhead.session import stored

PIECE_TURNS = 256
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
SPACE = " \t\n\x0b\x0c\r"

# What a conversation holds so far: nothing, a system turn, a user's last, an assistant's last.
STATES = range(4)
NEXT = (2, 2, 3, 2)  # the state after a turn of the role that fits
ROLES = ("", "", "user", "assistant")
KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
CLOSING = ((0, 0), (1, 2), (2, 1), (3, 0))  # states to end in, and the turns then missing
SOUND = ("su", "ua", "au")

PIECE = pa.schema([
    ("conv_id", pa.int64()), ("place", pa.int64()), ("is_whole", pa.bool_()), ("shape", pa.string()), ("initials", pa.string()),
    ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("n_turns", pa.int64()), ("blank", pa.int64()),
    ("duplicate", pa.int64()), ("truncated", pa.int64()), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))])
PIECE_DDL = ("conv_id long, place long, is_whole boolean, shape string, initials string, first_turn long, last_turn long, n_turns long, "
             "blank long, duplicate long, truncated long, roles array<string>, texts array<string>")
PATH = pa.schema([("place", pa.int64()), ("state", pa.int32()), ("end", pa.int32()), ("n_missing", pa.int32())])
REPAIRED = pa.schema([*list(PIECE)[:3], *list(PIECE)[4:11], ("cost", pa.int64()), ("audit", pa.string()), ("text", pa.string())])
REPAIRED_DDL = ("conv_id long, place long, is_whole boolean, initials string, first_turn long, last_turn long, n_turns long, "
                "blank long, duplicate long, truncated long, cost long, audit string, text string")
REPORT = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()), ("repaired_sha256", pa.string())])


def edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """All edits of a turn in the state before it, in order of their letters: letter, cost, state after it.

    ``turn`` is its role's initial, in upper case if the text breaks off, or ``x`` if the turn must go.
    """
    yield "D", DELETE, state
    if turn != "x":
        extra = TRUNCATED * turn.isupper()
        if (turn.lower(), state) in KEPT:
            yield "K", extra, KEPT[turn.lower(), state]
        yield "R", REROLE + extra, NEXT[state]


def least_costs(shape: str, ends: tuple[tuple[int, int], ...]) -> list[list[float]]:
    """For every turn and state before it, a lower bound on the cost of all edits from there on."""
    bound = [float("inf")] * 4
    for state, missing in ends:
        bound[state] = INSERT * missing
    bounds = [bound]
    for turn in reversed(shape):
        edited = [min(cost + bound[after] for _, cost, after in edits(turn, state)) for state in STATES]
        # Two inserted turns reach every state that any number of them does.
        bound = [min(edited[s], INSERT + edited[NEXT[s]], 2 * INSERT + edited[NEXT[NEXT[s]]]) for s in STATES]
        bounds.append(bound)
    return bounds[::-1]


@functools.lru_cache(maxsize=1 << 16)
def cheapest_edits(shape: str, state: int = 0, ends: tuple[tuple[int, int], ...] = CLOSING) -> tuple[int, str] | None:
    """The least (cost, audit) that leads from ``state`` over all turns to one of ``ends``; None if nothing does.

    Depth first, the most promising edit on top of the stack.  A branch ends
    where its cost and the bound of the rest exceed the best solution so far,
    or where the same turn and state were reached at less.  Of equal costs the
    ASCII-least letters count.
    """
    bounds = least_costs(shape, ends)
    missing = dict(ends)
    best: tuple[float, str] = (float("inf"), "")
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, "", 0, state)]
    while stack:
        cost, audit, at, state = stack.pop()
        if (cost + bounds[at][state], audit) >= best or reached.get((at, state), best) <= (cost, audit):
            continue
        reached[at, state] = cost, audit
        if at == len(shape):
            if state in missing:
                best = min(best, (cost + INSERT * missing[state], audit + "I" * missing[state]))
            continue
        steps = [(cost + c, audit + letter, at + 1, after) for letter, c, after in edits(shape[at], state)]
        steps.append((cost + INSERT, audit + "I", at, NEXT[state]))
        stack += sorted(steps, key=lambda step: (step[0] + bounds[step[2]][step[3]], step[1]), reverse=True)
    return best if best[0] < float("inf") else None


def cheapest_chain(shapes: Iterator[str]) -> list[tuple[int, int]]:
    """The states before and after each piece of a conversation on the way of least (cost, audit).

    No solution of a piece begins another one of it, so where two ways part, the order of the pieces' audits
    decides between equal costs.  A few numbers per piece are held.
    """
    tables = []
    for shape in shapes:
        found = [{end: cheapest_edits(shape, state, ((end, 0),)) for end in STATES} for state in STATES]
        tables.append([[(rank, end, cost) for rank, (_, end, cost) in enumerate(
            sorted((audit, end, cost) for end, (cost, audit) in ((e, f) for e, f in ends.items() if f)))] for ends in found])
    rest = [INSERT * missing for _, missing in CLOSING]
    choices = []
    for table in reversed(tables):
        best = [min((cost + rest[end], rank, end) for rank, end, cost in table[state]) for state in STATES]
        rest = [cost for cost, _, _ in best]
        choices.append([end for _, _, end in best])
    states = [0]
    for choice in reversed(choices):
        states.append(choice[states[-1]])
    return list(zip(states, states[1:]))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find each turn's first fault and repair every conversation: a row per piece.

    Reads conv_id, turn, role and text; a null role or text is one space.
    Turns go by their number, null ones first, then by role and text.  A turn is blank without any sign but white space, a
    duplicate if its role and text came before, truncated if it does not end
    with ``.``, ``!`` or ``?``.  Deleting costs 4 and is the only way with
    blank turns and duplicates; another role or an inserted empty turn costs 3,
    a truncated turn that stays 3 more.

    Returns conv_id (turns with a null one are a conversation too), place (in
    order within a conversation), is_whole, the first letters of the roles, the
    smallest, largest and number of different turn numbers, the faults, cost,
    audit (the edits' letters in order) and text, the repaired turns as
    ``role:text``, one a line.  A conversation of over 256 turns has several pieces.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    content = F.struct(F.xxhash64("role", "text"), F.crc32(F.concat("role", F.lit(":"), "text").cast("binary")))
    # Only hashes of the turns meet to find what was said before.
    said = (rows.select("conv_id", "turn", content.alias("content")).groupBy("conv_id", "content")
            .agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
            .select(F.col("conv_id").alias("said_in"), F.col("content").alias("said"), "first"))
    said = broadcast_if_small(stored(said, "repeated-turns"))
    marked = (rows.join(said, rows["conv_id"].eqNullSafe(F.col("said_in")) & (content == F.col("said")), "left")
              .select("conv_id", "turn", "role", "text",
                      (F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))).alias("is_later")))
    ordered = marked.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    pieces = stored(ordered.mapInArrow(lambda rows: batches(_pieces(_values(rows)), PIECE), PIECE_DDL), "conversation-pieces")

    parts = pieces.filter("not is_whole")
    chains = stored(parts.select("conv_id", "place", "shape").repartition("conv_id").sortWithinPartitions("conv_id", "place")
                    .mapInArrow(lambda rows: batches(_chains(_values(rows)), PATH), "place long, state int, end int, n_missing int"),
                    "conversation-chains")
    whole = pieces.filter("is_whole").select("*", *[F.lit(None).cast("int").alias(name) for name in ("state", "end", "n_missing")])
    return (whole.unionByName(parts.join(broadcast_if_small(chains), "place"))
            .select(*PIECE.names, "state", "end", "n_missing")
            .mapInArrow(lambda rows: batches(map(_repaired, _values(rows)), REPAIRED), REPAIRED_DDL))


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation: gaps in its turn numbers, faults, neighbours out of order, cost, audit and a digest of the repaired text.

    Pieces of the same conversation are read one after the other; none is kept.
    """
    def report(pieces: DataFrame) -> DataFrame:
        return pieces.mapInArrow(lambda rows: batches(_reports(_values(rows)), REPORT),
                                 "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                 "audit string, repaired_sha256 string")

    parts = repaired.filter("not is_whole").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return report(repaired.filter("is_whole")).unionByName(report(parts))


def _values(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in rows:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _pieces(turns: Iterator[tuple]) -> Iterator[tuple[tuple, int]]:
    """Cut a task's sorted turns into pieces; its first and last conversation may go on in other tasks."""
    place = TaskContext.get().partitionId() << 40
    held, before, is_first = None, None, True

    def piece(rows: list[tuple], is_whole: bool) -> tuple[tuple, int]:
        faults = [fault for *_, fault in rows]
        numbers = [turn for _, turn, *_ in rows if turn is not None]
        initials = "".join(role[:1] or " " for _, _, role, _, _ in rows)
        shape = "".join("x" if fault in ("blank", "duplicate") else _initial(role).upper() if fault else _initial(role)
                        for _, _, role, _, fault in rows)
        return (rows[0][0], place, is_whole, shape, initials, min(numbers, default=None), max(numbers, default=None), len(set(numbers)),
                *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
                [role for _, _, role, _, _ in rows], [text for *_, text, _ in rows]), sum(len(row[3]) for row in rows)

    for _, conversation in groupby(turns, key=itemgetter(0)):
        if held:
            yield piece(held, is_whole=not is_first)
            place, is_first = place + 1, False
        held, before, is_cut = [], None, False
        for conv_id, turn, role, text, is_later in conversation:
            if len(held) == PIECE_TURNS:
                yield piece(held, is_whole=False)
                place, held, is_cut = place + 1, [], True
            said = text.rstrip(SPACE)
            fault = ("blank" if not said else "duplicate" if is_later or before == (turn, role, text)
                     else "truncated" if said[-1] not in ".!?" else "")
            held.append((conv_id, turn, role, text, fault))
            before = turn, role, text
        if is_cut:
            yield piece(held, is_whole=False)
            place, held, is_first = place + 1, None, False
    if held:
        yield piece(held, is_whole=False)


def _initial(role: str) -> str:
    return role[:1] if role[:1] in ("s", "u", "a") else "o"


def _chains(pieces: Iterator[tuple]) -> Iterator[tuple[tuple, int]]:
    for _, conversation in groupby(pieces, key=itemgetter(0)):
        places: list[int] = []
        path = cheapest_chain((places.append(place), shape)[1] for _, place, shape in conversation)
        for place, (state, end) in zip(places, path):
            yield (place, state, end, dict(CLOSING)[end] if place == places[-1] else 0), 0


def _repaired(row: tuple) -> tuple[tuple, int]:
    """Apply the cheapest edits to a piece."""
    *facts, roles, texts, state, end, n_missing = row
    state, ends = (0, CLOSING) if state is None else (state, ((end, n_missing),))
    cost, audit = cheapest_edits(facts.pop(3), state, ends)
    lines, turns = [], zip(roles, texts)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "K":
            state = KEPT[_initial(role), state]
        elif letter != "D":
            state = NEXT[state]
            role = ROLES[state]
        if letter != "D":
            lines.append(f"{role}:{text}")
    text = "\n".join(lines)
    return (*facts, cost, audit, text), len(text)


def _reports(pieces: Iterator[tuple]) -> Iterator[tuple[tuple, int]]:
    for conv_id, conversation in groupby(pieces, key=itemgetter(0)):
        low = high = None
        n_turns = illegal = total = 0
        faults, audits, digest, last, separator = [0, 0, 0], [], hashlib.sha256(), "", b""
        for _, _, _, initials, first_turn, last_turn, n, *found, cost, audit, text in conversation:
            if first_turn is not None:
                n_turns += n - (first_turn == high)
                low, high = first_turn if low is None else low, last_turn
            joined = last + initials
            illegal += sum(joined[i:i + 2] not in SOUND for i in range(len(joined) - 1))
            last = joined[-1]
            faults = [a + b for a, b in zip(faults, found)]
            total += cost
            audits.append(audit)
            if text:
                digest.update(separator + text.encode())
                separator = b"\n"
        gaps = 0 if low is None else high - low + 1 - n_turns
        yield (conv_id, gaps, *faults, illegal, total, "".join(audits), digest.hexdigest()), 0
