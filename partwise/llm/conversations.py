"""Repair the order of speakers in conversations at the least cost.

A proper conversation is an optional system turn, then user and assistant in
turn. Keeping, changing, deleting and adding turns are the edges of an acyclic
graph over the turns and what was said before. The weight of a way through it is
one big integer: its high digits are the cost, its low digits spell the edits, one
digit for each from the highest down, with zeros behind the last. The smallest
integer is thus the cheapest way, and of equally cheap ones the first in
alphabetical order.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partwise.llm.tables import stored

#: Turns whose edits are spelled in one integer; a longer conversation is solved piece by piece.
PIECE = 512

_BLANKS = " \t\n\v\f\r"
_DIGIT = {"D": 1, "I": 2, "K": 3, "R": 4}
_LETTER = dict((v, k) for k, v in _DIGIT.items())
_BITS = 3

# What was said so far: nothing, the system's turn, a user's turn last, an assistant's turn last.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES = range(4)
#: The state after a proper turn by "s", "u" or "a".
_NEXT = {(_NOTHING, "s"): _SYSTEM, (_NOTHING, "u"): _USER, (_SYSTEM, "u"): _USER, (_ASSISTANT, "u"): _USER, (_USER, "a"): _ASSISTANT}
#: Whose turn a changed or added one is, and the state after it: there is one choice in each state.
_PROPER = {s: next((who, after) for who in "ua" if (after := _NEXT.get((s, who)))) for s in _STATES}
_NEVER = 1 << 60

#: Turns as bytes: who speaks, and the fault.
_WHO, _FAULTS = "sua?", ("", "blank", "duplicate", "truncated")


def _weights(turns: bytes, after: list[int], last: bool, spelled: bool = True) -> tuple[list[int], int]:
    """Smallest weight from each state before ``turns``, and the number of its low bits.

    ``after`` has the cost of all that follows, by state. Turns can be added before
    each turn, and at the end of the ``last`` piece. Without ``spelled`` the weights
    are costs alone.
    """
    width = _BITS * (3 * len(turns) + 2) if spelled else 0
    low = (1 << width) - 1
    # an edit put before others moves their digits down by one
    edit = {k: (lambda cost, way, top=(d << width >> _BITS): (way >> width) + cost << width | top | (way & low) >> _BITS) for k, d in _DIGIT.items()}

    def with_added(ways: list[int]) -> list[int]:
        # two added turns lead from any state to any that can be reached
        out = ways
        for _ in range(2):
            out = [min(ways[s], edit["I"](2, out[_PROPER[s][1]])) for s in _STATES]
        return out

    ways = [cost << width for cost in after]
    if last:
        ways = with_added(ways)
    for turn in reversed(turns):
        fault, who = divmod(turn, 4)
        here = []
        for s in _STATES:
            options = [edit["D"](3, ways[s])]
            if fault in (0, 3):
                cut_off = int(fault == 3)
                options.append(edit["R"](2 + cut_off, ways[_PROPER[s][1]]))
                if (s, _WHO[who]) in _NEXT:
                    options.append(edit["K"](cut_off, ways[_NEXT[s, _WHO[who]]]))
            here.append(min(options))
        ways = with_added(here)
    return ways, width


@functools.lru_cache(maxsize=50_000)
def _edits(turns: bytes, after: tuple[int, ...], last: bool, state: int) -> tuple[str, list[str], int, int]:
    """The best edits from ``state``, what becomes of each turn, the cost with all that follows, and the state at the end.

    A turn becomes a string of speakers: capital ones are added, "k" is the turn as it is.
    """
    ways, width = _weights(turns, list(after), last)
    way, letters = ways[state], []
    for shift in range(width - _BITS, -1, -_BITS):
        digit = way >> shift & 7
        if not digit:
            break
        letters.append(_LETTER[digit])
    made, at = [""] * len(turns), 0
    for letter in letters:
        place = min(at, len(turns) - 1)  # what is added at the end belongs to the last turn
        if letter == "K":
            made[place] += "k"
            state = _NEXT[state, _WHO[turns[at] % 4]]
        elif letter != "D":
            who, state = _PROPER[state]
            made[place] += who.upper() if letter == "I" else who
        at += letter != "I"
    return "".join(letters), made, way >> width, state


_DONE = (0, _NEVER, _NEVER, 0)
_PIECES = pa.schema([
    ("conv_id", pa.int64()), ("piece", pa.int64()), ("places", pa.list_(pa.int64())), ("made", pa.list_(pa.string())), ("audit", pa.string()), ("cost", pa.int64()),
    *((f, pa.int64()) for f in (*_FAULTS[1:], "illegal", "new_turns"))])


def _solve(conv_id: int, turns: bytes, places: np.ndarray, new: np.ndarray) -> Iterator[dict]:
    """Edits of one conversation, a row for each piece."""
    cuts = [*range(0, len(turns), PIECE), len(turns)]
    pieces = list(zip(cuts[:-1], cuts[1:]))
    # costs of what follows each piece, from the end
    after = [_DONE]
    for a, b in pieces[:0:-1]:
        after.append(tuple(_weights(turns[a:b], list(after[-1]), len(after) == 1, spelled=False)[0]))
    state, before = _NOTHING, None
    for i, (a, b) in enumerate(pieces):
        rest = after[len(pieces) - 1 - i]
        audit, made, cost, state = _edits(turns[a:b], rest, i == len(pieces) - 1, state)
        speakers = [_WHO[t % 4] for t in turns[max(a - 1, 0) : b]]
        faults = np.bincount(np.frombuffer(turns[a:b], np.uint8) // 4, minlength=4)
        yield {"conv_id": conv_id, "piece": i, "places": places[a:b], "made": made, "audit": audit, "cost": cost - rest[state], "new_turns": int(new[a:b].sum()),
               "illegal": sum(x + y not in ("su", "ua", "au") for x, y in zip(speakers, speakers[1:])), **{f: int(n) for f, n in zip(_FAULTS[1:], faults[1:])}}


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve conversations that come turn by turn, in order; of a turn, two numbers and a byte are held."""
    done: list[dict] = []
    current, held = None, []

    def finish() -> None:
        turns, places, new = (np.concatenate(x) for x in zip(*held))
        done.extend(_solve(current, turns.tobytes(), places, new))

    for batch in batches:
        ids = batch.column("conv_id").to_numpy()
        columns = [batch.column("code").to_numpy().astype(np.uint8), batch.column("place").to_numpy(), batch.column("new_turn").to_numpy()]
        cuts = np.r_[0, np.flatnonzero(ids[1:] != ids[:-1]) + 1, len(ids)] if len(ids) else [0]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and ids[a] != current:
                finish()
                held = []
            current = int(ids[a])
            held.append([c[a:b] for c in columns])
        if len(done) >= 1000:
            yield pa.RecordBatch.from_pylist(done, schema=_PIECES)
            done = []
    if held:
        finish()
    yield pa.RecordBatch.from_pylist(done, schema=_PIECES)


def _fault(text: Column, repeated: Column) -> Column:
    seen = F.rtrim(text, F.lit(_BLANKS))
    return F.when(seen == "", 1).when(repeated, 2).when(~F.right(seen, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mend the turns of every conversation; returns a report and the repaired turns.

    Takes ``conv_id, turn, role, text``; other columns are ignored, and so are rows
    without a conv_id. Null roles and texts count as one blank. Turns are in the order
    of ``turn``, nulls first, then of role and text. A turn has one fault at most: it is
    blank, or repeats role and text of an earlier one, or is truncated, its last
    visible character being none of ``.!?``. Roles are told apart by their first letter.
    Blank and repeated turns are deleted (cost 3, as for any other turn); a turn may
    get the role user or assistant (2); empty turns of these may be added (2); every
    truncated turn that stays costs 1.

    The report has one row for each conversation: ``conv_id, gaps`` (missing turn
    numbers), ``blank, duplicate, truncated, illegal`` (neighbours out of order),
    ``cost`` and ``audit``, the edits by first letter: keep, rerole, delete, insert.
    The repaired turns are ``conv_id, place, part, role, text``, in the order of place
    and part. Conversations of which nothing stays have none there.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("text", "role"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text)
    # a long conversation lies in several tasks, and places number all turns in order
    ordered = rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(50))).sortWithinPartitions("conv_id", "turn", "role", "text")
    ordered = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "turns")

    said = ordered.groupBy("conv_id", "role", F.sha2("text", 256).alias("said")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first_said"))
    numbered = ordered.where("turn is not null").groupBy("conv_id", "turn").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new_turn"))
    who = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2).otherwise(3)
    codes = ordered.join(said, "place", "left").join(numbered, "place", "left").select(
        "conv_id", "place", (_fault(F.col("text"), F.col("first_said").isNull()) * 4 + who).alias("code"), F.col("new_turn").isNotNull().cast("int").alias("new_turn"))
    solved = stored(codes.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        _repair, "conv_id long, piece long, places array<long>, made array<string>, audit string, cost long, blank long, duplicate long, truncated long, illegal long, new_turns long"), "edits")

    span = ordered.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1).alias("span"))
    sums = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost", "new_turns")]
    # the audit is one text with a letter for each edit
    spelled = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("piece", "audit"))), lambda p: p["audit"]), "").alias("audit")
    report = solved.groupBy("conv_id").agg(*sums, spelled).join(span, "conv_id").select(
        "conv_id", F.coalesce(F.col("span") - F.col("new_turns"), F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    made = solved.select(F.explode(F.arrays_zip("places", "made")).alias("m")).select(F.col("m.places").alias("place"), F.col("m.made").alias("made")).where("made != ''")
    parts = ordered.join(made, "place").select("conv_id", "place", "role", "text", F.posexplode(F.split("made", "")).alias("part", "speaker"))
    speaker = F.col("speaker")
    repaired = parts.where(speaker != "").select(
        "conv_id", "place", "part", F.when(speaker == "k", F.col("role")).when(F.lower(speaker) == "u", "user").otherwise("assistant").alias("role"),
        F.when(speaker.isin("U", "A"), "").otherwise(F.col("text")).alias("text"))
    return report, repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, as ``conv_id, repaired_sha256``.

    Takes the repaired turns of :func:`repair_conversations`. The lines are joined by line
    breaks and hashed as they come, so a task never holds a whole conversation.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            found = []
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if conv_id != current:
                    if digest:
                        found.append({"conv_id": current, "repaired_sha256": digest.hexdigest()})
                    current, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_pylist(found, schema=schema)
        if digest:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, "repaired_sha256": digest.hexdigest()}], schema=schema)

    lines = repaired.select("conv_id", "place", "part", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "line").mapInArrow(run, "conv_id long, repaired_sha256 string")
