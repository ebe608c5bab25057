"""Repair of conversations whose turns got lost, emptied, cut, repeated or mislabelled.

A sound conversation is empty, or alternates between user and assistant from
the first user turn to the last assistant turn, after one system turn at most.  The
cheapest edits that make it so come from a dynamic program over the turns.  Costs
of what is still to do are kept at checkpoints only, about the square root of the
turns apart, and worked out again for one stretch at a time while the edits are chosen.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .ranges import shuffle_parts
from .words import text_slices

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, REROLE: 2}
NEVER = 1 << 60
# Places in a conversation: nothing yet, after the system turn, after a user turn, after an assistant turn.
FOLLOWS = ((2, "user"), (2, "user"), (3, "assistant"), (2, "user"))
AT_END = (0, 4, 2, 0)  # what must still be inserted
# A turn is one byte: its role's initial, or 0 if the turn must go; 128 more if it is cut short.
CUT = 128
BLANK = r"\A[\x20\x09-\x0D]*\z"
OPEN_END = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z"

REPORT = "turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, sha256 string"


def before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each place on, given those after the turn."""
    gone, role, cut = [COSTS[DELETE] + cost for cost in after], turn & 127, turn >> 7
    if role:
        for place, (then, name) in enumerate(FOLLOWS):
            stay = after[then] + cut + (0 if role == ord(name[0]) else COSTS[REROLE])
            gone[place] = min(gone[place], stay)
        if role == ord("s"):
            gone[0] = min(gone[0], after[1] + cut)
    user, assistant = min(gone[2], COSTS[INSERT] + gone[3]), min(gone[3], COSTS[INSERT] + gone[2])
    return min(gone[0], COSTS[INSERT] + user), min(gone[1], COSTS[INSERT] + user), user, assistant


def edits(turns: bytes) -> tuple[int, str]:
    """The least cost, and of all edits at that cost the least in ASCII order, one letter each."""
    step = math.isqrt(len(turns)) + 1
    costs, saved = AT_END, {}
    for i in range(len(turns), -1, -1):
        if i < len(turns):
            costs = before(turns[i], costs)
        if i % step == 0:
            saved[i] = costs
    total, place, letters = costs[0], 0, []
    for start in range(0, len(turns) + 1, step):
        stop = min(start + step, len(turns))
        stretch = [saved.get(stop, AT_END)]
        for i in range(stop - 1, start - 1, -1):
            stretch.append(before(turns[i], stretch[-1]))
        stretch.reverse()
        i = start
        while i < stop or (stop == len(turns) and stretch[-1][place]):
            now, (then, name) = stretch[i - start], FOLLOWS[place]
            role, cut = (turns[i] & 127, turns[i] >> 7) if i < stop else (0, 0)
            if i < stop and now[place] == COSTS[DELETE] + stretch[i - start + 1][place]:
                letters.append(DELETE)
                i += 1
            elif now[place] == COSTS[INSERT] + now[then]:
                letters.append(INSERT)
                place = then
            else:
                after = stretch[i - start + 1]
                if role == ord("s") and place == 0 and now[0] == after[1] + cut:
                    then, kept = 1, True
                else:
                    kept = role == ord(name[0])
                letters.append(KEEP if kept else REROLE)
                place, i = then, i + 1
    return total, "".join(letters)


short_edits = functools.lru_cache(1 << 14)(edits)  # most conversations have few turns, and few patterns


class Conversation:
    """What is known of one conversation before its texts come: a byte and a hash for each turn."""

    def __init__(self) -> None:
        self.roles: list[np.ndarray] = []
        self.faults: list[np.ndarray] = []
        self.hashes: list[np.ndarray] = []
        self.numbers, self.last, self.ends = 0, None, (None, None)

    def add(self, rows: pa.RecordBatch) -> None:
        turns = rows["turn"].drop_null().to_numpy()
        if len(turns):
            self.numbers += int((np.diff(turns) != 0).sum()) + (self.last is None or turns[0] != self.last)
            self.last, self.ends = turns[-1], (turns[0] if self.ends[0] is None else self.ends[0], turns[-1])
        self.roles.append(rows["initial"].to_numpy())
        self.faults.append(rows["fault"].to_numpy())
        self.hashes.append(np.frombuffer(b"".join(rows["digest"].to_pylist()), "V16"))

    def plan(self) -> dict:
        """The report without its hash."""
        roles, faults, hashes = map(np.concatenate, (self.roles, self.faults, self.hashes))
        blank, again = faults == 2, np.ones(len(hashes), bool)
        seen: set[bytes] = set()
        if len(hashes) < 100:
            again[:] = [x in seen or seen.add(x) is not None for x in hashes.tolist()]
        else:
            again[np.unique(hashes.view("u8").reshape(-1, 2), axis=0, return_index=True)[1]] = False
        again &= ~blank
        cut = (faults == 1) & ~again
        turns = np.where(blank | again, 0, roles | np.where(cut, CUT, 0)).astype(np.uint8).tobytes()
        cost, letters = (short_edits if len(turns) < 100 else edits)(turns)
        pairs = roles[:-1].astype(np.int64) << 8 | roles[1:]
        first, last = self.ends
        return {"turns": len(turns), "gaps": int(last - first) + 1 - self.numbers if self.numbers else 0, "blank": int(blank.sum()),
                "duplicate": int(again.sum()), "truncated": int(cut.sum()), "illegal": int((~np.isin(pairs, LEGAL)).sum()), "cost": cost, "audit": letters}


LEGAL = np.array([ord(a) << 8 | ord(b) for a, b in ("su", "ua", "au")])


class Writer:
    """Applies planned edits to turns as they come by, in order."""

    def __init__(self, letters: str) -> None:
        self.letters, self.at, self.place = letters, 0, 0

    def inserted(self) -> Iterator[tuple[str, str, str]]:
        while self.letters[self.at:self.at + 1] == INSERT:
            self.place, name = FOLLOWS[self.place]
            self.at += 1
            yield INSERT, name, ""

    def turn(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """(edit, role, text) of new turns before this one, and of this one unless it goes."""
        yield from self.inserted()
        letter = self.letters[self.at]
        self.at += 1
        if letter != DELETE:
            then, name = (1, role) if letter == KEEP and role[:1] == "s" else FOLLOWS[self.place]
            self.place = then
            yield letter, name if letter == REROLE else role, text


def prepared(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn twice, dealt out by conversation: first what the edits depend on, then, after all of these, the text."""
    rows = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), F.coalesce(F.col(role).cast("string"), F.lit(" ")).alias("role"),
                        F.coalesce(F.col(text).cast("string"), F.lit(" ")).alias("text"))
    # Turns of one number are ordered by role and text; a hash decides where long texts begin alike.
    rows = rows.select("*", F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))).alias("digest"), F.substring("text", 1, 64).alias("start"))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.ascii("role")).otherwise(1).cast("short")
    fault = F.when(F.col("text").rlike(BLANK), 2).when(F.col("text").rlike(OPEN_END), 1).otherwise(0).cast("byte")
    none = F.lit(None).cast("string")
    passes = F.array(F.struct(F.lit(0).alias("pass"), initial.alias("initial"), fault.alias("fault"), none.alias("said_by"), none.alias("said")),
                     F.struct(F.lit(1).alias("pass"), F.lit(0).cast("short").alias("initial"), F.lit(0).cast("byte").alias("fault"), F.col("role").alias("said_by"), F.col("text").alias("said")))
    both = rows.select("key", "turn", "role", "start", "digest", F.inline(passes))
    order = ["key", "pass", "turn", "role", "start", "digest"]
    return both.repartition(shuffle_parts(turns), "key").sortWithinPartitions(*order).select("key", "pass", "turn", "initial", "fault", "digest", "said_by", "said")


def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, dict | None, list[tuple[str, str, str]]]]:
    """For each conversation its key and repaired turns, in parts; the last part comes with the report."""
    key, known, plan, writer, digest, lines = None, None, None, None, None, 0

    def close() -> tuple[object, dict, list[tuple[str, str, str]]]:
        rest = list(writer.inserted())
        hashed(rest)
        return key, plan | {"sha256": digest.hexdigest()}, rest

    def hashed(rows: list[tuple[str, str, str]]) -> None:
        nonlocal lines
        for _, role, text in rows:
            digest.update((f"\n{role}:{text}" if lines else f"{role}:{text}").encode())
            lines += 1

    for batch in text_slices(batches, "said"):
        keys = batch["key"].dictionary_encode(null_encoding="encode").indices.to_numpy()
        phases = batch["pass"].to_numpy()
        edge = np.flatnonzero((np.diff(keys) != 0) | (np.diff(phases) != 0)) + 1
        for start, stop in zip([0, *edge.tolist()], [*edge.tolist(), batch.num_rows]):
            part = batch.slice(start, stop - start)
            if phases[start] == 0:
                if writer is not None:
                    yield close()
                    known = writer = None
                known = known or Conversation()
                known.add(part)
                continue
            if writer is None:
                key, plan, digest, lines = part["key"][0].as_py(), known.plan(), hashlib.sha256(), 0
                writer = Writer(plan["audit"])
            rows = [row for role, text in zip(part["said_by"].to_pylist(), part["said"].to_pylist()) for row in writer.turn(role, text)]
            hashed(rows)
            yield key, None, rows
    if writer is not None:
        yield close()


def repair(turns: DataFrame, key_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The repaired conversations: key, ``place`` (from 1), ``edit`` (I, K or R), ``role`` and ``text`` of every turn.

    Keeping a turn costs 0, another role 2, a new empty turn 2, and leaving a turn out 3; a kept turn that is
    cut short costs 1 more.  Blank turns and turns said before in the conversation always go.  Null roles and
    texts count as one space, null turn numbers come first, and turns of one number are ordered by role and text.
    A conversation of which nothing remains gives no rows.  Other columns are left out.
    """
    kind = turns.schema[key_column].dataType
    schema = pa.schema([("key", to_arrow_type(kind)), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, place = [], 0, 0
        for key, found, rows in walk(batches):
            held += [(key, place + i, *row) for i, row in enumerate(rows, 1)]
            size += sum(len(text) for _, _, text in rows)
            place = 0 if found else place + len(rows)
            if size > 8 << 20 or len(held) > 10_000:
                yield batch(held)
                held, size = [], 0
        if held:
            yield batch(held)

    source = prepared(turns, key_column, turn_column, role_column, text_column)
    return source.mapInArrow(run, f"key {kind.simpleString()}, place long, edit string, role string, text string").withColumnRenamed("key", key_column)


def report(turns: DataFrame, key_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: key, faults found, ``cost`` and ``audit`` of the edits of ``repair``, and a hash of its result.

    ``turns`` counts the rows and ``gaps`` the missing turn numbers.  Each row's first fault counts: ``blank``, ``duplicate`` or
    ``truncated``; ``illegal`` counts neighbours whose roles can't follow each other.  ``audit`` has a letter for
    each edit (D for a turn left out), and ``sha256`` covers the repaired lines ``role:text``.
    """
    kind = turns.schema[key_column].dataType
    columns = [(name, pa.string() if what == "string" else pa.int64()) for name, what in map(str.split, REPORT.split(", "))]
    schema = pa.schema([("key", to_arrow_type(kind)), *columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for key, found, _ in walk(batches):
            if found:
                rows.append({"key": key} | found)
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    source = prepared(turns, key_column, turn_column, role_column, text_column)
    return source.mapInArrow(run, f"key {kind.simpleString()}, {REPORT}").withColumnRenamed("key", key_column)
