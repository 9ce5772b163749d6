"""Repair the structure of conversations.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Each turn can be kept, given another role or deleted, and empty turns can be
inserted. The cheapest edits are a shortest path over (turns read, role reached), searched from
both ends at once. Only the faults and role initials of the turns go into the search; the texts stay
in their rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.grouped import whole_groups
from ledgerloom.llm.storage import stored

SPACES = " \t\n\x0b\x0c\r"
SOUND, MUST_GO, CUT_OFF = 0, 1, 2
REROLE, DELETE, INSERT, KEEP_CUT_OFF = 1, 2, 5, 5
# What was kept last: nothing yet, a system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
BEFORE_ROLE = {NOTHING: (), SYSTEM: (), USER: (NOTHING, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

Node = tuple[int, int]


def _after(node: Node, roles: list[int], faults: list[int]) -> list[tuple[str, int, Node]]:
    """(letter, cost, node) of every edit possible after ``node``, letters in ASCII order."""
    read, last = node
    ahead = NEXT_ROLE[last]
    if read == len(roles):
        return [("I", INSERT, (read, ahead))]
    edits = [("D", DELETE, (read + 1, last)), ("I", INSERT, (read, ahead))]
    if faults[read] != MUST_GO:
        extra = KEEP_CUT_OFF if faults[read] == CUT_OFF else 0
        role = roles[read]
        if role == ahead or (role == SYSTEM and last == NOTHING):
            edits.append(("K", extra, (read + 1, role)))
        edits.append(("R", REROLE + extra, (read + 1, ahead)))
    return edits


def _before(node: Node, roles: list[int], faults: list[int]) -> list[tuple[int, Node]]:
    """(cost, node) of every edit that leads to ``node``."""
    read, last = node
    edits = [(INSERT, (read, earlier)) for earlier in BEFORE_ROLE[last]]
    if read:
        edits.append((DELETE, (read - 1, last)))
        if faults[read - 1] != MUST_GO and last != NOTHING:
            extra = KEEP_CUT_OFF if faults[read - 1] == CUT_OFF else 0
            if roles[read - 1] == last:
                edits += [(extra, (read - 1, earlier)) for earlier in BEFORE_ROLE[last] or (NOTHING,)]
            edits += [(REROLE + extra, (read - 1, earlier)) for earlier in BEFORE_ROLE[last]]
    return edits


def cheapest_edits(roles: list[int], faults: list[int]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits: K keep, R rerole, D delete, I insert.

    Two searches run from the start and from the sound ends. They stop once no path as cheap as the
    best crossing can be left; then each turn of every cheapest path is known to one of them, and
    the path with the least letters is read off from the start.
    """
    start = (0, NOTHING)
    ends = [(len(roles), NOTHING), (len(roles), ASSISTANT)]
    heaps = [[(0, start)], [(0, end) for end in ends]]
    reached: list[dict[Node, int]] = [{start: 0}, dict.fromkeys(ends, 0)]
    settled: list[set[Node]] = [set(), set()]
    best = DELETE * len(roles)
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side].add(node)
        if node in reached[1 - side]:
            best = min(best, cost + reached[1 - side][node])
        steps = _before(node, roles, faults) if side else [edit[1:] for edit in _after(node, roles, faults)]
        for price, other in steps:
            if cost + price < reached[side].get(other, best + 1):
                reached[side][other] = cost + price
                heappush(heaps[side], (cost + price, other))
    # What is left to pay from each node of a cheapest path: known behind the crossings, and before
    # them found by going back from the crossings. A distance that is not final yet is too long to
    # add up to the best cost.
    forward, left = reached
    waiting = [v for v, cost in forward.items() if any(left.get(w) == best - cost - price for _, price, w in _after(v, roles, faults))]
    waiting += [v for v, cost in forward.items() if left.get(v) == best - cost]
    seen = set(waiting)
    while waiting:
        node = waiting.pop()
        left[node] = best - forward[node]
        for price, earlier in _before(node, roles, faults):
            if earlier not in seen and forward.get(earlier) == forward[node] - price:
                seen.add(earlier)
                waiting.append(earlier)
    node, to_pay, letters = start, best, []
    while node not in ends or to_pay:
        letter, price, node = next(e for e in _after(node, roles, faults) if left.get(e[2]) == to_pay - e[1])
        to_pay -= price
        letters.append(letter)
    return best, "".join(letters)


def _ordered(turns: DataFrame, extra: dict[str, Column]) -> DataFrame:
    """Turns in a fixed order: by turn number, NULL first, then by role and text (their hash)."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.xxhash64(role, text).alias("key_a"),
        F.xxhash64(F.lit(1), role, text).alias("key_b"), *[c.alias(name) for name, c in extra.items()],
    )


def conversation_edits(turns: DataFrame) -> DataFrame:
    """The faults of every conversation and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Columns:
    ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` (role and text seen
    earlier) and ``truncated`` turns (no final ``.``, ``!`` or ``?``), each turn counted by its first
    fault, ``illegal`` (neighbours whose roles don't follow each other), ``cost`` and ``audit``, a
    letter for every edit. A NULL role or text is one space. Turns without ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    bare = F.rtrim(text, F.lit(SPACES))
    fault = F.when(bare == "", MUST_GO).when(F.right(bare, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(CUT_OFF)
    initial = F.substring(role, 1, 1)
    kind = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NOTHING)
    compact = _ordered(turns, {"fault": fault, "role": kind})

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "conv_id"):
            rows = table.select(["conv_id", "key_a", "key_b", "fault", "role"]).to_pandas()
            again = rows.duplicated(["conv_id", "key_a", "key_b"]).to_numpy()
            fault, role = rows["fault"].to_numpy(), rows["role"].to_numpy()
            blank = fault == MUST_GO
            must_go = np.where(again, MUST_GO, fault)
            starts = np.flatnonzero(~rows["conv_id"].duplicated().to_numpy())
            for start, end in zip(starts, np.r_[starts[1:], len(rows)], strict=True):
                part = slice(start, end)
                numbers = pd.unique(table["turn"].slice(start, end - start).drop_null().to_numpy())
                gaps = int(numbers.max() - numbers.min()) + 1 - len(numbers) if len(numbers) else 0
                roles = role[part].tolist()
                illegal = sum((a, b) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)) for a, b in zip(roles, roles[1:]))
                cost, audit = cheapest_edits(roles, must_go[part].tolist())
                repeated = int((again & ~blank)[part].sum())
                row = (gaps, int(blank[part].sum()), repeated, int((must_go[part] == CUT_OFF).sum()), illegal, cost)
                columns = [table["conv_id"].slice(start, 1).combine_chunks(), *[pa.array([x], pa.int64()) for x in row], pa.array([audit])]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    id_type = compact.schema["conv_id"].dataType.simpleString()
    columns = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    order = ["conv_id", "turn", "key_a", "key_b"]
    return compact.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(edits, f"conv_id {id_type}, {columns}")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conversation, role, text) of every turn after its conversation's edits.

    The first row of a conversation holds its edits. Turns pass one by one.
    """

    def inserted(letters: list[str], last: int) -> Iterator[tuple[str, int]]:
        while letters and letters[-1] == "I":
            letters.pop()
            last = NEXT_ROLE[last]
            yield ROLE_NAMES[last], last

    conv, letters, last = None, [], NOTHING
    for batch in batches:
        for conv, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "is_turn", "role", "text")), strict=True):
            if not is_turn:
                letters, last = list(reversed(text)), NOTHING
            else:
                letter = letters.pop()
                if letter == "R":
                    last = NEXT_ROLE[last]
                    yield conv, ROLE_NAMES[last], text
                elif letter == "K":
                    last = INITIALS[role[0]]
                    yield conv, role, text
            for name, last in inserted(letters, last):
                yield conv, name, ""


def _with_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """Every conversation's edits and then its turns, side by side in one partition."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    none = F.lit(None).cast("long")
    rows = _ordered(turns, {"is_turn": F.lit(True), "role": role, "text": text})
    heads = edits.select(
        "conv_id", none.alias("turn"), none.alias("key_a"), none.alias("key_b"), F.lit(False).alias("is_turn"), F.lit("").alias("role"), F.col("audit").alias("text")
    )
    return heads.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "key_a", "key_b")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 0), ``role`` and ``text`` of the turns after their ``edits``,
    which :func:`conversation_edits` found for the same ``turns``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for conv, rows in groupby(_edited(batches), key=lambda row: row[0]):
            for place, (_, role, text) in enumerate(rows):
                held.append((conv, place, role, text))
                if len(held) == 1000:
                    yield from packed(held)
                    held = []
        yield from packed(held)

    def packed(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["conv_id", "place", "role", "text"])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return _with_edits(turns, edits).mapInArrow(run, f"conv_id {id_type}, place long, role string, text string")


def repaired_digests(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the hash of the repaired turns as ``role:text`` lines.

    Conversations of which nothing is left are missing. The text is hashed as it passes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, rows in groupby(_edited(batches), key=lambda row: row[0]):
            digest, between = hashlib.sha256(), ""
            for _, role, text in rows:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield pa.RecordBatch.from_arrays([pa.array([conv]), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return _with_edits(turns, edits).mapInArrow(run, f"conv_id {id_type}, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """:func:`conversation_edits` of every conversation with the hash of its repaired turns."""
    edits = stored(conversation_edits(turns), "conversation-edits")
    digests = repaired_digests(turns, edits).withColumnRenamed("conv_id", "_conv")
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    joined = edits.join(digests, F.col("conv_id") == F.col("_conv"), "left").drop("_conv")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))
