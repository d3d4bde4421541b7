"""Repair conversations whose turns are lost, empty, repeated, cut short or out of order.

A sound conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn.  By their roles' initials such conversations spell one string
for each feasible length.  The turns are aligned to each of these strings by the
Wagner-Fischer recurrence, within the band of cells that Ukkonen's bound leaves under
the cost of the best alignment so far.  Edits are K (keep, cost 0), R (give the turn
another role, 3), D (delete, 4) and I (insert an empty turn, 3); a turn that breaks off
costs 3 more unless it is deleted, and blank and repeated turns must be deleted.  Of
the cheapest edit strings the first in ASCII order wins.

Long conversations are aligned in parts of ``PART`` turns, once for each place in the
alternation at which a part can begin and end; the parts are then joined at least cost.
So time grows in proportion to the turns, and a task holds one letter for each turn of
a conversation but never its texts.

Edge cases: null roles and texts count as one space, so the text is blank; null turn
numbers come first; turns of the same number are ordered by role and text; an empty
table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.stored import stored

PART = 8
RELABEL = INSERT = CUT_SHORT = 3
DELETE = 4
BLANK, REPEATED, TRUNCATED = "b", "d", "t"

#: Places in the alternation: before any turn, after the system turn, after a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = "-sua"
Found = tuple[int, str]  # cost and edits; the least pair is the best


def targets(begin: str, end: str, length: int) -> list[str]:
    """The role strings of a length that lead from one place in the alternation to another."""
    found = []
    if length < 0:
        return found
    for system in ("s", "") if begin == START else ("",):
        rest = length - len(system)
        first = "au" if begin == USER else "ua"
        text = system + (first * (rest // 2 + 1))[:max(rest, 0)]
        if len(text) == length and (text[-1] if text else begin) == end:
            found.append(text)
    return found


def align(turns: str, target: str, limit: int) -> Found | None:
    """The best edits that give ``target``, unless they cost more than ``limit``.

    ``turns`` holds two letters for each turn: its role's initial and its fault, if any.
    """
    n, m, far = len(turns) // 2, len(target), limit + 1
    # rest[i][j]: least cost of turning the turns from i on into target[j:]
    rest = [[far] * (m + 2) for _ in range(n + 2)]
    for i in range(n, -1, -1):
        # Every step away from the diagonal costs an insertion or a deletion.
        low = max(0, i - limit // DELETE, m - (n - i) - limit // INSERT)
        high = min(m, i + limit // INSERT, m - (n - i) + limit // DELETE)
        row, below = rest[i], rest[i + 1]
        for j in range(high, low - 1, -1):
            if i == n and j == m:
                row[j] = 0
                continue
            best = INSERT + row[j + 1] if j < m and target[j] != "s" else far
            if i < n:
                best = min(best, DELETE + below[j])
                if j < m and turns[2 * i + 1] not in (BLANK, REPEATED):
                    best = min(best, _match(turns, i, target[j]) + below[j + 1])
            row[j] = min(best, far)
    if rest[0][0] > limit:
        return None
    edits, i, j = [], 0, 0
    while i < n or j < m:
        left = rest[i][j]
        if i < n and DELETE + rest[i + 1][j] == left:
            edits.append("D")
            i += 1
        elif j < m and target[j] != "s" and INSERT + rest[i][j + 1] == left:
            edits.append("I")
            j += 1
        else:
            edits.append("K" if turns[2 * i] == target[j] else "R")
            i, j = i + 1, j + 1
    return rest[0][0], "".join(edits)


def _match(turns: str, i: int, role: str) -> int:
    """Cost of giving turn i a role; only turns that are system turns already can be one."""
    if turns[2 * i] != role == "s":
        return 1 << 30
    return RELABEL * (turns[2 * i] != role) + CUT_SHORT * (turns[2 * i + 1] == TRUNCATED)


@lru_cache(maxsize=200_000)
def _part(turns: str, begin: str, end: str) -> Found | None:
    """The best edits of one part, over all feasible lengths between two places."""
    n, best = len(turns) // 2, None
    limit = DELETE * n + 3 * INSERT
    distance = 0
    while distance * INSERT <= limit:
        for length in {n - distance, n + distance}:
            for target in targets(begin, end, length):
                found = align(turns, target, limit)
                if found and (best is None or found < best):
                    best, limit = found, found[0]
        distance += 1
    return best


def _joined(left: dict, right: dict) -> dict:
    """Join the best edits of two neighbouring parts over the place at which they meet."""
    out: dict = {}
    for (begin, middle), (cost, edits) in left.items():
        for (start, end), (more, rest) in right.items():
            if start == middle:
                found = cost + more, edits + rest
                if (begin, end) not in out or found < out[begin, end]:
                    out[begin, end] = found
    return out


def best_edits(turns: str) -> Found:
    """The cheapest edits of a conversation, and of these the first in ASCII order."""
    if len(turns) <= 2 * PART:
        return min(f for f in (_part(turns, START, START), _part(turns, START, ASSISTANT)) if f)
    places = START, SYSTEM, USER, ASSISTANT
    parts = []
    for at in range(0, len(turns), 2 * PART):
        turn = turns[at: at + 2 * PART]
        found = {(a, b): _part(turn, a, b) for a in places for b in places}
        parts.append({k: v for k, v in found.items() if v})
    while len(parts) > 1:
        parts = [_joined(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return min(v for (begin, end), v in parts[0].items() if begin == START and end in (START, ASSISTANT))


SPACE = " \t\n\v\f\r"
ORDER = ["conv_id", "turn", "role", "digest"]  # ascending, so null turns come first


def _marked(turns: DataFrame) -> DataFrame:
    """Each turn without its text: its role and its first fault."""
    content = F.rtrim("text", F.lit(SPACE))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    return (
        turns.select(*ORDER, (content == "").alias("empty"), F.right(content, F.lit(1)).isin(*".!?").alias("closed"))
        .withColumn("copy", copy)
        .select(*ORDER, "copy", F.when(F.col("empty"), BLANK).when(F.col("copy") > 1, REPEATED)
                .when(~F.col("closed"), TRUNCATED).otherwise(" ").alias("fault"))
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _tables(rows: Iterator[tuple], schema: str, size: int = 500) -> Iterator[pa.RecordBatch]:
    """Batches of the rows, with the column names of ``schema``."""
    names = [column.split()[0] for column in schema.split(", ")]
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*part, strict=True)], names)


def _audited(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, group in groupby(rows, itemgetter(0)):
        marks, distinct, first, last = [], 0, None, None
        for _, turn, role, fault in group:
            marks.append((role[:1] or " ") + fault)
            if turn is not None and turn != last:
                distinct, first, last = distinct + 1, turn if first is None else first, turn
        turns = "".join(marks)
        roles, faults = turns[::2], turns[1::2]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(roles))
        gaps = last - first + 1 - distinct if distinct else 0
        yield conv_id, gaps, *map(faults.count, (BLANK, REPEATED, TRUNCATED)), illegal, *best_edits(turns)


def _repaired(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The turns after the edits, as role and text."""
    length = len(edits) - edits.count("D")
    place = length % 2  # an odd length begins with the system turn
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        yield role if edit == "K" else ("user", "assistant")[place % 2], text
        place += 1


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for _, group in groupby(rows, itemgetter(0)):
        audit = next(group)  # the row with the edits comes first
        digest, between = hashlib.sha256(), b""
        for role, text in _repaired(audit[-1], (r[2:4] for r in group)):
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
        yield audit[0], digest.hexdigest()


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _prepared(turns: DataFrame) -> DataFrame:
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *text).withColumn("digest", digest)


def audits(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation in ``turns`` (``conv_id, turn, role, text``).

    Each turn's first fault counts: blank, repeated (role and text seen before) or
    truncated (no closing mark at the end).
    """
    kind = dict(turns.dtypes)["conv_id"]
    schema = f"conv_id {kind}, {REPORT}"
    marked = _marked(_prepared(turns)).repartition("conv_id").sortWithinPartitions(*ORDER, "copy")
    return marked.select("conv_id", "turn", "role", "fault").mapInArrow(lambda b: _tables(_audited(_rows(b)), schema), schema)


def repaired_turns(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """The conversations after the edits of ``audited``: ``conv_id, turn, role, text``, turns from 0."""
    return _edited(turns, audited, _new_turns, "turn long, role string, text string")


def _new_turns(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, group in groupby(rows, itemgetter(0)):
        audit = next(group)
        for turn, (role, text) in enumerate(_repaired(audit[-1], (r[2:4] for r in group))):
            yield conv_id, turn, role, text


def _edited(turns: DataFrame, audited: DataFrame, edit, columns: str) -> DataFrame:
    """Stream each conversation's turns, in order, behind the row that holds its edits."""
    schema = f"conv_id {dict(turns.dtypes)['conv_id']}, {columns}"
    none = F.lit(None)
    both = _prepared(turns).select("*", F.lit(1).alias("step"), none.cast("string").alias("audit")).unionByName(
        audited.select("conv_id", none.cast("long").alias("turn"), none.cast("string").alias("role"), none.cast("string").alias("text"),
                       none.cast("string").alias("digest"), F.lit(0).alias("step"), "audit"))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "step", *ORDER[1:])
    return ordered.select("conv_id", "turn", "role", "text", "audit").mapInArrow(lambda b: _tables(edit(_rows(b)), schema), schema)


def repair(turns: DataFrame) -> DataFrame:
    """``audits`` with ``repaired_sha256``, a digest of the repaired turns (``role:text``, one a line)."""
    audited = stored(audits(turns), "audits")
    return audited.join(_edited(turns, audited, _digests, "repaired_sha256 string"), "conv_id")
