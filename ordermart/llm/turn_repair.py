"""Repair of conversations whose turns got lost, doubled, emptied, cut or mislabelled.

A sound conversation is empty, or an optional system turn and then user and assistant
turns in alternation.  The turns are aligned with every such target whose length can
pay off, as words are with Wagner and Fischer's edit distance; what the best target so
far costs narrows the band of cells that later ones fill.  Among the cheapest repairs
the one whose edits read first in the alphabet is taken.

A long conversation is aligned part by part, from every place in the grammar to every
other, and the parts' edits are put together at the least cost: the result is the same.
"""

from __future__ import annotations

import functools
import hashlib
import marshal
import re
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ordermart.llm.texts import small_batches

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; an unfinished turn that stays costs extra
ROLES = {"u": "user", "a": "assistant"}
PART = 16                   # turns that are aligned at once
HELD_BYTES = 16 << 20       # texts of one conversation in memory; more are held in a temporary file
FINISHED = re.compile(rb"[.!?][ \t-\r]*\Z")
SOUND_PAIRS = {"su", "ua", "au"}
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")

# Turns are written as one letter each: the first of their role, x for another role, a capital
# if the text is unfinished, and - if the turn has to go.


def align(turns: str, target: str, limit: float) -> tuple[float, str]:
    """Cost and edits (K keep, R rerole, D delete, I insert) that turn ``turns`` into the roles ``target``.

    Only cells that a path of at most ``limit`` can cross are filled; without such a path the cost is infinite.
    """
    n, m = len(turns), len(target)

    def shift(rows: int, roles: int) -> int:
        return INSERT * (roles - rows) if roles > rows else DELETE * (rows - roles)

    costs = {(n, m): 0}  # of aligning what follows

    def steps(i: int, j: int) -> Iterator[tuple[str, float, tuple[int, int]]]:
        """The possible edits here, in alphabetical order."""
        if i < n:
            yield "D", DELETE, (i + 1, j)
        if j < m and target[j] != "s":
            yield "I", INSERT, (i, j + 1)
        if i < n and j < m and turns[i] != "-":
            extra = TRUNCATED if turns[i].isupper() else 0
            if turns[i].lower() == target[j]:
                yield "K", extra, (i + 1, j + 1)
            elif target[j] != "s":
                yield "R", REROLE + extra, (i + 1, j + 1)

    for i in range(n, -1, -1):
        for j in range(m, -1, -1):
            if (i, j) != (n, m) and shift(i, j) + shift(n - i, m - j) <= limit:
                costs[i, j] = min((c + costs.get(to, float("inf")) for _, c, to in steps(i, j)), default=float("inf"))
    total, edits, at = costs.get((0, 0), float("inf")), [], (0, 0)
    while total < float("inf") and at != (n, m):
        edit, _, at = next(s for s in steps(*at) if s[1] + costs.get(s[2], float("inf")) == costs[at])
        edits.append(edit)
    return total, "".join(edits)


# Places in the grammar: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)


def _target(start: int, system: bool, length: int) -> tuple[str, int]:
    """The roles that follow ``start``, and the place they lead to."""
    target = ("s" if system else "") + ("au" if start == USER else "ua") * length
    target = target[:length]
    return target, {"s": SYSTEM, "u": USER, "a": ASSISTANT}[target[-1]] if target else start


@functools.lru_cache(50_000)
def cheapest(turns: str, start: int, end: int) -> tuple[float, str]:
    """The least cost, and then the first edits, over all targets between two places in the grammar."""
    best = (DELETE * len(turns), "D" * len(turns)) if start == end else (float("inf"), "")
    for system in (False, True):
        if system and (start != START or "s" not in turns.lower()) or end == START or (end == SYSTEM and not system):
            continue
        for step in (1, -1):  # longer targets, then shorter ones, while they can match the best cost
            length = len(turns) + (step < 0) * step
            while length > 0 and (INSERT if step > 0 else -DELETE) * (length - len(turns)) <= best[0]:
                target, reached = _target(start, system, length)
                if reached == end:
                    found = align(turns, target, best[0])
                    best = min(best, found)
                elif end == SYSTEM and length > 1 and step > 0:
                    break
                length += step
    return best


def edits_of(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a whole conversation."""
    paths = {START: (0, "")}
    for at in range(0, len(turns), PART):
        part, last = turns[at:at + PART], at + PART >= len(turns)
        ends = (START, ASSISTANT) if last else (START, SYSTEM, USER, ASSISTANT)
        found = {}
        for end in ends:
            options = []
            for start, (cost, edits) in paths.items():
                more, further = cheapest(part, start, end)
                if more < float("inf"):
                    options.append((cost + more, edits + further))
            if options:
                found[end] = min(options)
        paths = found
    return min(paths[k] for k in (START, ASSISTANT) if k in paths)


class _Conversation:
    """The turns of one conversation as they come in order: letters and counts in memory, texts spooled."""

    def __init__(self, conv_id):
        self.conv_id, self.letters, self.turns = conv_id, bytearray(), []
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0
        self.before = None
        self.lines = tempfile.SpooledTemporaryFile(HELD_BYTES)

    def add(self, turn: int | None, role: str, text: bytes, repeated: bool) -> None:
        first = role[:1]
        letter = first if first in "sua" and first else "x"
        if not text.strip(b" \t\n\v\f\r"):
            self.blank, letter = self.blank + 1, "-"
        elif repeated:
            self.duplicate, letter = self.duplicate + 1, "-"
        elif not FINISHED.search(text):
            self.truncated, letter = self.truncated + 1, letter.upper()
        self.illegal += self.before is not None and self.before + first not in SOUND_PAIRS
        self.before = first
        if turn is not None:
            self.distinct += not self.turns or turn != self.turns[-1]
            self.turns = [*self.turns[:1], turn]
        self.letters += letter.encode()
        marshal.dump((role, text), self.lines)

    def repaired(self, edits: str) -> Iterator[tuple[str, str, bytes]]:
        """Edit, role and text of every turn; deleted ones too."""
        self.lines.seek(0)
        wanted = "u"
        for edit in edits:
            role, text = ("", b"") if edit == "I" else marshal.load(self.lines)
            if edit in "RI":
                role = ROLES[wanted]
            if edit != "D":
                wanted = "a" if role[:1] == "u" else "u"
            yield edit, role, text
        self.lines.close()

    def gaps(self) -> int:
        return self.turns[-1] - self.turns[0] + 1 - self.distinct if self.turns else 0


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[_Conversation]:
    current = None
    for batch in small_batches(batches):
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or current.conv_id != conv_id:
                if current:
                    yield current
                current = _Conversation(conv_id)
            current.add(*turn)
    if current:
        yield current


def _in_order(turns: DataFrame) -> DataFrame:
    """Whole conversations in one partition each, turn by turn, with repeats marked."""
    rows = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).cast("binary").alias("text"))
            .withColumn("digest", F.sha2("text", 256)).repartition("conv_id"))
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    return (rows.withColumn("repeated", F.row_number().over(seen) > 1)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "digest", "repeated")
            .select("conv_id", "turn", "role", "text", "repeated"))


def _mapped(turns: DataFrame, columns: str, rows_of: Callable[[_Conversation], Iterator[tuple]]) -> DataFrame:
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, held, size = to_arrow_schema(schema), [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), kinds)], schema=kinds)

        for conversation in _conversations(batches):
            for row in rows_of(conversation):
                held.append((conversation.conv_id, *row))
                size += 100 + sum(len(v) for v in row if isinstance(v, (str, bytes)))
                if size > 1 << 20:
                    yield batch()
                    held, size = [], 0
        if held:
            yield batch()

    return _in_order(turns).mapInArrow(run, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``position`` (from 0), ``edit``, ``role`` and ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  A null
    role or text counts as one space.  Turns without a number come first; those with equal
    numbers go by role and text digest.  Blank and repeated turns are deleted; an inserted turn
    has an empty text.  Rows without a ``conv_id`` are one conversation; an empty table gives none.
    """
    def rows_of(conversation: _Conversation) -> Iterator[tuple]:
        _, edits = edits_of(conversation.letters.decode())
        left = (t for t in conversation.repaired(edits) if t[0] != "D")
        return ((k, edit, role, text.decode("utf-8", "replace")) for k, (edit, role, text) in enumerate(left))
    return _mapped(turns, "position long, edit string, role string, text string", rows_of)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and repair of every conversation, one row each; see repair_conversations for odd rows.

    ``gaps``: numbers missing between the first and last turn.  ``blank``, ``duplicate`` and
    ``truncated``: turns by their first fault.  ``illegal``: neighbours whose roles can't follow each
    other.  ``cost`` and ``audit``: the cheapest edits.  ``repaired_sha256``: digest of the repaired
    turns as lines of role, colon and text.
    """
    def rows_of(c: _Conversation) -> Iterator[tuple]:
        cost, edits = edits_of(c.letters.decode())
        digest, between = hashlib.sha256(), b""
        for edit, role, text in c.repaired(edits):
            if edit != "D":
                digest.update(between + role.encode() + b":" + text)
                between = b"\n"
        yield (c.gaps(), c.blank, c.duplicate, c.truncated, c.illegal, int(cost), edits, digest.hexdigest())
    return _mapped(turns, REPORT, rows_of)
