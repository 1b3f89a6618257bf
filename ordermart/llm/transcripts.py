"""Chat transcripts to turns: a hidden Markov model recovers who speaks, then turns are rendered alike.

Each line shows one symbol: its speaker marker, what stands before it and its
shape.  The hidden states are the roles, each with a first and a later line of a
turn.  Viterbi's algorithm finds the most likely states of the whole transcript,
so that turns with unknown or missing markers get a role from their neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ordermart.llm.texts import map_texts

ROLES = ("system", "user", "assistant")
STATES = [(role, first) for role in ROLES for first in (True, False)]
NAMES = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q", "prompt", "me"),
    "assistant": ("assistant", "ai", "bot", "model", "agent", "answer", "a"),
}
ROLE_OF = {name: role for role, names in NAMES.items() for name in names}
#: A name at the start of a line with a colon, in brackets, or as a heading of its own.
MARKER = re.compile(r"\s*(?:#+\s*(\w{1,20})\s*:?\s*$|[<\[(*]+(\w{1,20})[>\])*:]+|(\w{1,20})\s*[:>](?=\s|$))\s*")
KINDS = ("system", "user", "assistant", "other", "none")
SYMBOLS = len(KINDS) * 3 * 4


def marker(line: str) -> tuple[str, int]:
    """The kind of speaker marker that a line starts with, and where the words after it begin."""
    found = MARKER.match(line)
    if not found:
        return "none", 0
    return ROLE_OF.get(next(filter(None, found.groups())).lower(), "other"), found.end()


def symbols(lines: list[str]) -> np.ndarray:
    """One observed symbol per line."""
    out, before = np.empty(len(lines), np.int64), 0  # before: 0 start, 1 blank line, 2 text
    for k, line in enumerate(lines):
        text = line.rstrip()
        shape = 0 if not text else 1 if text.endswith("?") else 2 if len(text) < 80 else 3
        out[k] = (KINDS.index(marker(line)[0]) * 3 + before) * 4 + shape
        before = 2 if text else 1
    return out


@dataclass(frozen=True)
class SpeakerModel:
    """Log probabilities of the first state, of state changes and of symbols."""

    start: np.ndarray
    change: np.ndarray
    shown: np.ndarray

    def states(self, seen: np.ndarray) -> np.ndarray:
        """Viterbi: the most likely state of each line."""
        score, back = self.start + self.shown[:, seen[0]], np.empty((len(seen), len(STATES)), np.int8)
        for k in range(1, len(seen)):
            each = score[:, None] + self.change
            back[k] = each.argmax(axis=0)
            score = each.max(axis=0) + self.shown[:, seen[k]]
        path = np.empty(len(seen), np.int64)
        path[-1] = score.argmax()
        for k in range(len(seen) - 1, 0, -1):
            path[k - 1] = back[k, path[k]]
        return path


def fit_speaker_model(labelled: DataFrame) -> SpeakerModel:
    """Count states, changes and symbols over all ``labelled`` transcripts; Spark sums the counts.

    ``labelled`` has ``lines``, an array of (text, role, first) structs per transcript;
    lines with other roles than ROLES end a transcript.  Unseen events keep a small
    probability, so a model can be fitted on no rows too.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start, change, shown = np.zeros(len(STATES)), np.zeros((len(STATES),) * 2), np.zeros((len(STATES), SYMBOLS))
        for frame in frames:
            for lines in frame["lines"]:
                lines = [] if lines is None else list(lines)
                known = [x["role"] in ROLES and x["text"] is not None for x in lines]
                lines = lines[:known.index(False)] if False in known else lines
                if lines:
                    path = [STATES.index((x["role"], bool(x["first"]))) for x in lines]
                    start[path[0]] += 1
                    np.add.at(change, (path[:-1], path[1:]), 1)
                    np.add.at(shown, (path, symbols([x["text"] for x in lines])), 1)
        for table, values in enumerate((start, change, shown)):
            yield pd.DataFrame({"part": table, "cell": np.arange(values.size), "n": values.ravel()}).query("n > 0")

    counts = labelled.select("lines").mapInPandas(count, "part int, cell int, n double").groupBy("part", "cell").sum("n")
    tables = [np.full(len(STATES), 0.1), np.full((len(STATES),) * 2, 0.1), np.full((len(STATES), SYMBOLS), 0.1)]
    for part, cell, n in counts.collect():
        tables[part].flat[cell] += n
    return SpeakerModel(*(np.log(t / t.sum(axis=-1, keepdims=True)) for t in tables))


def turns_of(text: str, model: SpeakerModel) -> list[dict[str, str]]:
    """The turns of one transcript, without speaker markers and outer white space; empty turns are left out."""
    lines, turns = text.split("\n"), []
    for line, state in zip(lines, model.states(symbols(lines))):
        role, first = STATES[state]
        if first or not turns or turns[-1]["role"] != role:
            turns.append({"role": role, "text": line[marker(line)[1]:] if first else line})
        else:
            turns[-1]["text"] += "\n" + line
    return [t | {"text": t["text"].strip()} for t in turns if t["text"].strip()]


def render(turns: list[dict[str, str]]) -> str:
    """One canonical text; the delimiters are broken up where a turn's own text holds them."""
    return "".join(f"<|{t['role']}|>\n{t['text'].replace('<|', '< |')}\n<|end|>\n" for t in turns)


def format_chats(transcripts: DataFrame, model: SpeakerModel, keys: tuple[str, ...]) -> DataFrame:
    """The key columns, ``turns`` (role, text) and ``chat``, the canonical rendering, for every row.

    ``transcripts`` has the raw ``text``.  Null and blank texts have no turns and an empty chat.
    """
    def parse(text: bytes | None) -> tuple[list[dict[str, str]], str]:
        turns = turns_of((text or b"").decode("utf-8", "replace"), model)
        return turns, render(turns)

    return map_texts(transcripts, "turns array<struct<role:string,text:string>>, chat string", parse, keys)
