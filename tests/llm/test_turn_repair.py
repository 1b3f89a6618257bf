"""The repair of conversations against a search over all edits."""

import functools
import hashlib
import random

import pytest

from ordermart.llm import turn_repair


def searched(turns: str):
    """Least cost and first edits, by trying every edit at every place of the grammar."""
    @functools.cache
    def rest(i: int, state: str, inserted: int):
        found = [(0, "")] if i == len(turns) and state in "0a" else []

        def add(cost, edit, then):
            if then:
                found.append((cost + then[0], edit + then[1]))
        following = {"0": "su", "s": "u", "u": "a", "a": "u"}[state]
        if i < len(turns):
            add(2, "D", rest(i + 1, state, 0))
            for role in following if turns[i] != "-" else "":
                extra = 5 * turns[i].isupper()
                if turns[i].lower() == role:
                    add(extra, "K", rest(i + 1, role, 0))
                elif role != "s":
                    add(1 + extra, "R", rest(i + 1, role, 0))
        if inserted < 3:
            for role in following.replace("s", ""):
                add(5, "I", rest(i, role, inserted + 1))
        return min(found, default=None)
    return rest(0, "0", 0)


@pytest.mark.parametrize("part", [3, 16])
def test_cheapest_edits(monkeypatch, part):
    monkeypatch.setattr(turn_repair, "PART", part)
    draw = random.Random(5)
    for letters in ["ua", "uasx-", "uUaAsS-x", "UA", "sua", "us"] * 60:
        turns = "".join(draw.choices(letters, k=draw.randint(0, 12)))
        assert turn_repair.edits_of(turns) == searched(turns), turns


def conversations(spark):
    """Made-up turns: sound, doubled, blank, unfinished and out of place; one very long conversation."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi. "), (1, 2, "assistant", "Hi. "),
            (2, 5, "user", "One."), (2, 7, "user", "Two."), (2, None, None, None), (3, 0, "assistant", " \n"),
            (None, 1, "user", "cut off"), (None, 2, "assistant", "Yes!")]
    rows += [(4, k, "assistant" if k % 2 else "user",
              f"Line {k}.") for k in range(3000)]
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, edit string")


def test_audits(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "HELD_BYTES", 1000)
    found = {r[0]: tuple(r)[1:] for r in turn_repair.audit_conversations(conversations(spark)).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found[1] == (0, 0, 1, 0, 1, 2, "KKKD", sha("system:Be kind.", "user:Hello?", "assistant:Hi. "))
    assert found[2] == (1, 1, 0, 0, 2, 3, "DKR", sha("user:One.", "assistant:Two."))
    assert found[3] == (0, 1, 0, 0, 0, 2, "D", sha(""))
    assert found[None] == (0, 0, 0, 1, 0, 4, "DD", sha(""))
    assert found[4][4:7] == (0, 0, "K" * 3000)
    assert turn_repair.audit_conversations(conversations(spark).limit(0)).count() == 0


def test_repaired_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "A."), (1, 1, "user", "B."), (1, 2, "user", "C."), (1, 3, "user", "D.")],
                                  "conv_id long, turn int, role string, text string")
    found = [tuple(r)[1:] for r in turn_repair.repair_conversations(turns).orderBy("position").collect()]
    assert found == [(0, "K", "user", "A."), (1, "R", "assistant", "B."), (2, "K", "user", "C."), (3, "R", "assistant", "D.")]
