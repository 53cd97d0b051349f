"""Conversation repair against a search through all edits. All conversations are made up for the tests."""

import random
import re
from collections import defaultdict
from functools import lru_cache

import pytest

from sensorlake.llm import repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, fault string"


def searched(roles, faults):
    """Least cost and audit, by trying every edit at every turn."""

    @lru_cache(None)
    def best(i, last, inserted):
        options = [(0, "")] if i == len(roles) and last in ("", "a") else []

        def add(cost, letter, after):
            options.append((cost + after[0], letter + after[1]))

        due = "a" if last == "u" else "u"
        if inserted < 3:
            add(2, "I", best(i, due, inserted + 1))
        if i < len(roles):
            add(3, "D", best(i + 1, last, 0))
            if faults[i] not in "bd":
                cut = faults[i] == "t"
                if roles[i] == due or (roles[i] == "s" and not last):
                    add(cut, "K", best(i + 1, roles[i], 0))
                add(2 + cut, "R", best(i + 1, due, 0))
        return min(options, default=(10**9, ""))

    return best(0, "", 0)


@pytest.mark.parametrize("most", [6, 70])
def test_repairs_are_the_cheapest(most):
    rng = random.Random(most)
    for _ in range(20_000 // most):
        n = rng.randint(0, most)
        roles, faults = ("".join(rng.choices(letters, k=n)) for letters in ("sua?", "--tbd"))
        cost, edits, given = repair.repair(roles, faults)
        assert (cost, "".join(edits)) == searched(roles, faults)
        assert re.fullmatch("(s?(ua)+)?", "".join(given))


def test_tables_of_odd_conversations(spark):
    long = [(5, t, "assistant" if t % 2 else "user", f"turn {t}. " + "long " * (20_000 if t == 3 else 0) + ".") for t in range(900)]
    made = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, None, None, None), (2, 4, "tool", "cut off"), (2, 7, "user", " \t\n"),
        (3, 1, "user", "Same."), (3, 1, "user", "Same."), (3, 2, "assistant", "Ok."), (3, 2, "assistant", "Ok. \n"),
        (None, 0, "assistant", "Lost."), *long,
    ]
    random.Random(1).shuffle(made)
    audits, repaired = repair.repair_conversations(spark.createDataFrame([(*row, "own", "own") for row in made], SCHEMA))
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in audits.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 2, 0, 1, 2, 9, "DDD"),
        3: (0, 0, 1, 0, 2, *searched("uuaa", "-d--")),
        None: (0, 0, 0, 0, 0, 2, "IK"),
        5: (0, 0, 0, 0, 0, 0, "K" * 900),
    }
    texts = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: (r.place, r.part)):
        texts[r.conv_id].append((r.role, r.text))
    assert texts[5] == [(role, text) for _, _, role, text in sorted(long, key=lambda row: row[1])]
    assert texts[None] == [("user", ""), ("assistant", "Lost.")]
    assert 2 not in texts


def test_no_conversations(spark):
    assert [table.count() for table in repair.repair_conversations(spark.createDataFrame([], SCHEMA))] == [0, 0]
