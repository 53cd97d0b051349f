"""Repair the structure of conversations with the cheapest edits.

A sound conversation starts with a system turn or none, and then a user and an
assistant take turns, the assistant last. Damaged ones have turns that are
blank, repeated, cut off, in the wrong role or missing. The repair keeps,
reroles, deletes and inserts turns at the least total cost; among equally cheap
repairs it takes the one whose audit, the letters of its edits, sorts first.

After each turn a conversation is in one of four states: nothing said yet, or
last said by the system, the user or the assistant. The repair is found by
divide and conquer (Hirschberg): cost vectors over these states run forward
from the start and backward from the end and meet in the middle, where the best
crossing splits the conversation into two independent halves. So it takes
memory in proportion to the conversation, and of each turn only two letters are
gathered: texts stay spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import stored, text_or_empty

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
ROLES = {"s": "system", "u": "user", "a": "assistant"}
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"

# States by who spoke last, and who may speak next in each.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
# Turns that are missing at the end, by state.
CLOSING = ("", 2 * INSERT, INSERT, "")

Steps = dict[tuple[int, int], tuple[int, str]]


def insertable(state: int) -> str:
    """The role that an inserted turn has."""
    return "a" if state == USER else "u"


@lru_cache(maxsize=64)
def steps(role: str, fault: str) -> Steps:
    """The cheapest edits that take one turn from each state to each other: turns inserted before it, then its own edit."""
    found: Steps = {}
    for start in range(4):
        state = start
        for inserted in range(3):
            options = [(DELETE, state)]
            if fault not in (BLANK, DUPLICATE):
                options += [(edit, NEXT[state, r]) for edit, allowed in ((KEEP, role), (REROLE, "ua")) for r in allowed if (state, r) in NEXT]
            for edit, end in options:
                cost = inserted * COST[INSERT] + COST[edit] + (fault == TRUNCATED and edit != DELETE)
                found[start, end] = min(found.get((start, end), (inf, "")), (cost, inserted * INSERT + edit))
            state = NEXT[state, insertable(state)]
    return found


def forward(turns: list[Steps], start: int) -> tuple[list[float], list[int]]:
    """The least cost of reaching each state after all ``turns``, and the order of the states by their audits.

    No audit begins with another one, since all cover the same turns. So the
    order stays right whatever follows.
    """
    cost = [0 if state == start else inf for state in range(4)]
    order = [0] * 4
    for turn in turns:
        best = [min(((cost[s] + c, order[s], edits) for (s, end), (c, edits) in turn.items() if end == state), default=(inf, 0, "")) for state in range(4)]
        places = sorted({b[1:] for b in best})
        cost, order = [b[0] for b in best], [places.index(b[1:]) for b in best]
    return cost, order


def backward(turns: list[Steps], ends: list[float]) -> list[float]:
    """The least cost from each state before ``turns``, given what each state costs after them."""
    for turn in reversed(turns):
        ends = [min(c + ends[end] for (s, end), (c, _) in turn.items() if s == state) for state in range(4)]
    return ends


def cheapest_edits(turns: list[Steps], start: int, ends: list[float]) -> list[str]:
    """The edits of each turn on the best way from ``start`` to an end."""
    if len(turns) == 1:
        (end, edits) = min(((end, edits) for (s, end), (_, edits) in turns[0].items() if s == start), key=lambda o: (turns[0][start, o[0]][0] + ends[o[0]], o[1]))
        return [edits + (CLOSING[end] if ends == CLOSING_COST else "")]
    middle = len(turns) // 2
    (reached, order), left = forward(turns[:middle], start), backward(turns[middle:], ends)
    crossing = min(range(4), key=lambda state: (reached[state] + left[state], order[state]))
    only = [0 if state == crossing else inf for state in range(4)]
    return cheapest_edits(turns[:middle], start, only) + cheapest_edits(turns[middle:], crossing, ends)


CLOSING_COST = [len(edits) * COST[INSERT] for edits in CLOSING]


@lru_cache(maxsize=10_000)
def repair(roles: str, faults: str) -> tuple[int, list[str], list[str]]:
    """Cost, edits and resulting roles of each turn of a conversation, given one letter a turn for role and fault."""
    if not roles:
        return 0, [], []
    edits = cheapest_edits([steps(r, f) for r, f in zip(roles, faults, strict=True)], NOTHING, CLOSING_COST)
    cost, state, given = 0, NOTHING, []
    for role, fault, letters in zip(roles, faults, edits, strict=True):
        cost += sum(COST[e] for e in letters) + (fault == TRUNCATED and DELETE not in letters)
        said = ""
        for edit in letters:
            if edit != DELETE:
                said += role if edit == KEEP else insertable(state)
                state = NEXT[state, said[-1]]
        given.append(said)
    return cost, edits, given


def repairs(roles: Column, faults: Column) -> Column:
    @F.arrow_udf("cost bigint, edits array<string>, given array<string>")
    def found(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct([("cost", pa.int64()), ("edits", pa.list_(pa.string())), ("given", pa.list_(pa.string()))])
        for batch in batches:
            yield pa.array([dict(zip(("cost", "edits", "given"), repair(r.as_py(), f.as_py()))) for r, f in zip(*batch, strict=True)], kind)

    return found.asNondeterministic()(roles, faults)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audits of all conversations, and their repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are taken by number, missing numbers first; those of equal
    number by role and text. Null roles and texts count as empty. A role is known
    by its first letter.

    An audit has ``conv_id``, the counts of ``blank``, ``duplicate`` and
    ``truncated`` turns (each turn counts once, under the first that applies),
    ``gaps`` in the turn numbers, ``illegal`` changes of speaker, ``cost`` and
    ``audit``. A repaired turn has ``conv_id``, ``place`` and ``part`` (its order
    in the conversation), ``role`` and ``text``; inserted turns have empty texts.
    """
    shown = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), text_or_empty("role").alias("role"), text_or_empty("text").alias("text"))
    # A global order, so that a very long conversation is spread over tasks. Its texts are not sampled whole.
    ordered = shown.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(50))).sortWithinPartitions("conv_id", "turn", "role", "text")
    ordered = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "conversation-turns")

    new = ordered.groupBy("conv_id", "role", F.sha2(F.col("text").cast("binary"), 256)).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    filled = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    judged = ordered.select("conv_id", "turn", "place", F.left("role", F.lit(1)).alias("role"), F.right(filled, F.lit(1)).alias("last")).join(new, "place", "left")
    fault = F.when(F.col("last") == "", BLANK).when(F.col("new").isNull(), DUPLICATE).when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    letters = F.struct("place", F.when(F.col("role").isin(*ROLES), F.col("role")).otherwise("?").alias("role"), fault.alias("fault"))
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    whole = judged.groupBy("conv_id").agg(F.array_sort(F.collect_list(letters)).alias("turns"), F.coalesce(numbers, F.lit(0)).alias("gaps"))
    whole = whole.select("conv_id", "gaps", "turns.place", F.array_join("turns.role", "").alias("roles"), F.array_join("turns.fault", "").alias("faults"))
    whole = stored(whole.withColumn("repair", repairs(F.col("roles"), F.col("faults"))), "conversation-repairs")

    counts = [F.regexp_count("faults", F.lit(letter)).cast("bigint").alias(name) for name, letter in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))]
    illegal = F.regexp_count("roles", F.lit("(?=..)(?!su|ua|au)")).cast("bigint").alias("illegal")
    audits = whole.select("conv_id", "gaps", *counts, illegal, "repair.cost", F.array_join("repair.edits", "").alias("audit"))

    edits = whole.select(F.explode(F.arrays_zip("place", "repair.edits", "repair.given")).alias("e")).select("e.place", "e.edits", "e.given").where("given != ''")
    said = F.posexplode(F.split("given", "")).alias("part", "given")
    edits = edits.select("place", F.replace("edits", F.lit(DELETE), F.lit("")).alias("edits"), said)
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    edit = F.substring("edits", F.col("part") + 1, F.lit(1))
    repaired = ordered.join(edits, "place").select(
        "conv_id", "place", "part",
        F.when(edit == KEEP, F.col("role")).otherwise(names[F.col("given")]).alias("role"),
        F.when(edit == INSERT, "").otherwise(F.col("text")).alias("text"))
    return audits, repaired
