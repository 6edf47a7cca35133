"""Repair of chat conversations, so that their roles alternate as training formats expect.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  Turns can be kept, deleted or given another role, and empty turns can be inserted;
each edit has a cost.  The cheapest edits are found by iterative-deepening A*: a depth-first search
tries the edits in the order of their letters under a bound on the cost, and the bound grows until
a path fits.  The first path is then both the cheapest and, among equals, the first in the alphabet.

The search needs two letters of each turn, the initial of its role and its fault.  Texts are never
gathered: the plan that the search returns is joined to them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.common import saved

WHITE_SPACE = " \t\n\x0b\f\r"
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: Where a conversation stands after a turn: at its start, or after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
#: The turn that can be inserted, or made of another one, in each state.
GIVEN = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Turns that complete a conversation which ends in each state.
MISSING = [0, 2, 1, 0]
#: Turn numbers of one part; parts of a long conversation are prepared by different tasks.
PART_TURNS = 1024
#: Turns searched at once; what follows them is known by its cost from each state.
SEARCHED_TURNS = 32
PLAN_TYPE = "array<struct<part: long, place: int, role: string>>"


@lru_cache(maxsize=50_000)
def cheapest_edits(roles: str, faults: str, state: int, after: tuple[int, ...]) -> tuple[int, str, int]:
    """Least cost, edits and last state for some turns, if the rest costs ``after`` from each state."""
    # No turn costs less than this, whatever its neighbours are.
    least = [min(after)]
    for fault in reversed(faults):
        least.append(least[-1] + (0 if fault == "." else DELETE))
    least.reverse()
    bound = least[0]
    while True:
        beyond, failed = inf, {}

        def search(i: int, state: int, spent: int) -> tuple[str, int] | None:
            nonlocal beyond
            expected = spent + (least[i] if i < len(roles) else after[state])
            if expected > bound:
                beyond = min(beyond, expected)
                return None
            if i == len(roles):
                return "", state
            if failed.get((i, state), inf) <= spent:
                return None
            edits = [("D", i + 1, state, DELETE), ("I", i, GIVEN[state], INSERT)]
            if faults[i] in ".t":
                extra = TRUNCATED if faults[i] == "t" else 0
                if roles[i] in NEXT[state]:
                    edits.append(("K", i + 1, NEXT[state][roles[i]], extra))
                edits.append(("R", i + 1, GIVEN[state], REROLE + extra))
            for letter, following, reached, cost in edits:
                if path := search(following, reached, spent + cost):
                    return letter + path[0], path[1]
            failed[i, state] = spent
            return None

        if path := search(0, state, 0):
            return bound, *path
        bound = beyond


def repair(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits: D(elete), I(nsert), K(eep), R(erole).

    Long conversations are searched from their last turns to their first.  No edits of a stretch are
    the beginning of others, so the first in the alphabet for each stretch are the first for all.
    """
    after = tuple(INSERT * n for n in MISSING)
    stretches = []
    for start in reversed(range(0, len(roles), SEARCHED_TURNS)):
        part = slice(start, start + SEARCHED_TURNS)
        found = [cheapest_edits(roles[part], faults[part], state, tuple(cost - min(after) for cost in after))
                 for state in (range(4) if start else [START])]
        after = tuple(cost + min(after) for cost, _, _ in found)
        stretches.append(found)
    state, edits = START, ""
    for found in reversed(stretches):
        _, letters, state = found[state]
        edits += letters
    return after[0], edits + "I" * MISSING[state]


def planned_turns(roles: str, edits: str) -> Iterator[tuple[int | None, str | None]]:
    """For each repaired turn its place in the damaged conversation and its new role, where there is one."""
    state, i = START, 0
    for letter in edits:
        if letter in "IR":
            state = GIVEN[state]
            yield (None if letter == "I" else i), ROLES[state]
        elif letter == "K":
            state = NEXT[state][roles[i]]
            yield i, None
        i += letter != "I"


def mark_turns(turns: DataFrame) -> DataFrame:
    """Turns in order (``part``, ``place``) with the initial of their role and their first fault."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-2 ** 63)).alias("part"))
    order = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return saved(rows.withColumn("place", F.row_number().over(order) - 1), "conversation_turns")


def fault_letters(marked: DataFrame) -> DataFrame:
    """Letters of each turn, without its text: ``role_letter``, and ``fault`` (b, d, t or a dot)."""
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    slim = marked.select("conv_id", "part", "place", "turn", F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("role_letter"),
                         F.sha2(F.concat("role", F.lit("\x00"), "text"), 256).alias("said"), last.alias("last"))
    # Repeats of a turn may lie in other parts; only digests are compared.
    again = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy("part", "place")) > 1
    fault = (F.when(F.col("last") == "", "b").when(F.col("again"), "d")
             .when(~F.col("last").isin(".", "!", "?"), "t").otherwise("."))
    return slim.withColumn("again", again).select("conv_id", "part", "place", "turn", "role_letter", fault.alias("fault"))


def plan_repairs(letters: DataFrame) -> DataFrame:
    """One row per conversation: counts of faults, and the cheapest edits with the turns they lead to."""
    in_order = F.array_sort(F.collect_list(F.struct("place", "role_letter", "fault")))
    parts = letters.groupBy("conv_id", "part").agg(
        in_order.alias("turns"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("n_turns"))
    part = F.struct("part", F.array_join("turns.role_letter", "").alias("roles"), F.array_join("turns.fault", "").alias("faults"))
    whole = (parts.select("conv_id", part.alias("part"), "low", "high", "n_turns").groupBy("conv_id")
             .agg(F.array_sort(F.collect_list("part")).alias("parts"),
                  F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("n_turns"), F.lit(0)).alias("gaps")))
    id_type = letters.schema["conv_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                roles, faults = ("".join(part[name] for part in row["parts"]) for name in ("roles", "faults"))
                places = [(part["part"], place) for part in row["parts"] for place in range(len(part["roles"]))]
                cost, edits = repair(roles, faults)
                plan = [{"part": None if i is None else places[i][0], "place": None if i is None else places[i][1], "role": role}
                        for i, role in planned_turns(roles, edits)]
                illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:])))
                rows.append({"conv_id": row["conv_id"], "gaps": row["gaps"], "blank": faults.count("b"),
                             "duplicate": faults.count("d"), "truncated": faults.count("t"), "illegal": illegal,
                             "cost": cost, "audit": edits, "plan": plan})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=returned)

    returned = pa.schema([("conv_id", pa.int64() if id_type == "bigint" else pa.string() if id_type == "string" else pa.int32())]
                         + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                         + [("audit", pa.string()), ("plan", pa.list_(pa.struct([
                             ("part", pa.int64()), ("place", pa.int32()), ("role", pa.string())])))])
    counts = ", ".join(f"{name} long" for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return whole.mapInArrow(search, f"conv_id {id_type}, {counts}, audit string, plan {PLAN_TYPE}")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair all conversations; returns an audit of each, and the repaired turns.

    ``turns`` has ``conv_id`` (a number or text), ``turn``, ``role`` and ``text``; other columns are not
    read.  Turns are taken by number, those without one first, then by role and text.  The first fault
    of a turn counts: blank, duplicate (its role and text occur earlier) or truncated (it does not end
    in ``.``, ``!`` or ``?``).  Null roles and texts count as one space; turns without a ``conv_id``
    belong to no conversation and are left out; an empty table gives two empty results.  Texts of any
    length stay in rows of their own.

    Audit: ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbours whose roles do not alternate), ``cost``, ``audit`` (a letter per edit).
    Turns: ``conv_id``, ``position``, ``role``, ``text``; a conversation may have none left.
    """
    marked = mark_turns(turns)
    plans = saved(plan_repairs(fault_letters(marked)), "conversation_plans")
    planned = plans.select("conv_id", F.posexplode("plan").alias("position", "step")).select(
        "conv_id", "position", "step.part", "step.place", F.col("step.role").alias("new_role"))
    texts = marked.select("conv_id", "part", "place", "role", "text")
    known = planned.where(F.col("place").isNotNull()).join(texts, ["conv_id", "part", "place"])
    repaired = known.select("conv_id", "position", F.coalesce("new_role", "role").alias("role"), "text").unionByName(
        planned.where(F.col("place").isNull()).select("conv_id", "position", F.col("new_role").alias("role"), F.lit("").alias("text")))
    return plans.drop("plan"), repaired


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """SHA-256 of the lines ``role:text`` of each conversation, to compare versions: ``conv_id``, ``sha256``.

    Turns pass through one by one in order, so a long conversation needs no more memory than a short one.
    """
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, hashlib.sha256()
        for batch in batches:
            done = []
            for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if conversation != current:
                    if current is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conversation, hashlib.sha256(line)
                else:
                    running.update(b"\n" + line)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([row[0] for row in done], batch.schema.field(0).type),
                                                  pa.array([row[1] for row in done])], names=["conv_id", "sha256"])
            kind = batch.schema.field(0).type
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([running.hexdigest()])], names=["conv_id", "sha256"])

    lines = repaired.select("conv_id", "position", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line")
            .mapInArrow(digest, f"conv_id {id_type}, sha256 string"))
