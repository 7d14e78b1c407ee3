"""Repairing the order of roles in conversations at least cost.

A legal conversation has at most one system turn, first, and then user and assistant turns in
alternation, beginning with the user. Dynamic programming over this automaton finds the cheapest
mix of merged turns, relabelled turns and empty turns put in, and the result is rendered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import stored
from shelfwise.llm.groups import runs

ROLES = ("system", "user", "assistant")
START = 3  # the state before any turn; the others are the role of the last turn
MERGE, NAME, RELABEL, INSERT = 1, 1, 2, 3  # NAME: a turn whose role is missing or unknown gets one
NEVER = 10 ** 9
# What may follow each state without a repair, and the role of the empty turn that makes the rest possible.
NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
BETWEEN = {(START, 2): 1, (0, 2): 1, (1, 1): 2, (2, 2): 1}


def step(role: int, state: int, to: int) -> tuple[int, str]:
    """Cost of giving a turn of `role` (-1: unknown) the role `to` after `state`, and how it is joined."""
    named = 0 if role == to else NAME if role < 0 else RELABEL
    ways = [(0, "keep")] if to in NEXT[state] else []
    ways += [(MERGE, "merge")] if state == to else []
    ways += [(INSERT, "insert")] if (state, to) in BETWEEN else []
    cost, way = min(ways, default=(NEVER, ""))
    return cost + named, way


# Per role (unknown last), the costs from state to state; START is never entered.
COSTS = np.array([[[step(r, s, t)[0] if t < START else NEVER for t in range(4)] for s in range(4)] for r in (0, 1, 2, -1)])


def totals(roles: list[int]) -> np.ndarray:
    """Least cost of a stretch of turns from each state to each state."""
    best = np.where(np.eye(4, dtype=bool), 0, NEVER)
    for role in roles:
        best = np.minimum((best[:, :, None] + COSTS[role][None]).min(axis=1), NEVER)
    return best


def final_state(costs: np.ndarray) -> int:
    """The cheaper of the user and assistant states, or system where neither can be reached."""
    return 1 + int(np.argmin(costs[1:3])) if min(costs[1:3]) < NEVER else 0


def repair(roles: tuple[int, ...], enter: int = START, leave: int | None = None) -> list[tuple[int, str, int]]:
    """(role, way, cost) per turn on the cheapest path from `enter` to `leave`, by default any user or
    assistant state. Of equal costs, the first role in ROLES is taken."""
    costs, back = np.where(np.arange(4) == enter, 0, NEVER), []
    for role in roles:
        ways = costs[:, None] + COSTS[role]
        back.append(ways.argmin(axis=0))
        costs = np.minimum(ways.min(axis=0), NEVER)
    state = final_state(costs) if leave is None else leave
    path = []
    for role, before in zip(reversed(roles), reversed(back)):
        cost, way = step(role, int(before[state]), state)
        path.append((state, way, cost))
        state = int(before[state])
    return path[::-1]


_short = lru_cache(1 << 16)(repair)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Renders conversations with their roles repaired: a row per turn given, in order of `position`.

    `turns` has conv_id, turn, role and text. Returns conv_id, position, role (after repair), action
    (keep, merge or insert, after "relabel" where the role changed), cost and rendered.
    Joined in order, the rendered parts of a conversation are its whole text; a merged turn goes on
    with the one before it, and an inserted empty turn is rendered in front of the turn that needs it.

    Turns are ordered by number, those without one last, and ties by role and text. Repeated rows
    are turns of their own. Null texts count as empty, roles are compared without case or space, and rows
    without a conv_id form one conversation. A system turn that nothing follows stays as it is.

    A conversation of any length is cut into blocks, as the tasks of a sort hold it. The costs between
    all states of a block are enough to choose the states at its borders; then blocks are repaired alone.
    """
    role = F.lower(F.trim("role"))
    code = F.coalesce(F.array_position(F.array(*map(F.lit, ROLES)), role) - 1, F.lit(-1)).cast("int")
    rows = turns.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"), "turn", code.alias("code"),
                        F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv", F.asc_nulls_last("turn"), "code", F.xxhash64("text")]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 40
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv"), batch.column("code"), batch.column("text"), pa.array(np.arange(at, at + batch.num_rows))],
                names=["conv", "code", "text", "position"])
            at += batch.num_rows

    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(number, "conv string, code int, text string, position long"), "turns")
    placed = placed.withColumn("block", F.shiftright("position", 40))
    cut = (placed.groupBy("conv").agg(F.min("block").alias("first"), F.max("block").alias("last"))
           .where("first < last").select("conv"))
    # Only the first and last conversation of a block can go on in another, so few blocks are left here.
    borders = (placed.select("conv", "block", "position", "code").join(cut, "conv").repartition("conv", "block")
               .sortWithinPartitions("conv", "block", "position").mapInArrow(_weigh, "conv string, block long, costs array<long>")
               .repartition("conv").sortWithinPartitions("conv", "block")
               .mapInArrow(_choose_borders, "conv string, block long, enter long, leave long, last boolean"))
    # A conversation in one block enters at the start and may leave anywhere (-1).
    whole = placed.join(borders, ["conv", "block"], "left").fillna({"enter": START, "leave": -1, "last": True})
    keys = ["conv", "block", "position"]
    return (whole.repartition("conv", "block").sortWithinPartitions(*keys)
            .mapInArrow(_render, "conv string, position long, role string, action string, cost long, rendered string")
            .select(F.when(F.col("conv") != "", F.col("conv")).cast(turns.schema["conv_id"].dataType).alias("conv_id"),
                    "position", "role", "action", "cost", "rendered"))


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in runs(batches, "conv", "block"):
        conv, block = part[["conv", "block"]].iloc[0]
        yield pa.RecordBatch.from_arrays([pa.array([conv]), pa.array([int(block)]), pa.array([totals(part["code"]).ravel().tolist()])],
                                         names=["conv", "block", "costs"])


def _choose_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states in which the cheapest path enters and leaves each block of a conversation."""
    for part in runs(batches, "conv"):
        costs, back = np.where(np.arange(4) == START, 0, NEVER), []
        for block in part["costs"]:
            ways = costs[:, None] + np.reshape(block, (4, 4))
            back.append(ways.argmin(axis=0))
            costs = np.minimum(ways.min(axis=0), NEVER)
        states = [final_state(costs)]
        for before in reversed(back):
            states.append(int(before[states[-1]]))
        states.reverse()
        last = [False] * (len(part) - 1) + [True]
        yield pa.RecordBatch.from_arrays([pa.array(part["conv"]), pa.array(part["block"]), pa.array(states[:-1]),
                                          pa.array(states[1:]), pa.array(last)], names=["conv", "block", "enter", "leave", "last"])


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"conv": pa.string(), "position": pa.int64(), "role": pa.string(), "action": pa.string(), "cost": pa.int64(),
             "rendered": pa.string()}
    table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds))
    out: list[tuple] = []
    for part in runs(batches, "conv", "block"):
        conv, enter, leave, last = (part[c].iloc[0] for c in ("conv", "enter", "leave", "last"))
        codes = tuple(part["code"].tolist())
        path = (_short if len(codes) < 100 else repair)(codes, int(enter), None if leave < 0 else int(leave))
        state = int(enter)
        for (to, way, cost), code, text, position in zip(path, codes, part["text"], part["position"]):
            if way == "merge":
                shown = f"\n\n{text}"
            else:
                empty = f"<|{ROLES[BETWEEN[state, to]]}|>\n<|end|>\n" if way == "insert" else ""
                shown = ("" if state == START else "<|end|>\n") + f"{empty}<|{ROLES[to]}|>\n{text}"
            out.append((conv, position, ROLES[to], way if code == to else f"relabel {way}", cost, shown))
            state = to
        if last:
            out[-1] = (*out[-1][:-1], out[-1][-1] + "<|end|>\n")
        if len(out) >= 2000:
            yield table(out)
            out = []
    if out:
        yield table(out)
