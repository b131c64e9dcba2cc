"""Chat formatting: repairs the order of roles at the least cost, then renders the conversation.

A conversation may open with a system turn; then user and assistant take turns, user first.
Where the given roles break that order, turns are merged, get another role, or empty turns are
put between them. A turn's choices are a matrix of costs from the role before it to its own, and
such matrices combine associatively. So a long conversation is repaired in blocks: each block
becomes one matrix, and the cheapest way through the blocks tells each where to start and end.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quiver.llm.arrow import map_column

#: The role of the turn before; none at the start.
STATES = ("", "system", "user", "assistant")
#: Who may speak after whom.
NEXT = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, INSERT, NEVER = 4, 6, 1 << 60
#: The cost of another role for a turn; a role that is none of these, or null, is ``unknown``.
RELABEL = {
    "system": {"system": 0, "user": 1},
    "user": {"user": 0, "assistant": 7},
    "assistant": {"assistant": 0, "user": 7},
    "unknown": {"user": 0, "assistant": 0},
}
ALIASES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
OPEN, CLOSE, GAP = "<|im_start|>{}\n", "<|im_end|>\n", "\n\n"
#: So many successive turn numbers are repaired and rendered together: 2 to the power of this.
BLOCK_BITS = 10

Matrix = Sequence[Sequence[int]]


def between(before: str, role: str) -> tuple[str, ...] | None:
    """The fewest empty turns that let ``role`` follow ``before``; None if it never can."""
    ways: list[tuple[str, ...]] = [()]
    for way in ways:
        after = NEXT[way[-1] if way else before]
        if role in after:
            return way
        ways += [(*way, r) for r in after if r not in way]
    return None


def step(before: str, role: str) -> tuple[int, tuple[str, ...] | None]:
    """The cost of a turn of ``role`` after one of ``before``, and the empty turns between; None if the two merge."""
    way = between(before, role)
    cost = NEVER if way is None else INSERT * len(way)
    return (MERGE, None) if before == role and cost >= MERGE else (cost, way)


STEPS = {(b, r): step(b, r) for b in STATES for r in STATES[1:]}
#: Per given role, the cost from each state to each state.
TURNS = {
    given: [[NEVER, *(min(NEVER, STEPS[b, r][0] + to.get(r, NEVER)) for r in STATES[1:])] for b in STATES]
    for given, to in RELABEL.items()
}


def cheapest(steps: Iterable[Matrix], enter: int = 0, leave: int | None = None) -> tuple[list[int], list[int]]:
    """The costs of reaching each state, and the states after each step on the cheapest way to ``leave``.

    Without ``leave`` the way ends in the cheapest state. Of equally cheap ways, the one with the
    first states in the order of ``STATES`` is taken, looking from the end.
    """
    costs, back = [0 if s == enter else NEVER for s in range(len(STATES))], []
    for matrix in steps:
        found = [min((c + row[r], s) for s, (c, row) in enumerate(zip(costs, matrix))) for r in range(len(STATES))]
        costs = [min(c, NEVER) for c, _ in found]
        back.append([s for _, s in found])
    at, states = costs.index(min(costs)) if leave is None else leave, []
    for came in reversed(back):
        states.append(at)
        at = came[at]
    return costs, states[::-1]


@lru_cache(10_000)
def repaired(roles: tuple[str, ...], enter: int, leave: int | None) -> list[int]:
    return cheapest((TURNS[r] for r in roles), enter, leave)[1]


def render(turns: Sequence[dict], enter: int = 0, leave: int | None = None, last: bool = True) -> tuple:
    """The text of one block, and how many turns were merged, got another role, and were put in.

    ``last`` closes the last turn. The texts of a conversation's blocks, one after another, are the conversation.
    """
    roles = tuple(t["role"] for t in turns)
    before, out, merged, relabelled, inserted = STATES[enter], [], 0, 0, 0
    for turn, state in zip(turns, repaired(roles, enter, leave)):
        role = STATES[state]
        empty = STEPS[before, role][1]
        if empty is None:
            out.append(GAP)
            merged += 1
        else:
            out.append(CLOSE if before else "")
            out += [OPEN.format(r) + CLOSE for r in empty]
            out.append(OPEN.format(role))
            inserted += len(empty)
        out.append(turn["text"].replace("<|im_", "<im_"))
        relabelled += role != turn["role"]
        before = role
    return "".join([*out, CLOSE if last else ""]), merged, relabelled, inserted


def block_borders(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``part``, and the states in which the block starts and ends, for conversations of several blocks.

    One task gets one small matrix per block of a conversation, never its turns.
    """
    spread = turns.groupBy("conv_id").agg(F.min("part").alias("first"), F.max("part").alias("final"))
    long = turns.join(spread.where("first < final"), "conv_id", "left_semi")
    blocks = long.groupBy("conv_id", "part").agg(F.sort_array(F.collect_set(F.struct("turn", "role", "mark"))).alias("turns"))

    def product(column: pa.Array) -> list[pa.Array]:
        all_roles = [[TURNS[r] for r in roles] for roles in column.to_pylist()]
        return [pa.array([[cheapest(r, s)[0] for s in range(len(STATES))] for r in all_roles], pa.list_(pa.list_(pa.int64())))]

    blocks = blocks.select("conv_id", "part", F.col("turns.role").alias("roles"))
    blocks = map_column(blocks, "roles", product, "costs array<array<bigint>>", keep=["conv_id", "part"])
    whole = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("blocks"))

    def borders(column: pa.Array) -> list[pa.Array]:
        found = []
        for blocks in column.to_pylist():
            states = cheapest(b["costs"] for b in blocks)[1]
            found.append([
                {"part": b["part"], "enter": enter, "leave": leave, "last": b is blocks[-1]}
                for b, enter, leave in zip(blocks, [0, *states], states)
            ])
        kind = pa.struct([("part", pa.int64()), ("enter", pa.int32()), ("leave", pa.int32()), ("last", pa.bool_())])
        return [pa.array(found, pa.list_(kind))]

    fields = "borders array<struct<part: bigint, enter: int, leave: int, last: boolean>>"
    return map_column(whole, "blocks", borders, fields, keep=["conv_id"]).select("conv_id", F.inline("borders"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation of ``conv_id``, ``turn``, ``role`` and ``text``, repaired and rendered.

    Returns ``conv_id``, ``part``, ``text``, ``n_turns``, ``n_merged``, ``n_relabelled`` and
    ``n_inserted``. A conversation of up to 1024 turns has one row. A longer one has a row for each
    1024 turn numbers; its texts in the order of ``part`` are the conversation. Turns are ordered by number, those without one last; equal
    numbers by role and a hash of the text. A row delivered more than once is one turn. Null
    texts are empty. Roles are read without regard to case and outer spaces; a missing or unknown
    one becomes user or assistant, whichever costs less. A turn without ``conv_id`` is a
    conversation of its own. Turn markers inside texts lose their bar, so no text can open or
    close a turn. Further columns are ignored; an empty table gives an empty result.
    """
    role = F.lower(F.trim("role"))
    for alias, name in ALIASES.items():
        role = F.when(role == alias, name).otherwise(role)
    turns = conversations.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1)).alias("turn"),
        F.when(role.isin(*STATES[1:]), role).otherwise("unknown").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("mark", F.xxhash64("text"))
    orphan = F.xxhash64("turn", "role", "text")
    long = turns.groupBy("conv_id").count().where(F.col("count") > 1 << BLOCK_BITS).select("conv_id", F.lit(True).alias("long"))
    part = F.when(F.col("conv_id").isNull(), orphan).when(F.col("long"), F.shiftright("turn", BLOCK_BITS)).otherwise(F.lit(0))
    turns = turns.join(long, "conv_id", "left").withColumn("part", part).drop("long")
    blocks = turns.groupBy("conv_id", "part").agg(F.sort_array(F.collect_set(F.struct("turn", "role", "mark", "text"))).alias("turns"))
    blocks = blocks.join(block_borders(turns.drop("text")), ["conv_id", "part"], "left")
    said = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    block = F.struct(said.alias("turns"), F.coalesce("enter", F.lit(0)).alias("enter"), "leave", F.coalesce("last", F.lit(True)).alias("last"))

    def run(column: pa.Array) -> list[pa.Array]:
        found = [(*render(**b.as_py()), len(b["turns"])) for b in column]
        kinds = [pa.string(), *[pa.int64()] * 4]
        return [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]

    fields = "text string, n_merged bigint, n_relabelled bigint, n_inserted bigint, n_turns bigint"
    return map_column(blocks.select("conv_id", "part", block.alias("block")), "block", run, fields, keep=["conv_id", "part"])
