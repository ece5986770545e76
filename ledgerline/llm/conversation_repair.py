"""Repairing the structure of conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant turns
in alternation, at least one of each, or no turns at all. Edits lead to one:
keep a turn (K), give it the role that fits (R, 2 points), delete it (D, 3), or
insert an empty turn (I, 2). Blank turns and repeats of an earlier one have to go;
a truncated turn costs 1 more if it stays.

A turn number and what came last (nothing, system, user, assistant) form a node;
edits are arcs between nodes. A first pass from the end finds every node's least
cost and so the arcs that cheapest repairs use. Among these the repair with the
least sequence of letters is chosen by prefix doubling: nodes are ranked by their
first letter, then by two letters, four, and so on, each time by their rank and
the rank of the node that many letters on. The doubled pointers then give all
edits of a repair at once.

Texts never meet in one task: for each turn, one character goes into the search.
Its memory grows with the turns of a conversation, by about 500 bytes each.

Defined cases: turns go in order of ``turn``, null first, and equal ones in order
of role and text. A null role or text is empty. Repeated rows are repeated turns.
Rows without a conversation id take no part. Conversations that only
``conversations`` names have nothing to repair. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.digests import joined_sha256
from ledgerline.llm.groups import with_group_first
from ledgerline.llm.running import in_blocks, running
from ledgerline.llm.tables import stored
from ledgerline.llm.words import small_batches

WHITE = " \t\n\x0b\x0c\r"
TURNS_AT_ONCE = 50_000
TURNS_IN_BLOCK = 1024
TEXTS_IN_PART = 64

# What came last: nothing, a system turn, a user turn, an assistant turn. NEVER marks what is not allowed.
NOTHING, SYSTEM, USER, ASSISTANT, NEVER = range(5)
# The state after an inserted or changed turn, and after a kept one that begins with s, u, a or another letter.
FITTING = np.array([USER, USER, ASSISTANT, USER])
KEPT = np.array([[SYSTEM, NEVER, NEVER, NEVER], [USER, USER, NEVER, USER], [NEVER, NEVER, ASSISTANT, NEVER], [NEVER] * 4])
SOUND, TRUNCATED, USELESS = range(3)
DELETE, INSERT, CHANGE, CUT = 3, 2, 2, 1
LETTERS = np.frombuffer(b"DIKR", np.uint8)
FAR = 1 << 40


def _least_costs(role: np.ndarray, fault: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The least cost from every node to a sound end, for all conversations at once, from their ends on.

    A conversation has a layer of nodes before each turn and one after the last.
    """
    cost = np.full((length.sum() + len(length), NEVER + 1), FAR)
    order = np.argsort(-length, kind="stable")
    ends, longest = (first + length)[order], -length[order]
    turn_of = first - np.arange(len(first))
    for back in range(length.max(initial=0) + 1):
        some = order[: np.searchsorted(longest, -back, side="right")]
        layer = ends[: len(some)] - back
        if back:
            turn = turn_of[some] + length[some] - back
            after = cost[layer + 1]
            stays = (CUT * (fault[turn] == TRUNCATED) + FAR * (fault[turn] == USELESS))[:, None]
            now = np.minimum(after[:, :NEVER] + DELETE, stays + after[:, FITTING] + CHANGE)
            now = np.minimum(now, stays + np.take_along_axis(after, KEPT[role[turn]], axis=1))
        else:
            now = np.tile(np.array([0, FAR, FAR, 0]), (len(some), 1))
        for _ in range(2):
            now = np.minimum(now, now[:, FITTING] + INSERT)
        cost[layer, :NEVER] = now
    return cost


def _arcs(cost: np.ndarray, role: np.ndarray, fault: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The node that each edit (in the order of ``LETTERS``) leads to on a cheapest repair, or -1."""
    layers, state = np.arange(len(cost))[:, None], np.arange(NEVER)
    turn = np.cumsum(~last) - 1
    role, fault = (np.where(last, 0, x[turn]) if len(x) else np.zeros(len(last), np.int64) for x in (role, fault))
    stays = (CUT * (fault == TRUNCATED) + FAR * (fault == USELESS))[:, None]
    after = np.where(last[:, None], FAR, np.roll(cost, -1, axis=0))
    to = np.stack([np.broadcast_to(state, (len(cost), NEVER)), np.broadcast_to(FITTING, (len(cost), NEVER)), KEPT[role], np.broadcast_to(FITTING, (len(cost), NEVER))])
    price = np.stack([np.take_along_axis(after, to[0], 1) + DELETE, np.take_along_axis(cost, to[1], 1) + INSERT, np.take_along_axis(after, to[2], 1) + stays, np.take_along_axis(after, to[3], 1) + stays + CHANGE])
    node = (layers + np.array([1, 0, 1, 1])[:, None, None]) * NEVER + to
    return np.where((price == cost[:, :NEVER]) & (price < FAR), node, -1).reshape(4, -1)


def least_paths(arcs: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes on the least path from each start, the letter taken at each, and the paths' lengths."""
    nodes = np.arange(arcs.shape[1])
    ended = (arcs < 0).all(axis=0)
    letter = np.where(ended, 0, (arcs >= 0).argmax(axis=0) + 1)
    jump = np.where(ended, nodes, arcs[np.maximum(letter - 1, 0), nodes])
    rank = letter
    while not ended[jump].all():
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
    # Of a node's arcs, the least path takes the one with the least letter, then with the least rest.
    value = np.where(arcs >= 0, np.arange(4)[:, None] * (rank.max(initial=0) + 1) + rank[arcs], np.iinfo(np.int64).max)
    letter = value.argmin(axis=0)
    pointers = [np.where(ended, nodes, arcs[letter, nodes])]
    while not ended[pointers[-1]].all():
        pointers.append(pointers[-1][pointers[-1]])
    at, length = start, np.zeros(len(start), np.int64)
    for power in reversed(range(len(pointers))):
        further = ~ended[pointers[power][at]]
        at, length = np.where(further, pointers[power][at], at), length + further * (1 << power)
    length += ~ended[start]
    step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    path = np.repeat(start, length)
    for power, pointer in enumerate(pointers):
        path = np.where(step >> power & 1, pointer[path], path)
    return path, letter[path], length


def repair(codes: list[str]) -> tuple[list[str], list[int], list[int], list[str], list[str]]:
    """For conversations given as one character a turn: audit, cost, illegal neighbours, what happens to each turn, what comes before it.

    A turn is kept (K), deleted (D) or gets a role (u, a). What comes before a turn,
    or after the last, is 0 (nothing), 1 (a user turn), 2 (an assistant turn), 5 or 7 (both, user last or first).
    """
    length = np.array([len(c) for c in codes], np.int64)
    role, fault = np.divmod(np.frombuffer("".join(codes).encode(), np.uint8).astype(np.int64) - ord("A"), 3)
    first = np.cumsum(length + 1) - length - 1
    last = np.zeros(length.sum() + len(length), bool)
    last[first + length] = True
    cost = _least_costs(role, fault, length, first)
    path, edit, steps = least_paths(_arcs(cost, role, fault, last), first * NEVER + NOTHING)
    layer, state = np.divmod(path, NEVER)
    added = FITTING[state] - USER
    fate = np.full(len(last), ord("K"), np.uint8)
    fate[layer[edit == 0]] = ord("D")
    fate[layer[edit == 3]] = np.frombuffer(b"ua", np.uint8)[added[edit == 3]]
    inserted = edit == 1
    second = inserted & np.r_[False, inserted[:-1]] & np.r_[False, layer[1:] == layer[:-1]]
    before = np.full(len(last), ord("0"), np.uint8)
    np.add.at(before, layer[inserted], ((added + 1) * np.where(second, 3, 1))[inserted].astype(np.uint8))
    inner = ~last & ~np.r_[last[1:], True]
    roles = np.zeros(len(last), np.int64)
    roles[~last] = role
    wrong = inner & ~np.isin(roles * 4 + np.r_[roles[1:], 0], [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1])
    illegal = np.add.reduceat(wrong, first) if len(first) else np.zeros(0, np.int64)
    audit, text = LETTERS[edit].tobytes().decode(), (fate.tobytes().decode(), before.tobytes().decode())
    ends = np.cumsum(steps)
    spans = list(zip(first.tolist(), (first + length).tolist(), strict=True))
    return [audit[e - n : e] for e, n in zip(ends.tolist(), steps.tolist(), strict=True)], cost[first, NOTHING].tolist(), illegal.tolist(), [text[0][a:b] for a, b in spans], [text[1][a : b + 1] for a, b in spans]


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "codes", TURNS_AT_ONCE):
        audit, cost, illegal, fate, before = repair(batch.column(1).to_pylist())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(audit, pa.string()), pa.array(cost, pa.int64()), pa.array(illegal, pa.int64()), pa.array(fate, pa.string()), pa.array(before, pa.string())], ["conv_id", "audit", "cost", "illegal", "fate", "before"])


def _joined(df: DataFrame, keys: list[str], order: str, value: str, between: str) -> DataFrame:
    """``keys`` and the group's strings, joined in order; for groups of bounded size."""
    ordered = F.array_sort(F.collect_list(F.struct(order, value)))
    return df.groupBy(*keys).agg(F.array_join(F.transform(ordered, lambda x: x[value]), between).alias(value))


def marked_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, at`` (the turn's place from 1 on) and ``fault``: blank, duplicate, truncated or null."""
    rows = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = running(in_blocks(rows, "turn"), "conv_id", [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")], sums={"at": F.lit(1)})
    keyed = placed.withColumns({"_x": F.xxhash64("role", "text"), "_y": F.xxhash64(F.lit(1), "role", "text")})
    seen = with_group_first(keyed, ["conv_id", "_x", "_y"], F.col("at"), "_first")
    end = F.rtrim("text", F.lit(WHITE))
    fault = F.when(F.trim("text", F.lit(WHITE)) == "", "blank").when(F.col("_first") < F.col("at"), "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    return seen.select("conv_id", "turn", "role", "text", "at", fault.alias("fault"))


def _code() -> Column:
    """One character for a turn's role and fault."""
    role = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.left("role", F.lit(1))), F.when(F.col("role") == "", 1).otherwise(0)), F.lit(4)) - 1
    fault = F.when(F.col("fault").isin("blank", "duplicate"), USELESS).when(F.col("fault") == "truncated", TRUNCATED).otherwise(SOUND)
    return F.char(F.lit(ord("A")) + role * 3 + fault)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id, turn, role, text``).

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the turns with that fault first, ``illegal`` the neighbours
    whose roles may not follow each other. ``cost`` and ``audit`` are those of
    the cheapest repair, and ``repaired_sha256`` the digest of its lines
    ``role:text``.
    """
    marked = stored(marked_turns(turns), "marked-turns")
    coded = marked.select("conv_id", "at", F.floor(F.col("at") / TURNS_IN_BLOCK).alias("block"), _code().alias("codes"))
    codes = _joined(_joined(coded, ["conv_id", "block"], "at", "codes", ""), ["conv_id"], "block", "codes", "")
    found = stored(codes.mapInArrow(_searched, "conv_id long, audit string, cost long, illegal long, fate string, before string"), "repairs")

    # Each part of a repair goes to the turns that it is about.
    start = (F.col("part") * TEXTS_IN_PART + 1).cast("int")
    parts = found.select("conv_id", "fate", "before", F.explode(F.sequence(F.lit(0), F.floor(F.length("fate") / TEXTS_IN_PART).cast("int"))).alias("part"))
    parts = parts.select("conv_id", "part", F.substring("fate", start, F.lit(TEXTS_IN_PART)).alias("fate"), F.substring("before", start, F.lit(TEXTS_IN_PART)).alias("before"))
    texts = marked.select("conv_id", F.floor((F.col("at") - 1) / TEXTS_IN_PART).cast("int").alias("part"), (F.col("at") - 1).alias("place"), "role", "text")
    place = F.pmod("place", F.lit(TEXTS_IN_PART)).cast("int") + 1
    fate, before = F.substring("fate", place, F.lit(1)), F.substring("before", place, F.lit(1))
    extra = F.when(before == "1", "user:").when(before == "2", "assistant:").when(before == "5", "assistant:\nuser:").when(before == "7", "user:\nassistant:")
    role = F.when(fate == "K", F.col("role")).when(fate == "u", "user").when(fate == "a", "assistant")
    ends = found.select("conv_id", F.floor(F.length("fate") / TEXTS_IN_PART).cast("int").alias("part"), F.length("fate").cast("long").alias("place"), F.lit(None).cast("string").alias("role"), F.lit("").alias("text"))
    said = texts.unionByName(ends).join(parts, ["conv_id", "part"]).select("conv_id", "part", "place", extra.alias("extra"), F.when(F.col("role").isNotNull(), F.concat(role, F.lit(":"), "text")).alias("own"))
    lines = said.filter("extra IS NOT NULL OR own IS NOT NULL").select("conv_id", "part", "place", F.concat_ws("\n", "extra", "own").alias("lines"))
    digests = joined_sha256(_joined(lines, ["conv_id", "part"], "place", "lines", "\n"), ["conv_id"], "part", "lines", "\n", "repaired_sha256")

    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    faults = marked.groupBy("conv_id").agg(gaps, *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    ids = turns.select(F.col("conv_id").cast("long"))
    ids = (ids if conversations is None else ids.unionByName(conversations.select(F.col("conv_id").cast("long")))).na.drop().distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (
        ids.join(faults, "conv_id", "left")
        .join(found.select("conv_id", "audit", "cost", "illegal"), "conv_id", "left")
        .join(digests, "conv_id", "left")
        .select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
    )
