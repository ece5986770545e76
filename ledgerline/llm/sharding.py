"""Histogram sort: documents in shards of nearly equal bytes.

Documents are ordered by a hash of their text, then of their id, so equal texts
lie side by side. The byte counts below evenly spaced key boundaries show where
each shard must end; only the key ranges that hold such an end are counted
again, ever finer, until every splitter is close enough to its target. The rows
are then exchanged once.

Only built-in functions are used. What reaches the driver is bounded: at most
4,096 counts for each splitter and round.

Defined cases: a null text has no bytes. A document's size is its UTF-8 bytes
plus ``overhead``, so empty texts count too. A group of equal texts larger than
its shard's room continues in the next shard. Rows equal in text and id always
share a shard. An empty table gives an empty result. Columns that are not in
``keep`` are left out, so their names cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import column, stored

KEY_BITS = 60
DIGIT_BITS = 12
ROWS_PER_LANE = 100_000


def _sort_key(value: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 64 - KEY_BITS)


def _digits(level: int) -> tuple[Column, Column, int, int]:
    """The key's first ``level`` digits as two numbers, and the bits they lack."""
    done = level * DIGIT_BITS
    left, right = max(0, KEY_BITS - done), min(KEY_BITS, 2 * KEY_BITS - done)
    return F.shiftright("_k1", left), F.shiftright("_k2", right), left, right


def find_splitters(keys: DataFrame, n_shards: int, tolerance: float = 0.001) -> list[tuple[int, int]]:
    """Key boundaries that cut ``keys`` (``_k1``, ``_k2``, ``size``) into shards of nearly equal bytes.

    A splitter is settled when the bytes below it miss its target by at most
    ``tolerance`` of a shard, or when a single document or key lies across the target.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    targets = {i: total * i / n_shards for i in range(1, n_shards)}
    slack = tolerance * total / n_shards
    # Each open splitter lies in a key range, named by its first digits, that starts with so many bytes below it.
    inside = {i: ((0, 0), 0) for i in targets}
    found: dict[int, tuple[int, int]] = {}
    last = 2 * KEY_BITS // DIGIT_BITS
    for level in range(last):
        if not inside:
            break
        p1, p2, _, _ = _digits(level)
        q1, q2, left, right = _digits(level + 1)
        ranges = {prefix for prefix, _ in inside.values()}
        wanted = F.struct(p1.alias("a"), p2.alias("b")).isin([F.struct(F.lit(a).cast("long").alias("a"), F.lit(b).cast("long").alias("b")) for a, b in ranges])
        counted = (keys.filter(wanted) if level else keys).groupBy(q1.alias("a"), q2.alias("b")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
        finer: dict[tuple[int, int], list] = {prefix: [] for prefix in ranges}
        for r in sorted(counted.collect(), key=lambda r: (r.a, r.b)):
            up = (r.a >> DIGIT_BITS, 0) if level * DIGIT_BITS < KEY_BITS else (r.a, r.b >> DIGIT_BITS)
            finer[up].append(r)
        for i, (prefix, below) in list(inside.items()):
            for r in finer[prefix]:
                if below + r["size"] < targets[i] - slack:
                    below += r["size"]
                    continue
                start = (r.a << left, r.b << right)
                end = (start[0] + (1 << left), 0) if left or right == KEY_BITS else (start[0], start[1] + (1 << right))
                under, over = targets[i] - below, below + r["size"] - targets[i]
                if min(abs(under), abs(over)) <= slack or r.n == 1 or level + 1 == last:
                    found[i] = start if abs(under) <= abs(over) else end
                    del inside[i]
                else:
                    inside[i] = ((r.a, r.b), below)
                break
            else:
                found[i] = (1 << KEY_BITS, 0)
                del inside[i]
    return [found[i] for i in sorted(found)]


def shard_documents(
    docs: DataFrame,
    n_shards: int = 24,
    tolerance: float = 0.001,
    keep: Iterable[str] = ("doc_id", "text"),
    doc_id: str = "doc_id",
    text: str = "text",
    overhead: int = 8,
) -> DataFrame:
    """``keep`` columns plus ``size``, ``shard`` (from 0) and ``slot``, the document's gapless place in its shard (from 0)."""
    size = (F.coalesce(F.octet_length(column(text)), F.lit(0)) + overhead).cast("long")
    sort_key = {"_k1": _sort_key(column(text)), "_k2": _sort_key(column(doc_id)), "size": size}
    keys = stored(docs.select(*[c.alias(n) for n, c in sort_key.items()]), "shard-keys")
    lanes = keys.count() // (n_shards * ROWS_PER_LANE) + 1
    past = [F.when((F.col("_k1") > a) | ((F.col("_k1") == a) & (F.col("_k2") >= b)), 1).otherwise(0) for a, b in find_splitters(keys, n_shards, tolerance)]
    place = {"shard": sum(past, F.lit(0)), "_lane": F.pmod("_k2", F.lit(lanes))}
    # Places are numbered lane by lane. There is one row for each shard and lane, so these offsets are small.
    lane_rows = keys.select(*[c.alias(n) for n, c in place.items()]).groupBy("shard", "_lane").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lane_rows.select("shard", "_lane", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    rows = docs.select(*[column(c) for c in keep], *[c.alias(n) for n, c in sort_key.items()]).withColumns(place)
    numbered = rows.withColumn("_slot", F.row_number().over(Window.partitionBy("shard", "_lane").orderBy("_k1", "_k2")))
    placed = numbered.join(F.broadcast(offsets), ["shard", "_lane"])
    return placed.select(*[column(c) for c in keep], "size", "shard", (F.col("_slot") - 1 + F.col("_offset")).cast("long").alias("slot"))
