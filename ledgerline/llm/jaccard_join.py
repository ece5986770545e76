"""Near duplicates: all pairs of documents whose word shingles overlap enough.

The overlaps of all pairs are the entries of a sparse product: the incidence
matrix of documents by shingles times its transpose. Most of it is empty, and
bounds that follow from the set sizes leave most of the rest out, without losing
a link:

1. Equal sets are one row of the matrix from the start.
2. A column with a single row adds to no pair. Linked sets share at least the
   threshold's part of either one, so a row with fewer shared columns than that
   is dropped. ``shared_columns`` counts them by blocks of columns, whose number
   follows the amount of text.
3. The remaining rows are ordered by a hash of their least shingle, which brings
   similar sets together, and cut into blocks of bounded size. Two linked sets
   cannot differ in all of their first shingles. The order goes from rare
   shingles to frequent ones.
4. Each block multiplies its rows, row by row, starting from a row's rarest
   columns. Rows that already hang together are not compared again. For each
   first shingle, one row of every block visits the block with most of them.
   That joins what is one group of copies, however many blocks it fills.
5. Only where rows with a common first shingle are still apart after that, they
   visit the other blocks themselves.

The result needs the links' connected components only, so a block returns one
row for each linked document, however many pairs there are.

Sets hold 50-bit hashes of shingles. Two given documents of 500 shingles have a
chance of about one in a billion that different shingles look equal.

Defined cases: a text with fewer words than a shingle is one shingle of all its
words; null and blank texts have none and are linked with nothing. Repeated rows
give repeated result rows. An empty table gives an empty result. Only the id and
the text are read, so other columns cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.components import connected_components
from ledgerline.llm.groups import with_group_first, with_lookup
from ledgerline.llm.tables import column, stored
from ledgerline.llm.words import flat_words, small_batches, word_hashes

SHINGLE = 5
PERCENT = 75
HASH_BITS = 50
BLOCK_SHINGLES = 1_000_000
# Text whose shingles are counted in one block of columns.
COLUMN_BLOCK_BYTES = 16 << 20
# Shingling needs about 25 times the text's bytes for a moment.
SLICE_BYTES = 2 << 20
FREQUENT_FROM = 3
MOST_FREQUENT = 1_000_000
FEW = 30


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted within it, and their number."""
    words, counts = flat_words(texts)
    hashes = word_hashes(words) if len(words) else np.zeros(0, np.uint64)
    ends = np.cumsum(counts)
    # Padding lets short texts and the last words of each text be hashed with the others.
    padded = np.r_[hashes, np.zeros(width, np.uint64)]
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    left = np.repeat(ends, counts) - np.arange(len(hashes))
    first = np.repeat(ends - counts, counts) == np.arange(len(hashes))
    run = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        run = _mix(run + np.where(left > k, padded[k : k + len(hashes)], np.uint64(k)))
    keep = (left >= width) | first
    keys = np.sort((owner[keep] << np.uint64(HASH_BITS)) | (run[keep] >> np.uint64(64 - HASH_BITS)))
    keys = keys[np.r_[True, keys[1:] != keys[:-1]]] if len(keys) else keys
    sizes = np.bincount((keys >> np.uint64(HASH_BITS)).astype(np.int64), minlength=len(counts))
    return keys & np.uint64((1 << HASH_BITS) - 1), sizes


def set_names(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, the same for equal sets."""
    upto = np.r_[np.uint64(0), np.cumsum(_mix(shingles + np.uint64(1)))]
    ends = np.cumsum(sizes)
    return _mix(upto[ends] - upto[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def at_least(size: np.ndarray, percent: int) -> np.ndarray:
    """The least overlap that a set of this size has with any set linked to it."""
    return -(-percent * size // 100)


def _column_blocks(batches: Iterator[pa.RecordBatch], text: str, bits: int) -> Iterator[pa.RecordBatch]:
    """For every slice of documents and column block, which sets have an entry there. Columns with several rows here are settled here."""
    task = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(small_batches(batches, text, SLICE_BYTES)):
        shingles, sizes = shingle_sets(batch.column(1))
        names = set_names(shingles, sizes)
        _, once = np.unique(names, return_index=True)
        chosen = np.zeros(len(sizes), bool)
        chosen[once] = True
        kept = np.repeat(chosen, sizes)
        order = np.argsort(shingles[kept])
        owner = np.repeat(np.arange(len(sizes)), sizes)[kept][order]
        column_of = shingles[kept][order]
        start = np.flatnonzero(np.r_[True, column_of[1:] != column_of[:-1]]) if len(column_of) else np.zeros(0, np.int64)
        length = np.diff(np.r_[start, len(column_of)])
        shared = np.bincount(owner[np.repeat(length > 1, length)], minlength=len(sizes))
        ids = batch.column(0)
        rows = [{"slice": task + number, "block": number % (1 << bits), "ids": ids.to_pylist(), "sizes": sizes.tolist(), "names": names.tolist(), "shared": shared.tolist()}]
        # A column that is settled here still has to be made known to the others.
        single = np.where(length > 1, -1, owner[start]).astype(np.int32)
        shift = HASH_BITS - bits
        heads = column_of[start]
        cut = np.searchsorted(heads, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(shift))
        print_of = ((heads & np.uint64((1 << shift) - 1)) >> np.uint64(max(0, shift - 32))).astype(np.uint32)
        for block in range(1 << bits):
            part = slice(cut[block], cut[block + 1])
            if part.stop > part.start:
                rows.append({"slice": task + number, "block": block, "owner": single[part].tobytes(), "columns": print_of[part].tobytes()})
        yield pa.RecordBatch.from_pylist(rows, pa.schema(_slice_schema(ids.type, [("block", pa.int32()), ("columns", pa.binary())])))


def _slice_schema(id_type: pa.DataType, more: list[tuple[str, pa.DataType]]) -> list[tuple[str, pa.DataType]]:
    numbers = pa.list_(pa.int64())
    return [("slice", pa.int64()), ("ids", pa.list_(id_type)), ("sizes", numbers), ("names", numbers), ("shared", numbers), ("owner", pa.binary()), *more]


def _count_shared(table: pa.Table) -> pa.Table:
    """For each slice, how many of this block's columns its sets share with other slices, as pairs of set and count. Rows about documents pass through."""
    about = pc.is_valid(table["ids"])
    entries = table.filter(pc.invert(about))
    owners = [np.frombuffer(x.as_py(), np.int32) for x in entries["owner"]]
    found = []
    if owners:
        owner, column_of = np.concatenate(owners), np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in entries["columns"]])
        order = np.argsort(column_of)
        edge = np.flatnonzero(np.r_[True, np.diff(column_of[order]) != 0, True])
        several = np.zeros(len(owner), bool)
        several[order] = np.repeat(np.diff(edge) > 1, np.diff(edge))
        counted = several & (owner >= 0)
        end = 0
        for part in owners:
            start, end = end, end + len(part)
            found.append(np.stack(np.unique_counts(part[counted[start:end]])).astype(np.int32).tobytes())
    counts = pa.table([entries["slice"], *[pa.nulls(len(found), table.schema.field(n).type) for n in ("ids", "sizes", "names", "shared")], pa.array(found, pa.binary())], ["slice", "ids", "sizes", "names", "shared", "owner"])
    return pa.concat_tables([table.filter(about).select(counts.column_names), counts.filter(pa.array([bool(f) for f in found], pa.bool_()))])


def _add_counts(table: pa.Table) -> pa.Table:
    """The documents of a slice, each with its set's name, size and number of shared columns."""
    about = table.filter(pc.is_valid(table["ids"]))
    names, sizes, shared = (np.array(about[c][0].values, np.int64) for c in ("names", "sizes", "shared"))
    for counts in table["owner"].drop_null():
        owner, n = np.frombuffer(counts.as_py(), np.int32).reshape(2, -1)
        shared[owner] += n
    return pa.table([about["ids"][0].values, pa.array(names), pa.array(sizes), pa.array(shared)], ["id", "name", "size", "shared"])


def shared_columns(docs: DataFrame) -> DataFrame:
    """``id, name, size, shared``: each document with its set's name and size, and how many columns the set shares with others."""
    id_type = docs.schema.fields[0].dataType
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(3, int(size // COLUMN_BLOCK_BYTES).bit_length())
    long = T.ArrayType(T.LongType())
    counts = T.StructType().add("slice", "long").add("ids", T.ArrayType(id_type)).add("sizes", long).add("names", long).add("shared", long).add("owner", "binary")
    entries = T.StructType([*counts.fields]).add("block", "integer").add("columns", "binary")
    result = T.StructType().add("id", id_type).add("name", "long").add("size", "long").add("shared", "long")
    counted = docs.mapInArrow(lambda b: _column_blocks(b, "text", bits), entries).groupBy("block").applyInArrow(_count_shared, counts)
    return counted.groupBy("slice").applyInArrow(_add_counts, result)


class Groups:
    """Rows that hang together; merging moves the smaller groups' rows only."""

    def __init__(self, names: np.ndarray):
        _, self.of = np.unique(names, return_inverse=True)
        self.rows: dict[int, list[int]] = {}
        for row, group in enumerate(self.of.tolist()):
            self.rows.setdefault(group, []).append(row)

    def merge(self, rows: np.ndarray) -> None:
        groups = np.unique(self.of[rows]).tolist()
        largest = max(groups, key=lambda g: len(self.rows[g]))
        for group in groups:
            if group != largest:
                moved = self.rows.pop(group)
                self.of[moved] = largest
                self.rows[largest] += moved


def multiply(sizes: np.ndarray, lists: list[np.ndarray], visitor: np.ndarray, percent: int, roots: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each row's group after linking the rows of a block, and whether it has a link.

    A row's partners must have one of its rarest columns among their own rarest,
    so only those are looked up, and only partners that do not hang together with
    it yet are compared. Visitors meet each other in their own blocks, not here.
    With ``roots``, the groups so far, residents have met before and only visitors
    are compared with them.
    """
    n = len(sizes)
    groups, linked = Groups(np.arange(n) if roots is None else roots), np.zeros(n, bool)
    if n < 2:
        return groups.of, linked
    # Numbers of 4 bytes, and no array kept longer than needed: this is the largest thing that a worker holds.
    entry = np.concatenate(lists)
    row = np.repeat(np.arange(n, dtype=np.int32), [len(x) for x in lists])
    order = np.argsort(entry)
    row, entry = row[order], entry[order]
    del order
    start = np.flatnonzero(np.r_[True, entry[1:] != entry[:-1]])
    length = np.diff(np.r_[start, len(entry)])
    del entry
    columns = np.repeat(np.arange(len(start), dtype=np.int32), length)
    by_row = np.lexsort((length[columns].astype(np.int32), row))
    columns = columns[by_row]
    del by_row
    bounds = np.r_[0, np.cumsum(np.bincount(row, minlength=n))]
    first = sizes - at_least(sizes, percent) + 1
    # The same matrix with each row's rarest columns only.
    rare = np.concatenate([columns[a : a + k] for a, k in zip(bounds[:-1].tolist(), first.tolist(), strict=True)])
    order = np.argsort(rare, kind="stable")
    rare_row = np.repeat(np.arange(n, dtype=np.int32), np.minimum(first, np.diff(bounds)))[order]
    rare_start = np.searchsorted(rare[order], np.arange(len(start) + 1))
    del rare, order

    def rows_of(chosen: np.ndarray, rows: np.ndarray, begin: np.ndarray, take: np.ndarray) -> np.ndarray:
        take = take[chosen]
        return rows[np.repeat(begin[chosen] - (np.cumsum(take) - take), take) + np.arange(take.sum())]

    rare_length = np.diff(rare_start)
    for x in range(n):
        own = columns[bounds[x] : bounds[x + 1]]
        rarest = own[: first[x]]
        near = np.unique(rows_of(rarest[rare_length[rarest] > 1], rare_row, rare_start, rare_length))
        near = near[(groups.of[near] != groups.of[x]) & (100 * np.minimum(sizes[near], sizes[x]) >= percent * np.maximum(sizes[near], sizes[x]))]
        if visitor[x] or roots is not None:
            near = near[visitor[near] != visitor[x]]
        if not len(near):
            continue
        if len(near) <= FEW:
            overlap = np.array([np.count_nonzero(lists[x][np.minimum(np.searchsorted(lists[x], lists[y]), len(lists[x]) - 1)] == lists[y]) for y in near])
        else:
            overlap = np.bincount(rows_of(own, row, start, length), minlength=n)[near]
        close = near[100 * overlap >= percent * (sizes[near] + sizes[x] - overlap)]
        if len(close):
            linked[x] = linked[close] = True
            groups.merge(np.append(close, x))
    return groups.of, linked


def _link_block(table: pa.Table, percent: int) -> pa.Table:
    names = np.array(table["name"], np.int64)
    # Rows that came twice (documents with the same id) are one.
    _, once = np.unique(names, return_index=True)
    table = table.take(pa.array(once))
    names, sizes = names[once], np.array(table["size"], np.int64)
    lists = [np.array(x.values, np.int64) for x in table["shingles"]]
    roots = np.array(table["root"], np.int64) if "root" in table.column_names else None
    group, linked = multiply(sizes, lists, np.array(table["visits"], bool), percent, roots)
    # Each linked row points to one row of its group.
    _, one, place = np.unique(group, return_index=True, return_inverse=True)
    return pa.table([pa.array(names[linked]), pa.array(names[one[place]][linked])], ["u", "v"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", SLICE_BYTES):
        shingles, sizes = shingle_sets(batch.column(1))
        offsets = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
        lists = pa.ListArray.from_arrays(offsets, pa.array(shingles.astype(np.int64)))
        yield pa.RecordBatch.from_arrays([pa.array(set_names(shingles, sizes)), pa.array(sizes), lists], ["name", "size", "shingles"])


def _first_shingles(rows: DataFrame, percent: int) -> DataFrame:
    """``name, block, s``: the shingles of each row of which any set linked to it has at least one."""

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, n = np.unique_counts(np.array(batch.column(0).flatten(), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(values[n > 1]), pa.array(n[n > 1])], ["s", "n"])

    # Any order finds every link; one that goes from rare to frequent makes few needless visits.
    counted = rows.select("shingles").mapInArrow(common, "s long, n long").groupBy("s").agg(F.sum("n").alias("n")).filter(F.col("n") >= FREQUENT_FROM)
    often = counted.orderBy(F.desc("n"), "s").limit(MOST_FREQUENT).toArrow().sort_by("s")
    shared = rows.sparkSession.sparkContext.broadcast((np.array(often["s"], np.int64), np.array(often["n"], np.int32)))

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, blocks, sizes = (np.array(batch.column(i), np.int64) for i in range(3))
            values = np.array(batch.column(3).flatten(), np.int64)
            row = np.repeat(np.arange(len(sizes)), sizes)
            known, n = shared.value
            place = np.minimum(np.searchsorted(known, values), max(0, len(known) - 1))
            often = np.where(known[place] == values, n[place], 0) if len(known) else np.zeros(len(values), np.int32)
            order = np.lexsort((values, often, row))
            rank = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            chosen = rank < np.repeat(sizes - at_least(sizes, percent) + 1, sizes)
            yield pa.RecordBatch.from_arrays([pa.array(names[row[chosen]]), pa.array(blocks[row[chosen]]), pa.array(values[order][chosen])], ["name", "block", "s"])

    first = rows.select("name", "block", "size", "shingles").mapInArrow(first_shingles, "name long, block long, s long")
    return stored(first, "first-shingles")


def _envoys(first: DataFrame) -> DataFrame:
    """``name, block``: for each first shingle, one row of every block goes to the block with most rows that have it."""
    held = first.groupBy("s", "block").agg(F.count(F.lit(1)).alias("n"), F.min("name").alias("name"))
    most = held.groupBy("s").agg(F.max(F.struct("n", "block")).alias("to"), F.count(F.lit(1)).alias("blocks")).filter("blocks > 1")
    return held.join(most, "s").filter("block <> to.block").select("name", F.col("to.block").alias("block")).distinct()


def _apart(first: DataFrame, roots: DataFrame) -> DataFrame:
    """``name, block``: the blocks to visit for rows that have a first shingle in common with rows they do not hang together with.

    The largest group of each shingle stays where it is, and the others come to it.
    Of two blocks without rows of that group, the rows of one visit the other.
    """
    rooted = stored(first.join(roots.select(F.col("node").alias("name"), "root"), "name", "left").withColumn("root", F.coalesce("root", "name")), "rooted")
    groups = rooted.groupBy("s", "root").agg(F.count(F.lit(1)).alias("n"))
    largest = groups.groupBy("s").agg(F.max(F.struct("n", "root"))["root"].alias("largest"), F.count(F.lit(1)).alias("groups")).filter("groups > 1").select("s", "largest")
    apart = stored(rooted.join(largest, "s"), "apart")
    held = apart.groupBy("s", "block").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.bool_or(F.col("root") == F.col("largest")).alias("stays"))
    blocks = held.groupBy("s").agg(F.collect_list(F.struct("block", "low", "high", "stays")).alias("blocks")).filter("size(blocks) > 1")
    others = F.expr("filter(blocks, b -> b.block <> block AND (b.stays OR b.block > block) AND (b.low <> root OR b.high <> root)).block")
    to = apart.filter("root <> largest").join(blocks, "s").select("name", others.alias("to")).filter("size(to) > 0")
    # One list for each row before it is spread out, since its shingles mostly lead to the same blocks.
    return to.groupBy("name").agg(F.array_distinct(F.flatten(F.collect_set("to"))).alias("to")).select("name", F.explode("to").alias("block"))


def _linked_rows(rows: DataFrame, n_blocks: int, percent: int) -> DataFrame:
    """``node, root`` of all rows with links."""

    def link(residents: DataFrame, visitors: DataFrame) -> DataFrame:
        both = residents.withColumn("visits", F.lit(False)).unionByName(visitors.withColumn("visits", F.lit(True)))
        return both.groupBy("block").applyInArrow(lambda t: _link_block(t, percent), "u long, v long")

    if n_blocks == 1 and rows.select("block").distinct().count() == 1:
        return connected_components(link(rows, rows.limit(0)))
    first = _first_shingles(rows, percent)
    roots = connected_components(link(rows, rows.drop("block").join(_envoys(first), "name")))
    visits = stored(_apart(first, roots), "visits")
    if visits.isEmpty():
        return roots
    # Only blocks that get visitors take part again.
    sets = rows.join(roots.withColumnRenamed("node", "name"), "name", "left").withColumn("root", F.coalesce("root", "name"))
    residents = sets.join(visits.select("block").distinct(), "block", "left_semi")
    visitors = sets.drop("block").join(visits, "name")
    more = link(residents, visitors)
    return connected_components(more.unionByName(roots.select(F.col("node").alias("u"), F.col("root").alias("v"))))


def near_duplicates(docs: DataFrame, percent: int = PERCENT, doc_id: str = "doc_id", text: str = "text", block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``: the size of its set and the least id among all documents reachable by links."""
    texts = docs.select(column(doc_id).alias("id"), column(text).alias("text"))
    found = stored(shared_columns(texts), "shared-columns")
    documents = found.select("id", F.when(F.col("size") > 0, F.col("name")).alias("name"), "size")
    classes = found.groupBy("name").agg(F.max("size").alias("size"), F.min("id").alias("id"), F.max("shared").alias("shared"))
    chosen = stored(classes.filter(F.expr(f"size > 0 AND 100 * shared >= {percent} * size")).select("id", F.col("name").alias("chosen"), "size"), "rows")
    n_rows, total = chosen.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    roots = None
    if n_rows > 1:
        own = F.broadcast(chosen.select("id")) if n_rows <= 1_000_000 else chosen.select("id")
        rows = texts.join(own, "id", "left_semi").mapInArrow(_sets, "name long, size long, shingles array<long>")
        n_blocks = total // block_shingles + 1
        rows = rows.repartitionByRange(n_blocks, F.xxhash64(F.array_min("shingles")), F.col("name")).withColumn("block", F.spark_partition_id().cast("long"))
        rows = stored(rows, "row-blocks")
        roots = _linked_rows(rows, n_blocks, percent)
    rooted = documents.withColumn("root", F.col("name"))
    if roots is not None:
        rooted = with_lookup(documents, ["name"], roots.withColumnRenamed("node", "name"), F.col("id")).withColumn("root", F.coalesce("root", "name"))
    least = with_group_first(rooted, ["root"], F.col("id"), "first")
    return least.select(F.col("id").alias(doc_id), F.col("size").alias("n_shingles"), F.coalesce("first", "id").alias("component_id"))
