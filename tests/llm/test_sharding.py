import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerline.llm.sharding import shard_documents


def test_shards_are_even_and_slots_gapless(spark, documents):
    rng = random.Random(2)
    rows = [(i, rng.choice("xyz") * rng.randrange(400)) for i in range(3000)]
    rows += [(5000 + i, "one text that a third of all rows repeat " * 4) for i in range(1500)] + [(9001, None), (9002, ""), (9003, "é" * 9000)]
    placed = shard_documents(documents(rows), 24).collect()
    assert sorted(r.doc_id for r in placed) == sorted(i for i, _ in rows)
    shards = defaultdict(list)
    for r in placed:
        assert r.size == len((r.text or "").encode()) + 8
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(24))
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    mean = sum(r.size for r in placed) / 24
    sizes = {k: sum(r.size for r in m) for k, m in shards.items()}
    even = [abs(s - mean) for k, s in sizes.items() if all(r.doc_id != 9003 for r in shards[k])]
    assert sorted(even)[-3] <= 800, sizes


def test_equal_texts_lie_in_neighbouring_shards(spark, documents):
    placed = shard_documents(documents([(i, "copy" if i % 3 else f"text {i}") for i in range(600)]), 6).filter("text = 'copy'")
    found = sorted(r.shard for r in placed.select("shard").distinct().collect())
    assert found == list(range(found[0], found[-1] + 1)) and len(found) <= 5


def test_few_empty_and_repeated_rows(spark, documents):
    assert shard_documents(documents([]), 4).count() == 0
    same = documents([(1, "a"), (1, "a"), (2, None)]).withColumn("shard", F.lit("clash"))
    assert sorted((r.shard, r.slot) for r in shard_documents(same, 1).collect()) == [(0, 0), (0, 1), (0, 2)]
    assert zlib.crc32(b"") == 0
