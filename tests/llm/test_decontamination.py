"""Phrase search against a plain scan of every document for every window."""

import random
import re

from ledgerline.llm.decontamination import find_benchmark

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute(text, items):
    words, hit, found = split(text), set(), set()
    for name, item in items:
        own = split(item)
        for w in {tuple(own[i : i + 10]) for i in range(max(1, len(own) - 9))} - {()}:
            for i in range(len(words) - len(w) + 1):
                if tuple(words[i : i + len(w)]) == w:
                    hit |= set(range(i, i + len(w)))
                    found.add(str(name))
    return len(words), len(hit), sorted(found)


def test_matches_a_plain_scan(spark, documents):
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice(["The", "of", "é", "x1", "Ünder", "zebra", "a-b", "ß"]) for _ in range(n))
    items = [(i, prose(rng.choice([3, 9, 10, 14, 40]))) for i in range(30)] + [(90, None), (91, "--"), (92, "the"), (92, "zebra ZEBRA zebra zebra zebra")]
    rows = [(i, f"{prose(30)} {items[i % 30][1].upper()}; {prose(20)}") for i in range(60)] + [(100, None), (101, ""), (102, items[0][1]), (102, items[0][1]), (103, "the")]
    table = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 900):
        got = find_benchmark(documents(rows), table, block_bytes=block_bytes).collect()
        assert len(got) == len(rows)
        texts = dict(rows)
        for r in got:
            assert (r.n_words, sum(s.end - s.start for s in r.hits), r["items"]) == brute(texts[r.doc_id], items), (r.doc_id, block_bytes)


def test_proximity(spark, documents):
    item = "alpha beta gamma delta"
    table = spark.createDataFrame([("p", item)], "item_id string, text string")
    docs = documents([(1, "x beta alpha y delta gamma"), (2, "alpha beta gamma" + " z" * 9 + " delta"), (3, item)])
    got = {r.doc_id: (r["items"], r.near_items) for r in find_benchmark(docs, table, reach=5).collect()}
    assert got == {1: ([], ["p"]), 2: ([], []), 3: (["p"], ["p"])}
    assert find_benchmark(docs, table.limit(0)).filter("size(items) > 0").count() == 0
    assert find_benchmark(docs.limit(0), table).count() == 0
