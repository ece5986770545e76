"""Components against a comparison of all pairs."""

import random

import pytest

from pyspark.sql import functions as F

from ledgerline.llm import jaccard_join
from ledgerline.llm.jaccard_join import near_duplicates


def brute(rows, split):
    sets = {}
    for i, t in rows:
        w = [x.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for x in split(t)]
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return {i: (len(s), root[i]) for i, s in sets.items()}


def corpus(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghijklmnop") + rng.choice("QRSTé") + rng.choice("uvwxyz")
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 5, 12, 60, 200]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy) + rng.choice(["", "\n", "  "]))
    passage = " ".join(word() for _ in range(50))
    rows += [f"{passage} {' '.join(word() for _ in range(rng.choice([6, 12, 30])))}" for _ in range(15)]
    rng.shuffle(rows)
    return [*enumerate([*rows, None, "", " \t", "A b", "a B", "a b c d e", "one"])]


@pytest.mark.parametrize(("seed", "block"), [(1, 2_000_000), (2, 600), (3, 2500)])
def test_matches_all_pairs(spark, documents, split_words, seed, block):
    rows = corpus(seed)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(rows), block_shingles=block).collect()}
    assert got == brute(rows, split_words)


def test_repeated_rows_and_empty_table(spark, documents):
    text = " ".join(map(str, range(40)))
    got = near_duplicates(documents([(4, text), (4, text), (2, text + " end"), (7, None), (7, None)])).collect()
    assert sorted(tuple(r) for r in got) == [(2, 37, 2), (4, 36, 2), (4, 36, 2), (7, 0, 7), (7, 0, 7)]
    assert near_duplicates(documents([])).count() == 0


def test_rows_in_between_grow_with_the_copies_of_one_text(spark, documents, monkeypatch):
    # Made-up near copies of one text, spread over many blocks.
    rng, counts, whole = random.Random(4), [], jaccard_join._apart

    def apart(first, roots):
        visits = whole(first, roots)
        counts.append((jaccard_join._envoys(first).count(), visits.count()))
        return visits

    monkeypatch.setattr(jaccard_join, "_apart", apart)
    base = [f"w{i}" for i in range(80)]
    for copies in (60, 240):
        texts = []
        for _ in range(copies):
            text = list(base)
            text[rng.randrange(80)] = f"x{rng.random()}"
            texts.append(" ".join(text))
        found = near_duplicates(documents([*enumerate(texts)]), block_shingles=800)
        assert {r.component_id for r in found.collect()} == {0}
    for copies, (envoys, visits) in zip((60, 240), counts, strict=True):
        assert envoys <= 2 * copies and visits <= copies


def test_shared_columns_are_one_row_for_each_document(spark, documents):
    docs = documents([(i, f"a b c d e f {i % 7} g h") for i in range(200)]).select(F.col("doc_id").alias("id"), "text").repartition(9)
    assert jaccard_join.shared_columns(docs).count() == 200
