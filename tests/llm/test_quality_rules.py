"""The ledger against a plain-Python count of the same measurements."""

import random
from collections import Counter

from ledgerline.llm import quality_rules as q


def brute(text, split):
    text = text or ""
    words = split(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if split(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(covered),
    )


def texts():
    rng = random.Random(5)
    some = [" ".join(rng.choice("abcde") for _ in range(n)) for n in (1, 7, 8, 9, 16, 40, 400)]
    long = " ".join(str(rng.random()) for _ in range(5000))
    odd = [None, "", " \t\n", "a", "\x0ba\x0cb\x1cc", "é ü 😀 x", "# * $ %&|<>", "x\n\nx\n x\nx", "\n".join(["same line here"] * 9)]
    return [*some, long, long + " " + long, "one two three four five six seven eight " * 2, *odd, "a", "a"]


def test_measurements_match_a_plain_count(spark, documents, split_words):
    rows = list(enumerate(texts()))
    got = {r.doc_id: r for r in q.quality_ledger(documents(rows)).collect()}
    for i, text in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute(text, split_words), text and text[:60]


def test_policies_and_ablation_use_the_bits_alone(spark, documents):
    clean = " ".join(f"word{i}" for i in range(60))
    noisy = " ".join(f"word{i}***" for i in range(60))
    ledger = q.quality_ledger(documents([(1, clean), (2, noisy), (3, "short"), (4, None), (5, "It It It It It It " * 9)]))
    kept = {r.doc_id: (r.base, r.v2) for r in ledger.select("doc_id", q.passes("base").alias("base"), q.passes("v2").alias("v2")).collect()}
    assert kept == {1: (True, True), 2: (True, False), 3: (False, False), 4: (False, False), 5: (False, False)}
    report = {(r.policy, r.rule): (r.n_failed, r.n_failed_alone, r.n_kept) for r in q.ablation(ledger.select("failure_bits")).collect()}
    assert report["v2", "symbols_per_word"] == (1, 1, 1)
    assert report["base", "too_few_words"] == (2, 2, 2)


def test_empty_table_and_clashing_names(spark, documents):
    assert q.quality_ledger(documents([])).count() == 0
    clash = documents([(1, "a b")]).selectExpr("doc_id", "text", "1 AS n_words", "2 AS _runs", "3 AS failure_bits")
    assert q.quality_ledger(clash).first().n_words == 2
