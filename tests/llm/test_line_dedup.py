"""Line removal against a plain pass over all windows in document order."""

import random
import time

from ledgerline.llm.line_dedup import remove_repeated_lines


def brute(rows, split):
    first, cut = {}, {}
    for i, text in sorted((r for r in rows if r[1] is not None), key=lambda r: r[0]):
        lines = [(n, line.strip(" ")) for n, line in enumerate(text.split("\n")) if split(line)]
        windows = [(tuple(x for _, x in lines[k : k + 3]), lines[k][0], lines[k + 2][0]) for k in range(len(lines) - 2)]
        windows += [((x,), n, n) for n, x in lines if len(split(x)) > 50]
        windows += [((x, y), n, m) for (n, x), (m, y) in zip(lines, lines[1:], strict=False) if len(split(x)) + len(split(y)) > 50]
        for key, a, b in sorted(windows, key=lambda w: w[1]):
            if first.setdefault(key, (i, a)) < (i, a):
                cut.setdefault(i, set()).update(range(a, b + 1))
    return {i: None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if n not in cut.get(i, ())) for i, t in rows}


def test_matches_a_plain_pass(spark, documents, split_words):
    rng = random.Random(4)
    passage = " ".join(f"w{i}" for i in range(55))
    rows = [(i, "\n".join(rng.choice(["a", "b", "c", "", " d e", "f"]) + rng.choice(["", "", str(rng.randrange(40))]) for _ in range(rng.randrange(14)))) for i in range(60)]
    rows += [(70, f"x\n{passage}\ny"), (71, f"{passage}\nz"), (72, None), (73, ""), (74, "a\na\na\na\na\na"), (75, "only one line"), (76, "only one line")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(documents(rows)).collect()}
    assert got == brute(rows, split_words)
    assert got[70].count("w54") == 1 and got[71] == "z"


def test_passages_of_two_lines(spark, documents, split_words):
    rng = random.Random(5)
    long, short = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 47), ("b", 38)))
    pool = [" ".join(f"{c}{i}" for i in range(n)) for c, n in zip("cdefgh", (1, 10, 26, 40, 51, 60), strict=True)]
    rows = [(1, f"{long}\n{short}"), (2, f"{long}\n\n{short}"), (3, f"x\n{long}\n{short}\ny"), (4, f"{short}\n{long}"), (5, "few\nwords"), (6, "few\nwords")]
    rows += [(i, "\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 6)))) for i in range(10, 60)]
    got = {r.doc_id: r.text for r in remove_repeated_lines(documents(rows)).collect()}
    assert [got[i] for i in range(1, 7)] == [rows[0][1], "", "x\ny", rows[3][1], "few\nwords", "few\nwords"]
    assert got == brute(rows, split_words)


def test_repeated_rows_extra_columns_and_empty_table(spark, documents):
    text = "one\ntwo\nthree\nfour"
    docs = documents([(1, text), (1, text), (2, text)]).withColumnRenamed("source", "removed")
    got = sorted((r.doc_id, r.text, r.lang) for r in remove_repeated_lines(docs).collect())
    assert got == [(1, text, "en"), (1, text, "en"), (2, "", "en")]
    assert remove_repeated_lines(documents([])).count() == 0


def test_long_text_with_many_repeated_passages(spark, documents):
    # Made-up lines; every second passage of the long text stands in the first one too.
    passages = [f"passage {i} first line here\nits second line {i}\nand the third of {i}" for i in range(12_000)]
    long = "\n".join(f"{p}\nsomething new {i} between" for i, p in enumerate(passages))
    start = time.monotonic()
    found = {r.doc_id: r for r in remove_repeated_lines(documents([(1, "\n".join(passages)), (2, long)])).collect()}
    assert time.monotonic() - start < 60
    assert found[1].text == "\n".join(passages) and len(found[2].removed) == 12_000
    assert found[2].text == "\n".join(f"something new {i} between" for i in range(12_000))
