"""Classifiers on documents they were not fitted on."""

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerline.llm import jobs, language_id, toxicity
from ledgerline.llm.labelled import labelled_sample


def test_languages_of_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    found = jobs.identify_languages(spark, tables).filter("held_out").join(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, lowest, highest = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.97 and lowest >= 0 and highest <= 1


def test_words_of_mixed_text():
    # Made-up words of two languages.
    sample = [("bando mirado casado lado todo " * 40, "xx"), ("sching wachung ring achtung gang " * 40, "yy")]
    model = language_id.fit(sample)
    probabilities, counts = model.label_words(pa.array(["mirado todo lado bando wachung ring gang sching " * 60, None, ""]))
    assert counts.tolist() == [480, 0, 0]
    assert np.allclose(probabilities.sum(axis=1), 1, atol=1e-4)
    assert (probabilities.argmax(axis=1).reshape(60, 8) == [0, 0, 0, 0, 1, 1, 1, 1]).mean() > 0.97
    assert model.label_texts(pa.array([None, "", "12 ?", "todo"]))[0] == ["und", "und", "und", "xx"]


def test_forward_backward_equals_a_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    paths = np.array(np.meshgrid(*[range(3)] * 4, indexing="ij")).reshape(4, -1).T
    weight = np.exp([sum(scores[0, t, y] for t, y in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:], strict=False)) for p in paths])
    want = np.array([[weight[paths[:, t] == y].sum() for y in range(3)] for t in range(4)]) / weight.sum()
    pairs = np.array([[sum(w * np.sum((p[:-1] == a) & (p[1:] == b)) for w, p in zip(weight, paths, strict=True)) for b in range(3)] for a in range(3)]) / weight.sum()
    found, expected = language_id.forward_backward(scores, moves, np.array([4]), count=True)
    assert np.allclose(found[0], want) and np.allclose(expected, pairs)


def test_nothing_to_learn_from(spark, documents):
    docs = documents([(1, "a b"), (2, None)]).withColumnRenamed("source", "score")
    assert {(r.lang_pred, r.score) for r in language_id.identify(docs, language_id.fit([])).collect()} == {("und", 0.0)}
    assert {r.score for r in toxicity.score_documents(docs, toxicity.fit([])).collect()} == {0.0}


def test_toxic_words_shorten_a_window(spark, documents, data_root):
    tables = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    found = jobs.score_toxicity(spark, tables).filter("held_out").join(labels, "doc_id")
    flagged, right, wrong = found.agg(F.sum("predicted"), F.sum(F.col("predicted") * F.col("toxic")), F.avg(F.when(F.col("toxic") == 0, F.col("predicted")))).first()
    assert flagged > 0 and right >= 0.8 * flagged and wrong < 0.03
    assert toxicity.rising_share([1, 0, 3], [9, 1, 1]) == [1 / 12, 1 / 12, 3 / 5]
    assert b"".join(w[: toxicity.WINDOW_BYTES - toxicity.OVERLAP_BYTES] for w in toxicity.windows("x" * 1000)).startswith(b"x" * 900)


def test_one_short_insult_before_punctuation():
    # Made-up documents; the toxic ones hold insults.
    rng = random.Random(3)
    prose = lambda n: ["".join(rng.choices("eeeeeeeetttttaaaaaooooiiiinnnnssshhrrdlucm", k=rng.randrange(2, 9))) for _ in range(n)]
    insults = ["idiot", "scum", "moron"]
    sample = [(" ".join(prose(30)), 0) for _ in range(200)] + [(" ".join([*prose(15), *insults, *prose(15)]), 1) for _ in range(120)]
    pair = toxicity.fit(sample).compressors()
    longer = []
    for word in insults * 40:
        before, after = " ".join(prose(14)), " ".join(prose(14))
        longer.append(toxicity.distance(f"{before} {word}, {after}", *pair) > toxicity.distance(f"{before} {after}", *pair))
    assert sum(longer) > len(longer) / 2


def test_pieces_are_beginnings_that_toxic_words_share():
    # Made-up documents; toxic words begin alike, and one toxic text has many copies.
    rng = random.Random(8)
    prose = lambda n: ["".join(rng.choices("eeeetttaaaooiinnsshrrdlu", k=rng.randrange(3, 9))) for _ in range(n)]
    ordinary = [" ".join(prose(60)) for _ in range(150)]
    toxic = [" ".join([*prose(30), "zwub" + rng.choice(prose(9)), *prose(30)]) for _ in range(80)] + [" ".join(["copied", *prose(40)])] * 50
    assert toxicity.telling_pieces(toxic, ordinary) == [" zwub"]
    assert toxicity.telling_pieces([], ordinary) == toxicity.telling_pieces(toxic, []) == []


def test_score_never_falls_with_distance():
    rng = random.Random(9)
    for _ in range(300):
        found = toxicity.rising_share(*[[rng.choice([0, 0, 1, 2, 9]) for _ in range(12)] for _ in range(2)])
        assert found == sorted(found) and 0 <= found[0] and found[-1] < 1


def test_long_and_empty_texts(spark, documents):
    # Made-up documents, one of them with a single insult at the end of a long text.
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("eeettaaooiinnsshr", k=rng.randrange(3, 9))) for _ in range(n))
    model = toxicity.fit([(prose(40), 0) for _ in range(99)] + [(f"{prose(20)} idiot {prose(20)} moron {prose(5)}", 1) for _ in range(99)])
    rows = {r.doc_id: r.distance for r in toxicity.score_documents(documents([(1, f"{prose(200_000)} you moron, really an idiot."), (2, None), (3, "")]), model).collect()}
    assert rows[1] > 0 and rows[2] == rows[3] == 0
    assert toxicity.score_documents(documents([]), model).count() == 0


def test_every_label_is_learned(spark, documents, monkeypatch):
    # Made-up languages of 20 words each, the last ones with fewer documents.
    monkeypatch.setattr(language_id, "WORDS_PER_LANGUAGE", 600)
    rng = random.Random(6)
    spoken = {f"l{n:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(20)] for n in range(120)}
    named = [name for n, name in enumerate(spoken) for _ in range(3 if n < 100 else 2)]
    docs = documents([(i, " ".join(rng.choices(spoken[name], k=50))) for i, name in enumerate(named)])
    labels = spark.createDataFrame(list(enumerate(named)), "doc_id long, label string")
    sample = labelled_sample(docs, labels, 10)
    assert sorted(label for _, label in sample) == sorted(named)
    found, _ = language_id.fit(sample).label_texts(pa.array([" ".join(rng.choices(words, k=12)) for words in spoken.values()]))
    assert found == list(spoken)
