import os

import corpus_pipeline as cp


def test_stages_keep_clean_text(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    counts = [docs.count()]
    for name, stage in cp.STAGES:
        docs = stage(spark, docs, tables).cache()
        counts.append(docs.count())
        assert "doc_id" in docs.columns and docs.select("doc_id").distinct().count() == counts[-1], name
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] // 2
    assert docs.filter("NOT lossless").count() == 0
    result = cp.run(spark, tables)
    assert result.count() == counts[-1]


def test_one_document_of_each_group_stays(spark, documents):
    a, b, c, d, e = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcde")
    rows = [(1, a), (2, f"{a} more"), (None, a), (None, b), (3, c), (3, c), (2, d), (None, e), (None, e), (None, f"{e} more"), (4, None), (4, None)]
    got = [(r.doc_id, r.text) for r in cp.keep_one_of_near_duplicates(spark, documents(rows), "").collect()]
    assert len(got) == 6 and {(1, a), (None, b), (3, c), (2, d), (4, None)} < set(got)
    assert [t for i, t in got if i is None and t != b][0] in (e, f"{e} more")
