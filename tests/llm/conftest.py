import re
from collections import Counter

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs."""

    def build(rows):
        full = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="session")
def split_words():
    return words


@pytest.fixture(scope="session")
def multiset():
    return lambda df: Counter(tuple(r) for r in df.collect())
