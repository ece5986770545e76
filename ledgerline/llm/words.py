"""Words of whole Arrow columns, without a Python step for each text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


SLICE_BYTES = 8 << 20


def small_batches(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text (or list items), to bound a worker's memory; a longer one comes alone."""
    for batch in batches:
        values = batch.column(batch.schema.get_field_index(text))
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        size = np.cumsum(np.asarray(pc.fill_null(length(values), 0), np.int64))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + most, side="right")))
            # Copied, since some of Arrow's text functions misread slices that start inside a buffer.
            yield batch if end - start == batch.num_rows else batch.take(pa.array(np.arange(start, end)))
            start = end


def map_column(df: DataFrame, source: str, most: int, added: dict[str, T.DataType], start: Callable[[], Callable[[pa.Array], list[pa.Array]]]) -> DataFrame:
    """``df`` with the ``added`` columns, computed from its ``source`` column in batches of bounded size.

    Each task calls ``start`` once for the function that computes them. Columns
    that have an added name are replaced.
    """
    rest = [f for f in df.schema.fields if f.name not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in small_batches(batches, source, most):
            part = dict(zip(batch.schema.names, batch.columns, strict=True))
            yield pa.RecordBatch.from_arrays([*[part[f.name] for f in rest], *compute(part[source])], [*[f.name for f in rest], *added])

    return df.mapInArrow(run, T.StructType([*rest, *[T.StructField(n, t) for n, t in added.items()]]))


def flat_words(texts: pa.Array, between: str = WHITE_SPACE, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and the number of words of each text (0 for null)."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts) if lower else texts, between)
    words = split.flatten()
    full = np.asarray(pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False), bool)
    parts = np.asarray(pc.fill_null(pc.list_value_length(split), 0), np.int64)
    upto = np.r_[0, np.cumsum(full)]
    ends = np.cumsum(parts)
    return words.filter(pa.array(full)), upto[ends] - upto[ends - parts]


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    coded = words.dictionary_encode()
    return pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)[np.asarray(coded.indices)]
