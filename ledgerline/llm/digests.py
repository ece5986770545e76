"""Digests of texts that are stored in parts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def joined_sha256(parts: DataFrame, keys: list[str], order: str, text: str, separator: str, digest: str) -> DataFrame:
    """``keys`` and the SHA-256 of each group's texts, joined by ``separator`` in order.

    A group's parts pass through the hash one after another, so a group of any
    size needs the memory of one part.
    """
    schema = T.StructType([*[parts.schema[k] for k in keys], T.StructField(digest, T.StringType())])
    arranged = parts.select(*keys, order, text).repartition(*keys).sortWithinPartitions(*keys, order)
    between = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, value in zip(*[batch.column(k).to_pylist() for k in [*keys, text]], strict=True):
                if key == current:
                    state.update(between)
                else:
                    if current is not None:
                        done.append([*current, state.hexdigest()])
                    current, state = key, hashlib.sha256()
                state.update(value.encode())
            yield _rows(done, batch)
        if current is not None:
            yield _rows([[*current, state.hexdigest()]], batch)

    def _rows(done: list[list], like: pa.RecordBatch) -> pa.RecordBatch:
        types = [like.schema.field(k).type for k in keys] + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], t) for i, t in enumerate(types)], [*keys, digest])

    return arranged.mapInArrow(run, schema)
