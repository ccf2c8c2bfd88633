"""Digests of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_sha256(rows: DataFrame, key: str, order: list[str], text: str,
                  separator: str = "\n") -> DataFrame:
    """Per ``key`` (bigint), the hex SHA-256 of its ``text`` values in ``order``, joined by
    ``separator``.  Texts pass by one batch at a time, so a group can be of any size."""

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for value, part in zip(batch[0].to_pylist(), batch[1].cast(pa.binary())):
                if digest is None or value != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = value, hashlib.sha256()
                else:
                    digest.update(separator.encode())
                digest.update(part.as_py() or b"")
            yield _batch(done)
        if digest is not None:
            yield _batch([(current, digest.hexdigest())])

    def _batch(found: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in found], pa.int64()), pa.array([d for _, d in found], pa.string())],
            [key, "sha256"])

    sorted_rows = rows.repartition(key).sortWithinPartitions(key, *order).select(key, text)
    return sorted_rows.mapInArrow(digests, f"{key} bigint, sha256 string")
