"""SHA-256 of long lists of texts, read piece by piece."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_digests(pieces: DataFrame, key: str, order: str, text: str, separator: str) -> DataFrame:
    """`key` and `sha256` (lowercase hex) of the group's texts in order, joined by the separator.

    Each task reads its groups sorted and keeps one running hash, so a group may have any size.
    """
    kind = dict(pieces.dtypes)[key]

    def digest(batches):
        now, running = None, None
        for batch in batches:
            keys, texts, done = batch.column(0).to_pylist(), batch.column(1).to_pylist(), []
            for k, t in zip(keys, texts):
                if running is None or k != now:
                    if running is not None:
                        done.append((now, running.hexdigest()))
                    now, running = k, sha256(t.encode())
                else:
                    running.update((separator + t).encode())
            if done:
                yield rows(done, batch.schema.field(0).type)
        if running is not None:
            yield rows([(now, running.hexdigest())], batch.schema.field(0).type)

    def rows(done, key_type):
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], key_type), pa.array([d for _, d in done])], names=[key, "sha256"])

    return pieces.repartition(key).sortWithinPartitions(key, order).select(key, text).mapInArrow(digest, f"{key} {kind}, sha256 string")
