"""Checksums of texts that are split into chunks across multiple rows."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

EMPTY_SHA256 = hashlib.sha256().hexdigest()
DIGESTS_PER_BATCH = 10_000


def joined_sha256(
    chunks: DataFrame,
    keys: Sequence[str],
    order_column: str,
    text_column: str,
    separator: str,
) -> DataFrame:
    """Compute the ``sha256`` of each key's ``text_column`` values, joined by ``separator``.

    Chunks are hashed incrementally in ``order_column`` order, so the concatenated text is never
    held in memory.
    """
    schema = to_arrow_schema(chunks.select(*keys).schema).append(
        pa.field("sha256", pa.string())
    )

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for key, group in groupby(rows, key=lambda row: row[:-1]):
            hasher = hashlib.sha256(next(group)[-1])
            for row in group:
                hasher.update(separator.encode() + row[-1])
            yield *key, hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), DIGESTS_PER_BATCH):
            yield pa.record_batch([list(column) for column in zip(*rows)], schema)

    return (
        chunks.selectExpr(*keys, order_column, f"binary({text_column}) AS piece")
        .repartition(*keys)
        .sortWithinPartitions(*keys, order_column)
        .drop(order_column)
        .mapInArrow(hash_partition, from_arrow_schema(schema))
    )
