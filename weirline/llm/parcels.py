"""Group small records, one per word in the corpus, without the overhead of a Spark row for each.

Each task pre-aggregates records by key, hash-partitions them into buckets and emits one packed row per bucket with
the raw bytes of each field. Spark shuffles the packed rows. A hot key arrives only once per text batch, and each
bucket is read in bounded chunks, so only its distinct keys have to fit in memory.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weirline.llm.arrays import to_binary_array

Records = dict[str, np.ndarray]

_CHUNK_BYTES = 16 << 20


def select_records(records: Records, indexer: np.ndarray) -> Records:
    return {name: values[indexer] for name, values in records.items()}


def concat_records(left: Records | None, right: Records) -> Records:
    return (
        {name: np.concatenate((left[name], right[name])) for name in right}
        if left
        else right
    )


@dataclass(frozen=True)
class ShuffleLayout:
    """The layout of a shuffle: each field's NumPy dtype and the number of buckets."""

    fields: dict[str, type]
    buckets: int

    @property
    def schema(self) -> str:
        return ", ".join(
            ["bucket BIGINT", *(f"`{name}` BINARY" for name in self.fields)]
        )

    def pack(self, keys: np.ndarray, records: Records) -> dict:
        """Partition ``records`` by their unsigned hash ``keys`` into one packed row per non-empty bucket."""
        bucket_ids = (keys % np.uint64(self.buckets)).astype(
            np.min_scalar_type(self.buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        bucket_ids = bucket_ids[order].astype(np.int64)
        bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
        bounds = np.append(bucket_starts, len(bucket_ids))
        sorted_records = {
            name: records[name].astype(dtype)[order]
            for name, dtype in self.fields.items()
        }
        binary_columns = {
            name: to_binary_array(values, bounds)
            for name, values in sorted_records.items()
        }
        return {"bucket": bucket_ids[bucket_starts], **binary_columns}

    def unpack(self, batches: list[pa.RecordBatch]) -> Records:
        """Deserialise all packed rows in ``batches`` into records."""

        def concat_field_bytes(name: str) -> bytes:
            return b"".join(
                chain.from_iterable(
                    batch[name].to_numpy(zero_copy_only=False) for batch in batches
                )
            )

        return {
            name: np.frombuffer(concat_field_bytes(name), dtype)
            for name, dtype in self.fields.items()
        }

    def _chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(buffered_batch.nbytes for buffered_batch in buffer) >= _CHUNK_BYTES:
                yield self.unpack(buffer)
                buffer = []
        if buffer:
            yield self.unpack(buffer)

    def per_bucket(
        self,
        packed_df: DataFrame,
        func: Callable[[int, Iterator[Records]], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each bucket's ID and record chunks. It must yield dicts of columns matching ``schema``."""

        def process_bucket(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield from map(pa.record_batch, func(key[0].as_py(), self._chunks(batches)))
            pa.default_memory_pool().release_unused()

        return packed_df.groupBy("bucket").applyInArrow(process_bucket, schema)
