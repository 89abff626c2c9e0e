"""A sharded log-frequency Bloom filter (Talbot and Osborne, 2007), built in parallel on the cluster.

Each count is quantised to a level on a logarithmic scale, and its key is inserted once per level up to that level.
A lookup probes successive levels until the first miss, so false positives can only overestimate a count, rarely by
more than one level. All bits of a probe are stored in a single 64-bit word.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from weirline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    combine,
    distinct,
    lengths_to_run_ids,
    concat_ranges,
)
from weirline.llm.parcels import ShuffleLayout, Records, concat_records

RESPONSE_SCHEMA = "asker BIGINT, bucket BIGINT, levels BINARY"

_BITS_PER_PROBE = 5
# Six hash bits select one bit of a word. This lookup table maps twelve hash bits to the mask for two selections.
_TWO_BIT_MASKS = np.array(
    [1 << (field & 63) | 1 << (field >> 6) for field in range(4096)], np.uint64
)
# Number of keys probed per block, small enough for the arrays to stay in the CPU cache.
_BLOCK_KEYS = 1 << 14


def _probe_positions(
    keys: np.ndarray, levels: np.ndarray | int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index within the shard and the bit mask for each key at the given level."""
    hashes = combine(keys, levels)
    fields = hashes.view(np.int64)
    masks = _TWO_BIT_MASKS.take(fields & 4095)
    for field in range(_BITS_PER_PROBE - 2, 0, -2):
        masks |= _TWO_BIT_MASKS.take(fields >> 6 * field & 4095)
    return ((hashes >> np.uint64(32)) * sizes >> np.uint64(32)).view(np.int64), masks


def _might_contain(
    keys: np.ndarray,
    level: int,
    words: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Return the indices of keys that may be present at ``level``, given each key's shard offset and size in ``words``."""
    found = np.empty(len(keys), bool)
    for start in range(0, len(keys), _BLOCK_KEYS):
        block = slice(start, start + _BLOCK_KEYS)
        word_indices, masks = _probe_positions(keys[block], level, sizes[block])
        word_indices += offsets[block]
        found[block] = words.take(word_indices) & masks == masks
    return np.flatnonzero(found)


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Filter configuration. The data is a separate ``(shard, size, bits)`` table, with each shard sized to its entries.

    With ``bits_per_entry=12``, the false positive rate is about 1% per probe.
    """

    shards: int
    base: float = 1.5
    bits_per_entry: int = 12

    @property
    def exchange(self) -> ShuffleLayout:
        """Shuffle layout that partitions ``(key, amount)`` records by shard."""
        return ShuffleLayout({"key": np.uint64, "amount": np.int64}, self.shards)

    @property
    def questions(self) -> ShuffleLayout:
        """Shuffle layout that routes lookup keys to the bucket containing their shard."""
        return ShuffleLayout({"key": np.uint64}, self.shards)

    @property
    def _level_type(self) -> np.dtype:
        return np.min_scalar_type(len(self._thresholds()))

    def _thresholds(self) -> np.ndarray:
        return np.unique(np.ceil(self.base ** np.arange(62 / np.log2(self.base))))

    def _values(self) -> np.ndarray:
        """Return the representative count for each level: the geometric midpoint of its range."""
        thresholds = self._thresholds()
        return np.rint(
            np.concatenate(([0], np.sqrt(thresholds[:-1] * (thresholds[1:] - 1))))
        ).astype(np.int64)

    def _levels(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._thresholds(), counts, "right")

    def quantised(self, counts: np.ndarray) -> np.ndarray:
        """Return the estimates the filter would give for ``counts``, assuming no false positives."""
        return self._values()[self._levels(counts)]

    def bits(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        """Build one shard's bit array from all of its distinct ``keys`` and their ``counts``."""
        levels = self._levels(counts)
        words = np.zeros(levels.sum() * self.bits_per_entry // 64 + 1, "<u8")
        entries = keys[lengths_to_run_ids(levels)], concat_ranges(
            np.zeros_like(levels), levels
        )
        np.bitwise_or.at(words, *_probe_positions(*entries, np.uint64(len(words))))
        return words.tobytes()

    def build(self, packed_df: DataFrame) -> DataFrame:
        """Sum the amounts in ``packed_df`` by key and build the filter shards. Empty shards are omitted."""

        def build_shard(shard: int, chunks: Iterator[Records]) -> Iterator[dict]:
            totals = None
            for chunk in chunks:
                entries = concat_records(totals, chunk)
                first_indices, group_ids = distinct(entries["key"])
                totals = {
                    "key": entries["key"][first_indices],
                    "amount": np.bincount(group_ids, entries["amount"]),
                }
            bits = self.bits(totals["key"], totals["amount"])
            yield {"shard": [shard], "size": [len(bits)], "bits": [bits]}

        return self.exchange.per_bucket(
            packed_df, build_shard, "shard BIGINT, size BIGINT, bits BINARY"
        )

    def _laid_out(
        self, shards: Iterable[tuple[int, bytes]]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = bytearray(8)
        offsets = np.zeros(self.shards, np.int64)
        sizes = np.ones(self.shards, np.uint64)
        for shard, bits in shards:
            offsets[shard], sizes[shard] = len(words) // 8, len(bits) // 8
            words += bits
        return np.frombuffer(words, "<u8"), offsets, sizes

    def gather(self, shards_df: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Collect all shards into one word array, with their offsets and sizes. Empty shards share the first word."""
        return self._laid_out(shards_df.select("shard", "bits").toLocalIterator())

    def probe(
        self,
        keys: np.ndarray,
        words: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Look up each key's level in the output of ``gather``, using the smallest dtype that fits all levels.

        Keys are processed in shard order, because random access across a large filter is bound by memory latency.
        """
        shards = (keys % np.uint64(self.shards)).view(np.int64)
        active = np.argsort(
            shards.astype(np.min_scalar_type(self.shards)), kind="stable"
        )
        keys_per_shard = np.bincount(shards, minlength=self.shards)
        levels = np.zeros(len(keys), self._level_type)
        keys, offsets, sizes = (
            keys.take(active),
            offsets.repeat(keys_per_shard),
            sizes.repeat(keys_per_shard),
        )
        for level in range(len(self._thresholds()) - 1):
            present = _might_contain(keys, level, words, offsets, sizes)
            if not len(present):
                break
            active, keys, offsets, sizes = (
                values.take(present) for values in (active, keys, offsets, sizes)
            )
            levels[active] = level + 1
        return levels

    def estimate(
        self,
        keys: np.ndarray,
        words: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Estimate each key's count from the output of ``gather``, returning 0 for keys that are not found."""
        return self._values()[self.probe(keys, words, offsets, sizes)]

    def counts(self, levels: bytes) -> np.ndarray:
        """Decode the serialised levels from ``probe`` into counts."""
        return self._values()[np.frombuffer(levels, self._level_type)]

    def answer(self, requests_df: DataFrame, shards_df: DataFrame) -> DataFrame:
        """Return one ``RESPONSE_SCHEMA`` row per packed request, with its ``asker`` and its keys' levels in order.

        ``shards_df`` must include each shard's ``bucket``. Shards sort before the requests for their bucket, so a task
        holds only one bucket of shards and one batch of requests in memory at a time.
        """

        def probe_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bucket, shards, filter_data = None, [], None
            for batch in batches:
                buckets = batch["bucket"].to_numpy()
                for start, end in pairwise(
                    [*np.flatnonzero(np.diff(buckets, prepend=-1)), len(batch)]
                ):
                    if buckets[start] != bucket:
                        bucket = buckets[start]
                        shards = []
                        filter_data = None
                    shards_end = end - batch["bits"][start:end].null_count
                    shards += zip(
                        batch["shard"][start:shards_end].to_pylist(),
                        batch["bits"][start:shards_end].to_pylist(),
                    )
                    if shards_end < end:
                        filter_data = filter_data or self._laid_out(shards)
                        requests = batch[shards_end:end]
                        keys = self.questions.unpack([requests])["key"]
                        offsets = lengths_to_offsets(
                            pc.binary_length(requests["key"]).to_numpy()
                            // keys.itemsize
                        )
                        levels = to_binary_array(
                            self.probe(keys, *filter_data), offsets
                        )
                        yield pa.record_batch(
                            [requests["asker"], requests["bucket"], levels],
                            output_columns,
                        )

        output_columns = ["asker", "bucket", "levels"]
        combined_df = requests_df.unionByName(
            shards_df.select("bucket", "shard", "bits"), allowMissingColumns=True
        )
        return (
            combined_df.repartition("bucket")
            .sortWithinPartitions("bucket", isnull("bits"))
            .mapInArrow(probe_partition, RESPONSE_SCHEMA)
        )
