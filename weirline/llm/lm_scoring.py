"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Tokens are the words with A-Z lowercased, followed by one end token. All n-grams in the corpus are counted
exactly. Smoothing is interpolated absolute discounting with a discount ``D`` below one::

    P(w | h) = (max(count(h w) - D, 0) + D * n_distinct(h) * P(w | shorter h)) / (kept(h) + n_distinct(h))

An n-gram's ``excess`` is its count minus one, and ``kept(h)`` is the total excess of the n-grams with context ``h``.
``n_distinct(h)`` is the number of distinct words that follow ``h``, equal to ``count(h) - kept(h)``. The filter stores
``kept`` and the count of every n-gram, including singletons. Unigrams back off to a uniform distribution over the
vocabulary plus one unknown word.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain, pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    length,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from weirline.llm.arrays import (
    lengths_to_offsets,
    combine,
    distinct,
    find_sorted_indices,
)
from weirline.llm.bloom import RESPONSE_SCHEMA, LogFrequencyFilter
from weirline.llm.corpus import (
    IDENTITY_TYPE,
    Workspace,
    document_key,
    map_text_batches,
    store,
    total_text_bytes,
    select_texts,
)
from weirline.llm.parcels import ShuffleLayout, Records, concat_records, select_records
from weirline.llm.words import Words
from weirline.session import default_settings

ORDER = 3
DISCOUNT = 0.75
MAX_BROADCAST_BYTES = 256 << 20
MAX_BROADCAST_WORDS = 500_000

# Words are never empty, so the empty string is safe to use as the end token.
_END_TOKEN = ""
# Combined with an n-gram's key to derive its ``kept`` key. Next-token hashes are 32-bit, so none can collide with it.
_CONTEXT_MARKER = 1 << 32
_TEXT_BYTES_PER_SHARD = 4 << 20
_MIN_SHARDS = 16
_WAVES = 8
_MAX_SHARDS_PER_BUCKET = 32
# ``n_distinct`` is a noisy difference of two quantised values, so it is floored at this fraction of ``kept``.
_MIN_BACKOFF_MASS = 0.2
# Each token batch is a single multi-megabyte row, and Parquet would otherwise read or buffer hundreds of rows at once.
_SINGLE_ROW_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "parquet.page.size.row.check.min": "1",
}
_TOKEN_BATCH_SCHEMA = f"identity ARRAY<{IDENTITY_TYPE}>, hashes BINARY, ids BINARY, bounds BINARY, levels BINARY"
_SCORE_SCHEMA = f"identity {IDENTITY_TYPE}, n_tokens BIGINT, score DOUBLE"

Lookup = Callable[[np.ndarray], np.ndarray]


class _Tokens(Words):
    """Words with a hashed vocabulary. Serialises to a single row to avoid tokenizing and hashing again."""

    def vocabulary_hashes(self) -> np.ndarray:
        return self.vocabulary.to_numpy()

    def as_row(self) -> dict:
        arrays = {
            "hashes": self.vocabulary_hashes(),
            "ids": self.ids.astype(np.int32),
            "bounds": self.bounds,
        }
        return {name: [values.tobytes()] for name, values in arrays.items()}

    @classmethod
    def from_row(cls, table: pa.RecordBatch | pa.Table, row: int) -> "_Tokens":
        dtypes = {"hashes": np.uint64, "ids": np.int32, "bounds": np.int64}
        hashes, ids, bounds = (
            np.frombuffer(table[name][row].as_py(), dtype)
            for name, dtype in dtypes.items()
        )
        return cls(pa.array(hashes), ids, bounds)


def _tokenize(texts: pa.Array) -> _Tokens:
    words = Words.of(pc.ascii_lower(texts))
    with_end_token = replace(
        words,
        vocabulary=pa.concat_arrays(
            [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
        ),
    )
    ids = np.insert(words.ids, words.bounds[1:], len(words.vocabulary))
    return _Tokens(
        pa.array(with_end_token.vocabulary_hashes()),
        ids,
        lengths_to_offsets(words.lengths + 1),
    )


def _iter_ngrams(
    tokens: Words, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For n from 2 to ``order``, yield a mask of n-gram end positions, context hashes and next-token hashes.

    An n-gram's key combines its context (n - 1 tokens) and next token. Unigrams use 64-bit hashes, next tokens 32-bit.
    """
    next_tokens = tokens.hashes()
    contexts = np.zeros_like(next_tokens)
    is_end = np.ones(len(next_tokens), bool)
    for _ in range(2, order + 1):
        contexts = np.roll(combine(contexts, next_tokens), 1)
        next_tokens = next_tokens.astype(np.uint32)
        is_end = np.roll(is_end, 1)
        is_end[tokens.bounds[:-1]] = False
        yield is_end, contexts, next_tokens


def _ngram_keys(
    contexts: np.ndarray, next_tokens: np.ndarray | int, width: int, order: int
) -> np.ndarray:
    """Return the filter keys for n-grams of length ``width``, or for ``kept`` when the width is 0.

    A key modulo ``order + 1`` is its width, and ``order + 1`` divides the shard count, so widths never share a shard.
    """
    n_widths = np.uint64(order + 1)
    return (
        combine(contexts, next_tokens) >> np.uint64(1)
    ) // n_widths * n_widths + np.uint64(width)


def _iter_lookup_keys(tokens: Words, order: int, widths: range) -> Iterator[np.ndarray]:
    """Yield the keys needed for scoring, limited to ``widths``: for each n, n-gram keys and then their ``kept`` keys.

    Unigrams are in vocabulary order, and longer n-grams are in text order.
    """
    words = tokens.vocabulary_hashes()
    ngrams = (
        (contexts[is_end], next_tokens[is_end])
        for is_end, contexts, next_tokens in _iter_ngrams(tokens, order)
    )
    for width, (contexts, next_tokens) in enumerate(
        chain([(np.zeros_like(words), words)], ngrams), 1
    ):
        if width in widths:
            yield _ngram_keys(contexts, next_tokens, width, order)
        if width < order and 0 in widths:
            yield _ngram_keys(combine(contexts, next_tokens), _CONTEXT_MARKER, 0, order)


@dataclass(frozen=True)
class _Section:
    """A range of positions (``places``) in the shards sorted by width, with ``per_bucket`` shards per bucket.

    Shards for ``kept`` and short n-grams come first because they serve the most lookups per byte.
    """

    order: int
    shards: int
    per_bucket: int
    places: range

    def of(self, contents: DataFrame) -> DataFrame:
        """Filter ``contents`` to this section's shards and add ``place`` and ``bucket`` columns."""
        n_widths = self.order + 1
        indexed_df = contents.selectExpr(
            "*",
            f"shard % {n_widths} * {self.shards // n_widths} + shard DIV {n_widths} AS place",
        )
        section_df = indexed_df.where(
            col("place").between(self.places.start, self.places.stop - 1)
        )
        return section_df.selectExpr("*", f"place DIV {self.per_bucket} AS bucket")

    def cut_at(self, places: list[int]) -> list["_Section"]:
        return [
            replace(self, places=range(*bounds))
            for bounds in pairwise([self.places.start, *places, self.places.stop])
        ]

    def waves(self) -> list["_Section"]:
        """Split at bucket boundaries into sections of at most roughly ``shards / _WAVES`` shards."""
        step = ceil(self.shards / _WAVES / self.per_bucket) * self.per_bucket
        split_points = [
            position
            for position in range(0, self.shards, step)
            if position in self.places
        ]
        return [wave for wave in self.cut_at(split_points) if wave.places]

    def places_of(self, keys: np.ndarray) -> np.ndarray:
        positions = (
            np.arange(self.shards, dtype=np.min_scalar_type(self.shards))
            .reshape(self.order + 1, -1)
            .T.ravel()
        )
        return positions.take((keys % np.uint64(self.shards)).view(np.int64))

    def holds(self, places: np.ndarray) -> np.ndarray:
        return (places >= self.places.start) & (places < self.places.stop)

    def wanted_keys(self, tokens: Words) -> np.ndarray:
        """Return the keys that ``SmoothingParams`` looks up in this section, preserving lookup order."""
        per_width = self.shards // (self.order + 1)
        widths = range(
            self.places.start // per_width, ceil(self.places.stop / per_width)
        )
        section_keys = (
            keys.compress(self.holds(self.places_of(keys)))
            for keys in _iter_lookup_keys(tokens, self.order, widths)
        )
        return np.concatenate([np.empty(0, np.uint64), *map(pd.unique, section_keys)])


def _count_ngrams(ngrams: Records) -> Records:
    first_indices, group_ids = distinct(combine(ngrams["context"], ngrams["follower"]))
    return select_records(ngrams, first_indices) | {
        "count": np.bincount(group_ids, ngrams.get("count")).astype(np.int64)
    }


def _count(
    docs: DataFrame,
    width: int,
    order: int,
    buckets: int,
    emit_rows: Callable[[int, Records], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Count n-grams of one width and pass each bucket's ``context``, ``follower`` and ``count`` to ``emit_rows``."""
    token_dtype = np.uint32 if width > 1 else np.uint64
    exchange = ShuffleLayout(
        {"context": np.uint64, "follower": token_dtype, "count": np.uint32}, buckets
    )

    def count_batch(batch: pa.RecordBatch) -> dict:
        tokens = _tokenize(batch["text"])
        if width == 1:
            words = tokens.vocabulary_hashes()
            counts = np.bincount(tokens.ids)
            ngrams = select_records(
                {"context": np.zeros_like(words), "follower": words, "count": counts},
                counts > 0,
            )
        else:
            *_, (is_end, contexts, next_tokens) = _iter_ngrams(tokens, width)
            ngrams = _count_ngrams(
                {"context": contexts[is_end], "follower": next_tokens[is_end]}
            )
        return exchange.pack(
            _ngram_keys(ngrams["context"], ngrams["follower"], width, order), ngrams
        )

    def count_bucket(bucket: int, chunks: Iterator[Records]) -> Iterator[dict]:
        totals = None
        for chunk in chunks:
            totals = _count_ngrams(concat_records(totals, chunk))
        yield from emit_rows(bucket, totals)

    return exchange.per_bucket(
        map_text_batches(select_texts(docs), count_batch, exchange.schema),
        count_bucket,
        schema,
    )


def _build_filter_shards(
    docs: DataFrame, width: int, order: int, layout: LogFrequencyFilter
) -> DataFrame:
    """Return the ``bits`` of each shard for one width, plus packed rows with its n-grams' contributions to ``kept``.

    Each n-gram is counted in the bucket matching its shard, so inserting it into the filter needs no extra shuffle.
    """

    def build_shard(shard: int, ngrams: Records) -> Iterator[dict]:
        bits = layout.bits(
            _ngram_keys(ngrams["context"], ngrams["follower"], width, order),
            ngrams["count"],
        )
        yield {
            "bucket": [shard],
            **dict.fromkeys(layout.exchange.fields, pa.nulls(1, pa.binary())),
            "bits": [bits],
        }
        repeated = select_records(ngrams, ngrams["count"] > 1)
        first_indices, group_ids = distinct(repeated["context"])
        keys = _ngram_keys(
            repeated["context"][first_indices], _CONTEXT_MARKER, 0, order
        )
        total_excess = np.bincount(group_ids, layout.quantised(repeated["count"]) - 1)
        packed = layout.exchange.pack(keys, {"key": keys, "amount": total_excess})
        yield packed | {"bits": pa.nulls(len(packed["bucket"]), pa.binary())}

    return _count(
        docs,
        width,
        order,
        layout.shards,
        build_shard,
        f"{layout.exchange.schema}, bits BINARY",
    )


@dataclass(frozen=True)
class SmoothingParams:
    """The model ``order``, the numbers of training ``tokens`` and ``types``, and total unigram excess (``kept``)."""

    order: int
    tokens: int
    types: int
    kept: int

    def _counts(self, text: Words, lookup: Lookup) -> Iterator[np.ndarray]:
        """Return counts for each array from ``_iter_lookup_keys`` in one lookup, deduplicating keys per array."""
        codes, keys = zip(
            *map(
                pd.factorize, _iter_lookup_keys(text, self.order, range(self.order + 1))
            )
        )
        counts = np.split(
            lookup(np.concatenate(keys)),
            np.cumsum([len(key_array) for key_array in keys]),
        )
        return map(np.take, counts, codes)

    def log10_probabilities(self, text: Words, lookup: Lookup) -> np.ndarray:
        """Return each token's log10 probability. An n-gram's count is capped at its prefix and suffix counts."""

        def interpolate(
            ngram_counts: np.ndarray,
            total_excess: ArrayLike,
            n_distinct: ArrayLike,
            backoff_prob: ArrayLike,
        ) -> np.ndarray:
            discounted = np.maximum(
                np.minimum(ngram_counts, total_excess + 1) - DISCOUNT, 0
            )
            return (discounted + DISCOUNT * n_distinct * backoff_prob) / (
                total_excess + n_distinct
            )

        if not self.types:
            return np.zeros(len(text.ids))
        counts = self._counts(text, lookup)
        ngram_ids = text.ids
        ngram_counts = next(counts)[ngram_ids]
        probabilities = interpolate(
            ngram_counts, self.kept, max(self.types, 1), 1 / (self.types + 1)
        )
        for width in range(2, self.order + 1):
            all_ends = text.window_starts(width) + width - 1
            known_context_indices = np.flatnonzero(ngram_counts[all_ends - 1] > 0)
            ends = all_ends[known_context_indices]
            context_counts, total_excess = (
                ngram_counts[ends - 1],
                next(counts)[ngram_ids[ends - 1]],
            )
            n_distinct = np.maximum(
                context_counts - total_excess,
                np.maximum(_MIN_BACKOFF_MASS * total_excess, 1),
            )
            capped_counts = np.minimum(
                next(counts)[known_context_indices],
                np.minimum(context_counts, ngram_counts[ends]),
            )
            probabilities[ends] = interpolate(
                capped_counts, total_excess, n_distinct, probabilities[ends]
            )
            ngram_counts, ngram_ids = np.zeros_like(ngram_counts), np.zeros_like(
                ngram_ids
            )
            ngram_counts[ends], ngram_ids[ends] = capped_counts, known_context_indices
        return np.log10(probabilities)

    def scores(self, tokens: Words, lookup: Lookup) -> dict:
        """Return ``n_tokens`` and ``score`` for each text."""
        totals = np.add.reduceat(
            self.log10_probabilities(tokens, lookup), tokens.bounds[:-1]
        )
        return {"n_tokens": tokens.lengths, "score": totals}


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the filter's ``contents`` and a ``vocabulary`` with the exact ``count`` of each ``word`` hash."""

    smoothing: SmoothingParams
    layout: LogFrequencyFilter
    contents: DataFrame
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = ORDER,
        base: float = 1.5,
        bits_per_entry: int = 12,
    ) -> "LanguageModel":
        """Fit the model on all of ``docs``. A model fitted on an empty corpus gives every text probability 1."""
        if order < 1 or base <= 1:
            raise ValueError("the order must be at least 1 and the base above 1")
        shards = max(total_text_bytes(docs) // _TEXT_BYTES_PER_SHARD, _MIN_SHARDS) * (
            order + 1
        )
        layout = LogFrequencyFilter(shards, base, bits_per_entry)

        def emit_vocabulary_rows(_bucket: int, ngrams: Records) -> Iterator[dict]:
            counts = ngrams["count"]
            yield {
                "word": ngrams["follower"].view(np.int64),
                "count": counts,
                "excess": layout.quantised(counts) - 1,
            }

        def pack_unigram_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = batch["word"].to_numpy().view(np.uint64)
                keys = _ngram_keys(np.zeros_like(words), words, 1, order)
                yield pa.record_batch(
                    layout.exchange.pack(
                        keys, {"key": keys, "amount": batch["count"].to_numpy()}
                    )
                )

        vocab_df = store(
            _count(
                docs,
                1,
                order,
                shards,
                emit_vocabulary_rows,
                "word BIGINT, count BIGINT, excess BIGINT",
            )
        )
        packed_df = vocab_df.mapInArrow(pack_unigram_counts, layout.exchange.schema)
        shard_dfs = []
        with Workspace() as workspace:
            for width in range(order, 1, -1):
                width_df = workspace.store(
                    _build_filter_shards(docs, width, order, layout)
                )
                packed_df = packed_df.union(width_df.where("bits IS NULL").drop("bits"))
                shard_dfs.append(
                    width_df.where("bits IS NOT NULL").select(
                        "bucket", length("bits"), "bits"
                    )
                )
            contents = store(
                reduce(
                    lambda acc, df: acc.union(df), shard_dfs, layout.build(packed_df)
                )
            )
        n_tokens, n_types, total_excess = vocab_df.agg(
            F.sum("count"), F.count("*"), F.sum("excess")
        ).first()
        return cls(
            SmoothingParams(order, n_tokens or 0, n_types, total_excess or 0),
            layout,
            contents,
            vocab_df.drop("excess"),
        )

    def score(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return each row's ``identity`` (ID and text hash), ``n_tokens`` and ``score`` (the text's log10 probability).

        Up to ``max_broadcast_bytes`` of the filter are broadcast. Lookups for the rest are shuffled to its shards
        instead, with the same result. Empty text is scored as a single end token.
        """
        texts_df = select_texts(docs, document_key().alias("identity")).drop("doc_id")
        if (self.contents.agg(F.sum("size")).first()[0] or 0) > max_broadcast_bytes:
            return self._scores_from_shards(texts_df, max_broadcast_bytes)
        layout, smoothing = self.layout, self.smoothing

        def score_batch(batch: pa.RecordBatch) -> dict:
            scores = smoothing.scores(
                _tokenize(batch["text"]),
                lambda keys: layout.estimate(keys, *filter_bc.value),
            )
            return {"identity": batch["identity"], **scores}

        with self._broadcast(self.contents) as filter_bc:
            return store(map_text_batches(texts_df, score_batch, _SCORE_SCHEMA))

    @contextmanager
    def _broadcast(self, shards: DataFrame) -> Iterator[Broadcast]:
        shards_bc = shards.sparkSession.sparkContext.broadcast(
            self.layout.gather(shards)
        )
        try:
            yield shards_bc
        finally:
            shards_bc.destroy()

    def _sections(self, max_broadcast_bytes: int) -> list[_Section]:
        """Split the filter into two sections of about half of ``max_broadcast_bytes`` each, plus the remainder."""
        shards = self.layout.shards
        cores = self.contents.sparkSession.sparkContext.defaultParallelism
        per_bucket = min(ceil(shards / (_WAVES * 4 * cores)), _MAX_SHARDS_PER_BUCKET)
        full_section = _Section(self.smoothing.order, shards, per_bucket, range(shards))
        sizes = np.zeros(shards, np.int64)
        for position, size in (
            full_section.of(self.contents).select("place", "size").collect()
        ):
            sizes[position] = size
        limits = [max_broadcast_bytes // 2, max_broadcast_bytes]
        return full_section.cut_at(
            np.searchsorted(np.cumsum(sizes), limits, "right").tolist()
        )

    def _scores_from_shards(
        self, rows: DataFrame, max_broadcast_bytes: int
    ) -> DataFrame:
        """Score batches of adjacent rows without loading the whole filter into any task.

        Rows are batched by position, so hot IDs or duplicates cannot cause skew. Batches are stored bucketed by batch
        ID (``lot``), so they are stable across retries and only the responses are shuffled to them. One filter section
        is broadcast during tokenization and another during scoring, so a worker holds one at a time. The remaining
        shards are queried in waves, each of which releases its shuffle data. Text is never shuffled, and each shard
        is shuffled at most once.
        """
        layout, smoothing = self.layout, self.smoothing
        scoring_section, prefetch_section, remote_section = self._sections(
            max_broadcast_bytes
        )

        def build_token_batch(batch: pa.RecordBatch) -> dict:
            tokens = _tokenize(batch["text"])
            levels = layout.probe(
                prefetch_section.wanted_keys(tokens), *prefetch_bc.value
            )
            doc_keys = pa.ListArray.from_arrays([0, len(batch)], batch["identity"])
            return {
                "identity": doc_keys,
                **tokens.as_row(),
                "levels": [levels.tobytes()],
            }

        def score_batch(token_batch: pa.Table, responses: pa.Table) -> pa.Table:
            def lookup(keys: np.ndarray) -> np.ndarray:
                positions = scoring_section.places_of(keys)
                counts = np.empty(len(keys), np.int64)
                local, prefetched, remote = (
                    np.flatnonzero(section.holds(positions))
                    for section in (scoring_section, prefetch_section, remote_section)
                )
                remote = remote[
                    np.argsort(
                        positions[remote] // remote_section.per_bucket, kind="stable"
                    )
                ]
                counts[local] = layout.estimate(keys[local], *scoring_bc.value)
                counts[prefetched] = layout.counts(token_batch["levels"][0].as_py())
                counts[remote] = layout.counts(
                    b"".join(responses.sort_by("bucket")["levels"].to_pylist())
                )
                return counts

            scores = smoothing.scores(_Tokens.from_row(token_batch, 0), lookup)
            return pa.table({"identity": token_batch["identity"][0].values, **scores})

        with Workspace() as workspace, default_settings(
            rows.sparkSession, _SINGLE_ROW_BATCH_SETTINGS
        ):
            with self._broadcast(prefetch_section.of(self.contents)) as prefetch_bc:
                batches_df = map_text_batches(
                    rows, build_token_batch, _TOKEN_BATCH_SCHEMA
                ).withColumn("lot", monotonically_increasing_id())
                batches_df = workspace.store_bucketed(batches_df, "lot")
            responses_df = rows.sparkSession.createDataFrame([], RESPONSE_SCHEMA).limit(
                0
            )
            for wave in remote_section.waves():
                responses_df = responses_df.union(
                    workspace.store(self._ask(batches_df, wave))
                )
            with self._broadcast(scoring_section.of(self.contents)) as scoring_bc:
                return store(
                    batches_df.groupBy("lot")
                    .cogroup(responses_df.groupBy("asker"))
                    .applyInArrow(score_batch, _SCORE_SCHEMA)
                )

    def _ask(self, batches_df: DataFrame, section: _Section) -> DataFrame:
        """Query a section for all token batches. Each batch requests every key it may need from the section once."""
        request_layout = self.layout.questions

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, token_batch_id in enumerate(batch["lot"].to_numpy()):
                    keys = section.wanted_keys(_Tokens.from_row(batch, row))
                    requests = request_layout.pack(
                        section.places_of(keys) // section.per_bucket, {"key": keys}
                    )
                    yield pa.record_batch(
                        requests
                        | {"asker": np.full(len(requests["bucket"]), token_batch_id)}
                    )

        requests_df = batches_df.drop("identity", "levels").mapInArrow(
            build_requests, f"{request_layout.schema}, asker BIGINT"
        )
        return self.layout.answer(requests_df, section.of(self.contents))

    def unigram_baseline(
        self,
        docs: DataFrame,
        pseudo_count: float = 0.1,
        max_broadcast_words: int = MAX_BROADCAST_WORDS,
    ) -> DataFrame:
        """Return ``n_known`` (in-vocabulary tokens) and additively smoothed ``base_score`` per distinct ``identity``.

        Counts are exact. Up to ``max_broadcast_words`` of the most frequent words are broadcast. The rest are too
        rare to be hot keys and are looked up with a join.
        """
        is_frequent = col("count") > self._count_beyond(max_broadcast_words)
        frequent = self.vocabulary.where(is_frequent).toArrow().sort_by("word")
        frequent_bc = docs.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in frequent.columns]
        )

        def score_frequent_words(batch: pa.RecordBatch) -> dict:
            (words, counts), tokens = frequent_bc.value, _tokenize(batch["text"])
            hashes = tokens.vocabulary_hashes().view(np.int64)
            gains = np.log10(
                np.append(counts, 0)[find_sorted_indices(words, hashes)] / pseudo_count
                + 1
            )[tokens.ids]
            unmatched = np.flatnonzero(gains == 0)
            return {
                "identity": batch["identity"],
                "n_tokens": tokens.lengths,
                "gain": np.add.reduceat(gains, tokens.bounds[:-1]),
                "others": pa.ListArray.from_arrays(
                    np.searchsorted(unmatched, tokens.bounds),
                    hashes[tokens.ids[unmatched]],
                ),
            }

        schema = f"identity {IDENTITY_TYPE}, n_tokens BIGINT, gain DOUBLE, others ARRAY<BIGINT>"
        partial_scores_df = store(
            map_text_batches(
                select_texts(docs, document_key().alias("identity")),
                score_frequent_words,
                schema,
            ).dropDuplicates(["identity"])
        )
        rare_scores_df = (
            partial_scores_df.select("identity", explode("others").alias("word"))
            .join(self.vocabulary, "word")
            .groupBy("identity")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(log10(col("count") / pseudo_count + 1)).alias("rare_gain"),
            )
        )
        oov_log_prob = float(
            np.log10(
                pseudo_count
                / (self.smoothing.tokens + pseudo_count * (self.smoothing.types + 1))
            )
        )
        return partial_scores_df.join(rare_scores_df, "identity", "left").select(
            "identity",
            (col("n_tokens") - F.size("others") + zeroifnull("n_rare")).alias(
                "n_known"
            ),
            (
                col("n_tokens") * oov_log_prob + col("gain") + zeroifnull("rare_gain")
            ).alias("base_score"),
        )

    def _count_beyond(self, words: int) -> int:
        """Return the smallest count threshold exceeded by at most ``words`` vocabulary entries."""
        histogram_df = self.vocabulary.groupBy("count").agg(F.count("*").alias("words"))
        for count, n_words in histogram_df.orderBy(desc("count")).take(words + 1):
            words -= n_words
            if words < 0:
                return count
        return 0
