"""Detect benchmark contamination in a training corpus using BM25 retrieval and candidate verification.

Each item is indexed by its full text, its question and its answer, and every document passage is used as a query.
An item becomes a candidate when a passage reaches a given fraction of the BM25 score that one of these entries gets
against its own text. The passage must then contain the words of the question or answer in order. A long verbatim
n-gram from anywhere in an item is a leak regardless of score, so these n-grams are also looked up by hash.
All matching ignores case and punctuation.

Passages overlap by 50% and are at least twice as long as the items, so an item always fits entirely in one passage.
The corpus is not shuffled. It is scanned once per index shard, and each shard is size-limited and broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from weirline.llm.arrays import (
    lengths_to_offsets,
    combine,
    find_sorted_indices,
    lengths_to_run_ids,
    concat_ranges,
    sliding_reduce,
)
from weirline.llm.corpus import (
    Workspace,
    document_key,
    map_text_batches,
    store,
    select_texts,
)
from weirline.llm.expressions import split_words
from weirline.llm.wand import BlockMaxIndex
from weirline.llm.words import Words
from weirline.operators.lookup import join_lookup
from weirline.operators.ordered import with_running

_MATCH_DTYPES = {
    "first_word": np.int64,
    "score": np.float64,
    "question_overlap": np.float64,
    "answer_overlap": np.float64,
}
_LEAK_SCHEMA = (
    "doc_id BIGINT, text_hash BIGINT, item_id BIGINT, "
    "first_word BIGINT, score DOUBLE, question_overlap DOUBLE, answer_overlap DOUBLE"
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak detection thresholds and index settings.

    The *overlap* of a question or answer is the fraction of its words covered by n-grams of length ``run_words`` that
    also occur in the passage. The parts that reach ``min_overlap`` must total at least ``min_words`` words or make up
    the whole item. A match of ``verbatim_words`` consecutive words is also a leak, even across question and answer.
    A shard holds at most ``shard_words`` words, plus one item.
    """

    min_score: float = 0.6
    min_overlap: float = 0.7
    run_words: int = 3
    min_words: int = 8
    k1: float = 1.2
    b: float = 0.75
    min_stride: int = 64
    shard_words: int = 1_000_000
    verbatim_words: int = 13


def split_items(benchmark_df: DataFrame) -> DataFrame:
    """Split each item's ``text``, returning ``item_id``, ``question`` and ``answer``.

    The answer is the text after the last question mark, falling back to the last quarter of the words.
    """
    words = split_words(col("text"))
    suffix_length = size(split_words(substring_index("text", "?", -1)))
    answer_length = when(
        suffix_length.between(1, size(words) - 1), suffix_length
    ).otherwise(floor(size(words) / 4))
    question_length = (size(words) - answer_length).cast("int")
    return benchmark_df.where("text IS NOT NULL").select(
        "item_id",
        array_join(F.slice(words, 1, question_length), " ").alias("question"),
        array_join(F.slice(words, question_length + 1, size(words)), " ").alias(
            "answer"
        ),
    )


def _extract_terms(texts: pa.Array) -> Words:
    return Words.of(texts.fill_null("")).folded(r"[^\pL\pM\pN]+")


def _hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = {name: _extract_terms(batch[name]) for name in ("question", "answer")}
        hashes = {name: part.hashes().view(np.int64) for name, part in parts.items()}
        columns = {
            name: pa.ListArray.from_arrays(parts[name].bounds, hashes[name])
            for name in parts
        }
        yield pa.record_batch({"item_id": batch["item_id"], **columns})


def _add_bm25_postings(
    items_df: DataFrame, config: LeakSearchConfig, workspace: Workspace
) -> DataFrame:
    """Return the items with their BM25 ``postings``, a passage ``stride`` that fits their length, and a ``shard``."""
    hashed_df = (
        items_df.select(col("item_id").cast("long"), "question", "answer")
        .distinct()
        .mapInArrow(
            _hash_items, "item_id BIGINT, question ARRAY<BIGINT>, answer ARRAY<BIGINT>"
        )
        .withColumn("length", size("question") + size("answer"))
    )
    nonempty_df = workspace.store(
        hashed_df.where("length > 0").withColumn("item", monotonically_increasing_id())
    )
    n_items, mean_length = nonempty_df.agg(count("*"), avg("length")).first()
    terms_df = nonempty_df.select(
        "item", "length", explode(concat("question", "answer")).alias("term")
    )
    term_freq_df = terms_df.groupBy("item", "length", "term").agg(
        count("*").alias("tf")
    )
    doc_freq_df = workspace.store(
        term_freq_df.groupBy("term").agg(count("*").alias("df"))
    )

    tf, doc_freq = col("tf"), col("df")
    saturation = config.k1 * (
        1 - config.b + config.b * col("length") / lit(mean_length or 1)
    )
    weight = (
        log1p((n_items - doc_freq + 0.5) / (doc_freq + 0.5))
        * tf
        * (config.k1 + 1)
        / (tf + saturation)
    )
    postings_df = (
        join_lookup(term_freq_df, doc_freq_df, ["term"], spread_by=["item"])
        .groupBy("item")
        .agg(
            sort_array(collect_list(struct("term", weight.alias("weight")))).alias(
                "postings"
            )
        )
    )
    exponent = greatest(ceil(log2(col("length") / config.min_stride)), lit(0))
    stride = (config.min_stride * 2**exponent).cast("long")
    weighted_df = workspace.store(
        nonempty_df.join(postings_df, "item").withColumn("stride", stride)
    )
    cumulative_df = with_running(
        weighted_df, ["stride"], ["item"], sums={"words": col("length")}
    )
    return workspace.store(
        cumulative_df.withColumn(
            "shard", expr(f"(words - length) div {config.shard_words}")
        )
    )


def _word_ngrams(words: list[int], width: int) -> Iterator[tuple]:
    return zip(*(words[offset:] for offset in range(width)))


def _overlap_ratio(part: list[int], passage: list[int], ngram_size: int) -> float:
    """Return the fraction of words in ``part`` covered by n-grams shared with ``passage``, or NaN if it has no words."""
    if not part:
        return np.nan
    width = min(ngram_size, len(part))
    passage_ngrams = set(_word_ngrams(passage, width))
    part_ngrams = enumerate(_word_ngrams(part, width))
    return len(
        {
            start + offset
            for start, ngram in part_ngrams
            if ngram in passage_ngrams
            for offset in range(width)
        }
    ) / len(part)


def _ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    return sliding_reduce(combine, hashes.view(np.uint64), width)


def _get_item_terms(
    items: pa.RecordBatch, item: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return an item's question and answer word hashes, its distinct terms and their BM25 weights."""
    terms, weights = (
        field.to_numpy() for field in items["postings"][item].values.flatten()
    )
    return (
        [items[name][item].values.to_numpy() for name in ("question", "answer")],
        terms,
        weights,
    )


class _ItemIndex(NamedTuple):
    """A shard's BM25 index (``entries``) and sorted verbatim n-gram hashes (``runs``), each mapped back to its items."""

    entries: BlockMaxIndex
    entry_items: np.ndarray
    runs: np.ndarray
    run_items: np.ndarray

    @classmethod
    def build(cls, items: pa.RecordBatch, config: LeakSearchConfig) -> "_ItemIndex":
        entries, ngrams = [], []
        for item in range(len(items)):
            parts, terms, weights = _get_item_terms(items, item)
            item_words = np.concatenate(parts)
            ngrams.append(np.unique(_ngram_hashes(item_words, config.verbatim_words)))
            # Parts shorter than ``min_words`` cannot be a leak on their own, so they get no separate entry.
            for entry in (
                item_words,
                *(
                    part
                    for part in parts
                    if max(config.min_words, 1) <= len(part) < len(item_words)
                ),
            ):
                term_indices = np.unique(np.searchsorted(terms, entry))
                entries.append(
                    (
                        item,
                        terms[term_indices],
                        weights[term_indices] / weights[term_indices].sum(),
                    )
                )
        # Sort by size: similarly sized entries have similar weights, which keeps the block-max bounds tight.
        entry_items, terms, norm_weights = zip(
            *sorted(entries, key=lambda entry: len(entry[1]))
        )
        index = BlockMaxIndex.build(
            lengths_to_run_ids([*map(len, terms)]),
            np.concatenate(terms),
            np.concatenate(norm_weights),
        )
        hashes = np.concatenate(ngrams)
        order = np.argsort(hashes)
        return cls(
            index,
            np.array(entry_items),
            hashes[order],
            lengths_to_run_ids([*map(len, ngrams)])[order],
        )


def _retrieve_candidates(
    words: Words, index: _ItemIndex, stride: int, config: LeakSearchConfig
) -> Iterator[tuple]:
    """Yield ``(row, first_word, passage, item)`` for each candidate match between a passage and an item."""
    hashes = words.vocabulary_hashes().view(np.int64)
    rows = words.text_numbers()
    passage_offsets = lengths_to_offsets(np.maximum((words.lengths - 1) // stride, 1))

    def get_passage_ids(positions: np.ndarray) -> np.ndarray:
        """Return the IDs of the overlapping passages containing each word: all earlier passages, then all later ones."""
        row_ids = rows[positions]
        later = passage_offsets[row_ids] + (positions - words.bounds[row_ids]) // stride
        return np.concatenate(
            (
                np.maximum(later - 1, passage_offsets[row_ids]),
                np.minimum(later, passage_offsets[row_ids + 1] - 1),
            )
        )

    def retrieve_by_bm25() -> Iterator[tuple[int, int]]:
        terms = find_sorted_indices(index.entries.terms, hashes)[words.ids]
        positions = np.flatnonzero(terms >= 0)
        for query, entry, _ in index.entries.search(
            get_passage_ids(positions), np.tile(terms[positions], 2), config.min_score
        ):
            yield query, index.entry_items[entry]

    def retrieve_by_ngram() -> Iterator[tuple[int, int]]:
        starts = words.window_starts(config.verbatim_words)
        ngrams = _ngram_hashes(hashes[words.ids], config.verbatim_words)[starts]
        first_indices = find_sorted_indices(index.runs, ngrams)
        matched = np.flatnonzero(first_indices >= 0)
        item_counts = (
            np.searchsorted(index.runs, ngrams[matched], "right")
            - first_indices[matched]
        )
        hits = sorted(
            zip(
                get_passage_ids(starts[matched]),
                np.tile(first_indices[matched], 2),
                np.tile(item_counts, 2),
            )
        )
        for query, query_hits in groupby(hits, lambda hit: hit[0]):
            _, positions, counts = np.array(list(query_hits)).T
            yield from (
                (query, item)
                for item in np.unique(index.run_items[concat_ranges(positions, counts)])
            )

    for query, item in chain(retrieve_by_bm25(), retrieve_by_ngram()):
        row = np.searchsorted(passage_offsets, query, "right") - 1
        first_word = (query - passage_offsets[row]) * stride
        ids = words.ids[words.bounds[row] : words.bounds[row + 1]][
            first_word : first_word + 2 * stride
        ]
        yield row, first_word, hashes[ids].tolist(), item


def _is_leak(
    parts: list[list[int]],
    overlaps: list[float],
    passage: list[int],
    config: LeakSearchConfig,
) -> bool:
    item_words = list(chain(*parts))
    width = config.verbatim_words
    n_leaked = sum(
        len(part)
        for part, overlap in zip(parts, overlaps)
        if overlap >= config.min_overlap
    )
    return n_leaked >= min(config.min_words, len(item_words)) or not set(
        _word_ngrams(item_words, width)
    ).isdisjoint(_word_ngrams(passage, width))


def _search_shard(
    texts_df: DataFrame, shard: pa.RecordBatch, stride: int, config: LeakSearchConfig
) -> DataFrame:
    items = shard.select(["item_id", "question", "answer", "postings"])
    broadcast_index = texts_df.sparkSession.sparkContext.broadcast(
        (_ItemIndex.build(items, config), items)
    )

    def search_batch(batch: pa.RecordBatch) -> dict:
        index, shard_items = broadcast_index.value
        verified = []
        for row, first_word, passage, item in _retrieve_candidates(
            _extract_terms(batch["text"]), index, stride, config
        ):
            parts, terms, weights = _get_item_terms(shard_items, item)
            parts = [part.tolist() for part in parts]
            overlaps = [
                _overlap_ratio(part, passage, config.run_words) for part in parts
            ]
            if _is_leak(parts, overlaps, passage, config):
                score = (
                    weights[find_sorted_indices(np.sort(passage), terms) >= 0].sum()
                    / weights.sum()
                )
                verified.append((row, item, first_word, round(score, 9), *overlaps))
        matches = np.array(
            verified, [("row", np.int64), ("item", np.int64), *_MATCH_DTYPES.items()]
        )
        matches = matches[np.lexsort((matches["first_word"], -matches["score"]))]
        best = matches[
            np.unique(
                matches["row"] * len(shard_items) + matches["item"], return_index=True
            )[1]
        ]
        id_columns = {
            name: batch[name].take(best["row"]) for name in ("doc_id", "text_hash")
        }
        match_columns = {
            name: pa.array(best[name], from_pandas=True) for name in _MATCH_DTYPES
        }
        return {
            **id_columns,
            "item_id": shard_items["item_id"].take(best["item"]),
            **match_columns,
        }

    try:
        return store(
            map_text_batches(texts_df, search_batch, _LEAK_SCHEMA, limit=4 << 20)
        )
    finally:
        broadcast_index.destroy()


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per document and leaked item, given benchmark items as ``(item_id, question, answer)``.

    Each row has ``doc_id``, ``text_hash`` and ``item_id``, and describes the highest-scoring passage (the earliest on
    ties): ``first_word``, ``score`` (a fraction of the full item's BM25 score), ``question_overlap`` and
    ``answer_overlap``. A null or empty part has a null overlap, items without words never match, and duplicate items
    are counted once.
    """
    if not 0 < config.min_score <= 1:
        raise ValueError("the share of the score must be above 0 and at most 1")
    texts_df = select_texts(docs_df, document_key()["text_hash"].alias("text_hash"))
    leak_dfs = []
    with Workspace() as workspace:
        weighted_df = _add_bm25_postings(items_df, config, workspace)
        for stride, shard_id in (
            weighted_df.select("stride", "shard").distinct().collect()
        ):
            shard = weighted_df.where(
                (col("stride") == stride) & (col("shard") == shard_id)
            ).toArrow()
            leak_dfs.append(
                _search_shard(
                    texts_df, shard.combine_chunks().to_batches()[0], stride, config
                )
            )
    return reduce(
        lambda acc, df: acc.union(df),
        leak_dfs or [docs_df.sparkSession.createDataFrame([], _LEAK_SCHEMA)],
    )


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks`` and return the remaining rows unchanged."""
    leaks_df = find_leaks(docs_df, items_df, config)
    contaminated_df = store(
        leaks_df.select(struct("doc_id", "text_hash").alias("identity")).distinct()
    )
    keyed_df = docs_df.select(
        document_key().alias("identity"), struct("*").alias("document")
    )
    return keyed_df.join(contaminated_df, "identity", "left_anti").select("document.*")
