"""Hashed word and character n-gram features averaged per text, and size-limited sampling of training data."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from weirline.llm.arrays import (
    lengths_to_offsets,
    combine,
    lengths_to_run_ids,
    concat_ranges,
    sliding_reduce,
)
from weirline.llm.corpus import Workspace, split_batch, text_or_empty
from weirline.llm.words import Words
from weirline.operators.lookup import join_lookup


class NgramBag(NamedTuple):
    """The hash buckets of one text's n-grams and their relative frequencies."""

    buckets: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Hashes a text's words, the character n-grams of each ``<word>``, and word n-grams of sizes ``word_widths``."""

    split: Callable[[pa.Array], Words]
    char_widths: tuple[int, ...]
    word_widths: tuple[int, ...] = ()
    buckets: int = 1 << 18

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.buckets)).astype(np.int32)

    def _within_words(self, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (counts per vocabulary entry, buckets) for whole words and for each character n-gram width."""
        delimited = "".join(
            f"<{word}>" for word in words.vocabulary.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        lengths = pc.utf8_length(words.vocabulary).to_numpy() + 2
        features = [(np.ones_like(lengths), self._bucket(words.vocabulary_hashes()))]
        for width in self.char_widths:
            counts = np.maximum(lengths - width + 1, 0)
            ngram_hashes = sliding_reduce(combine, code_points, width)[
                concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
            ]
            features.append((counts, self._bucket(ngram_hashes)))
        return features

    def _across_words(self, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (counts per text, buckets) for each word n-gram width."""
        return [
            (
                np.maximum(words.lengths - width + 1, 0),
                self._bucket(
                    sliding_reduce(combine, words.hashes(), width)[
                        words.window_starts(width)
                    ]
                ),
            )
            for width in self.word_widths
        ]

    def bags(self, texts: pa.Array) -> list[NgramBag]:
        """Return one bag of n-grams per text, for training."""
        return [
            bag
            for sub_batch in split_batch(pa.record_batch({"text": texts}))
            for bag in self._bags(sub_batch["text"])
        ]

    def _bags(self, texts: pa.Array) -> list[NgramBag]:
        words = self.split(texts)
        flat_indices = [
            lengths_to_run_ids(counts) * self.buckets + buckets
            for counts, buckets in self._across_words(words)
        ]
        for counts, buckets in self._within_words(words):
            rows = np.repeat(words.text_numbers(), counts[words.ids])
            flat_indices.append(
                rows * self.buckets
                + buckets[
                    concat_ranges(
                        lengths_to_offsets(counts)[words.ids], counts[words.ids]
                    )
                ]
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        buckets, counts = (flat_indices % self.buckets).astype(np.int32), counts.astype(
            np.float32
        )
        text_ranges = pairwise(
            np.searchsorted(flat_indices, np.arange(len(texts) + 1) * self.buckets)
        )
        return [
            NgramBag(buckets[start:end], counts[start:end] / counts[start:end].sum())
            for start, end in text_ranges
        ]

    def average(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Average each row of ``weights`` over each text's n-grams, returning an array of shape (texts, rows).

        Texts with no n-grams get zero. This equals the dot product with the text's bag, but sums the n-grams of
        each distinct word only once.
        """
        words = self.split(texts)
        subword_ngrams = self._within_words(words)
        word_ngrams = self._across_words(words)

        def sum_per_text(bucket_weights: np.ndarray) -> np.ndarray:
            subword_sums = sum(
                _run_sums(bucket_weights[buckets], counts)
                for counts, buckets in subword_ngrams
            )
            word_ngram_sums = sum(
                _run_sums(bucket_weights[buckets], counts)
                for counts, buckets in word_ngrams
            )
            return _run_sums(subword_sums[words.ids], words.lengths) + word_ngram_sums

        ngram_counts = np.maximum(sum_per_text(np.ones(self.buckets, np.float32)), 1)
        return (
            np.array([sum_per_text(row) / ngram_counts for row in weights])
            .reshape(len(weights), len(texts))
            .T
        )


def _run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(lengths))
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty], dtype=np.float64
    )
    return sums


def _join_labels(doc_sizes: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each row to the distinct labels for its ``doc_id``. Either side may contain duplicate ids."""
    doc_sizes, labels = (
        df.withColumn("doc_id", col("doc_id").cast("long"))
        for df in (doc_sizes, labels)
    )
    return join_lookup(
        doc_sizes,
        labels.select("doc_id", "label").distinct(),
        ["doc_id"],
        spread_by=["ticket"],
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame | Column,
    max_examples: int,
    max_bytes: int,
    *,
    balanced: bool = False,
) -> tuple[pa.Array, list]:
    """Sample up to ``max_examples`` untruncated texts and their labels, with at most ``max_bytes`` of text in total.

    ``labels`` is a column of ``docs``, or a table ``(doc_id, label)`` in which null ids never match.
    Sampling is by text hash, so duplicates count once and the result is independent of row order.
    Null labels and empty texts are excluded. If ``balanced``, each label gets about the same number
    of examples, limited by how many it has.
    """
    text_hash = xxhash64(text_or_empty()).alias("ticket")
    size = octet_length("text")
    eligible_docs = docs.filter(size.between(1, max_bytes))
    if isinstance(labels, Column):
        labelled = eligible_docs.select(
            text_hash, size.alias("size"), labels.alias("label")
        )
    else:
        labelled = _join_labels(
            eligible_docs.select("doc_id", text_hash, size.alias("size")), labels
        ).drop("doc_id")
    with Workspace() as workspace:
        examples = workspace.store(labelled.dropna().distinct())
        priority = shiftrightunsigned("ticket", 11).cast("double")
        if balanced:
            label_counts = workspace.store(examples.groupBy("label").count())
            examples = join_lookup(
                examples, label_counts, ["label"], spread_by=["ticket"]
            )
            priority *= col("count")
        sample = examples.orderBy(priority, "ticket", "label").take(max_examples)
    sample = [
        row
        for row, total_bytes in zip(sample, accumulate(row.size for row in sample))
        if total_bytes <= max_bytes
    ]
    hashes = pa.array([row.ticket for row in sample], pa.int64())
    hashes_df = docs.sparkSession.createDataFrame(pa.table({"ticket": hashes}))
    sampled_texts = (
        docs.select(text_hash, "text")
        .join(broadcast(hashes_df), "ticket", "left_semi")
        .dropDuplicates(["ticket"])
    )
    text_by_hash = dict(sampled_texts.collect())
    return pa.array([text_by_hash[row.ticket] for row in sample], pa.string()), [
        row.label for row in sample
    ]
