"""Dictionary-encoded words for a batch of texts, stored as flat arrays. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from weirline.llm.arrays import lengths_to_offsets, lengths_to_run_ids, concat_ranges


@dataclass(frozen=True)
class Words:
    """Texts split into words. Text ``t`` consists of the ``vocabulary`` entries ``ids[bounds[t]:bounds[t + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        bounds = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), bounds
        )._without_empty()

    def _without_empty(self) -> "Words":
        empty_indices = np.flatnonzero(
            (pc.binary_length(self.vocabulary).to_numpy() == 0)[self.ids]
        )
        return Words(
            self.vocabulary,
            np.delete(self.ids, empty_indices),
            self.bounds - np.searchsorted(empty_indices, self.bounds),
        )

    def folded(self, strip_pattern: str) -> "Words":
        """Lowercase the words, remove matches of the regex ``strip_pattern``, and drop words that become empty."""
        vocabulary = pc.replace_substring_regex(
            pc.utf8_lower(self.vocabulary), strip_pattern, ""
        )
        encoded = vocabulary.dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.ids], self.bounds
        )._without_empty()

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_run_ids(self.lengths)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.lengths - width + 1, 0))

    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.vocabulary_hashes()[self.ids]

    def spelled(self) -> tuple[bytes, np.ndarray]:
        """Return the space-joined words and byte offsets; words i to j - 1 are ``[offsets[i]:offsets[j] - 1]``."""
        ordered_words = pa.ListArray.from_arrays(
            [0, len(self.ids)], self.vocabulary.cast(pa.binary()).take(self.ids)
        )
        byte_lengths = pc.binary_length(self.vocabulary).to_numpy()[self.ids]
        return pc.binary_join(ordered_words, b" ")[0].as_py(), lengths_to_offsets(
            byte_lengths + 1
        )
