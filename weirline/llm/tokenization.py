"""Tokenization with a ``tokenizers`` file, caching token ids per distinct word when that gives identical output."""

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from weirline.llm.arrays import to_binary_array, lengths_to_offsets

_CHUNKS_PER_CALL = 1024
_MAX_CACHE_BYTES = 16 << 20


def get_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _token_sizes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not (
        tokenizer.normalizer is None
        and isinstance(tokenizer.model, models.BPE)
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and all(
            re.fullmatch(r"<[\w|/]+>", token.content, re.ASCII)
            for token in added_tokens
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    ):
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    return sizes


def _chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where the byte-level regex always splits. Return the chunks and each text's first chunk index.

    Splits occur before a space or newline that follows visible ASCII, before a space that precedes a letter, and
    before a comma or period that follows a letter.
    """
    data = np.frombuffer(
        b"".join(texts.cast(pa.binary()).to_numpy(zero_copy_only=False)), np.uint8
    )
    is_space = data == ord(" ")
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_whitespace = is_space | (data == ord("\n"))
    is_punctuation = (data == ord(",")) | (data == ord("."))
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & is_whitespace[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & is_letter[1:]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets).view(pa.string()), np.searchsorted(
        chunk_offsets, text_offsets
    )


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_sizes = _token_sizes(self._tokenizer)
        self._known_chunks = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._token_sizes is None:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            return pa.array(
                (encoding.ids for encoding in encodings), self._known_ids.type
            )
        chunks, first_chunk_indices = _chunks(texts)
        encoded = pa.concat_arrays([self._known_chunks, chunks]).dictionary_encode()
        n_cached = len(self._known_chunks)
        unique_chunks = encoded.dictionary
        uncached_batches = (
            unique_chunks.slice(offset, _CHUNKS_PER_CALL)
            for offset in range(n_cached, len(unique_chunks), _CHUNKS_PER_CALL)
        )
        ids = pa.concat_arrays(
            [self._known_ids, *map(self._encode_chunks, uncached_batches)]
        )
        if unique_chunks.nbytes <= _MAX_CACHE_BYTES:
            self._known_chunks, self._known_ids = unique_chunks, ids
        ordered_ids = ids.take(encoded.indices[n_cached:])
        return pa.ListArray.from_arrays(
            ordered_ids.offsets.take(first_chunk_indices), ordered_ids.values
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words = chunks.to_numpy(zero_copy_only=False).tolist()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        chunk_offsets = lengths_to_offsets(pc.binary_length(chunks).to_numpy())
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), chunk_offsets),
            ids,
        )
