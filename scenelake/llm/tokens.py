"""Shared utilities for byte-level tokenizers: file lookup, the token id format and a cache of encoded chunks."""

import os
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scenelake.llm.batches import release_memory
from scenelake.llm.ragged import Ragged

# Storage dtype for token ids in binary columns, allowing zero-copy reads with ``numpy.frombuffer``.
TOKEN_ID = np.dtype("<u4")

# Pre-tokenization pattern. Byte-level BPE encodes each match independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = (*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3)

_CHUNKS_PER_CALL = 50_000
_CHUNKS_PER_TEXT = 256


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class MemoizedChunkEncoder:
    """Batch text encoder that caches results so each distinct *chunk* is encoded only once.

    A chunk starts at a space followed by a non-whitespace character. A `SPLIT_PATTERN` match always starts
    there too, so a text's token ids are the concatenation of its chunks' ids. `encode(texts)` returns the
    concatenated ids of all texts, and `token_lengths` holds each token's length in bytes. The cache retains
    at most `capacity` chunks.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], np.ndarray],
        token_lengths: np.ndarray,
        capacity: int = 1 << 20,
    ):
        self._encode = encode
        self._token_bytes = token_lengths
        self._capacity = capacity
        self._chunks = pa.array([], pa.binary())
        self._ids = Ragged.of_lengths(np.empty(0, TOKEN_ID), [])

    def __call__(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        data = Ragged.of_bytes(texts)
        is_boundary = _chunk_starts(data)
        is_boundary[data.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = Ragged(data.values, boundaries).to_binary().dictionary_encode()
        cache_indices = self._places(chunks.dictionary)
        # Release the memory freed by Arrow's hash tables, since the arrays below cannot reuse it.
        release_memory()
        ids = self._ids.take(cache_indices).take(chunks.indices.to_numpy())
        self._forget_excess()
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, data.offsets)]
        )

    def _places(self, unique_chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each chunk, encoding and inserting any cache misses."""
        # Hashing the batch and scanning the cache is cheaper than rehashing the cache for every batch.
        batch_indices = (
            pc.index_in(self._chunks, unique_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_chunks), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(unique_chunks.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._chunks) + np.arange(misses.size)

        new_chunks = unique_chunks.take(misses)
        starts = range(0, misses.size, _CHUNKS_PER_CALL)
        parts = [
            self._ids,
            *(
                self._encode_chunks(new_chunks.slice(start, _CHUNKS_PER_CALL))
                for start in starts
            ),
        ]
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._ids = Ragged.of_lengths(
            np.concatenate([part.values for part in parts]),
            np.concatenate([part.lengths for part in parts]),
        )
        return cache_indices

    def _encode_chunks(self, chunks: pa.Array) -> Ragged:
        """Encode chunks, concatenating them wherever the tokenizer would re-split them to reduce per-call overhead."""
        data = Ragged.of_bytes(chunks)
        is_break = ~_chunk_starts(data)[data.offsets]
        is_break[::_CHUNKS_PER_TEXT] = True
        buffer = data.values.tobytes()
        ids = self._encode(
            [
                buffer[start:stop].decode()
                for start, stop in pairwise(data.offsets[is_break].tolist())
            ]
        )
        return Ragged(
            ids,
            np.searchsorted(
                np.cumsum(self._token_bytes[ids]), data.offsets, side="right"
            ),
        )

    def _forget_excess(self) -> None:
        """Trim the cache to capacity, retaining the earliest chunks since they include the frequent ones.

        The total token count is also capped, so long chunks use more of the capacity.
        """
        n_retained = min(
            self._capacity,
            np.searchsorted(self._ids.offsets, 8 * self._capacity, side="right") - 1,
        )
        self._chunks = self._chunks[:n_retained]
        self._ids = Ragged(
            self._ids.values[: self._ids.offsets[n_retained]],
            self._ids.offsets[: n_retained + 1],
        )


def _chunk_starts(texts: Ragged) -> np.ndarray:
    """Return a mask over all bytes plus the end offset, marking spaces followed by non-whitespace in the same text."""
    space_indices = np.flatnonzero(texts.values[:-1] == ord(" "))
    is_start = np.zeros(texts.values.size + 1, bool)
    is_start[space_indices] = ~np.isin(
        texts.values[space_indices + 1], _WHITESPACE_LEAD_BYTES
    )
    is_start[texts.offsets[1:] - 1] = False
    return is_start
