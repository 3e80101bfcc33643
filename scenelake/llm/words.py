"""Split batches of texts into words on ASCII whitespace, and hash the words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from scenelake.llm.ragged import Ragged

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts into dictionary-encoded words, returning each text's word ids and the batch vocabulary."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    word_offsets = np.concatenate([[0], np.cumsum(is_word)])
    return (
        Ragged(
            encoded.indices.to_numpy(), word_offsets[token_lists.offsets.to_numpy()]
        ),
        encoded.dictionary,
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def splitmix64(seeds: np.ndarray, index: int = 0) -> np.ndarray:
    """Return the pseudo-random uint64 at position `index` in each seed's SplitMix64 sequence."""
    bits = seeds.astype(np.uint64)
    bits += (index + 1) * _INCREMENT % 2**64
    bits ^= bits >> 30
    bits *= _FIRST_MULTIPLIER
    bits ^= bits >> 27
    bits *= _SECOND_MULTIPLIER
    bits ^= bits >> 31
    return bits


def combine_hashes(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the hash of the next item to get the hash of the extended sequence."""
    return splitmix64(prefix_hashes) ^ item_hashes
