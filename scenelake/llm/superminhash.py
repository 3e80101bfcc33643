"""Text shingling and SuperMinHash signatures.

Based on Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
Each element draws a permutation of the signature slots and generates a candidate value in [j, j + 1) for its
j-th slot. Slots therefore tend to take their minima from different elements, reducing variance for small sets.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scenelake.llm.ragged import Ragged, run_starts
from scenelake.llm.words import splitmix64, combine_hashes, hash_words, split_words

EMPTY_SLOT = np.iinfo(np.uint64).max

_LOW_32_BITS_MASK = 2**32 - 1


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted 64-bit hashes of each text's distinct `shingle_words`-word shingles, after ASCII lowercasing.

    A text with fewer words yields a single shingle of all its words. A text with no words yields an empty set.
    """
    word_ids, vocab = split_words(pc.ascii_lower(texts))
    hashes = hash_words(vocab)[word_ids.values]
    words_remaining = np.repeat(word_ids.offsets[1:], word_ids.lengths) - np.arange(
        hashes.size
    )
    shingles = hashes
    for offset in range(1, shingle_words):
        shingles = np.where(
            words_remaining > offset,
            combine_hashes(shingles, np.roll(hashes, -offset)),
            shingles,
        )

    sets = []
    for text_shingles in Ragged(shingles, word_ids.offsets):
        sorted_shingles = np.sort(
            text_shingles[: max(1, text_shingles.size - shingle_words + 1)]
        )
        sets.append(sorted_shingles[run_starts(sorted_shingles)])
    return Ragged.of_lengths(
        np.concatenate(sets), [shingle_set.size for shingle_set in sets]
    )


def compute_signatures(sets: Ragged, n_slots: int) -> np.ndarray:
    """Compute a signature of `n_slots` values per set.

    The probability that two signatures match in a slot equals the Jaccard similarity of their sets.
    Each Fisher-Yates step is vectorised across all elements. A set exits early once all its slots are filled,
    because later candidate values are always larger.
    """
    signatures = np.full((len(sets), n_slots), EMPTY_SLOT)
    elements, set_ids = sets.values, sets.owners
    is_active = sets.lengths > 0
    permutations = offsets = None
    for step in range(n_slots):
        bits = splitmix64(elements, step)
        swap_indices = step + (
            (bits & _LOW_32_BITS_MASK) * (n_slots - step) >> 32
        ).astype(np.int64)
        slot = permutations[offsets + swap_indices] if step else swap_indices
        np.minimum.at(
            signatures.ravel(), set_ids * n_slots + slot, bits >> 32 | step << 32
        )

        is_active[is_active] = signatures[is_active].max(axis=1) == EMPTY_SLOT
        active_indices = np.flatnonzero(is_active[set_ids])
        if not active_indices.size:
            break
        elements = elements[active_indices]
        set_ids = set_ids[active_indices]
        swap_indices = swap_indices[active_indices]
        if step:
            offsets = offsets[active_indices]
        else:
            # Large sets fill every slot in the first step, so permutations are only allocated for small sets.
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), elements.size
            )
            offsets = np.arange(elements.size) * n_slots
        permutations[offsets + swap_indices] = permutations[offsets + step]
    return signatures


def hash_bands(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into `n_bands` equal LSH bands and hash each to an int64, seeded by its band index."""
    hashes = np.broadcast_to(np.arange(n_bands), (len(signatures), n_bands))
    for values in signatures.reshape(len(signatures), n_bands, -1).transpose(2, 0, 1):
        hashes = combine_hashes(hashes, values)
    return splitmix64(hashes).view(np.int64)
