"""Random indexing word embeddings and pooled document embeddings.

Based on Sahlgren, "An Introduction to Random Indexing" (2005). Each word has a sparse random *index vector*,
and its embedding is the sum of its neighbours' index vectors across the corpus. Each word is looked up by both
its spelling and its *shape*, which lets out-of-vocabulary words share features with known ones. Both are hashed
into a fixed number of rows, so the size of the embedding table is independent of the corpus.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.llm.batches import split_batches
from scenelake.llm.ragged import Ragged, run_starts
from scenelake.llm.words import splitmix64, combine_hashes, hash_words, split_words

DIMENSIONS = 64
SPELLING_ROWS, SHAPE_ROWS = 1 << 15, 1 << 12
# A pooled vector concatenates the mean and standard deviation of both the spelling and the shape embeddings.
POOLED_DIMENSIONS = 4 * DIMENSIONS

_ROWS = SPELLING_ROWS + SHAPE_ROWS
_INDEX_ENTRIES = 4
# Character classes used in word shapes. All other characters are treated as lowercase letters.
_KINDS = (string.ascii_uppercase, string.digits, *string.punctuation)


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Fit the embedding table from all adjacent word pairs in `text`. Each row is L2-normalised or all zeros."""
    cols = [f"x{index}" for index in range(DIMENSIONS)]

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_ROWS, DIMENSIONS), np.int64)
        # Use separate index vectors for left and right context.
        left_vectors = _index_vectors(0)
        right_vectors = _index_vectors(1)
        for batch in split_batches(batches, "text"):
            for left, right, counts in map(
                _count_cooccurrences, _embedding_indices(batch["text"])
            ):
                for word, neighbour, index_vectors in (
                    (left, right, right_vectors),
                    (right, left, left_vectors),
                ):
                    for dims, signs in index_vectors:
                        np.add.at(
                            sums.ravel(),
                            word * DIMENSIONS + dims[neighbour],
                            counts * signs[neighbour],
                        )
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch([nonzero_rows, *sums[nonzero_rows].T], ["row", *cols])

    partials = (
        docs.select("text")
        .dropna()
        .mapInArrow(accumulate, ", ".join(f"{col} bigint" for col in ["row", *cols]))
    )
    rows, *sums = (
        partials.groupBy("row")
        .agg(*(F.sum(col).cast("float") for col in cols))
        .toArrow()
        .columns
    )
    vectors = np.zeros((_ROWS, DIMENSIONS), np.float32)
    vectors[rows.to_numpy()] = np.column_stack([column.to_numpy() for column in sums])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    return vectors


def pool_texts(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word embeddings into a vector of size `POOLED_DIMENSIONS`. Texts with no words get zeros."""
    pooled = []
    for words in _embedding_indices(texts):
        means, mean_squares = np.zeros((2, len(words), DIMENSIONS), np.float32)
        for i, rows in enumerate(words):
            unique_rows, counts = np.unique(rows, return_counts=True)
            embeddings = vectors[unique_rows]
            weights = (counts / rows.size).astype(np.float32)
            means[i], mean_squares[i] = weights @ embeddings, weights @ np.square(
                embeddings
            )
        pooled += [means, np.sqrt(np.maximum(mean_squares - means**2, 0))]
    return np.hstack(pooled)


def _index_vectors(side: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the dimension and sign of each non-zero entry in every row's index vector."""
    entries = (
        splitmix64(np.arange(_ROWS), 2 * entry + side).view(np.int64)
        for entry in range(_INDEX_ENTRIES)
    )
    return [
        ((bits % DIMENSIONS).astype(np.int8), np.where(bits < 0, -1, 1).astype(np.int8))
        for bits in entries
    ]


def _count_cooccurrences(words: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left row, right row and count of each distinct bigram. Bigrams never cross text boundaries."""
    rows = words.values.astype(np.uint32)
    pairs, counts = np.unique(
        (rows[:-1] * _ROWS + rows[1:])[np.diff(words.owners) == 0], return_counts=True
    )
    return *np.divmod(pairs.astype(np.int64), _ROWS), counts


def _embedding_indices(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the embedding table rows for the spelling and shape of each word in each text.

    A shape encodes the class of the first character, the set of classes in the remaining characters, and
    whether the word repeats the previous one.
    """
    word_ids, vocab = split_words(texts)
    class_bits = np.ones(256, np.uint64)
    for bit, characters in enumerate(_KINDS, 1):
        class_bits[list(characters.encode())] = 1 << bit
    word_bytes = Ragged.of_bytes(vocab)
    char_classes = class_bits[word_bytes.values]
    starts = word_bytes.offsets[:-1]
    first_class = char_classes[starts]
    char_classes[starts] = 0
    shapes = splitmix64(
        combine_hashes(first_class, np.bitwise_or.reduceat(char_classes, starts))
    ) % (SHAPE_ROWS // 2)

    is_repeat = ~(run_starts(word_ids.values) | run_starts(word_ids.owners))
    spelling_rows = (hash_words(vocab) % SPELLING_ROWS).astype(np.int32)[
        word_ids.values
    ]
    shape_rows = (
        SPELLING_ROWS + 2 * shapes.astype(np.int32)[word_ids.values] + is_repeat
    )
    return Ragged(spelling_rows, word_ids.offsets), Ragged(shape_rows, word_ids.offsets)
