"""Language identification with hyperdimensional profiles.

See Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter has a random
vector of +1/-1 values. A trigram *binds* its letters by rotating their vectors by position and multiplying
them elementwise. A profile *bundles* trigrams by summing their vectors. Letter vectors are derived from the
code point, so every script is supported without a lookup table.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.llm.batches import map_batches, map_texts
from scenelake.llm.model_files import load_arrays, save_arrays
from scenelake.llm.ragged import run_starts
from scenelake.llm.words import splitmix64, combine_hashes

UNDETERMINED = "und"

_BOUNDARY = ord(" ")
_LETTER_BITS = 21
_TRIGRAMS_PER_PRODUCT = 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted `languages` and their `prototypes`, one unit-length row vector per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the profiles to a new directory."""
        save_arrays(
            spark,
            {"languages": np.array(self.languages, str), "prototypes": self.prototypes},
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the profiles saved at `path`."""
        arrays = load_arrays(spark, path)
        return cls(tuple(arrays["languages"].tolist()), arrays["prototypes"])


def fit_language_profiles(
    docs_df: DataFrame, dimensions: int = 1024, max_languages: int = 10_000
) -> LanguageProfiles:
    """Fit one prototype vector per `lang` from the `text` of its documents.

    Each trigram is weighted by the square root of its document frequency within the language, so that neither
    long texts nor duplicates dominate. Rows with a null language or no letters are ignored.
    Raises ValueError if there are more than `max_languages` languages, which caps the model size.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64")

    def compute_doc_freqs(batch: pa.RecordBatch) -> Iterator[dict]:
        languages = batch["lang"].dictionary_encode()
        trigrams, trigram_idx, text_idx, _ = _count_trigrams(batch["text"])
        num_langs = len(languages.dictionary)
        pairs, doc_freqs = np.unique(
            trigram_idx * num_langs + languages.indices.to_numpy()[text_idx],
            return_counts=True,
        )
        yield {
            "lang": languages.dictionary.take(pairs % num_langs),
            "trigram": trigrams[pairs // num_langs],
            "n": doc_freqs,
        }

    def bundle_by_language(batch: pa.RecordBatch) -> Iterator[dict]:
        languages = batch["lang"].dictionary_encode()
        weights = np.rint(np.sqrt(batch["n"].to_numpy()))
        entries = np.arange(len(batch)), languages.indices.to_numpy(), weights
        sums = _bundle(
            batch["trigram"].to_numpy(),
            *entries,
            (len(languages.dictionary), dimensions),
        )
        yield {"lang": languages.dictionary, "sums": list(sums.astype(np.int64))}

    counts_df = map_batches(
        docs_df.select("lang", "text").dropna(),
        "text",
        compute_doc_freqs,
        "lang string, trigram bigint, n bigint",
    )
    counts_df = (
        counts_df.groupBy("lang", "trigram")
        .agg(F.sum("n").alias("n"))
        .sortWithinPartitions("lang")
    )
    partial_sums_df = map_batches(
        counts_df, "lang", bundle_by_language, "lang string, sums array<bigint>"
    ).select("lang", F.posexplode("sums"))
    sums_df = partial_sums_df.groupBy("lang", "pos").agg(F.sum("col").alias("sum"))
    vectors_df = sums_df.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("vector")
    )
    profile_table = vectors_df.orderBy("lang").limit(max_languages + 1).toArrow()
    if len(profile_table) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    prototypes = (
        profile_table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dimensions)
    )
    return LanguageProfiles(
        tuple(profile_table["lang"].to_pylist()), _normalize_rows(prototypes)
    )


def identify_languages(
    docs_df: DataFrame, profiles: LanguageProfiles, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict one language per `text`, returning the `keep` columns, `lang_pred` and its cosine `score` (0 to 1).

    Null texts and texts without letters get `UNDETERMINED` with score 0, as do all texts if `profiles` is empty.
    Ties resolve to the first language in sorted order. Rows are classified independently, so duplicates, null
    ids and empty input pass through. Any `keep` columns named `lang_pred` or `score` are overwritten.
    """
    labels = pa.array([*profiles.languages, UNDETERMINED])
    broadcast_prototypes = docs_df.sparkSession.sparkContext.broadcast(
        profiles.prototypes
    )

    def predict_batch(texts: pa.Array) -> dict:
        vectors = build_text_profiles(texts, broadcast_prototypes.value.shape[1])
        similarities = (_normalize_rows(vectors) @ broadcast_prototypes.value.T).round(
            12
        )
        # The last column (UNDETERMINED) is selected only if the text's profile is empty or there are no languages.
        label_scores = np.column_stack(
            [similarities, np.where(vectors.any(axis=1), -np.inf, np.inf)]
        )
        return {
            "lang_pred": labels.take(label_scores.argmax(axis=1)),
            "score": similarities.max(axis=1, initial=0),
        }

    return map_texts(
        docs_df, "text", predict_batch, "lang_pred string, score double", keep
    )


def build_text_profiles(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Bundle each text's trigrams into a profile vector, weighting each by the rounded square root of its count."""
    trigrams, trigram_idx, text_idx, counts = _count_trigrams(texts)
    return _bundle(
        trigrams,
        trigram_idx,
        text_idx,
        np.rint(np.sqrt(counts, dtype=np.float32)),
        (len(texts), dimensions),
    )


def letter_bits(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a pseudorandom bit vector per code point. A set bit represents -1, so multiplication becomes XOR."""
    random_words = splitmix64(
        combine_hashes(
            code_points[:, None], np.arange(dimensions // 64, dtype=np.uint64)
        )
    )
    return np.unpackbits(random_words.astype("<u8").view(np.uint8), axis=1)


def _count_trigrams(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the batch's distinct trigrams and sparse (trigram index, text index, count) entries sorted by trigram.

    Letters are lowercased and all other characters are treated as boundaries. One trigram is centred on each letter.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(char.lower()[0]) if char.isalpha() else _BOUNDARY
        for char in map(chr, unique_code_points)
    ]
    char_to_id = np.zeros(unique_code_points[-1] + 1, np.int64)
    alphabet, char_to_id[unique_code_points] = np.unique(
        normalized, return_inverse=True
    )

    # The boundary character sorts before all letters, so its id is 0.
    char_ids = char_to_id[code_points]
    shape = (*[alphabet.size] * 3, len(texts))
    char_text_idx = np.repeat(np.arange(len(texts)), [len(text) for text in padded])
    keys = (
        (char_ids[:-2] * alphabet.size + char_ids[1:-1]) * alphabet.size + char_ids[2:]
    ) * len(texts) + char_text_idx[1:-1]
    keys = keys[char_ids[1:-1] > 0].astype(np.min_scalar_type(-np.prod(shape)))
    unique_keys, counts = np.unique(keys, return_counts=True)
    trigram_ids, text_idx = np.divmod(unique_keys.astype(np.int64), len(texts))
    is_new = run_starts(trigram_ids)
    first, second, third = (
        alphabet[letter_ids]
        for letter_ids in np.unravel_index(trigram_ids[is_new], shape[:3])
    )
    return (
        (first << _LETTER_BITS | second) << _LETTER_BITS | third,
        np.cumsum(is_new) - 1,
        text_idx,
        counts,
    )


def _bind(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    bound_bits = np.zeros((trigrams.size, dimensions), np.uint8)
    for shift in range(3):
        letters, letter_idx = np.unique(
            (trigrams >> shift * _LETTER_BITS) % 2**_LETTER_BITS, return_inverse=True
        )
        bound_bits ^= np.roll(letter_bits(letters, dimensions), shift, axis=1)[
            letter_idx
        ]
    return 1 - 2 * bound_bits.view(np.int8)


def _bundle(
    trigrams: np.ndarray,
    trigram_idx: np.ndarray,
    profile_idx: np.ndarray,
    weights: np.ndarray,
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the weighted trigram vectors per profile. Weights are integer-valued, so summation order does not matter."""
    sums = np.zeros(shape, weights.dtype)
    for start in range(0, trigrams.size, _TRIGRAMS_PER_PRODUCT):
        vectors = _bind(trigrams[start : start + _TRIGRAMS_PER_PRODUCT], shape[1])
        entries = slice(
            *np.searchsorted(trigram_idx, [start, start + _TRIGRAMS_PER_PRODUCT])
        )
        weight_matrix = np.zeros((len(vectors), shape[0]), weights.dtype)
        weight_matrix[trigram_idx[entries] - start, profile_idx[entries]] = weights[
            entries
        ]
        sums += weight_matrix.T @ vectors.astype(weights.dtype)
    return sums


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
