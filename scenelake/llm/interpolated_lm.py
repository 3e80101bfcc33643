"""Score documents with an n-gram language model smoothed by deleted interpolation.

See Jelinek and Mercer, "Interpolated Estimation of Markov Source Parameters from Sparse Data" (1980).
The model interpolates a uniform distribution and the maximum-likelihood estimates of every order, with weights
that depend on context frequency. The weights are fitted by expectation-maximisation (EM) on a held-out
(*deleted*) split of the training documents, using counts from the remaining (*retained*) split.

N-gram counts are never pruned, collected or broadcast. Documents are stored in chunks of a few megabytes (*slabs*).
Each slab sends its distinct n-gram hashes and local counts to shards partitioned by hash range, and receives the
corpus-wide counts in the same order. This limits skew: even the most frequent word is sent only once per slab.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import repartition_round_robin, materialize, spread
from scenelake.llm.batches import map_batches
from scenelake.llm.ragged import Ragged, run_starts
from scenelake.llm.words import combine_hashes, hash_words, split_words

SCORES_SCHEMA = """doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
    base_score double, score double"""

_SLAB_SCHEMA = """deleted boolean, n_tokens bigint, train_tokens bigint, doc_ids array<bigint>, trains array<boolean>,
    lengths array<bigint>, words binary, codes binary"""
_REQUEST_SCHEMA = "slab bigint, deleted boolean, shard int, keys binary, counts binary"
_COUNTS_TYPE = "struct<small: binary, large: binary>"
_RESPONSE_SCHEMA = f"""slab bigint, deleted boolean, shard int, counts {_COUNTS_TYPE}, retained_counts {_COUNTS_TYPE},
    types bigint, retained_types bigint"""

# Sentinel hashes for the end-of-document token and the beginning-of-document context.
_END, _BEGINNING = 2, 4
# A bucket encodes the number of orders with an observed context and the log2 count of the longest such context.
_BUCKETS_PER_ORDER = 64
# For weight fitting, each estimate is quantized to one of 128 levels relative to the token's largest estimate.
_LEVEL_BITS, _LEVELS_PER_HALVING = 7, 4
_MAX_ORDER = 5
_LARGE_COUNT = 255


@dataclass(frozen=True)
class TokenTotals:
    """Training token count (`tokens`) and vocabulary size (`types`)."""

    tokens: int
    types: int


def score_documents(
    docs_df: DataFrame,
    trains: Column,
    order: int = 3,
    deleted_one_in: int = 10,
    slab_bytes: int = 8 << 20,
    shard_tokens: int = 1 << 21,
) -> DataFrame:
    """Train on the rows where `trains` is true and return one `SCORES_SCHEMA` row per document (`doc_id`, `text`).

    Each text is tokenized into ASCII-lowercased words plus an end token. `score` is its log10 probability under
    the interpolated model, with all out-of-vocabulary words treated as one class. `base_score` uses an add-one
    smoothed unigram model instead, and `n_known` counts the tokens seen in training. One in `deleted_one_in`
    training texts is held out, along with its duplicates, to fit the weights; the final counts include them.

    A null or empty text contains only the end token. Every row is scored and counted, including duplicates and
    rows with null ids. A null in `trains` is treated as false. With no training documents, all probabilities
    are 1. Other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 1 to {_MAX_ORDER}")
    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), "text", trains.eqNullSafe(True).alias("trains")
    )
    texts_df = texts_df.withColumn(
        "deleted", F.col("trains") & (F.pmod(F.xxhash64("text"), deleted_one_in) == 0)
    )
    slabs_df = map_batches(texts_df, "text", _make_slabs, _SLAB_SCHEMA, slab_bytes)
    slabs_df = materialize(slabs_df.withColumn("slab", F.monotonically_increasing_id()))
    total_tokens, train_tokens, retained_tokens = _collect_sums(
        slabs_df, "n_tokens", "train_tokens", "IF(deleted, 0, train_tokens)"
    )

    # Count one order at a time, highest first, to minimize peak disk usage.
    num_shards = math.ceil(total_tokens / shard_tokens) or 1
    responses = [
        materialize(_count_ngrams(slabs_df, length, num_shards))
        for length in range(order, 0, -1)
    ]
    vocab_size, retained_vocab_size = _collect_sums(
        responses[-1], "types", "retained_types"
    )
    responses = reduce(DataFrame.unionByName, responses)

    held_out_df = responses.filter("deleted").withColumn(
        "counts", F.col("retained_counts")
    )
    weights = _learn_weights(
        slabs_df.filter("deleted"),
        held_out_df,
        order,
        TokenTotals(retained_tokens, retained_vocab_size),
    )
    totals = TokenTotals(train_tokens, vocab_size)
    return _map_slabs_with_counts(
        slabs_df,
        responses,
        lambda slab, counts: _score_slab(slab, counts, totals, weights),
        SCORES_SCHEMA,
    )


def fit_mixture_weights(
    estimates: np.ndarray, counts: np.ndarray, tolerance: float = 1e-6
) -> np.ndarray:
    """Fit mixture weights by EM, given one row of component `estimates` per event and the event `counts`.

    Each component gets a pseudocount of one so that no weight becomes 0.
    """
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    delta = 1.0
    while delta > tolerance:
        soft_counts = weights * (counts / (estimates @ weights) @ estimates) + 1
        weights, delta = (
            soft_counts / soft_counts.sum(),
            np.abs(soft_counts / soft_counts.sum() - weights).max(),
        )
    return weights


class _Slab:
    """A decoded row of the slab table. `tokens` holds the token hashes of each document."""

    def __init__(self, row: pa.StructScalar):
        self.doc_ids = row["doc_ids"].values
        self.trains = row["trains"].values
        byte_planes = np.frombuffer(
            zstandard.decompress(row["codes"].as_buffer()), np.uint8
        )
        token_ids = byte_planes.reshape(4, -1).T.ravel().view(np.int32)
        word_hashes = np.frombuffer(row["words"].as_buffer(), np.uint64)
        self.tokens = Ragged.of_lengths(
            word_hashes[token_ids], row["lengths"].values.to_numpy()
        )

    def keys(self, length: int) -> np.ndarray:
        """Return a 63-bit hash of the n-gram ending at each token."""
        hashes = self.tokens.values
        for _ in range(1, length):
            hashes = combine_hashes(
                self.preceding(hashes, _BEGINNING), self.tokens.values
            )
        return hashes >> 1

    def preceding(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.tokens.offsets[:-1]] = fill_value
        return shifted


def _make_slabs(batch: pa.RecordBatch) -> Iterator[dict]:
    """Encode a batch as slabs. Held-out documents get separate slabs so that weight fitting reads only those."""
    for docs in filter(
        len, (batch.filter(batch["deleted"]), batch.filter(pc.invert(batch["deleted"])))
    ):
        words, vocab = split_words(pc.ascii_lower(docs["text"].fill_null("")))
        token_ids = np.insert(words.values, words.offsets[1:], len(vocab))
        lengths = words.lengths + 1
        is_train = docs["trains"].to_numpy(zero_copy_only=False)
        slab = {
            "deleted": docs["deleted"][0].as_py(),
            "n_tokens": token_ids.size,
            "train_tokens": lengths[is_train].sum(),
            "doc_ids": docs["doc_id"].to_pylist(),
            "trains": is_train,
            "lengths": lengths,
            "words": np.append(hash_words(vocab), np.uint64(_END)).tobytes(),
            # Split into byte planes: frequent words have small ids, so their high bytes compress well together.
            "codes": zstandard.compress(
                token_ids.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
            ),
        }
        yield {name: [value] for name, value in slab.items()}


def _collect_sums(df: DataFrame, *exprs: str) -> tuple[int, ...]:
    return tuple(df.selectExpr(*(f"ifnull(sum({expr}), 0)" for expr in exprs)).first())


def _count_ngrams(slabs_df: DataFrame, length: int, num_shards: int) -> DataFrame:
    """Return corpus-wide counts of each slab's n-grams of `length`, in key order, as one row per slab and shard."""

    def build_requests(batch: pa.RecordBatch) -> Iterator[dict]:
        for row in batch.to_struct_array():
            slab = _Slab(row)
            is_train = np.repeat(
                slab.trains.to_numpy(zero_copy_only=False), slab.tokens.lengths
            )
            flagged_keys = np.sort(slab.keys(length) << 1 | is_train)
            key_starts = np.flatnonzero(run_starts(flagged_keys >> 1))
            keys = flagged_keys[key_starts] >> 1
            counts = np.add.reduceat(flagged_keys & 1, key_starts).astype(np.uint32)
            shard_ids = keys // (2**63 // num_shards + 1)
            shard_offsets = np.append(np.flatnonzero(run_starts(shard_ids)), keys.size)
            yield {
                "slab": pa.repeat(row["slab"], shard_offsets.size - 1),
                "deleted": pa.repeat(row["deleted"], shard_offsets.size - 1),
                "shard": shard_ids[shard_offsets[:-1]],
                "keys": Ragged(keys, shard_offsets).to_binary(),
                "counts": Ragged(counts, shard_offsets).to_binary(),
            }

    requests_df = repartition_round_robin(
        map_batches(slabs_df, "codes", build_requests, _REQUEST_SCHEMA), "shard"
    )
    return (
        requests_df.groupBy("shard")
        .applyInArrow(_answer_count_requests, _RESPONSE_SCHEMA)
        .withColumn("length", F.lit(length))
    )


def _answer_count_requests(requests: pa.Table) -> pa.Table:
    keys = Ragged.of_bytes(requests["keys"], np.uint64)
    counts = Ragged.of_bytes(requests["counts"], np.uint32).values
    is_held_out = requests["deleted"].to_numpy()
    held_out_mask = np.repeat(is_held_out, keys.lengths)
    _, ngram_idx = np.unique(keys.values, return_inverse=True)
    totals, retained = (
        np.bincount(ngram_idx, weights).astype(np.int64)
        for weights in (counts, counts * ~held_out_mask)
    )
    is_first = np.arange(len(requests)) == 0
    response_cols = {
        "counts": _pack_counts(Ragged(totals[ngram_idx], keys.offsets)),
        "retained_counts": _pack_counts(
            Ragged.of_lengths(
                retained[ngram_idx[held_out_mask]], keys.lengths * is_held_out
            )
        ),
        "types": is_first * np.count_nonzero(totals),
        "retained_types": is_first * np.count_nonzero(retained),
    }
    return pa.table(
        {name: requests[name] for name in ("slab", "deleted", "shard")} | response_cols
    )


def _pack_counts(counts: Ragged) -> pa.StructArray:
    """Pack counts into one byte each, since most n-grams are rare, with an overflow array for large counts."""
    overflow_idx = np.flatnonzero(counts.values >= _LARGE_COUNT)
    fields = {
        "small": Ragged(
            np.minimum(counts.values, _LARGE_COUNT).astype(np.uint8), counts.offsets
        ),
        "large": Ragged(
            counts.values[overflow_idx], np.searchsorted(overflow_idx, counts.offsets)
        ),
    }
    return pa.StructArray.from_arrays(
        [field.to_binary() for field in fields.values()], list(fields)
    )


def _unpack_counts(packed: pa.ChunkedArray) -> np.ndarray:
    small, large = packed.flatten()
    counts = Ragged.of_bytes(small).values.astype(np.int64)
    counts[counts == _LARGE_COUNT] = Ragged.of_bytes(large, np.int64).values
    return counts


def _map_slabs_with_counts(
    slabs_df: DataFrame, responses_df: DataFrame, kernel: Callable, schema: str
) -> DataFrame:
    """Call `kernel(slab, counts)` per slab. For each order, `counts` has the count of the n-gram ending at each token."""

    def process_slab(slab_rows: pa.Table, responses: pa.Table) -> pa.Table:
        slab = _Slab(slab_rows.to_struct_array()[0])
        counts = []
        for length in sorted(responses["length"].unique().to_pylist()):
            sorted_responses = responses.filter(
                pc.equal(responses["length"], length)
            ).sort_by("shard")
            _, ngram_idx = np.unique(slab.keys(length), return_inverse=True)
            counts.append(_unpack_counts(sorted_responses["counts"])[ngram_idx])
        return kernel(slab, counts)

    responses_by_slab = spread(
        responses_df.select("slab", "length", "shard", "counts"), "slab"
    ).groupBy("slab")
    return (
        spread(slabs_df, "slab")
        .groupBy("slab")
        .cogroup(responses_by_slab)
        .applyInArrow(process_slab, schema)
    )


def _estimate_probabilities(
    slab: _Slab, counts: list[np.ndarray], totals: TokenTotals
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and its probability under each component (uniform first, then each n-gram order)."""
    # Each document has exactly one end token, so its count equals that of the beginning-of-document context.
    num_docs = counts[0][-1]
    context_counts = [
        np.full(counts[0].size, totals.tokens),
        *(slab.preceding(order_counts, num_docs) for order_counts in counts[:-1]),
    ]
    estimates = np.full((len(counts) + 1, counts[0].size), 1 / (totals.types + 1))
    buckets = np.zeros(counts[0].size, np.int32)
    for length, (count, context_count) in enumerate(zip(counts, context_counts), 1):
        estimates[length] = count / np.maximum(context_count, 1)
        buckets = np.where(
            context_count > 0,
            length * _BUCKETS_PER_ORDER + np.frexp(context_count)[1],
            buckets,
        )
    return buckets, estimates


def _learn_weights(
    slabs_df: DataFrame, responses_df: DataFrame, order: int, totals: TokenTotals
) -> np.ndarray:
    """Fit the interpolation weight of each component in each bucket.

    Only the ratios between a token's estimates matter. Quantizing them gives a bounded number of histogram
    cells, so the held-out tokens are aggregated in a single pass and EM iterates over the cell counts.
    """
    max_level = 2**_LEVEL_BITS - 1
    shifts = _LEVEL_BITS * np.arange(order + 2)

    def build_histogram(slab: _Slab, counts: list[np.ndarray]) -> pa.Table:
        buckets, estimates = _estimate_probabilities(slab, counts, totals)
        ratios = np.maximum(
            estimates / estimates.max(axis=0), 0.5 ** (max_level / _LEVELS_PER_HALVING)
        )
        levels = np.rint(-_LEVELS_PER_HALVING * np.log2(ratios)).astype(np.int64)
        cells, token_counts = np.unique(
            (1 << shifts) @ np.vstack([levels, buckets]), return_counts=True
        )
        return pa.table(
            {"bucket": cells >> shifts[-1], "cell": cells, "tokens": token_counts}
        )

    def fit_bucket_weights(histogram: pa.Table) -> pa.Table:
        histogram, bucket = histogram.sort_by("cell"), histogram["bucket"][0].as_py()
        levels = (
            histogram["cell"].to_numpy()[:, None]
            >> shifts[: bucket // _BUCKETS_PER_ORDER + 1]
            & max_level
        )
        weights = fit_mixture_weights(
            0.5 ** (levels / _LEVELS_PER_HALVING), histogram["tokens"].to_numpy()
        )
        return pa.table({"bucket": [bucket], "weights": [weights]})

    histogram_df = _map_slabs_with_counts(
        slabs_df,
        responses_df,
        build_histogram,
        "bucket bigint, cell bigint, tokens bigint",
    )
    histogram_df = materialize(
        histogram_df.groupBy("bucket", "cell").agg(F.sum("tokens").alias("tokens"))
    )
    fitted_weights = dict(
        histogram_df.groupBy("bucket")
        .applyInArrow(fit_bucket_weights, "bucket bigint, weights array<double>")
        .collect()
    )

    # Buckets with no held-out tokens fall back to the next lower frequency bucket, or to uniform weights.
    weights = np.zeros((order + 1, (order + 1) * _BUCKETS_PER_ORDER))
    for bucket in range(weights.shape[1]):
        num_orders, frequency_bin = divmod(bucket, _BUCKETS_PER_ORDER)
        fallback = (
            weights[: num_orders + 1, bucket - 1]
            if frequency_bin
            else 1 / (num_orders + 1)
        )
        weights[: num_orders + 1, bucket] = fitted_weights.get(bucket, fallback)
    return weights


def _score_slab(
    slab: _Slab, counts: list[np.ndarray], totals: TokenTotals, weights: np.ndarray
) -> pa.Table:
    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, slab.tokens.offsets[:-1])

    buckets, estimates = _estimate_probabilities(slab, counts, totals)
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights, estimates)
    )
    return pa.table(
        {
            "doc_id": slab.doc_ids,
            "trains": slab.trains,
            "n_tokens": slab.tokens.lengths,
            "n_known": sum_by_document((counts[0] > 0).astype(np.int64)),
            "train_tokens": np.full(len(slab.tokens), totals.tokens),
            "base_score": sum_by_document(
                np.log10((counts[0] + 1) / (totals.tokens + totals.types + 1))
            ),
            "score": sum_by_document(np.log10(interpolated_probs)),
        }
    )
