"""Exact top-k search by inner product with MaxScore.

The method is from Turtle and Flood, "Query Evaluation: Strategies and Optimizations" (1995), adapted for signed
weights. Documents are hash-partitioned into shards and queries into blocks, both of bounded size. Each task searches
one shard for one block, and the per-shard results are merged. Neither side is broadcast, so both may be of any size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from scenelake.cluster import materialize, spread
from scenelake.llm.ragged import Ragged

_LOWEST = np.iinfo(np.int64).min
# Windows start small to establish a pruning threshold before most of the shard is scanned.
_FIRST_WINDOW, _LARGEST_WINDOW = 64, 2048
# Maximum number of queries and of distinct terms per query group.
_GROUP_QUERIES, _GROUP_TERMS = 256, 2048


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantize dense vectors (`vec_id`, `embedding`) to `weights`, a map from index to floor(`scale` * component).

    Vectors that are null, or have a null or non-finite component, are dropped.
    """
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>"))
    valid_vectors = vectors.filter(
        F.forall("embedding", lambda component: F.abs(component) < math.inf)
    )
    entries = F.transform(
        "embedding",
        lambda component, index: F.struct(index, F.floor(component * scale)),
    )
    return valid_vectors.select("vec_id", F.map_from_entries(entries).alias("weights"))


def find_top_k(
    queries: DataFrame,
    documents: DataFrame,
    k: int = 20,
    skip_own_id: bool = False,
    shard_size: int = 16_384,
    block_size: int = 4096,
) -> DataFrame:
    """Return the top `k` documents by inner product for each query: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs have `vec_id` and `weights`, a map from integer terms to integer weights. Ties go to the smaller
    id. A document with no matching terms scores 0 and is still ranked, so a query has fewer than `k` rows only
    if there are fewer documents. `skip_own_id` excludes the document with the same id as the query.

    Rows with a null id or null `weights` are dropped, and a null weight counts as 0. Rows are deduplicated by
    id, keeping the first when ordered by `weights`. Other columns are ignored, and the result is empty if
    either input is empty. Raises an error if scores could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        searchers = [
            MaxScore(group, k, skip_own_id) for group in _iter_query_groups(block)
        ]
        for window in _iter_windows(shard.sort_by("vec_id")):
            for searcher in searchers:
                searcher.advance(window)
        return pa.table(
            list(np.hstack([searcher.results() for searcher in searchers])),
            ["query_id", "vec_id", "score"],
        )

    queries = _deduplicate_vectors(queries)
    documents = _deduplicate_vectors(documents)
    num_blocks = math.ceil(queries.count() / block_size) or 1
    num_shards = math.ceil(documents.count() / shard_size) or 1
    query_blocks = _replicate_for_block_join(
        queries, "block", num_blocks, "shard", num_shards
    )
    doc_shards = _replicate_for_block_join(
        documents, "shard", num_shards, "block", num_blocks
    )
    hits = query_blocks.cogroup(doc_shards).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class Postings:
    """Inverted index over a batch of vectors, mapping each of `terms` to its row indices and weights."""

    def __init__(self, vectors: pa.Table):
        self.ids = vectors["vec_id"].to_numpy()
        terms, weights = (
            Ragged.of_lists(vectors[name].combine_chunks())
            for name in ("terms", "weights")
        )
        order = np.argsort(terms.values, kind="stable")
        self.terms, lengths = np.unique(terms.values, return_counts=True)
        self.rows = Ragged.of_lengths(terms.owners[order], lengths)
        self.weights = Ragged.of_lengths(weights.values[order], lengths)

    def unpack(self, terms: np.ndarray) -> np.ndarray:
        """Return the postings of the sorted `terms` as a dense (term, row) matrix, with 0 for missing terms."""
        _, output_indices, term_indices = np.intersect1d(
            terms, self.terms, assume_unique=True, return_indices=True
        )
        rows = self.rows.take(term_indices)
        matrix = np.zeros((terms.size, self.ids.size), np.int64)
        matrix[output_indices[rows.owners], rows.values] = self.weights.take(
            term_indices
        ).values
        return matrix


class MaxScore:
    """Top-k search state for a group of queries that scan a shard together, window by window in id order.

    A query's threshold is its k-th best score so far. Later documents have larger ids and lose ties, so they must exceed it.
    """

    def __init__(self, queries: Postings, k: int, skip_own_id: bool):
        self.queries = queries
        self.k = k
        self.skip_own_id = skip_own_id
        self.weights = queries.unpack(queries.terms).T
        self.thresholds = np.full(queries.ids.size, _LOWEST)
        self.best = np.empty((3, 0), np.int64)

    def advance(self, window: Postings) -> int:
        """Process the next window of documents and return the number of candidate (query, document) pairs."""
        postings = window.unpack(self.queries.terms)
        max_weights = postings.max(axis=1, initial=0)
        min_weights = postings.min(axis=1, initial=0)
        dtype = _select_exact_dtype(
            self.weights, np.maximum(max_weights, -min_weights.astype(float))
        )

        # In ascending order of upper bound, terms are non-essential while their cumulative bound is at most the threshold.
        upper_bounds = np.maximum(
            self.weights * max_weights, self.weights * min_weights
        )
        term_order = np.argsort(upper_bounds, axis=1, kind="stable")
        cumulative_bounds = np.pad(
            np.sort(upper_bounds, axis=1).cumsum(axis=1), ((0, 0), (1, 0))
        )
        num_non_essential = (cumulative_bounds[:, 1:] <= self.thresholds[:, None]).sum(
            axis=1
        )
        is_essential = np.argsort(term_order, axis=1) >= num_non_essential[:, None]

        # Score the essential terms of all queries in a single matrix multiplication.
        essential_weights = np.where(is_essential, self.weights, 0)
        partial_scores = (
            essential_weights.astype(dtype) @ postings.astype(dtype)
        ).astype(np.int64)
        max_scores = partial_scores + np.take_along_axis(
            cumulative_bounds, num_non_essential[:, None], 1
        )
        query, row = np.nonzero(max_scores > self.thresholds[:, None])
        score = partial_scores[query, row]
        num_remaining = num_non_essential[query]
        num_candidates = query.size

        # Score non-essential terms, highest bound first, pruning candidates that can no longer exceed the threshold.
        fully_scored = [self.best]
        while query.size:
            done = num_remaining == 0
            fully_scored.append(
                np.stack([query[done], window.ids[row[done]], score[done]])
            )
            query = query[~done]
            row = row[~done]
            score = score[~done]
            num_remaining = num_remaining[~done] - 1
            term = term_order[query, num_remaining]
            score += self.weights[query, term] * postings[term, row]
            active = np.flatnonzero(
                score + cumulative_bounds[query, num_remaining] > self.thresholds[query]
            )
            query = query[active]
            row = row[active]
            score = score[active]
            num_remaining = num_remaining[active]
        self._keep_best(np.hstack(fully_scored))
        return num_candidates

    def results(self) -> np.ndarray:
        """Return the query ids, document ids and scores of the current top-k results."""
        query, vec_id, score = self.best
        return np.stack([self.queries.ids[query], vec_id, score])

    def _keep_best(self, scored: np.ndarray) -> None:
        if self.skip_own_id:
            scored = scored[:, self.queries.ids[scored[0]] != scored[1]]
        query, vec_id, score = scored
        query, _, score = scored = scored[:, np.lexsort((vec_id, -score, query))]
        rank = 1 + np.arange(query.size) - np.searchsorted(query, query)
        self.best = scored[:, rank <= self.k]
        self.thresholds[query[rank == self.k]] = score[rank == self.k]


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(weights AS map<bigint, bigint>) AS weights"
    ).dropna()
    sparse = valid_vectors.withColumn(
        "weights", F.map_filter("weights", lambda _, weight: weight != 0)
    )
    entries = F.struct(
        F.map_keys("weights").alias("terms"), F.map_values("weights").alias("weights")
    )
    return materialize(
        sparse.groupBy("vec_id")
        .agg(F.min(entries).alias("entries"))
        .select("vec_id", "entries.*")
    )


def _replicate_for_block_join(
    vectors: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> GroupedData:
    """Hash each vector into one bucket and replicate it for every bucket on the other side of the join."""
    bucket_id = F.pmod(F.xxhash64("vec_id"), num_buckets).cast("int").alias(bucket_col)
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(
        replica_col
    )
    return spread(vectors.select("*", bucket_id, replica_id), "block", "shard").groupBy(
        "block", "shard"
    )


def _iter_windows(shard: pa.Table) -> Iterator[Postings]:
    start = 0
    while start < len(shard):
        size = min(max(start, _FIRST_WINDOW), _LARGEST_WINDOW)
        yield Postings(shard.slice(start, size))
        start += size


def _iter_query_groups(queries: pa.Table) -> Iterator[Postings]:
    count = len(queries)
    if count <= _GROUP_QUERIES and (
        (group := Postings(queries)).terms.size <= _GROUP_TERMS or count == 1
    ):
        yield group
    else:
        yield from _iter_query_groups(queries[: count // 2])
        yield from _iter_query_groups(queries[count // 2 :])


def _select_exact_dtype(weights: np.ndarray, magnitudes: np.ndarray) -> type:
    """Return the fastest dtype that keeps every score exact, given each term's maximum absolute document weight."""
    max_abs_score = (np.abs(weights.astype(float)) @ magnitudes).max(initial=0)
    if max_abs_score >= 2.0**63:
        raise OverflowError("the weights are too large for 64-bit scores")
    return np.float64 if max_abs_score < 2.0**53 else np.int64
