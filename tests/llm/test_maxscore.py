"""Tests for MaxScore top-k retrieval against a brute-force reference."""

import random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from scenelake.llm.maxscore import MaxScore, Postings, find_top_k
from tests.llm.made_up import with_clashing_columns

VECTORS_SCHEMA = "vec_id long, weights map<long, long>"


def brute_force_top_k(
    queries: list, documents: list, k: int, skip_own_id: bool
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        neg_scores = [
            (
                -sum(weight * weights.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, weights in documents
            if not (skip_own_id and vec_id == query_id)
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("terms", "entries", "weights"),
    [
        (3000, 40, range(1, 50)),
        (12, 12, range(-9, 10)),
        (4, 2, (-1, 1)),
        (5, 5, (-(10**9), 10**9 - 1)),
    ],
    ids=["sparse", "dense and signed", "mostly ties", "beyond doubles"],
)
def test_top_k_matches_brute_force(spark, terms, entries, weights):
    rng = random.Random(0)
    vectors = [
        (
            vec_id,
            {
                term: rng.choice(weights)
                for term in rng.sample(range(terms), rng.randint(0, entries))
            },
        )
        for vec_id in range(-300, 600)
    ]
    queries = spark.createDataFrame(vectors[::15], VECTORS_SCHEMA)
    documents = spark.createDataFrame(vectors, VECTORS_SCHEMA)
    result_df = find_top_k(
        queries,
        with_clashing_columns(documents),
        7,
        True,
        shard_size=400,
        block_size=25,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        vectors[::15], vectors, 7, True
    )


def test_prunes_documents_with_only_non_essential_terms():
    def make_postings(first_id: int, vectors: list[dict]) -> Postings:
        columns = {
            "terms": [list(vector) for vector in vectors],
            "weights": [list(vector.values()) for vector in vectors],
        }
        return Postings(
            pa.table({"vec_id": range(first_id, first_id + len(vectors))} | columns)
        )

    common_term, rare_term = 0, 1
    search = MaxScore(
        make_postings(0, [{common_term: 1, rare_term: 10}]), k=1, skip_own_id=False
    )
    assert search.advance(make_postings(0, [{common_term: 1}, {rare_term: 1}])) == 2
    assert (
        search.advance(
            make_postings(
                2, [*[{common_term: 9}] * 500, {common_term: 2, rare_term: 1}]
            )
        )
        == 1
    )
    assert search.results().ravel().tolist() == [0, 502, 12]


def test_handles_nulls_duplicates_and_fewer_than_k_documents(spark):
    rows = [
        (1, {0: 2, 1: None}),
        (1, {0: 2, 1: None}),
        (2, {0: -1}),
        (2, {0: 5}),
        (3, {}),
        (4, None),
        (None, {0: 9}),
    ]
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA)
    result_df = find_top_k(vectors.filter("vec_id IN (1, 4)"), vectors, shard_size=1)
    assert sorted(result_df.collect()) == [(1, 1, 1, 4), (1, 2, 3, 0), (1, 3, 2, -2)]


def test_empty_queries_or_documents_return_no_rows(spark):
    non_empty_df = spark.createDataFrame([(1, {0: 1})], VECTORS_SCHEMA)
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert (
        find_top_k(non_empty_df, empty_df).isEmpty()
        and find_top_k(empty_df, non_empty_df).isEmpty()
    )


def test_raises_when_scores_could_overflow(spark):
    vectors = spark.createDataFrame([(1, {0: 2**40})], VECTORS_SCHEMA)
    with pytest.raises(PythonException, match="too large"):
        find_top_k(vectors, vectors).collect()
