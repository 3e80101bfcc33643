"""Tests for SuperMinHash signatures and near-duplicate groups against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from scenelake.limits import BROADCAST_ROWS, ROWS_PER_KEY
from scenelake.llm import near_duplicates
from scenelake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from scenelake.llm.ragged import Ragged
from scenelake.llm.superminhash import EMPTY_SLOT, hash_bands, compute_signatures
from scenelake.llm.words import splitmix64
from scenelake.session import unless_set
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
    words_of,
)


def brute_force_duplicate_groups(texts: list, shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for words in map(words_of, texts):
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(1, len(words) - shingle_size + 1))
                if words
            }
        )
    groups = [{doc_id} for doc_id in range(len(texts))]
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if (
            right_id not in groups[left_id]
            and left & right
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            merged = groups[left_id] | groups[right_id]
            for member in merged:
                groups[member] = merged
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), min(group) == doc_id)
        for doc_id, group in enumerate(groups)
    ]


def make_random_sets(sizes: list[int]) -> Ragged:
    return Ragged.of_lengths(splitmix64(np.arange(sum(sizes))), sizes)


def test_early_termination_matches_full_permutation_signatures():
    sets = make_random_sets([0, 1, 2, 7, 40, 400])
    num_slots = 24
    expected = np.full((len(sets), num_slots), EMPTY_SLOT)
    for set_index, element in zip(sets.owners, sets.values):
        permutation = list(range(num_slots))
        for rank in range(num_slots):
            fraction, random_bits = divmod(
                int(splitmix64(np.array([element]), rank)[0]), 2**32
            )
            swap_index = rank + random_bits * (num_slots - rank) // 2**32
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            expected[set_index, permutation[rank]] = min(
                expected[set_index, permutation[rank]], rank * 2**32 + fraction
            )
    np.testing.assert_array_equal(compute_signatures(sets, num_slots), expected)


def test_jaccard_estimates_are_unbiased_vary_less_than_minhash_and_pairs_share_lsh_band():
    num_pairs, num_slots = 1500, 240
    unions = make_random_sets([50] * num_pairs).values.reshape(num_pairs, 50)
    left_signatures, right_signatures = (
        compute_signatures(
            Ragged.of_lengths(subsets.ravel(), [45] * num_pairs), num_slots
        )
        for subsets in (unions[:, :45], unions[:, 5:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.003)
    assert estimates.var() < 0.6 * (0.8 * 0.2 / num_slots)
    assert (
        (hash_bands(left_signatures, 40) == hash_bands(right_signatures, 40))
        .any(axis=1)
        .all()
    )


def make_edge_case_texts() -> list:
    """Build transitive chains, near-duplicates around the threshold, and short texts sharing a passage."""
    rng = random.Random(0)
    chain_words = words_of(prose(3, 400))
    original_words = words_of(prose(4, 80))
    passage = prose(5, 48)
    chain_texts = [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)
    ]
    edited_texts = [
        " ".join(
            f"w{rng.random()}" if rng.random() < 0.05 else word
            for word in original_words
        )
        for _ in range(120)
    ]
    shared_passage_texts = [
        f"{passage} {prose(seed, rng.randint(5, 25))}" for seed in range(100, 220)
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *chain_texts,
        *edited_texts,
        *shared_passage_texts,
        *[prose(6)] * 30,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "settings"),
    [
        (SimilarityConfig(), {}),
        (
            SimilarityConfig(shingle_words=2, slice_bytes=30_000),
            {BROADCAST_ROWS.key: "0", ROWS_PER_KEY.key: "20"},
        ),
    ],
    ids=["as configured", "tiny tiles without broadcasts"],
)
def test_groups_match_brute_force(spark, similarity, settings):
    with unless_set(spark, settings):
        result_df = group_near_duplicates(
            with_clashing_columns(documents(spark, make_edge_case_texts())), similarity
        )
        assert sorted(result_df.collect()) == brute_force_duplicate_groups(
            make_edge_case_texts(), similarity.shingle_words
        )


def test_match_requires_at_least_eighty_percent_similarity(spark):
    texts = ["a b c d e", "a b c d", "p q r s t u v w x", "p q r s t u v"]
    result_df = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=1)
    )
    assert sorted(result_df.collect()) == [
        (0, 5, 0, True),
        (1, 4, 0, False),
        (2, 9, 2, True),
        (3, 7, 3, True),
    ]


def test_prefix_filter_keeps_pairs_exactly_at_threshold(spark, monkeypatch):
    original_first_tiles = near_duplicates._first_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_first_tiles",
        lambda *args: original_first_tiles(*args).filter("false"),
    )
    monkeypatch.setattr(near_duplicates, "_CROWDED_SLICES", 0)
    # Word counts per pair: (shared, only in the first text, only in the second text).
    pairs = [(8, 1, 1), (4, 0, 1), (80, 10, 10), (80, 3, 17), (79, 10, 10)]
    texts = [
        " ".join(
            [
                *(f"both{pair_id}_{n}" for n in range(shared_count)),
                *(f"own{pair_id}_{side}_{n}" for n in range(count)),
            ]
        )
        for pair_id, (shared_count, *unique_counts) in enumerate(pairs)
        for side, count in enumerate(unique_counts)
    ]
    result_df = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=1)
    )
    assert [row.component_id for row in sorted(result_df.collect())] == [
        0,
        0,
        2,
        2,
        4,
        4,
        6,
        6,
        8,
        9,
    ]


@pytest.fixture
def tile_sizes(monkeypatch) -> list[list[int]]:
    """Record the number of documents per tile for each verification pass."""
    sizes = []
    original_verify = near_duplicates._verify

    def verify_spy(tiles, texts, similarity):
        sizes.append(
            [count for *_, count in tiles.groupBy("anchor", "tile").count().collect()]
        )
        return original_verify(tiles, texts, similarity)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    return sizes


def test_skips_pairwise_comparison_between_copies_of_two_text_versions(
    spark, tile_sizes
):
    texts = [
        f"{prose(1, 170)} {prose(version, 30)} copy{i}"
        for version in (2, 3)
        for i in range(600)
    ]
    result_df = group_near_duplicates(
        documents(spark, texts), SimilarityConfig(slice_bytes=50 * 4096)
    )
    assert Counter(
        component for (component,) in result_df.select("component_id").collect()
    ) == {0: 600, 600: 600}
    assert sum(tile_sizes[1]) == 0


def test_unmatched_document_is_compared_with_large_group_in_small_tiles(
    spark, tile_sizes
):
    texts = [
        *(f"{prose(1, 100)} copy{i}" for i in range(1000)),
        f"{prose(1, 100)} {prose(2, 30)}",
    ]
    result_df = group_near_duplicates(documents(spark, texts))
    assert Counter(
        component for (component,) in result_df.select("component_id").collect()
    ) == {0: 1000, 1000: 1}
    assert max(tile_sizes[1]) < 100


def test_large_groups_and_shared_passage_take_linear_work_in_small_tiles(
    spark, tile_sizes
):
    near_duplicate_texts = [f"{prose(1, 100)} copy{i}" for i in range(3000)]
    shared_passage_texts = [
        f"{prose(2, 70)} {prose(seed, 30)}" for seed in range(10, 3010)
    ]
    result_df = group_near_duplicates(
        documents(spark, near_duplicate_texts + shared_passage_texts),
        SimilarityConfig(slice_bytes=50 * 4096),
    )
    assert sorted(doc_id for doc_id, *_ in result_df.filter("kept").collect()) == [
        0,
        *range(3000, 6000),
    ]
    sizes = [size for pass_sizes in tile_sizes for size in pass_sizes]
    assert max(sizes) < 200 and sum(sizes) < 4 * 6000


def test_small_first_pass_tiles_fully_connect_short_near_duplicates(spark, tile_sizes):
    result_df = group_near_duplicates(
        documents(spark, [f"{prose(1, 100)} copy{i}" for i in range(2000)])
    )
    assert Counter(
        component for (component,) in result_df.select("component_id").collect()
    ) == {0: 2000}
    first_pass_sizes, second_pass_sizes = tile_sizes
    assert max(first_pass_sizes) < 200 and not second_pass_sizes


def test_duplicate_rows_are_verified_once_and_all_returned(spark, monkeypatch):
    rows = [(2, prose(1, 100))] * 2000 + [(1, f"{prose(1, 100)} more"), (3, prose(2))]
    verified_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(tiles, texts, similarity):
        verified_counts.append(texts.count())
        return original_verify(tiles, texts, similarity)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    result_df = group_near_duplicates(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert Counter(result_df.collect()) == {(2, 1): 2000, (1, 1): 1, (3, 3): 1}
    assert max(verified_counts) == 2


def test_deduplication_keeps_one_row_per_group_and_all_null_id_rows(spark):
    expected_rows = [
        (1, prose(1)),
        (2, prose(2)),
        (None, prose(1)),
        (None, prose(1)),
        (5, None),
        (6, None),
        (7, "a"),
    ]
    duplicate_rows = [
        (1, prose(1)),
        (3, prose(2).upper()),
        (3, prose(2).upper()),
        (7, "b"),
    ]
    docs = with_clashing_columns(documents(spark, expected_rows + duplicate_rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(deduplicated_df.select("doc_id", "text").collect()) == Counter(
        expected_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
