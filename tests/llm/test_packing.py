"""Tests for sequence packing: each token is packed exactly once, windows are full, and steps are balanced."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scenelake.llm import queries
from scenelake.llm.corpus import read_table
from scenelake.llm.packing import (
    Piece,
    Window,
    fill_windows,
    group_steps,
    list_pieces,
    load_encoder,
    pack_documents,
)
from scenelake.llm.tokens import TOKEN_ID, resolve_tokenizer_path
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns


def tokenizer_path() -> str:
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@cache
def plain_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())


@cache
def memo_encoder():
    return load_encoder(Path(tokenizer_path()).read_text("utf-8"))


def ids_of(text: str | None) -> list[int]:
    return plain_tokenizer().encode(text or "", add_special_tokens=False).ids


def test_pieces_reconstruct_documents_and_fill_sequences(spark, corpus_dir):
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in queries.packed_pieces(spark, corpus_dir).collect():
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)

    for doc in read_table(spark, corpus_dir, "documents").collect():
        ids, pieces = np.array([*ids_of(doc.text), 0], TOKEN_ID), sorted(
            by_document.pop(doc.doc_id)
        )
        assert [*(piece.start for piece in pieces), ids.size] == [
            0,
            *accumulate(piece.length for piece in pieces),
        ]
        for piece in pieces:
            assert (piece.doc_tokens, piece.ids_crc32) == (
                ids.size,
                zlib.crc32(ids[piece.start :][: piece.length]),
            )
    assert not by_document

    num_underfilled = 0
    for pieces in by_sequence.values():
        offsets, lengths = zip(
            *sorted((piece.offset, piece.length) for piece in pieces)
        )
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])]
            and sum(lengths) <= pieces[0].context <= 1024
        )
        num_underfilled += sum(lengths) < pieces[0].context
    assert num_underfilled <= 1


def test_long_windows_fill_from_shorter_tiers_and_split_last_piece():
    assert list(fill_windows([21, 3, 6, 4, 3, 3], contexts=(4, 8))) == [
        Window(8, [Piece(8, 0, 0)]),
        Window(8, [Piece(8, 0, 8)]),
        Window(8, [Piece(6, 2, 0), Piece(2, 1, 0)]),
        Window(8, [Piece(5, 0, 16), Piece(3, 4, 0)]),
        Window(4, [Piece(4, 3, 0)]),
        Window(4, [Piece(3, 5, 0), Piece(1, 1, 2)]),
    ]


@given(st.lists(st.integers(1, 90), max_size=40))
def test_each_token_is_packed_once_and_only_last_window_is_underfilled(lengths):
    windows = list(fill_windows(lengths, (4, 16, 32)))
    pieces = [piece for window in windows for piece in window.pieces]
    tokens = sorted(
        (piece.document, piece.start + offset)
        for piece in pieces
        for offset in range(piece.length)
    )
    assert tokens == [
        (doc_index, offset)
        for doc_index, length in enumerate(lengths)
        for offset in range(length)
    ]
    assert all(
        sum(piece.length for piece in window.pieces) == window.context
        for window in windows[:-1]
    )


def test_balanced_steps_have_less_idle_time_than_round_robin():
    def compute_idle_time(steps) -> int:
        costs = [[window.attention_cost for window in step] for step in steps]
        return sum(
            len(step_costs) * max(step_costs) - sum(step_costs) for step_costs in costs
        )

    windows = list(
        fill_windows(
            np.random.default_rng(0).geometric(1 / 300, 5000).tolist(), (256, 1024)
        )
    )
    steps = list(group_steps(windows, tokens_per_step=8192))
    assert all(len({window.context for window in step}) == 1 for step in steps)
    assert sum(len(step) * step[0].context != 8192 for step in steps) <= 2
    assert (
        compute_idle_time(steps)
        < compute_idle_time([windows[start::200] for start in range(200)]) / 10
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*" \n\t 　'sa1!é…", "<|endoftext|>"])).map("".join),
        min_size=1,
    )
)
def test_memoized_chunk_encoding_matches_full_text_encoding(texts):
    assert [ids.tolist() for ids in memo_encoder()(pa.array(texts))] == list(
        map(ids_of, texts)
    )


def test_multi_shard_packing_is_independent_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, *(prose(seed) for seed in range(200))]
    baseline, repartitioned = (
        sorted(pack_documents(docs, tokenizer_path(), shard_bytes=60_000).collect())
        for docs in (
            documents(spark, texts, 1),
            with_clashing_columns(documents(spark, texts)).repartition(5),
        )
    )
    assert baseline == repartitioned
    assert len({sequence.sequence_id >> 32 for sequence in baseline}) > 3


def test_packs_duplicate_rows_and_null_ids(spark):
    rows = [(1, "same text"), (1, "same text"), (None, "no id"), (None, None)]
    pieces = list_pieces(
        pack_documents(documents(spark, rows), tokenizer_path(), end_id=7)
    ).collect()
    actual = Counter(
        (piece.doc_id, *np.frombuffer(piece.ids, TOKEN_ID)) for piece in pieces
    )
    assert actual == Counter((doc_id, *ids_of(text), 7) for doc_id, text in rows)


def test_skewed_duplicate_rows_are_balanced_across_shards(spark):
    rows = (
        [(None, None)] * 1001
        + [(7, "again")] * 502
        + [(doc_id, "once") for doc_id in range(100, 400)]
    )
    pieces = list_pieces(
        pack_documents(documents(spark, rows), tokenizer_path(), shard_bytes=60_000)
    )
    first_pieces = pieces.filter("start = 0").collect()
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        doc_id for doc_id, _ in rows
    )
    shard_sizes = Counter(piece.sequence_id >> 32 for piece in first_pieces)
    assert len(shard_sizes) == 8 and max(shard_sizes.values()) < 1.2 * len(rows) / 8


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, []), tokenizer_path()).isEmpty()


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_encoder(
            Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text("utf-8")
        )
