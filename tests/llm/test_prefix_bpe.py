"""Tests for the prefix BPE encoder against tiktoken, covering batch encoding and incremental edits."""

from collections import Counter
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from scenelake.llm import queries
from scenelake.llm.corpus import read_table
from scenelake.llm.prefix_bpe import (
    Encoder,
    Vocabulary,
    apply_edits,
    decode_ids,
    encode_texts,
    read_tokens,
)
from scenelake.llm.tokens import (
    SPLIT_PATTERN,
    TOKEN_ID,
    MemoizedChunkEncoder,
    resolve_tokenizer_path,
)
from tests.llm.made_up import documents, prose, with_clashing_columns

FRAGMENTS = [*" \n\t 'sa1!é…=-漢🙂", "  ", "ll", "the", "ing", "aaa", "00"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def ranks_path() -> str:
    return resolve_tokenizer_path(queries.MULTILINGUAL_RANKS)


@cache
def encoder() -> Encoder:
    return Encoder(read_tokens(ranks_path()))


@cache
def merging_encoder() -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(read_tokens(ranks_path()))}
    return tiktoken.Encoding(
        "merging", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_token_ids(text: str | None) -> bytes:
    return np.array(merging_encoder().encode_ordinary(text or ""), TOKEN_ID).tobytes()


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus_dir):
    expected = [
        (
            doc_id,
            len(encode_token_ids(text)) // 4,
            sha256(encode_token_ids(text)).hexdigest(),
            sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text, *_ in read_table(spark, corpus_dir, "documents").collect()
    ]
    assert sorted(queries.token_round_trips(spark, corpus_dir).collect()) == sorted(
        expected
    )


@settings(deadline=None, max_examples=500)
@given(TEXTS | st.text())
def test_arbitrary_text_encoding_matches_tiktoken(text):
    assert encoder().encode([text]).tobytes() == encode_token_ids(text)


def test_pretokenization_matches_tiktoken_for_all_letters_and_digits():
    # The apostrophe attaches to a preceding symbol, but after a letter or digit it starts the token "'s".
    characters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    text = "".join(f" {character}'s" for character in characters)
    assert (
        sha256(encoder().encode([text]).tobytes()).digest()
        == sha256(encode_token_ids(text)).digest()
    )


def test_random_token_concatenations_match_tiktoken():
    tokens = read_tokens(ranks_path())
    rng = np.random.default_rng(0)
    for token_ids in rng.integers(len(tokens), size=(5000, 4)):
        text = b"".join(tokens[token_id].lstrip() for token_id in token_ids).decode(
            errors="ignore"
        )
        assert encoder().encode([text]).tobytes() == encode_token_ids(text)


def test_every_prefix_encoding_matches_tiktoken():
    word = "internationalisationsbestrebungen" * 3
    for stop in range(len(word) + 1):
        assert encoder().table.encode(
            word[:stop].encode()
        ) == merging_encoder().encode_ordinary(word[:stop])


@settings(deadline=None, max_examples=500)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_edit_matches_full_reencoding(
    prefix, original, suffix, replacement
):
    text = prefix + original + suffix
    edited_ids = encoder().edit(
        text, encoder().encode([text]), len(prefix), len(prefix + original), replacement
    )
    assert edited_ids.tobytes() == encode_token_ids(prefix + replacement + suffix)


def test_encodes_correctly_when_cache_is_full():
    memoized_encoder = MemoizedChunkEncoder(
        encoder().encode, encoder().token_bytes, capacity=20
    )
    for text in map(prose, (1, 2, 1)):
        assert memoized_encoder(pa.array([text]))[0].tobytes() == encode_token_ids(text)


def test_apply_edits_updates_text_and_token_ids(spark):
    edits = [("an old word", 3, 6, "unusually new"), ("append", None, None, "ix")]
    edits += [(None, 5, 2, "x"), ("ab", 1, 9, None)]
    rows = [
        (doc_id, text, encode_token_ids(text), *edit)
        for doc_id, (text, *edit) in enumerate(edits)
    ]
    edits_df = spark.createDataFrame(
        rows,
        "doc_id long, text string, ids binary, start int, stop int, replacement string",
    )
    expected_texts = ["an unusually new word", "appendix", "x", "a"]
    assert sorted(apply_edits(edits_df, ranks_path()).collect()) == [
        (doc_id, text, encode_token_ids(text))
        for doc_id, text in enumerate(expected_texts)
    ]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [(1, "twice"), (1, "twice"), (None, "no id"), (2, None)]
    encoded = encode_texts(
        with_clashing_columns(documents(spark, rows)),
        ranks_path(),
        keep=("doc_id", "ids", "row"),
    )
    assert encoded.columns == ["doc_id", "row", "ids"]
    decoded = Counter(
        (doc_id, bytes(data).decode())
        for doc_id, data in decode_ids(encoded, ranks_path()).collect()
    )
    assert decoded == Counter((doc_id, text or "") for doc_id, text in rows)


def test_empty_input_returns_no_rows(spark):
    assert decode_ids(
        encode_texts(documents(spark, []), ranks_path()), ranks_path()
    ).isEmpty()


def test_rejects_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="not made by merging"):
        Vocabulary([*(bytes([byte]) for byte in range(256)), b"abc"])
