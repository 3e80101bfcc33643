"""Byte-level BPE using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding of its own
bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Among the tokens that a prefix ends
with, only one is therefore compatible with the last token of the preceding prefix. Storing that token for every
prefix yields the encoding without applying any merges, and stored entries stay valid whatever bytes follow.
"""

import base64
import math
import sys
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from scenelake.llm.batches import map_batches, map_texts, cache_per_worker
from scenelake.llm.ragged import Ragged
from scenelake.llm.tokens import SPLIT_PATTERN, TOKEN_ID, MemoizedChunkEncoder

_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)
# No pre-token crosses the start of this pattern, and text before it does not affect the pre-tokens after it.
_SAFE_BOUNDARY = regex.compile(r" \S")
_LAST_SAFE_BOUNDARY = regex.compile(r" \S", regex.REVERSE)
_LETTERS_AND_DIGITS = r"[\p{L}\p{N}]+"

_ENCODED_BYTES = 6 << 20
_PAIR_CACHE_SIZE = 1 << 19


def read_tokens(path: str) -> list[bytes]:
    """Read tokens in rank order from a file with one base64-encoded token and its rank per line."""
    lines = map(str.split, Path(path).read_text("ascii").splitlines())
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]


def encode_texts(
    docs: DataFrame, ranks_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row's full `text` without special tokens, returning the `keep` columns and `ids` as `TOKEN_ID`.

    Null and empty texts produce no ids. Encoding time is linear in the text length, even for a single long word.
    Rows are encoded independently, so duplicate rows, null document ids and empty tables pass through. A `keep`
    column named `ids` is overwritten.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, _load_encoder, read_tokens(ranks_path)
    )

    def encode_batch(texts: pa.Array) -> dict:
        return {"ids": get_encoder()(texts).to_binary()}

    return map_texts(docs, "text", encode_batch, "ids binary", keep, _ENCODED_BYTES)


def decode_ids(
    encoded: DataFrame, ranks_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `ids` to bytes, returning the `keep` columns and `decoded`. Null ids decode to empty bytes."""
    get_vocabulary = cache_per_worker(
        encoded.sparkSession, Ragged.of_bytes, pa.array(read_tokens(ranks_path))
    )

    def decode_batch(column: pa.Array) -> dict:
        ids = Ragged.of_bytes(column, TOKEN_ID)
        tokens = get_vocabulary().take(ids.values)
        return {
            "decoded": Ragged(tokens.values, tokens.offsets[ids.offsets]).to_binary()
        }

    return map_texts(encoded, "ids", decode_batch, "decoded binary", keep)


def apply_edits(edits: DataFrame, ranks_path: str) -> DataFrame:
    """Apply each row's edit (`start`, `stop`, `replacement`), returning `doc_id` and the updated `text` and `ids`.

    An edit replaces the code points in the zero-based range [`start`, `stop`). A position that is null or past the
    end means the end of the text, so an edit without positions appends. Null `text` and `ids` are treated as empty.
    """
    get_encoder = cache_per_worker(edits.sparkSession, Encoder, read_tokens(ranks_path))

    def edit_row(
        text: str | None,
        ids: bytes | None,
        start: int | None,
        stop: int | None,
        replacement: str | None,
    ):
        text = text or ""
        ids = np.frombuffer(ids or b"", TOKEN_ID)
        replacement = replacement or ""
        start = len(text[:start])
        stop = max(start, len(text[:stop]))
        return (
            text[:start] + replacement + text[stop:],
            get_encoder().edit(text, ids, start, stop, replacement).tobytes(),
        )

    def edit_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        texts, ids = zip(
            *(edit_row(**row) for row in batch.drop_columns("doc_id").to_pylist())
        )
        yield {"doc_id": batch["doc_id"], "text": texts, "ids": ids}

    inputs = edits.select("doc_id", "text", "ids", "start", "stop", "replacement")
    return map_batches(
        inputs, "text", edit_batch, "doc_id bigint, text string, ids binary"
    )


class Vocabulary:
    """Tokens ordered by rank, with lookup tables for suffix matching and pair compatibility checks."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = [len(token) for token in tokens]
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        if self.lengths.count(1) != 256:
            raise ValueError("every byte must be a token")
        self._made_at = [
            rank if length > 1 else -1 for rank, length in enumerate(self.lengths)
        ]
        self._halves: list[tuple[int, int] | None] = []
        for rank, token in enumerate(tokens):
            self._halves.append(
                self._last_merge(token, rank) if len(token) > 1 else None
            )
        # Map every token prefix to the longest token that is a suffix of it.
        prefixes = {
            token[:stop] for token in tokens for stop in range(1, len(token) + 1)
        }
        self.longest_ending = {prefix: self._ending(prefix) for prefix in prefixes}
        self.next_shorter = [self._ending(token[1:]) for token in tokens]

    def compatible(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return whether BPE builds both tokens without merging across their boundary before rank `until`.

        Undoes their merges in reverse order to check every pair that was ever adjacent at the boundary.
        Merges of equal rank apply left to right.
        """
        while self.ranks.get(self.tokens[left] + self.tokens[right], math.inf) >= until:
            if self._made_at[left] > self._made_at[right]:
                until, left = left, self._halves[left][1]
            elif self._halves[right]:
                until, right = right + 1, self._halves[right][0]
            else:
                return True
        return False

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int]:
        for split_index in range(1, len(token)):
            pair = self.ranks.get(token[:split_index]), self.ranks.get(
                token[split_index:]
            )
            is_built_earlier = None not in pair and all(
                self._made_at[part] < rank for part in pair
            )
            if is_built_earlier and self.compatible(*pair, until=rank):
                return pair
        raise ValueError(f"token {rank} is not made by merging tokens of lower rank")

    def _ending(self, data: bytes) -> int | None:
        while data and data not in self.ranks:
            data = data[1:]
        return self.ranks.get(data)


class PrefixTable:
    """A dynamic programming table holding the last token of every prefix of the most recently encoded input."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary, self._data = vocabulary, b""
        # Indexed by prefix length: the last token, and the earliest start offset of a partial token match.
        self._last, self._earliest = [-1], [0]
        self._verdicts: dict[int, bool] = {}

    def encode(self, data: bytes) -> list[int]:
        """Return the token ids of `data`, reusing table entries for the prefix it shares with the previous input."""
        common_prefix_len = 0
        for old_byte, new_byte in zip(self._data, data):
            if old_byte != new_byte:
                break
            common_prefix_len += 1
        del self._last[common_prefix_len + 1 :], self._earliest[common_prefix_len + 1 :]
        self._data = data
        self._fill()

        ids, stop = [], len(data)
        while stop:
            ids.append(self._last[stop])
            stop -= self._vocabulary.lengths[ids[-1]]
        return ids[::-1]

    def _fill(self) -> None:
        vocabulary = self._vocabulary
        data = self._data
        last_tokens = self._last
        pair_cache = self._verdicts
        start = self._earliest[-1]
        for stop in range(len(last_tokens), len(data) + 1):
            while (token := vocabulary.longest_ending.get(data[start:stop])) is None:
                start += 1
            while (prev_token := last_tokens[stop - vocabulary.lengths[token]]) >= 0:
                if (
                    is_compatible := pair_cache.get(
                        pair_key := prev_token * len(vocabulary.tokens) + token
                    )
                ) is None:
                    if len(pair_cache) == _PAIR_CACHE_SIZE:
                        pair_cache.clear()
                    is_compatible = pair_cache[pair_key] = vocabulary.compatible(
                        prev_token, token
                    )
                if is_compatible:
                    break
                token = vocabulary.next_shorter[token]
            last_tokens.append(token)
            self._earliest.append(start)


class PreTokenizer:
    """Splits text into pre-tokens with `SPLIT_PATTERN`, matching the behaviour of the tokenizer libraries.

    Their Unicode tables can be older than those of the `regex` package. They treat newer letters and digits as
    symbols, so those characters are masked with a symbol during matching.
    """

    def __init__(self):
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "ignore")
        )
        alphanumerics = "".join(regex.findall(_LETTERS_AND_DIGITS, all_chars))
        self._too_new = frozenset(
            normalizers.Replace(Regex(_LETTERS_AND_DIGITS), "").normalize_str(
                alphanumerics
            )
        )
        self._masks = str.maketrans(dict.fromkeys(self._too_new, "?"))

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or self._too_new.isdisjoint(text):
            return _SPLIT_REGEX.findall(text)
        return [
            text[match.start() : match.end()]
            for match in _SPLIT_REGEX.finditer(text.translate(self._masks))
        ]


class Encoder:
    """Encodes full texts and applies edits incrementally by re-encoding only the surrounding words."""

    def __init__(self, tokens: list[bytes]):
        self.table = PrefixTable(Vocabulary(tokens))
        self._split = PreTokenizer()
        self.token_bytes = np.array([len(token) for token in tokens])

    def encode(self, texts: list[str]) -> np.ndarray:
        """Return the concatenated token ids of all `texts`."""
        pre_tokens = list(chain.from_iterable(map(self._split, texts)))
        # Sort so that consecutive pre-tokens share long prefixes and reuse most of the prefix table.
        ids = {
            pre_token: self.table.encode(pre_token.encode())
            for pre_token in sorted(dict.fromkeys(pre_tokens))
        }
        return np.fromiter(chain.from_iterable(map(ids.get, pre_tokens)), TOKEN_ID)

    def edit(
        self, text: str, ids: np.ndarray, start: int, stop: int, replacement: str
    ) -> np.ndarray:
        """Return the updated `ids` after replacing ``text[start:stop]``. To append, start at the end of `text`."""
        before = _LAST_SAFE_BOUNDARY.search(text, 0, start)
        after = _SAFE_BOUNDARY.search(text, stop)
        left = before.start() if before else 0
        right = after.start() if after else len(text)
        token_ends = np.cumsum(self.token_bytes[ids])
        first, last = np.searchsorted(
            token_ends,
            [len(text[:left].encode()), len(text[:right].encode())],
            side="right",
        )
        reencoded_ids = self.encode([text[left:start] + replacement + text[stop:right]])
        return np.concatenate([ids[:first], reencoded_ids, ids[last:]])


def _load_encoder(tokens: list[bytes]) -> MemoizedChunkEncoder:
    encoder = Encoder(tokens)
    return MemoizedChunkEncoder(encoder.encode, encoder.token_bytes)
