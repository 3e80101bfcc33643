"""Pack documents into training sequences of multiple context lengths.

Uses hierarchical packing, following Yao et al., "Hierarchical Balance Packing" (2025). Documents are
hash-partitioned into fixed-size shards, which mixes sources and is the only shuffle of text data. Each shard is
then tokenized and packed independently, so the result does not depend on the input partitioning.
"""

import math
import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers

from scenelake.cluster import repartition_round_robin, materialize
from scenelake.llm.batches import split_batches, cache_per_worker
from scenelake.llm.ragged import Ragged
from scenelake.llm.tokens import TOKEN_ID, MemoizedChunkEncoder
from scenelake.operators.joins import broadcast_if_small

SEQUENCES_SCHEMA = """sequence_id bigint, step_id bigint, context int, attention_cost bigint, ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"""

# Per-document overhead added to the text size, so that shards of empty documents are also bounded.
_DOCUMENT_BYTES = 256
_TOKENIZED_BYTES = 6 << 20
_SHARD_SHIFT = 32
# Duplicates of a row stay in one shard unless their total size exceeds this fraction of it.
_DUPLICATE_SKEW_FRACTION = 1 / 16


class Piece(NamedTuple):
    """A span of `length` tokens from a document, beginning at token offset `start`."""

    length: int
    document: int
    start: int


class Window(NamedTuple):
    """The pieces packed into one sequence of a given context length."""

    context: int
    pieces: list[Piece]

    @property
    def attention_cost(self) -> int:
        """The cost of self-attention within each piece: the sum of squared piece lengths."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    contexts: Sequence[int] = (256, 512, 1024),
    end_id: int = 0,
    tokens_per_step: int = 1 << 15,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize and pack documents (`doc_id`, `text`), returning one `SEQUENCES_SCHEMA` row per training sequence.

    Each document is encoded with the byte-level BPE in the JSON file at `tokenizer_path` and terminated with
    `end_id`. Every token belongs to exactly one of the `pieces`, and a sequence's `ids` are the concatenated ids
    of its pieces, stored as `TOKEN_ID`. Each sequence fills its `context` exactly, except for the last one in each
    shard of about `shard_bytes` of text. A training step contains sequences with the same context length and
    similar attention cost, totalling `tokens_per_step` tokens unless the shard has too few left.

    A null or empty text encodes to just `end_id`, and a long text spans multiple sequences. Every row is treated
    as a separate document, including duplicates and rows with a null id. Ties between pieces of equal length are
    broken by document id. Other columns are ignored, and empty input returns no rows.
    """
    contexts = sorted(set(contexts))
    if not contexts or contexts[0] < 1 or tokens_per_step < contexts[-1]:
        raise ValueError("contexts must be positive and fit in a step")
    get_encoder = cache_per_worker(
        docs.sparkSession, load_encoder, Path(tokenizer_path).read_text("utf-8")
    )
    schema = StructType.fromDDL(SEQUENCES_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        batches = split_batches(shard.to_batches(), "text", _TOKENIZED_BYTES)
        end_token = np.array([end_id], TOKEN_ID)
        token_ids = [
            np.concatenate([ids, end_token])
            for batch in batches
            for ids in get_encoder()(batch["text"])
        ]
        row_indices = np.repeat(np.arange(len(token_ids)), shard["copies"].to_numpy())
        token_ids, doc_ids = [token_ids[i] for i in row_indices], shard["doc_id"].take(
            row_indices
        ).to_pylist()
        steps = group_steps(
            fill_windows([ids.size for ids in token_ids], contexts), tokens_per_step
        )
        columns = _sequence_columns(
            steps, token_ids, doc_ids, key[0].as_py() << _SHARD_SHIFT
        )
        return pa.Table.from_pydict(columns, arrow_schema)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    return (
        repartition_round_robin(_with_shards(texts, shard_bytes), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed `sequences` into one row per piece, with its source span, position, `ids` and their checksum."""
    ids_slice = F.expr(
        f"substring(ids, int(offset) * {TOKEN_ID.itemsize} + 1, int(length) * {TOKEN_ID.itemsize})"
    )
    pieces = sequences.select(
        "sequence_id", "step_id", "context", "ids", F.inline("pieces")
    ).withColumn("ids", ids_slice)
    source_cols = (
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return pieces.select(
        *source_cols, "sequence_id", "offset", "context", "step_id", "ids"
    )


def fill_windows(
    doc_lengths: Sequence[int], contexts: Sequence[int]
) -> Iterator[Window]:
    """Bin-pack documents of the given lengths into windows. `contexts` must be sorted in ascending order.

    Each document is first split into as many full windows of the longest context as possible. The remainder goes
    to the tier of the shortest context it fits in. Starting from the longest tier, each window greedily takes the
    longest pieces that fit, from its own tier and then from shorter ones. If no piece fits the remaining space,
    one is split to fill it.
    """
    tiers: list[list[Piece]] = [[] for _ in contexts]
    max_context = contexts[-1]

    def add_to_tier(piece: Piece) -> None:
        insort(tiers[bisect_left(contexts, piece.length)], piece)

    for doc_index, length in enumerate(doc_lengths):
        remainder = length % max_context
        yield from (
            Window(max_context, [Piece(max_context, doc_index, start)])
            for start in range(0, length - remainder, max_context)
        )
        if remainder:
            add_to_tier(Piece(remainder, doc_index, length - remainder))

    for current_tier, context in zip(reversed(tiers), reversed(contexts)):
        while current_tier:
            pieces, free_space = [], context
            for tier in reversed(tiers):
                while n_fitting := bisect_right(tier, (free_space, math.inf)):
                    pieces.append(
                        tier.pop(bisect_left(tier, (tier[n_fitting - 1].length,)))
                    )
                    free_space -= pieces[-1].length
            if free_space and any(tiers):
                shortest = next(filter(None, tiers)).pop(0)
                pieces.append(shortest._replace(length=free_space))
                add_to_tier(
                    Piece(
                        shortest.length - free_space,
                        shortest.document,
                        shortest.start + free_space,
                    )
                )
            yield Window(context, pieces)


def group_steps(
    windows: Iterable[Window], tokens_per_step: int
) -> Iterator[list[Window]]:
    """Batch windows into steps with a fixed token budget, grouped by attention cost to balance load across devices."""
    sorted_windows = sorted(
        windows,
        key=lambda window: (window.context, window.attention_cost),
        reverse=True,
    )
    for context, tier in groupby(sorted_windows, lambda window: window.context):
        tier, batch_size = list(tier), tokens_per_step // context
        yield from (
            tier[start : start + batch_size]
            for start in range(0, len(tier), batch_size)
        )


def load_encoder(definition: str) -> MemoizedChunkEncoder:
    """Build a batch text encoder from a tokenizer's JSON definition."""
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if (
        tokenizer.normalizer is not None
        or not is_byte_level
        or pre_tokenizer.add_prefix_space
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE that does not alter its texts"
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> np.ndarray:
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID
        )

    # The vocabulary represents each byte as one character, but added tokens are stored as plain text.
    token_bytes = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        token_bytes[token_id] = len(added_token.content.encode())
    return MemoizedChunkEncoder(encode_batch, token_bytes)


def _with_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each row a `shard` and add `copies`, the number of input rows it represents in that shard.

    Duplicate rows have the same hash. If they would skew a shard, they are aggregated to a count before the
    shuffle, and the count is distributed across the shards.
    """
    texts = texts.withColumn("lot", F.xxhash64("doc_id", "text"))
    group_bytes = F.sum(F.octet_length("text") + _DOCUMENT_BYTES)
    is_skewed = (F.count("*") > 1) & (
        group_bytes > _DUPLICATE_SKEW_FRACTION * shard_bytes
    )
    key_stats = texts.groupBy("lot").agg(
        group_bytes.alias("size"), is_skewed.alias("is_crowd")
    )
    total_bytes, n_skewed_keys = key_stats.agg(
        F.sum("size"), F.count_if("is_crowd")
    ).first()
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)

    rows = texts.withColumns({"turn": F.lit(0), "copies": F.lit(1)})
    if n_skewed_keys:
        skewed_keys = broadcast_if_small(
            materialize(key_stats.where("is_crowd").select("lot")), n_skewed_keys
        )
        duplicate_counts = (
            texts.join(skewed_keys, "lot", "left_semi").groupBy(texts.columns).count()
        )
        salted = duplicate_counts.selectExpr(
            "*", f"explode(sequence(0, least(count, {n_shards}) - 1)) AS turn"
        )
        rebalanced = salted.withColumn(
            "copies", F.expr(f"(count - turn - 1) div {n_shards} + 1")
        ).drop("count")
        rows = rows.join(skewed_keys, "lot", "left_anti").unionByName(rebalanced)
    return rows.selectExpr(
        "doc_id",
        "text",
        "copies",
        f"int((pmod(lot, {n_shards}) + turn) % {n_shards}) AS shard",
    )


def _sequence_columns(
    steps: Iterable[list[Window]],
    token_ids: list[np.ndarray],
    doc_ids: list,
    first_id: int,
) -> dict:
    step_ids, windows = zip(
        *(
            (step_id, window)
            for step_id, step in enumerate(steps, first_id)
            for window in step
        )
    )
    piece_metadata = []
    token_chunks = []
    sequence_lengths = []
    for window in windows:
        pieces, offset = [], 0
        for length, doc_index, start in window.pieces:
            pieces.append(
                (doc_ids[doc_index], start, length, token_ids[doc_index].size, offset)
            )
            token_chunks.append(token_ids[doc_index][start : start + length])
            offset += length
        piece_metadata.append(pieces)
        sequence_lengths.append(offset)
    return {
        "sequence_id": first_id + np.arange(len(windows)),
        "step_id": step_ids,
        "context": [window.context for window in windows],
        "attention_cost": [window.attention_cost for window in windows],
        "ids": Ragged.of_lengths(
            np.concatenate(token_chunks), sequence_lengths
        ).to_binary(),
        "pieces": piece_metadata,
    }
