"""Corpus-wide line deduplication for boilerplate such as menus, licences and signatures.

Lines are reduced to 128-bit hashes, then range-partitioned and sorted by hash, document and position.
Partitioning on all three avoids skew: a line found in a third of the corpus is spread over many tasks. Each task
streams through its partition, and the result is a small run-length encoded bitmap per document. No text is sorted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import with_columns_evaluated_once, materialize
from scenelake.llm.batches import map_texts
from scenelake.llm.corpus import document_key
from scenelake.llm.ragged import Ragged, run_starts

_SORT_COLUMNS = ("line_hash", "doc_id", "checksum", "position")


def drop_duplicate_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Remove the duplicate lines found by `build_keep_bitmaps` from `docs` (`doc_id`, `text`).

    All rows and other columns are preserved, and `n_lines` and `n_dropped` are added or replaced. Null or empty
    text counts as one empty line and is returned as an empty string, as is text whose lines are all dropped.
    Rows with the same id and text count as one document and get the same result; rows with a null or duplicate
    id but different text are distinct documents. Empty input produces empty output.
    """
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents, min_chars, keep_first)
    )


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return `doc_key` and the keep bitmap `flips` for each document with lines to drop.

    A line's deduplication key is the line with ASCII whitespace trimmed and ASCII letters lowercased. If a key
    has at least `min_chars` code points and appears in at least `min_documents` documents, all its occurrences
    are dropped. With `keep_first`, the first occurrence by document id and position is kept.

    The bitmap is run-length encoded: it starts at "keep" and toggles at each line number in the sorted `flips`.
    """

    def hash_lines(texts: pa.Array) -> dict:
        lines = pc.split_pattern(texts, "\n")
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        digests = list(
            map(
                xxhash.xxh3_128_digest,
                keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
            )
        )
        hashes = pa.array(
            digests, pa.binary(), mask=pc.utf8_length(keys).to_numpy() < min_chars
        )
        return {"hashes": pa.ListArray.from_arrays(lines.offsets, hashes)}

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _scan_sorted_partition(batches, min_documents, keep_first)

    texts = docs.select(document_key().alias("doc_key"), "text").select(
        "doc_key.*", "text"
    )
    # Materialize so that the range partitioner's sampling pass reads hashes instead of the full text.
    hashed = materialize(
        map_texts(
            texts, "text", hash_lines, "hashes array<binary>", ("doc_id", "checksum")
        )
    )
    lines = hashed.selectExpr(
        "doc_id", "checksum", "posexplode(hashes) AS (position, line_hash)"
    )
    sorted_lines = (
        lines.filter("line_hash IS NOT NULL")
        .repartitionByRange(*_SORT_COLUMNS)
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    flagged = materialize(
        sorted_lines.mapInArrow(
            scan_partition,
            sorted_lines.withColumn("is_open", F.lit(True)).schema.toNullable(),
        )
    )

    dropped = flagged.filter("NOT is_open").unionByName(
        _resolve_boundary_lines(flagged.filter("is_open"), min_documents, keep_first)
    )
    positions = dropped.groupBy("doc_id", "checksum").agg(
        F.collect_list("position").alias("dropped")
    )
    return positions.withColumn(
        "after", F.transform("dropped", lambda position: position + 1)
    ).selectExpr(
        "struct(doc_id, checksum) AS doc_key",
        "sort_array(concat(array_except(dropped, after), array_except(after, dropped))) AS flips",
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the lines of `text` by the keep bitmaps, adding or replacing `n_lines` (original count) and `n_dropped`."""
    aliases = {name: f"own{index}" for index, name in enumerate(docs.columns)}
    keyed_docs = docs.select("*", document_key()).toDF(*aliases.values(), "doc_key")
    # Use a shuffle hash join with the small bitmaps as the build side to avoid sorting the text.
    joined = keyed_docs.join(bitmaps.hint("shuffle_hash"), "doc_key", "left")
    with_lines = with_columns_evaluated_once(
        joined, F.split(F.coalesce(aliases["text"], F.lit("")), "\n").alias("lines")
    )
    with_bounds = with_columns_evaluated_once(
        with_lines,
        F.expr("array(0) || ifnull(flips, array()) || array(size(lines))").alias(
            "bounds"
        ),
    )
    kept_lines_sql = """flatten(transform(sequence(0, size(bounds) - 2, 2),
        run -> slice(lines, bounds[run] + 1, bounds[run + 1] - bounds[run])))"""
    updated_columns = {
        "text": F.concat_ws("\n", "kept"),
        "n_lines": F.size("lines").cast("bigint"),
        "n_dropped": (F.size("lines") - F.size("kept")).cast("bigint"),
    }
    columns = {name: F.col(alias) for name, alias in aliases.items()} | updated_columns
    with_kept_lines = with_columns_evaluated_once(
        with_bounds, F.expr(kept_lines_sql).alias("kept")
    )
    return with_kept_lines.select(
        *(value.alias(name) for name, value in columns.items())
    )


def _scan_sorted_partition(
    batches: Iterator[pa.RecordBatch], min_documents: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the lines to drop from one sorted partition, plus unresolved boundary lines flagged `is_open`.

    Only the *leading occurrences* of a hash, those in its first `min_documents` documents, are ever buffered.
    Later ones are emitted immediately. The leading occurrences of the partition's first and last hash are
    flagged `is_open`, because those two hashes may span adjacent partitions.
    """
    buffered, in_first_run = [], True
    for batch in filter(len, batches):
        lines = pa.concat_batches([*buffered, batch])
        hash_high, hash_low = (
            Ragged.of_bytes(lines["line_hash"], np.uint64).values.reshape(-1, 2).T
        )
        is_run_start = run_starts(hash_high) | run_starts(hash_low)
        run_id = np.cumsum(is_run_start) - 1
        doc_index = np.cumsum(is_run_start | run_starts(lines["checksum"].to_numpy()))
        doc_rank = doc_index - doc_index[is_run_start][run_id]
        is_frequent = (
            np.maximum.reduceat(doc_rank, np.flatnonzero(is_run_start)) + 1
            >= min_documents
        )[run_id]

        is_leading = doc_rank < min_documents
        should_buffer = is_leading & (run_id == run_id[-1])
        is_open = is_leading & (run_id == 0) & in_first_run
        should_drop = is_frequent & ~(is_run_start & keep_first)
        yield lines.append_column("is_open", pa.array(is_open)).filter(
            (is_open | should_drop) & ~should_buffer
        )
        buffered = [lines.filter(should_buffer)]
        in_first_run = in_first_run and run_id[-1] == 0
    for lines in buffered:
        yield lines.append_column("is_open", pa.repeat(True, len(lines)))


def _resolve_boundary_lines(
    boundary_lines: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the boundary lines to drop. Each partition contributes at most two hashes, which bounds the broadcast size."""
    location = F.struct("doc_id", "checksum", "position")
    hash_stats = boundary_lines.groupBy("line_hash").agg(
        F.count_distinct("checksum").alias("documents"),
        F.min(location).alias("first_place"),
    )
    duplicates = boundary_lines.join(
        F.broadcast(hash_stats.filter(F.col("documents") >= min_documents)), "line_hash"
    )
    return (
        duplicates.filter(location != F.col("first_place"))
        if keep_first
        else duplicates
    ).select(boundary_lines.columns)
