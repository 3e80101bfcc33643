"""Near-duplicate detection using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Candidate pairs are never materialized. Candidates are grouped into *tiles*, bounded-size blocks in which a task
compares the full shingle sets and returns only a spanning forest of the matches. The steps are:

1. Deduplicate documents with identical shingle sets: link each to the smallest id and process only that one.
2. Assign each document that shares an LSH bucket with another to one or two tiles. This takes linear time and
   connects a cluster of near-duplicates of any size.
3. In buckets that still contain multiple components, compare all pairs of documents from different components.
4. Where that would need many tiles, e.g. when many different documents quote the same passage, re-bucket the
   documents by their rarest shingles. This prefix filter is exact; see Bayardo, Ma and Srikant,
   "Scaling Up All Pairs Similarity Search" (2007). Using a shorter prefix for the smaller of two sets also
   separates large components that are similar but below the threshold, such as copies of two versions of a text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scenelake.cluster import materialize, spread
from scenelake.llm.batches import split_batches, map_texts
from scenelake.llm.ragged import Ragged
from scenelake.llm.superminhash import (
    hash_bands,
    build_shingle_sets,
    compute_signatures,
)
from scenelake.operators.components import connected_components, find_component_roots
from scenelake.operators.joins import broadcast_if_small, join_lookup

# A document's weight is its text size in bytes. This minimum bounds the number of documents per slice.
_LEAST_WEIGHT = 4096
# Tile cost is quadratic in its size, so target this many documents per slice wherever small slices suffice.
_SMALL_SLICE_DOCUMENTS = 64
# Apply the prefix filter to neighbourhoods with more than this many slices outside their largest component.
_CROWDED_SLICES = 4
_FREQUENCY_COUNTERS = 1 << 20
_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents match if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent` percent.
    With the default banding, LSH misses a pair at exactly 80 percent with probability below 1 in 100,000.
    A tile contains at most two slices, each with about `slice_bytes` of text.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    slots_per_band: int = 6
    slice_bytes: int = 2 << 20


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents (`doc_id`, `text`) into connected components of near-duplicates.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` (the smallest id in the component)
    and `kept` (whether `doc_id` equals `component_id`).

    Null texts and texts without words have no shingles and match nothing. Rows that share an id form one node,
    which has the matches of all their texts. Rows with a null id are never matched: they are kept with a null
    component. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = materialize(_compute_sketches(texts, similarity))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    # Tiles are assigned by id, so duplicate rows would all land in the same tile. Dropping them shuffles the texts.
    has_duplicate_ids = (
        not valid_sketches.groupBy("doc_id").count().filter("count > 1").isEmpty()
    )
    if has_duplicate_ids:
        valid_sketches = materialize(valid_sketches.distinct())
    duplicates = materialize(
        _with_anchor(valid_sketches.select("set_hash", "doc_id"), "set_hash").filter(
            "doc_id != anchor"
        )
    )
    unique_sketches = valid_sketches.join(
        broadcast_if_small(duplicates), ["doc_id", "set_hash"], "left_anti"
    )
    postings = materialize(_with_anchor(_build_postings(unique_sketches), "bucket"))

    candidates = materialize(
        postings.groupBy("doc_id").agg(F.min("anchor").alias("anchor"), _max_weight())
    )
    texts = texts.join(broadcast_if_small(candidates), "doc_id", "left_semi")
    texts = materialize(texts.distinct() if has_duplicate_ids else texts)
    clusters = materialize(
        connected_components(
            _verify(_first_tiles(candidates, similarity), texts, similarity)
        )
    )
    clusters = clusters.toDF("doc_id", "component")
    edges = _verify(
        _build_candidate_tiles(postings, clusters, texts, similarity), texts, similarity
    )

    components = connected_components(
        edges.union(clusters).union(duplicates.select("doc_id", "anchor"))
    )
    labelled = sketches.join(
        components.toDF("doc_id", "component").hint("merge"), "doc_id", "left"
    )
    labelled = labelled.select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
    return labelled.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `group_near_duplicates` marks as kept, preserving all columns.

    Rows that share an id are deduplicated to the first one ordered by text.
    """
    labelled = group_near_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
    flagged_ids = materialize(
        labelled.groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    unique_rows = rows.join(
        broadcast_if_small(flagged_ids), "doc_id", "left_anti"
    ).select("row.*")
    duplicate_ids = flagged_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unique_rows
    duplicate_rows = rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left_semi")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("row.text", F.to_json("row"))
    )
    return unique_rows.union(
        duplicate_rows.withColumn("number", row_number)
        .filter("number = 1")
        .select("row.*")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> dict:
        shingle_sets = build_shingle_sets(batch, similarity.shingle_words)
        signatures = compute_signatures(
            shingle_sets, similarity.bands * similarity.slots_per_band
        )
        return {
            "n_shingles": shingle_sets.lengths,
            "set_hash": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "weight": _text_weights(batch),
            "buckets": list(hash_bands(signatures, similarity.bands)),
        }

    sketch_schema = (
        "n_shingles bigint, set_hash binary, weight bigint, buckets array<bigint>"
    )
    return map_texts(texts, "text", sketch_batch, sketch_schema, ["doc_id"])


def _text_weights(texts: pa.Array) -> np.ndarray:
    return np.maximum(pc.binary_length(texts).to_numpy(), _LEAST_WEIGHT)


def _max_weight() -> Column:
    return F.max("weight").alias("weight")


def _build_postings(sketches: DataFrame) -> DataFrame:
    return sketches.select("doc_id", "weight", F.explode("buckets").alias("bucket"))


def _with_anchor(rows: DataFrame, key: str, member_col: str = "doc_id") -> DataFrame:
    """Keep rows whose `key` has multiple distinct `member_col` values, adding the minimum as `anchor`."""
    bounds = rows.groupBy(key).agg(
        F.min(member_col).alias("anchor"), F.max(member_col).alias("last")
    )
    return join_lookup(
        rows,
        materialize(bounds.filter("anchor < last").drop("last")),
        [key],
        spread_by=["doc_id"],
    )


def _slice_id(slice_count_col: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col(slice_count_col))


def _first_tiles(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build first-pass tiles by grouping each document with its anchor, the smallest id in any of its buckets.

    Large groups are hash-partitioned into slices. Each document is hashed twice so that edges connect the slices.
    """
    n_slices = F.greatest(
        F.sum("weight") / similarity.slice_bytes, F.count("*") / _SMALL_SLICE_DOCUMENTS
    )
    slice_counts = materialize(
        candidates.groupBy("anchor").agg(F.ceil(n_slices).alias("slices"))
    )
    non_anchors = join_lookup(
        candidates.filter("doc_id != anchor"),
        slice_counts,
        ["anchor"],
        spread_by=["doc_id"],
    )
    members = non_anchors.drop("weight").unionByName(
        slice_counts.withColumn("doc_id", F.col("anchor"))
    )
    tile_ids = F.array_distinct(
        F.array(_slice_id("slices"), _slice_id("slices", seed=1))
    )
    return members.select("doc_id", "anchor", F.explode(tile_ids).alias("tile"))


def _build_candidate_tiles(
    postings: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build tiles covering every potential match between documents that share a bucket but not yet a component.

    Slices of a neighbourhood's `core`, its largest component, do not need to be compared with each other.
    """
    band_postings = postings.drop("anchor").withColumn("leads", F.lit(True))
    neighbours = _with_slice_counts(
        _build_neighbourhoods(band_postings, components), similarity
    )
    in_core = F.col("component").eqNullSafe(F.col("core"))
    outer_slices = F.col("outer_slices")
    oversized = neighbours.filter(outer_slices > _CROWDED_SLICES)
    if not oversized.isEmpty():
        ids_to_refine = broadcast_if_small(
            materialize(oversized.select("doc_id").distinct())
        )
        prefixes = materialize(
            _prefix_filter_shingles(
                texts.join(ids_to_refine, "doc_id", "left_semi"), similarity
            )
        )
        prefix_index = prefixes.selectExpr(
            "doc_id", "weight", "n_leading", "posexplode(buckets) AS (place, bucket)"
        )
        prefix_index = prefix_index.selectExpr(
            "doc_id", "weight", "bucket", "place < n_leading AS leads"
        )
        refined = _build_neighbourhoods(prefix_index, components)
        within_limit = neighbours.filter(outer_slices <= _CROWDED_SLICES).select(
            refined.columns
        )
        neighbours = _with_slice_counts(
            refined.union(within_limit).distinct(), similarity
        )

    slice_id = F.when(in_core, outer_slices + _slice_id("core_slices")).otherwise(
        _slice_id("outer_slices")
    )
    n_pairs = F.when(in_core, outer_slices).otherwise(
        outer_slices + F.col("core_slices")
    )
    pairs = neighbours.select(
        "*",
        slice_id.alias("own"),
        F.explode(F.sequence(F.lit(0), n_pairs - 1)).alias("other"),
    )
    return pairs.filter("own != other").selectExpr(
        "doc_id", "anchor", "sort_array(array(own, other)) AS tile"
    )


def _build_neighbourhoods(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Return the documents in multi-component buckets, merging buckets by `anchor`, their smallest component id.

    Two documents need comparing only if at least one has `leads` set for their shared bucket. Documents that lead
    no bucket are therefore treated as a single group with a null `component`.
    """
    labelled = postings.join(broadcast_if_small(components), "doc_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    grouped = _with_anchor(labelled, "bucket", "component").groupBy(
        "anchor", "doc_id", "component"
    )
    neighbours = grouped.agg(_max_weight(), F.bool_or("leads").alias("leads"))
    return neighbours.selectExpr(
        "anchor", "doc_id", "IF(leads, component, NULL) AS component", "weight"
    )


def _with_slice_counts(
    neighbours: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each neighbourhood's `core` (largest component) and the slice counts for core and non-core documents.

    A core slice is sized to roughly the total non-core weight, so a few outliers are compared with a large core
    in many small tiles. Neighbourhoods that contain only a core have nothing to compare and are dropped.
    """
    neighbours = materialize(neighbours)
    weights = neighbours.groupBy("anchor", "component").agg(
        F.sum("weight").alias("weight")
    )
    totals = weights.groupBy("anchor").agg(
        F.expr("max((weight, component)) AS core"), F.expr("sum(weight) AS total")
    )
    core_slice_weight = (
        f"greatest(total - core.weight, {_SMALL_SLICE_DOCUMENTS * _LEAST_WEIGHT})"
    )
    slice_counts = totals.filter("core.weight < total").selectExpr(
        "anchor",
        "core.component AS core",
        f"ceil(core.weight / least({core_slice_weight}, {similarity.slice_bytes})) AS core_slices",
        f"ceil((total - core.weight) / {similarity.slice_bytes}) AS outer_slices",
    )
    return join_lookup(
        neighbours, materialize(slice_counts), ["anchor"], spread_by=["doc_id"]
    )


def _prefix_filter_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each text's prefix as `buckets`: enough of its rarest shingles that any two matching texts share one.

    In the text with fewer shingles, the rarest shared shingle is also within the first `n_leading`. Both guarantees
    hold for any global shingle order, so frequencies can be approximated with a fixed number of counters.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_FREQUENCY_COUNTERS, np.int64)
        for batch in split_batches(batches, "text"):
            shingles = build_shingle_sets(
                batch["text"].fill_null(""), similarity.shingle_words
            ).values
            np.add.at(counts, shingles % _FREQUENCY_COUNTERS, 1)
        yield pa.record_batch(
            {"counter": np.flatnonzero(counts > 1), "count": counts[counts > 1]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "counter bigint, count bigint"
    )
    counter_ids, totals = (
        partial_counts.groupBy("counter").agg(F.sum("count")).toArrow().columns
    )
    frequencies = np.zeros(_FREQUENCY_COUNTERS, np.float32)
    frequencies[counter_ids.to_numpy()] = totals.to_numpy()
    broadcast_frequencies = texts.sparkSession.sparkContext.broadcast(frequencies)

    def select_prefix(shingles: np.ndarray) -> np.ndarray:
        rarest_first = np.argsort(
            broadcast_frequencies.value[shingles % _FREQUENCY_COUNTERS], kind="stable"
        )
        return shingles[
            rarest_first[: shingles.size * (100 - similarity.percent) // 100 + 1]
        ].view(np.int64)

    def compute_prefixes(batch: pa.Array) -> dict:
        sets = build_shingle_sets(batch, similarity.shingle_words)
        n_leading = (
            sets.lengths * (100 - similarity.percent) // (100 + similarity.percent) + 1
        )
        return {
            "weight": _text_weights(batch),
            "n_leading": n_leading,
            "buckets": list(map(select_prefix, sets)),
        }

    return map_texts(
        texts,
        "text",
        compute_prefixes,
        "weight bigint, n_leading bigint, buckets array<bigint>",
        ["doc_id"],
    )


def _verify(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Check exact Jaccard similarity per tile and return a spanning forest of the matches as (`node`, `other`)."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        shingle_sets = build_shingle_sets(
            tile["text"].combine_chunks().fill_null(""), similarity.shingle_words
        )
        intersection_sizes = _intersection_sizes(shingle_sets)
        union_sizes = (
            shingle_sets.lengths[:, None] + shingle_sets.lengths - intersection_sizes
        )
        is_match = np.triu(
            (intersection_sizes > 0)
            & (100 * intersection_sizes >= similarity.percent * union_sizes),
            1,
        )
        doc_ids = tile["doc_id"].to_numpy()
        root_ids = doc_ids[find_component_roots(doc_ids.size, *np.nonzero(is_match))]
        return pa.table(
            {
                "node": doc_ids[doc_ids != root_ids],
                "other": root_ids[doc_ids != root_ids],
            }
        )

    tile_texts = texts.join(tiles.hint("shuffle_hash"), "doc_id")
    by_tile = spread(tile_texts, "anchor", "tile").groupBy("anchor", "tile")
    return by_tile.applyInArrow(verify_tile, "node bigint, other bigint")


def _intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes from incidence matrix products. Only off-diagonal entries are valid."""
    order = np.argsort(sets.values)
    _, doc_counts = np.unique(sets.values[order], return_counts=True)
    postings = Ragged.of_lengths(sets.owners[order], doc_counts)
    shared_shingles = np.flatnonzero(doc_counts > 1)
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, shared_shingles.size, _SHINGLES_PER_PRODUCT):
        chunk = postings.take(shared_shingles[start : start + _SHINGLES_PER_PRODUCT])
        incidence = np.zeros((len(chunk), len(sets)), np.float32)
        incidence[chunk.owners, chunk.values] = 1
        sizes += (incidence.T @ incidence).astype(np.int64)
    return sizes
