"""Test line deduplication against an in-memory reference implementation."""

import random
from collections import Counter, defaultdict

import pytest

from scenelake.llm.line_dedup import drop_duplicate_lines, build_keep_bitmaps
from scenelake.session import unless_set
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    with_clashing_columns,
)

# Use many small range partitions and Arrow batches so that most hashes span a partition or batch boundary.
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "23",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def reference_line_dedup(
    texts: list, min_documents: int, min_chars: int, keep_first: bool
) -> list[tuple]:
    locations_by_line = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for position, line in enumerate(ascii_lower(text).split("\n")):
            locations_by_line[line.strip(" \t\x0b\x0c\r")].append((doc_id, position))
    duplicate_groups = [
        group
        for key, group in locations_by_line.items()
        if len(key) >= min_chars and len(dict(group)) >= min_documents
    ]
    dropped = {
        location for group in duplicate_groups for location in group[keep_first:]
    }
    results = []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, position) not in dropped
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.mark.parametrize("rule", [(10, 1, False), (1, 0, True), (4, 7, True)])
def test_matches_reference_when_hashes_span_partitions(spark, rule):
    rng = random.Random(0)
    templates = ["line {}", " LINE {}\r", "Élan {}", "élan {}", ""]
    lines = (
        rng.choice(templates).format(int(rng.paretovariate(0.6))) for _ in range(10**6)
    )
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(
            "\n".join(next(lines) for _ in range(rng.randint(1, 12)))
            for _ in range(150)
        ),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    with unless_set(session, SMALL_PARTITIONS_CONF):
        actual = drop_duplicate_lines(documents(session, texts), *rule).select(
            "doc_id", "text", "n_lines", "n_dropped"
        )
        assert sorted(actual.collect()) == reference_line_dedup(texts, *rule)


def test_bitmap_flips_at_boundaries_of_dropped_line_runs(spark):
    bitmaps = build_keep_bitmaps(
        documents(spark, ["x\nx\na\nx\nb", "c\nx", "untouched"]), min_documents=2
    )
    assert sorted(bitmaps.select("doc_key.doc_id", "flips").collect()) == [
        (0, [0, 2, 3, 4]),
        (1, [1, 2]),
    ]


def test_counts_duplicate_rows_as_one_document_and_preserves_other_columns(spark):
    rows = [
        (1, "twice\nown"),
        (1, "twice\nown"),
        (None, "shared\na"),
        (None, "b\nshared"),
        (1, "shared"),
    ]
    cleaned = drop_duplicate_lines(
        with_clashing_columns(documents(spark, rows)), min_documents=2
    )
    expected = [
        (1, "twice\nown", 2),
        (1, "twice\nown", 2),
        (None, "a", 2),
        (None, "b", 2),
        (1, "", 1),
    ]
    actual = cleaned.select("doc_id", "text", "n_lines", "flips", "row").collect()
    assert Counter(actual) == Counter((*row, "mine", "mine") for row in expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(documents(spark, [])).isEmpty()
