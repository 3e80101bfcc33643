"""Test each corpus pipeline stage on injected bad records and edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from scenelake.cluster import materialize
from scenelake.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS, read_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
    words_of,
)

BOILERPLATE_NOTICE = "Made up notice that many documents share."


def make_repetitive_text(seed: int) -> str:
    return " ".join(
        word for word in words_of(prose(seed, 20), lower=False) for _ in range(3)
    )


def test_each_stage_removes_expected_content(spark, tmp_path):
    clean = [(seed, prose(seed, 120)) for seed in range(60)]
    with_boilerplate = [
        (seed, f"{prose(seed, 120)}\n{BOILERPLATE_NOTICE}") for seed in range(60, 72)
    ]
    repetitive = [(seed, make_repetitive_text(seed)) for seed in range(100, 115)]
    duplicates = [(200, prose(0, 120)), (201, prose(1, 120) + " Edited.")]
    low_quality = [(300, prose(300).replace(" ", " | ")), (301, "Too short.")]
    documents(
        spark, clean + with_boilerplate + repetitive + duplicates + low_quality
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [
        (doc_id, int(doc_id < 100), 0) for doc_id, _ in clean[:40] + repetitive[:10]
    ]
    spark.createDataFrame(labels, SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    stripped = [
        (doc_id, text.removesuffix(f"\n{BOILERPLATE_NOTICE}"))
        for doc_id, text in with_boilerplate
    ]
    expected = [
        clean + rest
        for rest in (
            with_boilerplate + repetitive + duplicates,
            with_boilerplate + duplicates,
            stripped + duplicates,
            stripped,
        )
    ]
    docs = read_table(spark, str(tmp_path), "documents")
    for (_, stage), rows in zip(corpus_pipeline.STAGES, expected):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert sorted(docs.collect()) == [
            (doc_id, text, "xx", "web", len(text)) for doc_id, text in rows
        ]


def test_full_run_packs_high_quality_documents_without_truncation(spark, sample_dir):
    segments = corpus_pipeline.run(spark, sample_dir)
    packed = segments.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert all(tokens == length for _, tokens, length in packed)
    packed_ids = {doc_id for doc_id, *_ in packed}
    confusion_matrix = Counter(
        (row.quality, row.doc_id in packed_ids)
        for row in read_table(spark, sample_dir, "labels").collect()
    )
    assert (
        confusion_matrix[0, True] == 0
        and confusion_matrix[1, True] > 4 * confusion_matrix[1, False]
    )


def test_interrupted_run_resumes_from_first_incomplete_stage(
    spark, odd_corpus_dir, tmp_path, monkeypatch
):
    stage_calls = []

    def make_filter_stage(condition: str):
        def stage(_spark, docs, _corpus_dir):
            stage_calls.append(condition)
            if len(stage_calls) == 2:
                docs.write.parquet(f"{tmp_path}/second_unfinished")
                (tmp_path / "second_unfinished" / "_SUCCESS").unlink()
                raise RuntimeError("stopped while writing")
            return docs.filter(condition)

        return stage

    stages = [
        ("first", make_filter_stage("doc_id < 4")),
        ("second", make_filter_stage("doc_id > 1")),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(RuntimeError, match="stopped while writing"):
        corpus_pipeline.resume_pipeline(spark, odd_corpus_dir, str(tmp_path))
    for _ in range(2):
        result = corpus_pipeline.resume_pipeline(spark, odd_corpus_dir, str(tmp_path))
        assert sorted(row.doc_id for row in result.collect()) == [2, 3]
    assert stage_calls == ["doc_id < 4", "doc_id > 1", "doc_id > 1"]


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_cases_and_empty_input(spark, odd_corpus_dir, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, prose(7)),
        (50, prose(8)),
        (50, prose(8)),
    ]
    docs = documents(spark, rows).union(
        spark.createDataFrame([(None,) * 5], SCHEMAS["documents"])
    )
    result = stage(spark, with_clashing_columns(docs), odd_corpus_dir)
    assert name == "packing" or result.dtypes == docs.select(*DOCUMENT_COLUMNS).dtypes
    assert (
        set()
        < {row.doc_id for row in result.collect()}
        <= {doc_id for doc_id, _ in rows}
    )
    assert stage(spark, documents(spark, []), odd_corpus_dir).isEmpty()
