"""Shared corpus fixtures."""

import pytest

from scenelake.llm.corpus import SCHEMAS
from tests.llm.made_up import EDGE_CASE_TEXTS, prose


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    """Write a synthetic corpus of edge-case texts and vectors, with nulls in every non-ID column."""
    boilerplate = ["Shared notice", " shared NOTICE\t", "shared notice\r"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{boilerplate[seed % 3]}\n{prose(seed)}\n\n{boilerplate[0]}"
            for seed in range(10, 22)
        ),
    ]
    vectors = [
        None,
        [],
        [None, 1.0],
        [float("nan")],
        [float("inf"), 0.0],
        [-0.001],
        [1.0, -2.0, 3.0],
        [0.5, 0.5],
    ] * 8
    tables = {
        "documents": [
            (n, text, [None, "xx"][n % 2], [None, "a", "b"][n % 3], None)
            for n, text in enumerate(texts)
        ],
        "labels": [
            (doc_id, [None, 0, 1][doc_id % 3], None) for doc_id in range(-3, 12)
        ],
        "pages": [(0, None, None), (1, "u", ""), (2, "u", "<p")],
        "embeddings": list(enumerate(vectors, -22)),
    }
    folder = tmp_path_factory.mktemp("odd_corpus")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(2).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(params=["sample_dir", "odd_corpus_dir"])
def corpus_dir(request):
    """Parametrize a test over the sample and edge-case corpora."""
    return request.getfixturevalue(request.param)
