"""Supervised document quality classification using a two-layer network over random-indexing vectors."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.llm.batches import map_texts, release_memory
from scenelake.llm.model_files import load_arrays, save_arrays
from scenelake.llm.network import Network, fit_network
from scenelake.llm.ragged import Ragged
from scenelake.llm.random_indexing import (
    POOLED_DIMENSIONS,
    fit_word_vectors,
    pool_texts,
)


@dataclass(frozen=True)
class QualityModel:
    """A word vector table (about 9 MB regardless of corpus size) and a network that classifies pooled vectors."""

    word_vectors: np.ndarray
    network: Network

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        save_arrays(
            spark, {"word_vectors": self.word_vectors, **asdict(self.network)}, path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model saved at `path`."""
        arrays = load_arrays(spark, path)
        word_vectors = arrays.pop("word_vectors")
        temperature = float(arrays.pop("temperature"))
        return cls(word_vectors, Network(**arrays, temperature=temperature))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Fit word vectors on all documents (`doc_id`, `text`) and train the network on `labels` (`doc_id`, `quality`).

    The network is trained on at most `max_examples` labelled documents, sampled deterministically by id hash.
    Labels with a null id, no matching document or a quality other than 0 or 1 are ignored. Examples are
    deduplicated by id, and conflicting labels resolve to the lower value. Null texts are treated as empty.
    """
    word_vectors = fit_word_vectors(docs)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)

    def extract_features(texts: pa.Array) -> dict:
        return {
            "features": [
                row.tobytes() for row in pool_texts(texts, broadcast_vectors.value)
            ]
        }

    valid_labels = labels.select("doc_id", "quality").filter("quality IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").hint("merge"), "doc_id", "left_semi"
    )
    sampled_labels = (
        matched_labels.withColumn("lot", F.xxhash64("doc_id"))
        .orderBy("lot")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    features = map_texts(
        examples, "text", extract_features, "features binary", ["lot", "quality"]
    )
    network = _fit(
        features.groupBy("lot", "quality").agg(F.min("features").alias("features"))
    )
    release_memory()
    return QualityModel(word_vectors, network)


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each row's full `text`, returning the `keep` columns, `score` (probability of quality 1) and `predicted`.

    Scores of 0.5 or higher predict 1; a model trained on no examples scores every text exactly 0.5. Null texts and
    texts without words are scored as a zero vector. Rows are scored independently, so duplicate rows, null ids
    and empty tables pass through. Any `keep` columns named `score` or `predicted` are overwritten.
    """
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(model.word_vectors)
    network = model.network

    def score_batch(texts: pa.Array) -> dict:
        scores = network.probabilities(
            pool_texts(texts, broadcast_vectors.value)
        ).round(12)
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return map_texts(docs, "text", score_batch, "score double, predicted int", keep)


def _fit(examples: DataFrame) -> Network:
    table = examples.toArrow().sort_by("lot")
    features = Ragged.of_bytes(table["features"], np.float32).values.reshape(
        -1, POOLED_DIMENSIONS
    )
    return fit_network(features, table["quality"].to_numpy())
