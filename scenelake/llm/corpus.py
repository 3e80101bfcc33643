"""Text corpus tables, each stored as a ``NAME.parquet`` file or directory under the corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{corpus_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document belongs to `fold`, using the CRC32 of its id so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def document_key() -> Column:
    """Return a non-null composite key that sorts by `doc_id` and distinguishes documents with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("doc_id", "text").alias("checksum"),
    )
