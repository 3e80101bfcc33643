"""Pipeline that filters and deduplicates raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where `sf_dir` is the corpus directory. Every stage except the last
returns exactly the columns of the documents table. Each stage's docstring describes how it handles nulls, empty
text and duplicate rows; empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

With ``--work-dir``, rerunning the same command resumes an interrupted run from its first incomplete stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.cluster import new_scratch_path, unique_name
from scenelake.llm.corpus import DOCUMENT_COLUMNS, read_table
from scenelake.llm.line_dedup import drop_duplicate_lines
from scenelake.llm.near_duplicates import drop_near_duplicates
from scenelake.llm.packing import list_pieces, pack_documents
from scenelake.llm.quality_classifier import fit_quality_model, score_quality
from scenelake.llm.quality_rules import drop_outliers
from scenelake.llm.queries import PACKING_TOKENIZER
from scenelake.llm.tokens import resolve_tokenizer_path
from scenelake.session import build_session
from scenelake.sinks.tables import list_committed_folders, store


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or outliers for their language and source.

    Null and empty text count as too short. Duplicate rows are either all kept or all dropped.
    """
    return drop_outliers(docs.select(*DOCUMENT_COLUMNS))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as low quality. If there are no labels, keep all documents.

    The model is trained on the raw corpus because the quality rules leave few negative examples in `docs`.
    Null text is scored as empty text, and duplicate rows are either all kept or all dropped.
    """
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        score_quality(docs, model, keep=DOCUMENT_COLUMNS)
        .filter("predicted = 1")
        .select(*DOCUMENT_COLUMNS)
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. No rows are dropped; null text becomes empty."""
    cleaned_df = drop_duplicate_lines(docs.select(*DOCUMENT_COLUMNS))
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id in each group.

    Only one row is kept per id. Rows with no id or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document and return one row per sequence piece, with its token ids. Null text counts as empty."""
    return list_pieces(pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER)))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each output is written to the shared directory and read back."""
    return resume_pipeline(spark, sf_dir, new_scratch_path(spark, "corpus"))


def resume_pipeline(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Run only the stages with no committed output in `work_dir`, a shared directory dedicated to this corpus.

    Each stage attempt writes to its own directory, which is only used once committed. Nothing is
    overwritten, and partial output from an interrupted run is never read.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if committed_dirs := list_committed_folders(spark, work_dir, f"{name}_*"):
            docs = spark.read.parquet(f"{work_dir}/{committed_dirs[0]}")
        else:
            docs = store(stage(spark, docs, sf_dir), f"{work_dir}/{unique_name(name)}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "corpus_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    parser.add_argument(
        "--work-dir",
        help="a shared folder for the stages' results; name it again to resume",
    )
    arguments = parser.parse_args()
    session = build_session()
    pieces = resume_pipeline(
        session,
        arguments.corpus_dir,
        arguments.work_dir or new_scratch_path(session, "corpus"),
    )
    pieces.write.parquet(arguments.output_dir)
