"""Predefined jobs over a corpus directory. Each takes ``(spark, corpus_dir)`` and returns a DataFrame.

The jobs report per-row counts and checksums for comparing runs. To get the texts, token ids or models
themselves, call the underlying operators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.llm.corpus import in_fold, read_table
from scenelake.llm.interpolated_lm import score_documents
from scenelake.llm.language_id import identify_languages, fit_language_profiles
from scenelake.llm.line_dedup import drop_duplicate_lines
from scenelake.llm.main_text import extract_main_text
from scenelake.llm.maxscore import quantize, find_top_k
from scenelake.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from scenelake.llm.packing import list_pieces, pack_documents
from scenelake.llm.prefix_bpe import decode_ids, encode_texts
from scenelake.llm.quality_classifier import fit_quality_model, score_quality
from scenelake.llm.quality_rules import BASE_COUNTS, evaluate_quality_rules
from scenelake.llm.tokens import TOKEN_ID, resolve_tokenizer_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into training sequences of up to 1024 tokens and return the position of each piece."""
    sequences = pack_documents(
        read_table(spark, corpus_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER),
    )
    return list_pieces(sequences).drop("ids")


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's counts, base rule result and outlier status within its language and source."""
    results = evaluate_quality_rules(read_table(spark, corpus_dir, "documents"))
    return results.select("doc_id", *BASE_COUNTS, "base_failed", "kept", "distance")


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantised inner product, excluding self-matches."""
    vectors = quantize(read_table(spark, corpus_dir, "embeddings"))
    return find_top_k(
        vectors.filter("vec_id % 20 = 0"), vectors, k=20, skip_own_id=True
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 80 percent Jaccard similarity threshold on word bigrams."""
    return group_near_duplicates(
        read_table(spark, corpus_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, corpus_dir, "pages"))


def token_round_trips(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded bytes."""
    ranks_path = resolve_tokenizer_path(MULTILINGUAL_RANKS)
    encoded = encode_texts(
        read_table(spark, corpus_dir, "documents"), ranks_path
    ).withColumns(
        {
            "n_tokens": F.expr(f"octet_length(ids) div {TOKEN_ID.itemsize}"),
            "ids_sha256": F.sha2("ids", 256),
        }
    )
    columns = ("doc_id", "n_tokens", "ids_sha256")
    return decode_ids(encoded, ranks_path, columns).select(
        *columns, F.sha2("decoded", 256).alias("decoded_sha256")
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on 6/7 of the corpus."""
    held_out = in_fold(2, 7)
    scores = score_documents(
        read_table(spark, corpus_dir, "documents"), trains=~held_out
    )
    count_columns = ("n_tokens", "n_known", "train_tokens")
    return scores.select(
        "doc_id", held_out.alias("held_out"), *count_columns, "base_score", "score"
    )


def predicted_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 4/5 of the corpus."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(0, 5)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a model trained on 2/3 of the labels."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_quality_model(
        docs, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def shared_line_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Drop lines found in 10 or more documents and return line counts and a checksum of each cleaned text."""
    cleaned = drop_duplicate_lines(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )
