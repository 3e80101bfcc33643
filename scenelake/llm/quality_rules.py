"""Filter out documents that are statistical outliers for their language and source.

Implemented entirely with SQL expressions. Texts are reduced to counts map-side, so only the counts are shuffled.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.cluster import with_columns_evaluated_once, materialize
from scenelake.llm.corpus import document_key
from scenelake.llm.mcd import chi_squared_quantile, with_robust_distance
from scenelake.operators.joins import broadcast_if_small

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS = (*BASE_COUNTS, "n_lines", "n_capitals", "n_non_letters")

# Name -> (SQL transform that is roughly normal for prose, tolerance below which differences are insignificant).
STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", 0.12),
    "symbols": ("sqrt(n_symbols / n_words)", 0.07),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.07),
    "non_letters": ("sqrt(n_non_letters / word_chars)", 0.08),
    "dup_lines": ("sqrt(n_dup_lines / n_lines)", 0.15),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.15),
}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_CAPITAL_PATTERN = r"\p{Lu}"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}]"
# Matches most of a typical text. Stripping it first leaves little input for the three patterns above to scan.
_PLAIN_TEXT_PATTERN = r"[a-z\x20\x09-\x0D]+"


def evaluate_quality_rules(
    docs: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    support: float = 0.75,
    confidence: float = 0.9999,
) -> DataFrame:
    """Return `COUNTS`, `base_failed`, `distance` and `kept` for each document (`doc_id`, `text`, `by` columns).

    A document fails the base rules if it has fewer than `MIN_WORDS` words, or more than `MAX_REPEAT_PERCENT`
    percent of its words are in repeated windows. A minimum covariance determinant estimator is fitted to the
    remaining documents, grouped by the `by` columns. They are kept unless the Mahalanobis `distance` of their
    `STATISTICS` exceeds the `confidence` quantile expected under a normal distribution.

    Null text is treated as empty, so it fails the base rules and gets a null distance. A null language or
    source forms its own group. Duplicate texts count once per fit, and identical documents get identical
    results. Every input row produces an output row, including duplicates and null ids; use `doc_key` to
    identify those rows. Other columns are ignored, and empty input produces empty output.
    """
    cohort = F.to_json(F.array(*(F.col(name).cast("string") for name in by)))
    texts = docs.select(document_key().alias("doc_key"), cohort.alias("cohort"), "text")
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    features = materialize(
        count_features(texts, keep=("doc_key", "cohort"))
    ).withColumn("base_failed", base_failed)

    stat_exprs = (
        f"IF(base_failed, NULL, {formula}) AS {name}"
        for name, (formula, _) in STATISTICS.items()
    )
    tolerances = {name: tolerance for name, (_, tolerance) in STATISTICS.items()}
    scored = with_robust_distance(
        features.selectExpr("*", *stat_exprs), tolerances, support
    )
    is_inlier = F.col("distance") <= math.sqrt(
        chi_squared_quantile(confidence, len(STATISTICS))
    )
    is_kept = (~F.col("base_failed") & is_inlier).alias("kept")
    return scored.select(
        "doc_key.doc_id", *COUNTS, "base_failed", "distance", is_kept, "doc_key"
    )


def drop_outliers(docs: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality_rules` with `options`, preserving all columns."""
    rejected = materialize(
        evaluate_quality_rules(docs, **options).filter("NOT kept").select("doc_key")
    )
    return docs.join(
        broadcast_if_small(rejected), document_key() == rejected["doc_key"], "left_anti"
    )


def count_features(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Compute `COUNTS` and a `fingerprint` over each full `text`, passing through the `keep` columns.

    Words are delimited by ASCII whitespace, and blank lines are ignored. `n_dup_lines` counts lines that
    duplicate an earlier line. `n_repeat_words` counts words in any `WINDOW_WORDS`-word window that repeats.
    """
    texts = docs.select(
        F.struct(*keep).alias("kept"), F.coalesce("text", F.lit("")).alias("text")
    )
    tokenized = with_columns_evaluated_once(
        texts,
        F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_replace("text", _PLAIN_TEXT_PATTERN, "").alias("unusual"),
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("unusual", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _let(
            _hash_windows(F.col("words")), _count_words_in_repeated_windows
        ),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("unusual", F.lit(_CAPITAL_PATTERN)),
        "n_non_letters": F.regexp_count("unusual", F.lit(_NON_LETTER_PATTERN)),
    }
    columns = (count_exprs[name].cast("bigint").alias(name) for name in COUNTS)
    return tokenized.select("kept.*", *columns, F.xxhash64("text").alias("fingerprint"))


def _hash_windows(words: Column, width: int = WINDOW_WORDS) -> Column:
    """Compute a 64-bit hash of each sliding window of `width` words by combining the hashes of its two halves."""
    if width == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    shift = width // 2

    def combine_halves(half_hashes: Column) -> Column:
        n_windows = F.greatest(F.size(half_hashes) - shift, F.lit(0))
        left_hashes = F.slice(half_hashes, 1, n_windows)
        right_hashes = F.slice(half_hashes, 1 + shift, n_windows)
        return F.zip_with(
            left_hashes, right_hashes, lambda left, right: F.xxhash64(left, right)
        )

    return _let(_hash_windows(words, width - shift), combine_halves)


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting makes duplicates adjacent. Most texts have none, so a cheaper hash-based check runs first.
    """

    def find_duplicate_starts(by_hash: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.hash == F.get(by_hash, i - 1).hash) | (
                window.hash == F.get(by_hash, i + 1).hash
            )

        return F.sort_array(F.filter(by_hash, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    by_hash = F.sort_array(
        F.transform(
            windows, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        _let(_let(by_hash, find_duplicate_starts), count_covered_words)
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it."""
    return F.transform(F.array(value), func)[0]
