"""Synthetic test documents. None of the text comes from real data."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.llm.corpus import SCHEMAS

_SYLLABLES = (
    "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo ra re ri ro".split()
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CLASHING_NAMES = """anchor bucket checksum cohort component count deleted distance doc_key flips ids kept lines lot
    n_lines n_words position predicted quality row score shard slab trains weight words""".split()


def prose(seed: int, words: int = 60, syllables=_SYLLABLES) -> str:
    """Generate sentences of random pseudo-words, with twelve words per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    )


def words_of(text: str | None, lower: bool = True) -> list[str]:
    """Split `text` on ASCII whitespace, lowercasing ASCII letters by default."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text) if lower else text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in `text`."""
    return (text or "").translate(_ASCII_LOWER)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\x0b\x0c\r\n",
    "One",
    "one",
    "two words",
    " Two\t\twords \r\n",
    "123 456 !!!",
    "Élan élan İstanbul ǅ ß ΣΑΣ",
    "no break    wide　 \x1c \x85 end ",
    "it's  we'll\n\n 'tis <|endoftext|> a <|endoftext|>b",
    "漢字かな交じり文 🙂🙂 👩‍👩‍👧 é \x00 \U0010ffff",
    "echo " * 40,
    "a" * 20_000,
    prose(1),
    prose(1),
    prose(2, words=30_000),
]


def documents(spark: SparkSession, texts, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs or from plain texts, which use their index as the ID."""
    pairs = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    rows = [
        (doc_id, text, "xx", "web", text and len(text) or None)
        for doc_id, text in pairs
    ]
    return spark.createDataFrame(rows, SCHEMAS["documents"]).coalesce(num_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in `CLASHING_NAMES` that is not already in `df`."""
    return df.withColumns(
        {name: F.lit("mine") for name in CLASHING_NAMES if name not in df.columns}
    )
