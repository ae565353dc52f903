"""Builders for small test corpora. All texts and labels are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"

NON_SPACE = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "One",
    "ÄÖ äö İ ß x   \x00 \x1c\x7f 日本語 😀",
    "a\n\na\n \n \na\r\n",
    "x" * 5000,
]

_SYLLABLES = dict(enumerate("a be co du e fa gi ho i ju".split(), start=ord("0")))


def split_words(text: str | None, pattern: str, lower: bool = True) -> list[str]:
    """Tokenize text with a regex, as a slow but simple reference implementation."""
    return re.findall(
        pattern, (text or "").encode().lower().decode() if lower else text or ""
    )


def make_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    """Return all word n-grams. Non-empty input with fewer than `n` words yields one short n-gram."""
    return [
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    ]


def generate_text(seed: int, num_words: int = 80, vocabulary: int = 50_000) -> str:
    """Generate a sentence of random synthetic words."""
    rng = random.Random(seed)
    words = (
        str(rng.randrange(vocabulary)).translate(_SYLLABLES) for _ in range(num_words)
    )
    return " ".join(words) + "."


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return make_dataframe(spark, DOCUMENT_SCHEMA, enumerate(texts))


def add_conflicting_columns(docs_df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs quoting, all set to 'theirs'."""
    return docs_df.select(
        "*", *(lit("theirs").alias(name) for name in (*names, "odd.`name"))
    )


def make_quality_training_data(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Return documents and quality labels. Every third document is all caps or symbol-heavy."""
    texts = [generate_text(seed, 60 + seed) for seed in range(120)]
    texts[0::6] = [text.upper().replace(" ", "!! ") for text in texts[0::6]]
    texts[3::6] = [text.replace(" ", "### ") for text in texts[3::6]]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(len(texts))]
    return documents(spark, texts), make_dataframe(
        spark, "doc_id bigint, quality int", labels
    )
