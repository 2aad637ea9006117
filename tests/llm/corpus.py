"""Small test corpora. All texts, insults, addresses, numbers and keys in these tests are synthetic."""

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from hashmark.runtime import literal_table

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
SYLLABLES = "ba ce di fo gu la me ni po ru sa te".split()
VOCABULARY = [
    first + second + third
    for third in ["", *SYLLABLES]
    for second in SYLLABLES
    for first in SYLLABLES
]
FREQUENCIES = [1 / rank for rank in range(3, len(VOCABULARY) + 3)]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Two WORDS",
    "Ünï ÇODE ß İ ΟΔΟΣ 漢字 🙂🙂 é no break space \x00\x1c\x85 it's <|endoftext|>  \n\n end ",
    "same line\nsame line\n \n \nsame line\r\n#*$%&|<>",
    "ab " * 40,
    "x" * 3000,
]


def prose(seed: int, words: int = 80) -> str:
    """Generate text from synthetic words with a Zipf-like frequency distribution."""
    return " ".join(random.Random(seed).choices(VOCABULARY, FREQUENCIES, k=words))


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting synthetic prose in one of three ways."""
    words = prose(seed).split()
    variants = [
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(sorted(words[:6] * 12)),
    ]
    return variants[seed % 3]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_arrow_array(texts: Iterable[str | None]) -> pa.Array:
    return pa.array([text or "" for text in texts], pa.large_string())


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a two-partition DataFrame of texts with sequential doc_ids starting at 0."""
    return literal_table(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).coalesce(2)


def collect_sorted(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row.doc_id)
